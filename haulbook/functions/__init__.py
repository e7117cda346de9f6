"""Column expressions: name normalization, strict parsers and time-zone-independent dates."""
