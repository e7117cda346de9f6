"""Table definitions and I/O on shared storage."""
