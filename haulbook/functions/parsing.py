"""Strict parsers for form input. Spark's casts are too permissive, accepting `1e3` as tons or `2026` as a date.

Each parser returns null for invalid input. Patterns are written as raw SQL string literals.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
)

_ISO_DATE = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
_US_DATE = r"r'^([0-9]{2})/([0-9]{2})/([0-9]{4})\z'"
_DECIMAL = r"r'^[+-]?[0-9]+(\.[0-9]+)?\z'"

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_UNQUOTED_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?=\s*[,\]}}])'
)

_END_SENTINEL = f"end_{secrets.token_hex(16)}"
"""Randomly generated per process so that a sender cannot inject it into a payload."""


def parse_iso_date(text_expr: str) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return expr(f"try_cast(regexp_extract({text_expr}, {_ISO_DATE}, 0) AS date)")


def parse_value(text_expr: str, sql_type: str) -> Column:
    """Parse a SQL string expression as a form field of the given type.

    Dates are `yyyy-MM-dd` or `MM/dd/yyyy`. Decimals use plain notation, are rounded half away from zero,
    and must not overflow their type. Both may be padded with spaces. Booleans must be exactly `true` or `false`.
    """
    if sql_type == "string":
        return expr(text_expr)
    if sql_type == "boolean":
        return expr(
            f"CASE {text_expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
    if sql_type == "date":
        return parse_iso_date(
            f"regexp_replace(trim({text_expr}), {_US_DATE}, '$3-$1-$2')"
        )
    if sql_type.startswith("decimal"):
        return expr(
            f"try_cast(regexp_extract(trim({text_expr}), {_DECIMAL}, 0) AS {sql_type})"
        )
    raise ValueError(f"Form fields cannot be of type {sql_type}.")


def parse_json_fields(column: str, field_names: Iterable[str]) -> Column:
    """Return the given top-level fields as a struct of strings, or null unless the input is one complete JSON object.

    Numbers are quoted first, because Spark would parse them as doubles and turn `21.40` into `21.4`.
    The object is wrapped in an array and followed by a sentinel, because Spark otherwise ignores trailing text.
    """
    quoted = regexp_replace(column, _NEXT_UNQUOTED_NUMBER, '$1"$2"')
    json_array = concat(lit("["), quoted, lit(f', {{"{_END_SENTINEL}": true}}]'))
    fields_ddl = ", ".join(f"{name} string" for name in field_names)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        json_array,
        f"array<struct<{fields_ddl}, {_END_SENTINEL} boolean>>",
        strict_options,
    )
    validated = F.filter(
        array(parsed), lambda items: (size(items) == 2) & get(items, 1)[_END_SENTINEL]
    )
    return get(get(validated, 0), 0)
