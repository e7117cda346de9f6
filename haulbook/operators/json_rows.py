"""Parse a column of JSON objects into typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, when

from haulbook.functions.labels import all_matching_labels
from haulbook.functions.parsing import parse_json_fields, parse_value


def parse_json_rows(
    rows: DataFrame,
    json_col: str,
    field_types: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add one typed column per entry of `field_types`, plus `is_object` and `unparsed`.

    A missing field takes its default, while an explicit null stays null. A value that fails to parse becomes
    null and its field is listed in the `unparsed` array; a blank date or number is null without being listed.
    """
    # Exploding a one-element array keeps downstream filters from re-parsing the JSON for every field.
    parsed = rows.withColumn(
        "_members", explode(array(parse_json_fields(json_col, field_types)))
    )
    values = {
        name: parse_value(f"_members.{name}", sql_type)
        for name, sql_type in field_types.items()
    }
    if defaults:
        parsed = parsed.selectExpr(
            "*", f"if(_members IS NULL, NULL, json_object_keys({json_col})) AS _given"
        )
        for name, default in defaults.items():
            is_missing = expr(f"NOT array_contains(_given, '{name}')")
            values[name] = when(is_missing, expr(default)).otherwise(values[name])

    failure_conditions = {
        name: f"{name} IS NULL AND "
        + (
            f"_members.{name} IS NOT NULL"
            if sql_type == "boolean"
            else f"trim(_members.{name}) != ''"
        )
        for name, sql_type in field_types.items()
        if sql_type != "string"
    }
    status_cols = {
        "is_object": expr("_members IS NOT NULL"),
        "unparsed": all_matching_labels(failure_conditions),
    }
    return (
        parsed.withColumns(values).withColumns(status_cols).drop("_members", "_given")
    )
