"""Validate and apply back-office edits to the driver registry, price tables and ledger.

When a row has several valid edits, the highest edit id takes precedence. An invalid edit is rejected entirely.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from haulbook.functions.aggregates import aggregate
from haulbook.functions.labels import first_matching_label
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.json_rows import parse_json_rows
from haulbook.operators.numbering import assign_ids, last_id, number_rows
from haulbook.operators.screen import semi_join
from haulbook.operators.sizing import repartition_if_needed
from haulbook.plans.checks import (
    apply_defaults,
    domain_violation_conditions,
    null_violation_conditions,
)
from haulbook.sources.schemas import (
    STORED_SPECS,
    DRIVERS,
    PRICE_TABLES,
    UNKNOWN,
    TableSpec,
)

DRIVER_FIELDS = {
    name: sql_type
    for name, sql_type in DRIVERS.columns.items()
    if name != DRIVERS.id_column
}

PRICE_FIELDS = {
    "pick_up": "string",
    "drop_off": "string",
    "company_name": "string",
    "driver_name": "string",
    "amount": "decimal(10,2)",
    "rate_type": "string",
    "apply_fsc": "boolean",
    "start_date": "date",
    "end_date": "date",
}
"""Shared schema for all three price tables. Columns that a table lacks are null."""

AMOUNT_COLUMNS = {
    "rates": "rate_per_ton",
    "fsc_rates": "fsc_percentage",
    "dispatch_rates": "fee_percentage",
}
PRICE_KEY = ("price_table", "row_id")
CORRECTABLE_FIELDS = (
    "company_name",
    "driver_name",
    "pick_up",
    "drop_off",
    "tons",
    "statement_date",
)


def _is_invalid_sql(spec: TableSpec, column: str) -> str:
    """Build a SQL condition that is true when a column failed to parse or violates a table constraint."""
    conditions = [
        f"array_contains(unparsed, '{column}')",
        null_violation_conditions(spec).get(column),
        domain_violation_conditions(spec).get(column),
    ]
    return " OR ".join(filter(None, conditions))


def check_driver_edits(edits: DataFrame) -> DataFrame:
    """Parse each edit into typed registry columns and set `problem` to its first validation error, or null."""
    parsed = parse_json_rows(
        repartition_if_needed(edits, "edit_id", growth=3),
        "row_json",
        DRIVER_FIELDS,
        DRIVERS.defaults,
    )
    error_conditions = {"json": "NOT is_object"} | {
        name: _is_invalid_sql(DRIVERS, name) for name in DRIVER_FIELDS
    }
    return parsed.withColumn("problem", first_matching_label(error_conditions)).drop(
        "is_object", "unparsed"
    )


def missing_unknown_driver(drivers: DataFrame) -> DataFrame:
    """Return the fallback driver with the next available id, or no rows if it is already registered."""
    registry_stats = drivers.selectExpr(
        "coalesce(max(driver_id), 0) + 1 AS driver_id",
        f"count_if(driver_name = '{UNKNOWN}') AS present",
    )
    name_exprs = f"'{UNKNOWN}' AS driver_name", f"'{UNKNOWN}' AS company_name"
    return apply_defaults(
        registry_stats.where("present = 0").selectExpr("driver_id", *name_exprs),
        DRIVERS,
    )


def ensure_unknown_driver(drivers: DataFrame) -> DataFrame:
    """Add the fallback driver to the registry if missing. It is required to price unmatched loads."""
    return drivers.unionByName(
        missing_unknown_driver(drivers), allowMissingColumns=True
    )


def apply_driver_edits(drivers: DataFrame, checked_edits: DataFrame) -> DataFrame:
    """Upsert valid edits into the registry by exact name. New drivers get ids in order of their first valid edit.

    If the registry has a `last_edit_id` column, it tracks each driver's last applied edit so older edits are ignored.
    """
    update_columns = [name for name in DRIVER_FIELDS if name != "driver_name"]
    latest_edits = aggregate(
        checked_edits.where("problem IS NULL"),
        ["driver_name"],
        f"max_by(struct({', '.join(update_columns)}, edit_id AS last_edit_id), edit_id) AS edited",
        "min(edit_id) AS first_edit_id",
    )
    keep_existing = "edited IS NULL OR edited.last_edit_id < last_edit_id"
    updated = lookup(
        apply_defaults(drivers, STORED_SPECS[DRIVERS]), latest_edits, ["driver_name"]
    ).withColumns(
        {
            name: expr(f"if({keep_existing}, {name}, edited.{name})")
            for name in (*update_columns, "last_edit_id")
        }
    )
    new_drivers = lookup(
        latest_edits, drivers.select("driver_name"), ["driver_name"], "left_anti"
    )
    inserted = assign_ids(
        new_drivers, "driver_id", ["first_edit_id"], after=last_id(drivers, "driver_id")
    )
    dfs = updated, inserted.select("driver_id", "driver_name", "edited.*")
    return ensure_unknown_driver(
        reduce(DataFrame.union, (df.select(*drivers.columns) for df in dfs))
    )


def _shared_column_mapping(spec: TableSpec) -> dict[str, str]:
    """Map shared schema column names to a price table's column names."""
    renamed = {"row_id": spec.id_column, "amount": AMOUNT_COLUMNS[spec.name]}
    return renamed | {name: name for name in PRICE_FIELDS if name in spec.columns}


def stack_price_tables(
    tables: Mapping[TableSpec, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union the price tables into the shared schema, placing any `extra_columns` after the key."""

    def to_shared_schema(spec: TableSpec, df: DataFrame) -> DataFrame:
        mapping = _shared_column_mapping(spec)
        value_exprs = (
            f"CAST({mapping.get(name, 'NULL')} AS {sql_type}) AS {name}"
            for name, sql_type in PRICE_FIELDS.items()
        )
        return df.selectExpr(
            f"'{spec.name}' AS price_table",
            f"{spec.id_column} AS row_id",
            *extra_columns,
            *value_exprs,
        )

    return reduce(
        DataFrame.union, (to_shared_schema(spec, df) for spec, df in tables.items())
    )


def unstack_price_table(
    prices: DataFrame, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    """Extract one price table from the shared schema, restoring its column names and types."""
    columns = (
        f"CAST({source} AS {spec.columns[target]}) AS {target}"
        for source, target in _shared_column_mapping(spec).items()
    )
    return prices.where(f"price_table = '{spec.name}'").selectExpr(
        *columns, *extra_columns
    )


def check_price_edits(edits: DataFrame) -> DataFrame:
    """Parse each edit into the shared schema and set `problem` to its first validation error, or null."""
    table_names = ", ".join(repr(spec.name) for spec in PRICE_TABLES)
    is_upsert = f"price_table IN ({table_names}) AND edit_type = 'upsert'"
    is_delete = f"price_table IN ({table_names}) AND edit_type = 'delete' AND row_id IS NOT NULL"
    types = {
        name: sql_type
        for spec in PRICE_TABLES
        for name, sql_type in spec.columns.items()
        if name != spec.id_column
    }
    defaults = {
        name: default
        for spec in PRICE_TABLES
        for name, default in spec.defaults.items()
    }
    with_payload = repartition_if_needed(edits, "edit_id", growth=3).selectExpr(
        "*", f"if({is_upsert}, row_json, NULL) AS new_row"
    )
    parsed = parse_json_rows(with_payload, "new_row", types, defaults)

    value_exprs = []
    error_conditions = {
        "target": f"({is_upsert} OR {is_delete}) IS NOT TRUE",
        "json": f"{is_upsert} AND NOT is_object",
    }
    for name, sql_type in PRICE_FIELDS.items():
        source_columns = {
            spec: column
            for spec in PRICE_TABLES
            if (column := _shared_column_mapping(spec).get(name))
        }
        value_cases = " ".join(
            f"WHEN '{spec.name}' THEN {column}"
            for spec, column in source_columns.items()
        )
        error_cases = " ".join(
            f"WHEN '{spec.name}' THEN {_is_invalid_sql(spec, column)}"
            for spec, column in source_columns.items()
        )
        value_exprs.append(
            f"CAST(CASE price_table {value_cases} END AS {sql_type}) AS {name}"
        )
        error_conditions[name] = f"is_object AND CASE price_table {error_cases} END"
    return parsed.withColumn(
        "problem", first_matching_label(error_conditions)
    ).selectExpr(*edits.columns, *value_exprs, "problem")


def latest_price_edits(valid_edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each price row, ignoring edits without a `row_id`."""
    edit_struct = f"struct(edit_id, edit_type, {', '.join(PRICE_FIELDS)})"
    latest_edits = aggregate(
        valid_edits.where("row_id IS NOT NULL"),
        PRICE_KEY,
        f"max_by({edit_struct}, edit_id) AS edit",
    )
    return latest_edits.select(*PRICE_KEY, "edit.*")


def apply_price_edits(prices: DataFrame, checked_edits: DataFrame) -> DataFrame:
    """Apply valid edits to the stacked price tables. Inserts without an id are numbered after the highest id seen."""
    valid_edits = checked_edits.where("problem IS NULL")
    latest_edits = latest_price_edits(valid_edits)
    unchanged = lookup(prices, latest_edits.select(*PRICE_KEY), PRICE_KEY, "left_anti")

    ids_seen = prices.select(*PRICE_KEY).union(valid_edits.select(*PRICE_KEY))
    # Safe to broadcast: one row per price table.
    last_ids = broadcast(
        aggregate(ids_seen, ["price_table"], "coalesce(max(row_id), 0) AS last_id")
    )
    inserted = (
        number_rows(
            valid_edits.where("row_id IS NULL"), ["price_table"], ["edit_id"], "place"
        )
        .join(last_ids, "price_table")
        .withColumn("row_id", expr("last_id + place"))
    )
    dfs = unchanged, latest_edits.where("edit_type = 'upsert'"), inserted
    return reduce(
        DataFrame.union, (df.selectExpr(*PRICE_KEY, *PRICE_FIELDS) for df in dfs)
    )


def check_load_corrections(
    corrections: DataFrame, loads: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Add a rejection `reason` for corrections that reference a nonexistent load or driver; null if valid."""
    referenced_ids = corrections.select("load_id").distinct()
    existing_loads = semi_join(loads.select("load_id"), referenced_ids).selectExpr(
        "*", "true AS has_load"
    )
    registered_names = drivers.selectExpr(
        "driver_name", "true AS has_driver"
    ).distinct()
    error_conditions = {
        "unknown_load": "has_load IS NULL",
        "unregistered_driver": "driver_name IS NOT NULL AND has_driver IS NULL",
    }
    joined = lookup_all(
        corrections,
        [
            Lookup(existing_loads, ["load_id"]),
            Lookup(registered_names, ["driver_name"]),
        ],
        "correction_id",
    )
    return joined.withColumn("reason", first_matching_label(error_conditions)).drop(
        "has_load", "has_driver"
    )


def net_corrections(checked_corrections: DataFrame) -> DataFrame:
    """Return each load's latest valid value per field as `new_<field>`, and its count of valid `corrections`."""
    latest_exprs = (
        f"max_by({name}, correction_id) FILTER (WHERE {name} IS NOT NULL) AS new_{name}"
        for name in CORRECTABLE_FIELDS
    )
    return aggregate(
        checked_corrections.where("reason IS NULL"),
        ["load_id"],
        *latest_exprs,
        "count(*) AS corrections",
    )


def update_loads(loads: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite load fields with the non-null `new_<field>` values in `changes`, joined on `load_id`."""
    update_exprs = {
        name: coalesce(f"new_{name}", name)
        for name in loads.columns
        if f"new_{name}" in changes.columns
    }
    return (
        lookup(loads, changes, ["load_id"])
        .withColumns(update_exprs)
        .selectExpr(*loads.columns)
    )
