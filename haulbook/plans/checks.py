"""Data quality checks for table constraints. Checks return violations instead of raising exceptions.

Violations have the columns `table_name`, `row_id`, `column_name`, `value` and `reason`.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from haulbook.functions.aggregates import aggregate, stack_expr
from haulbook.functions.dates import utc_date
from haulbook.operators.joins import lookup
from haulbook.sources.schemas import (
    DRIVERS,
    LOADS,
    REQUIRED_TICKET_FIELDS,
    TICKET_FIELDS,
    TableSpec,
)


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform `df` to the table schema. Missing columns get their defaults; existing nulls are preserved."""
    values = {
        name: name if name in df.columns else spec.defaults.get(name, "NULL")
        for name in spec.columns
    }
    return df.selectExpr(
        *(
            f"CAST({values[name]} AS {sql_type}) AS {name}"
            for name, sql_type in spec.columns.items()
        )
    )


def null_violation_conditions(spec: TableSpec) -> dict[str, str]:
    """Map each required column to a SQL condition that detects nulls."""
    return {name: f"{name} IS NULL" for name in spec.required}


def domain_violation_conditions(spec: TableSpec) -> dict[str, str]:
    """Map each enumerated column to a SQL condition that detects disallowed values. Nulls are not violations."""
    return {
        name: f"{name} NOT IN ({', '.join(map(repr, allowed))})"
        for name, allowed in spec.choices.items()
    }


def _find_cell_violations(
    df: DataFrame, spec: TableSpec, conditions: Mapping[str, str], reason: str
) -> DataFrame:
    """Return one violation for each cell that matches its column's condition."""
    conditions = conditions or {spec.id_column: "false"}
    cell_exprs = (
        f"'{name}', string({name}), {condition}"
        for name, condition in conditions.items()
    )
    return (
        df.where(" OR ".join(conditions.values()))
        .selectExpr(
            f"{spec.id_column} AS row_id",
            stack_expr(["column_name", "value", "hit"], *cell_exprs),
        )
        .where("hit")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "row_id",
            "column_name",
            "value",
            f"'{reason}' AS reason",
        )
    )


def check_required(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find nulls in required columns. Empty strings are allowed."""
    return _find_cell_violations(df, spec, null_violation_conditions(spec), "null")


def check_domain(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find values outside their column's allowed set."""
    return _find_cell_violations(
        df, spec, domain_violation_conditions(spec), "not_allowed"
    )


def check_unique(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find duplicates in unique columns, reporting each value once with its lowest row id."""
    cells = _find_cell_violations(
        df, spec, {name: f"{name} IS NOT NULL" for name in spec.unique}, "repeated"
    )
    group_columns = [name for name in cells.columns if name != "row_id"]
    value_counts = aggregate(
        cells, group_columns, "min(row_id) AS row_id", "count(*) AS copies"
    )
    return value_counts.where("copies > 1").selectExpr(*cells.columns)


def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all not-null, domain and uniqueness violations for a table."""
    return (
        check_required(df, spec)
        .union(check_domain(df, spec))
        .union(check_unique(df, spec))
    )


def check_foreign_key(
    tables: Mapping[TableSpec, DataFrame], drivers: DataFrame
) -> DataFrame:
    """Find rows in the given tables whose non-null `driver_name` has no exact match in the registry."""
    conditions = {"driver_name": "driver_name IS NOT NULL"}
    references = reduce(
        DataFrame.union,
        (
            _find_cell_violations(df, spec, conditions, "unregistered")
            for spec, df in tables.items()
        ),
    )
    return lookup(
        references,
        drivers.selectExpr("driver_name AS value"),
        ["value"],
        "left_anti",
        spread_by="row_id",
    )


def constraint_report(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Report the violation count and first failing row id for every billing table constraint, even if it passes."""
    constraint_key = ["table_name", "column_name", "reason"]
    violations = [check_foreign_key({LOADS: tables[LOADS]}, tables[DRIVERS])]
    constraints = []
    for spec, df in tables.items():
        violations.append(check_table(df, spec))
        rules = {
            "null": spec.required,
            "not_allowed": spec.choices,
            "repeated": spec.unique,
        }
        rules["unregistered"] = ["driver_name"] if spec is LOADS else []
        rule_exprs = [
            f"'{spec.name}', '{name}', '{reason}'"
            for reason, names in rules.items()
            for name in names
        ]
        constraints.append(
            df.selectExpr("count(*) AS table_rows").selectExpr(
                "table_rows", stack_expr(constraint_key, *rule_exprs)
            )
        )
    return aggregate(
        reduce(DataFrame.union, constraints).unionByName(
            reduce(DataFrame.union, violations), allowMissingColumns=True
        ),
        constraint_key,
        "max(table_rows) AS table_rows",
        "count_if(table_rows IS NULL) AS violations",
        "min(row_id) AS first_id",
    )


def unregistered_names(violations: DataFrame, drivers: DataFrame) -> DataFrame:
    """Summarize `check_foreign_key` violations by table and name, flagging case-only mismatches."""
    name_counts = aggregate(
        violations,
        ["table_name", "value AS driver_name"],
        "count(*) AS violations",
        "min(row_id) AS first_id",
    )
    registered_names = drivers.selectExpr(
        "lower(driver_name) AS spelling", "true AS registered"
    ).distinct()
    normalized = name_counts.withColumn("spelling", lower("driver_name"))
    matched = lookup(
        normalized, registered_names, ["spelling"], spread_by="driver_name"
    )
    return matched.selectExpr(
        *name_counts.columns, "registered IS NOT NULL AS case_only"
    )


def feed_completeness(tickets: DataFrame) -> DataFrame:
    """Count null and empty values per UTC submission date and ticket field."""
    agg_exprs, unpivot_exprs = [], []
    for name, sql_type in TICKET_FIELDS.items():
        required = name in REQUIRED_TICKET_FIELDS
        is_empty = f"{name} = ''" if sql_type == "string" else "false"
        agg_exprs += [
            f"count_if({name} IS NULL) AS {name}_nulls",
            f"count_if({is_empty}) AS {name}_empties",
            f"min(ingest_seq) FILTER (WHERE {required} AND {name} IS NULL) AS {name}_first",
        ]
        unpivot_exprs.append(
            f"'{name}', {required}, tickets, {name}_nulls, {name}_empties, {name}_first"
        )
    daily = aggregate(
        tickets,
        [utc_date("submitted_at").alias("submitted_on")],
        "count(*) AS tickets",
        *agg_exprs,
    )
    profile_columns = [
        "column_name",
        "required",
        "tickets",
        "null_rows",
        "empty_rows",
        "first_violation",
    ]
    return daily.selectExpr("submitted_on", stack_expr(profile_columns, *unpivot_exprs))


def duplicate_ticket_numbers(loads: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find duplicate ticket numbers in the combined ledger and feed, and count their distinct versions."""
    version_key = ["ticket_number", "delivery_date", "pick_up", "drop_off", "tons"]
    combined = tickets.select(*version_key, "ingest_seq").unionByName(
        loads.select(*version_key), allowMissingColumns=True
    )
    # Most ticket numbers are unique. Find the duplicates first to avoid shuffling wide rows for the rest.
    duplicate_keys = (
        aggregate(combined, ["ticket_number"], "count(*) AS copies")
        .where("copies > 1")
        .drop("copies")
    )
    versions = aggregate(
        lookup(
            combined,
            duplicate_keys,
            ["ticket_number"],
            "left_semi",
            spread_by="ingest_seq, delivery_date, tons",
        ),
        version_key,
        "count_if(ingest_seq IS NULL) AS ledger_rows",
        "count(ingest_seq) AS feed_rows",
        "min(ingest_seq) AS first_seq",
        "max(ingest_seq) AS last_seq",
    )
    return aggregate(
        versions,
        ["ticket_number"],
        "sum(ledger_rows) AS ledger_rows",
        "sum(feed_rows) AS feed_rows",
        "min(first_seq) AS first_seq",
        "max(last_seq) AS last_seq",
        "count(*) AS versions",
    )
