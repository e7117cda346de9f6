"""Repair the causes of join fan-out in pricing: duplicate drivers and overlapping surcharge or fee rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from haulbook.functions.aggregates import aggregate
from haulbook.operators.intervals import (
    IS_NON_EMPTY,
    merge_intervals,
    flatten_intervals,
)
from haulbook.operators.joins import lookup
from haulbook.operators.numbering import assign_ids, last_id
from haulbook.sources.schemas import DISPATCH_RATES, FSC_RATES, UNKNOWN, TableSpec
from haulbook.sources.scratch import materialize

OVERLAP_KEYS = {FSC_RATES: (), DISPATCH_RATES: ("company_name", "driver_name")}
"""Grouping keys for overlap detection. Within a group, a load gets one line per row covering its delivery date."""

LOG_COLUMNS = ("table_name", "row_id", "action", "old_values", "new_values")


def find_duplicate_drivers(drivers: DataFrame) -> DataFrame:
    """Return the duplicate drivers to remove, each with its canonical driver's name as `kept_name`.

    The canonical driver is the one named exactly `Unknown`, or otherwise the first registered.
    """
    keyed = drivers.selectExpr("*", "lower(driver_name) AS payee")
    canonical_expr = f"min(struct(driver_name != '{UNKNOWN}' AS ordinary, driver_id, driver_name)) AS keeper"
    groups = aggregate(keyed, ["payee"], canonical_expr, "count(*) AS entries").where(
        "entries > 1"
    )
    duplicates = lookup(
        keyed,
        groups,
        ["payee"],
        "inner",
        spread_by="driver_id",
        where="driver_id != keeper.driver_id",
    )
    return duplicates.selectExpr(*drivers.columns, "keeper.driver_name AS kept_name")


def with_kept_name(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add `kept_name`, which is null unless the driver name exactly matches a removed duplicate."""
    name_mapping = (
        duplicates.where("driver_name != kept_name")
        .select("driver_name", "kept_name")
        .distinct()
    )
    return lookup(df, name_mapping, ["driver_name"], spread_by=df.columns[0])


def replace_duplicate_names(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace each duplicate driver name with its canonical name."""
    renamed = with_kept_name(df, duplicates).withColumn(
        "driver_name", coalesce("kept_name", "driver_name")
    )
    return renamed.drop("kept_name")


def trim_overlaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim overlapping intervals, assigning each day to the row with the latest start date, then the highest id.

    Each remaining segment references its source row in `cut_from`. A row's first segment keeps its `id`, and
    later segments get new ids. Inverted intervals are left unchanged.
    """
    prioritized = df.selectExpr(
        "*", "true AS whole_table", "struct(start_date, id) AS claim"
    )
    flattened = flatten_intervals(prioritized, [*keys] or ["whole_table"], "claim")
    merged = merge_intervals(
        flattened.selectExpr("claim.id AS cut_from", "start_date", "end_date"),
        ["cut_from"],
    )
    segments = materialize(
        merged.selectExpr(
            "*", "start_date = min(start_date) OVER (PARTITION BY cut_from) AS is_first"
        )
    )

    new_segments = assign_ids(
        segments.where("NOT is_first"),
        "id",
        ["cut_from", "start_date"],
        after=last_id(df, "id"),
    )
    segments_with_ids = (
        segments.where("is_first").selectExpr("*", "cut_from AS id").union(new_segments)
    )
    attributes = df.drop("start_date", "end_date").withColumnRenamed("id", "cut_from")
    trimmed = lookup(segments_with_ids, attributes, ["cut_from"], "inner").select(
        *df.columns, "cut_from"
    )
    return trimmed.union(
        df.where(f"NOT {IS_NON_EMPTY}").selectExpr("*", "id AS cut_from")
    )


def count_overlapping_days(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the total interval length minus the number of days covered, which is 0 if nothing overlaps."""
    days_expr = "datediff(end_date, start_date) + 1"
    merged = merge_intervals(
        df.selectExpr("*", "true AS whole_table"), [*keys] or ["whole_table"]
    )
    lengths = (
        df.where(IS_NON_EMPTY)
        .selectExpr(f"{days_expr} AS days")
        .union(merged.selectExpr(f"-({days_expr})"))
    )
    return lengths.selectExpr("coalesce(sum(days), 0)").first()[0]


def log_removals(duplicates: DataFrame) -> DataFrame:
    old_values = _json(*(name for name in duplicates.columns if name != "kept_name"))
    log_exprs = (
        "'drivers'",
        "driver_id",
        "'removed'",
        old_values,
        _json("kept_name AS driver_name"),
    )
    return duplicates.selectExpr(*log_exprs).toDF(*LOG_COLUMNS)


def log_renames(spec: TableSpec, df: DataFrame, duplicates: DataFrame) -> DataFrame:
    renamed = with_kept_name(
        df.select(spec.id_column, "driver_name"), duplicates
    ).where("kept_name IS NOT NULL")
    log_exprs = (
        f"'{spec.name}'",
        spec.id_column,
        "'renamed'",
        _json("driver_name"),
        _json("kept_name AS driver_name"),
    )
    return renamed.selectExpr(*log_exprs).toDF(*LOG_COLUMNS)


def log_trims(spec: TableSpec, df: DataFrame, trimmed: DataFrame) -> DataFrame:
    """Return one log entry per trimmed or removed row, listing its remaining segments (at most one per day)."""
    segments = aggregate(
        trimmed,
        ["cut_from"],
        "sort_array(collect_list(struct(start_date, end_date, id))) AS pieces",
    )
    joined = lookup(df, segments.toDF("id", "pieces"), ["id"])
    changed = joined.where(
        "pieces IS DISTINCT FROM array(struct(start_date, end_date, id))"
    )
    log_exprs = (
        f"'{spec.name}'",
        "id",
        "if(pieces IS NULL, 'removed', 'cut')",
        _json(*df.columns),
        "to_json(pieces)",
    )
    return changed.selectExpr(*log_exprs).toDF(*LOG_COLUMNS)


def repair_adjustments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each load's single line `after` the repair with its line count and total payout `before` it."""
    previous_totals = aggregate(
        before,
        ["load_id"],
        "count(*) AS lines_before",
        "CAST(sum(final_total) AS decimal(28,2)) AS payout_before",
    )
    id_columns = "load_id", "driver_name", "statement_recipient", "statement_date"
    lines = after.select(
        *id_columns, "active_dispatch_rate", "active_fsc_rate", "final_total"
    )
    return lines.join(previous_totals.hint("merge"), "load_id", "left").selectExpr(
        "*",
        "CAST(coalesce(final_total, 0) - coalesce(payout_before, 0) AS decimal(28,2)) AS adjustment",
    )


def _json(*fields: str) -> str:
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"
