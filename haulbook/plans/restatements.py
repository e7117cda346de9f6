"""Point-in-time payouts for every past month end, and each month's restatements of earlier months.

To avoid pricing the ledger once per month, each load's history is split into spans of months in which neither the
load nor any applicable row changed, and is priced once per span. Its lines are added to the journal at the start of
a span and retracted at the end. The registry and price tables have one snapshot per *epoch*: the interval between
two consecutive months that contain an edit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, greatest, lit, size, year

from haulbook.functions.aggregates import aggregate, stack_expr
from haulbook.functions.dates import utc_date
from haulbook.operators.joins import Lookup, lookup
from haulbook.operators.numbering import assign_ids, last_id
from haulbook.plans import edits as rules
from haulbook.plans.edits import CORRECTABLE_FIELDS
from haulbook.plans.pricing import (
    HOUSE_COMPANIES,
    PRICING_INPUT_COLUMNS,
    PriceBook,
    priced_lines,
)
from haulbook.plans.repricing import match_loads_to_changes
from haulbook.sources.schemas import DRIVERS, LOADS, PRICE_TABLES, TableSpec
from haulbook.sources.scratch import materialize

GROUP_KEYS = ("statement_recipient", "statement_month")

_SPAN_KEYS = ("load_id", "since")


@dataclass(frozen=True)
class OfficeWork:
    """The corrections and edits made since the initial snapshot of the tables."""

    corrections: DataFrame
    driver_edits: DataFrame
    price_edits: DataFrame


def restatements(
    tables: Mapping[TableSpec, DataFrame],
    feeds: OfficeWork,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
) -> DataFrame:
    """Return the changed line counts and payouts per `book_month`, recipient and statement month.

    A book month includes the loads, corrections and edits timestamped in or before it, in UTC. Loads without a
    timestamp belong to the first month. A correction takes effect once it, its load and its driver are all known.
    """
    first_month = _first_month(tables[LOADS], feeds)
    driver_edits, price_edits = (
        materialize(
            checked.drop("row_json").withColumn("month", _epoch_month("edited_at"))
        ).where("problem IS NULL")
        for checked in (
            rules.check_driver_edits(feeds.driver_edits),
            rules.check_price_edits(feeds.price_edits),
        )
    )
    epochs = _Epochs.of(driver_edits, price_edits)
    drivers = materialize(rules.ensure_unknown_driver(tables[DRIVERS]))
    registry = materialize(_driver_versions(drivers, driver_edits, epochs))
    prices = materialize(
        _price_versions(
            {spec: tables[spec] for spec in PRICE_TABLES}, price_edits, epochs
        )
    )

    correction_spans = _correction_spans(
        feeds.corrections, drivers, driver_edits, first_month
    )
    spans = _load_spans(tables[LOADS], materialize(correction_spans), first_month)
    affected = match_loads_to_changes(
        spans,
        _split_by_table(*map(epochs.turning_points, (registry, prices)), "mark"),
        _SPAN_KEYS,
    )
    split_points = materialize(
        aggregate(affected, _SPAN_KEYS, "collect_list(mark) AS cuts")
    )
    pricing_spans = materialize(
        _split_spans(lookup(spans, split_points, _SPAN_KEYS)).withColumn(
            "epoch", epochs.of_month("since")
        )
    )

    snapshots = _split_by_table(
        *(materialize(epochs.spelled_out(versions)) for versions in (registry, prices)),
        "epoch",
    )
    book = PriceBook.of(*snapshots.values(), exempt_companies, per=["epoch"])
    return _build_journal(
        priced_lines(
            pricing_spans,
            replace(
                book, lookups=[*map(_deduplicate_across_epochs, book.lookups)]
            ).materialized(),
        )
    )


def balances(journal: DataFrame) -> DataFrame:
    """Sum the journal into a final line count and payout per recipient and statement month."""
    totals = (
        "sum(lines_change) AS line_count",
        "CAST(sum(payout_change) AS decimal(28,2)) AS payout",
    )
    return aggregate(journal, GROUP_KEYS, *totals).where("line_count > 0")


@dataclass(frozen=True)
class _Epochs:
    """Epoch 0 is the initial snapshot. Epoch `n` starts at the `n`th of the `months` that contain a valid edit."""

    months: Sequence[int]

    @classmethod
    def of(cls, *edits: DataFrame) -> "_Epochs":
        months = reduce(
            DataFrame.union, (df.select("month") for df in edits)
        ).distinct()
        return cls(sorted(month for (month,) in months.collect()))

    def of_month(self, month_column: str) -> Column:
        return size(
            F.filter(self._listed, lambda start_month: start_month <= col(month_column))
        )

    def versions(
        self,
        initial: DataFrame,
        edits: DataFrame,
        keys: Sequence[str],
        values: Sequence[str],
    ) -> DataFrame:
        """Return each row's versions, valid for epochs [`since`, `until`). The highest `edit_id` so far applies."""
        changelog = edits.withColumn("epoch", self.of_month("month")).unionByName(
            initial.selectExpr("*", "0 AS epoch", "'upsert' AS edit_type"),
            allowMissingColumns=True,
        )
        latest = aggregate(
            changelog,
            [*keys, "epoch"],
            f"max(struct(edit_id, edit_type, {', '.join(values)})) AS row",
        )
        window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY epoch)"
        # An edit that leaves `values` unchanged creates no new version, so it does not trigger repricing.
        state = f"struct({', '.join(f'row.{name}' for name in ('edit_type', *values))})"
        effective = latest.selectExpr(*keys, "epoch", f"max(row) {window} AS row")
        changes = effective.selectExpr(
            "*", f"lag({state}) {window} <=> {state} AS is_repeat"
        ).where("NOT is_repeat")
        until = f"lead(epoch, 1, {len(self.months) + 1}) {window} AS until"
        history = changes.selectExpr(*keys, "epoch AS since", until, "row")
        return history.where("row.edit_type IS DISTINCT FROM 'delete'").select(
            *keys, "since", "until", "row.*"
        )

    def spelled_out(self, versions: DataFrame) -> DataFrame:
        return versions.selectExpr("*", "explode(sequence(since, until - 1)) AS epoch")

    def turning_points(self, versions: DataFrame) -> DataFrame:
        """Return a row for each month in which an edit started or ended a version, with that month as `mark`."""
        boundaries = versions.selectExpr("*", "explode(array(since, until)) AS epoch")
        return boundaries.withColumn("mark", get(self._listed, col("epoch") - 1)).where(
            "mark IS NOT NULL"
        )

    @property
    def _listed(self) -> Column:
        return lit(list(self.months)).cast("array<int>")


def _epoch_month(timestamp: str) -> Column:
    """Return the number of months since January 1970, in UTC."""
    return (year(utc_date(timestamp)) - 1970) * 12 + F.month(utc_date(timestamp)) - 1


def _first_month(loads: DataFrame, feeds: OfficeWork) -> Column:
    edits = feeds.driver_edits.select("edited_at").union(
        feeds.price_edits.select("edited_at")
    )
    timestamps = (
        loads.select("created_at")
        .union(feeds.corrections.select("corrected_at"))
        .union(edits)
    )
    return lit(
        timestamps.selectExpr("min(created_at) AS earliest")
        .select(_epoch_month("earliest"))
        .first()[0]
    ).cast("int")


def _driver_versions(
    drivers: DataFrame, edits: DataFrame, epochs: _Epochs
) -> DataFrame:
    # Pricing only checks whether `driver_id` is null, so new drivers can share a placeholder id.
    edits_with_ids = lookup(
        edits,
        drivers.select("driver_name", "driver_id"),
        ["driver_name"],
        spread_by="edit_id",
    )
    return epochs.versions(
        drivers,
        edits_with_ids.fillna({"driver_id": 0}),
        ["driver_name", "driver_id"],
        ["statement_type"],
    )


def _price_versions(
    tables: Mapping[TableSpec, DataFrame], edits: DataFrame, epochs: _Epochs
) -> DataFrame:
    """Version the price rows. Inserts get ids once, after all existing ids; doing so monthly gives the same order."""
    initial = rules.stack_price_tables(tables)
    max_row_id = last_id(
        initial.select("row_id").union(edits.select("row_id")), "row_id"
    )
    inserts = assign_ids(
        edits.where("row_id IS NULL").drop("row_id"),
        "row_id",
        ["edit_id"],
        after=max_row_id,
    )
    edits_with_ids = edits.where("row_id IS NOT NULL").unionByName(inserts)
    return epochs.versions(
        initial, edits_with_ids, rules.PRICE_KEY, list(rules.PRICE_FIELDS)
    )


def _split_by_table(
    registry: DataFrame, prices: DataFrame, extra_column: str
) -> dict[TableSpec, DataFrame]:
    return {DRIVERS: registry} | {
        spec: rules.unstack_price_table(prices, spec, extra_column)
        for spec in PRICE_TABLES
    }


def _deduplicate_across_epochs(step: Lookup) -> Lookup:
    """Deduplicate lookup rows across epochs, collecting their epochs in an array. Duplicates within an epoch remain.

    The table then scales with the number of edits rather than months, and all spans of a load share their join keys.
    """
    values = [name for name in step.table.columns if name != "epoch"]
    row_counts = aggregate(
        step.table.repartition(*values), [*values, "epoch"], "count(*) AS _copies"
    )
    deduplicated = aggregate(
        row_counts, [*values, "_copies"], "sort_array(collect_list(epoch)) AS _epochs"
    )
    table = deduplicated.withColumn(
        "_copies", expr("explode(sequence(1, _copies))")
    ).drop("_copies")
    join_condition = f"array_contains(_epochs, epoch) AND ({step.where or 'true'})"
    return replace(
        step,
        table=table,
        on=[key for key in step.on if key != "epoch"],
        where=join_condition,
    )


def _correction_spans(
    corrections: DataFrame,
    drivers: DataFrame,
    driver_edits: DataFrame,
    first_month: Column,
) -> DataFrame:
    """Return each corrected load's month spans with the effective `new_` values. The first span may have none."""
    driver_months = driver_edits.select("driver_name", "month").union(
        drivers.select("driver_name", first_month)
    )
    registered = aggregate(driver_months, ["driver_name"], "min(month) AS registered")
    joined = lookup(corrections, registered, ["driver_name"], spread_by="correction_id")
    valid = joined.where("driver_name IS NULL OR registered IS NOT NULL")
    changelog = valid.withColumn(
        "since", greatest(_epoch_month("corrected_at"), "registered")
    ).unionByName(
        corrections.select("load_id", first_month.alias("since")),
        allowMissingColumns=True,
    )
    latest_exprs = (
        f"max(struct(correction_id, {field})) FILTER (WHERE {field} IS NOT NULL) AS {field}"
        for field in CORRECTABLE_FIELDS
    )
    window = "OVER (PARTITION BY load_id ORDER BY since)"
    effective_exprs = (
        f"(max({field}) {window}).{field} AS new_{field}"
        for field in CORRECTABLE_FIELDS
    )
    return aggregate(changelog, _SPAN_KEYS, *latest_exprs).selectExpr(
        *_SPAN_KEYS, f"lead(since) {window} AS until", *effective_exprs
    )


def _load_spans(
    loads: DataFrame, correction_spans: DataFrame, first_month: Column
) -> DataFrame:
    """Return each load's versions, valid for months [`since`, `until`). The current version has a null `until`."""
    since = greatest(coalesce(_epoch_month("created_at"), first_month), "since")
    corrected = {field: coalesce(f"new_{field}", field) for field in CORRECTABLE_FIELDS}
    spans = lookup(loads, correction_spans, ["load_id"]).withColumns(
        {**corrected, "since": since}
    )
    non_empty_spans = spans.where(
        "since IS NOT NULL AND (until IS NULL OR since < until)"
    )
    return non_empty_spans.select(
        *PRICING_INPUT_COLUMNS, "statement_date", "since", "until"
    )


def _split_spans(spans: DataFrame) -> DataFrame:
    split_points = "filter(coalesce(cuts, array()), month -> month > since AND (until IS NULL OR month < until))"
    return (
        spans.selectExpr(
            "*", f"sort_array(array_append({split_points}, since)) AS starts"
        )
        .selectExpr("* EXCEPT (since)", "posexplode(starts) AS (place, since)")
        .selectExpr(
            *PRICING_INPUT_COLUMNS,
            "statement_date",
            "since",
            "coalesce(get(starts, place + 1), until) AS until",
        )
    )


def _build_journal(lines: DataFrame) -> DataFrame:
    entries = lines.selectExpr(
        "statement_recipient",
        "trunc(statement_date, 'month') AS statement_month",
        "coalesce(final_total, 0) AS amount",
        stack_expr(["month", "sign"], "since, 1", "until, -1"),
    ).where("month IS NOT NULL")
    changes = aggregate(
        entries,
        ["month", *GROUP_KEYS],
        "sum(sign) AS lines_change",
        "sum(sign * amount) AS moved",
    )
    running_window = f"OVER (PARTITION BY {', '.join(GROUP_KEYS)} ORDER BY month)"
    return changes.where("lines_change != 0 OR moved != 0").selectExpr(
        "add_months(DATE '1970-01-01', month) AS book_month",
        *GROUP_KEYS,
        f"sum(lines_change) {running_window} AS line_count",
        f"CAST(sum(moved) {running_window} AS decimal(28,2)) AS payout",
        "lines_change",
        "CAST(moved AS decimal(28,2)) AS payout_change",
    )
