"""Stored dashboard aggregates, updated incrementally by retracting old amounts when a load or price changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.aggregates import AMOUNT_COLUMNS, aggregate
from haulbook.jobs.priced_table import (
    build_price_book_with_fallback,
    can_refresh_incrementally,
    get_last_synced_snapshot,
)
from haulbook.operators.sizing import fits_broadcast
from haulbook.plans.pricing import HOUSE_COMPANIES, PriceBook, statements
from haulbook.plans.reports import DASHBOARD_KEYS, ROLLED_UP_TOTALS, dashboard_panels
from haulbook.plans.repricing import BOOK_TABLES, changed_loads
from haulbook.sources.changes import is_append_only_since
from haulbook.sources.database import Database, Snapshot
from haulbook.sources.schemas import LOADS
from haulbook.sources.scratch import CachedResult, materialize, scratch_scope
from haulbook.sources.stored import StoredTable

_SUM_COLUMNS = ("tons", *AMOUNT_COLUMNS)
_GROUP_KEYS = (*DASHBOARD_KEYS, "blanks")


class LiveDashboard:
    """A materialized view of `dashboard_panels`, stored at `location`.

    A sum alone cannot show whether its last non-null value was retracted, i.e. whether it is zero or null. Lines are
    therefore also grouped by `blanks`, a bitmask of their null amounts, and a group is dropped once it has no lines.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location)
        self._book: CachedResult[PriceBook] = CachedResult()

    @scratch_scope()
    def catch_up(
        self, database: Database, exempt_companies: Sequence[str] = HOUSE_COMPANIES
    ) -> None:
        """Subtract the changed loads' old rows at the previous prices, and add their new rows at the current prices.

        Totals are committed with their source versions, so each change is applied exactly once, even after a failure.
        As in `PricedTable`, the whole ledger is priced only on the first run or when change history is unavailable.
        """

        def compute_totals(loads: DataFrame, snapshot: Snapshot) -> DataFrame:
            cache_key = (
                snapshot.folder,
                *map(snapshot.version_of, BOOK_TABLES),
                *exempt_companies,
            )
            lines = statements(
                loads,
                self._book.get(
                    cache_key,
                    lambda: build_price_book_with_fallback(snapshot, exempt_companies),
                ),
            )
            null_mask = " + ".join(
                f"if({name} IS NULL, {1 << bit}, 0)"
                for bit, name in enumerate(_SUM_COLUMNS)
            )
            return dashboard_panels(
                lines.selectExpr("*", f"{null_mask} AS blanks"), per=["blanks"]
            )

        previous = get_last_synced_snapshot(self.table, database)
        current = database.snapshot()
        if previous.versions == current.versions:
            return
        if not can_refresh_incrementally(previous, current):
            self.table.replace(
                compute_totals(current.read(LOADS), current), current.versions
            )
            return

        load_changes = changed_loads(previous, current, with_fallback=True)
        if _is_append_only(previous, current):
            deltas = materialize(compute_totals(load_changes, current))
        else:
            load_changes = materialize(load_changes)
            negated_columns = (
                f"-{name} AS {name}" for name in ("loads", *_SUM_COLUMNS)
            )
            retractions = materialize(
                compute_totals(load_changes.where("sign < 0"), previous)
            ).selectExpr(*_GROUP_KEYS, *negated_columns)
            deltas = retractions.unionByName(
                materialize(compute_totals(load_changes.where("sign > 0"), current))
            )

        def apply_deltas(stored_totals: DataFrame) -> DataFrame:
            return aggregate(
                stored_totals.unionByName(deltas), _GROUP_KEYS, *ROLLED_UP_TOTALS
            ).where("loads != 0")

        if fits_broadcast(deltas):
            self.table.rewrite(
                deltas.select(*_GROUP_KEYS), apply_deltas, current.versions
            )
        else:
            # Totals are hash-distributed across files, so pruning on this many keys would skip almost no files.
            self.table.replace(apply_deltas(self.table.read()), current.versions)

    def read(self) -> DataFrame:
        return aggregate(self.table.read(), DASHBOARD_KEYS, *ROLLED_UP_TOTALS)


def _is_append_only(previous: Snapshot, current: Snapshot) -> bool:
    """Return whether the only changes are files appended to the ledger, so no retractions are needed."""
    prices_unchanged = all(
        previous.version_of(spec) == current.version_of(spec) for spec in BOOK_TABLES
    )
    return prices_unchanged and is_append_only_since(
        current.stored(LOADS), previous.version_of(LOADS)
    )
