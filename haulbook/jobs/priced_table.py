"""A table of precomputed statement lines, partitioned by delivery month, for low-latency reads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.joins import lookup
from haulbook.plans.edits import ensure_unknown_driver
from haulbook.plans.pricing import HOUSE_COMPANIES, PriceBook, statements
from haulbook.plans.repricing import BOOK_TABLES, changed_loads
from haulbook.sources.changes import has_change_feed
from haulbook.sources.database import Database, Snapshot
from haulbook.sources.schemas import BILLING_TABLES, DRIVERS, LOADS, PRICE_TABLES
from haulbook.sources.scratch import CachedResult, materialize, scratch_scope
from haulbook.sources.stored import StoredTable

_MONTH = "trunc(delivery_date, 'month')"
_INITIAL_VERSIONS = {spec.name: 0 for spec in BILLING_TABLES}


class PricedTable:
    """A materialized view of the priced ledger, stored at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(
            spark, location, partition_by=("delivery_month", _MONTH)
        )
        self._book: CachedResult[PriceBook] = CachedResult()

    @scratch_scope()
    def rebuild(self, loads: DataFrame, book: PriceBook) -> None:
        """Price the whole ledger and overwrite the table."""
        self.table.replace(statements(loads, book), _INITIAL_VERSIONS)

    @scratch_scope()
    def refresh(
        self, loads: DataFrame, book: PriceBook, load_changes: DataFrame
    ) -> None:
        """Reprice only the loads whose `load_id` is in `load_changes`, and replace all their lines in one commit."""
        load_ids = load_changes.select("load_id")
        self.table.existing().merge(
            load_ids,
            statements(lookup(loads, load_ids, ["load_id"], "left_semi"), book),
            _INITIAL_VERSIONS,
        )

    @scratch_scope()
    def catch_up(
        self, database: Database, exempt_companies: Sequence[str] = HOUSE_COMPANIES
    ) -> None:
        """Sync the table with the current database snapshot, repricing only changed or affected loads.

        Lines are committed together with the versions of the five source tables, so the next call recovers from a
        failure at any point, and a call with no changes is a no-op. The whole ledger is priced on the first run or
        when change history is unavailable, such as after a restore. Unmatched loads are priced even if the registry
        lacks the driver `Unknown`.
        """
        previous = get_last_synced_snapshot(self.table, database)
        current = database.snapshot()
        if previous.versions == current.versions:
            return
        cache_key = (
            current.folder,
            *map(current.version_of, BOOK_TABLES),
            *exempt_companies,
        )
        book = self._book.get(
            cache_key, lambda: build_price_book_with_fallback(current, exempt_companies)
        )
        if not can_refresh_incrementally(previous, current):
            self.table.replace(statements(current.read(LOADS), book), current.versions)
            return

        load_changes = materialize(changed_loads(previous, current, with_fallback=True))
        retractions = load_changes.where("sign < 0")
        new_lines = statements(load_changes.where("sign > 0"), book)
        if affected_months := [
            month
            for (month,) in retractions.selectExpr(f"string({_MONTH})")
            .distinct()
            .collect()
        ]:
            self.table.merge(
                retractions.select("load_id"),
                new_lines,
                current.versions,
                within=affected_months,
            )
        else:
            self.table.append(new_lines, current.versions)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_month(self, day: date) -> DataFrame:
        """Read the lines delivered in the month of `day`, scanning only that partition."""
        return self.table.read_partitions([day.replace(day=1)])


def get_last_synced_snapshot(table: StoredTable, database: Database) -> Snapshot:
    """Return the snapshot of `database` at the source versions last committed with `table`."""
    table.refresh()
    return Snapshot(
        database.spark,
        database.folder,
        {name: table.progress.get(name, 0) for name in _INITIAL_VERSIONS},
    )


def build_price_book_with_fallback(
    snapshot: Snapshot, exempt_companies: Sequence[str]
) -> PriceBook:
    """Build a snapshot's price book, materialized for reuse across batches, adding the driver `Unknown` if missing."""
    drivers = ensure_unknown_driver(snapshot.read(DRIVERS))
    return PriceBook.of(
        drivers, *map(snapshot.read, PRICE_TABLES), exempt_companies
    ).materialized()


def can_refresh_incrementally(previous: Snapshot, current: Snapshot) -> bool:
    """Return whether the ledger's change feed and the previous registry and price versions are still available."""
    if not 0 < previous.version_of(LOADS) <= current.version_of(LOADS):
        return False
    changed_tables = (
        spec
        for spec in BOOK_TABLES
        if previous.version_of(spec) != current.version_of(spec)
    )
    has_feed = has_change_feed(
        current.stored(LOADS), previous.version_of(LOADS), current.version_of(LOADS)
    )
    return has_feed and all(map(previous.is_readable, changed_tables))
