"""Incremental ticket booking whose cost scales with the micro-batch size rather than the ledger size."""

from pyspark.sql import DataFrame

from haulbook.jobs.intake import Intake
from haulbook.plans.names import Registry
from haulbook.sources.buckets import MOST_PROBES, BucketedKeyIndex
from haulbook.sources.changes import is_append_only_since, read_appends
from haulbook.sources.scratch import CachedResult

UNFILED_APPENDS = 32
"""Maximum number of unindexed ledger appends to scan directly. Beyond this, they are added to the index."""

_INDEXED_VERSION_KEY = "filed_ledger_version"


class StreamIntake:
    """Wraps an `Intake` with a per-version registry index and a `BucketedKeyIndex` of the ledger's ticket numbers.

    The ledger remains the source of truth for billing. The index at `location` is derived from it and records the
    ledger version it covers, so a failure between any two writes loses nothing. Corrections never change ticket
    numbers and leave the index valid; after a restore it is rebuilt.

    A batch of more than `MOST_PROBES` tickets would scan the whole index, so it is checked directly against the
    ledger. Such a batch also skips indexing the registry, unless the previous batch saw the same registry version.
    """

    def __init__(self, intake: Intake, location: str, buckets: int):
        self.intake = intake
        self._numbers = BucketedKeyIndex(
            intake.ledger.spark, location, "ticket_number", buckets
        )
        self._indexed: CachedResult[Registry] = CachedResult()
        self._last_registry: int | None = None

    def admit(self, tickets: DataFrame) -> DataFrame:
        self.intake.refresh()
        registry_unchanged = self._last_registry == self.intake.registry.version.number
        self._last_registry = self.intake.registry.version.number
        if tickets.count() <= MOST_PROBES:
            return self.intake.book(
                tickets, self._registry(), self._booked_numbers(tickets)
            )
        registry = (
            self._registry()
            if registry_unchanged
            else Registry.of(self.intake.matchable_drivers())
        )
        return self.intake.book(tickets, registry, self.intake.ledger.read())

    def _registry(self) -> Registry:
        version = self.intake.registry.version.number
        return self._indexed.get(
            version, lambda: Registry.of(self.intake.matchable_drivers()).indexed()
        )

    def _booked_numbers(self, tickets: DataFrame) -> DataFrame:
        """Return a subset of the ledger's ticket numbers that includes every match for `tickets`."""
        ledger, index = self.intake.ledger, self._numbers
        indexed_version = index.progress.get(_INDEXED_VERSION_KEY, 0)
        new_progress = {_INDEXED_VERSION_KEY: ledger.version.number}
        if not indexed_version or not is_append_only_since(
            ledger, indexed_version, "ticket_number"
        ):
            index.replace(index.entries(ledger.read()), new_progress)
        elif len(self._unfiled()) > UNFILED_APPENDS:
            index.append(
                index.entries(read_appends(ledger, self._unfiled())), new_progress
            )
        unindexed_df = read_appends(ledger, self._unfiled()).select("ticket_number")
        return index.probe(tickets).union(unindexed_df)

    def _unfiled(self) -> range:
        return range(
            self._numbers.progress[_INDEXED_VERSION_KEY] + 1,
            self.intake.ledger.version.number + 1,
        )
