"""Ingest tickets into the stored ledger.

The ledger is the source of truth for what has been billed. Each batch is written in one atomic append, so
ingestion is idempotent: rerunning a batch, after a success or a failure at any point, books each ticket once.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulbook.jobs.upkeep import merge_driver_edits
from haulbook.operators.numbering import last_id, sort_and_number
from haulbook.plans.checks import apply_defaults
from haulbook.plans.edits import check_driver_edits, missing_unknown_driver
from haulbook.plans.names import Registry
from haulbook.plans.registry_history import RegistryHistory
from haulbook.plans.tickets import clean_loads, submitted_tickets
from haulbook.session import run_concurrently
from haulbook.sources.database import Database, scan_table
from haulbook.sources.schemas import (
    DRIVERS,
    LEDGER,
    LOADS,
    RAW_TICKETS,
    TICKET_PAYLOADS,
    TableSpec,
)
from haulbook.sources.scratch import materialize
from haulbook.sources.stored import StoredTable

log = logging.getLogger(__name__)

_LAST_ID = "last_load_id"
_LAST_ID_VERSION = "last_load_id_version"
_FALLBACK_ID = "fallback_driver_id"


@dataclass(frozen=True)
class Intake:
    """The three stored tables used to ingest tickets, and the `feed` recorded as the source of their loads."""

    registry: StoredTable
    ledger: StoredTable
    quarantine: StoredTable
    feed: TableSpec = RAW_TICKETS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        registry: str,
        ledger: str,
        quarantine: str,
        feed: TableSpec,
    ) -> "Intake":
        return cls(
            StoredTable(spark, registry, DRIVERS).existing(),
            StoredTable(spark, ledger, LEDGER).existing(),
            StoredTable(spark, quarantine),
            feed,
        )

    @classmethod
    def of(cls, database: Database, feed: TableSpec) -> "Intake":
        return cls(
            database.stored(DRIVERS),
            database.stored(LOADS),
            database.quarantine(feed),
            feed,
        )

    def refresh(self) -> None:
        for table in (self.registry, self.ledger, self.quarantine):
            table.refresh()

    def admit(self, tickets: DataFrame) -> DataFrame:
        """Append a batch's accepted tickets, quarantine its rejected ones, and return every outcome."""
        self.refresh()
        return self.book(
            tickets, Registry.of(self.matchable_drivers()), self.ledger.read()
        )

    def book(
        self,
        tickets: DataFrame,
        drivers: Registry | RegistryHistory,
        booked_tickets: DataFrame,
    ) -> DataFrame:
        """Like `admit`, but the caller supplies `drivers` and the booked ticket numbers as of the last refresh.

        New loads are assigned consecutive IDs after the ledger's maximum, in arrival order.
        """
        outcomes = materialize(clean_loads(tickets, drivers, booked_tickets))
        counts = outcomes.selectExpr(
            "count(*) AS offered",
            "count_if(outcome = 'accepted') AS accepted",
            "count_if(outcome = 'rejected') AS rejected",
        ).first()

        def quarantine_rejected() -> None:
            if counts.rejected:
                raw_name_columns = {
                    "driver_name": col("raw_driver_name"),
                    "company_name": col("raw_company_name"),
                }
                rejected = outcomes.where("outcome = 'rejected'").withColumns(
                    raw_name_columns
                )
                self.quarantine.append_new(
                    rejected.selectExpr(*tickets.columns, "reason"), "ingest_seq"
                )

        def number_accepted() -> DataFrame:
            accepted = outcomes.where("outcome = 'accepted'").withColumn(
                "feed", lit(self.feed.name)
            )
            return sort_and_number(
                apply_defaults(accepted, LEDGER),
                "feed",
                ["ingest_seq"],
                "arrival",
                counts.accepted,
            )

        steps = (
            number_accepted,
            lambda: last_load_id(self.ledger),
            quarantine_rejected,
            self._add_fallback_driver,
        )
        new_loads, max_load_id, *_ = run_concurrently(
            tickets.sparkSession, lambda step: step(), steps
        )
        if counts.accepted:
            progress = {
                _LAST_ID: max_load_id + counts.accepted,
                _LAST_ID_VERSION: self.ledger.version.number + 1,
            }
            self.ledger.append(
                new_loads.withColumn("load_id", max_load_id + col("arrival")), progress
            )
        log.info(
            "Of %d tickets, %d were accepted and %d rejected.",
            counts.offered,
            counts.accepted,
            counts.rejected,
        )
        return outcomes

    def _add_fallback_driver(self) -> None:
        fallback = missing_unknown_driver(self.registry.read())
        if row := fallback.first():
            self.registry.append(fallback, {_FALLBACK_ID: row.driver_id})

    def matchable_drivers(self) -> DataFrame:
        """Return the registry without any fallback row added by intake, which must not affect later matching."""
        drivers = self.registry.read()
        fallback_id = self.registry.progress.get(_FALLBACK_ID)
        return (
            drivers
            if fallback_id is None
            else drivers.where(f"driver_id != {fallback_id}")
        )


def last_load_id(ledger: StoredTable) -> int:
    """Return the maximum load ID. Intake commits it with its rows, so only another job's write forces a scan."""
    if ledger.progress.get(_LAST_ID_VERSION) == ledger.version.number:
        return ledger.progress[_LAST_ID]
    return last_id(ledger.read(), "load_id")


def ingest_tickets(
    spark: SparkSession, feed: str, registry: str, ledger: str, quarantine: str
) -> DataFrame:
    """Ingest the raw tickets at `feed`, and return each ticket's outcome."""
    return Intake.at(spark, registry, ledger, quarantine, RAW_TICKETS).admit(
        scan_table(spark, RAW_TICKETS, feed)
    )


def ingest_payloads(
    spark: SparkSession, feed: str, registry: str, ledger: str, quarantine: str
) -> DataFrame:
    """Ingest the form submissions at `feed`, and return each outcome with the submission ID as `ingest_seq`."""
    intake = Intake.at(spark, registry, ledger, quarantine, TICKET_PAYLOADS)
    return intake.admit(submitted_tickets(scan_table(spark, TICKET_PAYLOADS, feed)))


def ingest_feed(database: Database, spec: TableSpec, feed: str) -> DataFrame:
    """Ingest a ticket or payload feed using the database's registry, ledger and quarantine tables."""
    ingest = {RAW_TICKETS: ingest_tickets, TICKET_PAYLOADS: ingest_payloads}[spec]
    quarantine = database.quarantine(spec).location
    return ingest(
        database.spark,
        feed,
        database.location(DRIVERS),
        database.location(LOADS),
        quarantine,
    )


def replay_booking_history(
    database: Database,
    initial_drivers: DataFrame,
    driver_edits: DataFrame,
    payloads: DataFrame,
) -> DataFrame:
    """Backfill past submissions with the names that live intake would have matched, and return every outcome.

    Each is matched against `initial_drivers` plus the `driver_edits` as of its submission time. All edits are merged
    into the stored registry first, so every booked driver exists. A rerun finds the tickets booked and is a no-op.
    """
    history = RegistryHistory.of(
        initial_drivers, materialize(check_driver_edits(driver_edits))
    )
    merge_driver_edits(database, driver_edits)
    intake = Intake.of(database, TICKET_PAYLOADS)
    return intake.book(
        submitted_tickets(payloads, "received_at"), history, intake.ledger.read()
    )
