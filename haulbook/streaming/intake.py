"""Streaming jobs that ingest tickets and keep recipient balances in sync with the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.aggregates import AMOUNT_SUMS, AMOUNT_COLUMNS, aggregate
from haulbook.jobs.intake import Intake, last_load_id
from haulbook.plans.pricing import HOUSE_COMPANIES, PriceBook, statements
from haulbook.plans.repricing import BOOK_TABLES
from haulbook.plans.tickets import submitted_tickets
from haulbook.session import run_concurrently
from haulbook.sources.buckets import DEFAULT_NUM_BUCKETS
from haulbook.sources.changes import is_append_only_since, read_appends
from haulbook.sources.database import Database
from haulbook.sources.schemas import RAW_TICKETS, TICKET_PAYLOADS, TableSpec
from haulbook.sources.scratch import CachedResult
from haulbook.sources.stored import Progress, StoredTable
from haulbook.streaming.batches import (
    MicroBatch,
    merge_totals,
    deduplicate_stream,
    for_each_batch,
)
from haulbook.streaming.booking import StreamIntake

BALANCES = TableSpec(
    "balances",
    {
        "statement_recipient": "string",
        "tickets": "bigint",
        "line_count": "bigint",
        **dict.fromkeys(AMOUNT_COLUMNS, "decimal(28,2)"),
        "last_delivery": "date",
    },
)
_LAST_LOAD_ID_KEY = "last_load_id"
_LEDGER_VERSION_KEY = "ledger_version"


def stream_ingest(
    tickets: DataFrame,
    checkpoint: str,
    database: Database,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamingQuery:
    """Ingest a stream of raw tickets. They are deduplicated against the ledger, so batch replays are idempotent."""
    stream_intake = StreamIntake(
        Intake.of(database, RAW_TICKETS), f"{checkpoint}/ticket_numbers", buckets
    )
    return for_each_batch(
        tickets, checkpoint, lambda batch: stream_intake.admit(batch.rows), every
    )


def stream_dedup(
    tickets: DataFrame, checkpoint: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the first ticket per ticket number to `output`, for consumers with no ledger to deduplicate against."""
    output_table = StoredTable(tickets.sparkSession, output)
    deduplicated_df = deduplicate_stream(
        tickets.where("ticket_number IS NOT NULL"), "ticket_number"
    )
    return for_each_batch(
        deduplicated_df,
        checkpoint,
        lambda batch: batch.append_to(output_table, batch.rows),
        every,
    )


def stream_balances(
    payloads: DataFrame,
    checkpoint: str,
    database: Database,
    output: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamingQuery:
    """Ingest form submissions, and maintain in `output` each recipient's earnings since the stream first started.

    Balances are computed from the ledger rather than the batch: they store the last included load ID as a
    high-water mark and add all later loads. A failure between the two writes is therefore recovered on restart.
    The price book is built concurrently with ingestion, and cached until one of its source tables changes.
    """
    intake = Intake.of(database, TICKET_PAYLOADS)
    stream_intake = StreamIntake(intake, f"{checkpoint}/ticket_numbers", buckets)
    balances = StoredTable(database.spark, output, BALANCES)
    if not balances.version.number:
        balances.start_from([], _get_ledger_progress(intake.ledger))

    price_book_cache: CachedResult[PriceBook] = CachedResult()

    def get_price_book(batch: MicroBatch) -> PriceBook:
        versions = tuple(database.open(spec).version.number for spec in BOOK_TABLES)
        # Plain Parquet tables have no version for change detection, so they invalidate the cache on every batch.
        cache_key = versions if all(versions) else (*versions, batch.number)
        return price_book_cache.get(
            cache_key, lambda: PriceBook.read(database, exempt_companies).materialized()
        )

    def ingest_batch(batch: MicroBatch) -> None:
        stream_intake.admit(submitted_tickets(batch.rows))

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            database.spark, lambda step: step(batch), (ingest_batch, get_price_book)
        )
        _update_balances(balances, intake.ledger, get_price_book(batch))

    return for_each_batch(payloads, checkpoint, process_batch, every)


def _get_ledger_progress(ledger: StoredTable) -> Progress:
    return {
        _LAST_LOAD_ID_KEY: last_load_id(ledger),
        _LEDGER_VERSION_KEY: ledger.version.number,
    }


def _update_balances(
    balances: StoredTable, ledger: StoredTable, book: PriceBook
) -> None:
    processed_version = balances.progress[_LEDGER_VERSION_KEY]
    if processed_version == ledger.version.number:
        return
    new_versions = range(processed_version + 1, ledger.version.number + 1)
    loads_df = (
        read_appends(ledger, new_versions)
        if is_append_only_since(ledger, processed_version)
        else ledger.read()
    )
    new_loads_df = loads_df.where(f"load_id > {balances.progress[_LAST_LOAD_ID_KEY]}")
    # Each ticket number is booked only once, so distinct counts are additive across batches.
    earnings_df = aggregate(
        statements(new_loads_df, book),
        ["statement_recipient"],
        "count(DISTINCT ticket_number) AS tickets",
        "count(*) AS line_count",
        *AMOUNT_SUMS,
        "max(delivery_date) AS last_delivery",
    )
    agg_exprs = [
        "sum(tickets) AS tickets",
        "sum(line_count) AS line_count",
        "max(last_delivery) AS last_delivery",
    ]
    merge_totals(
        balances,
        earnings_df,
        ["statement_recipient"],
        [*agg_exprs, *AMOUNT_SUMS],
        _get_ledger_progress(ledger),
    )
