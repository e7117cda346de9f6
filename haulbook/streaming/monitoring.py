"""Streaming jobs that monitor the ticket feeds for invalid input and webhook retry loops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.parsing import parse_json_fields
from haulbook.plans.names import Registry
from haulbook.plans.tickets import feed_health
from haulbook.sources.schemas import TableSpec
from haulbook.sources.scratch import materialize
from haulbook.sources.stored import StoredTable
from haulbook.streaming.batches import (
    MicroBatch,
    merge_totals,
    deduplicate_stream,
    for_each_batch,
)
from haulbook.streaming.sessions import stream_session_changes

BURST_GAP_SECONDS = 600

BURSTS = TableSpec(
    "bursts",
    {
        "ticket_number": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "submissions": "bigint",
    },
)


def stream_feed_health(
    tickets: DataFrame,
    checkpoint: str,
    drivers: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of total, incomplete, unmatched and overdue tickets. Late data is never dropped."""
    hourly_table = StoredTable(tickets.sparkSession, output)
    registry = Registry.of(drivers).indexed()
    agg_exprs = [
        f"sum({name}) AS {name}"
        for name in ("tickets", "incomplete", "unmatched", "overdue")
    ]

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(hourly_table):
            merge_totals(
                hourly_table,
                feed_health(batch.rows, registry),
                ["hour_start"],
                agg_exprs,
                batch.progress,
            )

    return for_each_batch(tickets, checkpoint, process_batch, every)


def stream_retry_bursts(
    payloads: DataFrame,
    checkpoint: str,
    output: str,
    gap_seconds: int = BURST_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain retry bursts in `output`: distinct submissions of one ticket number, at most `gap_seconds` apart.

    A late submission can merge two existing bursts, so bursts are never finalized. Spark's state store holds the
    sessions per ticket number. Each batch appends new bursts and rewrites only the files containing changed ones.
    """
    bursts_table = StoredTable(payloads.sparkSession, output, BURSTS)
    submissions_df = payloads.select(
        "submission_id",
        "received_at",
        inline(array(parse_json_fields("payload", ["ticket_number"]))),
    ).where("ticket_number != ''")

    def process_batch(batch: MicroBatch) -> None:
        # Materialize replayed batches too, or the upstream stateful operators would not commit their state.
        changes_df = materialize(batch.rows.withColumnRenamed("events", "submissions"))
        if batch.is_in(bursts_table):
            return
        retracted_df = changes_df.where("sign < 0")
        added_df = changes_df.where("sign > 0").drop("sign")
        if retracted_df.isEmpty():
            bursts_table.append(added_df, batch.progress)
        else:
            bursts_table.merge(
                retracted_df.select("ticket_number", "first_at"),
                added_df,
                batch.progress,
            )

    deduplicated_df = deduplicate_stream(submissions_df, "submission_id")
    sessions_df = stream_session_changes(
        deduplicated_df, "ticket_number", "received_at", gap_seconds, least_events=2
    )
    return for_each_batch(sessions_df, checkpoint, process_batch, every, mode="update")
