"""Streaming sessionization without a watermark. Sessions stay in Spark's state store indefinitely.

Spark's built-in session windows either need a watermark, which drops late events, or emit all sessions in every
batch. This implementation emits only the sessions that a batch changes, however late its events are.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from haulbook.functions.aggregates import aggregate

_SESSION_FIELDS = ("began", "reached", "events")
_SESSION_SCHEMA = ", ".join(
    ["key string", *(f"{name} bigint" for name in _SESSION_FIELDS)]
)

_BATCH_TIMESTAMP_EXPR = "unix_micros(current_timestamp())"
"""Constant within a micro-batch. Spark reuses the same value when the batch is replayed."""


def stream_session_changes(
    events: DataFrame,
    key_col: str,
    time_col: str,
    gap_seconds: int,
    least_events: int = 1,
) -> DataFrame:
    """Return a changelog stream of the sessions that each batch retracts (`sign` -1) and adds (`sign` +1).

    A session is a sequence of at least `least_events` events with the same string `key_col`, at most `gap_seconds`
    apart. It has the columns `first_at`, `last_at` and `events`. Events are pre-aggregated into gap-sized time
    buckets before the shuffle, so a hot key does not overload one task and its state holds bucket counts instead
    of raw events. The stream must be written in update mode.
    """
    gap_micros = gap_seconds * 1_000_000

    def aggregate_buckets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["key", "slot"], use_threads=False)
            bucket_stats = grouped.aggregate(
                [("micros", "min"), ("micros", "max"), ("micros", "count")]
            )
            yield from bucket_stats.drop_columns("slot").rename_columns(
                ["key", *_SESSION_FIELDS]
            ).to_batches()

    event_times_df = events.selectExpr(
        f"{key_col} AS key", f"unix_micros({time_col}) AS micros"
    )
    buckets_df = event_times_df.selectExpr(
        "*", f"micros - pmod(micros, {max(gap_micros, 1)}) AS slot"
    ).mapInArrow(aggregate_buckets, _SESSION_SCHEMA)
    tagged_df = buckets_df.selectExpr(
        "key",
        f"struct({', '.join(_SESSION_FIELDS)}, {_BATCH_TIMESTAMP_EXPR} AS batch) AS piece",
    )
    state_df = aggregate(
        tagged_df,
        ["key"],
        "sort_array(collect_list(piece)) AS pieces",
        "sum(piece.events) AS total",
    )
    sessions_df = (
        state_df.where(f"total >= {least_events}")
        .selectExpr(
            "key",
            "pieces",
            f"filter(pieces, piece -> piece.batch != {_BATCH_TIMESTAMP_EXPR}) AS earlier",
        )
        .selectExpr(
            "key",
            *(
                f"{_build_session_merge_expr(name, gap_micros, least_events)} AS {name}"
                for name in ("earlier", "pieces")
            ),
        )
    )
    diff_expr = "explode(map(-1, array_except(earlier, pieces), 1, array_except(pieces, earlier))) AS (sign, changed)"
    changes_df = sessions_df.selectExpr("key", diff_expr).selectExpr(
        "key", "inline(changed)", "sign"
    )
    boundary_exprs = (
        "timestamp_micros(began) AS first_at",
        "timestamp_micros(reached) AS last_at",
    )
    return changes_df.selectExpr(f"key AS {key_col}", *boundary_exprs, "events", "sign")


def _build_session_merge_expr(
    buckets_col: str, gap_micros: int, least_events: int
) -> str:
    """Build a SQL expression that merges a sorted array of time buckets into sessions."""
    new_session = "named_struct('began', piece.began, 'reached', piece.reached, 'events', piece.events)"
    extended_session = (
        "named_struct('began', run.open.began, 'reached', greatest(run.open.reached, piece.reached), "
        "'events', run.open.events + piece.events)"
    )
    closed_sessions = f"if(run.open.events >= {least_events}, concat(run.closed, array(run.open)), run.closed)"
    merge_expr = (
        f"if(piece.began - run.open.reached <= {gap_micros}, "
        f"named_struct('closed', run.closed, 'open', {extended_session}), named_struct('closed', {closed_sessions}, 'open', {new_session}))"
    )
    session_type = f"struct<{', '.join(f'{name}: bigint' for name in _SESSION_FIELDS)}>"
    initial_state = f"CAST(struct(array(), NULL) AS struct<closed: array<{session_type}>, open: {session_type}>)"
    return f"aggregate({buckets_col}, {initial_state}, (run, piece) -> {merge_expr}, run -> {closed_sessions})"
