"""Rebuild conversations from a chat service's event log, and format them for training.

An event is a row (conv_id, seq, turn, kind, role, text). Events are applied in `seq` order, and each `kind`
acts on the message at `turn`:

message, edit  sets its text
delta          appends a streamed chunk to its text
regenerate     replaces its text, and discards all later turns, which followed the old reply
delete         removes it

A conversation is split into *parts* with a fixed number of turns, to distribute very long ones across tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from haulbook.llm.chat_template import ChatTemplate, Turn
from haulbook.llm.row_batches import map_rows
from haulbook.operators.joins import lookup
from haulbook.operators.numbering import number_rows
from haulbook.sources.scratch import materialize

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
"""Events with the same `seq` and `turn` are applied in this order."""

TURNS_PER_PART = 1024
_DISCARD_PART = "discard part"
_AUDIT_METRICS_DDL = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation part: `conv_id`, `part`, the formatted `text`, its `loss_spans`, and `n_parts`.

    Concatenating the `n_parts` texts in order gives the full conversation. Spans are end-exclusive code point
    offsets within their part.

    Identical events are treated as redeliveries and deduplicated. Ties on `seq` are broken by turn, kind, role
    and text, and a null `seq` sorts last. Events with a null turn, or an unknown or null kind, are ignored.
    Null text is treated as empty. A null role keeps the message's current role, which is initially empty.
    Events with a null `conv_id` form one conversation. Text is never truncated, extra columns are ignored, and
    an empty log produces no rows.
    """
    seq_expr = f"coalesce(seq, {2**63 - 1}) AS seq"
    valid_df = events.where(
        col("kind").isin(*EVENT_KINDS) & col("turn").isNotNull()
    ).selectExpr(
        "conv_id",
        f"turn div {turns_per_part} AS part",
        seq_expr,
        "turn",
        "kind",
        "role",
        "text",
    )
    sort_keys = [
        "seq",
        "turn",
        array_position(lit(list(EVENT_KINDS)), col("kind")),
        "role",
        "text",
    ]
    log_df = valid_df.unionByName(
        _build_control_events(valid_df), allowMissingColumns=True
    )
    log_df = log_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys
    )
    part_ddl = "part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>, n_parts bigint"
    return map_rows(
        log_df,
        partial(_format_parts, template),
        f"conv_id {dict(log_df.dtypes)['conv_id']}, {part_ddl}",
    )


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Convert a table of completed turns (conv_id, turn, role, text) to an event log with one `message` per row.

    Every row becomes a separate turn, including duplicates. A conversation whose turns are not consecutive from
    0 or 1 is renumbered from 1 in `turn` order, with ties broken by role and text, and null turns last. Only the
    text of those conversations is sorted.
    """
    df = turns.select("conv_id", "turn", "role", "text")
    is_consecutive = "count(DISTINCT turn) = count(*) AND min(turn) IN (0, 1) AND max(turn) = count(*) - int(min(turn) = 0)"
    checked_df = df.groupBy("conv_id").agg(expr(is_consecutive).alias("counts_up"))
    nonconsecutive_df = materialize(checked_df.where("NOT counts_up").select("conv_id"))

    def join_nonconsecutive(how: str) -> DataFrame:
        return lookup(
            df,
            nonconsecutive_df,
            ["conv_id"],
            how,
            spread_by="turn, text",
            null_safe=True,
        )

    numbered_df = join_nonconsecutive("left_anti").withColumn(
        "seq", col("turn").cast("long")
    )
    if not nonconsecutive_df.isEmpty():
        sort_keys = [asc_nulls_last(name) for name in ("turn", "role", "text")]
        numbered_df = numbered_df.unionByName(
            number_rows(join_nonconsecutive("left_semi"), ["conv_id"], sort_keys, "seq")
        )
    return numbered_df.selectExpr(
        "conv_id", "seq", "seq AS turn", "'message' AS kind", "role", "text"
    )


def audit_formatted(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return per-conversation metrics to reconcile with the source:

    n_turns, turns_sha256    count and digest of the turns, each hashed as role, line feed, text, line feed
    loss_chars, loss_sha256  length and digest of the unescaped text covered by the loss mask
    formatted_chars          length of the formatted text

    `parts` is evaluated once. Single-part conversations are audited map-side, so only their metrics are shuffled.
    Hashing is sequential, so the parts of a longer conversation are shuffled to one task and streamed one at a time.
    """
    df = parts.select("conv_id", "text", "loss_spans", "part", "n_parts")
    passthrough_ddl = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes[:-1])
    partial_audit_df = map_rows(
        df,
        partial(_audit_single_part, template),
        f"{passthrough_ddl}, figures struct<{_AUDIT_METRICS_DDL}>",
    )
    sorted_df = partial_audit_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_rows(
        sorted_df,
        partial(_audit_multi_part, template),
        f"conv_id {dict(df.dtypes)['conv_id']}, {_AUDIT_METRICS_DDL}",
    )


def _build_control_events(events: DataFrame) -> DataFrame:
    """Build a control event for each part of a multi-part conversation.

    It holds the part count, whether the part is the first, and the `seq` of the latest `regenerate` event in an
    earlier part, if any, which discards this part's messages up to that point.
    """
    regenerations_df = events.groupBy("conv_id", "part").agg(
        expr("max(seq) FILTER (WHERE kind = 'regenerate') AS seq")
    )
    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    discard_seq = F.max("seq").over(preceding_window)
    n_parts = count("*").over(conversation_window)
    is_start = count("*").over(preceding_window) == 0
    return regenerations_df.select(
        "conv_id",
        "part",
        discard_seq.alias("seq"),
        when(discard_seq.isNotNull(), _DISCARD_PART).alias("kind"),
        struct(n_parts.alias("n_parts"), is_start.alias("is_start")).alias("notice"),
    ).where("notice.n_parts > 1")


def _format_parts(template: ChatTemplate, events: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, part), part_events in groupby(events, itemgetter(0, 1)):
        turns, part_metadata = _apply_events(event for event, _ in groupby(part_events))
        yield conv_id, part, *template.render(
            turns, part_metadata["is_start"]
        ), part_metadata["n_parts"]


def _apply_events(events: Iterable[tuple]) -> tuple[list[Turn], dict]:
    """Apply the sorted events of one part. Only each message's current state is held in memory, not its history."""
    messages: dict[int, tuple[str, list[str]]] = {}
    part_metadata = {"n_parts": 1, "is_start": True}
    for *_, turn, kind, role, text, event_metadata in events:
        part_metadata = event_metadata or part_metadata
        if kind == _DISCARD_PART:
            messages.clear()
        elif kind == "delete":
            messages.pop(turn, None)
        elif kind is not None:
            if kind == "regenerate":
                messages = {
                    message_turn: message
                    for message_turn, message in messages.items()
                    if message_turn <= turn
                }
            old_role, chunks = messages.get(turn, ("", []))
            if kind != "delta":
                chunks = []
            chunks.append(text or "")
            messages[turn] = (old_role if role is None else role, chunks)
    return [
        (role, "".join(chunks)) for _, (role, chunks) in sorted(messages.items())
    ], part_metadata


def _audit_single_part(
    template: ChatTemplate, parts: Iterable[tuple]
) -> Iterator[tuple]:
    """Replace the text of each single-part conversation with its audit metrics."""
    for conv_id, formatted, loss_spans, part, n_parts in parts:
        if n_parts == 1:
            yield conv_id, None, None, part, _compute_audit_metrics(
                template, [(formatted, loss_spans)]
            )
        else:
            yield conv_id, formatted, loss_spans, part, None


def _audit_multi_part(
    template: ChatTemplate, parts: Iterable[tuple]
) -> Iterator[tuple]:
    for (conv_id, metrics), conversation in groupby(parts, itemgetter(0, -1)):
        yield conv_id, *(
            metrics.values()
            if metrics
            else _compute_audit_metrics(template, map(itemgetter(1, 2), conversation))
        )


def _compute_audit_metrics(template: ChatTemplate, parts: Iterable[tuple]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for formatted, loss_spans in parts:
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in loss_spans:
            loss_text = template.unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
