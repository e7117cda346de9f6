"""Streaming merge of price edits, which may arrive out of order, into the price tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.aggregates import aggregate
from haulbook.jobs.upkeep import LAST_NAMED_ID, quarantine_edits
from haulbook.operators.numbering import assign_ids
from haulbook.plans.edits import (
    check_price_edits,
    stack_price_tables,
    unstack_price_table,
)
from haulbook.session import run_concurrently
from haulbook.sources.database import Database
from haulbook.sources.schemas import STORED_SPECS, PRICE_EDITS, PRICE_TABLES, TableSpec
from haulbook.sources.scratch import materialize
from haulbook.sources.stored import StoredTable
from haulbook.streaming.batches import MicroBatch, for_each_batch

LIVE_PRICE_TABLES = tuple(STORED_SPECS[spec] for spec in PRICE_TABLES)


def stream_price_edits(
    edits: DataFrame, checkpoint: str, database: Database, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of edits into the database's price tables. The merge is idempotent.

    After each batch, the tables match the result of `merge_price_edits` on all edits so far, including ids. Use
    either this stream or that job for a given database, not both: each tracks applied edits separately.
    """

    def process_batch(batch: MicroBatch) -> None:
        merge_latest_edits(database, materialize(batch.rows))

    return for_each_batch(
        select_latest_edits(edits), checkpoint, process_batch, every, mode="update"
    )


def read_live_prices(database: Database) -> DataFrame:
    """Return the union of the three price tables maintained by the stream."""
    return stack_price_tables(
        {spec: database.read(spec) for spec in LIVE_PRICE_TABLES}, "new_edit_id"
    )


def select_latest_edits(edits: DataFrame) -> DataFrame:
    """Validate edits and return an update-mode stream of the edit with the highest `edit_id` per target row.

    Invalid edits and edits without a `row_id` are keyed by their own `edit_id`. Spark's state store holds the
    latest edit per key, so a batch looks up only its own keys and reads no other history.
    """
    validated_df = check_price_edits(edits)
    has_target = "problem IS NULL AND row_id IS NOT NULL"
    group_keys = (
        f"if({has_target}, price_table, NULL) AS edited_table",
        f"if({has_target}, row_id, edit_id) AS subject",
    )
    latest_edit_expr = (
        f"max_by(struct({', '.join(validated_df.columns)}), edit_id) AS edit"
    )
    return aggregate(validated_df, group_keys, latest_edit_expr).select("edit.*")


def merge_latest_edits(database: Database, edits: DataFrame) -> None:
    """Apply a materialized batch from `select_latest_edits` in one commit per table, and quarantine invalid edits."""
    valid_df = edits.where("problem IS NULL")
    max_row_ids = dict(aggregate(valid_df, ["price_table"], "max(row_id)").collect())

    def write_table(spec: TableSpec) -> None:
        if spec is PRICE_EDITS:
            quarantine_edits(database, spec, edits)
        else:
            table_edits_df = unstack_price_table(valid_df, spec, "edit_id", "edit_type")
            _merge_table(database.stored(spec), table_edits_df, max_row_ids[spec.name])

    run_concurrently(
        database.spark,
        write_table,
        [
            PRICE_EDITS,
            *(spec for spec in LIVE_PRICE_TABLES if spec.name in max_row_ids),
        ],
    )


def _merge_table(
    table: StoredTable, edits: DataFrame, max_edited_id: int | None
) -> None:
    """Merge edits into one price table, generating ids for rows inserted without one.

    Such rows are tracked by `new_edit_id` and numbered in that order, after the highest explicit id in the table
    or its edits. If an edit later uses a generated id, it refers to a different row and the generated ids shift up.
    """
    id_col = table.spec.id_column
    stored_df = table.read()
    max_stored_id = (
        stored_df.where("new_edit_id IS NULL").selectExpr(f"max({id_col})").first()[0]
    )
    max_explicit_ids = [
        x
        for x in (table.progress.get(LAST_NAMED_ID), max_stored_id, max_edited_id)
        if x is not None
    ]

    keyed_df = edits.where(f"{id_col} IS NOT NULL").selectExpr(
        "*", "bigint(NULL) AS new_edit_id"
    )
    inserts_df = (
        edits.where(f"{id_col} IS NULL")
        .withColumnRenamed("edit_id", "new_edit_id")
        .select(*stored_df.columns)
    )
    value_cols = ", ".join(name for name in stored_df.columns if name != id_col)
    all_inserts_df = aggregate(
        stored_df.where("new_edit_id IS NOT NULL").union(inserts_df),
        ["new_edit_id"],
        f"max({id_col}) AS old_id",
        f"max(struct({value_cols})) AS row",
    )
    numbered_df = assign_ids(
        all_inserts_df, id_col, ["new_edit_id"], after=max(max_explicit_ids, default=0)
    )
    reassigned_df = numbered_df.where(f"{id_col} IS DISTINCT FROM old_id")

    merge_keys_df = keyed_df.select(id_col, "new_edit_id").union(
        reassigned_df.select("old_id", "new_edit_id")
    )
    upserts_df = (
        keyed_df.where("edit_type = 'upsert'")
        .select(*stored_df.columns)
        .unionByName(reassigned_df.select(id_col, "row.*"))
    )
    table.merge(
        merge_keys_df, upserts_df, {LAST_NAMED_ID: max(max_explicit_ids, default=None)}
    )
