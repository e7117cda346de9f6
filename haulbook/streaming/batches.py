"""Shared streaming utilities: file sources and exactly-once micro-batch sinks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.aggregates import aggregate
from haulbook.sources.changes import read_appends
from haulbook.sources.schemas import TableSpec
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.stored import Progress, StoredTable

_MAX_FILE_AGE = "36500d"
"""Without a long `maxFileAge`, Spark skips files that are a week older than the newest one."""


def read_inbox(
    spark: SparkSession, spec: TableSpec, input_dir: str, max_bytes: str | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `input_dir`, at most `max_bytes` per micro-batch."""
    options = {"recursiveFileLookup": True, "maxFileAge": _MAX_FILE_AGE}
    if max_bytes:
        options["maxBytesPerTrigger"] = max_bytes
    return spark.readStream.schema(spec.ddl).options(**options).parquet(input_dir)


def read_commits(table: StoredTable) -> DataFrame:
    """Stream the version `number` of each commit to a stored table."""
    options = {
        "wholetext": True,
        "pathGlobFilter": "*.json",
        "maxFileAge": _MAX_FILE_AGE,
        "maxFilesPerTrigger": 1000,
    }
    manifests_df = (
        table.spark.readStream.options(**options)
        .format("text")
        .load(f"{table.location}/_versions")
    )
    return manifests_df.selectExpr(
        "bigint(substring_index(_metadata.file_name, '.', 1)) AS number"
    )


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a failure, Spark replays the same rows with the same batch ID (`number`)."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> Progress:
        """The progress marker to commit atomically with the batch's rows."""
        return {self.stream_id: self.number}

    def is_in(self, table: StoredTable) -> bool:
        table.refresh()
        return table.progress.get(self.stream_id, -1) >= self.number

    def append_to(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows derived from this batch, unless an earlier attempt already committed them."""
        if self.is_in(table):
            # The batch must still be evaluated, or an upstream stateful operator would not commit its state.
            self.rows.write.format("noop").mode("append").save()
        else:
            table.append(df, self.progress)


def merge_totals(
    table: StoredTable,
    totals_df: DataFrame,
    key_columns: Sequence[str],
    agg_exprs: Sequence[str],
    progress: Progress,
) -> None:
    """Upsert `totals_df` into a table with one row per key, combining rows with the SQL aggregates `agg_exprs`."""
    if not table.version.paths:
        table.replace(totals_df, progress)
        return
    source_df = materialize(totals_df)
    table.rewrite(
        source_df.select(*key_columns),
        lambda target_df: aggregate(
            target_df.unionByName(source_df), key_columns, *agg_exprs
        ),
        progress,
    )


def for_each_batch(
    source: DataFrame | StoredTable,
    checkpoint: str,
    process_batch: Callable[[MicroBatch], object],
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query from its checkpoint. Without a `trigger_interval`, it processes the available input and stops.

    A `StoredTable` source emits its initial rows and then those of each committed append, each row exactly once.
    Files rewritten by a correction or orphaned by a failed job are ignored.
    """
    is_table_source = isinstance(source, StoredTable)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if is_table_source:
            batch_df = read_appends(
                source, [commit.number for commit in batch_df.collect()]
            )
        with scratch_scope():
            process_batch(MicroBatch(batch_df, f"stream {query_id}", batch_id))

    stream_df = read_commits(source) if is_table_source else source
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(run_batch).start()


def deduplicate_stream(stream_df: DataFrame, key_column: str) -> DataFrame:
    """Keep one row per key, from the first micro-batch that contains it. Keys never expire from the state store.

    Spark shuffles every row to its key's state partition. Duplicates are first dropped within each Arrow batch,
    so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_column]), value_set=batch[key_column])
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_column]
    )
