"""Replay stored tables through a streaming job in batches, for backfills or testing."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulbook.sources.paths import SharedPath
from haulbook.sources.schemas import TableSpec
from haulbook.sources.scratch import scratch_folder
from haulbook.streaming.batches import read_inbox


def split_into_batches(
    df: DataFrame, spec: TableSpec, num_batches: int
) -> list[DataFrame]:
    """Split `df` into consecutive id ranges of roughly equal size. Some batches may be empty."""
    batch_number_expr = _build_batch_number_expr(
        _compute_batch_boundaries(df, spec, num_batches), spec
    )
    return [
        df.where(f"{batch_number_expr} = {batch_number}")
        for batch_number in range(num_batches)
    ]


def replay(
    feeds: Mapping[TableSpec, DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `feeds` as file streams through `start_query(*streams, checkpoint)`, in id ranges of roughly equal size.

    The query is restarted for each batch and runs until it is consumed, so every batch resumes from the checkpoint.
    """
    spark = next(iter(feeds.values())).sparkSession
    work_dir = scratch_folder(spark)
    input_dirs = {spec: scratch_folder(spark) for spec in feeds}
    for spec, df in feeds.items():
        boundaries = _compute_batch_boundaries(df, spec, num_batches)
        staging_dir = f"{work_dir}/{spec.name}"
        df.selectExpr(
            "*", f"{_build_batch_number_expr(boundaries, spec)} AS delivery"
        ).write.partitionBy("delivery").parquet(staging_dir)
        if not boundaries:
            # Replay an empty table as a single empty batch.
            df.limit(0).write.mode("ignore").parquet(f"{staging_dir}/delivery=0")
    for batch_number in range(num_batches):
        batch_paths = {
            spec: SharedPath(spark, f"{work_dir}/{spec.name}/delivery={batch_number}")
            for spec in feeds
        }
        if pending_specs := [spec for spec in feeds if batch_paths[spec].exists()]:
            for spec in pending_specs:
                batch_paths[spec].move_to(f"{input_dirs[spec]}/{batch_number}")
            start_query(
                *(read_inbox(spark, *source) for source in input_dirs.items()),
                f"{work_dir}/progress",
            ).awaitTermination()


def _compute_batch_boundaries(
    df: DataFrame, spec: TableSpec, num_batches: int
) -> list[int]:
    percentiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    return (
        df.selectExpr(
            f"approx_percentile({spec.id_column}, array({percentiles}), 100)"
        ).first()[0]
        or []
    )


def _build_batch_number_expr(boundaries: list[int], spec: TableSpec) -> str:
    return " + ".join(
        [
            "0",
            *(
                f"if({spec.id_column} > {boundary}, 1, 0)"
                for boundary in boundaries[:-1]
            ),
        ]
    )
