"""Row numbers, ranks and running totals over groups too large for one task.

A window function sends a whole group to one task. These operators range-partition the rows instead,
so that a large group spans many partitions, and offset each partition by the group's preceding rows.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    count_if,
    desc,
    expr,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType

from haulbook.operators.joins import lookup
from haulbook.operators.sizing import BYTES_WORTH_A_TASK, input_bytes
from haulbook.sources.scratch import materialize

Order = Sequence[Column | str]

_PARTITION_ID_STRIDE = 2**33
"""`monotonically_increasing_id` stores the row index within a partition in its low 33 bits."""

_SAMPLES_PER_PARTITION = 60


def _sort_into_partitions(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Sort the rows, add their partition id and position, and materialize them so retries cannot change either."""
    sorted_df = df.orderBy(*keys, *order).selectExpr(
        "*",
        "spark_partition_id() AS sort_slice",
        "monotonically_increasing_id() AS sort_place",
    )
    return materialize(sorted_df)


def _preceding_partitions_window(keys: Sequence[str]) -> Window:
    """Return a window over a group's preceding partition summaries, at most one per shuffle partition."""
    return (
        Window.partitionBy(*keys)
        .orderBy("sort_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add column `name` with the 1-based row number by `order` within each group of `keys`, or over all rows."""
    sorted_df = _sort_into_partitions(df, keys, order)
    stats = sorted_df.groupBy("sort_slice", *keys).agg(
        expr("count(*) AS _rows"), expr("min(sort_place) AS _top")
    )
    offset = coalesce(
        F.sum("_rows").over(_preceding_partitions_window(keys)), lit(0)
    ) + expr("1 - _top")
    offsets = stats.select("sort_slice", *keys, offset.alias("sort_shift"))
    with_offsets = lookup(
        sorted_df, offsets, ["sort_slice", *keys], "inner", null_safe=True
    )
    return with_offsets.selectExpr(*df.columns, f"sort_place + sort_shift AS {name}")


def sort_and_number(
    table: DataFrame,
    key: str,
    order: Sequence[str],
    name: str,
    row_count: int | None = None,
) -> DataFrame:
    """Sort a materialized table by `key` and `order`, and add column `name` with the 1-based row number per `key`.

    Unlike with `number_rows`, the result is sorted across and within partitions, so it can be written directly.
    The rows are shuffled and sorted once; earlier passes read only the sort columns. Pass `row_count` if it is
    known, to avoid a count.
    """
    dtypes = dict(table.dtypes)
    # Python dates end at the year 9999, so partition bounds store dates as days since the epoch.
    sort_key = struct(
        *(
            unix_date(col).alias(col) if dtypes[col] == "date" else col
            for col in (key, *order)
        )
    )
    sort_keys_df = table.select(sort_key.alias("place")).select("place.*")
    bounds = _sample_partition_bounds(sort_keys_df, row_count)
    bounds_array = array(
        *(struct(*map(lit, bound)).cast(sort_keys_df.schema) for bound in bounds)
    )
    bounds_array = bounds_array.cast(ArrayType(sort_keys_df.schema))

    def bisect(low: Column, step: Column) -> Column:
        return when(
            get(bounds_array, low + step - 1) <= sort_key, low + step
        ).otherwise(low)

    steps = [2**power for power in reversed(range(max(len(bounds), 1).bit_length()))]
    assigned_df = table.withColumn("sort_slice", aggregate(lit(steps), lit(0), bisect))
    partition_id = F.col("sort_slice")
    spans_lower, spans_upper = (
        F.col(key).eqNullSafe(get(bounds_array, i)[key])
        for i in (partition_id - 1, partition_id)
    )

    # Collects one row per partition: its row count for the group that spans its upper bound.
    boundary_counts = (
        dict(assigned_df.groupBy(partition_id).agg(count_if(spans_upper)).collect())
        if bounds
        else {}
    )
    offsets = [0]
    for i, bound in enumerate(bounds):
        spans_partition = i > 0 and bound[key] == bounds[i - 1][key]
        offsets.append(
            boundary_counts.get(i, 0) + (offsets[-1] if spans_partition else 0)
        )

    offset = when(spans_lower, lit(offsets)[partition_id]).otherwise(0).cast("long")
    local_row_number = row_number().over(
        Window.partitionBy(partition_id, key).orderBy(*order)
    )
    return assigned_df.repartitionById(len(offsets), partition_id).select(
        *table.columns, (offset + local_row_number).alias(name)
    )


def _sample_partition_bounds(
    sort_keys_df: DataFrame, row_count: int | None
) -> list[Row]:
    """Sample the sort keys and return sorted bounds for evenly sized ranges, at most one per shuffle partition."""
    shuffle_partitions = int(
        sort_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        shuffle_partitions, ceil(input_bytes(sort_keys_df) / BYTES_WORTH_A_TASK)
    )
    if num_partitions <= 1:
        return []
    sample_size = _SAMPLES_PER_PARTITION * num_partitions
    sample_df = sort_keys_df.sample(
        sample_size
        / max(sort_keys_df.count() if row_count is None else row_count, sample_size),
        seed=0,
    )
    samples = sample_df.agg(sort_array(collect_list(struct("*")))).first()[0]
    return (
        [samples[len(samples) * i // num_partitions] for i in range(1, num_partitions)]
        if samples
        else []
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_break: str, name: str
) -> DataFrame:
    """Add column `name` with the descending rank: 1 plus the number of rows in the group with a greater `value_col`.

    `tie_break` does not change the rank. It lets a long run of equal values span several partitions.
    """
    numbered = number_rows(df, keys, [desc(value_col), tie_break], "row_place")
    ranks = numbered.groupBy(*keys, value_col).agg(expr(f"min(row_place) AS {name}"))
    ranked = lookup(
        numbered,
        ranks,
        [*keys, value_col],
        "inner",
        spread_by="row_place",
        null_safe=True,
    )
    return ranked.drop("row_place")


def last_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in use, or 0 for an empty table."""
    return df.selectExpr(f"coalesce(max({id_col}), 0)").first()[0]


def assign_ids(df: DataFrame, name: str, order: Order, after: int) -> DataFrame:
    """Add column `name` with consecutive ids in `order`, starting at `after + 1`."""
    sorted_df = _sort_into_partitions(df, [], order)
    # Collects only one row per shuffle partition.
    row_counts = dict(sorted_df.groupBy("sort_slice").count().collect())
    start_ids = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    start_id_expr = (
        f"array({', '.join(f'{start_id}L' for start_id in start_ids)})[sort_slice]"
    )
    return sorted_df.selectExpr(
        *df.columns, f"{start_id_expr} + sort_place % {_PARTITION_ID_STRIDE} AS {name}"
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, totals: Mapping[str, str]
) -> DataFrame:
    """For each `name: column` in `totals`, add the column's running sum per group, including the current row."""
    return _running_aggregate(
        df,
        keys,
        order,
        totals,
        F.sum,
        lambda local, prior: coalesce(local + prior, local, prior),
    )


def running_maxima(
    df: DataFrame, keys: Sequence[str], order: Order, maxima: Mapping[str, str]
) -> DataFrame:
    """For each `name: column` in `maxima`, add the column's running maximum per group, including the current row."""
    return _running_aggregate(df, keys, order, maxima, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    outputs: Mapping[str, str],
    fold: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sorted_df = _sort_into_partitions(df, keys, order)
    partial_aggs = sorted_df.groupBy("sort_slice", *keys).agg(
        *(fold(col).alias(name) for name, col in outputs.items())
    )
    prior_aggs = partial_aggs.select(
        "sort_slice",
        *keys,
        *(
            fold(name).over(_preceding_partitions_window(keys)).alias(f"{name}_before")
            for name in outputs
        ),
    ).dropna(how="all", subset=[f"{name}_before" for name in outputs])

    local_window = Window.partitionBy("sort_slice", *keys).orderBy("sort_place")
    with_local_aggs = sorted_df.withColumns(
        {name: fold(col).over(local_window) for name, col in outputs.items()}
    )
    return lookup(
        with_local_aggs, prior_aggs, ["sort_slice", *keys], null_safe=True
    ).select(
        *df.columns,
        *(
            combine(F.col(name), F.col(f"{name}_before")).alias(name)
            for name in outputs
        ),
    )
