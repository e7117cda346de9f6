"""Column expressions shared by several corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC32 of its ID. Null IDs are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(False))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows that share an ID."""
    columns = [df["`{}`".format(name.replace("`", "``"))] for name in df.columns]
    return xxhash64(
        *(
            expr
            for column in columns
            for expr in (column.isNull(), column.cast("string"))
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for each array element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def combine_at_stride(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan_array(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, combine_at_stride)

    return bind(values, scan_array)
