"""Streaming conversion between Arrow batches and Python rows, for tasks that process sorted rows sequentially."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 512
_BYTES_PER_BATCH = 4 << 20


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows, converting between Arrow and Python objects in small batches."""
    return map_batches(df, lambda batches: func(to_rows(batches)), schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like `map_rows`, but `func` receives Arrow record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_batches(func(batches), arrow_schema), schema
    )


def to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                ),
                strict=True
            )


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if isinstance(value, str | bytes) else 64 for value in row
        )
        if buffer_size >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(map(list, zip(*buffer, strict=True))), schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer, strict=True))), schema)
