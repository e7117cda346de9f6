"""Helpers for aggregating and unpivoting with SQL expressions, and the sum expressions shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_COLUMNS = ("subtotal", "fsc_amount", "dispatch_fee_total", "final_total")


def exact_sum(column: str, digits: int = 28) -> str:
    """Return SQL that sums a column as `decimal(digits,2)`, aliased to the original column name."""
    return f"CAST(sum({column}) AS decimal({digits},2)) AS {column}"


AMOUNT_SUMS = tuple(map(exact_sum, AMOUNT_COLUMNS))
"""Each amount is summed independently, ignoring nulls, so the four totals may not reconcile."""

TONS_SUM = exact_sum("tons", digits=20)


def aggregate(
    df: DataFrame, group_keys: Sequence[Column | str], *measures: Column | str
) -> DataFrame:
    """Apply `groupBy(...).agg(...)`, accepting keys and measures as Columns or SQL strings."""

    def to_columns(exprs: Sequence[Column | str]) -> list[Column]:
        return [F.expr(expr) if isinstance(expr, str) else expr for expr in exprs]

    return df.groupBy(*to_columns(group_keys)).agg(*to_columns(measures))


def stack_expr(columns: Sequence[str], *rows: str) -> str:
    """Return SQL that unpivots one row into several. Each item in `rows` has comma-separated values for `columns`."""
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({', '.join(columns)})"
