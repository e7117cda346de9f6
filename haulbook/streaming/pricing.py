"""Streaming jobs that price loads as they arrive.

Lines are priced with the price book supplied when the stream starts. Unlike the statements view, they do
not reflect later edits or corrections. `loads` is either a stream or the stored ledger, whose appends are streamed.
For lines and panels that reflect every change, see `priced_table`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulbook.operators.sizing import fits_broadcast
from haulbook.plans.pricing import (
    PRICING_INPUT_COLUMNS,
    STATEMENT_COLUMNS,
    PriceBook,
    priced_lines,
)
from haulbook.plans.reports import PANEL_KEYS, ROLLED_UP_TOTALS, panel_totals
from haulbook.sources.stored import StoredTable
from haulbook.streaming.batches import MicroBatch, merge_totals, for_each_batch


def stream_statements(
    loads: DataFrame | StoredTable,
    checkpoint: str,
    book: PriceBook,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Price incoming loads as of their delivery date and append their statement lines to `output`."""
    pricer = _LivePricing(book)

    def process_batch(batch: MicroBatch) -> None:
        lines_table = StoredTable(batch.rows.sparkSession, output)
        if not batch.is_in(lines_table):
            lines_table.append(
                pricer.lines(batch.rows).selectExpr(*STATEMENT_COLUMNS), batch.progress
            )

    return for_each_batch(loads, checkpoint, process_batch, every)


def stream_scorecards(
    loads: DataFrame | StoredTable,
    checkpoint: str,
    book: PriceBook,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the scorecard, month and route panels in `output`. Late data is never dropped."""
    pricer = _LivePricing(book)

    def process_batch(batch: MicroBatch) -> None:
        panels_table = StoredTable(batch.rows.sparkSession, output)
        if not batch.is_in(panels_table):
            merge_totals(
                panels_table,
                panel_totals(pricer.lines(batch.rows)),
                PANEL_KEYS,
                ROLLED_UP_TOTALS,
                batch.progress,
            )

    if isinstance(loads, DataFrame):
        # Select explicitly, since Spark cannot push column pruning from the batch function down to the stream.
        loads = loads.select(*PRICING_INPUT_COLUMNS)
    return for_each_batch(loads, checkpoint, process_batch, every)


class _LivePricing:
    """Prices micro-batches. Hot keys are detected once, from the first batch large enough to need salting."""

    def __init__(self, book: PriceBook):
        self._book = book.materialized()

    def lines(self, loads: DataFrame) -> DataFrame:
        has_large_lookup = not all(lookup.is_small for lookup in self._book.lookups)
        if (
            has_large_lookup
            and self._book.hot_keys is None
            and not fits_broadcast(loads)
        ):
            self._book = self._book.salted_for(loads)
        return priced_lines(loads, self._book)
