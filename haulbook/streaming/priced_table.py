"""Incremental updates to priced loads and dashboard panels as the ledger, registry and prices change."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulbook.jobs.live_dashboard import LiveDashboard
from haulbook.jobs.priced_table import PricedTable
from haulbook.jobs.upkeep import merge_driver_edits
from haulbook.plans.pricing import HOUSE_COMPANIES
from haulbook.session import run_concurrently
from haulbook.sources.database import Database
from haulbook.sources.schemas import BILLING_TABLES, DRIVER_EDITS, LOADS
from haulbook.sources.scratch import materialize
from haulbook.streaming.batches import MicroBatch, for_each_batch, read_commits
from haulbook.streaming.price_edits import select_latest_edits, merge_latest_edits


def stream_ledger_changes(
    database: Database,
    checkpoint: str,
    output: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
    every: str | None = None,
) -> StreamingQuery:
    """Propagate the stored ledger's commits to the priced table at `output`.

    New loads are priced and appended. A corrected load's lines are retracted from its month's files and
    repriced, so the load may be added, removed or assigned to another recipient. Late data is never dropped.
    """
    priced_table = PricedTable(database.spark, output)
    commits_df = read_commits(database.stored(LOADS))
    return for_each_batch(
        commits_df,
        checkpoint,
        lambda _: priced_table.catch_up(database, exempt_companies),
        every,
    )


def stream_dashboard_changes(
    database: Database,
    checkpoint: str,
    output: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
    every: str | None = None,
) -> StreamingQuery:
    """Propagate commits on the five billing tables, from any writer, to the `LiveDashboard` at `output`."""
    dashboard = LiveDashboard(database.spark, output)
    commits_df = reduce(
        DataFrame.union,
        (read_commits(database.stored(spec)) for spec in BILLING_TABLES),
    )
    return for_each_batch(
        commits_df,
        checkpoint,
        lambda _: dashboard.catch_up(database, exempt_companies),
        every,
    )


def stream_repricing(
    price_edits: DataFrame,
    driver_edits: DataFrame,
    checkpoint: str,
    database: Database,
    output: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
    every: str | None = None,
) -> StreamingQuery:
    """Merge the price and driver edit streams into the database, and reprice the affected loads after each batch.

    Affected loads are found by diffing the stored tables against the last priced snapshot, not from the edits.
    A failure between merging and pricing therefore loses no updates, and a no-op edit triggers no repricing.
    """
    priced_table = PricedTable(database.spark, output)
    priced_table.catch_up(database, exempt_companies)
    merge_fns = {
        "prices": lambda edits_df: merge_latest_edits(database, edits_df),
        "registry": lambda edits_df: merge_driver_edits(
            database, edits_df.select(*DRIVER_EDITS.columns)
        ),
    }

    def process_batch(batch: MicroBatch) -> None:
        edits_df = materialize(batch.rows)
        sources = [
            source for (source,) in edits_df.select("source").distinct().collect()
        ]
        run_concurrently(
            database.spark,
            lambda source: merge_fns[source](edits_df.where(f"source = '{source}'")),
            sources,
        )
        priced_table.catch_up(database, exempt_companies)

    price_edits_df = select_latest_edits(price_edits).selectExpr(
        "*", "'prices' AS source"
    )
    all_edits_df = price_edits_df.unionByName(
        driver_edits.selectExpr("*", "'registry' AS source"), allowMissingColumns=True
    )
    return for_each_batch(all_edits_df, checkpoint, process_batch, every, mode="update")
