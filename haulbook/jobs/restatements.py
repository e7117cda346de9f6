"""Publish the restatement journal and read historical balances from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulbook.plans.pricing import HOUSE_COMPANIES
from haulbook.plans.restatements import OfficeWork, balances, restatements
from haulbook.sources.database import Database
from haulbook.sources.editions import get_current_edition_path, new_edition
from haulbook.sources.schemas import BILLING_TABLES, TableSpec
from haulbook.sources.scratch import scratch_scope

JOURNAL = TableSpec(
    "journal",
    {
        "book_month": "date",
        "statement_recipient": "string",
        "statement_month": "date",
        "line_count": "bigint",
        "payout": "decimal(28,2)",
        "lines_change": "bigint",
        "payout_change": "decimal(28,2)",
    },
)


@scratch_scope()
def publish_restatements(
    database: Database,
    work: OfficeWork,
    output: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
) -> DataFrame:
    """Write and return the journal, partitioned by book month. `database` must predate `work` and is not modified."""
    journal = restatements(
        {spec: database.read(spec) for spec in BILLING_TABLES}, work, exempt_companies
    )
    with new_edition(database.spark, output) as edition_dir:
        journal.hint("rebalance", "book_month").write.partitionBy("book_month").parquet(
            f"{edition_dir}/{JOURNAL.name}"
        )
    return read_restatements(database.spark, output)


def read_restatements(
    spark: SparkSession, output: str, month: date | None = None
) -> DataFrame:
    """Read the whole journal, or only the `book_month` partition containing the date `month`."""
    journal = spark.read.schema(JOURNAL.ddl).parquet(
        f"{get_current_edition_path(spark, output)}/{JOURNAL.name}"
    )
    entries = (
        journal.where(col("book_month") == month.replace(day=1)) if month else journal
    )
    return entries.select(*JOURNAL.columns)


def balances_as_of(spark: SparkSession, output: str, month: date) -> DataFrame:
    """Return the line count and payout per recipient and statement month, as of the end of `month`."""
    return balances(read_restatements(spark, output).where(col("book_month") <= month))
