"""End-to-end billing cycle, from form submissions to monthly payouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulbook.jobs.intake import ingest_feed
from haulbook.plans.pricing import HOUSE_COMPANIES, PriceBook, priced_lines
from haulbook.plans.statements import monthly_payouts
from haulbook.sources.database import Database
from haulbook.sources.schemas import LOADS, TICKET_PAYLOADS
from haulbook.sources.scratch import scratch_scope
from haulbook.sources.stored import StoredTable


@scratch_scope()
def run_billing_cycle(
    database: Database,
    feed: str,
    output: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
) -> DataFrame:
    """Ingest the submissions at `feed`, price the updated ledger, and overwrite the payout table at `output`.

    Payouts are computed only from the stored ledger, so a run that fails after ingestion can be
    completed by rerunning it. `new_lines` counts the lines for loads ingested from form submissions.
    """
    ingest_feed(database, TICKET_PAYLOADS, feed)
    ledger = (
        database.stored(LOADS)
        .read()
        .selectExpr("*", f"feed <=> '{TICKET_PAYLOADS.name}' AS is_new")
    )
    payouts = StoredTable(database.spark, output)
    payouts.replace(
        monthly_payouts(
            priced_lines(ledger, PriceBook.read(database, exempt_companies))
        )
    )
    return payouts.read()
