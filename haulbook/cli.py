"""Command-line interface: `python -m haulbook DATABASE COMMAND ...`.

Each function decorated with `@command` is a subcommand. Its parameters after the first become CLI arguments:
positional if they have no default, options otherwise.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from haulbook.jobs import (
    closing,
    clustering,
    delivery,
    restatements,
    statement_files,
    table_files,
    upkeep,
)
from haulbook.jobs.billing_cycle import run_billing_cycle
from haulbook.jobs.dashboard import (
    answer_windows,
    refresh_dashboard,
    build_window_request,
)
from haulbook.jobs.intake import ingest_feed, replay_booking_history
from haulbook.jobs.priced_table import PricedTable
from haulbook.jobs.repair import repair_double_billing
from haulbook.jobs.statement_archive import StatementArchive
from haulbook.plans.pricing import (
    HOUSE_COMPANIES,
    PriceBook,
    read_statements,
    statements,
)
from haulbook.plans.reports import DATE_COLUMNS, apply_dashboard_filters
from haulbook.plans.restatements import OfficeWork
from haulbook.plans.statements import TRUCK_PREFIX
from haulbook.queries.catalog import QUERIES
from haulbook.session import build_session
from haulbook.sources import schemas
from haulbook.sources.buckets import DEFAULT_NUM_BUCKETS
from haulbook.sources.database import Database, read_tables, scan_table
from haulbook.sources.editions import get_current_edition_path
from haulbook.sources.stored import StoredTable
from haulbook.sources.text_files import FORMATS
from haulbook.streaming import intake, monitoring, price_edits, pricing
from haulbook.streaming.batches import read_inbox
from haulbook.streaming.priced_table import (
    stream_dashboard_changes,
    stream_ledger_changes,
    stream_repricing,
)

STREAMS = {
    "tickets": (schemas.RAW_TICKETS, intake.stream_ingest),
    "dedup": (schemas.RAW_TICKETS, intake.stream_dedup),
    "balances": (schemas.TICKET_PAYLOADS, intake.stream_balances),
    "statements": (schemas.LOADS, pricing.stream_statements),
    "scorecards": (schemas.LOADS, pricing.stream_scorecards),
    "price-edits": (schemas.PRICE_EDITS, price_edits.stream_price_edits),
    "feed-health": (schemas.RAW_TICKETS, monitoring.stream_feed_health),
    "retry-bursts": (schemas.TICKET_PAYLOADS, monitoring.stream_retry_bursts),
}
_CHOICES = {
    "query_name": list(QUERIES),
    "stream_name": list(STREAMS),
    "live_name": [name for name, (feed, _) in STREAMS.items() if feed is schemas.LOADS],
    "file_format": FORMATS,
    "date_column": DATE_COLUMNS,
}
_COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS.append(function)
    return function


@dataclass(frozen=True)
class Run:
    """Execution context passed to every command."""

    database: Database
    exempt_companies: Sequence[str]

    def feed(self, spec: schemas.TableSpec, location: str) -> DataFrame:
        return scan_table(self.database.spark, spec, location)

    def loads(self) -> DataFrame:
        return self.database.read(schemas.LOADS)

    def book(self) -> PriceBook:
        return PriceBook.read(self.database, self.exempt_companies)

    def lines(self) -> DataFrame:
        return read_statements(self.database, self.exempt_companies)

    def deliver(self, df: DataFrame, output: str | None) -> None:
        if output:
            StoredTable(self.database.spark, output).replace(df)
        else:
            df.show(truncate=40)


@command
def create(run: Run, source: str | None = None) -> None:
    """Create the billing tables, either empty or from a directory of Parquet tables."""
    run.database.create(Database(run.database.spark, source) if source else None)


@command
def ingest_tickets(run: Run, feed: str) -> None:
    """Ingest raw tickets into the ledger."""
    ingest_feed(run.database, schemas.RAW_TICKETS, feed)


@command
def ingest_payloads(run: Run, feed: str) -> None:
    """Ingest form submissions into the ledger."""
    ingest_feed(run.database, schemas.TICKET_PAYLOADS, feed)


@command
def billing_cycle(run: Run, feed: str, output: str) -> None:
    """Ingest form submissions and write monthly payouts per recipient."""
    run_billing_cycle(run.database, feed, output, run.exempt_companies)


@command
def replay_history(
    run: Run, opening_drivers: str, driver_edits: str, payloads: str
) -> None:
    """Backfill form submissions, matching each against the driver registry as of its arrival time."""
    specs = schemas.DRIVERS, schemas.DRIVER_EDITS, schemas.TICKET_PAYLOADS
    replay_booking_history(
        run.database, *map(run.feed, specs, (opening_drivers, driver_edits, payloads))
    )


@command
def close(run: Run, feeds: str, output: str) -> None:
    """Apply the edits, corrections and tickets in a feed directory, and break down each recipient's payout change."""
    pending_feeds = dict(
        zip(
            closing.FEEDS,
            read_tables(run.database.spark, feeds, *closing.FEEDS),
            strict=True,
        )
    )
    closing.close_books(run.database, pending_feeds, output, run.exempt_companies)


@command
def repair(run: Run, output: str) -> None:
    """Merge duplicate drivers and trim overlapping surcharges and fees so that no load is paid twice."""
    repair_double_billing(run.database, output, run.exempt_companies)


@command
def restate(run: Run, feeds: str, output: str) -> None:
    """Write a journal of monthly payout restatements from late loads and a directory of corrections and edits."""
    specs = schemas.LOAD_CORRECTIONS, schemas.DRIVER_EDITS, schemas.PRICE_EDITS
    change_feeds = OfficeWork(*read_tables(run.database.spark, feeds, *specs))
    restatements.publish_restatements(
        run.database, change_feeds, output, run.exempt_companies
    )


@command
def balances(run: Run, journal: str, month_end: str, output: str | None = None) -> None:
    """Show or save all balances as of a month end, computed from a restatement journal."""
    run.deliver(
        restatements.balances_as_of(
            run.database.spark, journal, date.fromisoformat(month_end)
        ),
        output,
    )


@command
def merge_drivers(run: Run, feed: str) -> None:
    """Merge edits into the driver registry."""
    upkeep.merge_driver_edits(run.database, run.feed(schemas.DRIVER_EDITS, feed))


@command
def merge_prices(run: Run, feed: str) -> None:
    """Merge edits into the rate, fuel surcharge and dispatch fee tables."""
    upkeep.merge_price_edits(run.database, run.feed(schemas.PRICE_EDITS, feed))


@command
def correct_loads(run: Run, feed: str, priced_table: str | None = None) -> None:
    """Merge load corrections into the ledger, and refresh a priced table if one is given."""
    changes = upkeep.apply_load_corrections(
        run.database, run.feed(schemas.LOAD_CORRECTIONS, feed)
    )
    if priced_table:
        PricedTable(run.database.spark, priced_table).refresh(
            run.loads(), run.book(), changes
        )


@command
def rematch(run: Run) -> None:
    """Release queued loads whose manually entered names now match a driver."""
    upkeep.release_unknown_loads(run.database)


@command
def price(run: Run, output: str) -> None:
    """Write the full priced ledger, partitioned by delivery month."""
    PricedTable(run.database.spark, output).rebuild(run.loads(), run.book())


@command
def statement(
    run: Run,
    output: str,
    recipient: str | None = None,
    start: str | None = None,
    end: str | None = None,
    truck_prefix: str = TRUCK_PREFIX,
) -> None:
    """Write one recipient's statement as CSV, and print the output directory."""
    statement_files.generate_statement(
        run.loads(), run.book(), output, recipient, start, end, truck_prefix
    )
    print(get_current_edition_path(run.database.spark, output))


@command
def export(
    run: Run,
    output: str,
    start: str | None = None,
    end: str | None = None,
    truck_prefix: str = TRUCK_PREFIX,
) -> None:
    """Write all recipients' statements as CSV, and print the output directory."""
    statement_files.export_statements(
        run.loads(), run.book(), output, start, end, truck_prefix
    )
    print(get_current_edition_path(run.database.spark, output))


@command
def deliver(
    run: Run,
    output: str,
    start: str | None = None,
    end: str | None = None,
    truck_prefix: str = TRUCK_PREFIX,
) -> None:
    """Write a statement document for each recipient, plus a manifest."""
    delivery.deliver_statements(
        run.loads(), run.book(), output, start, end, truck_prefix
    )


@command
def fetch(run: Run, delivered: str, recipient: str) -> None:
    """Show the first rows and the totals of one recipient's delivered statement."""
    for df in delivery.fetch_statement(
        run.database.spark, delivered, recipient
    ).values():
        run.deliver(df, None)


@command
def reissue(
    run: Run,
    archive: str,
    start: str | None = None,
    end: str | None = None,
    truck_prefix: str = TRUCK_PREFIX,
) -> None:
    """Archive statements that changed since their last revision, and show the affected recipients."""
    statement_archive = StatementArchive(run.database.spark, archive)
    if issue := statement_archive.catch_up(
        run.database, start, end, truck_prefix, run.exempt_companies
    ):
        run.deliver(statement_archive.register().where(f"issue = {issue}"), None)


@command
def amendments(
    run: Run,
    archive: str,
    recipient: str,
    revision: str | None = None,
    output: str | None = None,
) -> None:
    """Show or save the lines removed and added by a revision of a recipient's statement (default: the latest)."""
    statement_archive = StatementArchive(run.database.spark, archive)
    run.deliver(
        statement_archive.amendments(recipient, int(revision) if revision else None),
        output,
    )


@command
def answer_requests(
    run: Run, feed: str, output: str, truck_prefix: str = TRUCK_PREFIX
) -> None:
    """Write a status and a statement for every dashboard request."""
    requests = run.feed(schemas.STATEMENT_REQUESTS, feed)
    statement_files.answer_statement_requests(
        requests, run.lines(), output, truck_prefix
    )


@command
def dashboard(
    run: Run,
    output: str,
    start: str | None = None,
    end: str | None = None,
    date_column: str = "statement_date",
) -> None:
    """Overwrite the dashboard panel tables, optionally filtering to a date range."""
    loads = apply_dashboard_filters(run.loads(), None, start, end, date_column)
    refresh_dashboard(statements(loads, run.book()), output)


@command
def windows(
    run: Run,
    output: str,
    requests: str | None = None,
    start: str | None = None,
    end: str | None = None,
    companies: Sequence[str] = (),
) -> None:
    """Write dashboard panels for every date window in a request feed, or for the given dates if there is no feed."""
    requests_df = (
        run.feed(schemas.STATEMENT_REQUESTS, requests)
        if requests
        else build_window_request(run.database.spark, start, end)
    )
    answer_windows(requests_df, run.loads(), run.book(), output, companies or None)


@command
def dump(run: Run, output: str, file_format: str = "csv") -> None:
    """Export the billing tables as text files, and print the output directory."""
    print(
        f"{table_files.dump_tables(run.database, output, [file_format])}/{file_format}"
    )


@command
def restore(run: Run, folder: str, report: str, file_format: str = "csv") -> None:
    """Overwrite the billing tables from a dump if it passes validation."""
    table_files.restore_tables(run.database, folder, file_format, report)


@command
def sql(
    run: Run, text: str, bind: Sequence[str] = (), output: str | None = None
) -> None:
    """Run SQL against the `statements` view, with `:name` parameters bound as name=value."""
    run.lines().createOrReplaceTempView("statements")
    run.deliver(
        run.database.spark.sql(text, args=dict(pair.split("=", 1) for pair in bind)),
        output,
    )


@command
def query(
    run: Run,
    query_name: str,
    output: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Show or save the result of a named query without modifying the database."""
    exempt = None if run.exempt_companies == HOUSE_COMPANIES else run.exempt_companies
    kwargs = {
        name: value
        for name, value in {
            "exempt_companies": exempt,
            "start": start,
            "end": end,
        }.items()
        if value
    }
    if (
        unsupported_args := kwargs.keys()
        - inspect.signature(QUERIES[query_name]).parameters.keys()
    ):
        raise SystemExit(
            f"The query {query_name} does not take {', '.join(sorted(unsupported_args))}."
        )
    run.deliver(
        QUERIES[query_name](run.database.spark, run.database.folder, **kwargs), output
    )


@command
def stream(
    run: Run,
    stream_name: str,
    inbox: str,
    checkpoint: str,
    output: str | None = None,
    every: str | None = None,
    max_bytes: str | None = None,
    buckets: str = str(DEFAULT_NUM_BUCKETS),
) -> None:
    """Run a streaming job on Parquet files arriving in an input directory."""
    feed, job = STREAMS[stream_name]
    available_args = {
        "database": run.database,
        "drivers": run.database.read(schemas.DRIVERS),
        "book": run.book(),
        "exempt_companies": run.exempt_companies,
        "output": output or f"{run.database.folder}/live/{stream_name}",
        "every": every,
        "buckets": int(buckets),
    }
    kwargs = {
        name: value
        for name, value in available_args.items()
        if name in inspect.signature(job).parameters
    }
    job(
        read_inbox(run.database.spark, feed, inbox, max_bytes), checkpoint, **kwargs
    ).awaitTermination()


@command
def follow(
    run: Run, live_name: str, checkpoint: str, output: str, every: str | None = None
) -> None:
    """Keep statement lines or dashboard panels up to date as loads are ingested into the ledger."""
    _, job = STREAMS[live_name]
    job(
        run.database.stored(schemas.LOADS), checkpoint, run.book(), output, every
    ).awaitTermination()


@command
def follow_ledger(
    run: Run, checkpoint: str, output: str, every: str | None = None
) -> None:
    """Keep a priced table in sync with the ledger, including corrections."""
    stream_ledger_changes(
        run.database, checkpoint, output, run.exempt_companies, every
    ).awaitTermination()


@command
def follow_dashboard(
    run: Run, checkpoint: str, output: str, every: str | None = None
) -> None:
    """Keep dashboard panels in sync with new loads, corrections, and driver and price edits."""
    stream_dashboard_changes(
        run.database, checkpoint, output, run.exempt_companies, every
    ).awaitTermination()


@command
def follow_edits(
    run: Run,
    price_inbox: str,
    driver_inbox: str,
    checkpoint: str,
    output: str,
    every: str | None = None,
) -> None:
    """Merge price and driver edits arriving in two input directories, and keep a priced table in sync."""
    sources = (schemas.PRICE_EDITS, price_inbox), (schemas.DRIVER_EDITS, driver_inbox)
    edit_streams = (read_inbox(run.database.spark, *source) for source in sources)
    stream_repricing(
        *edit_streams, checkpoint, run.database, output, run.exempt_companies, every
    ).awaitTermination()


@command
def cluster(run: Run, rows_per_file: str = str(clustering.ROWS_PER_FILE)) -> None:
    """Cluster the ledger by month and company, and print layout statistics before and after."""
    print(
        *clustering.cluster_ledger(
            run.database.stored(schemas.LOADS), int(rows_per_file)
        ),
        sep="\n",
    )


@command
def company_month(run: Run, company: str, day: str, output: str | None = None) -> None:
    """Show or save one company's loads for the statement month containing a date, using file skipping."""
    run.deliver(
        clustering.read_company_month(run.database.stored(schemas.LOADS), company, day),
        output,
    )


@command
def compact(run: Run, priced_table: str | None = None) -> None:
    """Compact small files left by streaming writes in the billing tables, and in a priced table if one is given."""
    if priced_table:
        clustering.compact_small_files(
            PricedTable(run.database.spark, priced_table).table.existing()
        )
    for spec in schemas.BILLING_TABLES:
        clustering.compact_small_files(run.database.stored(schemas.STORED_SPECS[spec]))


@command
def unused(run: Run) -> None:
    """List data directories that the billing tables no longer reference. Nothing is deleted."""
    for spec in schemas.BILLING_TABLES:
        for folder in run.database.stored(spec).unused_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulbook", description="Freight billing on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--exempt",
        action="append",
        metavar="COMPANY",
        help="a company paid no fuel surcharge",
    )
    parser.add_argument("database", help="the folder of billing tables")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        summary = function.__doc__
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(function=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, choices=_CHOICES.get(name))
            else:
                option = f"--{name.replace('_', '-')}"
                nargs = "*" if parameter.default == () else None
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    nargs=nargs,
                    choices=_CHOICES.get(name),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    database = Database(
        build_session(arguments.pop("master")), arguments.pop("database")
    )
    run = Run(database, arguments.pop("exempt") or HOUSE_COMPANIES)
    arguments.pop("function")(run, **arguments)
