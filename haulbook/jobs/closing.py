"""Close the books: apply pending edits, corrections and both ticket feeds, and report the payout change per stage.

The full ledger is priced twice, for the opening and closing snapshots. Each stage's delta is computed incrementally by
pricing only the affected loads before and after it. The close is published only if the two methods reconcile.
"""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.aggregates import aggregate
from haulbook.jobs import upkeep
from haulbook.jobs.intake import Intake
from haulbook.jobs.journal import Journal
from haulbook.plans.pricing import (
    HOUSE_COMPANIES,
    PRICING_INPUT_COLUMNS,
    PriceBook,
    priced_lines,
    read_statements,
)
from haulbook.plans.repricing import BOOK_TABLES, changed_loads
from haulbook.plans.tickets import submitted_tickets
from haulbook.session import run_concurrently
from haulbook.sources.database import Database, Snapshot
from haulbook.sources.editions import (
    get_current_edition_path,
    new_edition,
    write_parquet_tables,
)
from haulbook.sources.schemas import (
    DRIVER_EDITS,
    DRIVERS,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    PRICE_TABLES,
    RAW_TICKETS,
    TICKET_PAYLOADS,
    TableSpec,
)
from haulbook.sources.scratch import materialize, scratch_scope

FEEDS = (DRIVER_EDITS, PRICE_EDITS, LOAD_CORRECTIONS, RAW_TICKETS, TICKET_PAYLOADS)
STAGES = ("registry", "price", "correction", "rematch", "intake")


class ReconciliationError(RuntimeError):
    """Raised when a recipient's opening payout plus changes does not equal the closing payout."""


@scratch_scope()
def close_books(
    database: Database,
    feeds: Mapping[TableSpec, DataFrame],
    output: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
) -> DataFrame:
    """Apply the five `FEEDS` to the database, and return each recipient's opening payout, changes and closing payout.

    Writes these `changes`, the closing `lines` and quarantined feed rows (`refused`) to `<output>/current`. Each close
    needs its own output path: rerunning with the same path resumes the previous run and returns the same rows.
    """
    input_files = sorted(path for feed in FEEDS for path in feeds[feed].inputFiles())
    run_key = f"the close of feeds {hashlib.sha256(repr(input_files).encode()).hexdigest()[:16]}"
    journal = Journal(database, f"{output}/_journal", run_key)

    def ingest_ticket_feeds() -> None:
        Intake.of(database, RAW_TICKETS).admit(feeds[RAW_TICKETS])
        Intake.of(database, TICKET_PAYLOADS).admit(
            submitted_tickets(feeds[TICKET_PAYLOADS])
        )

    journal.run(
        "registry",
        [DRIVERS],
        lambda: upkeep.merge_driver_edits(database, feeds[DRIVER_EDITS]),
    )
    journal.run(
        "price",
        PRICE_TABLES,
        lambda: upkeep.merge_price_edits(database, feeds[PRICE_EDITS]),
    )
    journal.run(
        "correction",
        [LOADS],
        lambda: upkeep.apply_load_corrections(database, feeds[LOAD_CORRECTIONS]),
    )
    journal.run("rematch", [LOADS], lambda: upkeep.release_unknown_loads(database))
    closing_snapshot = journal.run("intake", [LOADS], ingest_ticket_feeds)

    spark = database.spark
    with new_edition(spark, output) as folder:
        write_parquet_tables(
            folder,
            lines=read_statements(closing_snapshot, exempt_companies),
            refused=upkeep.read_quarantined_rows(database, feeds),
        )
        signed_lines = _build_signed_lines(journal.states, exempt_companies)
        write_parquet_tables(
            folder,
            changes=_aggregate_by_recipient(
                signed_lines, spark.read.parquet(f"{folder}/lines")
            ),
        )
        _reconcile(spark.read.parquet(f"{folder}/changes"))
    return read_close_output(spark, output, "changes")


def read_close_output(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the `changes`, `lines` or `refused` table of a completed close."""
    return spark.read.parquet(f"{get_current_edition_path(spark, output)}/{table_name}")


def _build_signed_lines(
    snapshots: Mapping[str, Snapshot], exempt_companies: Sequence[str]
) -> DataFrame:
    """Return the opening lines and each `stage`'s retractions and additions, pricing once per price book version."""
    opening = snapshots["opening"]
    snapshot_pairs = list(pairwise(snapshots.values()))
    stage_deltas = run_concurrently(
        opening.spark,
        lambda pair: materialize(
            changed_loads(*pair).select(*PRICING_INPUT_COLUMNS, "sign")
        ),
        snapshot_pairs,
    )
    pricing_inputs = [
        (
            "opening",
            opening,
            opening.read(LOADS).selectExpr(*PRICING_INPUT_COLUMNS, "1L AS sign"),
        )
    ]
    for stage, (before, after), delta in zip(
        STAGES, snapshot_pairs, stage_deltas, strict=True
    ):
        pricing_inputs += [
            (stage, before, delta.where("sign < 0")),
            (stage, after, delta.where("sign > 0")),
        ]

    snapshot_by_version = {}
    loads_by_version = defaultdict(list)
    for stage, snapshot, df in pricing_inputs:
        book_version = tuple(map(snapshot.version_of, BOOK_TABLES))
        snapshot_by_version[book_version] = snapshot
        loads_by_version[book_version].append(df.selectExpr("*", f"'{stage}' AS stage"))

    def price_loads(book_version: tuple[int, ...]) -> DataFrame:
        lines = priced_lines(
            reduce(DataFrame.union, loads_by_version[book_version]),
            PriceBook.read(snapshot_by_version[book_version], exempt_companies),
        )
        return lines.select("statement_recipient", "final_total", "stage", "sign")

    return reduce(
        DataFrame.union,
        run_concurrently(opening.spark, price_loads, snapshot_by_version),
    )


def _aggregate_by_recipient(
    signed_lines: DataFrame, closing_lines: DataFrame
) -> DataFrame:
    def build_payout_expr(stage: str, alias: str) -> str:
        return f"CAST(sum(if(stage = '{stage}', int(sign) * coalesce(final_total, 0), 0)) AS decimal(28,2)) AS {alias}"

    def build_total_exprs(stage: str) -> tuple[str, str]:
        return f"count_if(stage = '{stage}') AS {stage}_lines", build_payout_expr(
            stage, f"{stage}_payout"
        )

    lines = signed_lines.union(
        closing_lines.selectExpr(
            "statement_recipient", "final_total", "'closing'", "1L"
        )
    )
    change_exprs = (build_payout_expr(stage, f"{stage}_change") for stage in STAGES)
    return aggregate(
        lines,
        ["statement_recipient"],
        *build_total_exprs("opening"),
        *change_exprs,
        *build_total_exprs("closing"),
    )


def _reconcile(changes: DataFrame) -> None:
    expected_payout_expr = " + ".join(
        ["opening_payout", *(f"{stage}_change" for stage in STAGES)]
    )
    if mismatch := changes.where(f"{expected_payout_expr} != closing_payout").first():
        raise ReconciliationError(mismatch)
