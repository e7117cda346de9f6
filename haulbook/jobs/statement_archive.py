"""Archive the statements of one accounting period, issuing numbered revisions when the source data changes.

A journal records every issued line with `sign` +1, and again with -1 when it is withdrawn. Each *issue* is a
separate delivery (see `delivery`) under `issues/`, with documents only for the recipients whose lines changed.
An issue takes effect once its lines are committed to the journal, and is immutable after that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit
from xxhash import xxh64_intdigest

from haulbook.functions.aggregates import AMOUNT_COLUMNS, aggregate
from haulbook.jobs.delivery import fetch_statement, printed_lines, write_documents
from haulbook.jobs.priced_table import (
    can_refresh_incrementally,
    get_last_synced_snapshot,
)
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.sieve import KeyMatchSplitter
from haulbook.plans.pricing import HOUSE_COMPANIES, PriceBook
from haulbook.plans.repricing import changed_loads
from haulbook.plans.statements import LINE_ORDER, TRUCK_PREFIX, DateBound
from haulbook.sources.changes import net
from haulbook.sources.database import Database
from haulbook.sources.editions import CURRENT_DIR, new_edition
from haulbook.sources.schemas import LOADS
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.stored import StoredTable

REGISTER_COLUMNS = {
    "statement_recipient": "string",
    "revision": "int",
    "issue": "int",
    "status": "string",
    "location": "string",
    "lines_added": "bigint",
    "lines_withdrawn": "bigint",
    "payout_change": "decimal(28,2)",
    "line_count": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, "decimal(28,2)"),
}
"""Register schema, one row per statement revision. `status` is `issued`, `revised` or, if no lines remain, `withdrawn`.

A changed line counts as both withdrawn and added. A recipient's `payout_change` sums to its latest `final_total`.
"""

_RECIPIENT = ["statement_recipient"]
_ISSUES = "issues"
_TERMS = "terms"


class StatementArchive:
    """The revision history of every recipient's statement, stored at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.journal = StoredTable(spark, f"{location}/journal")

    @property
    def issues(self) -> int:
        """The number of committed issues."""
        return self.journal.progress.get(_ISSUES, 0)

    @scratch_scope()
    def catch_up(
        self,
        database: Database,
        start: DateBound = None,
        end: DateBound = None,
        truck_prefix: str = TRUCK_PREFIX,
        exempt_companies: Sequence[str] = HOUSE_COMPANIES,
    ) -> int | None:
        """Issue the statements that differ from their last revision. Return the issue number, or None if none do.

        Only changed or affected loads are repriced; the other lines of a revised statement come from the journal.
        The whole period is priced on the first run, when the arguments differ from the previous call, or when change
        history is unavailable, such as after a restore. If a call is interrupted, the next call recovers.
        """
        previous = get_last_synced_snapshot(self.journal, database)
        current = database.snapshot()
        args_hash = xxh64_intdigest(
            repr(
                [current.folder, str(start), str(end), truck_prefix, *exempt_companies]
            ).encode()
        )
        is_incremental = self.journal.progress.get(
            _TERMS
        ) == args_hash and can_refresh_incrementally(previous, current)
        if is_incremental and previous.versions == current.versions:
            return None

        load_changes = (
            materialize(changed_loads(previous, current)) if is_incremental else None
        )
        loads = (
            current.read(LOADS)
            if load_changes is None
            else load_changes.where("sign > 0")
        )
        book = PriceBook.read(current, exempt_companies)
        line_changes = materialize(
            self._against_journal(
                printed_lines(loads, book, start, end, truck_prefix), load_changes
            )
        )

        issue = None if line_changes.isEmpty() else self.issues + 1
        if issue:
            self._write_issue(issue, line_changes)
        progress = {
            **current.versions,
            _TERMS: args_hash,
            _ISSUES: issue or self.issues,
        }
        self.journal.append(
            line_changes.withColumn("issue", lit(progress[_ISSUES])), progress
        )
        return issue

    def register(self) -> DataFrame:
        """Return every revision of every statement, with its document's `location` relative to the archive."""
        register_paths = (
            f"{self._folder(issue)}/{CURRENT_DIR}/register"
            for issue in range(1, self.issues + 1)
        )
        return self.spark.read.schema(
            ", ".join(map(" ".join, REGISTER_COLUMNS.items()))
        ).parquet(*register_paths)

    def fetch(
        self, recipient: str, revision: int | None = None
    ) -> dict[str, DataFrame]:
        """Return the `header`, `lines` and `totals` of a revision (default: latest); all empty for a withdrawal."""
        return fetch_statement(
            self.spark, self._folder(self._issue_of(recipient, revision)), recipient
        )

    def amendments(self, recipient: str, revision: int | None = None) -> DataFrame:
        """Return the lines a revision withdrew and added, in statement order. `sign` also counts duplicate lines."""
        issue_lines = self.journal.read().where(
            col("issue") == self._issue_of(recipient, revision)
        )
        recipient_lines = issue_lines.where(
            col("statement_recipient") == recipient
        ).drop("issue")
        return net(recipient_lines).orderBy(*LINE_ORDER, "sign")

    def _against_journal(
        self, lines: DataFrame, load_changes: DataFrame | None
    ) -> DataFrame:
        """Return the signed diff from the journal to `lines`, for the loads in `load_changes`, or for all if None."""
        added_lines = lines.selectExpr("*", "1L AS sign")
        if not self.issues:
            return added_lines
        journal_lines = self.journal.read()
        if load_changes is not None:
            journal_lines = KeyMatchSplitter(
                journal_lines, load_changes.select("load_id")
            ).matching()
        return net(
            journal_lines.drop("issue")
            .withColumn("sign", -col("sign"))
            .unionByName(added_lines)
        )

    def _write_issue(self, issue: int, line_changes: DataFrame) -> None:
        change_totals = materialize(
            aggregate(
                line_changes,
                _RECIPIENT,
                "sum(greatest(sign, 0)) AS lines_added",
                "sum(greatest(-sign, 0)) AS lines_withdrawn",
                "coalesce(sum(sign * final_total), 0) AS payout_change",
            )
        )
        lines = (
            self._standing_lines(line_changes, change_totals.select(*_RECIPIENT))
            if self.issues
            else line_changes.drop("sign")
        )
        with new_edition(self.spark, self._folder(issue)) as edition_dir:
            manifest = write_documents(lines, edition_dir)
            self._revisions(issue, change_totals, manifest).orderBy(
                *_RECIPIENT
            ).write.parquet(f"{edition_dir}/register")

    def _standing_lines(
        self, line_changes: DataFrame, recipients: DataFrame
    ) -> DataFrame:
        """Return the active lines of `recipients` after `line_changes`. Only loads with any withdrawal need netting."""

        def filter_to_recipients(lines: DataFrame) -> DataFrame:
            return lookup(
                lines.drop("issue"),
                recipients,
                _RECIPIENT,
                "left_semi",
                spread_by="load_id",
            )

        journal_lines = self.journal.read()
        withdrawals = (
            journal_lines.drop("issue").unionByName(line_changes).where("sign < 0")
        )
        splitter = KeyMatchSplitter(
            journal_lines, withdrawals.select("load_id"), null_safe=True
        )
        active_lines = filter_to_recipients(splitter.others()).unionByName(
            net(filter_to_recipients(splitter.matching()).unionByName(line_changes))
        )
        return materialize(
            active_lines.withColumn("sign", expr("explode(sequence(1, sign))")).drop(
                "sign"
            )
        )

    def _revisions(
        self, issue: int, change_totals: DataFrame, manifest: DataFrame
    ) -> DataFrame:
        previous_revisions = aggregate(
            self.register(),
            _RECIPIENT,
            "max(revision) AS last",
            "max_by(line_count, revision) AS had",
        )
        new_revisions = lookup_all(
            change_totals,
            [Lookup(manifest, _RECIPIENT), Lookup(previous_revisions, _RECIPIENT)],
        ).withColumns(
            {
                "issue": lit(issue),
                "revision": expr("coalesce(last, 0) + 1"),
                "status": expr(
                    "if(line_count IS NULL, 'withdrawn', if(had > 0, 'revised', 'issued'))"
                ),
                "location": concat(lit(f"{_issue_path(issue)}/"), "location"),
                "line_count": expr("coalesce(line_count, 0)"),
            }
        )
        return new_revisions.select(
            [col(name).cast(data_type) for name, data_type in REGISTER_COLUMNS.items()]
        )

    def _issue_of(self, recipient: str, revision: int | None) -> int:
        matching_revisions = self.register().where(
            col("statement_recipient") == recipient
        )
        if revision is not None:
            matching_revisions = matching_revisions.where(col("revision") == revision)
        if (issue := matching_revisions.agg(F.max("issue")).first()[0]) is None:
            raise LookupError(
                f"{self.location} holds no such statement of {recipient!r}."
            )
        return issue

    def _folder(self, issue: int) -> str:
        return f"{self.location}/{_issue_path(issue)}"


def _issue_path(issue: int) -> str:
    return f"issues/{issue:06d}"
