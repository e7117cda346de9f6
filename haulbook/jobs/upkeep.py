"""Merge back-office edits into the stored driver registry, price tables and ledger."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulbook.functions.aggregates import aggregate
from haulbook.operators.joins import lookup
from haulbook.operators.sieve import KeyMatchSplitter
from haulbook.operators.sizing import fits_broadcast, materialize_if_large
from haulbook.plans import edits as rules
from haulbook.plans.review import rematch_queue
from haulbook.session import run_concurrently
from haulbook.sources.changes import net, build_signed_changes
from haulbook.sources.database import Database
from haulbook.sources.schemas import (
    STORED_SPECS,
    DRIVER_EDITS,
    DRIVERS,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    PRICE_TABLES,
    TableSpec,
)
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.stored import StoredTable

MERGE_LOG = "merges"
"""Progress key for the number of merges included in a price table or its merge log."""

LAST_NAMED_ID = "last_named_id"
"""Progress key for a price table's high-water mark: the highest ID supplied to it or referenced by a streamed edit."""


def quarantine_edits(
    database: Database, feed: TableSpec, checked_df: DataFrame, verdict: str = "problem"
) -> None:
    """Quarantine each rejected row of a feed once, unchanged, with the rejection reason in the `verdict` column."""
    rejected_df = checked_df.where(f"{verdict} IS NOT NULL").selectExpr(
        *feed.columns, verdict
    )
    database.quarantine(feed).append_new(rejected_df, feed.id_column)


def read_quarantined_rows(
    database: Database, feeds: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return the `source`, `row_id` and `reason` of each quarantined row in the given feeds."""
    result_df = database.spark.range(0).selectExpr(
        "'' AS source", "id AS row_id", "'' AS reason"
    )
    for feed, feed_df in feeds.items():
        if (quarantine := database.quarantine(feed)).version.number:
            quarantined_df = quarantine.read().withColumnsRenamed(
                {"ingest_seq": feed.id_column, "problem": "reason"}
            )
            rejected_df = lookup(
                quarantined_df,
                feed_df.select(feed.id_column),
                [feed.id_column],
                "left_semi",
            )
            result_df = result_df.union(
                rejected_df.selectExpr(f"'{feed.name}'", feed.id_column, "reason")
            )
    return result_df


@scratch_scope()
def merge_driver_edits(database: Database, edits: DataFrame) -> None:
    """Upsert driver registry edits by name. Duplicate and superseded edits have no effect."""
    registry = database.stored(STORED_SPECS[DRIVERS])
    checked_df = materialize(rules.check_driver_edits(edits))
    quarantine_edits(database, DRIVER_EDITS, checked_df)
    registry.replace(rules.apply_driver_edits(registry.read(), checked_df))


@scratch_scope()
def merge_price_edits(database: Database, edits: DataFrame) -> None:
    """Merge edits into the three price tables. Batches may arrive out of order or more than once.

    Inserting a row twice would duplicate loads, so every merged edit is logged and skipped on replay.
    A late edit is applied unless a newer one was merged for the same key, in which case it is
    quarantined as `superseded`.
    """
    tables = {spec: database.stored(spec) for spec in PRICE_TABLES}
    merge_logs = {
        spec: _sync_merge_log(table, database.merged_edits(spec))
        for spec, table in tables.items()
    }
    merge_log_df = reduce(
        DataFrame.union, (merge_log.read() for merge_log in merge_logs.values())
    )
    checked_df = materialize(
        _flag_already_merged(rules.check_price_edits(edits), merge_log_df)
    )
    quarantine_edits(database, PRICE_EDITS, checked_df)

    pending_df = checked_df.where("problem IS NULL")
    edited_tables = {
        name for (name,) in pending_df.select("price_table").distinct().collect()
    }
    prices_df = rules.stack_price_tables(
        {spec: table.read() for spec, table in tables.items()}
    )
    merged_df = rules.apply_price_edits(prices_df, pending_df)

    def commit_merge(spec: TableSpec) -> None:
        progress = {MERGE_LOG: tables[spec].progress.get(MERGE_LOG, 0) + 1}
        table_edits_df = pending_df.where(f"price_table = '{spec.name}'")
        merge_logs[spec].append(
            table_edits_df.selectExpr("*", f"{progress[MERGE_LOG]} AS merge_number"),
            progress,
        )
        tables[spec].replace(rules.unstack_price_table(merged_df, spec), progress)

    run_concurrently(
        database.spark,
        commit_merge,
        [spec for spec in tables if spec.name in edited_tables],
    )


def apply_load_corrections(database: Database, corrections: DataFrame) -> DataFrame:
    """Merge corrections into the ledger. Return each corrected `load_id` with its number of `corrections`."""
    ledger = database.stored(LOADS)
    checked_df = materialize(
        rules.check_load_corrections(corrections, ledger.read(), database.read(DRIVERS))
    )
    quarantine_edits(database, LOAD_CORRECTIONS, checked_df, verdict="reason")
    changes_df = materialize_if_large(rules.net_corrections(checked_df))
    update_ledger(ledger, changes_df)
    return changes_df.select("load_id", "corrections")


def release_unknown_loads(database: Database) -> DataFrame:
    """Reassign queued loads whose entered names now match a driver. Return match results for the whole queue."""
    ledger = database.stored(LOADS)
    match_results_df = materialize(rematch_queue(ledger.read(), database.read(DRIVERS)))
    name_exprs = "driver_name AS new_driver_name", "company_name AS new_company_name"
    update_ledger(
        ledger, match_results_df.where("released").selectExpr("load_id", *name_exprs)
    )
    return match_results_df


def update_ledger(ledger: StoredTable, changes_df: DataFrame) -> None:
    """Update loads by `load_id` from the `new_` columns. Rows that actually change go into the ledger's change feed."""
    load_ids_df = changes_df.select("load_id")

    @cache
    def get_splitter(loads_df: DataFrame) -> KeyMatchSplitter:
        return KeyMatchSplitter(loads_df, load_ids_df)

    @cache
    def get_matched(loads_df: DataFrame) -> DataFrame:
        return materialize(get_splitter(loads_df).matching())

    def update_matched(loads_df: DataFrame) -> DataFrame:
        return rules.update_loads(get_matched(loads_df), changes_df)

    rewrite_options = {
        "intact": ["ticket_number"],
        "record": lambda df: net(
            build_signed_changes(get_matched(df), update_matched(df))
        ),
    }
    if fits_broadcast(changes_df):
        ledger.rewrite(
            load_ids_df,
            lambda df: rules.update_loads(df, changes_df),
            **rewrite_options,
        )
    else:
        ledger.rewrite(
            load_ids_df,
            lambda df: get_splitter(df).others(),
            add=update_matched,
            **rewrite_options,
        )


def _sync_merge_log(table: StoredTable, merge_log: StoredTable) -> StoredTable:
    """Remove logged merges that the table does not include, such as those that failed or were undone by a restore."""
    merge_count = table.progress.get(MERGE_LOG, 0)
    if merge_log.progress.get(MERGE_LOG, 0) > merge_count:
        merge_log.replace(
            merge_log.read().where(f"merge_number <= {merge_count}"),
            {MERGE_LOG: merge_count},
        )
    return merge_log


def _flag_already_merged(checked_df: DataFrame, merge_log_df: DataFrame) -> DataFrame:
    unmerged_df = lookup(
        checked_df,
        merge_log_df.select("edit_id", "price_table"),
        ["edit_id", "price_table"],
        "left_anti",
    )
    latest_edits_df = aggregate(
        merge_log_df, rules.PRICE_KEY, "max(edit_id) AS decided_by"
    )
    problem = expr("coalesce(problem, if(decided_by > edit_id, 'superseded', NULL))")
    joined_df = lookup(
        unmerged_df, latest_edits_df, rules.PRICE_KEY, spread_by="edit_id"
    )
    return joined_df.withColumn("problem", problem).drop("decided_by")
