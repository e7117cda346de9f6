"""Repair the stored tables so that no load is paid twice."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs.journal import Journal
from haulbook.jobs.upkeep import update_ledger
from haulbook.operators.joins import lookup
from haulbook.plans import repair
from haulbook.plans.pricing import HOUSE_COMPANIES, read_statements
from haulbook.session import run_concurrently
from haulbook.sources.database import Database, Snapshot
from haulbook.sources.editions import (
    get_current_edition_path,
    new_edition,
    write_parquet_tables,
)
from haulbook.sources.schemas import (
    STORED_SPECS,
    DISPATCH_RATES,
    DRIVERS,
    FSC_RATES,
    LOADS,
    TableSpec,
)
from haulbook.sources.scratch import materialize, scratch_scope


class RepairError(RuntimeError):
    """Raised when the tables fail post-repair validation."""


@scratch_scope()
def repair_double_billing(
    database: Database, output: str, exempt_companies: Sequence[str] = HOUSE_COMPANIES
) -> DataFrame:
    """Deduplicate drivers, trim overlapping surcharge and fee periods, and return each priced load's adjustment.

    Writes the `adjustments` and a `log` of every changed row with its old values to `<output>/current`. All changes
    derive from the repair's initial snapshot, so each repair needs its own output path: reusing one resumes that
    repair and returns the same rows. Duplicate drivers are deleted last, once nothing references them.
    """
    spark = database.spark
    journal = Journal(database, f"{output}/_journal", "the repair of double billing")
    before = journal.opening
    duplicates = materialize(repair.find_duplicate_drivers(before.read(DRIVERS)))
    untrimmed_rates = {
        FSC_RATES: before.read(FSC_RATES),
        DISPATCH_RATES: repair.replace_duplicate_names(
            before.read(DISPATCH_RATES), duplicates
        ),
    }

    def trim_rates(spec: TableSpec) -> DataFrame:
        return materialize(
            repair.trim_overlaps(untrimmed_rates[spec], repair.OVERLAP_KEYS[spec])
        )

    def update_load_driver_names() -> None:
        mapped_loads = repair.with_kept_name(
            before.read(LOADS).select("load_id", "driver_name"), duplicates
        )
        changes = mapped_loads.where("kept_name IS NOT NULL").selectExpr(
            "load_id", "kept_name AS new_driver_name"
        )
        update_ledger(database.stored(LOADS), materialize(changes))

    def remove_duplicate_drivers() -> None:
        deduplicated_drivers = lookup(
            before.read(STORED_SPECS[DRIVERS]),
            duplicates.select("driver_id"),
            ["driver_id"],
            "left_anti",
        )
        database.stored(STORED_SPECS[DRIVERS]).replace(deduplicated_drivers)

    trimmed_rates = dict(
        zip(
            untrimmed_rates,
            run_concurrently(spark, trim_rates, untrimmed_rates),
            strict=True,
        )
    )
    journal.run("loads", [LOADS], update_load_driver_names)
    journal.run(
        "fees",
        [DISPATCH_RATES],
        lambda: database.stored(DISPATCH_RATES).replace(trimmed_rates[DISPATCH_RATES]),
    )
    journal.run(
        "surcharges",
        [FSC_RATES],
        lambda: database.stored(FSC_RATES).replace(trimmed_rates[FSC_RATES]),
    )
    after = journal.run("drivers", [DRIVERS], remove_duplicate_drivers)
    _verify_repair(before, after)

    log_entries = [
        repair.log_removals(duplicates),
        *(
            repair.log_renames(spec, before.read(spec), duplicates)
            for spec in (LOADS, DISPATCH_RATES)
        ),
        *(
            repair.log_trims(spec, before.read(spec), rates)
            for spec, rates in trimmed_rates.items()
        ),
    ]
    lines = (
        read_statements(snapshot, exempt_companies) for snapshot in (before, after)
    )
    with new_edition(spark, output) as edition_dir:
        write_parquet_tables(
            edition_dir,
            log=reduce(DataFrame.union, log_entries),
            adjustments=repair.repair_adjustments(*lines),
        )
    return read_repair_output(spark, output, "adjustments")


def read_repair_output(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the `adjustments` or `log` table of a completed repair."""
    return spark.read.parquet(f"{get_current_edition_path(spark, output)}/{table_name}")


def _verify_repair(before: Snapshot, after: Snapshot) -> None:
    driver_names = {
        spec: after.read(spec).select("driver_name")
        for spec in (DRIVERS, LOADS, DISPATCH_RATES)
    }
    removed_names = lookup(
        before.read(DRIVERS).select("driver_name"),
        driver_names[DRIVERS],
        ["driver_name"],
        "left_anti",
    )
    orphaned_names = lookup(
        driver_names[LOADS].union(driver_names[DISPATCH_RATES]).distinct(),
        removed_names,
        ["driver_name"],
        "left_semi",
    )

    def count_overlaps(spec: TableSpec) -> int:
        return repair.count_overlapping_days(
            after.read(spec), repair.OVERLAP_KEYS[spec]
        )

    checks = {
        "twins left": repair.find_duplicate_drivers(after.read(DRIVERS)).count,
        "days with two surcharges": lambda: count_overlaps(FSC_RATES),
        "days with two fees": lambda: count_overlaps(DISPATCH_RATES),
        "removed drivers still named": orphaned_names.count,
        "loads lost": lambda: before.read(LOADS).count() - after.read(LOADS).count(),
    }
    counts = run_concurrently(after.spark, lambda check: check(), checks.values())
    if failures := [
        f"{count} {name}" for name, count in zip(checks, counts, strict=True) if count
    ]:
        raise RepairError(", ".join(failures))
