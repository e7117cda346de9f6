"""Jobs that refresh the dashboard tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulbook.plans.pricing import PriceBook, statements
from haulbook.plans.reports import (
    PANEL_KEYS,
    PANELS,
    apply_dashboard_filters,
    dashboard_panels,
)
from haulbook.plans.requests import check_requests
from haulbook.plans.statements import DateBound
from haulbook.plans.windows import (
    get_distinct_windows,
    filter_to_window_bounds,
    aggregate_window_panels,
)
from haulbook.session import run_concurrently
from haulbook.sources.editions import (
    get_current_edition_path,
    new_edition,
    write_parquet_tables,
)
from haulbook.sources.scratch import materialize, scratch_scope


@scratch_scope()
def refresh_dashboard(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite `<output>/current/<panel>` for each panel, and return the union of all panels.

    The panels are computed in a single pass over `lines` and published together, so they are always consistent.
    """
    spark = lines.sparkSession
    panels = materialize(dashboard_panels(lines))
    with new_edition(spark, output) as folder:

        def write_panel(panel: str) -> None:
            unused_keys = [name for name in PANEL_KEYS if name not in PANELS[panel]]
            panels.where(f"panel = '{panel}'").drop(*unused_keys).write.parquet(
                f"{folder}/{panel}"
            )

        run_concurrently(spark, write_panel, PANELS)
    read_parquet = spark.read.schema(panels.schema).parquet
    current_path = get_current_edition_path(spark, output)
    panel_dfs = (
        read_parquet(f"{current_path}/{panel}").withColumn("panel", lit(panel))
        for panel in PANELS
    )
    return reduce(DataFrame.union, panel_dfs)


def read_panel(spark: SparkSession, output: str, panel: str) -> DataFrame:
    """Read the current version of a panel table."""
    return spark.read.parquet(f"{get_current_edition_path(spark, output)}/{panel}")


@scratch_scope()
def answer_windows(
    requests: DataFrame,
    loads: DataFrame,
    book: PriceBook,
    output: str,
    companies: Sequence[str] | None = None,
) -> DataFrame:
    """Publish and return the `panels` for every requested date window, optionally filtered by company.

    Loads are priced once, so all windows reflect the same ledger snapshot. Requests with invalid dates
    produce no window and are written to `refused`.
    """
    spark = loads.sparkSession
    windows = materialize(get_distinct_windows(requests))
    lines = statements(
        filter_to_window_bounds(apply_dashboard_filters(loads, companies), windows),
        book,
    )
    invalid_requests = (
        check_requests(requests)
        .where("bad_dates")
        .selectExpr("request_id", "'bad_dates' AS reason")
    )
    with new_edition(spark, output) as folder:
        write_parquet_tables(
            folder,
            panels=aggregate_window_panels(lines, windows),
            refused=invalid_requests,
        )
    return read_panel(spark, output, "panels")


def build_window_request(
    spark: SparkSession, start: DateBound, end: DateBound
) -> DataFrame:
    """Build a single-row request for one date window, with the schema expected by `answer_windows`."""
    bounds = {
        name: lit(bound).cast("string")
        for name, bound in (("start_date", start), ("end_date", end))
    }
    request_exprs = (
        "id AS request_id",
        "current_timestamp() AS requested_at",
        "string(NULL) AS statement_recipient",
    )
    return spark.range(1).selectExpr(*request_exprs).withColumns(bounds)
