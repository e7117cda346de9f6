"""As-of (point-in-time) joins against a history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulbook.functions.aggregates import aggregate
from haulbook.operators.numbering import running_maxima


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    value_col: str,
    spread_by: str,
) -> DataFrame:
    """Add the maximum `value_col` in `history` for each row's `keys` where `valid_from_col <= time_col`, or null.

    Make a version number the first field of `value_col` to get the latest version, even if timestamps are out of
    order. Both sides are unioned into one sorted timeline instead of joined, so a key may have any number of rows
    on either side. `spread_by` breaks ties between rows with the same key and time.
    """
    versions = aggregate(
        history,
        [*keys, f"{valid_from_col} AS as_of_time"],
        f"max({value_col}) AS as_of_offer",
    )
    timeline = df.selectExpr(
        "*", f"{time_col} AS as_of_time", "true AS as_of_asks"
    ).unionByName(
        versions.selectExpr("*", "false AS as_of_asks"), allowMissingColumns=True
    )
    with_running_max = running_maxima(
        timeline,
        keys,
        ["as_of_time", "as_of_asks", spread_by],
        {value_col: "as_of_offer"},
    )
    return with_running_max.where("as_of_asks").select(*df.columns, value_col)
