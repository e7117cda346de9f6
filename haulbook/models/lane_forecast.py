"""Forecast weekly load counts per lane several weeks ahead.

A single lane's weekly counts are too noisy to estimate seasonality, so the forecast is top-down. Recent network
volume is projected using last year's seasonal pattern, then allocated to lanes by their share of volume. Shares
are exponentially weighted, using the half-life with the lowest backtest error over the most recent weeks.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame

from haulbook.functions.aggregates import aggregate, stack_expr
from haulbook.plans.reports import BY_LANE
from haulbook.sources.scratch import materialize

HALF_LIVES = (2, 8, 32)
"""Candidate half-lives for the exponential weighting, in weeks."""

WEEKS_PER_YEAR = 52
RECENT_WEEKS = range(-4, 0)
MAX_SEASONAL_SWING = 2.0


def forecast_network_volume(
    volume: Mapping[int, int], week: int, max_swing: float = MAX_SEASONAL_SWING
) -> float:
    """Forecast total loads across all lanes in a future `week`. `volume` is keyed by week offset; -1 is the latest."""
    level = fmean(volume.get(offset, 0) for offset in RECENT_WEEKS)
    last_year_base = [volume.get(offset - WEEKS_PER_YEAR, 0) for offset in RECENT_WEEKS]
    last_year_target = [
        volume.get(offset - WEEKS_PER_YEAR, 0) for offset in (week - 1, week, week + 1)
    ]
    # Skip seasonality if last year's data is sparse: it may be just a few loads with a mistyped year.
    if min(last_year_base + last_year_target) <= level / 10:
        return level
    return level * min(
        max(fmean(last_year_target) / fmean(last_year_base), 1 / max_swing), max_swing
    )


def forecast_lane_loads(
    loads: DataFrame,
    first_week: date,
    horizon: int = 4,
    min_loads: int = 20,
    max_swing: float = MAX_SEASONAL_SWING,
) -> DataFrame:
    """Forecast `horizon` weeks from the Monday `first_week` for each lane with at least `min_loads` prior deliveries.

    Only deliveries before `first_week` inform the forecast. Each row also has the week's actual loads from the ledger
    and a naive baseline: the loads in the last week before the forecast. The seasonal factor is clipped to
    `[1 / max_swing, max_swing]`.
    """
    if first_week.weekday() != 0:
        raise ValueError("Weeks start on a Monday.")
    week_expr = f"int(floor(datediff(delivery_date, DATE '{first_week}') / 7)) AS week"
    weekly_loads = materialize(
        aggregate(loads, [*BY_LANE, week_expr], "count(*) AS loads")
    )
    # Safe to collect: there is only one row per calendar week.
    volume = dict(
        aggregate(weekly_loads.where("week < 0"), ["week"], "sum(loads)").collect()
    )

    def sum_loads_expr(start_week: int, end_week: int) -> str:
        return f"sum(if(week BETWEEN {start_week} AND {end_week}, loads, 0))"

    def share_expr(half_life: int, cutoff_week: int) -> str:
        weighted_total = sum(
            count * 2 ** (week / half_life)
            for week, count in volume.items()
            if week < cutoff_week
        )
        weighted_loads_expr = (
            f"if(week < {cutoff_week}, loads * pow(2, week / {half_life}), 0)"
        )
        return f"sum({weighted_loads_expr}) / {weighted_total or 1}D"

    holdout_total = sum(volume.get(week, 0) for week in range(-horizon, 0))
    error_exprs = [
        f"abs({share_expr(half_life, -horizon)} * {holdout_total} - {sum_loads_expr(-horizon, -1)}) AS miss_{half_life}"
        for half_life in HALF_LIVES
    ]
    backtest = aggregate(
        weekly_loads.where("week < 0"), ["pick_up", "drop_off"], *error_exprs
    )
    errors = backtest.selectExpr(
        *(f"round(coalesce(sum(miss_{half_life}), 0), 3)" for half_life in HALF_LIVES)
    ).first()
    _, best_half_life = min(zip(errors, HALF_LIVES, strict=True))

    lane_stats = aggregate(
        weekly_loads,
        ["pick_up", "drop_off"],
        "sum(if(week < 0, loads, 0)) AS history",
        f"{sum_loads_expr(-1, -1)} AS baseline",
        f"{share_expr(best_half_life, 0)} AS share",
        *(f"{sum_loads_expr(week, week)} AS actual_{week}" for week in range(horizon)),
    )
    forecast_exprs = (
        f"DATE '{first_week}' + {7 * week}, actual_{week}, baseline, "
        f"round(share * {forecast_network_volume(volume, week, max_swing)}D, 4)"
        for week in range(horizon)
    )
    return lane_stats.where(f"history >= {min_loads}").selectExpr(
        "pick_up",
        "drop_off",
        stack_expr(
            ["week_start", "actual_loads", "baseline_loads", "forecast_loads"],
            *forecast_exprs,
        ),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    return forecasts.selectExpr(
        "count(*) AS lane_weeks",
        "sum(abs(forecast_loads - actual_loads)) AS forecast_error",
        "sum(abs(baseline_loads - actual_loads)) AS baseline_error",
    ).selectExpr("*", "try_divide(forecast_error, baseline_error) AS error_ratio")
