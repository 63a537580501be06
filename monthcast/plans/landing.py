"""Month-end (landing) forecasts and prediction intervals at municipality and branch level."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.codes import MUNICIPAL_SERIES, SALES, SEGMENT
from monthcast.functions.measures import array_sum, zero_if_null, sum_or_zero
from monthcast.functions.rules import (
    booked_in,
    counts_towards_outlook,
    all_not_null,
    has_indicator,
)
from monthcast.operators import smoothing
from monthcast.operators.backtests import with_total_errors
from monthcast.operators.cleaning import clean_categories, sum_by_sale_date
from monthcast.operators.series import pack_series, total_since
from monthcast.operators.smoothing import FITTED, WEIGHTS, Search, Weights
from monthcast.periods import RunCalendar, month_of
from monthcast.plans.outlook import BRANCH_PRODUCT_KEYS, published_outlook

_QUANTITY_COLUMNS = ("actual_qty", "forecast_qty", "landing_qty")
# The theoretical variance acts as a prior worth this many weeks of observed errors.
_PRIOR_WEIGHT_WEEKS = 4


def municipal_landing(
    sales: DataFrame, run_date: date, method: Weights | Search = Search.LEAST_SQUARES
) -> DataFrame:
    """Project the month-end total of each ``municipal_sales`` series as actuals plus forecast."""
    models = _fit_landing_models(sales, MUNICIPAL_SERIES, RunCalendar(run_date), method)
    return models.select(
        *MUNICIPAL_SERIES, "status", "n_obs", *_QUANTITY_COLUMNS, *WEIGHTS, "sse"
    )


def landing_interval(
    df: DataFrame,
    keys: Sequence[str],
    run_date: date,
    method: Weights | Search = Search.GRID,
    coverage: float = 0.9,
) -> DataFrame:
    """Return the month-end forecast and prediction interval of each series that can be fitted.

    The interval contains the month-end total with probability about ``coverage``. Its width comes
    from weekly backtest errors over the same horizon, shrunk towards the theoretical variance when
    history is short. Both bounds are floored at month-to-date sales minus the series' largest daily
    net return. Future campaigns and late-arriving facts are not accounted for.
    """
    if not 0 < coverage < 1:
        raise ValueError(
            f"the coverage must lie strictly between 0 and 1, got {coverage}"
        )
    calendar = RunCalendar(run_date)
    horizon = calendar.days_remaining
    prior_sse = (
        _PRIOR_WEIGHT_WEEKS * smoothing.forecast_total_deviation(F.lit(horizon)) ** 2
    )
    observed_sse = array_sum(F.transform("total_errors", lambda error: error * error))
    stddev = F.sqrt(
        (prior_sse + observed_sse) / (_PRIOR_WEIGHT_WEEKS + F.size("total_errors"))
    )
    floor = F.col("actual_qty") + min(horizon, 1) * F.least(
        F.array_min("days"), F.lit(0.0)
    )
    models = _fit_landing_models(df, keys, calendar, method).filter(
        F.col("status") == FITTED
    )
    return (
        with_total_errors(models, "days", horizon)
        .withColumn("margin", NormalDist().inv_cdf((1 + coverage) / 2) * stddev)
        .select(
            *keys,
            *_QUANTITY_COLUMNS,
            F.greatest(F.col("landing_qty") - F.col("margin"), floor).alias("low_qty"),
            (F.greatest("landing_qty", floor) + F.col("margin")).alias("high_qty"),
        )
    )


def _fit_landing_models(
    df: DataFrame, keys: Sequence[str], calendar: RunCalendar, method: Weights | Search
) -> DataFrame:
    series = pack_series(df, keys, through=F.lit(calendar.last_closed_day))
    month_to_date_qty = total_since(F.lit(calendar.month_start))
    series = series.withColumns(
        {"actual_qty": month_to_date_qty, "days": F.col("values")}
    )
    return (
        smoothing.fit_models(series, method)
        .withColumn(
            "forecast_qty", smoothing.forecast_total(F.lit(calendar.days_remaining))
        )
        .withColumn("landing_qty", F.col("actual_qty") + zero_if_null("forecast_qty"))
    )


def branch_risk(
    branch_outlook: DataFrame, facts: DataFrame, run_date: date, history_start: date
) -> DataFrame:
    """Compare each branch's latest outlook with the ``landing_interval`` of its daily sales.

    The ``verdict`` is ``too_high``, ``too_low`` or ``plausible``, or ``no_forecast`` for a branch
    with insufficient history.
    """
    eligible = clean_categories(
        facts.filter(all_not_null(*BRANCH_PRODUCT_KEYS))
    ).filter(counts_towards_outlook())
    daily_sales = sum_by_sale_date(eligible, BRANCH_PRODUCT_KEYS).filter(
        F.col("sale_date") >= history_start
    )
    verdict = (
        F.when(F.col("landing_qty").isNull(), "no_forecast")
        .when(F.col("outlook_qty") > F.round("high_qty", 6), "too_high")
        .when(F.col("outlook_qty") < F.round("low_qty", 6), "too_low")
        .otherwise("plausible")
    )
    return (
        published_outlook(
            branch_outlook, month_of(RunCalendar(run_date).last_closed_day)
        )
        .join(
            landing_interval(daily_sales, BRANCH_PRODUCT_KEYS, run_date),
            list(BRANCH_PRODUCT_KEYS),
            "left",
        )
        .withColumn("verdict", verdict)
    )


def hierarchy_gap(
    sales: DataFrame, run_date: date, method: Weights | Search = Search.GRID
) -> DataFrame:
    """Compare each product's direct forecast to month end with its bottom-up municipal forecast.

    Each product total is an extra series with a null municipality, so one fit covers both levels.
    """
    calendar = RunCalendar(run_date)
    with_rollups = sales.withColumn(
        "municipality", F.explode(F.array("municipality", F.lit(None)))
    )
    series = pack_series(
        with_rollups, MUNICIPAL_SERIES, through=F.lit(calendar.last_closed_day)
    )
    is_direct = F.col("municipality").isNull()
    return (
        smoothing.forecast(
            smoothing.fit_models(series, method), calendar.days_remaining
        )
        .groupBy("product", "sale_date")
        .agg(
            F.count("municipality").alias("n_series"),
            F.sum(F.when(is_direct, F.col("forecast_qty"))).alias("direct_qty"),
            sum_or_zero(F.when(~is_direct, F.col("forecast_qty"))).alias(
                "bottom_up_qty"
            ),
        )
        .withColumn("gap", F.col("bottom_up_qty") - F.col("direct_qty"))
    )


def allocate_to_branches(
    daily_outlook: DataFrame,
    segment_facts: DataFrame,
    run_date: date,
    weight_month: str,
) -> DataFrame:
    """Allocate each segment's remaining sales outlook to territories by ``weight_month`` sales.

    Only territories with positive sales receive a share. If a segment has none, its full remainder
    goes to a null territory, so totals are preserved.
    """
    is_remaining_day = F.col("sale_date").between(
        run_date, RunCalendar(run_date).month_end
    )
    remainders = (
        clean_categories(daily_outlook)
        .filter(has_indicator(SALES) & is_remaining_day & all_not_null(*SEGMENT))
        .groupBy(*SEGMENT)
        .agg(sum_or_zero("final_qty").alias("remainder"))
    )
    shares = (
        segment_facts.filter(
            booked_in(weight_month) & has_indicator(SALES) & all_not_null("territory")
        )
        .groupBy(*SEGMENT, "territory")
        .agg(sum_or_zero("qty").alias("weight"))
        .filter(F.col("weight") > 0)
        .withColumn(
            "share",
            F.col("weight") / F.sum("weight").over(Window.partitionBy(*SEGMENT)),
        )
    )
    share = F.coalesce("share", F.lit(1.0))
    return remainders.join(shares, list(SEGMENT), "left").select(
        *SEGMENT,
        "territory",
        share.alias("share"),
        (share * F.col("remainder")).alias("allocated_qty"),
    )
