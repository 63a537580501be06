"""DuckDB SQL queries for the time series and their seasonal decompositions."""

from monthcast.queries.common_sql import (
    ACQUISITION_FILTER,
    FACTS,
    HISTORY,
    SERIES,
    gap_filled_cte,
    build_query,
)


def build_decomposition_ctes(period: int, keys: str = "municipality, product") -> str:
    """Build the CTEs that decompose the ``series`` table into ``components_<period>``."""
    half_window = period // 2
    endpoint_correction = 0 if period % 2 else 0.5
    return f"""
trends_{period} AS (
    SELECT *, (t - 1) % {period} AS phase,
           CASE WHEN n >= {2 * period} AND count(*) OVER span = {2 * half_window + 1} THEN (
               sum(qty) OVER span
               - {endpoint_correction} * (first_value(qty) OVER span + last_value(qty) OVER span)
           ) / {period} END AS trend
    FROM series
    WINDOW span AS (
        PARTITION BY {keys} ORDER BY t ROWS BETWEEN {half_window} PRECEDING AND {half_window} FOLLOWING
    )
),
seasons_{period} AS (
    SELECT {keys}, phase, mean - avg(mean) OVER (PARTITION BY {keys}) AS seasonal
    FROM (SELECT {keys}, phase, avg(qty - trend) AS mean FROM trends_{period} GROUP BY ALL)
),
components_{period} AS (
    SELECT {keys}, sale_date, qty, trend, seasonal, qty - trend - seasonal AS residual
    FROM trends_{period} JOIN seasons_{period} USING ({keys}, phase)
)"""


RESAMPLE_DAILY = build_query(SERIES, select="SELECT * EXCLUDE (t, n) FROM series")

RESAMPLE_MONTHLY = build_query(
    FACTS,
    f"""
months AS (
    SELECT municipality, product, indicator, date_trunc('month', sale_date)::DATE AS month_start,
           sum(qty) AS qty, count(DISTINCT sale_date) AS n_days_seen
    FROM facts
    WHERE {ACQUISITION_FILTER} AND sale_date >= DATE '2023-01-01'
      AND municipality IS NOT NULL AND product IS NOT NULL AND indicator IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT municipality, product, indicator,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM months GROUP BY municipality, product, indicator
)""",
    select="""
SELECT calendar.*, coalesce(qty, 0) AS qty, coalesce(n_days_seen, 0)::INT AS n_days_seen
FROM calendar LEFT JOIN months USING (municipality, product, indicator, month_start)""",
)

SLICES = f"""{HISTORY},
slices AS (
    SELECT product, unit, mgmt_group, sale_date, sum(qty) AS qty FROM history WHERE indicator = 'VL'
    GROUP BY sale_date, CUBE (product, unit, mgmt_group)
    HAVING (product IS NOT NULL OR grouping(product) = 1)
       AND (unit IS NOT NULL OR grouping(unit) = 1)
       AND (mgmt_group IS NOT NULL OR grouping(mgmt_group) = 1)
)"""

SEGMENT_SLICE_SERIES = build_query(
    SLICES,
    gap_filled_cte("series", "slices", "product, unit, mgmt_group"),
    select="SELECT * EXCLUDE (t, n) FROM series",
)

SERIES_HEAD_TAIL = build_query(
    SERIES,
    select="""
SELECT municipality, product, 'head' AS side, t AS ordinal, sale_date, qty FROM series WHERE t <= 5
UNION ALL
SELECT municipality, product, 'tail', n - t + 1, sale_date, qty FROM series WHERE n - t < 5""",
)

TRAIN_TEST_SPLIT = build_query(
    SERIES,
    "sides AS (SELECT *, sale_date < DATE '2023-08-01' AS is_train FROM series)",
    select="""
SELECT municipality, product, min(sale_date) AS first_date, max(sale_date) AS last_date,
       max(t - 1) FILTER (sale_date = DATE '2023-08-01') AS cutoff_position,
       (count(*) FILTER (is_train))::INT AS n_train,
       (count(*) FILTER (NOT is_train))::INT AS n_test,
       sum(if(is_train, qty, 0)) AS train_qty, sum(if(is_train, 0, qty)) AS test_qty
FROM sides GROUP BY ALL""",
)

DECOMPOSE_WEEKLY = build_query(
    SERIES, build_decomposition_ctes(7), select="SELECT * FROM components_7"
)

DECOMPOSE_THIRTY_DAY = build_query(
    SERIES, build_decomposition_ctes(30), select="SELECT * FROM components_30"
)

SEASONAL_STRENGTH = build_query(
    SERIES,
    build_decomposition_ctes(7),
    build_decomposition_ctes(30),
    select="""
SELECT municipality, product, period_days, count(*)::INT AS n_days,
       var_pop(residual) AS residual_variance, var_pop(seasonal + residual) AS detrended_variance,
       CASE WHEN detrended_variance >= 1e-9
            THEN greatest(1 - residual_variance / detrended_variance, 0) END AS strength
FROM (SELECT 7 AS period_days, * FROM components_7 UNION ALL SELECT 30, * FROM components_30)
WHERE residual IS NOT NULL GROUP BY municipality, product, period_days""",
)

RESIDUAL_OUTLIERS = build_query(
    SERIES,
    build_decomposition_ctes(7),
    """
spreads AS (
    SELECT municipality, product, avg(residual) AS mean, stddev_pop(residual) AS deviation
    FROM components_7 GROUP BY ALL HAVING deviation >= 1e-6
)""",
    select="""
SELECT municipality, product, sale_date, qty, trend + seasonal AS expected_qty,
       (residual - mean) / deviation AS score
FROM components_7 JOIN spreads USING (municipality, product) WHERE abs(round(score, 6)) > 3""",
)
