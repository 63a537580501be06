"""DuckDB reference queries for the daily job results that don't depend on a least-squares fit."""

from monthcast.queries.common_sql import (
    ACQUISITION_FILTER,
    GRID,
    HISTORY,
    INDICATOR_SUMS,
    LEGACY,
    OUTLOOK,
    OWNED,
    WEEK,
    gap_filled_cte,
    build_query,
)
from monthcast.queries.loads_sql import BRANCH_OUTLOOK_UPSERT
from monthcast.queries.reports_sql import BRANCH_PIVOT, BRANCH_SUMMARY, DAILY_PIVOT


def _segment_days_sql(condition: str) -> str:
    return f"""
SELECT sale_date, indicator, product, unit, mgmt_group, sum(qty) AS qty
FROM owned WHERE {ACQUISITION_FILTER} AND {condition} GROUP BY ALL"""


def deflators_sql(month: str) -> str:
    """Build the query for one booking month's deflators from the ``owned`` CTE."""
    return f"""
SELECT *, qty_vll / nullif(qty_vl, 0) - 1 AS pct
FROM (
    SELECT product, unit, mgmt_group, {WEEK} AS week, {INDICATOR_SUMS}
    FROM owned WHERE year_month = '{month}' AND {ACQUISITION_FILTER} AND indicator IN ('VL', 'VLL')
    GROUP BY ALL
)"""


_MONTH_ACTUALS = _segment_days_sql(
    "indicator IN ('VL', 'VLL') AND year_month = '202310'"
)

DEFLATOR_REFRESH = build_query(OWNED, select=deflators_sql("202308"))

MONTH_ACTUALS_RELOAD = build_query(
    OWNED, select=_segment_days_sql("indicator = 'VL' AND year_month = '202310'")
)

TRAINING_BASE_BUILD = build_query(OWNED, select=_segment_days_sql("indicator = 'VL'"))

FITTED_SEGMENT_SERIES = build_query(
    HISTORY,
    GRID,
    "listed AS (FROM history JOIN grid USING (product, unit, mgmt_group) WHERE indicator = 'VL')",
    gap_filled_cte("series", "listed", "product, unit, mgmt_group"),
    select="SELECT product, unit, mgmt_group, sale_date, qty FROM series WHERE n >= 14",
)

NET_OUTLOOK_WITHOUT_FORECAST_QTY = build_query(
    OWNED,
    f"deflators AS ({deflators_sql('202308')})",
    f"""
ahead AS (
    SELECT *, {WEEK} AS week
    FROM (SELECT product, unit, mgmt_group,
                 max(sale_date) + unnest(generate_series(1, 16))::INT AS sale_date
          FROM ({FITTED_SEGMENT_SERIES}) GROUP BY product, unit, mgmt_group)
)""",
    select=f"""
SELECT * EXCLUDE (qty), false AS is_forecast, qty AS actual_qty, NULL::DOUBLE AS pct,
       NULL::BOOLEAN AS pct_missing
FROM ({_MONTH_ACTUALS})
UNION ALL SELECT sale_date, 'VL', product, unit, mgmt_group, true, NULL, NULL, NULL FROM ahead
UNION ALL SELECT sale_date, 'VLL', product, unit, mgmt_group, true, NULL, coalesce(pct, 0),
                 pct IS NULL
          FROM ahead LEFT JOIN deflators USING (product, unit, mgmt_group, week)""",
)

DAILY_RUN_RESTART = build_query(
    OWNED,
    GRID,
    f"deflators AS ({deflators_sql('202308')})",
    f"""base AS ({_segment_days_sql("indicator = 'VL'")})""",
    f"actuals AS ({_MONTH_ACTUALS})",
    """
fitted AS (
    SELECT product, unit, mgmt_group FROM base JOIN grid USING (product, unit, mgmt_group)
    WHERE sale_date >= DATE '2023-06-01'
    GROUP BY ALL HAVING max(sale_date) - min(sale_date) + 1 >= 14
),
ahead AS (SELECT 16 * count(*) FROM fitted)""",
    select="""
SELECT 'deflator' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_forecast_rows,
       coalesce(sum(qty_vl), 0) AS actual_total
FROM deflators
UNION ALL SELECT 'training_base', count(*), 0, coalesce(sum(qty), 0) FROM base
UNION ALL SELECT 'projection', count(*) + (FROM ahead), (FROM ahead), coalesce(sum(qty), 0)
          FROM actuals WHERE indicator = 'VL'
UNION ALL SELECT 'net_outlook', count(*) + 2 * (FROM ahead), 2 * (FROM ahead), coalesce(sum(qty), 0)
          FROM actuals""",
)

OUTLOOK_REPORT_PUBLISH = f"""
SELECT table_name, DATE '2023-10-16' AS run_date, n_rows, coalesce(qty, 0) AS total_qty
FROM (
    SELECT 'branch_data' AS table_name, count(*) AS n_rows, sum(qty) AS qty FROM ({BRANCH_SUMMARY})
    UNION ALL SELECT 'branch_pivot', count(*), sum(total) FILTER (is_total) FROM ({BRANCH_PIVOT})
    UNION ALL SELECT 'daily_data', count(*), sum(final_qty) FROM daily_outlook
    UNION ALL SELECT 'daily_pivot', count(*), sum(total) FILTER (is_total) FROM ({DAILY_PIVOT})
)"""

LEGACY_OUTLOOK_SYNC = build_query(
    LEGACY,
    OUTLOOK,
    f"""
figures AS (
    SELECT year_month, indicator, product, unit, territory, sum(held) AS legacy_qty,
           coalesce(sum(revised), sum(held)) AS figure
    FROM (SELECT *, coalesce(qty, 0) AS held FROM legacy
          UNION ALL BY NAME SELECT *, coalesce(qty, 0) AS revised FROM ({BRANCH_OUTLOOK_UPSERT}))
    GROUP BY ALL
),
targets AS (
    SELECT ['202310', indicator, product, unit] AS line, coalesce(sum(final_qty), 0) AS target
    FROM outlook WHERE indicator IN ('VL', 'VLL') AND strftime(sale_date, '%Y%m') = '202310'
    GROUP BY ALL
)""",
    select="""
SELECT coalesce(year_month, line[1]) AS year_month, coalesce(indicator, line[2]) AS indicator,
       coalesce(product, line[3]) AS product, coalesce(unit, line[4]) AS unit, territory,
       legacy_qty,
       CASE WHEN target IS NULL THEN figure
            WHEN abs(sum(figure) OVER branches) > 1e-6
                THEN target * figure / sum(figure) OVER branches
            ELSE target / count(*) OVER branches END AS qty
FROM figures FULL JOIN targets ON line IS NOT DISTINCT FROM [year_month, indicator, product, unit]
WINDOW branches AS (PARTITION BY line)""",
)
