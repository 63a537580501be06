"""DuckDB SQL for projections and deflator checks."""

from monthcast.queries.common_sql import (
    ACQUISITION_FILTER,
    BRANCHES,
    FACTS,
    FIXED_WEIGHTS,
    GRID,
    GRID_WEIGHTS,
    HISTORY,
    MUNICIPAL_SALES,
    OUTLOOK,
    OWNED,
    WEEK,
    forecasts_cte,
    gap_filled_cte,
    smoothing_ctes,
    build_query,
)
from monthcast.queries.daily_sql import deflators_sql
from monthcast.queries.series_sql import SLICES

_SEGMENT = "product, unit, mgmt_group"

_GRID_SALES = f"""{OWNED},{GRID},
sales AS (SELECT * FROM owned WHERE indicator = 'VL' AND {ACQUISITION_FILTER}),
grid_sales AS (
    SELECT * FROM sales JOIN grid USING ({_SEGMENT}) WHERE sale_date >= DATE '2023-06-01'
)"""

SEGMENT_COVERAGE = build_query(
    HISTORY,
    GRID,
    f"""
wanted AS (
    SELECT *, unnest((SELECT list(DISTINCT mgmt_group) FROM grid)) AS mgmt_group, true AS on_grid
    FROM (SELECT *, unnest((SELECT list(DISTINCT unit) FROM grid)) AS unit
          FROM (SELECT DISTINCT product FROM grid))
),
spans AS (
    SELECT {_SEGMENT}, min(sale_date) AS first_date, max(sale_date) AS last_date,
           count(DISTINCT sale_date) AS seen, sum(qty) AS total
    FROM history WHERE indicator = 'VL' GROUP BY ALL
)""",
    select=f"""
SELECT {_SEGMENT},
       CASE WHEN on_grid IS NULL THEN 'off_grid' WHEN seen IS NULL THEN 'no_data'
            WHEN last_date - first_date < 13 THEN 'too_short' ELSE 'ok' END AS status,
       first_date, last_date, coalesce(last_date - first_date + 1, 0)::INT AS n_days,
       coalesce(seen, 0)::INT AS n_days_seen, coalesce(total, 0) AS qty
FROM wanted FULL JOIN spans USING ({_SEGMENT})""",
)

MONTH_END_PROJECTION_AS_OF = build_query(
    _GRID_SALES,
    gap_filled_cte("series", "grid_sales", _SEGMENT, through="DATE '2023-10-15'"),
    smoothing_ctes("series", _SEGMENT, GRID_WEIGHTS),
    forecasts_cte("16"),
    select=f"""
SELECT sale_date, {_SEGMENT}, indicator, false AS is_forecast, sum(qty) AS qty
FROM sales WHERE year_month = '202310' AND sale_date <= DATE '2023-10-15' GROUP BY ALL
UNION ALL SELECT sale_date, {_SEGMENT}, 'VL', true, forecast_qty FROM forecasts""",
)

OUTLOOK_CHANGE_BRIDGE = build_query(
    _GRID_SALES,
    f"""
known AS (
    FROM (SELECT *, unnest([DATE '2023-10-09', DATE '2023-10-16']) AS run_date FROM sales)
    WHERE loaded_at::DATE <= run_date AND sale_date < run_date
),
trained AS (FROM known JOIN grid USING ({_SEGMENT}) WHERE sale_date >= DATE '2023-06-01')""",
    gap_filled_cte(
        "series", "trained", f"run_date, {_SEGMENT}", through="run_date - 1"
    ),
    smoothing_ctes("series", f"run_date, {_SEGMENT}", GRID_WEIGHTS),
    forecasts_cte("DATE '2023-10-31' - last_date"),
    f"""
runs AS (
    SELECT *, if(day(run_date) = 16, qty, -qty) AS change FROM (
        SELECT run_date, {_SEGMENT}, sale_date, coalesce(qty, 0) AS qty FROM known
        WHERE year_month = '202310'
        UNION ALL SELECT run_date, {_SEGMENT}, sale_date, forecast_qty FROM forecasts
    )
)""",
    select=f"""
SELECT {_SEGMENT}, sum(if(day(run_date) = 9, qty, 0)) AS old_qty,
       sum(if(sale_date < DATE '2023-10-09', change, 0)) AS late_qty,
       sum(if(sale_date BETWEEN DATE '2023-10-09' AND DATE '2023-10-15', change, 0))
           AS surprise_qty,
       sum(if(sale_date > DATE '2023-10-15', change, 0)) AS reforecast_qty,
       sum(if(day(run_date) = 16, qty, 0)) AS new_qty
FROM runs GROUP BY ALL""",
)

RUN_DATE_BACKFILL = build_query(
    _GRID_SALES,
    f"""
known AS (
    SELECT * FROM (
        SELECT *, DATE '2023-09-01' + unnest(generate_series(1, 29))::INT AS run_date
        FROM grid_sales
    )
    WHERE loaded_at::DATE <= run_date
),
outcomes AS (
    SELECT {_SEGMENT}, coalesce(sum(qty) FILTER (strftime(sale_date, '%Y%m') = '202309'), 0)
               AS final_qty
    FROM grid_sales GROUP BY ALL
)""",
    gap_filled_cte("series", "known", f"run_date, {_SEGMENT}", through="run_date - 1"),
    smoothing_ctes("series", f"run_date, {_SEGMENT}", FIXED_WEIGHTS),
    forecasts_cte("DATE '2023-09-30' - last_date"),
    f"""
so_far AS (
    SELECT run_date, {_SEGMENT}, sum(if(sale_date >= DATE '2023-09-01', qty, 0)) AS known_qty
    FROM series GROUP BY ALL
),
ahead AS (
    SELECT run_date, {_SEGMENT}, sum(forecast_qty) AS forecast_qty FROM forecasts GROUP BY ALL
)""",
    select=f"""
SELECT *, final_qty - known_qty - forecast_qty AS error
FROM so_far JOIN ahead USING (run_date, {_SEGMENT}) JOIN outcomes USING ({_SEGMENT})""",
)

SEGMENT_SLICE_FORECAST = build_query(
    SLICES,
    gap_filled_cte("series", "slices", _SEGMENT, through="DATE '2023-10-15'"),
    smoothing_ctes("series", _SEGMENT, GRID_WEIGHTS),
    forecasts_cte("16"),
    select=f"SELECT {_SEGMENT}, sale_date, forecast_qty FROM forecasts",
)


def _build_projection_interval_ctes(source: str, keys: str) -> str:
    """Build the CTEs that compute 90% prediction intervals, ending with ``ranges``.

    ``effect`` is the cumulative impact of a one-step error over ``horizon`` days.
    """
    return f"""{gap_filled_cte("series", source, keys, through="DATE '2023-10-15'")},
{smoothing_ctes("series", keys, GRID_WEIGHTS)},
{forecasts_cte("16")},
effects AS (
    SELECT *, sum(if(horizon = 1, 1, alpha * (1 + (horizon - 1) * beta)
                                     + if(horizon % 7 = 1, gamma, 0)))
              OVER (PARTITION BY id ORDER BY horizon) AS effect
    FROM forecasts
),
theory AS (
    SELECT id, sum(forecast_qty) AS ahead, sum(effect * effect * sse / n_obs) AS variance
    FROM effects GROUP BY id
),
practice AS (
    SELECT id, count(*) AS n_weeks, sum(list_sum([
               m.y[s.t + h] - s.level - h * s.trend - s.season[(h - 1) % 7 + 1]
               FOR h IN range(1, 17)
           ]) ** 2) AS squares
    FROM models m JOIN states s USING (id, w)
    WHERE (m.n_obs - s.t) % 7 = 0 AND s.t BETWEEN 14 AND m.n_obs - 16 GROUP BY id
),
margins AS (
    SELECT {keys}, list_sum(y[greatest(n_obs - 14, 1):]) AS actual_qty, ahead,
           actual_qty + least(list_min(y), 0) AS lowest,
           1.6448536269514722 * sqrt(
               (4 * variance + coalesce(squares, 0)) / (4 + coalesce(n_weeks, 0))
           ) AS margin
    FROM spans JOIN theory USING (id) LEFT JOIN practice USING (id)
),
ranges AS (
    SELECT {keys}, actual_qty, ahead AS forecast_qty, actual_qty + ahead AS landing_qty,
           greatest(landing_qty - margin, lowest) AS low_qty,
           greatest(landing_qty, lowest) + margin AS high_qty
    FROM margins
)"""


MUNICIPALITY_LANDING_RANGE = build_query(
    MUNICIPAL_SALES,
    _build_projection_interval_ctes("municipal_sales", "municipality, product"),
    select="FROM ranges",
)

_SALES_FILTER = """indicator IN ('VL', 'VLL') AND detail <> 'MIG BASE'
      AND product IS NOT NULL AND territory IS NOT NULL"""

BRANCH_OUTLOOK_RISK = build_query(
    FACTS,
    BRANCHES,
    f"""
sold AS (FROM facts WHERE sale_date >= DATE '2023-06-01' AND {_SALES_FILTER}),
latest AS (
    FROM branches WHERE year_month = '202310' AND {_SALES_FILTER}
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY indicator, product, territory)
),
published AS (
    SELECT indicator, product, territory, coalesce(sum(qty), 0) AS outlook_qty
    FROM latest GROUP BY ALL
)""",
    _build_projection_interval_ctes("sold", "indicator, product, territory"),
    select="""
SELECT *, CASE WHEN outlook_qty BETWEEN round(low_qty, 6) AND round(high_qty, 6) THEN 'plausible'
               WHEN outlook_qty > round(high_qty, 6) THEN 'too_high'
               WHEN outlook_qty < round(low_qty, 6) THEN 'too_low'
               ELSE 'no_forecast' END AS verdict
FROM published LEFT JOIN ranges USING (indicator, product, territory)""",
)

FORECAST_HIERARCHY_GAP = build_query(
    MUNICIPAL_SALES,
    """
levels AS (
    SELECT * FROM municipal_sales
    UNION ALL SELECT * REPLACE (NULL AS municipality) FROM municipal_sales
)""",
    gap_filled_cte(
        "series", "levels", "municipality, product", through="DATE '2023-10-15'"
    ),
    smoothing_ctes("series", "municipality, product", GRID_WEIGHTS),
    forecasts_cte("16"),
    select="""
SELECT product, sale_date, count(municipality) AS n_series,
       sum(forecast_qty) FILTER (municipality IS NULL) AS direct_qty,
       sum(if(municipality IS NULL, 0, forecast_qty)) AS bottom_up_qty,
       bottom_up_qty - direct_qty AS gap
FROM forecasts GROUP BY product, sale_date HAVING direct_qty IS NOT NULL""",
)

FORECAST_SPLIT_TO_BRANCHES = build_query(
    OWNED,
    OUTLOOK,
    f"""
remainders AS (
    SELECT {_SEGMENT}, coalesce(sum(final_qty), 0) AS remainder FROM outlook
    WHERE indicator = 'VL' AND sale_date BETWEEN DATE '2023-10-16' AND DATE '2023-10-31'
      AND product IS NOT NULL AND unit IS NOT NULL AND mgmt_group IS NOT NULL
    GROUP BY ALL
),
weights AS (
    SELECT {_SEGMENT}, territory, sum(qty) AS weight FROM owned
    WHERE year_month = '202309' AND indicator = 'VL' AND {ACQUISITION_FILTER} AND territory IS NOT NULL
    GROUP BY ALL HAVING weight > 0
)""",
    select=f"""
SELECT {_SEGMENT}, territory,
       coalesce(weight / sum(weight) OVER (PARTITION BY {_SEGMENT}), 1) AS share,
       share * remainder AS allocated_qty
FROM remainders LEFT JOIN weights USING ({_SEGMENT})""",
)

DEFLATOR_HISTORY = build_query(
    OWNED,
    f"""
sums AS (
    SELECT year_month, {_SEGMENT}, {WEEK} AS week,
           coalesce(sum(qty) FILTER (indicator = 'VL'), 0) AS qty_vl,
           coalesce(sum(qty) FILTER (indicator = 'VLL'), 0) AS qty_vll
    FROM owned
    WHERE {ACQUISITION_FILTER} AND indicator IN ('VL', 'VLL')
      AND regexp_full_match(year_month, '20230[1-9]')
    GROUP BY ALL
)""",
    select=f"""
SELECT *, qty_vll / nullif(qty_vl, 0) - 1 AS pct,
       sum(qty_vll) OVER pool / nullif(sum(qty_vl) OVER pool, 0) - 1 AS pooled_pct
FROM sums
WINDOW pool AS (PARTITION BY {_SEGMENT}, week ORDER BY year_month::INT RANGE 2 PRECEDING)""",
)

DEFLATOR_BACKTEST = build_query(
    OWNED,
    f"august AS ({deflators_sql('202308')})",
    f"september AS ({deflators_sql('202309')})",
    """
paired AS (
    SELECT s.product, s.unit, s.mgmt_group, s.week, coalesce(s.qty_vl, 0) AS qty_vl,
           coalesce(s.qty_vll, 0) AS qty_vll, coalesce(a.pct, 0) AS pct,
           a.pct IS NULL AS pct_missing
    FROM september s LEFT JOIN august a
      ON [s.product, s.unit, s.mgmt_group, s.week]
         IS NOT DISTINCT FROM [a.product, a.unit, a.mgmt_group, a.week]
)""",
    select="""
SELECT *, qty_vl * (1 + pct) AS predicted_vll, qty_vll - predicted_vll AS error FROM paired""",
)
