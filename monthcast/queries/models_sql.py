"""DuckDB SQL for smoothing with fixed or grid search weights. Least squares has no SQL version."""

from monthcast.queries.common_sql import (
    FIXED_WEIGHTS,
    GRID_WEIGHTS,
    MUNICIPAL_SALES,
    SERIES,
    forecasts_cte,
    gap_filled_cte,
    smoothing_ctes,
    build_query,
)
from monthcast.queries.facts_sql import STUDY_EXTRACT
from monthcast.queries.series_sql import build_decomposition_ctes

_KEYS = "municipality, product"
_FIXED_SMOOTHING_CTE = smoothing_ctes("series", _KEYS, FIXED_WEIGHTS)
_GRID_SMOOTHING_CTE = smoothing_ctes("series", _KEYS, GRID_WEIGHTS)
_SEASON_COLUMNS = ", ".join(
    f"season[({iso_weekday} - isodow(s.last_date) + 13) % 7 + 1] AS season_{day}"
    for iso_weekday, day in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), start=1
    )
)


def _build_model_select(model_columns: str) -> str:
    return f"""
SELECT s.municipality, s.product, if(s.n_obs >= 14, 'ok', 'too_short') AS status, s.n_obs,
       s.last_date, {model_columns}, {_SEASON_COLUMNS}
FROM spans s LEFT JOIN models USING (id)"""


SMOOTHING_FIXED = build_query(
    SERIES, _FIXED_SMOOTHING_CTE, select=_build_model_select("sse, level, trend")
)

SMOOTHING_GRID_SEARCH = build_query(
    SERIES,
    _GRID_SMOOTHING_CTE,
    select=_build_model_select("alpha, beta, gamma, sse, level, trend"),
)

SAVED_MODEL_FORECAST = build_query(
    SERIES,
    _GRID_SMOOTHING_CTE,
    forecasts_cte("7"),
    select="SELECT municipality, product, sale_date, horizon, forecast_qty FROM forecasts",
)

SMOOTHING_STATE_UPDATE = build_query(
    SERIES,
    _FIXED_SMOOTHING_CTE,
    select="""
SELECT municipality, product, first_date + t - 1 AS sale_date, qty, qty - error AS predicted_qty,
       error, level, trend
FROM states JOIN observations USING (id, t) JOIN spans USING (id)
WHERE first_date + 14 <= DATE '2023-10-01' AND sale_date >= DATE '2023-10-01'""",
)

MODEL_STORE_REFRESH = build_query(
    MUNICIPAL_SALES,
    """
loads AS (
    SELECT *, true AS is_stored FROM municipal_sales WHERE loaded_at < DATE '2023-10-14'
    UNION ALL SELECT *, false FROM municipal_sales
)""",
    gap_filled_cte("series", "loads", f"is_stored, {_KEYS}"),
    smoothing_ctes("series", f"is_stored, {_KEYS}", GRID_WEIGHTS),
    f"""
news AS (
    SELECT {_KEYS}, min(sale_date) AS earliest FROM municipal_sales
    WHERE loaded_at >= DATE '2023-10-14' GROUP BY ALL
),
saved AS (
    SELECT s.municipality, s.product, s.n_obs AS n_saved, s.last_date AS saved_through, w AS saved_w
    FROM spans s LEFT JOIN models USING (id) WHERE s.is_stored
),
actions AS (
    SELECT s.*, CASE WHEN n_saved IS NULL THEN 'added' WHEN earliest IS NULL THEN 'kept'
                     WHEN n_saved < 14 OR earliest <= saved_through THEN 'refitted'
                     ELSE 'advanced' END AS done,
           if(done = 'advanced', saved_w, best_w) AS w
    FROM spans s LEFT JOIN saved USING ({_KEYS}) LEFT JOIN news USING ({_KEYS})
    LEFT JOIN (SELECT id, w AS best_w FROM models) USING (id) WHERE NOT is_stored
)""",
    select=f"""
SELECT s.municipality, s.product, done AS action, if(s.n_obs >= 14, 'ok', 'too_short') AS status,
       s.n_obs, s.last_date, s.w.alpha, s.w.beta, s.w.gamma, sse, level, trend, {_SEASON_COLUMNS}
FROM actions s LEFT JOIN finals USING (id, w)""",
)

BACKTEST_ERRORS = build_query(
    SERIES,
    "training AS (SELECT * REPLACE (t AS n) FROM series WHERE sale_date < DATE '2023-08-01')",
    smoothing_ctes("training", _KEYS, GRID_WEIGHTS),
    forecasts_cte("31"),
    select="""
SELECT municipality, product, count(*)::INT AS n_test, avg(abs(qty - forecast_qty)) AS mae,
       sqrt(avg((qty - forecast_qty) ** 2)) AS rmse, avg(qty - forecast_qty) AS bias,
       avg(abs(qty - y[n_obs - 6 + (horizon - 1) % 7])) AS naive_mae
FROM forecasts JOIN series USING (municipality, product, sale_date) GROUP BY ALL""",
)

ROLLING_ORIGIN_BACKTEST = build_query(
    SERIES,
    _FIXED_SMOOTHING_CTE,
    """
origins AS MATERIALIZED (
    SELECT id, product, t, first_date + t - 1 AS last_date, level, trend, season
    FROM states JOIN spans USING (id) WHERE t >= 14 AND isodow(first_date + t - 1) = 7
)""",
    forecasts_cte("30", source="origins"),
    select="""
SELECT product, horizon, count(*) AS n_forecasts, avg(abs(qty - forecast_qty)) AS mae,
       sqrt(avg((qty - forecast_qty) ** 2)) AS rmse, avg(qty - forecast_qty) AS bias
FROM forecasts f JOIN observations o ON o.id = f.id AND o.t = f.t + horizon GROUP BY ALL""",
)

STUDY_TRAIN_AND_TEST_LAYERS = build_query(
    f"net_sales AS (FROM ({STUDY_EXTRACT}) WHERE indicator = 'VLL')",
    gap_filled_cte("series", "net_sales", "indicator"),
    build_decomposition_ctes(7, "indicator"),
    build_decomposition_ctes(30, "indicator"),
    select="""
SELECT if(sale_date < DATE '2023-08-01', 'train', 'test') AS layer, sale_date, w.qty AS actual_qty,
       w.trend AS trend_7, w.seasonal AS seasonal_7, m.trend AS trend_30, m.seasonal AS seasonal_30,
       NULL AS forecast_qty, NULL AS alpha, NULL AS beta, NULL AS gamma
FROM components_7 w JOIN components_30 m USING (sale_date) ORDER BY sale_date""",
)
