"""Common table expressions (CTEs) shared by the DuckDB reference queries."""


def _clean_columns_sql(*columns: str) -> str:
    return ", ".join(f"upper(rtrim({name}, ' ')) AS {name}" for name in columns)


def build_query(*ctes: str, select: str) -> str:
    """Build a query from CTEs and a final ``SELECT``."""
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


ACQUISITION_FILTER = "detail IN ('NOVOS CLIENTES', 'MIG AQUISICAO')"

SALE_DATE = """
    CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}')
         THEN try_strptime(replace(date_text, '-', '/'), '%d/%m/%Y')::DATE END"""

WEEK = """
    CASE WHEN day(sale_date) <= 7 THEN 'S1' WHEN day(sale_date) <= 14 THEN 'S2'
         WHEN day(sale_date) <= 21 THEN 'S3' WHEN day(sale_date) <= 28 THEN 'S4' ELSE 'S5' END"""

INDICATOR_SUMS = """
    sum(if(indicator = 'VL', qty, 0)) AS qty_vl, sum(if(indicator = 'VLL', qty, 0)) AS qty_vll"""

FACTS = f"""
facts AS (
    SELECT date_text, year_month, qty, loaded_at, {SALE_DATE} AS sale_date,
           {_clean_columns_sql("indicator", "detail", "product", "unit", "territory", "municipality")},
           {_clean_columns_sql("channel", "sale_type", "speed", "segmentation", "cell_class")}
    FROM sales_fact
)"""

OWNED = f"""{FACTS},
channels AS (SELECT {_clean_columns_sql("channel", "management", "final_channel")} FROM channel_map),
regions AS (SELECT {_clean_columns_sql("territory", "regional_code")} FROM region_map),
owned AS (
    SELECT facts.*,
           CASE management
               WHEN 'GESTAO NACIONAL' THEN
                   CASE WHEN final_channel IN ('TLV RECEPTIVO', 'TLV ATIVO', 'TLV PP') THEN 'TLV'
                        WHEN final_channel = 'WEB' THEN 'WEB'
                        ELSE management END
               WHEN 'GESTAO REGIONAL' THEN regional_code
               ELSE management
           END AS mgmt_group
    FROM facts LEFT JOIN channels USING (channel) LEFT JOIN regions USING (territory)
)"""

GRID = f"""
grid AS (SELECT DISTINCT {_clean_columns_sql("product", "unit", "mgmt_group")} FROM segment_grid)"""

HISTORY = f"""
history AS (
    SELECT sale_date, qty, {_clean_columns_sql("indicator", "product", "unit", "mgmt_group")}
    FROM proforma_base WHERE sale_date >= DATE '2023-06-01'
)"""

BRANCHES = f"""
branches AS (
    SELECT year_month, qty, updated_at,
           {_clean_columns_sql("indicator", "detail", "product", "unit", "territory")}
    FROM branch_outlook
)"""

LEGACY = f"""
legacy AS (
    SELECT year_month, qty, {_clean_columns_sql("indicator", "product", "unit", "territory")}
    FROM legacy_outlook
)"""

OUTLOOK = f"""
outlook AS (
    SELECT sale_date, final_qty, {_clean_columns_sql("indicator", "product", "unit", "mgmt_group")}
    FROM daily_outlook
)"""

MUNICIPAL_SALES = f"""{FACTS},
municipal_sales AS (
    SELECT * FROM facts
    WHERE indicator = 'VL' AND {ACQUISITION_FILTER} AND sale_date >= DATE '2023-01-01'
      AND municipality IS NOT NULL AND product IS NOT NULL
)"""


def gap_filled_cte(
    name: str, source: str, keys: str, through: str | None = None
) -> str:
    """Build the CTE ``name``: zero-filled daily sums of ``source``, with day index ``t`` of ``n``."""
    return f"""
{name}_days AS (
    SELECT {keys}, sale_date, qty FROM {source} WHERE sale_date <= {through or "sale_date"}
),
{name} AS (
    SELECT {keys}, sale_date, coalesce(sum(qty), 0) AS qty,
           (row_number() OVER (PARTITION BY {keys} ORDER BY sale_date))::INT AS t,
           (count(*) OVER (PARTITION BY {keys}))::INT AS n
    FROM (
        SELECT * FROM {name}_days
        UNION ALL
        SELECT {keys}, unnest(generate_series(
                   min(sale_date), {through or "max(sale_date)"}, INTERVAL 1 DAY))::DATE, 0
        FROM {name}_days GROUP BY {keys}
    )
    GROUP BY {keys}, sale_date
)"""


SERIES = f"{MUNICIPAL_SALES},{gap_filled_cte('series', 'municipal_sales', 'municipality, product')}"

FIXED_WEIGHTS = "[{alpha: 0.3::DOUBLE, beta: 0.05::DOUBLE, gamma: 0.1::DOUBLE}]"

GRID_WEIGHTS = """(
    SELECT list({alpha: alpha::DOUBLE, beta: beta::DOUBLE, gamma: gamma::DOUBLE})
    FROM (SELECT *, unnest([0, 0.05, 0.1, 0.3, 0.5]) AS gamma
          FROM (SELECT *, unnest([0, 0.01, 0.05, 0.1, 0.3]) AS beta
                FROM (SELECT unnest([0.1, 0.3, 0.5, 0.7, 0.9]) AS alpha)))
    WHERE beta <= alpha AND alpha + gamma <= 1
)"""


def smoothing_ctes(series: str, keys: str, weights: str) -> str:
    """Build CTEs that smooth a ``gap_filled_cte`` table with each set of candidate weights.

    ``spans`` has one row per series, ``states`` one per candidate and day, and ``models`` the final
    state of each series' best candidate. ``season[1]`` is the next day's seasonal component.
    """
    return f"""
spans AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY {keys}) AS id, {keys}, max(n) AS n_obs,
           min(sale_date) AS first_date, max(sale_date) AS last_date, list(qty ORDER BY t) AS y
    FROM {series} GROUP BY {keys}
),
observations AS MATERIALIZED (
    SELECT id, unnest(y) AS qty, generate_subscripts(y, 1) AS t FROM spans
),
starts AS (
    SELECT id, y[1:7] AS first_week, (list_avg(y[8:14]) - list_avg(y[1:7])) / 7 AS trend,
           list_avg(y[1:7]) - 4 * trend AS level
    FROM spans WHERE n_obs >= 14
),
states AS (
    SELECT id, unnest({weights}) AS w, 0 AS t, level, trend,
           list_transform(first_week, lambda qty, j: qty - level - j * trend) AS season,
           0::DOUBLE AS sse, NULL::DOUBLE AS error
    FROM starts
    UNION ALL
    SELECT id, w, t + 1, level + trend + w.alpha * e, trend + w.alpha * w.beta * e,
           list_append(season[2:], season[1] + w.gamma * e), sse + e * e, e
    FROM (
        SELECT s.*, o.qty - (level + trend + season[1]) AS e
        FROM states s JOIN observations o ON o.id = s.id AND o.t = s.t + 1
    )
),
finals AS (
    SELECT *, min(sse) OVER (PARTITION BY id) AS least
    FROM states JOIN spans USING (id) WHERE t = n_obs
),
models AS (
    SELECT *, w.alpha, w.beta, w.gamma FROM finals WHERE sse - least <= 1e-9 * (1 + least)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY w.alpha, w.beta, w.gamma) = 1
)"""


def forecasts_cte(max_horizon: str, source: str = "models") -> str:
    """Build the ``forecasts`` CTE, with one row per model state in ``source`` and forecast day."""
    return f"""
forecasts AS (
    SELECT *, last_date + horizon AS sale_date,
           level + horizon * trend + season[(horizon - 1) % 7 + 1] AS forecast_qty
    FROM (SELECT *, unnest(generate_series(1, {max_horizon}))::INT AS horizon FROM {source})
)"""
