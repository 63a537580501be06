"""DuckDB SQL for extracts and profiles. ``*_EXACT`` queries use exact, not approximate, counts."""

from monthcast.queries.common_sql import (
    ACQUISITION_FILTER,
    FACTS,
    HISTORY,
    INDICATOR_SUMS,
    MUNICIPAL_SALES,
    OWNED,
    WEEK,
    build_query,
)

FACT_MANAGEMENT_GROUP = build_query(
    OWNED,
    select="""
SELECT sale_date, year_month, indicator, detail, product, unit, territory, municipality, channel,
       mgmt_group, qty, loaded_at
FROM owned""",
)

STUDY_EXTRACT = build_query(
    FACTS,
    select=f"""
SELECT sale_date, product, indicator, unit, territory, municipality, channel, sum(qty) AS qty
FROM facts WHERE {ACQUISITION_FILTER} AND year_month BETWEEN '202301' AND '202308' GROUP BY ALL""",
)

EXTRACT_PROFILE = f"""
SELECT column_name, ordinal,
       CASE ordinal WHEN 1 THEN 'date' WHEN 8 THEN 'double' ELSE 'string' END AS data_type,
       n_rows, n_rows - n_filled AS n_null, n_filled
FROM (
    SELECT unnest(['sale_date', 'product', 'indicator', 'unit', 'territory', 'municipality',
                   'channel', 'qty']) AS column_name,
           unnest(generate_series(1, 8))::INT AS ordinal, count(*) AS n_rows,
           unnest([count(sale_date), count(product), count(indicator), count(unit),
                   count(territory), count(municipality), count(channel), count(qty)]) AS n_filled
    FROM ({STUDY_EXTRACT})
)"""

MUNICIPAL_INDICATOR_SUMS = build_query(
    FACTS,
    select=f"""
SELECT year_month, municipality, product, {INDICATOR_SUMS}
FROM facts WHERE {ACQUISITION_FILTER} AND indicator IN ('VL', 'VLL') GROUP BY ALL""",
)

TRAINING_HISTORY = build_query(
    HISTORY,
    select="""
SELECT sale_date, indicator, product, unit, mgmt_group, sum(qty) AS qty
FROM history GROUP BY ALL""",
)

PROFORMA_GAP = build_query(
    HISTORY,
    OWNED,
    f"""
supplied AS (
    SELECT sale_date, [product, unit, mgmt_group] AS segment, sum(qty) AS proforma_qty
    FROM history WHERE indicator = 'VL' GROUP BY ALL
),
rebuilt AS (
    SELECT sale_date, [product, unit, mgmt_group] AS segment, sum(qty) AS fact_qty
    FROM owned WHERE indicator = 'VL' AND {ACQUISITION_FILTER} AND sale_date >= DATE '2023-06-01'
    GROUP BY ALL
),
paired AS (
    SELECT coalesce(s.sale_date, r.sale_date) AS sale_date,
           coalesce(s.segment, r.segment) AS segment, proforma_qty, fact_qty,
           CASE WHEN r.sale_date IS NULL THEN 'proforma_only'
                WHEN s.sale_date IS NULL THEN 'facts_only' ELSE 'both' END AS found_in
    FROM supplied s FULL JOIN rebuilt r
      ON s.sale_date = r.sale_date AND s.segment IS NOT DISTINCT FROM r.segment
)""",
    select="""
SELECT sale_date, segment[1] AS product, segment[2] AS unit, segment[3] AS mgmt_group, found_in,
       proforma_qty, fact_qty, coalesce(proforma_qty, 0) - coalesce(fact_qty, 0) AS gap
FROM paired""",
)

LOOKUP_AUDIT = build_query(
    OWNED,
    """
used AS (
    SELECT 'channel' AS lookup, channel AS lookup_key, count(*) AS n, sum(qty) AS total
    FROM facts GROUP BY ALL
    UNION ALL SELECT 'territory', territory, count(*), sum(qty) FROM facts GROUP BY ALL
),
listed AS (
    SELECT 'channel' AS lookup, channel AS lookup_key, count(*) AS n FROM channels GROUP BY ALL
    UNION ALL SELECT 'territory', territory, count(*) FROM regions GROUP BY ALL
)""",
    select="""
SELECT lookup, lookup_key, coalesce(used.n, 0) AS n_facts, coalesce(total, 0) AS qty,
       coalesce(listed.n, 0) AS n_map_rows,
       CASE WHEN n_map_rows = 0 THEN 'unmapped' WHEN n_map_rows > 1 THEN 'repeated'
            WHEN n_facts = 0 THEN 'unused' ELSE 'ok' END AS verdict,
       if(n_map_rows > 1, qty * (n_map_rows - 1), 0) AS excess_qty
FROM used FULL JOIN listed USING (lookup, lookup_key) WHERE lookup_key IS NOT NULL""",
)

DATE_TEXT_AUDIT = build_query(
    FACTS,
    select=f"""
SELECT date_text, year_month, count(*) AS n_rows, sale_date, {WEEK} AS week,
       strftime(sale_date, '%Y%m') = year_month AS month_agrees
FROM facts GROUP BY ALL""",
)

LATE_ARRIVAL_PROFILE = build_query(
    FACTS,
    """
lags AS (
    SELECT indicator, (loaded_at::DATE - sale_date)::INT AS lag_days, count(*) AS n_rows,
           coalesce(sum(qty), 0) AS qty
    FROM facts
    WHERE indicator IS NOT NULL AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2023-08-31'
    GROUP BY ALL
)""",
    select="""
SELECT *, sum(n_rows) OVER (PARTITION BY indicator ORDER BY lag_days)
          / sum(n_rows) OVER (PARTITION BY indicator) AS arrived_share
FROM lags""",
)

LATE_FACT_NOWCAST = build_query(
    FACTS,
    """
known AS (
    SELECT indicator, product, sale_date, loaded_at::DATE - sale_date AS lag, qty FROM facts
    WHERE indicator IS NOT NULL AND product IS NOT NULL AND loaded_at < DATE '2023-10-17'
),
complete AS (FROM known WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2023-08-31'),
closed_days AS (
    SELECT *, DATE '2023-10-01' + unnest(range(15))::INT AS sale_date FROM (
        SELECT indicator, product FROM complete UNION SELECT indicator, product FROM known
        WHERE sale_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-15'
    )
),
open_days AS (
    SELECT indicator, product, sale_date, coalesce(sum(qty), 0) AS known_qty
    FROM closed_days LEFT JOIN known USING (indicator, product, sale_date) GROUP BY ALL
),
shares AS (
    SELECT *, (
        SELECT coalesce(sum(if(lag <= DATE '2023-10-16' - o.sale_date, qty, 0)), 0)
               / nullif(sum(qty), 0)
        FROM complete c WHERE c.indicator = o.indicator AND c.product = o.product
    ) AS arrived_share
    FROM open_days o
)""",
    select="""
SELECT *, if(arrived_share > 0, known_qty / arrived_share, known_qty) AS expected_qty
FROM shares""",
)

MONTH_PACE_DRIVERS = build_query(
    FACTS,
    """
described AS (
    SELECT indicator, product, month(sale_date) AS month, coalesce(qty, 0) AS qty,
           unnest(['sale_type', 'speed', 'segmentation', 'cell_class', 'unit', 'territory',
                   'municipality']) AS attribute,
           unnest([sale_type, speed, segmentation, cell_class, unit, territory,
                   municipality]) AS attribute_value
    FROM facts
    WHERE indicator IN ('VL', 'VLL', 'GROSS') AND product IS NOT NULL AND day(sale_date) <= 15
      AND sale_date BETWEEN DATE '2023-09-01' AND DATE '2023-10-31'
),
sums AS (
    SELECT indicator, product, attribute, attribute_value,
           sum(if(month = 9, qty, 0)) AS previous_qty, sum(if(month = 10, qty, 0)) AS current_qty
    FROM described GROUP BY ALL
),
totals AS (
    SELECT indicator, product, sum(previous_qty) AS base FROM sums WHERE attribute = 'unit'
    GROUP BY ALL
)""",
    select="""
SELECT sums.*, current_qty - previous_qty AS change_qty,
       if(abs(base) > 1e-6, change_qty / base, NULL) AS contribution
FROM sums JOIN totals USING (indicator, product)""",
)

RUN_CALENDAR = """
SELECT *, run_date - 1 AS reference_date, last_day(reference_date) AS month_end,
       (month_end - reference_date)::INT AS days_remaining,
       strftime(run_date, '%Y%m%d') AS run_key, strftime(run_date, '%d/%m/%Y') AS run_label,
       strftime(run_date, '%Y%m') AS month_key,
       strftime(run_date - INTERVAL 1 MONTH, '%Y%m') AS previous_month_key,
       reference_date::VARCHAR AS reference_text
FROM (SELECT loaded_at::DATE AS run_date, count(*) AS n_facts FROM sales_fact GROUP BY ALL)"""

FACT_PROFILE_EXACT = """
SELECT year_month, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(DISTINCT text) AS approx_distinct
FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_fact)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE year_month)))
GROUP BY ALL"""

SELLING_MUNICIPALITIES_EXACT = build_query(
    MUNICIPAL_SALES,
    """
days AS (
    SELECT product, sale_date, count(*) AS n_rows, list(DISTINCT municipality) AS sellers
    FROM municipal_sales WHERE qty > 0 GROUP BY ALL
)""",
    select="""
SELECT product, sale_date, n_rows, len(sellers) AS approx_day,
       len(list_distinct(flatten(list(sellers) OVER recent))) AS approx_28_days
FROM days
WINDOW recent AS (PARTITION BY product ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)""",
)

REPEATED_FACT_AUDIT = """
SELECT *, if(abs(qty - surplus_qty) > 1e-6, surplus_qty / (qty - surplus_qty), NULL) AS inflation
FROM (
    SELECT year_month, upper(rtrim(indicator, ' ')) AS indicator,
           upper(rtrim(product, ' ')) AS product, upper(rtrim(territory, ' ')) AS territory,
           count(*) AS n_rows, count(*) FILTER (copy > 1) AS n_surplus, max(copy) AS max_copies,
           coalesce(sum(qty), 0) AS qty, coalesce(sum(qty) FILTER (copy > 1), 0) AS surplus_qty
    FROM (SELECT *, row_number() OVER (PARTITION BY sales_fact) AS copy FROM sales_fact)
    GROUP BY 1, 2, 3, 4
)"""
