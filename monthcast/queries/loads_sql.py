"""DuckDB SQL for the expected results of the loads, merges and exports."""

from monthcast.queries.common_sql import (
    ACQUISITION_FILTER,
    BRANCHES,
    FACTS,
    OUTLOOK,
    OWNED,
    build_query,
)

FACT_INGEST = build_query(
    FACTS,
    select="""
SELECT year_month,
       CASE WHEN sale_date IS NULL THEN 'bad_date'
            WHEN regexp_full_match(year_month, '[0-9]{4}(0[1-9]|1[0-2])') IS NOT TRUE
                THEN 'bad_month'
            WHEN facts.qty IS NULL THEN 'no_qty' ELSE 'accepted' END AS verdict,
       count(*) AS n_rows, sum(qty) AS qty,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM facts GROUP BY ALL""",
)

LATE_MONTH_RELOAD = build_query(
    FACTS,
    select="""
SELECT year_month, sale_date, indicator, product, territory, count(*) AS n_rows, sum(qty) AS qty
FROM facts WHERE loaded_at < DATE '2023-09-05' OR year_month IN ('202309', '202310')
GROUP BY ALL""",
)

ACTUALS_INCREMENTAL_MERGE = build_query(
    FACTS,
    select=f"""
SELECT sale_date, indicator, product, municipality, count(*) AS n_rows, sum(qty) AS qty,
       max(loaded_at) AS last_loaded_at
FROM facts WHERE {ACQUISITION_FILTER} GROUP BY ALL""",
)

BRANCH_OUTLOOK_UPSERT = build_query(
    BRANCHES,
    """
revisions AS (
    SELECT year_month, indicator, product, unit, territory, updated_at, count(*) AS n_rows,
           sum(qty) AS qty
    FROM branches GROUP BY ALL
)""",
    select="""
SELECT * FROM revisions
QUALIFY row_number() OVER (PARTITION BY year_month, indicator, product, unit, territory
                           ORDER BY updated_at DESC NULLS LAST) = 1""",
)

LOAD_STAMP = "SELECT target_name, '2023-10-16 07:30:05' AS loaded_at FROM load_control"

PROJECTION_CSV_EXPORT = """
SELECT sale_date, nullif(indicator, '') AS indicator, nullif(product, '') AS product,
       nullif(unit, '') AS unit, nullif(mgmt_group, '') AS mgmt_group,
       nullif(municipality, '') AS municipality, final_qty
FROM daily_outlook"""

DATABASE_TABLE_RELOAD = build_query(
    OWNED,
    OUTLOOK,
    select=f"""
SELECT sale_date, indicator, product, unit, mgmt_group, false AS is_forecast, sum(qty) AS qty
FROM owned WHERE year_month = '202310' AND indicator = 'VL' AND {ACQUISITION_FILTER} GROUP BY ALL
UNION ALL
SELECT sale_date, indicator, product, unit, mgmt_group, true, sum(final_qty)
FROM outlook WHERE indicator = 'VL' AND sale_date > DATE '2023-10-15' GROUP BY ALL""",
)
