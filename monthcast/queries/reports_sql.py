"""DuckDB SQL queries for the report and dashboard tables."""

from monthcast.queries.common_sql import BRANCHES, FACTS, OUTLOOK, build_query


def _conditional_sum_sql(measure: str, condition: str, alias: str) -> str:
    return f"coalesce(sum({measure}) FILTER ({condition}), 0) AS {alias}"


def _thousands_label_sql(qty_col: str) -> str:
    rounded_abs = f"round_even(abs({qty_col}), 0)::BIGINT"
    return f"if({qty_col} < 0, '-', '') || replace(format('{{:,}}', {rounded_abs}), ',', '.')"


def _build_compact_labels_cte(source: str) -> str:
    """Build the ``labelled`` CTE, which adds a ``compact`` label for ``qty`` to ``source``."""
    return f"""
sized AS (
    SELECT *, if(qty = 0, 0, floor(log10(abs(qty))))::INT AS size,
           round(abs(qty) / 10 ** (size - 1))::INT AS two_digits,
           if(two_digits = 100, size + 1, size) AS exponent,
           if(two_digits = 100, 10, two_digits) AS digits,
           floor(exponent / 3)::INT AS thousands
    FROM {source}
),
labelled AS (
    SELECT *, if(qty < 0, '-', '')
              || CASE exponent - 3 * thousands
                     WHEN 0 THEN (digits // 10) || '.' || (digits % 10)
                     WHEN 1 THEN digits::VARCHAR
                     ELSE digits || '0' END
              || ['µ', 'm', '', 'k', 'M', 'G', 'T'][thousands + 3] AS compact
    FROM sized
)"""


_REPORT_FILTER = (
    "year_month = '202310' AND detail <> 'MIG BASE' AND indicator <> 'GROSS'"
)

SALES_FILTER = """indicator IN ('VL', 'VLL') AND detail <> 'MIG BASE'
      AND product IS NOT NULL AND territory IS NOT NULL"""

BRANCH_SUMMARY = build_query(
    BRANCHES,
    select=f"""
SELECT product, indicator, unit, territory AS branch, updated_at, sum(qty) AS qty
FROM branches WHERE {_REPORT_FILTER} GROUP BY ALL""",
)

_OTHER_INDICATOR_PRODUCT_FILTER = (
    "indicator NOT IN ('VL', 'VLL') OR product NOT IN ('FIBRA', 'NOVA FIBRA')"
)

BRANCH_PIVOT = build_query(
    BRANCHES,
    select=f"""
SELECT grouping(territory) = 1 AS is_total, coalesce(territory, 'TOTAL') AS branch,
       {_conditional_sum_sql("qty", "indicator = 'VL' AND product = 'FIBRA'", "vl_fibra")},
       {_conditional_sum_sql("qty", "indicator = 'VL' AND product = 'NOVA FIBRA'", "vl_nova_fibra")},
       {_conditional_sum_sql("qty", "indicator = 'VLL' AND product = 'FIBRA'", "vll_fibra")},
       {_conditional_sum_sql("qty", "indicator = 'VLL' AND product = 'NOVA FIBRA'", "vll_nova_fibra")},
       {_conditional_sum_sql("qty", _OTHER_INDICATOR_PRODUCT_FILTER, "other_qty")},
       coalesce(sum(qty), 0) AS total
FROM branches WHERE {_REPORT_FILTER} AND product IS NOT NULL AND territory IS NOT NULL
GROUP BY ROLLUP (territory) HAVING count(*) > 0""",
)

_DAY_COLUMNS = ", ".join(
    _conditional_sum_sql(
        "final_qty", f"sale_date = DATE '2023-10-{day:02d}'", f"day_{day:02d}"
    )
    for day in range(1, 32)
)

DAILY_PIVOT = build_query(
    OUTLOOK,
    select=f"""
SELECT grouping(o.indicator) = 1 AS is_total, coalesce(o.indicator, 'TOTAL') AS indicator,
       coalesce(o.product, '') AS product, coalesce(o.mgmt_group, '') AS mgmt_group, {_DAY_COLUMNS},
       {_conditional_sum_sql("final_qty", "strftime(sale_date, '%Y%m') <> '202310'", "other_days")},
       coalesce(sum(final_qty), 0) AS total
FROM outlook o
WHERE sale_date IS NOT NULL AND o.indicator IS NOT NULL AND o.product IS NOT NULL
  AND o.mgmt_group IS NOT NULL
GROUP BY GROUPING SETS ((o.indicator, o.product, o.mgmt_group), ()) HAVING count(*) > 0""",
)

PIVOT_WITH_TOTALS = build_query(
    FACTS,
    """
sales AS (
    SELECT municipality, channel, qty FROM facts
    WHERE year_month = '202310' AND indicator = 'VL'
      AND municipality IS NOT NULL AND channel IS NOT NULL
),
padded AS (
    SELECT * FROM sales
    UNION ALL
    SELECT municipality, unnest((SELECT list(DISTINCT channel) FROM sales)), 0
    FROM (SELECT DISTINCT municipality FROM sales)
)""",
    select="""
SELECT grouping(p.municipality) = 1 AS is_total_row,
       coalesce(p.municipality, 'TOTAL') AS municipality,
       grouping(p.channel) = 1 AS is_total_column, coalesce(p.channel, 'TOTAL') AS channel,
       sum(qty) AS qty
FROM padded p GROUP BY CUBE (p.municipality, p.channel) HAVING count(*) > 0""",
)

OUTLOOK_RECONCILIATION = build_query(
    BRANCHES,
    OUTLOOK,
    """
sides AS (
    SELECT indicator, product, unit, coalesce(qty, 0) AS branch, NULL::DOUBLE AS daily
    FROM branches WHERE year_month = '202310' AND detail <> 'MIG BASE'
    UNION ALL
    SELECT indicator, product, unit, NULL, coalesce(final_qty, 0)
    FROM outlook WHERE strftime(sale_date, '%Y%m') = '202310'
)""",
    select="""
SELECT indicator, product, unit, sum(branch) AS branch_qty, sum(daily) AS daily_qty,
       branch_qty - daily_qty AS gap, gap / nullif(daily_qty, 0) AS gap_ratio
FROM sides WHERE indicator IN ('VL', 'VLL') GROUP BY indicator, product, unit""",
)

BRANCH_OUTLOOK_ACCURACY = build_query(
    BRANCHES,
    FACTS,
    f"""
expected AS (
    SELECT year_month, indicator, product, territory, updated_at::DATE AS revision_date,
           coalesce(sum(qty), 0) AS outlook_qty
    FROM branches
    WHERE regexp_full_match(year_month, '20230[1-9]') AND updated_at IS NOT NULL AND {SALES_FILTER}
    GROUP BY ALL
),
sold AS (
    SELECT year_month, indicator, product, territory, sum(qty) AS qty
    FROM facts WHERE {SALES_FILTER} GROUP BY ALL
)""",
    select="""
SELECT expected.*, coalesce(qty, 0) AS actual_qty, actual_qty - outlook_qty AS error,
       error / nullif(actual_qty, 0) AS error_ratio
FROM expected LEFT JOIN sold USING (year_month, indicator, product, territory)""",
)

DASHBOARD_EXTRACT = build_query(
    FACTS,
    select="""
SELECT sale_type, product, indicator, detail, date_text, speed, year_month, unit, segmentation,
       cell_class, sum(qty) AS qty
FROM facts WHERE year_month = '202310' GROUP BY ALL""",
)

DASHBOARD_FEED = build_query(
    FACTS,
    """
bars AS (
    SELECT indicator, sale_date, product, coalesce(sum(qty), 0) AS qty FROM facts
    WHERE year_month = '202310' AND indicator IN ('VL', 'VLL', 'GROSS')
      AND sale_date IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
),
stacks AS (SELECT *, sum(qty) OVER (PARTITION BY indicator, sale_date) AS day_total FROM bars)""",
    _build_compact_labels_cte("stacks"),
    select=f"""
SELECT indicator, sale_date, product, qty, day_total, compact AS qty_label,
       {_thousands_label_sql("day_total")} AS total_label
FROM labelled""",
)

QUANTITY_LABELS = build_query(
    FACTS,
    """
totals AS (
    SELECT year_month, indicator, municipality, coalesce(sum(qty), 0) AS qty FROM facts GROUP BY ALL
)""",
    _build_compact_labels_cte("totals"),
    select=f"""
SELECT year_month, indicator, municipality, qty, {_thousands_label_sql("qty")} AS thousands_label,
       compact AS compact_label
FROM labelled""",
)
