"""DuckDB SQL queries for the gross statement records and reports."""

from monthcast.queries.common_sql import build_query

_LINE_PATTERN = ";".join(['("(?:[^"]|"")*"|[^";]*)'] * 5)
_NUMBER_PATTERN = "-?[0-9]+(,[0-9]+)?"
_MARKET_FILTER = "market IN ('EMPRESARIAL', 'VAREJO')"
_INSTALLATION_FILTER = (
    f"contains(movement_type, 'INSTALACAO') AND {_MARKET_FILTER} AND state IS NOT NULL"
)
_MIGRATION_FILTER = f"contains(movement_type, 'MIGRACAO') AND {_MARKET_FILTER}"

RECORDS = f"""
split AS (
    SELECT *, regexp_full_match(line_text, '{_LINE_PATTERN}') AS well_formed,
           list_transform(
               [{", ".join(f"regexp_extract(line_text, '^{_LINE_PATTERN}$', {n})" for n in range(1, 6))}],
               lambda text: nullif(if(text ^@ '"', replace(text[2:-2], '""', '"'), text), '')
           ) AS field
    FROM statement_lines
),
judged AS (
    SELECT *, CASE WHEN line_no = 1 OR line_text = '' THEN 'skipped'
                   WHEN NOT well_formed THEN 'bad_shape'
                   WHEN NOT regexp_full_match(field[4], '{_NUMBER_PATTERN}')
                     OR NOT regexp_full_match(field[5], '{_NUMBER_PATTERN}') THEN 'bad_number'
                   ELSE 'accepted' END AS verdict,
           if(verdict = 'accepted', field, NULL) AS kept
    FROM split
),
records AS (
    SELECT line_id, file_id, file_date, verdict, kept[1] AS movement_type, kept[2] AS market,
           kept[3] AS state, replace(kept[4], ',', '.')::DOUBLE AS produced,
           replace(kept[5], ',', '.')::DOUBLE AS projected
    FROM judged
)"""

STATEMENT_CSV_READ = build_query(
    RECORDS, select="SELECT * EXCLUDE (file_id) FROM records WHERE verdict <> 'skipped'"
)

STATEMENT_SNAPSHOTS = """
SELECT file_date, count(DISTINCT file_id) AS n_files, count(*) AS n_lines,
       count(DISTINCT line_text) AS n_distinct_lines, sum(length(line_text))::BIGINT AS n_chars
FROM statement_lines GROUP BY ALL"""

GROSS_STATEMENT_REPORT = build_query(
    RECORDS,
    f"""
todays AS (SELECT * FROM records WHERE file_date = DATE '2023-10-16'),
installations AS (SELECT state, market, projected FROM todays WHERE {_INSTALLATION_FILTER}),
padded AS (
    SELECT * FROM installations
    UNION ALL
    SELECT state, unnest((SELECT list(DISTINCT market) FROM installations)), 0 FROM installations
)""",
    select=f"""
SELECT 'INSTALACAO' AS report, grouping(state) = 1 AS is_total_row,
       coalesce(state, 'INSTALACAO') AS row_label, coalesce(market, 'INSTALACAO') AS column_label,
       sum(projected) AS amount
FROM padded GROUP BY CUBE (state, market) HAVING count(*) > 0
UNION ALL
SELECT 'MIGRACAO', grouping(market) = 1, coalesce(market, 'MIGRACAO'),
       unnest(['produced', 'projected']),
       unnest([coalesce(sum(produced), 0), coalesce(sum(projected), 0)])
FROM todays WHERE {_MIGRATION_FILTER} GROUP BY ROLLUP (market) HAVING count(*) > 0""",
)

STATEMENT_DAILY_CHANGE = build_query(
    RECORDS,
    f"""
installations AS (SELECT * FROM records WHERE {_INSTALLATION_FILTER}),
wanted AS (
    SELECT unnest((SELECT list(DISTINCT file_date) FROM statement_lines)) AS file_date, *
    FROM (SELECT DISTINCT state, market FROM installations)
),
sums AS (
    SELECT file_date, state, market, coalesce(sum(produced), 0) AS produced,
           coalesce(sum(projected), 0) AS projected
    FROM wanted LEFT JOIN installations USING (file_date, state, market) GROUP BY ALL
)""",
    select="""
SELECT *, lag(file_date) OVER copies AS previous_date,
       produced - lag(produced) OVER copies AS produced_change,
       projected - lag(projected) OVER copies AS projected_change
FROM sums WINDOW copies AS (PARTITION BY state, market ORDER BY file_date)""",
)

INSTALLATION_PIVOT = f"""
SELECT year_month, grouping(g.state) = 1 AS is_total, coalesce(g.state, 'INSTALACAO') AS state,
       coalesce(sum(projected) FILTER (market = 'EMPRESARIAL'), 0) AS empresarial,
       coalesce(sum(projected) FILTER (market = 'VAREJO'), 0) AS varejo,
       coalesce(sum(projected), 0) AS total
FROM gross_statement g WHERE year_month IS NOT NULL AND {_INSTALLATION_FILTER}
GROUP BY year_month, ROLLUP (g.state)"""

MIGRATION_SUMMARY = f"""
SELECT year_month, grouping(g.market) = 1 AS is_total, coalesce(g.market, 'MIGRACAO') AS market,
       coalesce(sum(produced), 0) AS produced, coalesce(sum(projected), 0) AS projected
FROM gross_statement g WHERE year_month IS NOT NULL AND {_MIGRATION_FILTER}
GROUP BY year_month, ROLLUP (g.market)"""
