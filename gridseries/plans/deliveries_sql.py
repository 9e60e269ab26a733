"""DuckDB reference SQL for the queries on delivered CSV files."""

from gridseries.plans.shared_sql import (
    CSV_ROWS_CTE,
    DEDUPED_FIGURES_CTE,
    TIDY_SELECT_LIST,
    indicator_stats_sql,
    quality_metrics,
    strip_sql,
)

SCAN_TIDY_CSV = f"WITH {CSV_ROWS_CTE} SELECT path, {TIDY_SELECT_LIST} FROM delivered"

REPAIR_TIDY_ROWS = rf"""
WITH {CSV_ROWS_CTE},
repaired AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{{4}}')
             THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) ELSE date END AS date,
        {strip_sql("indicator")} AS indicator)
    FROM delivered
)
SELECT path, {TIDY_SELECT_LIST} FROM repaired WHERE date IS NOT NULL AND value IS NOT NULL AND indicator <> ''"""

DUPLICATE_AUDIT = f"""
WITH {CSV_ROWS_CTE} SELECT {TIDY_SELECT_LIST} FROM delivered QUALIFY count(*) OVER (PARTITION BY date, indicator) > 1"""

QUALITY_REPORT = f"WITH {CSV_ROWS_CTE} {quality_metrics('delivered')}"

DASHBOARD_TABLES = f"""
WITH {CSV_ROWS_CTE},
annual AS (
    SELECT indicator, CAST(year(date) AS INTEGER) AS year, avg(value) AS annual_mean
    FROM delivered WHERE date IS NOT NULL GROUP BY ALL
)
SELECT * FROM annual JOIN ({indicator_stats_sql("delivered")}) USING (indicator)"""

RECONCILE_DELIVERIES = f"""
WITH {CSV_ROWS_CTE}, {DEDUPED_FIGURES_CTE},
classes AS (
    SELECT path, CASE WHEN date IS NULL OR indicator IS NULL OR d.value IS NULL THEN 'unusable'
                      WHEN f.value IS NULL THEN 'new' WHEN f.value = d.value THEN 'same' ELSE 'different' END AS class
    FROM delivered d LEFT JOIN figures f USING (date, indicator)
)
SELECT path, count(*) FILTER (class = 'unusable') AS n_unusable, count(*) FILTER (class = 'new') AS n_new,
       count(*) FILTER (class = 'same') AS n_same, count(*) FILTER (class = 'different') AS n_different
FROM tidy_csv_files LEFT JOIN classes USING (path) GROUP BY path"""

APPEND_DELIVERIES = f"""
WITH {CSV_ROWS_CTE},
appended AS (
    SELECT indicator, date, false AS added FROM observations
    UNION ALL
    SELECT indicator, date, true FROM delivered WHERE path IN (SELECT min(path) FROM tidy_csv_files GROUP BY body)
)
SELECT indicator, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after, max(date) AS max_date
FROM appended GROUP BY indicator"""
