"""DuckDB SQL for the exact summary queries over the observations table."""

from gridseries.plans.shared_sql import (
    TIDY_SELECT_LIST,
    NAN_TO_NULL_CTE,
    indicator_stats_sql,
)

ANNUAL_MEAN = f"""
WITH {NAN_TO_NULL_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, indicator, avg(value) AS value
FROM clean WHERE date IS NOT NULL AND indicator IS NOT NULL GROUP BY ALL"""

COMPARE_INDICATORS = f"""
WITH {NAN_TO_NULL_CTE}
SELECT *, row_number() OVER (ORDER BY mean NULLS LAST, indicator) AS position FROM ({indicator_stats_sql("clean")})"""

DESCRIBE_VALUES = f"""
WITH {NAN_TO_NULL_CTE}
SELECT count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM clean"""

COLUMN_PROFILE = f"""
WITH {NAN_TO_NULL_CTE}
SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS position,
       unnest(['date', 'value', 'indicator', 'source', 'unit', 'frequency', 'year']) AS column_name,
       unnest(['date', 'double', 'string', 'string', 'string', 'string', 'int']) AS data_type,
       unnest([count(date), count(value), count(indicator), count(source), count(unit), count(frequency),
               count(year(date))]) AS non_null,
       count(*) AS n_rows
FROM clean"""

INDICATOR_CATALOG = """
SELECT indicator, row_number() OVER (ORDER BY min(row_id)) AS position,
       row_number() OVER (ORDER BY indicator) AS name_position, count(*) AS n_rows, min(date) AS min_date,
       max(date) AS max_date
FROM observations WHERE indicator IS NOT NULL GROUP BY indicator"""

HEAD_ROWS = f"""
WITH {NAN_TO_NULL_CTE}
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, {TIDY_SELECT_LIST}, CAST(year(date) AS INTEGER) AS year
FROM clean QUALIFY position <= 10"""

SELECT_SERIES = f"""
WITH {NAN_TO_NULL_CTE}
SELECT indicator, row_number() OVER (PARTITION BY indicator ORDER BY date, row_id) AS position, date, value, unit
FROM clean
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'
  AND indicator IN (SELECT indicator FROM indicator_dictionary WHERE topic IN ('empleo', 'obras_total'))"""
