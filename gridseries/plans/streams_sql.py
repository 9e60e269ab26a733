"""DuckDB SQL for the expected output of each streaming query after all input is processed."""

from gridseries.plans.shared_sql import (
    IS_WORKBOOK,
    VALID_MESSAGES_CTE,
    build_revised_figures_ctes,
)

STREAM_MANIFEST = f"""
SELECT path, sha256(content) AS sha256, length(hex(content)) // 2 AS size_bytes, count(DISTINCT drop_id) AS n_drops,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM file_drops WHERE content IS NOT NULL AND {IS_WORKBOOK} GROUP BY ALL"""

STREAM_DAILY_QUALITY = """
SELECT CAST(released_at AS DATE) AS release_day, source, count(*) AS n_messages,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (date IS NULL OR indicator IS NULL) AS n_missing_key,
       count(*) FILTER (NOT withdrawn AND (value IS NULL OR isnan(value))) AS n_missing_value,
       count(*) FILTER (received_at > released_at + INTERVAL 24 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM revision_feed) GROUP BY ALL"""

STREAM_DUPLICATE_CONFLICTS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT indicator, date, CAST(released_at AS DATE) AS release_day, count(*) AS n_messages,
       count(DISTINCT value) AS n_unique_values, min(value) AS min_value, max(value) AS max_value
FROM messages WHERE NOT withdrawn GROUP BY ALL HAVING n_unique_values > 1"""

STREAM_ANNUAL_MEAN = f"""
WITH {build_revised_figures_ctes()}
SELECT CAST(year(date) AS INTEGER) AS year, indicator, avg(value) AS value, count(*) AS n_figures
FROM revised GROUP BY ALL"""
