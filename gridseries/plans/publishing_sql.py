"""DuckDB statements for the expected results of the export and revision queries."""

from gridseries.plans.shared_sql import (
    VALID_MESSAGES_CTE,
    NAN_TO_NULL_CTE,
    build_revised_figures_ctes,
)

SINK_TIDY_CSV = f"""
WITH {NAN_TO_NULL_CTE}
SELECT date, value, nullif(indicator, '') AS indicator, nullif(source, '') AS source, nullif(unit, '') AS unit,
       nullif(frequency, '') AS frequency
FROM clean"""

SINK_TIDY_PARQUET = f"""
WITH {NAN_TO_NULL_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows, count(value) AS n_values,
       count(DISTINCT indicator) AS n_indicators, min(date) AS min_date, max(date) AS max_date
FROM clean GROUP BY ALL"""

UPSERT_REVISIONS = f"WITH {build_revised_figures_ctes()} SELECT * FROM revised"

FIGURES_AS_OF = f"""WITH {build_revised_figures_ctes("released_at <= TIMESTAMP '2026-04-01'")} SELECT * FROM revised"""

REVISION_HISTORY = f"""
WITH {VALID_MESSAGES_CTE},
counted AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY indicator, date, released_at ORDER BY revision_id DESC) = 1
),
events AS (
    SELECT * FROM counted WINDOW in_order AS (PARTITION BY indicator, date ORDER BY released_at)
    QUALIFY withdrawn OR lag(withdrawn, 1, true) OVER in_order OR value <> lag(value) OVER in_order
),
spans AS (SELECT *, lead(released_at) OVER (PARTITION BY indicator, date ORDER BY released_at) AS valid_to FROM events)
SELECT indicator, date,
       CAST(row_number() OVER (PARTITION BY indicator, date ORDER BY released_at) AS INTEGER) AS version,
       value, released_at AS valid_from, valid_to
FROM spans WHERE NOT withdrawn"""
