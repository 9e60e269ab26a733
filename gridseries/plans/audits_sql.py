"""DuckDB reference SQL for the audits of the stored observations."""

from gridseries.plans.shared_sql import (
    DEDUPED_FIGURES_CTE,
    POINTS_CTE,
    NAN_TO_NULL_CTE,
    period_date_sql,
    quality_metrics,
)

DUPLICATES_PER_INDICATOR = """
WITH duplicated AS (
    SELECT indicator, row_number() OVER (PARTITION BY date, indicator) AS occurrence
    FROM observations WHERE indicator IS NOT NULL QUALIFY count(*) OVER (PARTITION BY date, indicator) > 1
)
SELECT indicator, count(*) AS duplicate_rows, count(*) FILTER (occurrence > 1) AS surplus_rows,
       row_number() OVER (ORDER BY count(*) DESC, indicator) AS position
FROM duplicated GROUP BY indicator"""

CONFLICTING_DUPLICATES = f"""
WITH {NAN_TO_NULL_CTE}
SELECT date, indicator, count(DISTINCT value) AS n_unique_values, count(*) AS n_rows, min(value) AS min_value,
       max(value) AS max_value
FROM clean WHERE date IS NOT NULL AND indicator IS NOT NULL GROUP BY ALL HAVING n_unique_values > 1"""

DEDUP_KEEP_FIRST = f"WITH {DEDUPED_FIGURES_CTE} SELECT * FROM figures"

QUALITY_BY_SOURCE = quality_metrics("observations", "source")

VALIDATE_AGAINST_DICTIONARY = """
WITH checked AS (
    SELECT row_id, unnest([
        CASE WHEN date IS NULL THEN 'missing_date' END,
        CASE WHEN value IS NULL OR NOT isfinite(value) THEN 'missing_value' END,
        CASE WHEN d.indicator IS NULL THEN 'unknown_indicator' END,
        CASE WHEN d.source IS NOT NULL AND o.source IS DISTINCT FROM d.source THEN 'wrong_source' END,
        CASE WHEN d.unit IS NOT NULL AND o.unit IS DISTINCT FROM d.unit THEN 'wrong_unit' END,
        CASE WHEN d.frequency IS NOT NULL AND o.frequency IS DISTINCT FROM d.frequency THEN 'wrong_frequency' END,
        CASE WHEN d.frequency = 'Mensual' AND day(date) <> 1
               OR d.frequency = 'Trimestral' AND (month(date) % 3 <> 0 OR date <> last_day(date)) THEN 'off_period' END
    ]) AS rule, o.indicator
    FROM observations o LEFT JOIN indicator_dictionary d ON d.indicator = o.indicator
)
SELECT * FROM checked WHERE rule IS NOT NULL"""

SERIES_GAPS = f"""
WITH {POINTS_CTE},
steps AS (SELECT *, lead(period) OVER (PARTITION BY indicator, frequency ORDER BY period) AS next_period FROM points)
SELECT indicator, frequency, {period_date_sql("period + 1")} AS gap_start, {period_date_sql("next_period - 1")} AS gap_end,
       CAST(next_period - period - 1 AS INTEGER) AS n_missing
FROM steps WHERE next_period > period + 1"""

SERIES_FRESHNESS = f"""
WITH {DEDUPED_FIGURES_CTE},
entries AS (
    SELECT indicator, d.frequency, min(date) AS first_date, max(date) AS last_date, count(date) AS n_dates
    FROM indicator_dictionary d LEFT JOIN figures USING (indicator) WHERE replaced_by IS NULL GROUP BY ALL
),
compared AS (
    SELECT * EXCLUDE (frequency),
           CAST(date_diff('month', last_date, max(last_date) OVER (PARTITION BY frequency)) AS INTEGER) AS months_behind
    FROM entries
)
SELECT *, CASE WHEN n_dates = 0 THEN 'no_data' WHEN months_behind = 0 THEN 'current' ELSE 'stale' END AS status
FROM compared"""

COMPONENT_CHECK = f"""
WITH {DEDUPED_FIGURES_CTE},
sums AS (
    SELECT t.indicator, t.date, t.value AS total, sum(c.value) AS component_sum, count(*) AS n_components,
           count(c.value) AS n_reporting
    FROM figures t JOIN indicator_dictionary d ON d.parent_indicator = t.indicator
    LEFT JOIN figures c ON c.indicator = d.indicator AND c.date = t.date GROUP BY ALL
)
SELECT *, CASE WHEN n_reporting < n_components THEN 'incomplete'
               WHEN abs(total - component_sum) > 0.001 * abs(total) THEN 'mismatch' ELSE 'ok' END AS status
FROM sums"""

ANOMALY_REPORT = f"""
WITH {POINTS_CTE},
changes AS (
    SELECT p.*, p.value - e.value AS change FROM points p
    JOIN points e ON e.indicator = p.indicator AND e.frequency = p.frequency AND e.period = p.period - p.per_year
),
centres AS (SELECT indicator, frequency, median(change) AS centre FROM changes GROUP BY ALL HAVING count(*) >= 8),
spreads AS (
    SELECT indicator, frequency, centre, median(abs(change - centre)) AS spread
    FROM changes JOIN centres USING (indicator, frequency) GROUP BY ALL
)
SELECT indicator, date, value, change, 0.6745 * (change - centre) / spread AS score
FROM changes JOIN spreads USING (indicator, frequency) WHERE spread > 0 AND abs(score) > 3.5"""
