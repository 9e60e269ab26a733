"""DuckDB statements for the derived series, written with self-joins and recursive CTEs."""

from gridseries.operators.series.territories import TOPICS
from gridseries.plans.shared_sql import DEDUPED_FIGURES_CTE, POINTS_CTE, period_date_sql

_SERIES_JOIN_CONDITION = "o.indicator = p.indicator AND o.frequency = p.frequency"

NORMALIZE_SERIES = f"""
WITH {DEDUPED_FIGURES_CTE},
stats AS (
    SELECT indicator, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS low, max(value) AS high,
           arg_min(value, date) AS base
    FROM figures GROUP BY indicator
)
SELECT indicator, date, value, CASE WHEN low < high THEN (value - mean) / std END AS z_score,
       CASE WHEN low < high THEN (value - low) / (high - low) END AS scaled, 100 * value / nullif(base, 0) AS index_100
FROM figures JOIN stats USING (indicator)"""

GROWTH_RATES = f"""
WITH {POINTS_CTE}
SELECT indicator, date, frequency, value,
       (SELECT 100 * (p.value - o.value) / abs(nullif(o.value, 0)) FROM points o
        WHERE {_SERIES_JOIN_CONDITION} AND o.period = p.period - 1) AS period_pct,
       (SELECT 100 * (p.value - o.value) / abs(nullif(o.value, 0)) FROM points o
        WHERE {_SERIES_JOIN_CONDITION} AND o.period = p.period - p.per_year) AS annual_pct
FROM points p"""

TRAILING_YEAR_MEAN = f"""
WITH {POINTS_CTE}
SELECT p.indicator, p.date, p.frequency, count(*) AS n_points,
       CASE WHEN count(*) = max(p.per_year) THEN avg(o.value) END AS trailing_mean,
       avg(o.value) FILTER (year(o.date) = year(p.date)) AS ytd_mean
FROM points p JOIN points o ON {_SERIES_JOIN_CONDITION} AND o.period BETWEEN p.period - p.per_year + 1 AND p.period
GROUP BY ALL"""

SEASONAL_ADJUSTMENT = f"""
WITH {POINTS_CTE},
trended AS (
    SELECT p.indicator, p.frequency, p.date, p.value, p.per_year, month(p.date) AS season,
           CASE WHEN count(*) = max(p.per_year) + 1 THEN
               sum(CASE WHEN abs(o.period - p.period) * 2 = p.per_year THEN o.value / 2 ELSE o.value END)
               / max(p.per_year) END AS trend
    FROM points p JOIN points o ON {_SERIES_JOIN_CONDITION} AND abs(o.period - p.period) * 2 <= p.per_year GROUP BY ALL
),
seasons AS (SELECT indicator, frequency, per_year, season, avg(value - trend) AS raw FROM trended GROUP BY ALL),
effects AS (
    SELECT indicator, frequency, season, raw - avg(raw) OVER series AS effect FROM seasons
    WINDOW series AS (PARTITION BY indicator, frequency) QUALIFY count(raw) OVER series = per_year
)
SELECT indicator, date, frequency, value, trend, value - effect AS adjusted
FROM trended LEFT JOIN effects USING (indicator, frequency, season)"""

INTERPOLATE_GAPS = f"""
WITH {POINTS_CTE},
calendar AS (
    SELECT indicator, frequency, per_year, unnest(range(min(period), max(period) + 1)) AS period
    FROM points GROUP BY indicator, frequency, per_year
),
bounded AS (
    SELECT p.*, o.period AS from_period, o.value AS from_value, n.period AS to_period, n.value AS to_value
    FROM calendar p
    ASOF JOIN points o ON {_SERIES_JOIN_CONDITION} AND p.period >= o.period
    ASOF JOIN points n ON n.indicator = p.indicator AND n.frequency = p.frequency AND p.period <= n.period
)
SELECT indicator, {period_date_sql("period")} AS date, frequency,
       CASE WHEN period = from_period THEN from_value
            ELSE from_value + (to_value - from_value) * (period - from_period) / (to_period - from_period) END AS value,
       period <> from_period AS filled
FROM bounded"""

LINEAR_TREND = f"""
WITH {POINTS_CTE},
timed AS (SELECT *, year(date) - 2000 + (month(date) - 1) / 12 AS t FROM points)
SELECT indicator, frequency, count(*) AS n_points, regr_slope(value, t) AS slope, regr_intercept(value, t) AS intercept,
       CASE WHEN min(value) < max(value) THEN regr_r2(value, t) END AS r_squared
FROM timed GROUP BY ALL HAVING n_points >= 3"""

_TOPIC_MEANS = ", ".join(
    f"avg(value) FILTER (topic = '{topic}') AS {topic}" for topic in TOPICS
)

QUARTERLY_WIDE_TABLE = f"""
WITH {POINTS_CTE}
SELECT territory, last_day(make_date(year(date), quarter(date) * 3, 1)) AS date, {_TOPIC_MEANS},
       count(*) FILTER (topic = 'empleo') AS n_empleo
FROM points JOIN indicator_dictionary USING (indicator) WHERE territory IS NOT NULL AND topic IN {TOPICS}
GROUP BY 1, 2"""

PARENT_CORRELATIONS = f"""
WITH {POINTS_CTE},
levels AS (
    SELECT indicator, year(date) * 4 + quarter(date) AS quarter_no,
           CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS level
    FROM points GROUP BY ALL
),
changes AS (
    SELECT l.indicator, l.quarter_no, l.level - e.level AS change FROM levels l
    JOIN levels e ON e.indicator = l.indicator AND e.quarter_no = l.quarter_no - 4
)
SELECT a.indicator, parent_indicator, count(*) AS n_quarters,
       CASE WHEN count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
            THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN indicator_dictionary d ON d.indicator = a.indicator
JOIN changes b ON b.indicator = parent_indicator AND b.quarter_no = a.quarter_no
GROUP BY ALL HAVING n_quarters >= 8"""

GROWTH_CONTRIBUTIONS = f"""
WITH {POINTS_CTE},
changes AS (
    SELECT p.indicator, p.date, p.value - o.value AS change, o.value AS earlier
    FROM points p JOIN points o ON {_SERIES_JOIN_CONDITION} AND o.period = p.period - p.per_year
),
shares AS (
    SELECT c.indicator, c.date, parent_indicator, 100 * c.change / abs(t.earlier) AS contribution,
           100 * t.change / abs(t.earlier) AS parent_pct
    FROM changes c JOIN indicator_dictionary d ON d.indicator = c.indicator
    JOIN changes t ON t.indicator = parent_indicator AND t.date = c.date AND t.earlier <> 0
)
SELECT *, parent_pct - sum(contribution) OVER (PARTITION BY parent_indicator, date) AS unexplained FROM shares"""

TOP_MOVERS = f"""
WITH {DEDUPED_FIGURES_CTE},
annual AS (SELECT indicator, CAST(year(date) AS INTEGER) AS year, avg(value) AS mean FROM figures GROUP BY ALL),
candidates AS (
    SELECT topic, a.year, a.indicator, round(100 * (a.mean - e.mean) / e.mean, 6) AS growth_pct FROM annual a
    JOIN annual e ON e.indicator = a.indicator AND e.year = a.year - 1 AND e.mean > 0
    JOIN indicator_dictionary d ON d.indicator = a.indicator AND topic IS NOT NULL
)
SELECT topic, year,
       CAST(row_number() OVER (PARTITION BY topic, year ORDER BY growth_pct DESC, indicator) AS INTEGER) AS position,
       indicator, growth_pct
FROM candidates QUALIFY position <= 10"""

HIERARCHY_ROLLUP = f"""
WITH RECURSIVE {DEDUPED_FIGURES_CTE},
ancestors AS (
    SELECT indicator AS leaf, parent_indicator AS ancestor FROM indicator_dictionary d
    WHERE NOT EXISTS (SELECT 1 FROM indicator_dictionary c WHERE c.parent_indicator = d.indicator)
    UNION
    SELECT leaf, parent_indicator FROM ancestors JOIN indicator_dictionary ON indicator = ancestor
),
sizes AS (SELECT ancestor, count(*) AS n_leaves FROM ancestors GROUP BY ancestor)
SELECT ancestor AS indicator, date, sum(value) AS leaf_sum, count(*) AS n_reporting, n_leaves
FROM ancestors JOIN sizes USING (ancestor) JOIN figures ON figures.indicator = leaf GROUP BY ancestor, date, n_leaves"""

SPLICE_RENAMED_SERIES = """
WITH RECURSIVE links AS (SELECT indicator, replaced_by FROM indicator_dictionary WHERE replaced_by IS NOT NULL),
walks AS (
    SELECT indicator AS name, replaced_by AS reached, [indicator] AS visited FROM links
    UNION ALL
    SELECT name, replaced_by, list_append(visited, reached) FROM walks JOIN links ON indicator = reached
    WHERE NOT list_contains(visited, reached)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT indicator FROM links)),
renamed AS (
    SELECT coalesce(reached, o.indicator) AS indicator, date, value, o.indicator AS reported_as,
           CAST(coalesce(len(visited), 0) AS INTEGER) AS hops, row_id
    FROM observations o LEFT JOIN ends ON name = o.indicator
    WHERE date IS NOT NULL AND o.indicator IS NOT NULL AND isfinite(value)
)
SELECT * EXCLUDE (row_id) FROM renamed
QUALIFY row_number() OVER (PARTITION BY indicator, date ORDER BY hops, row_id) = 1"""
