"""Shared DuckDB SQL fragments. Each CTE fragment includes the names of the relations it defines."""

from gridseries.schemas import NULL_TOKENS

TIDY_SELECT_LIST = "date, value, indicator, source, unit, frequency"

WHITESPACE_PATTERN = r"[\pZ\t\n\v\f\r\x{85}]"


def strip_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a double, or yields NULL if it is not a decimal number or infinity."""
    pattern = r"(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\s\v]*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"


def year_sql(expr: str) -> str:
    """Build SQL that truncates ``expr`` to an integer year, or yields NULL outside the supported range."""
    return f"CASE WHEN trunc({expr}) BETWEEN 1678 AND 2261 THEN TRY_CAST(trunc({expr}) AS INTEGER) END"


def round_sql(expr: str) -> str:
    """Build SQL that rounds ``expr`` to two decimals by scaling by 100, rounding half to even and scaling back."""
    return f"round_even({expr} * 100, 0) / 100"


def quality_metrics(table: str, group_col: str = "") -> str:
    """Build a query for the seven data quality metrics of ``table``, optionally grouped by ``group_col``."""
    return f"""
SELECT {group_col + "," if group_col else ""}
       count(*) FILTER (date IS NULL) AS no_null_date,
       count(*) FILTER (value IS NULL OR isnan(value)) AS no_null_value,
       count(*) - count(DISTINCT (date, indicator)) AS duplicate_date_indicator,
       count(DISTINCT indicator) AS n_indicators,
       min(date) AS min_date, max(date) AS max_date, count(*) AS "rows"
FROM {table} GROUP BY ALL"""


def indicator_stats_sql(table: str) -> str:
    """Build a query for rounded summary statistics per indicator. ``table`` must not contain NaN values."""
    return f"""
SELECT indicator, {round_sql("avg(value)")} AS mean, {round_sql("stddev_samp(value)")} AS std,
       {round_sql("min(value)")} AS min, {round_sql("max(value)")} AS max, count(value) AS count
FROM {table} WHERE indicator IS NOT NULL GROUP BY indicator"""


IS_WORKBOOK = r"regexp_full_match(path, 'data/raw/[^/]*\.xls[^/]*')"

TYPED_CELLS_CTE = f"""
labelled AS (
    SELECT *, {strip_sql("text")} AS label, {number("text")} AS number FROM sheet_cells WHERE text IS NOT NULL
),
typed AS MATERIALIZED (
    SELECT path, sheet, row_idx, col_idx, label, number,
           list_position(['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'], label)
               AS month,
           list_position(['I', 'II', 'III', 'IV'], label) AS quarter
    FROM labelled
),
sheet_rows AS MATERIALIZED (
    SELECT path, sheet, row_idx,
           max(label) FILTER (col_idx = 0) AS label0,
           max(label) FILTER (col_idx = 1) AS label1,
           max(label) FILTER (col_idx = 2) AS label2,
           max(number) FILTER (col_idx = 1) AS number1,
           max(number) FILTER (col_idx = 2) AS number2
    FROM typed GROUP BY ALL
)"""

LABEL_YEAR_EXPR = r"TRY_CAST(regexp_extract(label, '^(\d{4})(\D|$)', 1) AS INTEGER)"

NAN_TO_NULL_CTE = """
clean AS (SELECT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value) FROM observations)"""

DEDUPED_FIGURES_CTE = """
figures AS (
    SELECT * FROM observations WHERE date IS NOT NULL AND indicator IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY indicator, date ORDER BY row_id) = 1
)"""

POINTS_CTE = """
points AS (
    SELECT indicator, frequency, date, value, CASE frequency WHEN 'Mensual' THEN 12 ELSE 4 END AS per_year,
           CASE frequency WHEN 'Mensual' THEN year(date) * 12 + month(date) - 1
                          ELSE year(date) * 4 + quarter(date) - 1 END AS period
    FROM observations
    WHERE indicator IS NOT NULL AND isfinite(value)
      AND (frequency = 'Mensual' AND day(date) = 1
           OR frequency = 'Trimestral' AND month(date) % 3 = 0 AND date = last_day(date))
    QUALIFY row_number() OVER (PARTITION BY indicator, date ORDER BY row_id) = 1
)"""


def period_date_sql(period: str) -> str:
    """Build SQL that converts a ``points`` period index to its month-start or quarter-end date."""
    return f"""CASE per_year WHEN 12 THEN make_date(({period}) // 12, ({period}) % 12 + 1, 1)
                             ELSE last_day(make_date(({period}) // 4, ({period}) % 4 * 3 + 3, 1)) END"""


VALID_MESSAGES_CTE = """
messages AS (
    SELECT DISTINCT * FROM revision_feed
    WHERE date IS NOT NULL AND indicator IS NOT NULL AND (withdrawn OR isfinite(value))
)"""


def build_revised_figures_ctes(predicate: str = "true") -> str:
    """Build the CTE chain ending in ``revised``: the figures after applying the messages that match ``predicate``."""
    return f"""{DEDUPED_FIGURES_CTE}, {VALID_MESSAGES_CTE},
deciding AS (
    SELECT * FROM messages WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY date, indicator ORDER BY released_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT {TIDY_SELECT_LIST}, revision_id FROM deciding WHERE NOT withdrawn
    UNION ALL
    SELECT {TIDY_SELECT_LIST}, NULL FROM figures ANTI JOIN deciding USING (date, indicator)
)"""


CSV_ROWS_CTE = rf"""
records AS (
    SELECT path, unnest(regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM tidy_csv_files
),
split AS (
    SELECT path, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS raw
    FROM records
),
texts AS (
    SELECT path, list_transform(raw, lambda field: CASE WHEN field NOT IN {NULL_TOKENS} THEN field END) AS fields
    FROM split WHERE len(raw) = 6
),
delivered AS (
    SELECT path, fields[1] AS date_text,
           TRY_CAST(regexp_extract(fields[1], '^(\d{{4}}-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$', 1) AS DATE)
               AS date,
           {number("fields[2]")} AS value,
           fields[3] AS indicator, fields[4] AS source, fields[5] AS unit, fields[6] AS frequency
    FROM texts
)"""
