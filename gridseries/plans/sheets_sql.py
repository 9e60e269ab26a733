"""DuckDB SQL for the sheet structure queries."""

from gridseries.plans.shared_sql import (
    WHITESPACE_PATTERN,
    LABEL_YEAR_EXPR,
    TYPED_CELLS_CTE,
    strip_sql,
    year_sql,
)

_BLOCKS_CTE = f"""{TYPED_CELLS_CTE},
headers AS (
    SELECT path, sheet, row_idx AS header_row, CASE
        WHEN label0 = 'Clasificación Cuentas Nacionales' AND label1 = 'Concepto' AND number2 IS NOT NULL THEN 'coded'
        WHEN label0 = 'Concepto' AND number1 IS NOT NULL THEN 'labelled'
        WHEN label1 = 'Año' AND label2 = 'Trimestre' THEN 'panel' END AS kind
    FROM sheet_rows WHERE kind IS NOT NULL
),
blocks AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY path, sheet ORDER BY header_row) AS INTEGER) AS block_no FROM headers
),
block_cells AS MATERIALIZED (
    SELECT c.*, kind, header_row, block_no FROM typed c
    ASOF JOIN blocks b ON b.path = c.path AND b.sheet = c.sheet AND c.row_idx >= b.header_row
),
body AS (SELECT * FROM block_cells WHERE row_idx >= header_row + 2),
year_cells AS (
    SELECT * FROM block_cells WHERE CASE kind WHEN 'coded' THEN row_idx = header_row AND col_idx >= 2
                                              WHEN 'labelled' THEN row_idx = header_row AND col_idx >= 1
                                              ELSE row_idx >= header_row + 2 AND col_idx = 1 END
),
period_cells AS (
    SELECT c.*, block_no FROM blocks b
    JOIN typed c ON b.path = c.path AND b.sheet = c.sheet AND c.row_idx = header_row + 1 WHERE kind <> 'panel'
)"""

_SHEETS_CTE = f"""{_BLOCKS_CTE},
sizes AS (
    SELECT path, sheet, coalesce(max(row_idx + 1) FILTER (text IS NOT NULL), 0) AS height,
           coalesce(max(col_idx + 1) FILTER (text IS NOT NULL), 0) AS width
    FROM sheet_cells GROUP BY ALL
),
sheets AS (
    SELECT path, sheet, arg_min(kind, header_row) AS kind, min(header_row) AS header_row, count(kind) AS n_headers,
           height, width
    FROM sizes LEFT JOIN headers USING (path, sheet) GROUP BY path, sheet, height, width
)"""

_AXIS_CTE = f"""{_BLOCKS_CTE},
filled AS (
    SELECT p.*, {year_sql("y.number")} AS year FROM period_cells p
    ASOF JOIN (SELECT * FROM year_cells WHERE number IS NOT NULL) y
      ON y.path = p.path AND y.sheet = p.sheet AND y.block_no = p.block_no AND p.col_idx >= y.col_idx
),
axis AS (
    SELECT path, sheet, block_no, col_idx, year, 'Mensual' AS frequency, printf('%d-%02d', year, month) AS period,
           make_date(year, month, 1) AS date
    FROM filled WHERE year IS NOT NULL AND month IS NOT NULL
    UNION ALL
    SELECT path, sheet, block_no, col_idx, year, 'Trimestral', printf('%dQ%d', year, quarter),
           last_day(make_date(year, quarter * 3, 1))
    FROM filled WHERE year IS NOT NULL AND quarter IS NOT NULL
),
dated AS (
    SELECT * FROM body JOIN axis USING (path, sheet, block_no, col_idx) JOIN sheet_rows USING (path, sheet, row_idx)
    WHERE label0 <> ''
)"""

COERCE_CELLS = f"WITH {TYPED_CELLS_CTE} SELECT * FROM typed"

PROFILE_SHEETS = """
WITH top_rows AS (
    SELECT path, sheet, row_idx, count(*) AS nonnull, map(list(col_idx), list(text)) AS texts,
           max(max(col_idx)) OVER (PARTITION BY path, sheet) + 1 AS width
    FROM sheet_cells WHERE text IS NOT NULL AND row_idx < 120 GROUP BY path, sheet, row_idx
),
shown AS (
    SELECT path, sheet, row_idx, nonnull,
           list_transform(range(least(width, 12)), lambda i: texts[CAST(i AS INTEGER)]) AS preview
    FROM top_rows WHERE nonnull >= 3 QUALIFY row_number() OVER (PARTITION BY path, sheet ORDER BY row_idx) <= 25
)
SELECT * FROM (SELECT DISTINCT path, sheet FROM sheet_cells) LEFT JOIN shown USING (path, sheet)"""

LOCATE_HEADERS = f"WITH {_SHEETS_CTE} SELECT * FROM sheets"

SPLIT_BLOCKS = f"""
WITH {_BLOCKS_CTE},
extents AS (
    SELECT path, sheet, block_no, max(row_idx) AS last_row, count(DISTINCT row_idx) AS n_rows FROM body GROUP BY ALL
),
titles AS (SELECT path, sheet, row_idx + 1 AS header_row, label0 AS title FROM sheet_rows)
SELECT path, sheet, block_no, kind, header_row, last_row, coalesce(n_rows, 0) AS n_rows, title
FROM blocks LEFT JOIN extents USING (path, sheet, block_no) LEFT JOIN titles USING (path, sheet, header_row)"""

PERIOD_AXIS = f"WITH {_AXIS_CTE} SELECT * FROM axis"

MELT_CROSSTABS = f"""
WITH {_AXIS_CTE}
SELECT path, sheet, block_no, row_idx, col_idx, CASE kind WHEN 'coded' THEN label0 END AS code,
       CASE kind WHEN 'coded' THEN label1 ELSE label0 END AS concept, date, frequency, number AS value
FROM dated WHERE number IS NOT NULL"""

PANEL_WIDE_TABLE = f"""
WITH {TYPED_CELLS_CTE},
headers AS (
    SELECT path, sheet, min(row_idx) AS header_row FROM sheet_rows
    WHERE label1 = 'Año' AND label2 = 'Trimestre' GROUP BY ALL
),
wide AS (
    SELECT path, sheet, row_idx, max(number) FILTER (col_idx = 1) AS year, max(quarter) FILTER (col_idx = 2) AS quarter,
           max(number) FILTER (col_idx = 3) AS iioc_total, max(number) FILTER (col_idx = 4) AS c4001,
           max(number) FILTER (col_idx = 5) AS c4002, max(number) FILTER (col_idx = 6) AS c4003,
           max(number) FILTER (col_idx = 7) AS c4004, max(number) FILTER (col_idx = 8) AS c4008
    FROM typed JOIN headers USING (path, sheet) WHERE row_idx >= header_row + 2 GROUP BY path, sheet, row_idx
),
filled AS (
    SELECT * REPLACE (last_value(year IGNORE NULLS) OVER (PARTITION BY path, sheet ORDER BY row_idx) AS year) FROM wide
)
SELECT * REPLACE ({year_sql("year")} AS year) FROM filled WHERE {year_sql("year")} IS NOT NULL AND quarter IS NOT NULL"""

MELT_PANELS = f"""
SELECT path, sheet, row_idx, last_day(make_date(year, quarter * 3, 1)) AS date,
       unnest(['iioc_total', 'c4001', 'c4002', 'c4003', 'c4004', 'c4008']) AS measure,
       unnest([iioc_total, c4001, c4002, c4003, c4004, c4008]) AS value
FROM ({PANEL_WIDE_TABLE})"""

SEARCH_LABELS = f"""
SELECT sheet, col_idx, {strip_sql("text")} AS label, count(*) AS n_cells, count(DISTINCT path) AS n_workbooks,
       min(path) AS first_path
FROM sheet_cells WHERE regexp_matches(text, '(?i)construcci[oó]n|estructuras') GROUP BY ALL"""

PROVISIONAL_YEAR_AUDIT = f"""
WITH {_BLOCKS_CTE},
inherited AS (
    SELECT *, last_value(number IGNORE NULLS) OVER (PARTITION BY path, sheet, block_no ORDER BY row_idx, col_idx)
        AS earlier
    FROM year_cells
)
SELECT path, sheet, row_idx, col_idx, label, {LABEL_YEAR_EXPR} AS stated_year, {year_sql("earlier")} AS inherited_year
FROM inherited WHERE number IS NULL AND stated_year IS NOT NULL"""

UNPARSED_VALUE_TOKENS = f"""
WITH {_AXIS_CTE}
SELECT regexp_replace(label, '[0-9]+', '9', 'g') AS shape, count(*) AS n_cells, count(DISTINCT path) AS n_workbooks,
       min(label) AS example
FROM dated WHERE number IS NULL GROUP BY ALL"""

LABEL_VARIANTS = f"""
WITH {TYPED_CELLS_CTE},
labels AS (
    SELECT label, regexp_replace(lower(strip_accents(label)), '{WHITESPACE_PATTERN}+', ' ', 'g') AS folded, count(*) AS n_cells
    FROM typed WHERE col_idx <= 1 AND label <> '' AND number IS NULL GROUP BY ALL
)
SELECT *, first(label) OVER (PARTITION BY folded ORDER BY n_cells DESC, label) AS usual_label
FROM labels QUALIFY count(*) OVER (PARTITION BY folded) > 1"""

LAYOUT_DRIFT = f"""
WITH {_SHEETS_CTE},
pairs AS (
    SELECT path, lag(path) OVER (PARTITION BY territory, family ORDER BY published_at, path) AS previous_path
    FROM workbook_releases SEMI JOIN sheets USING (path)
    WHERE territory IS NOT NULL AND family IS NOT NULL AND published_at IS NOT NULL QUALIFY previous_path IS NOT NULL
),
earlier AS (SELECT p.*, sheet, kind, header_row, n_headers FROM pairs p JOIN sheets s ON s.path = p.previous_path),
later AS (SELECT p.*, sheet, kind, header_row, n_headers FROM pairs p JOIN sheets s ON s.path = p.path)
SELECT path, sheet, previous_path,
       CASE WHEN e.n_headers IS NULL THEN 'added' WHEN l.n_headers IS NULL THEN 'removed'
            WHEN e.kind IS DISTINCT FROM l.kind THEN 'kind_changed'
            WHEN e.header_row <> l.header_row THEN 'header_moved' END AS change,
       e.header_row AS old_header_row, l.header_row AS new_header_row
FROM earlier e FULL JOIN later l USING (path, previous_path, sheet) WHERE change IS NOT NULL"""

ANNUAL_TOTAL_CHECK = f"""
WITH {_BLOCKS_CTE},
totals AS (
    SELECT path, sheet, block_no, col_idx AS total_col FROM period_cells
    QUALIFY list(label) OVER (PARTITION BY path, sheet, block_no ORDER BY col_idx RANGE 4 PRECEDING)
        = ['I', 'II', 'III', 'IV', 'Total']
),
sums AS (
    SELECT path, sheet, row_idx, total_col, max(number) FILTER (col_idx = total_col) AS total,
           sum(number) FILTER (col_idx < total_col) AS quarter_sum
    FROM body JOIN totals USING (path, sheet, block_no)
    WHERE col_idx BETWEEN total_col - 4 AND total_col AND isfinite(number) GROUP BY ALL HAVING count(*) = 5
)
SELECT path, sheet, row_idx, total_col AS col_idx, total, quarter_sum
FROM sums WHERE abs(total - quarter_sum) > 0.001 * abs(total)"""
