"""DuckDB statements for the extraction queries, evaluated per sheet with window functions and as-of joins."""

from gridseries.plans.shared_sql import (
    LABEL_YEAR_EXPR,
    TIDY_SELECT_LIST,
    TYPED_CELLS_CTE,
    year_sql,
)

_PRESET_LAYOUTS = """
SELECT * FROM (VALUES
    (1, 'quarterly_crosstab', 'Cuadro 5', ['Clasificación Cuentas Nacionales', 'Concepto'], 'AN112',
     'Otros edificios y estructuras', NULL, 'FBCF - Otros edificios y estructuras (AN112)',
     'DANE - Cuentas Nacionales (Cuadro 5)', '(según anexo, valores en constantes)', 'Trimestral'),
    (2, 'monthly_crosstab', 'ocup ramas mes tnal CIIU 4', ['Concepto'], 'Construcción', NULL, NULL,
     'GEIH - Ocupados (Construcción)', 'DANE - GEIH (ramas CIIU4, mensual)', 'Miles de personas (ver anexo)', 'Mensual')
) AS crosstabs (layout_id, kind, sheet, header_labels, row_label, description, value_col,
                indicator, source, unit, frequency)
UNION ALL
SELECT value_col, 'quarterly_panel', 'Anexo A3', ['Año', 'Trimestre'], NULL, NULL, value_col, 'IIOC - ' || name,
       'DANE - IIOC (Anexo A3)', 'Índice', 'Trimestral'
FROM (VALUES
    (3, 'Total'), (4, '4001 (vías/carreteras/puentes)'), (5, '4002 (férreas/aeropuertos/transporte masivo)'),
    (6, '4003 (puertos/represas/acueductos/alcantarillado)'), (7, '4004 (minería/tuberías)'),
    (8, '4008 (otras obras de ingeniería)')
) AS measures (value_col, name)"""


def _build_extraction_ctes(
    layouts: str = _PRESET_LAYOUTS, year: str = "number", panel_width: int = 9
) -> str:
    """Build the CTE chain ending in ``extracted``. ``year`` is the SQL expression that parses a year cell."""
    return f"""{TYPED_CELLS_CTE},
layouts AS ({layouts}),
year_cells AS (SELECT path, sheet, row_idx, col_idx, {year_sql(year)} AS year FROM typed WHERE {year} IS NOT NULL),
headers AS (
    SELECT layout_id, path, min(row_idx) AS header_row
    FROM sheet_rows JOIN layouts USING (sheet)
    WHERE CASE kind
        WHEN 'quarterly_crosstab'
            THEN label0 = header_labels[1] AND label1 = header_labels[2] AND number2 IS NOT NULL AND row_idx < 80
        WHEN 'monthly_crosstab' THEN label0 = header_labels[1] AND number1 IS NOT NULL
        WHEN 'quarterly_panel' THEN label1 = header_labels[1] AND label2 = header_labels[2] END
    GROUP BY ALL
),
data_rows AS (
    SELECT *, min(CASE WHEN kind = 'quarterly_crosstab' AND label0 = header_labels[1] AND row_idx > header_row + 2
                       THEN row_idx END) OVER (PARTITION BY layout_id, path) AS block_end
    FROM headers JOIN layouts USING (layout_id) JOIN sheet_rows USING (path, sheet)
    WHERE row_idx >= header_row + 2
),
series_rows AS (
    SELECT * FROM data_rows
    WHERE kind <> 'quarterly_panel' AND label0 = row_label AND (block_end IS NULL OR row_idx < block_end)
    QUALIFY row_number() OVER (PARTITION BY layout_id, path ORDER BY
        coalesce(kind = 'quarterly_crosstab' AND contains(lower(label1), lower(description)), false) DESC, row_idx) = 1
),
crosstab_columns AS (
    SELECT s.layout_id, s.kind, s.path, s.sheet, s.header_row, s.row_idx, p.col_idx, p.month, p.quarter,
           v.number AS value
    FROM series_rows s
    JOIN typed p ON p.path = s.path AND p.sheet = s.sheet AND p.row_idx = s.header_row + 1
    LEFT JOIN typed v ON v.path = s.path AND v.sheet = s.sheet AND v.row_idx = s.row_idx AND v.col_idx = p.col_idx
),
crosstab_years AS (
    SELECT c.*, y.year, y.col_idx AS year_col FROM crosstab_columns c
    ASOF JOIN year_cells y
      ON y.path = c.path AND y.sheet = c.sheet AND y.row_idx = c.header_row AND c.col_idx >= y.col_idx
),
wide_sheets AS (SELECT path, sheet FROM typed GROUP BY ALL HAVING max(col_idx) + 1 >= {panel_width}),
panel_rows AS (
    SELECT d.*, y.year, y.row_idx AS year_row, list_position(['I', 'II', 'III', 'IV'], label2) AS quarter
    FROM (SELECT * FROM data_rows SEMI JOIN wide_sheets USING (path, sheet) WHERE kind = 'quarterly_panel') d
    ASOF JOIN (SELECT * FROM year_cells WHERE col_idx = 1) y
      ON y.path = d.path AND y.sheet = d.sheet AND d.row_idx >= y.row_idx
),
dated AS (
    SELECT layout_id, path, row_idx, min(col_idx) AS col_idx, last_day(make_date(year, quarter * 3, 1)) AS date,
           arg_min(value, col_idx) AS value
    FROM crosstab_years WHERE kind = 'quarterly_crosstab' AND year_col >= 2 AND value IS NOT NULL
    GROUP BY layout_id, path, row_idx, year, quarter
    UNION ALL
    SELECT layout_id, path, row_idx, col_idx, make_date(year, month, 1), value
    FROM crosstab_years WHERE kind = 'monthly_crosstab' AND year_col >= 1
    UNION ALL
    SELECT layout_id, r.path, r.row_idx, value_col, last_day(make_date(year, r.quarter * 3, 1)), v.number
    FROM panel_rows r
    LEFT JOIN typed v ON v.path = r.path AND v.sheet = r.sheet AND v.row_idx = r.row_idx AND v.col_idx = value_col
    WHERE year_row >= header_row + 2
),
extracted AS (SELECT * FROM dated JOIN layouts USING (layout_id) WHERE date IS NOT NULL)"""


_PROVISIONAL = _build_extraction_ctes(year=f"coalesce(number, {LABEL_YEAR_EXPR})")

_RELEASED = f"""{_PROVISIONAL},
released AS (
    SELECT territory, indicator, date, value, path, published_at
    FROM extracted JOIN workbook_releases USING (path)
    WHERE value IS NOT NULL AND territory IS NOT NULL AND published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path, indicator, date ORDER BY row_idx, col_idx) = 1
)"""

EXTRACT_QUARTERLY_CROSSTAB = f"""
WITH {_build_extraction_ctes()} SELECT path, {TIDY_SELECT_LIST} FROM extracted WHERE kind = 'quarterly_crosstab'"""

EXTRACT_MONTHLY_CROSSTAB = f"""
WITH {_build_extraction_ctes()} SELECT path, col_idx, {TIDY_SELECT_LIST} FROM extracted WHERE kind = 'monthly_crosstab'"""

EXTRACT_QUARTERLY_PANEL = f"""
WITH {_build_extraction_ctes()} SELECT path, row_idx, {TIDY_SELECT_LIST} FROM extracted WHERE kind = 'quarterly_panel'"""

EXTRACT_BY_LAYOUTS = f"""
WITH {_build_extraction_ctes("SELECT * FROM sheet_layouts", panel_width=0)}
SELECT layout_id, path, row_idx, col_idx, {TIDY_SELECT_LIST} FROM extracted WHERE value IS NOT NULL"""

LAYOUT_PLACEMENTS = f"""
WITH {_build_extraction_ctes("SELECT * FROM sheet_layouts")}
SELECT layout_id, path, l.sheet, h.header_row, s.row_idx AS series_row,
       CASE WHEN NOT CASE l.kind WHEN 'quarterly_crosstab' THEN len(l.header_labels) >= 2 AND l.row_label IS NOT NULL
                                 WHEN 'monthly_crosstab' THEN len(l.header_labels) >= 1 AND l.row_label IS NOT NULL
                                 WHEN 'quarterly_panel' THEN len(l.header_labels) >= 2 AND l.value_col IS NOT NULL
                                 ELSE false END THEN 'incomplete_layout'
            WHEN h.header_row IS NULL THEN 'no_header'
            WHEN l.kind <> 'quarterly_panel' AND s.row_idx IS NULL THEN 'no_row' END AS reason
FROM layouts l JOIN (SELECT DISTINCT path, sheet FROM sheet_cells) USING (sheet)
LEFT JOIN headers h USING (layout_id, path) LEFT JOIN series_rows s USING (layout_id, path)"""

EXTRACT_PROVISIONAL_YEARS = f"""
WITH {_PROVISIONAL} SELECT path, sheet, row_idx, col_idx, {TIDY_SELECT_LIST} FROM extracted WHERE value IS NOT NULL"""

LAYOUT_REJECTS = f"""
WITH {_build_extraction_ctes()},
required (layout_id, family, sheet) AS (
    VALUES (1, 'cuentas', 'Cuadro 5'), (2, 'empleo', 'ocup ramas mes tnal CIIU 4'), (3, 'obras', 'Anexo A3')
),
present AS (SELECT DISTINCT layout_id, path, sheet FROM sheet_cells JOIN required USING (sheet)),
headed AS (SELECT * FROM present SEMI JOIN headers USING (layout_id, path))
SELECT path, sheet, 'missing_sheet' AS reason
FROM workbook_releases JOIN required USING (family) ANTI JOIN present USING (path, sheet)
UNION ALL
SELECT path, sheet, 'no_header' FROM present ANTI JOIN headers USING (layout_id, path)
UNION ALL
SELECT path, sheet, 'no_row' FROM headed ANTI JOIN series_rows USING (layout_id, path) WHERE layout_id < 3
UNION ALL
SELECT path, sheet, 'too_narrow' FROM headed ANTI JOIN wide_sheets USING (path, sheet) WHERE layout_id = 3"""

LATEST_VINTAGE = f"""
WITH {_RELEASED}
SELECT * FROM released
QUALIFY row_number() OVER (PARTITION BY territory, indicator, date ORDER BY published_at DESC, path DESC) = 1"""

VINTAGE_REVISIONS = f"""
WITH {_RELEASED},
histories AS (
    SELECT territory, indicator, date, list(value ORDER BY published_at, path) AS history FROM released GROUP BY ALL
)
SELECT territory, indicator, date, len(history) AS n_releases, history[1] AS first_value, history[-1] AS last_value,
       history[-1] - history[1] AS revision,
       len(list_filter(range(1, len(history)), lambda i: history[i] <> history[i + 1])) AS n_changes
FROM histories WHERE len(history) > 1"""
