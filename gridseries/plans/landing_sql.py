"""DuckDB statements for the landing-folder queries that do not decode workbooks."""

from gridseries.plans.shared_sql import IS_WORKBOOK

DUPLICATE_FILES = f"""
WITH hashed AS (
    SELECT path, modified_at, sha256(content) AS sha256, length(hex(content)) // 2 AS size_bytes
    FROM raw_files WHERE {IS_WORKBOOK}
)
SELECT path, sha256, size_bytes, count(*) OVER (PARTITION BY sha256) AS n_copies,
       first(path) OVER (PARTITION BY sha256 ORDER BY modified_at, path) AS original_path
FROM hashed QUALIFY n_copies > 1"""

MANIFEST_CHANGES = f"""
WITH old_folder AS (SELECT path, sha256(content) AS old_sha256 FROM raw_files WHERE {IS_WORKBOOK}),
latest AS (
    SELECT path, sha256(content) AS new_sha256 FROM file_drops WHERE {IS_WORKBOOK}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, drop_id DESC) = 1
),
new_folder AS (
    SELECT * FROM latest WHERE new_sha256 IS NOT NULL
    UNION ALL
    SELECT * FROM old_folder ANTI JOIN latest USING (path)
)
SELECT path,
       CASE WHEN old_sha256 IS NULL THEN 'added' WHEN new_sha256 IS NULL THEN 'removed'
            WHEN old_sha256 <> new_sha256 THEN 'changed' ELSE 'unchanged' END AS status,
       old_sha256, new_sha256
FROM old_folder FULL JOIN new_folder USING (path)"""
