"""Read a folder or a table of files into rows of ``file``, ``path``, ``modified_at`` and ``content``."""

import posixpath
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.sources.tables import has_table, read_table, spread
from gridseries.storage import filesystem
from gridseries.storage.filesystem import arrow_location
from gridseries.storage.workspace import materialize_measured

# Path prefix of the landing folder in a table of files.
LANDING_FOLDER = "data/raw"

_WORKBOOK_EXTENSION = ".xls"


def _stat_files(uris: pa.Array) -> pa.Array:
    file_infos = (
        fs.get_file_info(path) for fs, path in map(arrow_location, uris.to_pylist())
    )
    stat_type = pa.struct({"length": pa.int64(), "millis": pa.int64()})
    return pa.array(
        [
            (info.size, info.mtime_ns // 10**6) if info.is_file else (None, None)
            for info in file_infos
        ],
        stat_type,
    )


def _read_bytes(uris: pa.Array) -> pa.Array:
    contents = []
    for fs, path in map(arrow_location, uris.to_pylist()):
        with fs.open_input_stream(path, compression=None) as stream:
            contents.append(stream.readall())
    return pa.array(contents, pa.binary())


def _entries(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``uri`` of every matching folder entry, including hidden ones, using a single listing."""
    return spark.createDataFrame(
        pa.table(
            {"uri": pa.array(filesystem.glob(spark, folder, pattern), pa.string())}
        )
    )


def _select_file_columns(files: DataFrame, folder: str) -> DataFrame:
    filename = F.substring_index("uri", "/", -1)
    path = F.concat(F.lit(posixpath.join(folder, "")), filename)
    modified_at = F.col("modified_at").cast("timestamp_ntz")
    return files.select(
        filename.alias("file"),
        path.alias("path"),
        modified_at,
        "content",
        "uri",
        "length",
    )


def _append_unscanned_files(
    files: DataFrame, entries: DataFrame, folder: str
) -> DataFrame:
    """Append the ``entries`` that are files, reading their metadata and content on the executors with Arrow."""
    metadata = entries.withColumn(
        "info", F.arrow_udf(_stat_files, "length bigint, millis bigint")("uri")
    )
    metadata = metadata.selectExpr(
        "uri", "info.length", "timestamp_millis(info.millis) AS modified_at"
    )
    unscanned_files, metrics = materialize_measured(
        metadata.filter("length IS NOT NULL"), files=F.count("*")
    )
    if not metrics["files"]:
        return files
    loaded_files = spread(unscanned_files).withColumn(
        "content", F.arrow_udf(_read_bytes, "binary")("uri")
    )
    return files.unionByName(_select_file_columns(loaded_files, folder))


def _scan(spark: SparkSession, location: str, folder: str, pattern: str) -> DataFrame:
    root = filesystem.qualify_path(spark, folder or ".")
    # recursiveFileLookup is set only to disable partition discovery on subfolders such as "batch=2".
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    scanned_files = reader.load(
        filesystem.escape_glob(filesystem.qualify_path(spark, location))
    )
    is_direct_child = F.regexp_count("_metadata.file_path", F.lit("/+")) == len(
        re.findall("/+", f"{root}/")
    )
    files = scanned_files.filter(is_direct_child).withColumnsRenamed(
        {"path": "uri", "modificationTime": "modified_at"}
    )
    skipped_entries = _entries(spark, root, pattern).join(
        files.select("uri"), "uri", "left_anti"
    )
    return _append_unscanned_files(
        _select_file_columns(files, folder), skipped_entries, folder
    )


def scan_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files directly under ``folder`` whose names match ``pattern``. No other files are opened.

    ``path`` starts with the folder as given, ``uri`` is fully qualified and ``length`` is the size in bytes. Spark's
    file source skips empty files and names starting with ``.`` or ``_``. Audits need them, so they are read separately.
    """
    if not filesystem.exists(spark, folder) or filesystem.is_file(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    filesystem.check_filename_encoding(spark, folder)
    return _scan(spark, folder, folder, pattern)


def scan_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file with the same schema as ``scan_files``."""
    folder, filename = posixpath.split(path)
    return _scan(spark, path, folder, filesystem.escape_glob(filename))


def filter_files_in_folder(files: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """Filter to the files directly under ``folder`` and add the filename as ``file``."""
    with_filename = files.filter(F.col("path").startswith(f"{folder}/")).withColumn(
        "file", F.substring_index("path", "/", -1)
    )
    return with_filename.filter(F.col("path") == F.concat(F.lit(f"{folder}/"), "file"))


def is_workbook() -> Column:
    """Return a predicate that checks whether ``file`` contains ``.xls`` (case-sensitive)."""
    return F.col("file").contains(_WORKBOOK_EXTENSION)


def filter_workbooks(files: DataFrame) -> DataFrame:
    """Filter to workbooks by filename, regardless of content."""
    return files.filter(is_workbook())


def read_landing_files(
    spark: SparkSession, location: str, expected: DataFrame | None = None
) -> DataFrame:
    """Read landing files from the ``raw_files`` table if ``location`` has one, otherwise scan it for workbooks.

    When scanning a folder, non-workbook files are opened only if listed in the ``file`` column of ``expected``.
    """
    if has_table(spark, location, "raw_files"):
        return filter_files_in_folder(read_table(spark, location, "raw_files"))
    workbooks = scan_files(spark, location, f"*{_WORKBOOK_EXTENSION}*")
    if expected is None:
        return workbooks
    entries = _entries(spark, location, "*").withColumn(
        "file", F.substring_index("uri", "/", -1)
    )
    return _append_unscanned_files(
        workbooks,
        entries.filter(~is_workbook()).join(expected, "file", "left_semi"),
        location,
    )
