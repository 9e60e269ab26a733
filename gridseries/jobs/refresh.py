"""End-to-end refresh of the manifest, tidy table, duplicate audit and quality report."""

import functools
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.jobs import reports, workbooks
from gridseries.jobs.workbooks import BuildOptions
from gridseries.schemas import TIDY_SCHEMA
from gridseries.session import run_concurrently
from gridseries.sources.files import read_landing_files
from gridseries.storage import filesystem
from gridseries.storage.sinks import read_csv, read_parquet

_METRICS_SCHEMA = (
    "no_null_date bigint, no_null_value bigint, duplicate_date_indicator bigint, n_indicators bigint, "
    "min_date date, max_date date, rows bigint"
)
_TOTALS_SCHEMA = "duplicate_rows bigint, conflicting_keys bigint"


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    options: BuildOptions = BuildOptions(),
) -> DataFrame:
    """Refresh all outputs from the workbooks in ``input_dir`` and return a single summary row.

    The manifest is always rewritten. Other stages are skipped only if they already completed for the same files
    and options, so an interrupted job is safe to rerun.
    """
    files = read_landing_files(spark, input_dir)
    manifest = workbooks.register_workbooks(files)
    version = _compute_input_version(manifest, options)
    run_stage = functools.partial(_run_stage_if_stale, spark, out_dir, version)

    writers = [
        lambda: workbooks.write_manifest(manifest, out_dir),
        lambda: run_stage(
            "tidy",
            workbooks.BUILD_OUTPUTS,
            lambda: workbooks.build_tidy(files, out_dir, options),
        ),
    ]
    # In strict mode, the files must pass validation before the previous run's manifest is overwritten.
    for write in reversed(writers) if options.strict else writers:
        write()
    tidy = read_csv(spark, f"{out_dir}/{workbooks.TIDY_CSV}", TIDY_SCHEMA)
    run_concurrently(
        spark,
        lambda: run_stage(
            "duplicates",
            reports.DUPLICATE_OUTPUTS,
            lambda: reports.write_duplicate_audit(tidy, out_dir),
        ),
        lambda: run_stage(
            "quality",
            reports.QUALITY_OUTPUTS,
            lambda: reports.write_quality_report(tidy, out_dir),
        ),
    )

    stored_manifest = read_csv(
        spark, f"{out_dir}/{workbooks.MANIFEST_CSV}", manifest.schema
    )
    totals = read_parquet(
        spark, f"{out_dir}/{reports.DUPLICATE_TOTALS}", _TOTALS_SCHEMA
    )
    return read_parquet(
        spark, f"{out_dir}/{reports.QUALITY_METRICS}", _METRICS_SCHEMA
    ).select(
        stored_manifest.agg(F.count("*")).scalar().alias("n_files"),
        "*",
        *(totals.select(name).scalar().alias(name) for name in totals.columns),
    )


def _compute_input_version(manifest: DataFrame, options: BuildOptions) -> str:
    """Hash the options and every file's path and content, independent of file order."""
    count, checksum = manifest.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, sha256))"
    ).first()
    return _compute_digest(count, checksum, options)


def _run_stage_if_stale(
    spark: SparkSession,
    out_dir: str,
    version: str,
    name: str,
    outputs: Sequence[str],
    write: Callable[[], object],
) -> None:
    """Run a stage unless its completion marker matches the input version and the current output files."""

    def compute_fingerprint() -> str:
        patterns = [
            pattern for output in outputs for pattern in (output, f"{output}/*")
        ]
        return _compute_digest(
            version, [filesystem.glob(spark, out_dir, pattern) for pattern in patterns]
        )

    marker_path = f"{out_dir}/.finished/{name}"
    if filesystem.exists(spark, marker_path):
        if filesystem.read_text(spark, marker_path) == compute_fingerprint():
            return
        # Invalidate the marker first, so that partially written output is never treated as complete.
        filesystem.write_text(spark, marker_path, "")
    write()
    filesystem.write_text(spark, marker_path, compute_fingerprint())


def _compute_digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()
