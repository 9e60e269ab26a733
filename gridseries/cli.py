"""Command-line interface."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries import plans
from gridseries.jobs.deliveries import read_in_order
from gridseries.jobs.refresh import full_refresh
from gridseries.jobs.reports import write_dashboard_tables, write_ordered_dashboard
from gridseries.jobs.workbooks import BuildOptions
from gridseries.layouts import PRESETS, load_layouts
from gridseries.operators.sheets.extract import RejectedInputError
from gridseries.operators.sheets.profiling import (
    PREVIEW_ROWS,
    inspect_workbooks,
    profile_sheets,
)
from gridseries.schemas import INPUT_TABLES, ROW_KEY, TIDY_SCHEMA
from gridseries.session import build_session
from gridseries.sources.csv_files import csv_pieces
from gridseries.sources.files import read_landing_files, filter_workbooks
from gridseries.sources.workbooks import decode_workbooks
from gridseries.storage import filesystem
from gridseries.storage.sinks import read_parquet, sink_parquet


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``gridseries.plans``, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layouts = load_layouts(args.layouts) if args.layouts else PRESETS
    return full_refresh(
        spark,
        args.input_dir,
        args.out_dir,
        BuildOptions(layouts, args.provisional_years, args.strict),
    )


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.expect:
        expected_sheets = spark.createDataFrame(
            args.expect, INPUT_TABLES["expected_sheets"]
        )
        files = read_landing_files(spark, args.input_dir, expected_sheets)
        return inspect_workbooks(files, expected_sheets, args.max_rows).orderBy(
            "file", "sheet", "row_idx"
        )
    files = filter_workbooks(read_landing_files(spark, args.input_dir))
    decoded = decode_workbooks(files, args.sheet, args.max_rows).materialized()
    previews = profile_sheets(decoded.cells, args.max_rows)
    return previews.unionByName(
        decoded.problems.drop("error"), allowMissingColumns=True
    ).orderBy(*ROW_KEY)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not filesystem.is_file(spark, args.tidy) and filesystem.glob(
        spark, args.tidy, "part-*.parquet"
    ):
        tidy = read_parquet(spark, args.tidy, TIDY_SCHEMA)
        return write_dashboard_tables(tidy, args.out_dir).orderBy("indicator", "year")
    observations = read_in_order(csv_pieces(spark, args.tidy), args.out_dir)
    return write_ordered_dashboard(observations, args.out_dir).orderBy("position")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_builtin_queries()[args.name]
    needs_out_dir = "out_dir" in inspect.signature(query).parameters
    if needs_out_dir and not args.out_dir:
        raise SystemExit(
            f"gridseries: {args.name} writes tables or reports; say where with --out-dir"
        )
    result = (
        query(spark, args.data_dir, out_dir=args.out_dir)
        if needs_out_dir
        else query(spark, args.data_dir)
    )
    return sink_parquet(result, f"{args.out_dir}/result") if args.out_dir else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridseries", description="Statistical workbooks to tidy, audited series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or a local one",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="rows of the result to print",
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh",
        _refresh,
        "write the manifest, tidy table, duplicate audit and quality report",
    )
    refresh.add_argument("input_dir", help="folder of workbooks")
    refresh.add_argument("out_dir")
    refresh.add_argument(
        "--layouts",
        metavar="FILE",
        help="JSON list of layouts to use instead of the presets",
    )
    refresh.add_argument(
        "--provisional-years",
        action="store_true",
        help="read a label such as 2024p as its year",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail if a file is unreadable or a sheet is rejected",
    )

    preview = add_command(
        "inspect", _inspect, "preview the populated rows of each sheet"
    )
    preview.add_argument("input_dir", help="folder of workbooks")
    sheet_filter = preview.add_mutually_exclusive_group()
    sheet_filter.add_argument(
        "--sheet", action="append", help="only sheets of this name; may be repeated"
    )
    sheet_filter.add_argument(
        "--expect",
        action="append",
        nargs=2,
        metavar=("FILE", "SHEET"),
        help="only this sheet, reported if missing",
    )
    preview.add_argument(
        "--max-rows",
        type=int,
        default=PREVIEW_ROWS,
        help="rows to search in each sheet",
    )

    dashboard = add_command(
        "dashboard", _dashboard, "write the tables behind the dashboard"
    )
    dashboard.add_argument(
        "tidy",
        help="a tidy CSV file or folder; or tidy_parquet, which has no order to preview",
    )
    dashboard.add_argument("out_dir")

    query = add_command("query", _query, "run a ready-made query")
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument("data_dir", help="folder of input tables")
    query.add_argument(
        "--out-dir",
        help="where to keep the result and other outputs; required if the query writes",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_builtin_queries().items()):
            print(f"{name:29}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        args.run(build_session(args.master), args).show(args.show, truncate=False)
    except (OSError, RejectedInputError) as error:
        raise SystemExit(f"gridseries: {error}") from error
