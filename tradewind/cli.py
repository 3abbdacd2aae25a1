"""Command-line interface for scheduled jobs and built-in queries.

Jobs print a JSON summary. The exit status is 1 if any input fails validation.
"""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tradewind import catalog
from tradewind.errors import InputValidationError
from tradewind.plans import file_loads, labels, maintenance, star_schema
from tradewind.reports.overview import report_overview
from tradewind.session import get_session
from tradewind.sources.flow_files import file_names
from tradewind.sources.landed import read_whole_files, scan_lines
from tradewind.sources.tables import Tables
from tradewind.storage.warehouse import Warehouse

# Parameters that a built-in query may accept, mapped to their type and help text.
_QUERY_SETTINGS = {
    "state": (str, "code of the state to report on"),
    "year": (int, "the year to load, forecast or look at"),
    "first_year": (int, "first year of the period"),
    "last_year": (int, "last year of the period"),
    "k": (int, "number of bars in a chart"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(args)
    except InputValidationError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def _setup(args: argparse.Namespace) -> None:
    """Create the star schema and its views if missing, and replace the chapter labels."""
    warehouse = _get_warehouse(args)
    star_schema.create_star_schema(warehouse)
    if args.labels and args.labels.lower().endswith(".csv"):
        labels.load_chapter_labels(warehouse, args.labels)
    elif args.labels:
        star_schema.create_star_schema(
            warehouse, warehouse.spark.read.parquet(args.labels)
        )
    star_schema.publish_views(warehouse)
    print(
        json.dumps({"namespace": warehouse.namespace, "location": warehouse.root.uri})
    )


def _export_labels(args: argparse.Namespace) -> None:
    """Write the short chapter labels to a new CSV file for editing."""
    print(
        json.dumps(
            {"labels": labels.export_chapter_labels(_get_warehouse(args), args.file)}
        )
    )


def _load_labels(args: argparse.Namespace) -> None:
    """Replace the short chapter labels from a CSV file; an invalid file leaves them unchanged."""
    print(
        json.dumps(
            {"labels": labels.load_chapter_labels(_get_warehouse(args), args.file)}
        )
    )


def _refresh(args: argparse.Namespace) -> None:
    """Reload the dimensions and overwrite one year of the fact table."""
    warehouse = _get_warehouse(args)
    code_lists = (
        None
        if args.skip_dimensions
        else read_whole_files(warehouse.spark, args.code_lists)
    )
    lines = _scan_source_lines(args.flows, [args.year])
    summary = file_loads.refresh(
        warehouse, lines, code_lists, args.year, args.skip_dimensions
    )
    print(json.dumps(dataclasses.asdict(summary)))


def _backfill(args: argparse.Namespace) -> None:
    """Overwrite past years of the fact table; a year with invalid input keeps its existing rows."""
    lines = _scan_source_lines(args.flows, args.years)
    statuses = file_loads.backfill_years(_get_warehouse(args), lines, args.years)
    print(json.dumps(statuses))
    if rejected_years := [
        year for year, status in statuses.items() if status != file_loads.LOADED
    ]:
        raise InputValidationError(f"the years {rejected_years} were not loaded")


def _delete_year(args: argparse.Namespace) -> None:
    """Drop one year's partition from the fact table."""
    _get_warehouse(args).fact.drop_partition(args.year)
    print(json.dumps({"deleted": args.year}))


def _repair(args: argparse.Namespace) -> None:
    """Deduplicate the fact table to one row per key."""
    _print_years(maintenance.deduplicate_fact(_get_warehouse(args)))


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files created by appends to the fact table."""
    _print_years(maintenance.compact_fact(_get_warehouse(args)))


def _overview(args: argparse.Namespace) -> None:
    """Build the report's overview page for a period, for one state or the whole country."""
    tables = Tables(get_session(), args.tables)
    overview = report_overview(
        tables, args.first_year, args.last_year, args.state, args.k
    )
    _write_or_show(overview.orderBy("flow", "chart", "place"), args.output, rows=1000)


def _run(args: argparse.Namespace) -> None:
    """Run a built-in query over a directory of Parquet tables."""
    query = catalog.queries()[args.name]
    params = {
        name: value
        for name in _QUERY_SETTINGS
        if (value := vars(args)[name]) is not None
    }
    if unsupported := params.keys() - inspect.signature(query).parameters.keys():
        raise InputValidationError(
            f"{args.name} takes no {', '.join(sorted(unsupported))}"
        )
    _write_or_show(query(get_session(), args.tables, **params), args.output)


def _list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(catalog.queries().items()):
        print(f"{name:26} {inspect.getdoc(query)}")


def _write_or_show(df: DataFrame, output_path: str | None, rows: int = 20) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(rows, truncate=40)


def _print_years(year_summaries: DataFrame) -> None:
    print(json.dumps([row.asDict() for row in sorted(year_summaries.collect())]))


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse, args.namespace)


def _scan_source_lines(source_dir: str, years: Sequence[int]) -> DataFrame:
    return scan_lines(
        get_session(), source_dir, "{" + ",".join(file_names(years)) + "}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradewind", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--namespace", default="trade", help="their catalog namespace"
        )
        return subparser

    def add_report(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--tables", required=True, help="a warehouse, or Parquet tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it, show rows"
        )
        return subparser

    def add_setting(
        subparser: argparse.ArgumentParser, name: str, **options: object
    ) -> None:
        arg_type, help_text = _QUERY_SETTINGS[name]
        subparser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text, **options
        )

    flows_help = "folder under which the yearly export and import files lie"
    add_job("setup", _setup).add_argument(
        "--labels", help="short chapter labels: .csv, or Parquet"
    )
    add_job("export-labels", _export_labels).add_argument("file")
    add_job("load-labels", _load_labels).add_argument("file")

    refresh = add_job("refresh", _refresh)
    refresh.add_argument("--flows", required=True, help=flows_help)
    refresh.add_argument("--year", type=int, default=datetime.date.today().year)
    dimension_group = refresh.add_mutually_exclusive_group(required=True)
    dimension_group.add_argument(
        "--code-lists", help="folder with one edition of the code lists"
    )
    dimension_group.add_argument("--skip-dimensions", action="store_true")

    backfill = add_job("backfill", _backfill)
    backfill.add_argument("--flows", required=True, help=flows_help)
    backfill.add_argument("--years", required=True, type=int, nargs="+")

    add_job("delete-year", _delete_year).add_argument("--year", required=True, type=int)
    add_job("repair", _repair)
    add_job("compact", _compact)

    overview = add_report("overview", _overview)
    add_setting(overview, "state")
    add_setting(overview, "first_year", required=True)
    add_setting(overview, "last_year", required=True)
    add_setting(overview, "k", default=10)

    query = add_report("query", _run)
    query.add_argument(
        "name", choices=catalog.queries(), metavar="NAME", help="see `list`"
    )
    for name in _QUERY_SETTINGS:
        add_setting(query, name)
    add_command("list", _list)
    return parser
