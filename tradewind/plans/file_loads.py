"""Load yearly text files for the monthly refresh and for historical backfills."""

import datetime
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.errors import InputValidationError
from tradewind.operators.facts import fact_keys, flow_sums
from tradewind.operators.totals import trade_sums
from tradewind.plans.dimensions import refresh_dimensions
from tradewind.plans.trial import summarise_stored_years, create_scratch_warehouse
from tradewind.sources import flow_files
from tradewind.sources.lookup_files import DEFAULT_EDITION, filter_by_edition
from tradewind.sources.tables import Tables
from tradewind.specs import Dataset
from tradewind.storage.scratch import materialize, scratch_scope
from tradewind.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"


@dataclass(frozen=True)
class RefreshSummary:
    """The year, fact table and row counts written by one `refresh` run."""

    year: int
    table: str
    fact_rows_loaded: int
    dimension_rows_loaded: dict[str, int]


@scratch_scope()
def refresh(
    warehouse: Warehouse,
    lines: DataFrame,
    lookup_files: DataFrame | None = None,
    year: int | None = None,
    skip_dimensions: bool = False,
) -> RefreshSummary:
    """Run the monthly refresh: reload the dimensions and overwrite one year (default: current).

    The source restates the whole year each month, so overwriting it picks up late and revised rows.
    Invalid input raises `InputValidationError` before anything is written. The job is idempotent.
    """
    if lookup_files is None and not skip_dimensions:
        raise ValueError("give the code lists, or set skip_dimensions")
    year = datetime.date.today().year if year is None else year
    statuses, fact = stage_years(lines, [year], warehouse.dataset)
    if statuses[year] != LOADED:
        raise InputValidationError(
            f"the files of {year} cannot be loaded: {statuses[year]}"
        )
    dimension_row_counts = (
        {} if skip_dimensions else refresh_dimensions(warehouse, lookup_files)
    )
    fact_row_count = warehouse.fact.replace_partitions([year], fact)
    return RefreshSummary(
        year, warehouse.fact.name, fact_row_count, dimension_row_counts
    )


@scratch_scope()
def backfill_years(
    warehouse: Warehouse, lines: DataFrame, years: Iterable[int]
) -> dict[int, str]:
    """Overwrite each year whose files pass validation and return every year's status.

    An invalid year keeps its existing rows and does not block the others. Dimensions are unchanged.
    """
    statuses, fact = stage_years(lines, years, warehouse.dataset)
    valid_years = [year for year, status in statuses.items() if status == LOADED]
    warehouse.fact.replace_partitions(valid_years, fact)
    return statuses


def stage_years(
    lines: DataFrame, years: Iterable[int], dataset: Dataset
) -> tuple[dict[int, str], DataFrame]:
    """Validate the files for `years`; return each year's status and the valid years' fact rows.

    The text is parsed only once: a single aggregation sums valid lines and counts invalid ones.
    """
    years, spec = list(years), dataset.fact
    lines = flow_files.filter_lines_by_years(lines, years, dataset)
    layouts = flow_files.materialize_file_layouts(lines, dataset)
    is_valid_line = F.col("fault").isNull()
    sums = materialize(
        flow_files.parse_lines(lines, layouts, dataset)
        .withColumns(
            {key: F.when(is_valid_line, F.col(key)) for key in spec.key_sources}
        )
        .groupBy("file_year", "fault", *fact_keys(spec))
        .agg(
            F.count("*").alias("lines"),
            F.count("line_no").alias("numbered"),
            *flow_sums(spec),
        )
    )
    counts = _validation_counts_by_year(layouts, sums.filter(~is_valid_line))
    statuses = {year: _get_load_status(counts.get(year, {}), dataset) for year in years}
    for year, status in statuses.items():
        log.info(
            "year %d: %s; files and faulty lines: %s",
            year,
            status,
            counts.get(year, {}),
        )
    is_valid_year = F.col("file_year").isin(
        [year for year in years if statuses[year] == LOADED]
    )
    return statuses, sums.filter(is_valid_line & is_valid_year).select(
        *spec.table.columns
    )


def _validation_counts_by_year(
    layouts: DataFrame, errors: DataFrame
) -> dict[int, dict[str, int]]:
    """Collect each year's file counts by flow and error counts by type. The result is small."""
    one = F.lit(1).cast("bigint")
    files = layouts.select(
        "file_year", F.col("flow").alias("finding"), one.alias("times")
    )
    invalid_headers = layouts.filter(~F.col("complete"))
    # Without line numbers, each file's header fails numeric parsing but must not count as an error.
    unnumbered = errors.filter(
        (F.col("fault") == flow_files.BAD_NUMBER) & (F.col("numbered") == 0)
    )
    headers_parsed_as_data = layouts.filter("complete").join(
        unnumbered, "file_year", "left_semi"
    )
    counts_df = (
        files.union(
            invalid_headers.select("file_year", F.lit(flow_files.MISSING_COLUMN), one)
        )
        .union(errors.select("file_year", "fault", "lines"))
        .union(
            headers_parsed_as_data.select(
                "file_year", F.lit(flow_files.BAD_NUMBER), -one
            )
        )
        .groupBy("file_year", "finding")
        .agg(F.sum("times").alias("times"))
        .filter(F.col("times") > 0)
    )
    counts_by_year: dict[int, dict[str, int]] = {}
    for year, category, count in counts_df.collect():
        counts_by_year.setdefault(year, {})[category] = count
    return counts_by_year


def _get_load_status(counts: dict[str, int], dataset: Dataset) -> str:
    if any(flow not in counts for flow in dataset.fact.measures):
        return "missing_file"
    if flow_files.MISSING_COLUMN in counts:
        return "missing_column"
    if flow_files.FIELD_COUNT in counts or flow_files.BAD_NUMBER in counts:
        return "malformed_line"
    if flow_files.WRONG_YEAR in counts:
        return "wrong_year"
    return LOADED


def describe_refresh(warehouse: Warehouse, summary: RefreshSummary) -> DataFrame:
    """Return the loaded and stored row counts per refreshed table, plus the fact table's totals."""
    row_count = F.count("*").alias("rows_stored")
    fact_name = warehouse.fact.spec.name
    table_stats = {fact_name: warehouse.fact.read().agg(row_count, *trade_sums())}
    for spec in warehouse.dataset.dimensions:
        if spec.name in summary.dimension_rows_loaded:
            table_stats[spec.name] = warehouse.table(spec.table).read().agg(row_count)
    rows_loaded = {fact_name: summary.fact_rows_loaded, **summary.dimension_rows_loaded}
    report_dfs = [
        stats.select(
            F.lit(name).alias("table_name"),
            F.lit(summary.year).cast("bigint").alias("load_year"),
            F.lit(rows_loaded[name]).cast("bigint").alias("rows_loaded"),
            "*",
        )
        for name, stats in table_stats.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )


def refresh_trade_data_query(
    spark: SparkSession, data_dir: str, year: int = 2026, edition: str = DEFAULT_EDITION
) -> DataFrame:
    """Run the monthly refresh on a copy of the fact table and report per-table statistics."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    summary = refresh(
        warehouse, tables.lines, filter_by_edition(tables.lookup_files, edition), year
    )
    return describe_refresh(warehouse, summary)


def backfill_years_query(
    spark: SparkSession, data_dir: str, years: Iterable[int] = range(2006, 2016)
) -> DataFrame:
    """Backfill a copy of the fact table from text files and report each year's load status."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    return summarise_stored_years(
        warehouse, "status", backfill_years(warehouse, tables.lines, years)
    )
