"""Parse the yearly export and import files, resolving columns by header name.

The input is a table of numbered lines (`file_path`, `line_no`, `line_text`), so each file can be
parsed in parallel. Column positions are derived from each file's header and joined to its lines.
Only headers need a line number; see `landed.scan_lines`.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions import delimited
from tradewind.functions.columns import any_null, any_of, evaluate_once, first_match
from tradewind.operators.joins import LookupTable
from tradewind.sources.tables import Tables
from tradewind.specs import Dataset
from tradewind.storage.scratch import materialize
from tradewind.trade import TRADE

# Reasons for rejecting a line from the fact table. Only the first match is reported.
MISSING_COLUMN = "missing_column"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
WRONG_YEAR = "wrong_year"
NULL_KEY = "null_key"


def file_names(years: Iterable[int], dataset: Dataset = TRADE) -> list[str]:
    """Return the expected file names for the given years."""
    template = dataset.files.name_template
    flows = dataset.fact.measures
    return [template.format(flow=flow, year=year) for year in years for flow in flows]


def filter_lines_by_years(
    lines: DataFrame, years: Iterable[int], dataset: Dataset = TRADE
) -> DataFrame:
    """Filter to lines from the given years' files, in any directory, with predicate pushdown."""
    path = F.col("file_path")
    names = file_names(years, dataset)
    return lines.filter(
        path.isin(names) | any_of(path.endswith(f"/{name}") for name in names)
    )


def is_data_line() -> Column:
    """Return a predicate matching non-empty lines that are not known to be headers."""
    return F.coalesce(F.col("line_no") > 1, F.lit(True)) & (F.col("line_text") != "")


def identify_files(files: DataFrame, dataset: Dataset = TRADE) -> DataFrame:
    """Extract `flow` and `file_year` from `file_path`, dropping files with non-matching names."""
    flow_regex = "|".join(re.escape(flow) for flow in dataset.fact.measures)
    template = re.escape(dataset.files.name_template)

    def extract_from_path(flow_pattern: str, year_pattern: str) -> Column:
        name_pattern = template.replace(r"\{flow\}", flow_pattern).replace(
            r"\{year\}", year_pattern
        )
        return F.regexp_extract("file_path", rf"(?:\A|/){name_pattern}\z", 1)

    path_cols = evaluate_once(
        extract_from_path(f"({flow_regex})", "[0-9]{4}").alias("flow"),
        extract_from_path(f"(?:{flow_regex})", "([0-9]{4})")
        .try_cast("bigint")
        .alias("file_year"),
    )
    return files.select("*", path_cols).filter(F.col("flow") != "")


def count_data_lines(lines: DataFrame, dataset: Dataset = TRADE) -> DataFrame:
    """Return one row per yearly file with `file_path`, `data_lines`, `flow` and `file_year`."""
    counts_df = lines.groupBy("file_path").agg(
        F.count_if(is_data_line()).alias("data_lines")
    )
    return identify_files(counts_df, dataset)


def with_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's first line as `header`; null if the file has none."""
    headers_df = lines.filter(F.col("line_no") == 1)
    headers_df = headers_df.select("file_path", F.col("line_text").alias("header"))
    return files.join(headers_df, "file_path", "left")


def infer_file_layouts(lines: DataFrame, dataset: Dataset = TRADE) -> DataFrame:
    """Infer column layouts from the headers, returning one row per yearly file.

    `width` is the header's field count, `positions` holds the indices of the required columns, and
    `complete` indicates whether all of them were found.
    """
    paths_df = lines.filter(F.isnotnull("line_no")).select("file_path").distinct()
    files_df = with_header(identify_files(paths_df, dataset), lines)
    header_names = delimited.header_names(F.col("header"), dataset.files.dialect)
    files_df = files_df.withColumn("names", header_names)
    positions = F.array(
        [
            delimited.position_of(name.upper(), F.col("names"))
            for name in dataset.files.columns
        ]
    )
    return files_df.select(
        "file_path",
        "flow",
        "file_year",
        F.size("names").alias("width"),
        positions.alias("positions"),
        (F.array_min(positions) >= 0).alias("complete"),
    )


def materialize_file_layouts(lines: DataFrame, dataset: Dataset = TRADE) -> DataFrame:
    """Materialize `infer_file_layouts` so the result can be joined without shuffling the lines."""
    return materialize(infer_file_layouts(lines, dataset))


def parse_lines(
    lines: DataFrame, layouts: DataFrame, dataset: Dataset = TRADE
) -> DataFrame:
    """Parse data lines of the files in materialized `layouts` into typed columns and `fault`."""
    columns = dataset.files.columns
    dialect = dataset.files.dialect
    sql_types = list(columns.values())
    fields = F.col("fields")
    pattern = delimited.record_pattern(
        F.col("width"), F.col("positions"), sql_types, dialect
    )
    layout_lookup = LookupTable(
        layouts.withColumn("pattern", F.when(F.col("complete"), pattern)), stored=True
    )
    line = F.struct("line_no", "line_text")
    extracted_fields = delimited.extract_fields(
        F.col("line_text"), F.col("pattern"), sql_types, dialect
    )
    fields_df = layout_lookup.join_to(
        lines.filter(is_data_line()), "file_path", spread_by=line
    )
    fields_df = fields_df.select("*", evaluate_once(extracted_fields.alias("fields")))

    matches_layout = F.size(fields) == len(columns) + 1
    column_exprs = {}
    bad_number_checks = [F.get(fields, len(columns)) != ""]
    for i, (name, sql_type) in enumerate(columns.items()):
        if sql_type == "string":
            column_exprs[name] = F.when(
                matches_layout, delimited.field_text(fields, F.lit(i), dialect)
            )
        else:
            has_digits = matches_layout & (F.get(fields, i) != "")
            column_exprs[name] = F.when(has_digits, F.get(fields, i).try_cast(sql_type))
            bad_number_checks.append(has_digits & F.isnull(name))
    typed_df = fields_df.withColumns(column_exprs)
    rejection_reason = first_match(
        {
            MISSING_COLUMN: ~F.col("complete"),
            FIELD_COUNT: ~matches_layout,
            BAD_NUMBER: any_of(bad_number_checks),
            WRONG_YEAR: F.col(dataset.fact.year.source) != F.col("file_year"),
            NULL_KEY: any_null(dataset.fact.key_sources),
        }
    )
    parsed_cols = evaluate_once(*map(F.col, columns), rejection_reason.alias("fault"))
    return typed_df.select(
        "file_path", "line_no", "line_text", "flow", "file_year", parsed_cols
    )


def read_flow_files(lines: DataFrame, dataset: Dataset = TRADE) -> DataFrame:
    """Read all yearly files as typed rows, regardless of column order, quoting or extra columns.

    Malformed lines are dropped; `quality.flow_files` reports them. Rows with null keys or a
    mismatched year still parse, so they are retained.
    """
    parsed_df = parse_lines(lines, materialize_file_layouts(lines, dataset), dataset)
    is_parseable = F.col("fault").isNull() | F.col("fault").isin(WRONG_YEAR, NULL_KEY)
    return parsed_df.filter(is_parseable).select(
        "flow", "file_year", *dataset.files.columns
    )


def read_flow_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the yearly text files into the five typed columns required by the load."""
    return read_flow_files(Tables(spark, data_dir).lines)
