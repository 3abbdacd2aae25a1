"""Parse lookup files by header name from a table of whole files (`file_path`, `content`).

An edition is a directory holding one snapshot of all lookup files. Quoted fields may span lines,
so each file is split into records in a single task; the files are a few megabytes at most.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions import delimited
from tradewind.functions.columns import evaluate_once
from tradewind.specs import Dialect, DimensionSpec

# The edition loaded by the built-in queries.
DEFAULT_EDITION = "2026-12"


def edition_from_path(path_col: str = "file_path") -> Column:
    """Extract the edition, which is the name of the file's parent directory."""
    return F.regexp_extract(path_col, r"([^/]*)/[^/]*\z", 1)


def filter_by_edition(files: DataFrame, edition: str) -> DataFrame:
    """Return the files that belong to the given edition."""
    return files.filter(edition_from_path() == edition)


def read_records(files: DataFrame, specs: Sequence[DimensionSpec]) -> DataFrame:
    """Parse every edition of the given lookup files into records with a common schema.

    `cells` holds the required columns in spec order, as strings with numbers normalized. `has_key`
    and `has_bad_code` are record-level validation flags, and `complete` indicates whether the
    header had all the columns. Record 0 is the header, so an empty file still produces a row.
    """
    specs_by_format: dict[tuple[str, Dialect], list[DimensionSpec]] = {}
    for spec in specs:
        specs_by_format.setdefault((spec.encoding, spec.dialect), []).append(spec)
    parsed_dfs = [
        _parse_records(
            _split_into_records(files, format_specs, encoding, dialect),
            format_specs,
            dialect,
        )
        for (encoding, dialect), format_specs in specs_by_format.items()
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)


def _split_into_records(
    files: DataFrame, specs: Sequence[DimensionSpec], encoding: str, dialect: Dialect
) -> DataFrame:
    """Explode files to one row per `record`, with the required `columns` and their index `at`."""
    header_names = delimited.header_names(F.lower(F.get("records", 0)), dialect)
    indexed_cols = F.transform(
        _columns_by_file(specs)[F.col("file_name")],
        lambda column: column.withField(
            "at", delimited.position_of(column["name"], header_names)
        ),
    )
    lookups_df = files.withColumn("file_name", F.substring_index("file_path", "/", -1))
    lookups_df = lookups_df.filter(
        F.col("file_name").isin([spec.file_name for spec in specs])
    )
    if len(specs) > 1:
        # Small files are packed into one input partition and would otherwise be parsed serially.
        lookups_df = lookups_df.repartition(len(specs))
    return (
        lookups_df.withColumn(
            "records", delimited.split_records(F.decode("content", encoding), dialect)
        )
        .select(
            edition_from_path().alias("edition"),
            "file_name",
            indexed_cols.alias("columns"),
            "records",
        )
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
    )


def _columns_by_file(specs: Sequence[DimensionSpec]) -> Column:
    """Build a literal map from file name to the `name` and `type` of each required column."""
    columns = {
        spec.file_name: [
            {"name": name, "type": sql_type} for name, sql_type in spec.columns.items()
        ]
        for spec in specs
    }
    map_type = "map<string, array<struct<name string, type string>>>"
    return F.from_json(F.lit(json.dumps(columns)), map_type)


def _parse_records(
    records: DataFrame, specs: Sequence[DimensionSpec], dialect: Dialect
) -> DataFrame:
    def extract_text(column: Column) -> Column:
        return delimited.field_text(F.col("fields"), column["at"], dialect)

    def normalize_value(value: Column, column: Column) -> Column:
        sql_types = sorted(
            {sql_type for spec in specs for sql_type in spec.columns.values()}
        )
        parsed = {
            sql_type: delimited.parse_as(value, sql_type).cast("string")
            for sql_type in sql_types
        }
        return F.coalesce(
            *[
                F.when(column["type"] == sql_type, parsed[sql_type])
                for sql_type in sql_types
            ]
        )

    parse_error_count = F.size(F.array_compact("texts")) - F.size(
        F.array_compact("cells")
    )
    return (
        records.withColumn("fields", delimited.raw_fields(F.col("record"), dialect))
        .withColumn("texts", F.transform("columns", extract_text))
        .withColumn("cells", F.zip_with("texts", "columns", normalize_value))
        .select(
            "edition",
            "file_name",
            F.zeroifnull("record_no").alias("record_no"),
            (F.array_min("columns.at") >= 0).alias("complete"),
            evaluate_once(
                F.col("cells"),
                F.col("texts")[0].isNotNull().alias("has_key"),
                (parse_error_count > 0).alias("has_bad_code"),
            ),
        )
    )


def to_dimension(records: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Convert one edition's lookup records to typed dimension rows with canonical names."""
    data_df = records.filter(
        (F.col("file_name") == spec.file_name) & (F.col("record_no") > 0)
    )
    columns = enumerate(spec.columns.items())
    cast_exprs = [
        f"cast(cells[{i}] AS {sql_type}) AS {name}" for i, (name, sql_type) in columns
    ]
    typed_df = data_df.selectExpr(*cast_exprs)
    return canonicalize_names(typed_df, spec)


def canonicalize_names(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Replace exact matches of known aliases with canonical names. Rows are not deduplicated."""
    for column, aliases in spec.aliases.items():
        df = df.replace(dict(aliases), subset=column)
    return df


def read_dimension(files: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Read one edition's lookup file as unvalidated dimension rows; loads validate before writing."""
    return to_dimension(read_records(files, [spec]), spec)
