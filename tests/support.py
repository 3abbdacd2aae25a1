"""Helpers for building small tables and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tradewind import trade
from tradewind.specs import TableSpec
from tradewind.storage.warehouse import Warehouse


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def arrow_table(schema: str | TableSpec, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = to_arrow_schema(
        DataType.fromDDL(schema if isinstance(schema, str) else schema.schema)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    columns = {}
    for field in fields:
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = values
    return pa.table(columns, fields)


def make_df(
    spark: SparkSession, schema: str | TableSpec, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts using `arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows))


def make_fact_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a fact DataFrame from (year, product, state, partner, exports, imports) rows."""
    return make_df(spark, trade.FACT.table, rows)


def make_flow_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a source DataFrame from (flow, file year, year, product, state, partner, value) rows."""
    columns = {"flow": "string", "file_year": "bigint", **trade.TRADE.files.columns}
    return make_df(spark, TableSpec("flows", columns), rows)


def make_lines_df(spark: SparkSession, files: Mapping[str, list[str]]) -> DataFrame:
    """Build a DataFrame of numbered lines from a mapping of file path to lines."""
    rows = [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, trade.FLOW_LINES, rows)


def make_code_list_df(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of Latin-1 encoded file contents from a mapping of file path to text."""
    rows = [(path, text.encode("latin-1")) for path, text in files.items()]
    return make_df(spark, trade.LOOKUP_FILES, rows)


def reopen(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse in a fresh namespace to simulate a new session without a metastore."""
    return Warehouse(warehouse.spark, warehouse.root.uri, f"test_{uuid.uuid4().hex}")


def local_path(warehouse: Warehouse) -> Path:
    """Return the warehouse's root directory on local disk."""
    return Path(warehouse.root.uri.removeprefix("file:"))


def list_partition_files(warehouse: Warehouse, year: int) -> set[Path]:
    """List the data files in a year's fact table partition. Each write produces new file names."""
    return set(local_path(warehouse).glob(f"f_trading/co_ano={year}/*.parquet"))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        is_equal = len(left) == len(right) and all(map(_values_equal, left, right))
        assert is_equal, f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(actual, collect_rows(expected))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
