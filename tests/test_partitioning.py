"""Tests for aggregations that shuffle by key once: partition sizes, key skew and edge cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_flow_df, make_df
from tradewind import trade
from tradewind.operators.partitioning import key_bucket, summarise_by_key
from tradewind.plans.releases import fact_history
from tradewind.quality.source_rows import load_audit

DATES = [datetime.date(2024, month, 5) for month in range(1, 5)]


def split_by_shuffle_path(df):
    """Return two DataFrames: the rows shuffled by `key` and the rows that bypass that shuffle."""
    bucket = key_bucket(df.sparkSession, ["key"])
    bucket_sizes_df = df.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    captured_dfs = []

    def capture_input(input_df):
        captured_dfs.append(input_df)
        return input_df

    assert (
        summarise_by_key(df, ["key"], bucket_sizes_df, capture_input).count()
        == df.count()
    )
    return captured_dfs


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "count, tasks", [(0, 0), (100, 1), (320_000, 7), (1_000_000, 16)]
)
def test_uniform_keys_are_all_shuffled_and_partitions_scale_with_row_count(
    spark, count, tasks
):
    shuffled_df, bypassed_df = split_by_shuffle_path(
        spark.range(count).selectExpr("id key")
    )
    assert len(partition_sizes(shuffled_df)) == tasks
    assert bypassed_df.isEmpty()


@pytest.mark.parametrize("heavy", ["-1", "NULL"])
def test_hot_key_is_not_shuffled_to_a_single_partition(spark, heavy):
    shuffled_df, bypassed_df = split_by_shuffle_path(
        spark.range(500_000).selectExpr(f"if(id % 5 = 0, {heavy}, id) key")
    )
    assert max(partition_sizes(shuffled_df)) < 50_000
    assert bypassed_df.filter(f"key <=> {heavy}").count() == 100_000


@pytest.mark.parametrize("value, repeats", [("1", 99_999), ("id % 3", 99_997)])
def test_audit_handles_skewed_keys(spark, value, repeats):
    flows_df = spark.range(150_000).selectExpr(
        "'EXP' flow",
        "2024L file_year",
        "2024L co_ano",
        "if(id < 100000, 0, id) co_ncm",
        "'SP' sg_uf_ncm",
        "1L co_pais",
        f"cast({value} AS {trade.AMOUNT}) vl_fob",
    )
    expected = ("EXP", 2024, 150_000, 0, 0, 150_000, 150_000, 0, 0, repeats, 50_001)
    assert_rows_equal(load_audit(flows_df), [expected])


def test_audit_compares_all_columns_with_null_safe_equality(spark):
    base_row = {
        "file_year": 2024,
        "co_ano": 2024,
        "co_ncm": 1,
        "sg_uf_ncm": "SP",
        "co_pais": 1,
    }
    overrides = [
        {},
        {},
        {"vl_fob": 0},
        {"vl_frete": 1},
        {"vl_seguro": 1},
        {"sg_uf_ncm": "sp"},
    ]
    imports_df = make_df(
        spark, trade.IMPORT_FLOWS, [base_row | override for override in overrides]
    )
    flows_df = imports_df.withColumn("flow", F.explode(F.lit(["EXP", "IMP"])))
    assert_rows_equal(
        load_audit(flows_df),
        [(flow, 2024, 6, 0, 0, 6, 0, 0, 5, 1, 2) for flow in ("EXP", "IMP")],
    )


def test_audit_handles_files_with_no_valid_rows(spark):
    null_key_row = ("EXP", 2024, 2024, 1, None, 1, 2)
    late_row = ("IMP", 2024, 2023, 1, "SP", 1, None)
    null_file_year_row = ("IMP", None, 2023, 1, "SP", 1, 5)
    assert_rows_equal(
        load_audit(
            make_flow_df(
                spark,
                [null_key_row, null_key_row, late_row, late_row, null_file_year_row],
            )
        ),
        [
            ("EXP", 2024, 2, 2, 0, 0, 0, 4, 0, 0, 0),
            ("IMP", 2024, 2, 0, 2, 0, 0, 0, 0, 0, 0),
            ("IMP", None, 1, 0, 1, 0, 0, 5, 0, 0, 0),
        ],
    )
    assert_rows_equal(load_audit(make_flow_df(spark, [])), [])


def test_history_closes_hot_key_version_when_key_is_absent_from_release(spark):
    releases_df = spark.range(150_000).selectExpr(
        "id row_id",
        "2024L file_year",
        "make_date(2024, if(id < 120000, 1 + id % 2, 3), 5) release_date",
        "'EXP' flow",
        "if(id < 120000, 0, id) co_ncm",
        "'SP' sg_uf_ncm",
        "1L co_pais",
        f"cast(1 AS {trade.AMOUNT}) vl_fob",
    )
    history_df = fact_history(releases_df.union(releases_df.filter("row_id % 10 = 0")))
    non_skewed_rows = [
        (2024, code, "SP", 1, 1, 0, DATES[2], None) for code in range(120_000, 150_000)
    ]
    assert_rows_equal(
        history_df,
        [(2024, 0, "SP", 1, 60_000, 0, DATES[0], DATES[2]), *non_skewed_rows],
    )


def test_history_handles_null_keys_null_values_and_duplicate_ids(spark):
    base_row = {
        "file_year": 2024,
        "flow": "EXP",
        "co_ncm": 1,
        "sg_uf_ncm": "SP",
        "co_pais": 1,
    }
    rows = [
        base_row | {"row_id": 1, "release_date": DATES[0]},
        base_row | {"row_id": 2, "release_date": DATES[1], "vl_fob": 0},
        base_row
        | {"row_id": 3, "release_date": DATES[2], "vl_fob": 9, "sg_uf_ncm": None},
        base_row | {"row_id": 4, "release_date": DATES[3], "vl_fob": 2},
        base_row | {"row_id": 4, "release_date": DATES[3], "vl_fob": 3, "flow": "IMP"},
        base_row | {"row_id": 5, "release_date": DATES[3], "vl_fob": 2},
        base_row | {"row_id": 6, "release_date": None, "vl_fob": 7, "co_ncm": 2},
    ]
    assert_rows_equal(
        fact_history(make_df(spark, trade.FLOW_RELEASES, rows * 2)),
        [
            (2024, 1, "SP", 1, 0, 0, DATES[0], DATES[2]),
            (2024, 1, "SP", 1, 4, 3, DATES[3], None),
            (2024, 2, "SP", 1, 7, 0, None, None),
        ],
    )
    assert_rows_equal(fact_history(make_df(spark, trade.FLOW_RELEASES, [])), [])
