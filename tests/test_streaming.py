"""Tests that streaming results are unaffected by arrival order and batch failures."""

import dataclasses
import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_tables import HEADER
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_flow_df,
    make_df,
    local_path,
    run_sql,
)
from tradewind import catalog
from tradewind.plans.maintenance import deduplicate_fact
from tradewind.streaming import flows, intake, markets, releases, runner
from tradewind.trade import EXPORT_FLOWS, FLOW_RELEASES

STREAMING_QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_is_unchanged_by_out_of_order_arrival_and_batch_retry(
    name, awkward, monkeypatch
):
    written_batch_ids = []
    original_catch_up = runner.StreamJob.catch_up

    def catch_up_with_failure(job):
        def write_then_fail(batch_df, batch_id):
            job.write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise ConnectionError("lost before the batch was committed")

        failing_job = dataclasses.replace(job, write_batch=write_then_fail)
        try:
            original_catch_up(failing_job)
        except StreamingQueryException:
            original_catch_up(failing_job)

    def replay_out_of_order(tables, sources, order, make_job):
        hash_key = (
            "file_path"
            if "file_path" in sources[0].columns
            else F.monotonically_increasing_id()
        )
        runner.replay(tables, sources, F.xxhash64(hash_key), make_job)

    monkeypatch.setattr(runner.StreamJob, "catch_up", catch_up_with_failure)
    monkeypatch.setattr(
        f"{STREAMING_QUERIES[name].__module__}.replay", replay_out_of_order
    )
    result_df = STREAMING_QUERIES[name](awkward.spark, awkward.data_dir)
    assert written_batch_ids == [0, 1, 1, 2]
    assert_tables_equal(
        result_df.toArrow(), run_sql(awkward.data_dir, catalog.expected_sql(name))
    )


def list_data_files(warehouse, table_name):
    return set(local_path(warehouse).glob(f"{table_name}/*/*.parquet"))


def test_single_row_batch_does_not_rewrite_existing_fact_files(spark, warehouse):
    def write_batch(batch_id, rows):
        batch_df = make_flow_df(spark, rows)
        flows.create_fact_job(warehouse, batch_df).write_batch(batch_df, batch_id)

    rows = [("EXP", 2024, 2024, product, "SP", 1, product) for product in range(5000)]
    write_batch(0, rows)
    initial_files = list_data_files(warehouse, "f_trading")
    write_batch(1, rows[7:8])
    write_batch(2, rows[7:8])
    assert initial_files < list_data_files(warehouse, "f_trading")
    deduplicate_fact(warehouse)
    assert_rows_equal(
        warehouse.fact.read().filter("co_ncm = 7"), [(2024, 7, "SP", 1, 21, 0)]
    )
    assert warehouse.fact.read().count() == 5000


def test_single_row_batch_does_not_rewrite_existing_market_files(spark, warehouse):
    def write_batch(batch_id, products, month):
        base_row = {"co_ano": 2024, "co_mes": month, "co_pais": 1, "vl_fob": month}
        exports_df = make_df(
            spark,
            EXPORT_FLOWS,
            [base_row | {"co_ncm": product} for product in products],
        )
        job = markets.create_new_markets_job(
            warehouse, exports_df, exports_df.filter("false")
        )
        job.write_batch(job.rows, batch_id)

    write_batch(0, range(20_000), 6)
    initial_files = list_data_files(warehouse, "new_markets")
    write_batch(1, [7], 2)
    assert initial_files < list_data_files(warehouse, "new_markets")
    assert_rows_equal(
        markets.new_markets(warehouse).filter("co_ncm = 7"), [(7, 1, 2024, 2, 2)]
    )


def test_release_appends_unseen_rows_until_superseded_by_newer_release(
    spark, warehouse
):
    def write_and_sum_exports(batch_id, month, row_ids):
        base_row = {
            "file_year": 2024,
            "flow": "EXP",
            "sg_uf_ncm": "SP",
            "co_pais": 1,
            "vl_fob": 1,
        }
        base_row["release_date"] = datetime.date(2024, month, 1)
        batch_df = make_df(
            spark,
            FLOW_RELEASES,
            [base_row | {"row_id": n, "co_ncm": n % 5000} for n in row_ids],
        )
        releases.latest_fact_job(warehouse, batch_df).write_batch(batch_df, batch_id)
        return (
            warehouse.table(releases.LATEST_FACT)
            .read()
            .agg(F.sum("vl_fob_expo"))
            .first()[0]
        )

    assert write_and_sum_exports(0, 3, range(5000)) == 5000
    initial_files = list_data_files(warehouse, "f_trading_latest")
    assert write_and_sum_exports(1, 3, [4999, 5000]) == 5001
    assert initial_files < list_data_files(warehouse, "f_trading_latest")
    assert (
        write_and_sum_exports(2, 4, [9000])
        == write_and_sum_exports(2, 4, [9000])
        == write_and_sum_exports(3, 3, [5001])
        == 1
    )
    assert warehouse.table(releases.LATEST_ROW_IDS).read().count() == 1


def test_text_files_are_ingested_exactly_once_on_arrival(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    # Synthetic test data with one malformed line.
    input_files = {
        "first drop/EXP_2024.csv": f"{HEADER}\n2024;1;SP;1;5\n2024;x;SP;1;5\n",
        "second/EXP_2024.csv": f"{HEADER}\n2024;1;SP;1;2\n",
        "second/notes[1].txt": "not a yearly file",
    }
    for name, text in input_files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(text)
        intake.create_text_ingestion_job(warehouse, str(landing_dir)).catch_up()
    assert_rows_equal(
        intake.summarize_ingestion(warehouse), [("EXP", 2024, 2, 2, 1, 7)]
    )
    rejected_df = warehouse.table(intake.REJECTED_LINES).read()
    assert_rows_equal(rejected_df.select("line_no", "reason"), [(3, "bad_number")])
