"""Regression tests for the physical plan properties that let queries scale."""

import re

import pytest

from tests.awkward_tables import HEADER
from tests.support import assert_rows_equal, collect_rows
from tradewind import catalog
from tradewind.operators.facts import build_fact
from tradewind.plans.releases import fact_history
from tradewind.sources.flow_files import read_flow_files
from tradewind.sources.landed import scan_lines
from tradewind.storage.table import Table
from tradewind.trade import FACT

QUERIES = catalog.queries()


@pytest.fixture
def plan(capsys, spark, sample):
    """Provide a function that returns the physical plan of a DataFrame or a named query on sample data."""

    def explain(query):
        df = QUERIES[query](spark, sample.data_dir) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def count_shuffles_with_column(column, plan_text):
    """Count the shuffles in the plan whose input includes the column."""
    return len(
        re.findall(rf"^\(\d+\) Exchange\nInput .*\b{column}#", plan_text, re.MULTILINE)
    )


def test_enriched_view_does_not_shuffle_fact_table(plan):
    plan_text = plan("trading_enriched")
    assert (count("BroadcastHashJoin", plan_text), count("Exchange", plan_text)) == (
        5,
        0,
    )


def test_dimensions_above_threshold_are_not_broadcast(plan, spark, sample, settings):
    expected = collect_rows(QUERIES["trading_enriched"](spark, sample.data_dir))
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in plan("trading_enriched")
    assert_rows_equal(QUERIES["trading_enriched"](spark, sample.data_dir), expected)


def test_build_fact_reads_five_columns_and_shuffles_once(plan, sample):
    plan_text = plan(build_fact(sample.flows, FACT))
    assert count("Exchange", plan_text) == 1
    assert "Join" not in plan_text and "partial_sum" in plan_text
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan_text)
    ] == [5, 5]


def test_fact_slice_prunes_year_partitions_and_pushes_down_state_filter(plan):
    plan_text = plan("clustered_fact_slice")
    assert re.search(r"PartitionFilters: .*co_ano#\d+L = 2024", plan_text)
    assert re.search(r"PushedFilters: .*EqualTo\(sg_uf_ncm,KA\)", plan_text)


def test_anomaly_scoring_rescans_input_once_without_shuffle(plan):
    plan_text = plan("unusual_flow_scores")
    assert (plan_text.count("export_flows.parquet"), count("Exchange", plan_text)) == (
        1,
        0,
    )


def test_files_on_disk_are_parsed_in_one_scan_without_shuffle(
    plan, spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    (tmp_path / "EXP_2024.csv").write_text(f"{HEADER}\n2024;1;SP;1;5\n")
    plan_text = plan(read_flow_files(scan_lines(spark, str(tmp_path))))
    assert (
        count("Scan text", plan_text),
        count("Exchange", plan_text),
        "Arrow" in plan_text,
    ) == (1, 0, False)


def test_audit_counts_duplicates_and_keys_in_one_shuffle(plan):
    assert count_shuffles_with_column("co_ncm", plan("load_audit")) == 1


def test_history_aggregates_and_detects_changes_in_one_shuffle_without_row_ids(
    plan, sample
):
    plan_text = plan(fact_history(sample.releases))
    assert (
        count("Exchange", plan_text),
        count_shuffles_with_column("row_id", plan_text),
    ) == (2, 1)


def test_history_is_materialised_before_clustered_write(plan, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(Table, "overwrite", lambda table, df: written_dfs.append(df))
    plan("fact_history")
    assert [count("Exchange", plan(df)) for df in written_dfs] == [0]


def test_fact_as_of_pushes_down_release_date_filter(plan):
    assert re.search(r"PushedFilters: .*EqualTo\(release_date,", plan("fact_as_of"))


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if ".reports." in query.__module__]
)
def test_reports_scan_fact_table_at_most_once_and_stay_in_jvm(plan, name):
    plan_text = plan(name)
    assert plan_text.count("f_trading.parquet") <= 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text
    )
