"""Tests for load job validation, idempotency and recovery. Invalid input files are synthetic."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import CODE_LIST_FILES, INVALID_CODE_LIST_FILES, HEADER
from tests.support import (
    assert_rows_equal,
    make_code_list_df,
    make_fact_df,
    list_partition_files,
    make_flow_df,
    make_lines_df,
    reopen,
    collect_rows,
)
from tradewind.errors import InputValidationError
from tradewind.plans.dimensions import refresh_dimensions
from tradewind.plans.file_loads import RefreshSummary, backfill_years, refresh
from tradewind.plans.late_rows import merge_late_rows
from tradewind.plans.maintenance import compact_fact, deduplicate_fact
from tradewind.plans.resumable import get_completed_years, resume_backfill
from tradewind.plans.row_loads import ReloadSummary, reload_years, stage_fact
from tradewind.sources.landed import scan_lines
from tradewind.specs import Dataset, Dialect, DimensionSpec, FactSpec, FlowFileSpec, Key
from tradewind.storage.table import Table
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import COUNTRIES, FACT

EXISTING_ROWS = [(2023, 1, "SP", 10, 5, None), (2024, 1, "SP", 10, 7, 0)]
VALID_FILES = {
    "a/EXP_2024.csv": [HEADER, "2024;9;SP;10;250", "2024;9;;10;777"],
    "b/EXP_2024.csv": [HEADER, "2024;09;SP;10;150"],
    "a/IMP_2024.csv": [HEADER, "2024;9;SP;10;50", "2024;8;MG;10;"],
}


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.fact.append(make_fact_df(spark, EXISTING_ROWS))
    return warehouse


def test_refresh_is_idempotent(spark, stocked):
    dimension_counts = {"d_country": 3, "d_state": 2, "d_ncm": 4, "d_sh": 2}
    lines_df = make_lines_df(spark, VALID_FILES)
    code_lists_df = make_code_list_df(spark, CODE_LIST_FILES)
    for _ in range(2):
        summary = refresh(stocked, lines_df, code_lists_df, 2024)
        assert summary == RefreshSummary(2024, stocked.fact.name, 2, dimension_counts)
    loaded_rows = [(2024, 9, "SP", 10, 400, 50), (2024, 8, "MG", 10, 0, 0)]
    assert_rows_equal(stocked.fact.read(), [EXISTING_ROWS[0], *loaded_rows])
    assert stocked.table(COUNTRIES.table).read().count() == 3


def test_refresh_defaults_to_current_year_and_can_skip_dimensions(spark, warehouse):
    year = datetime.date.today().year
    files = {
        f"EXP_{year}.csv": [HEADER, f"{year};9;SP;10;1"],
        f"IMP_{year}.csv": [HEADER],
    }
    summary = refresh(warehouse, make_lines_df(spark, files), skip_dimensions=True)
    assert summary == RefreshSummary(year, warehouse.fact.name, 1, {})


@pytest.mark.parametrize(
    "files, status",
    [
        ({"a/IMP_2024.csv": []}, "missing_file"),
        ({"c/IMP_2024.csv": ["CO_ANO;CO_NCM"]}, "missing_column"),
        ({"c/IMP_2024.csv": [HEADER, "2024;9;SP;10;s/v"]}, "malformed_line"),
        ({"c/IMP_2024.csv": [HEADER, "2023;9;SP;10;1"]}, "wrong_year"),
    ],
)
def test_invalid_files_leave_all_tables_unchanged(spark, stocked, files, status):
    with pytest.raises(InputValidationError, match=status):
        lines_df = make_lines_df(spark, VALID_FILES | files)
        refresh(stocked, lines_df, make_code_list_df(spark, CODE_LIST_FILES), 2024)
    assert_rows_equal(stocked.fact.read(), EXISTING_ROWS)
    assert stocked.table(COUNTRIES.table).read().isEmpty()


@pytest.mark.parametrize(
    "lists, message",
    [
        ({"PAIS.csv": CODE_LIST_FILES["PAIS.csv"]}, "missing_file"),
        (
            CODE_LIST_FILES | {"UF.csv": INVALID_CODE_LIST_FILES["UF.csv"]},
            "missing_column",
        ),
        (CODE_LIST_FILES | {"UF.csv": ""}, "missing_column"),
        (
            CODE_LIST_FILES | {"NCM.csv": CODE_LIST_FILES["NCM.csv"] + "11;1;a;b"},
            "invalid",
        ),
        (
            CODE_LIST_FILES | {"NCM.csv": CODE_LIST_FILES["NCM.csv"] + "NA;1;a;b"},
            "invalid",
        ),
        (
            CODE_LIST_FILES | {"NCM.csv": CODE_LIST_FILES["NCM.csv"] + "77;1.5;a;b"},
            "invalid",
        ),
        (CODE_LIST_FILES | {"older/UF.csv": CODE_LIST_FILES["UF.csv"]}, "one edition"),
    ],
)
def test_one_invalid_code_list_aborts_entire_dimension_refresh(
    spark, warehouse, lists, message
):
    with pytest.raises(InputValidationError, match=message):
        refresh_dimensions(warehouse, make_code_list_df(spark, lists))
    assert warehouse.table(COUNTRIES.table).read().isEmpty()


def test_backfill_leaves_rejected_year_unchanged(spark, stocked):
    original_files = list_partition_files(stocked, 2023)
    lines_df = make_lines_df(
        spark, VALID_FILES | {"EXP_2023.csv": [HEADER, "2023;9;SP;10;1"]}
    )
    assert backfill_years(stocked, lines_df, [2023, 2024]) == {
        2023: "missing_file",
        2024: "loaded",
    }
    assert list_partition_files(stocked, 2023) == original_files


def test_refresh_supports_custom_dataset_spec(spark, tmp_path):
    year_key = Key("year", "yr")
    port_key = Key("port", "port_code", "string")
    cargo_dataset = Dataset(
        FactSpec(
            "f_cargo",
            year_key,
            (port_key,),
            "tonnes",
            {"out": "loaded", "in": "unloaded"},
        ),
        FlowFileSpec(
            {"yr": "bigint", "port_code": "string", "tonnes": "decimal(12,3)"},
            "{flow}-{year}.csv",
            Dialect(","),
        ),
        (DimensionSpec("d_port", "ports.csv", {"port": "string", "name": "string"}),),
    )
    header = "YR,PORT_CODE,TONNES"
    files = {
        "out-2024.csv": [header, "2024,A,1.125", "2024,A,2"],
        "in-2024.csv": [header, "2024,B,4"],
    }
    ports_df = make_code_list_df(spark, {"ports.csv": "PORT;NAME\nA;Alfa"})
    warehouse = Warehouse(spark, str(tmp_path), "cargo", cargo_dataset)
    summary = refresh(warehouse, make_lines_df(spark, files), ports_df, 2024)
    assert summary == RefreshSummary(2024, "cargo.f_cargo", 2, {"d_port": 1})
    assert_rows_equal(warehouse.fact.read(), [(2024, "A", 3.125, 0), (2024, "B", 0, 4)])


def test_dropped_rows_are_counted(spark):
    null_key_row = ("EXP", 2024, 2024, None, "SP", 10, 1)
    flows_df = make_flow_df(
        spark, [null_key_row, null_key_row, ("IMP", 2024, 2024, 1, "SP", 10, 2)]
    )
    staged = stage_fact(flows_df, FACT)
    assert staged.dropped_rows == 2
    assert_rows_equal(staged.rows, [(2024, 1, "SP", 10, 0, 2)])


def test_off_year_rows_are_quarantined_idempotently(spark, stocked):
    rows = [("EXP", 2024, 2024, 2, "MG", 20, 3), ("IMP", 2024, 2023, None, "SP", 10, 4)]
    flows_df = make_flow_df(spark, rows + [("IMP", 2024, 2023, 1, "SP", 10, 4)] * 2)
    for _ in range(2):
        assert reload_years(stocked, flows_df) == ReloadSummary([2024], 1, 2, 1)
    assert_rows_equal(
        stocked.fact.read(), [EXISTING_ROWS[0], (2024, 2, "MG", 20, 3, 0)]
    )
    assert_rows_equal(
        stocked.table(FACT.off_year_table).read(),
        [(2024, "IMP", 2023, 1, "SP", 10, 4, 2)],
    )


def test_reload_counts_during_staging_and_skips_empty_off_year_scan(
    spark, stocked, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    reads_files = {}

    def fake_replace_partitions(table, years, df):
        reads_files[table.spec.name] = bool(df.inputFiles())

    monkeypatch.setattr(Table, "replace_partitions", fake_replace_partitions)
    monkeypatch.setattr(
        dataframe_cls, "first", lambda df: pytest.fail("counted in a job of its own")
    )
    rows = [("EXP", 2024, 2024, code, "MG", 20, 3) for code in (2, None, None)]
    summary = reload_years(stocked, make_flow_df(spark, rows))
    assert (summary.years, summary.rows_set_aside, summary.rows_dropped) == (
        [2024],
        0,
        2,
    )
    assert reads_files == {FACT.off_year_table.name: False, FACT.name: True}


def test_reload_without_off_year_rows_clears_stale_quarantined_rows(spark, stocked):
    late_rows = [("IMP", year, 2022, 1, "SP", 10, 4) for year in (2023, 2024)]
    reload_years(stocked, make_flow_df(spark, late_rows))
    reload_years(stocked, make_flow_df(spark, [("EXP", 2024, 2024, 2, "MG", 20, 3)]))
    assert_rows_equal(
        stocked.table(FACT.off_year_table).read(),
        [(2023, "IMP", 2022, 1, "SP", 10, 4, 1)],
    )


def test_reload_handles_null_keys_and_out_of_range_years(spark, stocked):
    out_of_range_rows = [
        ("EXP", year, year, 2, "MG", 20, 3) for year in (0, 20240, 20240)
    ]
    null_key_row = ("EXP", 2024, None, 2, "MG", 20, 3)
    null_file_year_row = ("EXP", None, 2023, 2, "MG", 20, 3)
    summary = reload_years(
        stocked,
        make_flow_df(spark, [*out_of_range_rows, null_key_row, null_file_year_row]),
    )
    assert summary == ReloadSummary([0, 2024, 20240], 2, 0, 1)
    loaded_rows = [(0, 2, "MG", 20, 3, 0), (20240, 2, "MG", 20, 6, 0)]
    assert_rows_equal(stocked.fact.read(), [EXISTING_ROWS[0], *loaded_rows])


@pytest.mark.parametrize(
    "years, left",
    [(None, EXISTING_ROWS), ([], EXISTING_ROWS), ([2024], EXISTING_ROWS[:1])],
)
def test_empty_reload_clears_only_requested_years(spark, stocked, years, left):
    summary = reload_years(stocked, make_flow_df(spark, []), years)
    assert summary == ReloadSummary(years or [], 0, 0, 0)
    assert_rows_equal(stocked.fact.read(), left)


def test_failed_backfill_resumes_after_last_completed_year(spark, stocked):
    years = [2022, 2023, 2024]
    rows = [("EXP", year, year, 2, "MG", 20, 3) for year in years]
    flows_df = make_flow_df(spark, rows).repartition(2)
    failing_col = F.when(F.col("co_ano") == 2023, F.raise_error("lost")).otherwise(
        F.col("vl_fob")
    )
    with pytest.raises(Exception, match="lost"):
        resume_backfill(
            stocked, flows_df.withColumn("vl_fob", failing_col), years, "past"
        )
    assert get_completed_years(stocked, "past") == {2022: 1}
    assert_rows_equal(stocked.fact.read(), [(2022, 2, "MG", 20, 3, 0), *EXISTING_ROWS])

    completed_files = list_partition_files(stocked, 2022)
    restarted = reopen(stocked)
    assert resume_backfill(restarted, flows_df, years, "past") == {
        2022: 1,
        2023: 2,
        2024: 2,
    }
    assert_rows_equal(
        restarted.fact.read(), [(year, 2, "MG", 20, 3, 0) for year in years]
    )
    assert list_partition_files(stocked, 2022) == completed_files
    assert get_completed_years(restarted, "another") == {}


def test_late_row_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, stocked
):
    original_files = list_partition_files(stocked, 2024)
    rows = [("IMP", 2024, 2023, 1, "SP", 10, 4), ("EXP", 2024, 2022, 1, "SP", 10, 1)]
    late_df = make_flow_df(spark, rows)
    for _ in range(2):
        actions_df = merge_late_rows(reopen(stocked), late_df)
        assert_rows_equal(
            actions_df,
            [(2023, 1, "SP", 10, "updated"), (2022, 1, "SP", 10, "inserted")],
        )
    merged_rows = [(2022, 1, "SP", 10, 1, 0), (2023, 1, "SP", 10, 5, 4)]
    assert_rows_equal(reopen(stocked).fact.read(), [*merged_rows, EXISTING_ROWS[1]])
    assert list_partition_files(stocked, 2024) == original_files


def exports_of_2023(warehouse):
    exports_df = (
        warehouse.fact.read().filter("co_ano = 2023").select("co_ncm", "vl_fob_expo")
    )
    return sorted(collect_rows(exports_df))


def test_restated_file_applies_only_the_delta(spark, stocked):
    def merge_and_get_exports(*product_values):
        late_rows = [
            ("EXP", 2024, 2023, product, "SP", 10, value)
            for product, value in product_values
        ]
        merge_late_rows(
            stocked,
            make_flow_df(spark, [*late_rows, ("EXP", 2024, 2024, 1, "SP", 10, 9)]),
        )
        return exports_of_2023(stocked)

    assert merge_and_get_exports((1, 10)) == [(1, 15)]
    assert merge_and_get_exports((1, 10), (2, 7)) == [(1, 15), (2, 7)]
    assert merge_and_get_exports((1, 11)) == [(1, 16), (2, 0)]
    assert merge_and_get_exports() == [(1, 5), (2, 0)]


def test_late_rows_are_reapplied_after_partition_reload(spark, stocked):
    late_df = make_flow_df(spark, [("EXP", 2024, 2023, 1, "SP", 10, 10)])
    merge_late_rows(stocked, late_df)
    reload_years(stocked, make_flow_df(spark, [("EXP", 2023, 2023, 1, "SP", 10, 100)]))
    merge_late_rows(stocked, late_df)
    assert exports_of_2023(stocked) == [(1, 110)]
    stocked.fact.drop_partition(2023)
    assert_rows_equal(
        merge_late_rows(stocked, late_df), [(2023, 1, "SP", 10, "inserted")]
    )
    assert exports_of_2023(stocked) == [(1, 10)]


def test_merge_recovers_from_failure_between_ledger_and_fact_writes(
    spark, stocked, monkeypatch
):
    late_df = make_flow_df(spark, [("EXP", 2024, 2023, 1, "SP", 10, 10)])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "rewrite")
        merge_late_rows(stocked, late_df)
    merge_late_rows(stocked, late_df)
    assert exports_of_2023(stocked) == [(1, 15)]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, stocked
):
    appended_rows = [
        (2024, 1, "SP", 10, 7, 0),
        (2024, 2, "MG", 30, None, 1),
        (2024, 3, "MG", 20, 1, 1),
    ]
    for row in appended_rows:
        stocked.fact.append(make_fact_df(spark, [row]))
    original_files = list_partition_files(stocked, 2023)
    assert_rows_equal(compact_fact(stocked), [(2023, False, 1, 1), (2024, True, 4, 1)])
    (file,) = list_partition_files(stocked, 2024)
    assert pq.read_table(file)["cod_pais"].to_pylist() == [20, 30, 10, 10]
    assert_rows_equal(compact_fact(stocked), [(2023, False, 1, 1), (2024, False, 1, 1)])
    assert (
        list_partition_files(stocked, 2023),
        list_partition_files(stocked, 2024),
    ) == (original_files, {file})
    assert_rows_equal(stocked.fact.read(), EXISTING_ROWS + appended_rows)


def test_single_pass_load_from_disk_detects_all_validation_errors(
    spark, warehouse, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    cases = {
        2020: (
            "loaded",
            ["\ufeff" + HEADER, *["2020;9;SP;10;1"] * 200, "", "2020;9;;10;1"],
        ),
        2021: ("malformed_line", [HEADER, "2021;9;SP;10;1", HEADER]),
        2022: ("malformed_line", [HEADER, " "]),
        2023: ("wrong_year", [HEADER, "2022;9;SP;10;1"]),
        2024: ("missing_column", ["CO_ANO;CO_NCM"]),
    }
    input_dir = tmp_path / "yearly files"
    input_dir.mkdir()
    for year, (_, lines) in cases.items():
        (input_dir / f"EXP_{year}.csv").write_text("\r\n".join(lines))
        (input_dir / f"IMP_{year}.csv").write_text(HEADER)
    statuses = backfill_years(
        warehouse, scan_lines(spark, str(input_dir)), [*cases, 2025]
    )
    assert statuses == {year: case[0] for year, case in cases.items()} | {
        2025: "missing_file"
    }
    assert_rows_equal(warehouse.fact.read(), [(2020, 9, "SP", 10, 200, 0)])


def test_deduplication_is_idempotent_and_rewrites_only_affected_partitions(
    spark, stocked
):
    stocked.fact.append(
        make_fact_df(spark, [EXISTING_ROWS[0], (2023, 1, "SP", 10, 5, 0)])
    )
    original_files = list_partition_files(stocked, 2024)
    assert_rows_equal(deduplicate_fact(stocked), [(2023, 3, 1), (2024, 1, 0)])
    deduped_files = list_partition_files(stocked, 2023)
    assert_rows_equal(deduplicate_fact(stocked), [(2023, 1, 0), (2024, 1, 0)])
    assert_rows_equal(
        stocked.fact.read(), [(2023, 1, "SP", 10, 10, 0), EXISTING_ROWS[1]]
    )
    assert (
        list_partition_files(stocked, 2023),
        list_partition_files(stocked, 2024),
    ) == (deduped_files, original_files)
