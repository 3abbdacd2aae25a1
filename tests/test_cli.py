"""End-to-end CLI tests, from source files to warehouse tables. File contents are synthetic."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import CODE_LIST_FILES, FLOW_FILES
from tests.support import assert_rows_equal, collect_rows
from tradewind.cli import main
from tradewind.reports.dashboard import state_drilldown_query
from tradewind.session import RECOMMENDED_SETTINGS


@pytest.fixture(autouse=True)
def restore_settings(settings):
    settings(RECOMMENDED_SETTINGS)


def test_setup_refresh_backfill_and_delete(spark, awkward, tmp_path, capsys):
    files = {
        f"flows/{name}": "\n".join(lines).encode() for name, lines in FLOW_FILES.items()
    }
    files |= {
        f"lists/{name}": text.encode("latin-1")
        for name, text in CODE_LIST_FILES.items()
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    namespace = f"test_{uuid.uuid4().hex}"
    flows_arg = f"--flows={tmp_path}/flows"

    def run_cli(*args):
        exit_code = main(
            [*args, f"--warehouse={tmp_path}/stored", f"--namespace={namespace}"]
        )
        return exit_code, json.loads(capsys.readouterr().out or "null")

    assert run_cli("setup", "--labels", awkward.location("sh2_labels"))[0] == 0
    summary = {
        "year": 2026,
        "table": f"{namespace}.f_trading",
        "fact_rows_loaded": 3,
        "dimension_rows_loaded": {"d_country": 3, "d_state": 2, "d_ncm": 4, "d_sh": 2},
    }
    assert run_cli(
        "refresh", flows_arg, f"--code-lists={tmp_path}/lists", "--year=2026"
    ) == (0, summary)
    assert run_cli("refresh", flows_arg, "--skip-dimensions", "--year=1990") == (
        1,
        None,
    )
    statuses = {"2009": "loaded", "2010": "malformed_line"}
    assert run_cli("backfill", flows_arg, "--years", "2009", "2010") == (1, statuses)
    assert run_cli("delete-year", "--year=2026") == (0, {"deleted": 2026})
    assert run_cli("repair") == (
        0,
        [{"co_ano": 2009, "rows_before": 1, "copies_removed": 0}],
    )
    assert run_cli("compact")[1][0]["compacted"] is False
    export_result = run_cli("export-labels", f"{tmp_path}/labels.csv")
    assert run_cli("load-labels", f"{tmp_path}/labels.csv") == export_result
    assert run_cli("load-labels", f"{tmp_path}/lists/UF.csv") == (1, None)
    assert_rows_equal(
        spark.table(f"{namespace}.v_top_partner_by_year"), [(2009, "Holanda", 1, 1.0)]
    )
    assert main(["query", "top_partners", f"--tables={tmp_path}/stored"]) == 0
    assert "Holanda" in capsys.readouterr().out


def test_lists_queries_and_saves_query_output(awkward, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "state_totals" in capsys.readouterr().out
    path_args = [f"--tables={awkward.data_dir}", f"--output={tmp_path}/x"]
    assert main(["query", "state_totals", *path_args]) == 0
    assert pq.read_table(tmp_path / "x").num_rows == 4


def test_reports_apply_filter_options(spark, sample, tmp_path):
    def run_report(*args):
        output = tmp_path / uuid.uuid4().hex
        assert main([*args, f"--tables={sample.data_dir}", f"--output={output}"]) == 0
        return pq.read_table(output)

    year_args = ("--first-year=2024", "--last-year=2025")
    expected = state_drilldown_query(spark, sample.data_dir, "VO").filter(
        "co_ano IN (2024, 2025)"
    )
    assert not expected.isEmpty()
    assert_rows_equal(
        run_report("query", "state_drilldown", "--state=VO", *year_args),
        collect_rows(expected),
    )
    assert set(
        run_report("query", "top_partners", "--k=2", *year_args)["place"].to_pylist()
    ) == {1, 2}
    assert (
        run_report("overview", "--k=3", *year_args)["chart"]
        .to_pylist()
        .count("product")
        == 6
    )
    assert main(["query", "state_totals", "--k=2", f"--tables={sample.data_dir}"]) == 1
