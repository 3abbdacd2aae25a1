"""Tests for reading yearly files and code lists. Test data is synthetic and sometimes deliberately invalid."""

import dataclasses

from tests.awkward_tables import CODE_LIST_FILES, HEADER
from tests.support import assert_rows_equal, make_code_list_df, make_lines_df
from tradewind.quality.flow_files import find_invalid_lines
from tradewind.sources.flow_files import read_flow_files
from tradewind.sources.landed import read_lines, read_whole_files
from tradewind.sources.lookup_files import read_dimension
from tradewind.specs import Dialect
from tradewind.trade import COUNTRIES, STATES, TRADE


def test_columns_are_resolved_by_name_in_each_file(spark):
    files = {
        "a/EXP_2024.csv": [HEADER, "2024;09;SP;010;1"],
        "b/EXP_2024.csv": [
            '\ufeff"VL_FOB";X;CO_PAIS;SG_UF_NCM;CO_NCM;CO_ANO',
            '2;"a;b";10;"NA";9;2023',
        ],
        "b/XEXP_2024.csv": [HEADER, "2024;9;SP;10;3"],
    }
    assert_rows_equal(
        read_flow_files(make_lines_df(spark, files)),
        [("EXP", 2024, 2024, 9, "SP", 10, 1), ("EXP", 2024, 2023, 9, None, 10, 2)],
    )


def test_invalid_line_reports_first_validation_error(spark):
    invalid_lines = ["x;;SP;10", "2023;;SP;x;1", "2023;;SP;10;1", "2024;;SP;10;1"]
    lines = [HEADER, *invalid_lines, "2024;9;SP;10;", ""]
    reasons = ["field_count", "bad_number", "wrong_year", "null_key"]
    files = {"EXP_2024.csv": lines, "IMP_2024.csv": ["CO_ANO", "x;y"]}
    assert_rows_equal(
        find_invalid_lines(make_lines_df(spark, files)).select("line_no", "reason"),
        [(2, "missing_column"), *enumerate(reasons, 2)],
    )


def test_very_long_fields_are_parsed_or_rejected_without_backtracking(spark):
    long_fields = [
        "x" * 500_000,
        '"' + 'a;""' * 200_000 + '"',
        '"' + "x" * 500_000 + '"',
    ]
    valid_lines = [f"2024;9;SP;10;1;{field};{field}" for field in long_fields]
    invalid_lines = [
        *(f'{line};"' for line in valid_lines),
        f"2024;{'9' * 500_000}x;SP;10;1;;",
    ]
    lines_df = make_lines_df(
        spark, {"EXP_2024.csv": [f"{HEADER};A;B", *valid_lines, *invalid_lines]}
    )
    assert_rows_equal(
        find_invalid_lines(lines_df).select("line_no", "reason"),
        [(5, "field_count"), (6, "field_count"), (7, "field_count"), (8, "bad_number")],
    )


def test_file_name_template_and_dialect_are_configurable(spark):
    file_spec = dataclasses.replace(
        TRADE.files,
        name_template="{year}.{flow}.txt",
        dialect=Dialect("|", nulls=("-",)),
    )
    lines_df = make_lines_df(
        spark, {"2024.IMP.txt": [HEADER.replace(";", "|"), "2024|9|NA|-|5"]}
    )
    flows_df = read_flow_files(lines_df, dataclasses.replace(TRADE, files=file_spec))
    assert_rows_equal(flows_df, [("IMP", 2024, 2024, 9, "NA", None, 5)])


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = []
    for name, line_count in (("a/EXP.csv", 900), ("b/c/EXP.csv", 30), ("b/IMP.csv", 1)):
        lines = [f"é{line_no}" * (line_no % 3) for line_no in range(1, line_count + 1)]
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
        expected += [(f"file:{path}", *line) for line in enumerate(lines, 1)]
    assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


def test_code_lists_support_latin1_and_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "UF.csv").write_bytes(CODE_LIST_FILES["UF.csv"].encode("latin-1"))
    states_df = read_dimension(read_whole_files(spark, str(tmp_path)), STATES)
    assert_rows_equal(
        states_df, [("KA", 'São; "Ka"\nnova', None), ("SP", " Sp ", "a\\")]
    )


def test_alternate_spelling_is_normalised_in_one_column_only(spark):
    countries_df = read_dimension(make_code_list_df(spark, CODE_LIST_FILES), COUNTRIES)
    assert_rows_equal(
        countries_df,
        [
            (1, "Holanda", "Netherlands"),
            (2, "Holanda", "Países Baixos (Holanda)"),
            (3, None, None),
        ],
    )
