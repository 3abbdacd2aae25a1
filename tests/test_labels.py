"""Tests for the editable chapter labels CSV. Test data is synthetic and sometimes deliberately invalid."""

import pytest

from tests.support import assert_rows_equal, make_df
from tradewind.errors import InputValidationError
from tradewind.plans.labels import export_chapter_labels, load_chapter_labels
from tradewind.plans.star_schema import create_star_schema
from tradewind.trade import CHAPTER_LABELS

HEADER = b"co_sh2,no_sh2_curto_por,no_sh2_curto_ing\n"
LABELS = [(1, None, ""), (2, " pão; \t", 'a, "b"\r\nc\\'), (-3, "NA", '"')]


@pytest.fixture
def labels(spark, warehouse):
    table = warehouse.table(CHAPTER_LABELS)
    table.overwrite(make_df(spark, CHAPTER_LABELS, LABELS))
    return table


def test_export_edit_load_round_trip_preserves_text(warehouse, labels, tmp_path):
    csv_path = tmp_path / "my labels.csv"
    assert export_chapter_labels(warehouse, str(csv_path)) == 3
    csv_path.write_bytes(csv_path.read_bytes() + b"4,quatro,\n")
    assert load_chapter_labels(warehouse, str(csv_path)) == 4
    assert_rows_equal(labels.read(), [*LABELS, (4, "quatro", None)])
    with pytest.raises(InputValidationError, match="exists"):
        export_chapter_labels(warehouse, str(csv_path))

    csv_path.write_text(
        "\ufeffnote,NO_SH2_CURTO_ING,co_sh2,no_sh2_curto_por\r\n-,tea,09,chá\r\n"
    )
    load_chapter_labels(warehouse, str(csv_path))
    assert_rows_equal(labels.read(), [(9, "chá", "tea")])


def test_invalid_file_is_rejected_with_specific_error(warehouse, labels, tmp_path):
    expected_errors = {
        b"co_sh2,no_sh2_curto_por\n1,a": "no_sh2_curto_ing",
        HEADER + b"1,p\xe3o,bread": "no UTF-8",
        HEADER + b"1,a,b\n,a,b": "entry 2 .* has no co_sh2",
        HEADER + b"x,a,b": "no integer",
        HEADER + b"1,a,b,c": "header's fields",
        HEADER + b"2,a,b\n02,c,d": "repeated key",
    }
    for content, message in expected_errors.items():
        (tmp_path / "faulty.csv").write_bytes(content)
        with pytest.raises(InputValidationError, match=message):
            load_chapter_labels(warehouse, str(tmp_path / "faulty.csv"))
    assert_rows_equal(labels.read(), LABELS)


def test_create_star_schema_rejects_duplicate_chapter_keys(spark, warehouse, labels):
    with pytest.raises(InputValidationError, match="repeated key"):
        create_star_schema(
            warehouse, make_df(spark, CHAPTER_LABELS, [(1, "a", "b"), (1, "c", "d")])
        )
    assert_rows_equal(labels.read(), LABELS)
