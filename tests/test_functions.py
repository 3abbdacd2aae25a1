"""Edge-case tests for column expressions."""

import csv
import datetime
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from tradewind.functions import delimited
from tradewind.functions.concentration import round_index
from tradewind.functions.labels import extract_clause, first_clause, geo_code
from tradewind.functions.money import subtract_amounts, ratio, share_at_least
from tradewind.functions.periods import year_start
from tradewind.specs import MONEY, Dialect


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(function, sql_type, values):
        df = make_df(spark, f"x {sql_type}", [(value,) for value in values])
        return dict(collect_rows(df.select("x", function(F.col("x")))))

    return apply


def test_first_clause_splits_on_commas_only_and_trims_all_whitespace(evaluate):
    expected = {
        "\u00a0\tCafé  cru\u2003, em grão": "Café  cru",
        "Especial; outros\n": "Especial; outros",
        ", sem nome": "",
        "": "",
        None: None,
    }
    assert evaluate(first_clause, "string", expected) == expected


def test_missing_clause_is_null(evaluate):
    expected = {"a, b, c": "b", "a,": "", "a": None}
    assert (
        evaluate(lambda text: extract_clause(text, 1), "string", expected) == expected
    )


def test_geo_code_is_null_for_null_state(evaluate):
    assert evaluate(geo_code, "string", ["SP", None]) == {"SP": "BR-SP", None: None}


def test_year_start_is_null_for_out_of_range_years(evaluate):
    expected = {2024: datetime.date(2024, 1, 1), 0: None, 10000: None, 2**40: None}
    assert evaluate(year_start, "bigint", expected) == expected


def test_index_rounds_half_up_despite_floating_point_error(evaluate):
    expected = {2.5: 3.0, 5040.499999999999: 5041.0, 5040.4999: 5040.0, None: None}
    assert evaluate(round_index, "double", expected) == expected


def test_money_preserves_precision_and_division_by_zero_is_null(spark):
    amounts_df = make_df(spark, f"a {MONEY}, b {MONEY}", [("1.000000001", 0)])
    result = amounts_df.select(
        subtract_amounts("a", "b").alias("gap"), ratio("a", "b").alias("share")
    )
    assert result.dtypes == [("gap", MONEY), ("share", "double")]
    assert collect_rows(result) == [(Decimal("1.000000001"), None)]


def test_shares_compare_exactly_at_every_magnitude(spark):
    rng, cases = random.Random(3), []
    for digits in range(1, 20):
        for delta in (-1, 0, 1) * 5:
            p, q, r, s = (rng.randrange(2, 10**digits) for _ in range(4))
            cases.append((p * r + delta, q * r, p * s, q * s))
    rows = [
        (*(f"{n}e-9" for n in case), case[0] * case[3] >= case[2] * case[1])
        for case in cases
    ]
    amounts_df = make_df(
        spark, f"a {MONEY}, b {MONEY}, c {MONEY}, d {MONEY}, truth boolean", rows
    )
    actual = share_at_least(*map(F.col, "abcd"))
    assert collect_rows(amounts_df.filter(~actual.eqNullSafe(F.col("truth")))) == []


@pytest.mark.parametrize("separator", [";", "|", "\t"])
def test_csv_writer_output_round_trips(spark, separator):
    rng = random.Random(5)
    dialect = Dialect(separator)
    alphabet = ["a", "é", " ", '"', separator, "\\", "\n", "\r\n"]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append([f'"{separator}' * 50_000, "long", ""])
    buffer = io.StringIO()
    for record in records:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(record)
    file_df = make_df(spark, "text string", [(buffer.getvalue(),)])
    lines_df = file_df.select(
        F.explode(delimited.split_records(F.col("text"), dialect)).alias("line")
    )
    fields_df = lines_df.select(delimited.split_fields(F.col("line"), dialect))
    assert [row[0] for row in collect_rows(fields_df)] == records


def test_split_fields_returns_null_for_unclosed_quote(evaluate):
    expected = {'a;"b': None, '"a"";b': None, '"': None, 'a"b;c': ['a"b', "c"]}
    assert (
        evaluate(lambda x: delimited.split_fields(x, Dialect()), "string", expected)
        == expected
    )


def test_parse_bigint_rejects_non_digits_and_overflow(evaluate):
    invalid = ["-1", "+1", " 1", "1\n", "1.0", "\u0663", str(2**63)]
    expected = {
        "007": 7,
        "0" * 40 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
    } | dict.fromkeys(invalid)
    assert (
        evaluate(lambda x: delimited.parse_as(x, "bigint"), "string", expected)
        == expected
    )


def test_parse_decimal_enforces_format_precision_and_scale(evaluate):
    invalid = ["1.005", ".5", "5.", "1e3", "1,5", "+1", "-", "1" + "0" * 16]
    expected = {"-01.500": Decimal("-1.5"), "9" * 16: 10**16 - 1} | dict.fromkeys(
        invalid
    )
    parsed = evaluate(
        lambda x: delimited.parse_as(x, "decimal(18,2)"), "string", expected
    )
    assert parsed == expected
