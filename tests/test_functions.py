"""Column rules on small hand-written rows (edge cases included)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicframe.functions import (
    format_digit_mask,
    parse_decimal_text,
    parse_integer_text,
    percent,
    recode,
    sentence_case,
    split_at_first,
    split_from_right,
    squeeze_spaces,
    title_case,
)


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_split_at_first(spark):
    vals = ["1 ELM ST, TOWN", "A, B, C", "NO COMMA", None, ",LEAD", "TRAIL,"]
    street = one_col(spark, vals, lambda c: split_at_first(c)[0])
    city = one_col(spark, vals, lambda c: split_at_first(c)[1])
    assert street == ["1 ELM ST", "A", None, None, "", "TRAIL"]
    assert city == [" TOWN", " B, C", "NO COMMA", None, "LEAD", ""]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1 ELM ST, TOWN, TN", ("1 ELM ST", " TOWN", " TN")),
        ("TOWN, TN", (None, "TOWN", " TN")),
        ("5 ST. JAMES PL, TOWN, TN", (" JAMES PL", " TOWN", " TN")),
        ("P.O. BOX 9, TOWN, TN", (None, None, None)),
        ("A,,TN", ("A", None, "TN")),
        ("", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_split_from_right(spark, text, expected):
    got = tuple(one_col(spark, [text], lambda c, i=i: split_from_right(c, i))[0] for i in (3, 2, 1))
    assert got == expected


def test_squeeze_two_passes(spark):
    vals = ["a  b", "a    b", "a     b", "  lead and trail  ", "tab\t\tstays", "nb\u00a0\u00a0stays", None]
    assert one_col(spark, vals, squeeze_spaces) == ["a b", "a b", "a  b", "lead and trail", "tab\t\tstays", "nb\u00a0\u00a0stays", None]
    assert one_col(spark, ["a     b"], lambda c: squeeze_spaces(c, None)) == ["a b"]


def test_title_case(spark):
    vals = ["DOE, ALEX-JO", "COMBO/MISC", "émile ÉCOLE", "  two  spaces", None]
    got = one_col(spark, vals, title_case)
    assert got == ["Doe, Alex-jo", "Combo/misc", "Émile École", "  Two  Spaces", None]
    assert one_col(spark, got, title_case) == got


def test_sentence_case(spark):
    vals = ["DOE, ALEX-JO", "", None, " doe", "SMITH   "]
    assert one_col(spark, vals, sentence_case) == ["Doe, alex-jo", "", "", " doe", "Smith"]
    assert one_col(spark, [None], lambda c: sentence_case(c, keep_null=True)) == [None]


def test_recode(spark):
    vals = ["Y", "y", "N ", "Maybe", None, " Y", "Yes", "YES"]
    got = one_col(spark, vals, lambda c: recode(c, {"Y": "Yes", "N": "No"}))
    assert got == ["Yes", "Yes", "No", "Maybe", None, " Y", "Yes", "YES"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("7000125.5", "007-00-0-125.50"),
        ("007 00 0 125.00", "007-00-0-125.00"),
        ("1234567890.5", "1234-56-7-890.50"),
        ("X7000010.00", "X7000010.00"),
        ("049 07 0A 001.00", "049 07 0A 001.00"),
        ("417-25-4-084.00", "417-25-4-084.00"),
        ("61234567.00", "061-23-4-567.00"),
        ("12.345", "000-00-0-012.35"),
        ("12.344999", "000-00-0-012.34"),
        ("999999999.999", "1000-00-0-000.00"),
        (".5", "000-00-0-000.50"),
        ("1" * 34 + "999999.999", "1" * 33 + "2-00-0-000.00"),
        ("123\n", "123\n"),
        ("1.2.3", "1.2.3"),
        ("", ""),
        (None, None),
    ],
)
def test_format_digit_mask(spark, text, expected):
    got = one_col(spark, [text], format_digit_mask)[0]
    assert got == expected
    assert one_col(spark, [got], format_digit_mask)[0] == got


def test_parse_integer_text(spark):
    # Made-up count texts in the shapes the panels deliver.
    vals = ["123", " 123 ", "-50", "1,279", "12.0", "", "n/a", None, "99999999999999999999", "7 ", "+5", "5\u00a0", "\t5", "123\n"]
    assert one_col(spark, vals, parse_integer_text) == [123, 123, -50, None, None, None, None, None, None, 7, None, None, None, None]


def test_parse_decimal_text(spark):
    vals = ["12.0", "12.5", "-12.5", " 7 ", "1,279", "n/a", "", None]
    got = one_col(spark, vals, parse_decimal_text)
    assert got == [Decimal(12), Decimal(13), Decimal(-13), Decimal(7), None, None, None, None]


def test_percent_guards_zero(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 4), (-1, 4)], "d long, c long")
    assert [r[0] for r in df.select(percent("d", "c")).collect()] == [25.0, None, None, -25.0]
