"""Golden cases for the column rules: amounts, dates, text and labels."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tesoro.functions import AUTO_FORMATS, DEFAULT_FORMATS, clean_text, fold_label, parse_amount, parse_date, text_shape

AMOUNTS = [
    ("$1,234.56", Decimal("1235"), Decimal("1234.56")),
    ("(1,200.50)", Decimal("-1201"), Decimal("-1200.50")),
    ("-15", Decimal("-15"), Decimal("-15.00")),
    ("(-5)", Decimal("5"), Decimal("5.00")),
    ("$(100)", Decimal("100"), Decimal("100.00")),
    ("1.234,56", Decimal("1"), Decimal("1.23")),
    ("1e3", Decimal("13"), Decimal("13.00")),
    ("−8", Decimal("8"), Decimal("8.00")),
    ("  765388.73\t", Decimal("765389"), Decimal("765388.73")),
    ("", None, None),
    ("NaN", None, None),
    ("null", None, None),
    ("N/A", None, None),
    ("-", None, None),
    ("1.2.3", None, None),
    (None, None, None),
]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "v string")
    rows = df.select(parse_amount("v", 0).alias("p0"), parse_amount("v", 2).alias("p2")).collect()
    for (raw, want0, want2), row in zip(AMOUNTS, rows):
        assert row.p0 == want0, raw
        assert row.p2 == want2, raw


DATES = [
    ("2024-03-31", dt.date(2024, 3, 31), dt.date(2024, 3, 31)),
    ("2024-03-31 10:11:12", dt.date(2024, 3, 31), dt.date(2024, 3, 31)),
    ("31-Mar-2024", dt.date(2024, 3, 31), dt.date(2024, 3, 31)),
    ("  2024-03-31 ", dt.date(2024, 3, 31), dt.date(2024, 3, 31)),
    ("2024/03/31", dt.date(2024, 3, 31), None),
    ("2024/03/31 10:11:12", dt.date(2024, 3, 31), None),
    ("03/04/2024", dt.date(2024, 3, 4), dt.date(2024, 3, 4)),
    ("13/04/2024", dt.date(2024, 4, 13), None),
    ("", None, None),
    ("2024", None, None),
    ("20240331", None, None),
    ("2024-02-30", None, None),
    ("2024-03-31 junk", None, None),
    (None, None, None),
]


def test_dates(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in DATES], "v string")
    rows = df.select(
        parse_date("v", DEFAULT_FORMATS).alias("d"), parse_date("v", AUTO_FORMATS).alias("a")
    ).collect()
    for (raw, want_default, want_auto), row in zip(DATES, rows):
        assert row.d == want_default, raw
        assert row.a == want_auto, raw
        if row.a is not None:
            assert row.d == row.a


def test_clean_text_is_idempotent_and_trims_spaces_only(spark):
    values = [" a ", "  ", "NaN", "\tx\t", "a  b", None, " y"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_text("v").alias("v"))
    twice = once.select(clean_text("v").alias("v"))
    got = [r.v for r in once.collect()]
    assert got == ["a", None, "NaN", "\tx\t", "a  b", None, " y"]
    assert got == [r.v for r in twice.collect()]


def test_fold_label(spark):
    values = ["Disposición", "año", "à", "Disposición", "Ingresos  de", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.v for r in df.select(fold_label(F.col("v")).alias("v")).collect()]
    assert got == ["DISPOSICION", "ANO", "À", "DISPOSICIÓN", "INGRESOS  DE", None]
    again = [r.v for r in df.select(fold_label(fold_label(F.col("v"))).alias("v")).collect()]
    assert again == got


@pytest.mark.parametrize("raw,shape", [("31/03/2024", "99/99/9999"), ("2024-03-31 rev", "9999-99-99 AAA")])
def test_text_shape(spark, raw, shape):
    assert spark.createDataFrame([(raw,)], "v string").select(text_shape("v")).first()[0] == shape
