import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwatch.functions import (abs_seconds_between, card_key, clean_amount, date_from_name,
                                 effective_date, full_name, is_reject, passed, reached,
                                 within_seconds)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1046,40", Decimal("1046.40")),
    ("1 234,56", Decimal("1234.56")),
    ("-50,00", Decimal("50.00")),
    ("1e3", Decimal("13.00")),
    (" 12.50 ", Decimal("12.50")),
    ("700", Decimal("700.00")),
])
def test_clean_amount(spark, text, expected):
    assert one(spark, clean_amount("v"), text) == expected


@pytest.mark.parametrize("text", ["1.234,56", "12,50 руб.", "", "   ", None])
def test_clean_amount_rejects_what_does_not_parse(spark, text):
    with pytest.raises(Exception):
        one(spark, clean_amount("v"), text)
    assert one(spark, clean_amount("v", on_error="null"), text) is None


def test_date_from_name(spark):
    assert one(spark, date_from_name(F.col("v")), "terminals_01032021.xlsx") == dt.date(2021, 3, 1)
    assert one(spark, date_from_name(F.col("v")), "passport_blacklist_28032026.xlsx") == dt.date(2026, 3, 28)
    for bad in ["terminals_31022021.xlsx", "notes.txt"]:
        with pytest.raises(Exception):
            one(spark, date_from_name(F.col("v")), bad)
        assert one(spark, date_from_name(F.col("v"), strict=False), bad) is None


def test_full_name_keeps_separators_around_missing_parts(spark):
    df = spark.createDataFrame([("Petrov", "Petr", None), (None, "Anna", " Olegovna "),
                                (None, None, None)], "last_name string, first_name string, patronymic string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["Petrov Petr ", " Anna  Olegovna ", "  "]


def test_card_key_trims_spaces_only(spark):
    assert one(spark, card_key("v"), "  2200 0000 0000 0007 ") == "2200 0000 0000 0007"
    assert one(spark, card_key("v"), "\t2200\t") == "\t2200\t"


def test_effective_date(spark):
    ts = dt.datetime(2021, 3, 2, 15, 30)
    assert one(spark, effective_date("v"), ts, "v timestamp_ntz") == dt.date(2021, 3, 2)
    assert one(spark, effective_date("v"), None, "v timestamp_ntz") == dt.date(1800, 1, 1)


def test_time_comparisons(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 1, 10, 0), dt.datetime(2021, 3, 1, 10, 20), dt.date(2021, 3, 1))],
        "a timestamp_ntz, b timestamp_ntz, d date")
    r = df.select(abs_seconds_between("b", "a").alias("gap"), within_seconds("a", "b", 1200).alias("w"),
                  within_seconds("a", "b", 1199).alias("w2"), reached("d", "a").alias("reached"),
                  passed("d", "a").alias("passed")).first()
    assert r["gap"] == 1200.0 and r["w"] and not r["w2"]
    assert r["reached"] and not r["passed"]


def test_reject_indicator(spark):
    df = spark.createDataFrame([("REJECT",), ("reject",), (None,), ("SUCCESS",)], "v string")
    assert [r[0] for r in df.select(is_reject("v")).collect()] == [1, 0, 0, 0]


def test_values_are_parsed_once(spark):
    assert str(clean_amount("amount")).count("regexp_replace") == 1
    assert str(date_from_name("source_file")).count("regexp_extract") == 1
