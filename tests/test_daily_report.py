"""The nightly report against the slow, direct computation, and terminals whose city is filled in later."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.functions import date_from_name
from cardwatch.sources.tables import INPUT_TABLES, read_table

from tests.daily_reference import expected_daily_report


@pytest.fixture(scope="module")
def few_days(spark, sf001, tmp_path_factory):
    """The input tables with only the files of four dates."""
    folder = str(tmp_path_factory.mktemp("few-days"))
    for name in INPUT_TABLES:
        df = read_table(spark, sf001, name)
        if "source_file" in df.columns:
            day = date_from_name(F.col("source_file"))
            df = df.where(day.between(dt.date(2026, 3, 9), dt.date(2026, 3, 12)))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("lookback", [False, True])
def test_report_equals_direct_computation(spark, few_days, lookback):
    job = jobs.fraud_report_daily_lookback if lookback else jobs.fraud_report_daily
    got = Counter(tuple(r) for r in job(spark, few_days).collect())
    assert got == expected_daily_report(spark, few_days, lookback)
    assert len(got) > 0
