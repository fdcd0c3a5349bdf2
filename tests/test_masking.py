"""Masked copies give the same hits and keep nothing personal. The secrets are made up for the test."""

import base64
import hashlib
import hmac

from pyspark.sql import functions as F

from cardwatch import jobs, masking
from cardwatch.session import new_run_dir
from cardwatch.sources.tables import INPUT_TABLES, InputTables

SECRET = b"made up for this test"


def plain(value):
    """The stand-in of a text, computed in plain Python."""
    if value is None:
        return None
    code = hmac.new(hashlib.sha256(SECRET).digest(), value.encode(), "sha256").digest()
    return base64.urlsafe_b64encode(code).decode()[:15]


def test_copies_give_the_same_hits(spark, sf001):
    target = new_run_dir(spark, "masked")
    masking.write_masked_copy(spark, sf001, target, SECRET)
    columns = ("event_dt", "passport", "event_type")
    want = {(r[0], plain(r[1]), r[2]) for r in jobs.fraud_report_all_rules(spark, sf001).select(*columns).collect()}
    assert {tuple(r) for r in jobs.fraud_report_all_rules(spark, target).select(*columns).collect()} == want and want
    ours, theirs = InputTables(spark, target), InputTables(spark, sf001)
    assert all(getattr(ours, name).count() == getattr(theirs, name).count() for name in INPUT_TABLES)
    assert ours.client_snapshot.where(F.col("date_of_birth").isNotNull()).isEmpty()


def test_stand_ins_keep_outer_spaces_and_nulls(spark):
    cards = [" 12 34  ", "12 34", "  ", "", None]
    got = masking.masked(spark.createDataFrame([(c, c) for c in cards], "card_num string, phone string"), SECRET).collect()
    code = plain("12 34")
    assert [r["card_num"] for r in got] == [f" {code}  ", code, "  ", "", None]
    assert [r["phone"] for r in got] == [plain(c) for c in cards]
    other = masking.masked(spark.createDataFrame([("12 34",)], "card_num string"), b"another").first()[0]
    assert other != code and len(other) == 15
