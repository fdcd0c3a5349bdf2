"""Bad transaction rows are set aside. The rows are made up for the test."""

import datetime as dt

from cardwatch import jobs
from cardwatch.operators import prepare
from cardwatch.sources.tables import INPUT_SCHEMAS


def test_bad_rows_are_found_once(spark, tmp_path, monkeypatch):
    day, calls, find = dt.datetime(2026, 3, 1), [], prepare.quarantine_rows
    monkeypatch.setattr(prepare, "quarantine_rows", lambda feed: calls.append(feed) or find(feed))
    rows = [("good", day, "1,5"), (None, day, "1"), ("undated", None, "1"), ("unpaid", day, "x"), ("twice", day, "1"), ("twice", day, "2")]
    spark.createDataFrame([(i, d, a, "card", "PAYMENT", "SUCCESS", "T1", "transactions_01032026.txt") for i, d, a in rows],
                          INPUT_SCHEMAS["txn_feed"]).write.parquet(f"{tmp_path}/txn_feed.parquet")
    got = sorted((r.transaction_id or "", r.reason) for r in jobs.feed_quarantine(spark, str(tmp_path)).collect())
    assert got == [("", "null_id"), ("twice", "conflict"), ("twice", "conflict"), ("undated", "null_date"), ("unpaid", "bad_amount")]
    assert len(calls) == 1
