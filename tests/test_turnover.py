"""The turnover mart follows late rows and leaves other days alone. Rows are made up for the test."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from cardwatch import config, turnover
from cardwatch.plans.nightly import TableFeeds, new_warehouse
from cardwatch.sources.tables import INPUT_SCHEMAS

T = dt.datetime.fromisoformat


def _txn(number, time, amount, terminal, day, result="SUCCESS", oper="PAYMENT"):
    return (str(number), T(f"2026-03-{time}"), amount, "K1", oper, result, terminal, f"transactions_{day}032026.txt")


TRANSACTIONS = [
    _txn(1, "01 10:00", "1,50", "T1", "01"), _txn(2, "01 11:00", "2,00", "T1", "01", "REJECT", "payment"),
    _txn(3, "02 10:00", "4,00", "T1", "02"), _txn(1, "01 10:00", "1,50", "T1", "02"),  # sent again
    _txn(4, "01 12:00", "8,00", "T1", "03"), _txn(5, "03 12:00", "9,00", "T9", "03", None)]  # late; unknown terminal
TERMINALS = [("T1", "ATM", "Kazan ", None, "terminals_01032026.xlsx"), ("T1", "ATM", "Omsk", None, "terminals_02032026.xlsx")]


def _files(spark, wh, day):
    return {p.getPath().getName() for p in wh._fs.listStatus(wh._Path(f"{wh.path('mart_turnover')}/day=2026-03-{day}"))}


def test_only_days_with_new_transactions_change(spark):
    txns = spark.createDataFrame(TRANSACTIONS, INPUT_SCHEMAS["txn_feed"])
    terminals = spark.createDataFrame(TERMINALS, INPUT_SCHEMAS["terminal_feed"])
    wh = new_warehouse(spark)

    def load(*days):
        names = [f"%{day}032026%" for day in days]
        some = [df.where(" or ".join(f"source_file like '{n}'" for n in names)) for df in (txns, terminals)]
        turnover.load_turnover(wh, TableFeeds(dict(zip((config.FEED_TRANSACTIONS, config.FEED_TERMINALS), some))))
        return Counter(tuple(r) for r in wh.read("mart_turnover").select(*wh.columns("mart_turnover")).collect())

    first, second, third = (dt.date(2026, 3, d) for d in (1, 2, 3))
    omsk = (second, "OMSK", "PAYMENT", 1, 0, Decimal("4.00"))
    assert load("01", "02") == Counter([(first, "KAZAN", "PAYMENT", 2, 1, Decimal("1.50")), omsk])
    before = _files(spark, wh, "02")
    want = Counter([(first, "KAZAN", "PAYMENT", 3, 1, Decimal("9.50")), omsk, (third, None, "PAYMENT", 1, 0, Decimal("0.00"))])
    assert load("03") == want
    assert _files(spark, wh, "02") == before
    days = {day: _files(spark, wh, day) for day in ("01", "02", "03")}
    assert load("01", "02", "03") == want
    assert {day: _files(spark, wh, day) for day in days} == days
