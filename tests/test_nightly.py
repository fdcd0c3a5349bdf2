"""The nightly job end to end on a two-day scenario built by hand.

People, cards and rows are made up for the test.
"""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.plans.nightly import TableFeeds, run_nightly
from cardwatch.plans.warehouse import Warehouse

D1, D2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
T = dt.datetime.fromisoformat

CLIENTS = [
    ("C1", "Ivanov", "Ivan", "Ivanovich", "P1", None, "A1", dt.date(2030, 1, 1), ["K1"]),
    ("C2", "Petrov", "Petr", None, "P2", dt.date(2021, 2, 28), "A2", dt.date(2021, 3, 2), ["K2"]),
    ("C3", "Sidorova", "Anna", "Olegovna", "P3", None, "A3", dt.date(2030, 1, 1), ["K3", "K4"]),
    ("C4", "Orlov", "Oleg", "Ilyich", "P4", None, "A4", dt.date(2030, 1, 1), ["K5"]),
    ("C5", "Volkova", "Vera", "Petrovna", "P5", dt.date(2021, 3, 1), "A5", dt.date(2030, 1, 1), ["K6"]),
]

DAY1 = """1;2021-03-01 10:00:00;1046,40;K1;PAYMENT;SUCCESS;T1
2;2021-03-01 23:59:59;10,00;K2;PAYMENT;SUCCESS;T1
3;2021-03-01 12:00:00;10,00;K3;PAYMENT;SUCCESS;T1
4;2021-03-01 13:00:00;10,00;K4;PAYMENT;SUCCESS;T2
5;2021-03-01 14:00:01;10,00;K3;PAYMENT;SUCCESS;T1
6;2021-03-01 23:50:00;10,00;K3;PAYMENT;SUCCESS;T1
7;2021-03-01 15:00:00;900,00;K5;WITHDRAW;REJECT;T1
8;2021-03-01 15:05:00;800,00;K5;WITHDRAW;REJECT;T1
9;2021-03-01 15:10:00;700,00;K5;WITHDRAW;REJECT;T1
10;2021-03-01 15:20:00;600,00;K5;WITHDRAW;SUCCESS;T1
11;2021-03-01 23:50:00;500,00;K5;WITHDRAW;REJECT;T1
12;2021-03-01 23:53:00;400,00;K5;WITHDRAW;REJECT;T1
13;2021-03-01 23:56:00;300,00;K5;WITHDRAW;REJECT;T1"""

DAY2 = """14;2021-03-02 00:01:00;200,00;K5;WITHDRAW;SUCCESS;T1
15;2021-03-02 00:00:00;10,00;K1;PAYMENT;REJECT;T1
16;2021-03-02 00:00:00;10,00;K2;PAYMENT;SUCCESS;T1
17;2021-03-02 00:10:00;10,00;K4;PAYMENT;SUCCESS;T2
18;2021-03-02 09:00:00;10,00;K6;PAYMENT;SUCCESS;T3"""


def txn_rows(text, name):
    out = []
    for line in text.splitlines():
        tid, ts, amount, card, otype, result, term = line.split(";")
        out.append((tid, T(ts), amount, card, otype, result, term, name))
    return out


@pytest.fixture()
def scenario(spark):
    txn = spark.createDataFrame(
        txn_rows(DAY1, "transactions_01032021.txt") + txn_rows(DAY2, "transactions_02032021.txt"),
        "transaction_id string, transaction_date timestamp_ntz, amount string, card_num string, "
        "oper_type string, oper_result string, terminal string, source_file string")
    term = spark.createDataFrame([
        ("T1", "ATM", "Moscow", "1 First St", "terminals_01032021.xlsx"),
        ("T2", "POS", "Kazan", "2 Second St", "terminals_01032021.xlsx"),
        ("T1", "ATM", "Moscow", "9 Ninth St", "terminals_02032021.xlsx"),
        ("T3", "POS", "Omsk", "3 Third St", "terminals_02032021.xlsx")],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "source_file string")
    bl = spark.createDataFrame([
        (dt.date(2021, 3, 9), "P5", "passport_blacklist_01032021.xlsx"),
        (dt.date(2021, 3, 9), "P5", "passport_blacklist_02032021.xlsx"),
        (dt.date(2021, 3, 2), "P1", "passport_blacklist_02032021.xlsx")],
        "date date, passport string, source_file string")
    clients = spark.createDataFrame(
        [(c[0], c[1], c[2], c[3], dt.date(1970, 1, 1), c[4], c[5], "+7900" + c[0], None, None)
         for c in CLIENTS],
        "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
        "passport_num string, passport_valid_to date, phone string, create_dt timestamp_ntz, "
        "update_dt timestamp_ntz")
    accounts = spark.createDataFrame([(c[6], c[7], c[0], None, None) for c in CLIENTS],
                                     "account string, valid_to date, client string, "
                                     "create_dt timestamp_ntz, update_dt timestamp_ntz")
    cards = spark.createDataFrame([(k, c[6], None, None) for c in CLIENTS for k in c[8]],
                                  "card_num string, account string, create_dt timestamp_ntz, "
                                  "update_dt timestamp_ntz")
    feeds = TableFeeds({config.FEED_TRANSACTIONS: txn, config.FEED_TERMINALS: term,
                        config.FEED_BLACKLIST: bl})
    return feeds, {"clients": clients, "accounts": accounts, "cards": cards}


def report(wh):
    return Counter((r["event_dt"], r["passport"], r["event_type"])
                   for r in wh.read("rep_fraud").collect())


def expected(lookback=False):
    p, c, cities, guess = (config.EVENT_PASSPORT, config.EVENT_INVALID_CONTRACT,
                           config.EVENT_DIFFERENT_CITIES, config.EVENT_AMOUNT_GUESSING)
    rows = [(T("2021-03-01 12:00:00"), "P3", cities), (T("2021-03-01 13:00:00"), "P3", cities),
            (T("2021-03-01 15:00:00"), "P4", guess), (T("2021-03-01 15:05:00"), "P4", guess),
            (T("2021-03-01 15:10:00"), "P4", guess), (T("2021-03-01 15:20:00"), "P4", guess),
            (T("2021-03-02 00:00:00"), "P1", p), (T("2021-03-02 09:00:00"), "P5", p),
            (T("2021-03-02 00:00:00"), "P2", c), (T("2021-03-02 00:10:00"), "P3", cities)]
    if lookback:
        rows += [(T("2021-03-01 23:50:00"), "P3", cities)]
        rows += [(T(f"2021-03-0{d} {hm}:00"), "P4", guess)
                 for d, hm in [(1, "23:50"), (1, "23:53"), (1, "23:56"), (2, "00:01")]]
    return Counter(rows)


def test_golden_two_days(spark, scenario):
    feeds, bank = scenario
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert run_nightly(spark, wh, feeds, bank) == 2
    assert report(wh) == expected()
    fio = {r["fio"] for r in wh.read("rep_fraud").where(F.col("passport") == "P2").collect()}
    assert fio == {"Petrov Petr "}
    assert wh.read("fact_transactions").count() == 18
    assert wh.read("fact_blacklist").count() == 2
    marks = {r[0]: r[1] for r in wh.read("meta_watermarks").collect()}
    assert marks == {"transactions": T("2021-03-02 00:00:00"), "terminals": T("2021-03-02 00:00:00"),
                     "blacklist": T("2021-03-02 00:00:00"), "clients": T("1900-01-01 00:00:00"),
                     "accounts": T("1900-01-01 00:00:00"), "cards": T("1900-01-01 00:00:00")}
    terms = sorted((r[0], r[3], r[4], r[5], r[6]) for r in wh.read("dim_terminals").collect())
    assert terms == [("T1", "1 First St", D1, D2, True), ("T1", "9 Ninth St", D2, dt.date(3000, 1, 1), False),
                     ("T2", "2 Second St", D1, dt.date(3000, 1, 1), False),
                     ("T3", "3 Third St", D2, dt.date(3000, 1, 1), False)]
    starts = {r["effective_from"] for r in wh.read("dim_clients").collect()}
    assert starts == {dt.date(1800, 1, 1)}

    # A second run finds every file in the ledger and changes nothing.
    assert run_nightly(spark, wh, feeds, bank) == 0
    assert report(wh) == expected()
    assert wh.read("fact_transactions").count() == 18


def test_golden_two_days_with_lookback(spark, scenario):
    feeds, bank = scenario
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    run_nightly(spark, wh, feeds, bank, lookback=True)
    assert report(wh) == expected(lookback=True)


def test_a_run_that_dies_before_reporting_is_made_up_for(spark, scenario, monkeypatch):
    feeds, bank = scenario
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    append = wh.append

    def dies(name, *args, **kwargs):
        if name == "rep_fraud":
            raise OSError("lost")
        return append(name, *args, **kwargs)

    monkeypatch.setattr(wh, "append", dies)
    with pytest.raises(OSError):
        run_nightly(spark, wh, feeds, bank)
    monkeypatch.undo()
    run_nightly(spark, wh, feeds, bank)
    assert report(wh) == expected()
    assert wh.read("fact_transactions").count() == 18
    assert wh.read("meta_ledger").count() == 6


def test_a_late_blacklist_is_judged_by_the_next_run(spark, scenario):
    feeds, bank = scenario
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    late = feeds.feeds[config.FEED_BLACKLIST]
    early = late.where("source_file != 'passport_blacklist_02032021.xlsx'")
    run_nightly(spark, wh, TableFeeds({**feeds.feeds, config.FEED_BLACKLIST: early}), bank)
    assert (T("2021-03-02 00:00:00"), "P1", config.EVENT_PASSPORT) not in report(wh)
    assert run_nightly(spark, wh, feeds, bank) == 1
    assert report(wh) == expected()
    today = dt.datetime.combine(dt.date.today(), dt.time())
    assert {r[0] for r in wh.read("rep_fraud").select("report_dt").collect()} <= {today, today - dt.timedelta(days=1)}


def test_a_late_date_is_judged_over_all_that_has_arrived(spark, scenario):
    feeds, bank = scenario
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    transactions = feeds.feeds[config.FEED_TRANSACTIONS]
    early = transactions.where("source_file != 'transactions_01032021.txt'")
    run_nightly(spark, wh, TableFeeds({**feeds.feeds, config.FEED_TRANSACTIONS: early}), bank)
    assert run_nightly(spark, wh, feeds, bank) == 1
    # The next day's rows are there already, so what crosses midnight is seen whole.
    assert report(wh) == expected(lookback=True)
