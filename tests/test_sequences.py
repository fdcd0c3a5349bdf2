"""Sequence operators against brute-force versions of their definitions.

Small time slices force chains, partners and positions across slice edges,
which is where the skew-splitting logic could go wrong.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cardwatch.config import Tuning
from cardwatch.operators.sequences import (band_partners, chain_interval_rows, chain_starts, chains_listed,
                                           flagged_chain_rows, global_rank, ordered_positions,
                                           qualifying_chains, spread)

T0 = dt.datetime(2026, 3, 1, 0, 0)
SCHEMA = "card_key string, transaction_id string, transaction_date timestamp_ntz, amt decimal(18,2), oper_result string"


def rows_for(case, card="K"):
    """'R9@0 S8@60' -> rows; R = REJECT, S = SUCCESS, X = anything else."""
    out = []
    for i, tok in enumerate(case.split()):
        kind, rest = tok[0], tok[1:]
        amount, sec = rest.split("@")
        result = {"R": "REJECT", "S": "SUCCESS", "X": "PENDING"}[kind]
        out.append((card, f"{card}{i + 1:03d}", T0 + dt.timedelta(seconds=int(sec)), Decimal(amount), result))
    return out


CASES = [
    ("R9@0 R8@300 R7@600 S6@1200", [1, 2, 3, 4]),
    ("R9@0 R8@300 R7@600 S6@1201", []),
    ("R9@0 R8@60 R8@120 S6@180", []),
    ("R9@0 R8@60 S7@120", []),
    ("R9@0 R8@60 R7@120 R6@180", []),
    ("R9@0 S8@60 R7@120 R6@180 S5@240", [1, 3, 4, 5]),
    ("R9@0 R8@60 R7@120 S6@180 S5@240", [1, 2, 3, 5]),
    ("R9@0 R8@600 R7@720 R6@840 S5@1140 S4@1500", [1, 2, 3, 4, 5, 6]),
    ("R9@0 R8@900 R7@1200 R6@1500 S5@1800", [2, 3, 4, 5]),
    ("R9@0 R8@60 R7@120 S6@180 R5@240", [1, 2, 3, 4]),
]


@pytest.mark.parametrize("case,positions", CASES)
@pytest.mark.parametrize("slice_seconds", [300, 21600])
def test_chain_cases(spark, case, positions, slice_seconds):
    df = spark.createDataFrame(rows_for(case), SCHEMA)
    chains = qualifying_chains(df, tuning=Tuning(slice_seconds=slice_seconds))
    got = sorted(int(r["transaction_id"][1:]) for r in flagged_chain_rows(chains).collect())
    assert got == positions


# ---------------------------------------------------------------- brute force

def random_rows(seed, n=400, cards=4, span=6 * 3600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        card = f"C{rnd.randrange(cards)}"
        # Clustered times with deliberate ties.
        sec = rnd.randrange(0, span, rnd.choice([1, 60, 300]))
        amount = Decimal(rnd.randrange(1, 12))
        result = rnd.choice(["REJECT", "REJECT", "SUCCESS", "SUCCESS", "reject", None])
        rows.append((card, f"{i:05d}", T0 + dt.timedelta(seconds=sec), amount, result))
    return rows


def brute_chains(rows, window=1200, min_len=4, min_rej=3):
    by_card = {}
    for r in rows:
        by_card.setdefault(r[0], []).append(r)
    flagged, starts, listed = set(), {}, set()
    for card, rs in by_card.items():
        rs.sort(key=lambda r: (r[2], r[1]))
        for i in range(len(rs)):
            best = None
            for j in range(i, len(rs)):
                if j > i and not rs[j][3] < rs[j - 1][3]:
                    break
                if (rs[j][2] - rs[i][2]).total_seconds() > window:
                    break
                rej = sum(1 for k in range(i, j + 1) if rs[k][4] == "REJECT")
                listed.add((card, rs[i][1], rs[j][1], j - i + 1, rej))
                if j - i + 1 >= min_len and rej >= min_rej and rs[j][4] == "SUCCESS":
                    best = (j, rej)
            if best is not None:
                j, rej = best
                starts[rs[i][1]] = (card, rs[i][1], rs[j][1], j - i + 1, rej)
                flagged.add(rs[j][1])
                flagged.update(rs[k][1] for k in range(i, j + 1) if rs[k][4] == "REJECT")
    return flagged, starts, listed


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("slice_seconds", [600, 3600, 86400])
def test_chains_match_brute_force(spark, seed, slice_seconds):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    tuning = Tuning(slice_seconds=slice_seconds)
    flagged, starts, listed = brute_chains(rows)
    chains = qualifying_chains(df, tuning=tuning)
    assert {r["transaction_id"] for r in flagged_chain_rows(chains).collect()} == flagged
    got_starts = {r["start_id"]: tuple(r) for r in chain_starts(chains).collect()}
    assert got_starts == starts
    got_listed = {tuple(r) for r in chains_listed(df, tuning=tuning).collect()}
    assert got_listed == listed


def test_band_partners_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(500):
        sec = rnd.randrange(0, 8 * 3600, rnd.choice([1, 600]))
        rows.append((f"{i:05d}", f"P{rnd.randrange(5)}", T0 + dt.timedelta(seconds=sec),
                     rnd.choice(["Omsk", "Kazan", "Kazan ", "KAZAN"])))
    df = spark.createDataFrame(rows, "transaction_id string, passport_num string, "
                                     "transaction_date timestamp_ntz, terminal_city string")
    want = {}
    for a in rows:
        n = sum(1 for b in rows if b[1] == a[1] and b[3] != a[3]
                and abs((b[2] - a[2]).total_seconds()) <= 3600)
        want[a[0]] = n
    for slice_seconds in (1800, 7200, 86400):
        got = band_partners(df, "passport_num", "transaction_date", "terminal_city",
                            tuning=Tuning(slice_seconds=slice_seconds))
        assert {r["transaction_id"]: r["partners"] for r in got.collect()} == want


def test_ordered_positions_match_brute_force(spark):
    rows = random_rows(11, n=300)
    df = spark.createDataFrame(rows, SCHEMA)
    got = ordered_positions(df, "card_key", "transaction_date", "transaction_id",
                            Tuning(slice_seconds=900)).collect()
    by_card = {}
    for r in rows:
        by_card.setdefault(r[0], []).append(r)
    want = {}
    for rs in by_card.values():
        rs.sort(key=lambda r: (r[2], r[1]))
        for i, r in enumerate(rs):
            prev = rs[i - 1][1] if i > 0 else None
            nxt = rs[i + 1][1] if i + 1 < len(rs) else None
            want[r[1]] = (i + 1, prev, nxt)
    assert {r["transaction_id"]: (r["rn"], r["prev_tie"], r["next_tie"]) for r in got} == want


def test_global_rank_shares_ties(spark):
    ts = [T0, T0, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, seconds=1), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, t timestamp_ntz")
    got = {r["i"]: r["rank"] for r in global_rank(df, "t", "rank").collect()}
    assert got == {4: 1, 0: 2, 1: 2, 2: 4, 3: 5}


def test_rows_without_card_or_time_keep_a_position(spark):
    from cardwatch.operators.sequences import ordered_positions

    rows = [("a", dt.datetime(2021, 3, 1, 10), "1"), ("a", None, "2"), (None, dt.datetime(2021, 3, 1, 9), "3"), (None, None, "4")]
    got = ordered_positions(spark.createDataFrame(rows, "card_key string, ts timestamp_ntz, id string"), "card_key", "ts", "id").collect()
    assert sorted((r["id"], r["rn"]) for r in got) == [("1", 2), ("2", 1), ("3", 2), ("4", 1)]


def test_conflicting_ids_fail_even_when_they_are_facts_already(spark):
    from cardwatch.operators.prepare import new_fact_rows

    row = ("1", dt.datetime(2021, 3, 1), "5,00", "K", "PAYMENT", "SUCCESS", "T1")
    changed = ("1", dt.datetime(2021, 3, 1), "6,00", *row[3:])
    feed = spark.createDataFrame([(*row, "transactions_01032021.txt"), (*changed, "transactions_05032021.txt")],
                                 "transaction_id string, transaction_date timestamp_ntz, amount string, card_num string, "
                                 "oper_type string, oper_result string, terminal string, source_file string")
    with pytest.raises(Exception, match="two different rows"):
        new_fact_rows(feed, dt.date(2021, 3, 2)).collect()


def test_chains_need_no_join_with_their_own_rows(spark, capsys):
    df = spark.createDataFrame(random_rows(3), SCHEMA)
    for found in (chains_listed(df), chain_interval_rows(df)):
        found.explain()
        assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("slice_seconds", [300, 21600])
def test_interval_rows_match_brute_force(spark, slice_seconds):
    rows = random_rows(5) + [row for case, _ in CASES[:1] for row in rows_for(case, "A")]
    rows += [("A", "A000", T0, Decimal(1), "SUCCESS"), ("A", "A009", T0 + dt.timedelta(seconds=1200), Decimal(90), "X")]
    df = spark.createDataFrame(rows, SCHEMA)
    tuning = Tuning(slice_seconds=slice_seconds)
    when = {(card, i): t for card, i, t, *_ in rows}
    want = {(r.card_key, r.start_id, i) for r in chain_starts(qualifying_chains(df, tuning=tuning)).collect()
            for (card, i), t in when.items() if card == r.card_key and when[card, r.start_id] <= t <= when[card, r.end_id]}
    got = [tuple(r) for r in chain_interval_rows(df, amount="amt", tuning=tuning).collect()]
    assert len(got) == len(set(got)) and set(got) == want and ("A", "A001", "A000") in want


def test_more_input_means_more_partitions(spark, tmp_path):
    spark.range(200_000).selectExpr("id", "uuid() as text").coalesce(2).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert spread(rows, "id", mb=100) is rows
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        assert spread(rows, "id", mb=1).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
