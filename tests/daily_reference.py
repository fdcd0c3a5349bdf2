"""The nightly report computed the slow, direct way, to check the warehouse job against.

For every business date d, the four rules run over the input tables cut off at
d (only files dated on or before d), with since = d if d has a transactions
file (else the previous since); a report row's multiplicity is its largest
count in any one day's hits. No warehouse table is involved.
"""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cardwatch import config, jobs
from cardwatch.functions import date_from_name
from cardwatch.operators.owners import blacklist_entries, known_card_keys, terminal_cities
from cardwatch.plans import rules
from cardwatch.sources.tables import InputTables, latest_extract, up_to


def _dates(df):
    return {r[0] for r in df.select(date_from_name(F.col("source_file"))).distinct().collect()}


def expected_daily_report(spark, folder, lookback=False):
    t = InputTables(spark, folder)
    txn_dates = _dates(t.txn_feed)
    all_dates = sorted(txn_dates | _dates(t.terminal_feed) | _dates(t.blacklist_feed))
    owners = jobs.owners(t)
    known = known_card_keys(latest_extract(t.card_snapshot))
    since = config.WATERMARK_SEED
    best = Counter()
    for d in all_dates:
        if d in txn_dates:
            since = dt.datetime.combine(d, dt.time())
        city_since = since - dt.timedelta(hours=1) if lookback else since
        chain_since = since - dt.timedelta(minutes=20) if lookback else since
        hits = rules.all_rule_hits(jobs.transactions(t, d), owners, known,
                                   blacklist_entries(up_to(t.blacklist_feed, d)),
                                   terminal_cities(up_to(t.terminal_feed, d)), since,
                                   city_since=city_since, chain_since=chain_since)
        day = Counter(tuple(r) for r in hits.collect())
        for row, n in day.items():
            best[row] = max(best[row], n)
    return best
