"""The nightly run as one command: ``spark-submit cardwatch/nightly_job.py settings.json``.

The settings name where files land, where the warehouse lies and where the bank's tables are::

    {"landing": "hdfs:///landing", "warehouse": "hdfs:///warehouse/cardwatch",
     "bank": {"clients": "hdfs:///bank/clients", "accounts": "hdfs:///bank/accounts", "cards": "hdfs:///bank/cards"},
     "lookback": false,
     "names": {"rep_fraud": "fraud_report"},
     "feeds": {}}

``bank`` paths are Parquet; ``names`` stores tables under other names; ``feeds`` describes further feeds
(see ``cardwatch.plans.configured``). A run that fails ends with an error code, and running it again goes
on where it stopped.
"""

from __future__ import annotations

import json
import os
import sys

if __package__ in (None, ""):  # run as a file, from a checkout
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from cardwatch.plans.configured import Feed, feed_warehouse, load_feeds
from cardwatch.plans.nightly import run_nightly
from cardwatch.plans.warehouse import NIGHTLY_TABLES
from cardwatch.sources.landed import FileFeeds


def run(spark: SparkSession, settings: dict) -> int:
    """Run the nightly job as the settings say; returns the number of business dates loaded."""
    missing = [name for name in ("landing", "warehouse", "bank") if name not in settings]
    missing += [f"bank.{name}" for name in ("clients", "accounts", "cards") if name not in settings.get("bank", {})]
    if missing:
        raise ValueError(f"the settings lack {', '.join(missing)}")
    feeds = [Feed.from_settings(name, feed) for name, feed in settings.get("feeds", {}).items()]
    names = settings.get("names", {})
    wh = feed_warehouse(spark, settings["warehouse"], feeds, names)
    if not set(names) <= set(wh.schemas):
        raise ValueError(f"no such tables: {', '.join(sorted(set(names) - set(wh.schemas)))}")
    stored = [wh.path(name) for name in (*NIGHTLY_TABLES, *(t for feed in feeds for t in feed.schemas()))]
    if len(set(stored)) < len(stored):
        raise ValueError("two tables have one name")
    bank = {name: spark.read.parquet(path) for name, path in settings["bank"].items()}
    days = run_nightly(spark, wh, FileFeeds.from_landing(spark, settings["landing"]), bank, lookback=settings.get("lookback", False))
    if feeds:
        load_feeds(wh, settings["landing"], feeds)
    return days


def main(arguments: list) -> None:
    if len(arguments) != 1:
        raise SystemExit("usage: spark-submit cardwatch/nightly_job.py settings.json")
    with open(arguments[0], encoding="utf-8") as file:
        settings = json.load(file)
    spark = SparkSession.builder.appName("cardwatch nightly").getOrCreate()
    print(f"{run(spark, settings)} business dates loaded")


if __name__ == "__main__":
    main(sys.argv[1:])
