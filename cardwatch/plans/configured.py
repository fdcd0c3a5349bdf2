"""Load feeds that are described by configuration alone into history tables, fact tables or both.

A feed's description gives the pattern of its file names, its columns with their types, a mapping to
warehouse names, and its targets::

    {"cards": {"pattern": "cards_[0-9]{8}\\\\.txt",
               "columns": {"card_num": "string", "account": "string", "update_dt": "timestamp_ntz"},
               "mapping": {"card_num": "cards_num", "account": "account_num"},
               "history": {"key": "card_num", "change_date": "update_dt"},
               "facts": true}}

The tables follow from it: ``stg_cards``, ``dim_cards`` and ``fact_cards``. Each run loads the files that
no earlier run has loaded, oldest first, whatever their number, with one job for each feed and target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.history import insert_if_absent, merge_extracts
from cardwatch.operators.prepare import file_date, typed_rows
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import small_table
from cardwatch.sources.files import read_delimited, scan_manifest
from cardwatch.sources.xlsx import read_workbooks

LEDGER, WATERMARKS = "meta_feed_files", "meta_feed_watermarks"


@dataclass(frozen=True)
class Feed:
    """A feed as configured: source columns with their types, and where its rows go."""

    name: str
    pattern: str
    columns: dict
    mapping: dict
    history: config.HistorySpec | None = None
    facts: bool = False

    @classmethod
    def from_settings(cls, name: str, settings: dict) -> "Feed":
        """Read a feed's description; what it lacks or names wrongly stops the job before any load."""
        columns, mapping, history = settings["columns"], settings["mapping"], settings.get("history")
        used = set(mapping) | ({history["key"], history["change_date"]} if history else set())
        if not used <= set(columns):
            raise ValueError(f"feed {name}: no type for {', '.join(sorted(used - set(columns)))}")
        if not history and not settings.get("facts"):
            raise ValueError(f"feed {name} has no target")
        spec = history and config.HistorySpec(name, history["key"], mapping[history["key"]], mapping, history["change_date"])
        return cls(name, settings["pattern"], columns, mapping, spec, bool(settings.get("facts")))

    def schemas(self) -> dict:
        """Schemas of the feed's tables, by table name."""
        mapped = ", ".join(f"{dst} {self.columns[src]}" for src, dst in self.mapping.items())
        out = {f"stg_{self.name}": ", ".join(f"{c} {kind}" for c, kind in self.columns.items()) + ", file_date date"}
        if self.history:
            out[f"dim_{self.name}"] = f"{mapped}, effective_from date, effective_to date, deleted_flg boolean"
        if self.facts:
            out[f"fact_{self.name}"] = mapped
        return out


def feed_warehouse(spark: SparkSession, root: str, feeds: list[Feed], names: dict | None = None) -> Warehouse:
    """A warehouse with the tables of the given feeds; ``names`` can store them under other names."""
    schemas = {LEDGER: "file_name string, feed string, business_date date", WATERMARKS: "feed string, max_date date"}
    for feed in feeds:
        schemas |= feed.schemas()
    return Warehouse(spark, root, schemas, tuple(f"fact_{f.name}" for f in feeds if f.facts), names)


def read_files(spark: SparkSession, feed: Feed, paths: list) -> DataFrame:
    """Typed rows of a feed's text files or workbooks with their ``file_date``; a file without one of the columns stops the job."""
    read = read_workbooks if paths[0].lower().endswith(".xlsx") else read_delimited
    rows = read(spark, paths, list(feed.columns)).withColumn("file_date", file_date("source_file"))
    return typed_rows(rows, ", ".join(f"{c} {kind}" for c, kind in (feed.columns | {"file_date": "date"}).items()))


def load_feeds(wh: Warehouse, landing_dir: str, feeds: list[Feed]) -> int:
    """Load every file under ``landing_dir`` that isn't in the ledger; returns how many there were.

    Facts are appended if absent. Histories, watermarks and ledger are then published together, so a
    run that dies is simply run again.
    """
    wh.create(LEDGER, WATERMARKS, *(table for feed in feeds for table in feed.schemas()))
    files = scan_manifest(wh.spark, landing_dir, {feed.name: feed.pattern for feed in feeds})
    pending = files.join(wh.read(LEDGER).select("file_name"), "file_name", "left_anti").collect()
    published = {}
    for feed in feeds:
        paths = [f.path for f in sorted(pending, key=lambda f: f.business_date) if f.feed == feed.name]
        if not paths:
            continue
        staged = wh.replace(f"stg_{feed.name}", read_files(wh.spark, feed, paths))
        if feed.history:
            published[f"dim_{feed.name}"] = merge_extracts(wh.read(f"dim_{feed.name}"), staged, feed.history, "file_date")
        if feed.facts:
            columns = list(feed.mapping.values())
            batch = staged.select(*[F.col(s).alias(d) for s, d in feed.mapping.items()]).distinct()
            wh.append(f"fact_{feed.name}", insert_if_absent(wh.read(f"fact_{feed.name}"), batch, columns, columns))
    if pending:
        new = small_table(wh.spark, [(f.file_name, f.feed, f.business_date) for f in pending], wh.schemas[LEDGER])
        ledger = wh.read(LEDGER).unionByName(new)
        published[WATERMARKS] = ledger.groupBy("feed").agg(F.max("business_date").alias("max_date"))
        published[LEDGER] = ledger
        wh.replace_all(published)
    return len(pending)
