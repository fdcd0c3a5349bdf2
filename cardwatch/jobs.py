"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``txn_feed``, ``terminal_feed``, ``blacklist_feed``, ``client_snapshot``,
``account_snapshot``, ``card_snapshot`` as Parquet) and returns a DataFrame.
They wire the library's operators to those tables with the warehouse's default
parameters; a data team calls the operators directly for other layouts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import (abs_seconds_between, card_key, clean_amount, date_from_name,
                                 effective_date, full_name, is_reject, midnight, reached,
                                 within_seconds)
from cardwatch.operators import monitoring, prepare
from cardwatch.operators.keys import one_row_per_key
from cardwatch.operators.owners import (blacklist_entries, card_owners, client_card_pairs,
                                        known_card_keys, terminal_cities)
from cardwatch.operators.sequences import (band_partners, chain_interval_rows, chain_starts,
                                           chains_listed, global_rank, latest_per_key,
                                           ordered_positions, qualifying_chains)
from cardwatch.plans import rules
from cardwatch.plans.warehouse import SCHEMAS
from cardwatch.session import small_table
from cardwatch.sources.tables import InputTables, latest_extract, up_to

VALUE_COLUMNS = [c for c in config.TRANSACTION_COLUMNS if c != "transaction_id"]

# Default instants and dates of the jobs that need one.
SINCE_DEFAULT = _dt.datetime(2026, 3, 15)
VALIDITY_INSTANT = _dt.datetime(2026, 3, 15)
HISTORY_SPLIT = _dt.date(2026, 3, 14)
EXPIRY_DATE = _dt.date(2026, 3, 28)


# ---------------------------------------------------------------- shared inputs

def transactions(tables: InputTables, cutoff: _dt.date | None = None) -> DataFrame:
    """Transactions of the files dated up to ``cutoff``, one row per id; id conflicts fail."""
    return one_row_per_key(up_to(tables.txn_feed, cutoff), ["transaction_id"], VALUE_COLUMNS,
                           what="transaction")


def owners(tables: InputTables) -> DataFrame:
    """Card owners from the latest bank extracts."""
    return card_owners(latest_extract(tables.card_snapshot), latest_extract(tables.account_snapshot),
                       latest_extract(tables.client_snapshot))


def _rule_inputs(spark: SparkSession, folder: str, cutoff=None):
    t = InputTables(spark, folder)
    return (t, transactions(t, cutoff), owners(t))


# ---------------------------------------------------------------- fraud rules
#
# ``since`` is the first instant reported, ``cutoff`` the last file date loaded (None: all files).

def fraud_passport(spark: SparkSession, folder: str, since: _dt.datetime = config.WATERMARK_SEED,
                   cutoff: _dt.date | None = None, report_dt: _dt.datetime = config.DEFAULT_REPORT_DT,
                   include_unlisted_expired: bool = False, one_row_per_transaction: bool = False) -> DataFrame:
    """Transactions made on a blacklisted or expired passport."""
    t, tx, ow = _rule_inputs(spark, folder, cutoff)
    return rules.passport_hits(tx, ow, blacklist_entries(up_to(t.blacklist_feed, cutoff)), since, report_dt,
                               include_unlisted_expired, one_row_per_transaction)


def fraud_passport_include_unlisted_expired(spark: SparkSession, folder: str) -> DataFrame:
    """The passport rule, also reporting expired passports never put on the blacklist."""
    return fraud_passport(spark, folder, include_unlisted_expired=True)


def fraud_passport_one_row_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """The passport rule, reporting each transaction once however many entries match."""
    return fraud_passport(spark, folder, one_row_per_transaction=True)


def fraud_invalid_contract(spark: SparkSession, folder: str, since: _dt.datetime = config.WATERMARK_SEED,
                           cutoff: _dt.date | None = None, report_dt: _dt.datetime = config.DEFAULT_REPORT_DT,
                           valid_through_last_day: bool = False) -> DataFrame:
    """Transactions made on or after the end date of the card's account contract."""
    _, tx, ow = _rule_inputs(spark, folder, cutoff)
    return rules.invalid_contract_hits(tx, ow, since, report_dt, valid_through_last_day)


def fraud_invalid_contract_through_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid-contract rule with contracts valid through their whole end day."""
    return fraud_invalid_contract(spark, folder, valid_through_last_day=True)


def fraud_different_cities(spark: SparkSession, folder: str, since: _dt.datetime = config.WATERMARK_SEED,
                           cutoff: _dt.date | None = None,
                           report_dt: _dt.datetime = config.DEFAULT_REPORT_DT) -> DataFrame:
    """One passport holder in two different cities within one hour."""
    t, tx, ow = _rule_inputs(spark, folder, cutoff)
    return rules.different_cities_hits(tx, ow, terminal_cities(up_to(t.terminal_feed, cutoff)), since, report_dt)


def fraud_amount_guessing(spark: SparkSession, folder: str, since: _dt.datetime = config.WATERMARK_SEED,
                          cutoff: _dt.date | None = None,
                          report_dt: _dt.datetime = config.DEFAULT_REPORT_DT) -> DataFrame:
    """Falling amounts on one card with three rejects and a final success within 20 minutes."""
    t, tx, ow = _rule_inputs(spark, folder, cutoff)
    return rules.amount_guessing_hits(tx, ow, known_card_keys(latest_extract(t.card_snapshot)), since, report_dt)


def fraud_report_all_rules(spark: SparkSession, folder: str, since: _dt.datetime = config.WATERMARK_SEED,
                           cutoff: _dt.date | None = None,
                           report_dt: _dt.datetime = config.DEFAULT_REPORT_DT, also=()) -> DataFrame:
    """One pass of all four rules over the fully loaded warehouse, watermark at its seed.

    ``also`` names columns of the transaction or its owner to return besides the report's.
    """
    t, tx, ow = _rule_inputs(spark, folder, cutoff)
    known = known_card_keys(latest_extract(t.card_snapshot))
    return rules.all_rule_hits(tx, ow, known, blacklist_entries(up_to(t.blacklist_feed, cutoff)),
                               terminal_cities(up_to(t.terminal_feed, cutoff)), since, report_dt, also=also)


def fraud_hits_by_rule_and_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count of report rows per rule and of distinct people among them."""
    return rules.hits_by_rule_and_day(fraud_report_all_rules(spark, folder))


def distinct_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct report rows of the passport rule."""
    return fraud_passport(spark, folder).distinct()


def sort_hits_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-guessing report rows with their rank in event time (ties share a rank)."""
    return global_rank(fraud_amount_guessing(spark, folder), "event_dt", "time_rank")


# ---------------------------------------------------------------- joins

def join_card_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its card's account, client and passport."""
    _, tx, ow = _rule_inputs(spark, folder)
    return tx.select("transaction_id", card_key("card_num").alias("card_key")).join(
        ow, "card_key").select("transaction_id", "card_key", "account", "client_id", "passport_num")


def join_terminal_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with the current city of its terminal."""
    t = InputTables(spark, folder)
    cities = terminal_cities(t.terminal_feed).withColumnRenamed("terminal_id", "terminal")
    return transactions(t).select("transaction_id", "terminal").join(cities, "terminal").select(
        "transaction_id", "terminal", "terminal_city")


def join_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions' owners matched to blacklist entries dated on or before the transaction."""
    t, tx, ow = _rule_inputs(spark, folder)
    listed = ow.select("card_key", "passport_num").join(
        blacklist_entries(t.blacklist_feed).select(F.col("passport").alias("passport_num"),
                                                   F.col("date").alias("entry_dt")),
        "passport_num")
    return (tx.select("transaction_id", "transaction_date", card_key("card_num").alias("card_key"))
            .join(listed, "card_key").where(reached("entry_dt", "transaction_date"))
            .select("transaction_id", "passport_num", "entry_dt"))


def semi_join_known_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions made with a card known to the bank, each once."""
    t = InputTables(spark, folder)
    known = known_card_keys(latest_extract(t.card_snapshot))
    return (transactions(t).select("transaction_id", "card_num", card_key("card_num").alias("card_key"))
            .join(known, "card_key", "left_semi").select("transaction_id", "card_num"))


def group_client_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client and card pairs across all extract dates."""
    t = InputTables(spark, folder)
    return client_card_pairs(t.card_snapshot, t.account_snapshot, t.client_snapshot)


def band_self_join(spark: SparkSession, folder: str) -> DataFrame:
    """For each transaction, the same person's transactions in another city within an hour."""
    t, tx, ow = _rule_inputs(spark, folder)
    located = rules.located_transactions(tx, ow, terminal_cities(t.terminal_feed))
    counted = band_partners(located, "passport_num", "transaction_date", "terminal_city")
    return counted.where(F.col("partners") >= 1).select("transaction_id", "passport_num", "partners")


# ---------------------------------------------------------------- sequences

def _known_card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = InputTables(spark, folder)
    known = known_card_keys(latest_extract(t.card_snapshot))
    return rules.chain_transactions(transactions(t), known, since=None)


def row_number_per_card(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each transaction in its card's time order."""
    tx = transactions(InputTables(spark, folder)).withColumn("card_key", card_key("card_num"))
    return ordered_positions(tx, "card_key", "transaction_date", "transaction_id").select(
        "card_key", "transaction_id", F.col("rn").cast("long"))


def last_row_per_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The latest transaction of each card."""
    tx = transactions(InputTables(spark, folder)).where(F.col("card_num").isNotNull())
    return latest_per_key(tx.withColumn("card_key", card_key("card_num")), "card_key",
                          "transaction_date", "transaction_id").select(
        "card_key", "transaction_id", "transaction_date")


def abs_epoch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between each transaction and the previous one on the same card."""
    tx = transactions(InputTables(spark, folder)).withColumn("card_key", card_key("card_num"))
    pos = ordered_positions(tx, "card_key", "transaction_date", "transaction_id")
    return pos.where(F.col("prev_tie").isNotNull()).select(
        "transaction_id", abs_seconds_between("prev_ts", "transaction_date").alias("gap_seconds"))


def within_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the next transaction on the same card comes at most 20 minutes later."""
    tx = transactions(InputTables(spark, folder)).withColumn("card_key", card_key("card_num"))
    pos = ordered_positions(tx, "card_key", "transaction_date", "transaction_id")
    return pos.where(F.col("next_tie").isNotNull()).select(
        "transaction_id",
        within_seconds("transaction_date", "next_ts", config.CHAIN_WINDOW_SECONDS)
        .alias("within_20m"))


def chain_counters(spark: SparkSession, folder: str) -> DataFrame:
    """For each chain start, its longest chain meeting the amount-guessing thresholds."""
    return chain_starts(qualifying_chains(_known_card_transactions(spark, folder)))


def decreasing_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every chain of consecutive, strictly falling amounts within 20 minutes of its start."""
    return chains_listed(_known_card_transactions(spark, folder))


def interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's transactions inside its qualifying amount-guessing intervals."""
    return chain_interval_rows(_known_card_transactions(spark, folder))


# ---------------------------------------------------------------- filters and scalar functions

def filter_since_watermark(spark: SparkSession, folder: str, since: _dt.datetime = SINCE_DEFAULT) -> DataFrame:
    """Transaction facts at or after the watermark, whatever their file date."""
    tx = transactions(InputTables(spark, folder))
    return tx.where(F.col("transaction_date") >= F.lit(since).cast("timestamp_ntz")).select(
        "transaction_id", "transaction_date")


def filter_past_validity(spark: SparkSession, folder: str, instant: _dt.datetime = VALIDITY_INSTANT) -> DataFrame:
    """Accounts whose contract end date has been reached at the given instant."""
    acc = latest_extract(InputTables(spark, folder).account_snapshot)
    return acc.where(reached("valid_to", F.lit(instant).cast("timestamp_ntz"))).select("account", "valid_to")


def clean_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct amount text with its decimal value; a text that does not parse fails."""
    texts = InputTables(spark, folder).txn_feed.select(F.col("amount").alias("amount_text")) \
        .where(F.col("amount_text").isNotNull()).distinct()
    return texts.select("amount_text", clean_amount("amount_text").alias("amount"))


def date_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Business date of each feed file, from the DDMMYYYY part of its name."""
    t = InputTables(spark, folder)
    names = (t.txn_feed.select("source_file").unionByName(t.terminal_feed.select("source_file"))
             .unionByName(t.blacklist_feed.select("source_file")).distinct())
    return names.select("source_file", date_from_name(F.col("source_file")).alias("business_date"))


def date_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each transactions file date as the midnight timestamp stored as a watermark."""
    t = InputTables(spark, folder)
    dates = t.txn_feed.select(date_from_name(F.col("source_file")).alias("business_date")).distinct()
    return dates.select("business_date", midnight("business_date").alias("watermark_ts"))


def trim_card_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct card number with its trimmed join key."""
    t = InputTables(spark, folder)
    nums = t.txn_feed.select("card_num").unionByName(t.card_snapshot.select("card_num")) \
        .where(F.col("card_num").isNotNull()).distinct()
    return nums.select("card_num", card_key("card_num").alias("card_key"))


def concat_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each current client's full name as the report writes it."""
    cl = latest_extract(InputTables(spark, folder).client_snapshot)
    return cl.select("client_id", full_name().alias("fio"))


def coalesce_effective_date(spark: SparkSession, folder: str) -> DataFrame:
    """Start date a new history version of each current client would get."""
    cl = latest_extract(InputTables(spark, folder).client_snapshot)
    return cl.select("client_id", effective_date("update_dt").alias("effective_from"))


def reject_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """1 for each rejected operation result, 0 for any other value."""
    res = InputTables(spark, folder).txn_feed.select("oper_result").distinct()
    return res.select("oper_result", is_reject("oper_result").cast("int").alias("is_reject"))


def scan_table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The client source table as it stands now, every row and column."""
    return latest_extract(InputTables(spark, folder).client_snapshot)


def is_table_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each input table holds at least one row; reads at most one row per table."""
    t = InputTables(spark, folder)
    probes = [getattr(t, name).limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))
              .select(F.lit(name).alias("table_name"), "is_empty")
              for name in ("txn_feed", "terminal_feed", "blacklist_feed", "client_snapshot",
                           "account_snapshot", "card_snapshot")]
    out = probes[0]
    for p in probes[1:]:
        out = out.unionByName(p)
    return out


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Watch list: blacklisted passports and expired client passports, each once."""
    t = InputTables(spark, folder)
    listed = t.blacklist_feed.select("passport")
    expired = latest_extract(t.client_snapshot).where(
        F.col("passport_valid_to") <= F.lit(EXPIRY_DATE)).select(F.col("passport_num").alias("passport"))
    return listed.unionByName(expired).where(F.col("passport").isNotNull()).distinct()


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The keys of all bank extracts stacked into one table, every row kept."""
    t = InputTables(spark, folder)
    parts = [(t.client_snapshot, "clients", "client_id"), (t.account_snapshot, "accounts", "account"),
             (t.card_snapshot, "cards", "card_num")]
    out = None
    for df, name, key in parts:
        part = df.select(F.lit(name).alias("source"), F.col(key).alias("bkey"), "snapshot_date",
                         "update_dt")
        out = part if out is None else out.unionByName(part)
    return out


def anti_join_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Client ids of the newest extract that have no version in the history yet."""
    cl = InputTables(spark, folder).client_snapshot
    latest = cl.agg(F.max("snapshot_date")).first()[0]
    newest = cl.where(F.col("snapshot_date") == F.lit(latest)).select("client_id", "update_dt")
    history = cl.where(F.col("snapshot_date") < F.lit(latest)).select("client_id")
    return newest.join(history, "client_id", "left_anti")


def detect_changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose newest extract row differs from the held version (NULL changes ignored)."""
    from cardwatch.operators.history import changed_keys
    cl = InputTables(spark, folder).client_snapshot
    dates = [r[0] for r in cl.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date"))
             .limit(2).collect()]
    if len(dates) < 2:
        return cl.limit(0).select("client_id", "update_dt")
    newest = cl.where(F.col("snapshot_date") == F.lit(dates[0]))
    held = cl.where(F.col("snapshot_date") == F.lit(dates[1]))
    return changed_keys(held, newest, "client_id", config.CLIENTS.compared).select(
        "client_id", "update_dt")


def anti_join_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newer transaction files that are not already in the facts."""
    feed = InputTables(spark, folder).txn_feed
    return prepare.new_fact_rows(feed, HISTORY_SPLIT)


# ---------------------------------------------------------------- feed preparation and checks

def project_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Feed columns selected and renamed to warehouse names."""
    return prepare.project_mapping(InputTables(spark, folder).txn_feed, config.TRANSACTION_MAPPING)


def prepare_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction feed rows with cleaned amounts and the source column dropped."""
    return prepare.typed_rows(InputTables(spark, folder).txn_feed, SCHEMAS["stg_transactions"])


def add_file_date(spark: SparkSession, folder: str) -> DataFrame:
    """Terminal rows with the business date of their file."""
    return InputTables(spark, folder).terminal_feed.withColumn("date", prepare.file_date("source_file"))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklist rows without the configured source columns (absent names are ignored)."""
    return InputTables(spark, folder).blacklist_feed.drop("source_file", "source_path")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of key, not-null, length and number violations in the transaction feed."""
    return prepare.constraint_violations(InputTables(spark, folder).txn_feed)


def feed_volume_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily counts of distinct cards and terminals in the transaction feed."""
    return monitoring.feed_volume(InputTables(spark, folder).txn_feed)


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail amounts per operation type."""
    return monitoring.amount_quantiles(transactions(InputTables(spark, folder)))


def batch_by_business_date(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files grouped into daily batches by business date, oldest first."""
    t = InputTables(spark, folder)
    return prepare.daily_batches({config.FEED_TRANSACTIONS: t.txn_feed,
                                  config.FEED_TERMINALS: t.terminal_feed,
                                  config.FEED_BLACKLIST: t.blacklist_feed})


# ---------------------------------------------------------------- warehouse loads and the nightly job

def _bank_now(t: InputTables) -> dict:
    """The bank's source tables as they stand now: each extract table's latest rows."""
    return {"clients": latest_extract(t.client_snapshot), "accounts": latest_extract(t.account_snapshot),
            "cards": latest_extract(t.card_snapshot)}


def _table_feeds(t: InputTables):
    from cardwatch.plans.nightly import TableFeeds
    return TableFeeds({config.FEED_TRANSACTIONS: t.txn_feed, config.FEED_TERMINALS: t.terminal_feed,
                       config.FEED_BLACKLIST: t.blacklist_feed})


def _report(wh) -> DataFrame:
    return wh.read("rep_fraud").select(*config.REPORT_COLUMNS)


def fraud_report_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly job over the whole backlog; returns the fraud report."""
    from cardwatch.plans.nightly import new_warehouse, run_nightly
    t = InputTables(spark, folder)
    wh = new_warehouse(spark)
    run_nightly(spark, wh, _table_feeds(t), _bank_now(t), config.DEFAULT_REPORT_DT)
    return _report(wh)


def fraud_report_daily_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly job with lookback, so pairs and chains crossing midnight are seen whole."""
    from cardwatch.plans.nightly import new_warehouse, run_nightly
    t = InputTables(spark, folder)
    wh = new_warehouse(spark)
    run_nightly(spark, wh, _table_feeds(t), _bank_now(t), config.DEFAULT_REPORT_DT, lookback=True)
    return _report(wh)


def load_daily_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed file loaded day by day into history and facts; returns the watermarks."""
    from cardwatch.plans.nightly import new_warehouse, run_nightly
    t = InputTables(spark, folder)
    wh = new_warehouse(spark)
    run_nightly(spark, wh, _table_feeds(t), None, with_rules=False)
    return wh.read("meta_watermarks")


# ---------------------------------------------------------------- history dimensions

def _history_over_extracts(spark: SparkSession, extracts: DataFrame, spec: config.HistorySpec,
                           null_safe: bool = False, close_missing: bool = False) -> DataFrame:
    """Merge all extracts of a table, in date order, into an empty history dimension."""
    from cardwatch.operators.history import merge_extracts
    from cardwatch.plans.nightly import new_warehouse, stage
    from cardwatch.sources.tables import extract_dates
    wh, name = new_warehouse(spark), f"dim_{spec.name}"
    wh.create(name)
    staged = stage(wh, f"stg_{spec.name}", extracts, "snapshot_date")
    return wh.replace(name, merge_extracts(wh.read(name), staged, spec, "snapshot_date", null_safe,
                                           extract_dates(extracts) if close_missing else None))


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of clients from every client extract, in date order."""
    return _history_over_extracts(spark, InputTables(spark, folder).client_snapshot, config.CLIENTS)


def scd2_merge_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Client history where a change to or from NULL opens a new version."""
    return _history_over_extracts(spark, InputTables(spark, folder).client_snapshot, config.CLIENTS,
                                  null_safe=True)


def scd2_merge_close_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Client history that closes the version of a client who left the extract."""
    return _history_over_extracts(spark, InputTables(spark, folder).client_snapshot, config.CLIENTS,
                                  close_missing=True)


def scd2_accounts_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of accounts from every account extract, in date order."""
    return _history_over_extracts(spark, InputTables(spark, folder).account_snapshot, config.ACCOUNTS)


def scd2_cards_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of cards from every card extract, in date order."""
    return _history_over_extracts(spark, InputTables(spark, folder).card_snapshot, config.CARDS)


def filter_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions of the client history."""
    return scd2_merge(spark, folder).where(~F.col("deleted_flg"))


def scd2_terminals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of terminals from the daily terminal files, in file-date order."""
    from cardwatch.plans.nightly import merge_terminals, new_warehouse, stage_terminals
    wh = new_warehouse(spark)
    wh.create("dim_terminals")
    merge_terminals(wh, stage_terminals(wh, InputTables(spark, folder).terminal_feed))
    return wh.read("dim_terminals")


def load_bank_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The three bank histories over all extracts in date order, tagged by dimension."""
    from cardwatch.plans import nightly
    t = InputTables(spark, folder)
    wh = nightly.new_warehouse(spark)
    wh.create("dim_clients", "dim_accounts", "dim_cards", "meta_watermarks")
    nightly.load_bank_dimensions(wh, {"clients": t.client_snapshot, "accounts": t.account_snapshot, "cards": t.card_snapshot}, "snapshot_date")
    parts = [("clients", "dim_clients", "client_id"), ("accounts", "dim_accounts", "account_num"),
             ("cards", "dim_cards", "cards_num")]
    out = None
    for tag, name, key in parts:
        part = wh.read(name).select(F.lit(tag).alias("dim"), F.col(key).alias("bkey"),
                                    "effective_from", "effective_to", "deleted_flg")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- facts, sinks and watermarks

def fact_append_new(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent load of every transaction file into the transaction facts."""
    from cardwatch.plans.nightly import load_transactions, new_warehouse, stage_transactions
    wh = new_warehouse(spark)
    wh.create("fact_transactions")
    load_transactions(wh, stage_transactions(wh, InputTables(spark, folder).txn_feed))
    return wh.read("fact_transactions").select(*config.TRANSACTION_MAPPING.values())


def fact_blacklist_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent load of every blacklist file into the blacklist facts."""
    from cardwatch.plans.nightly import load_blacklist, new_warehouse, stage_blacklist
    wh = new_warehouse(spark)
    wh.create("fact_blacklist")
    load_blacklist(wh, stage_blacklist(wh, InputTables(spark, folder).blacklist_feed))
    return wh.read("fact_blacklist").select("passport_num", "entry_dt")


def _files_in_order(feed: DataFrame) -> list:
    """(business_date, file name) of a feed's files, oldest first."""
    rows = feed.select("source_file").distinct().select(
        date_from_name(F.col("source_file")).alias("d"), "source_file").orderBy("d").collect()
    return [(r["d"], r["source_file"]) for r in rows]


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction file's typed rows appended by column name; an empty batch adds nothing."""
    from cardwatch.plans.nightly import new_warehouse
    feed = InputTables(spark, folder).txn_feed
    wh = new_warehouse(spark)
    wh.create("sink_transactions")
    typed = feed.select(*[F.col(s).alias(d) for s, d in config.TRANSACTION_MAPPING.items()],
                        "source_file").withColumn("amt", clean_amount("amt"))
    wh.append("sink_transactions", typed.limit(0), skip_empty=True)
    for _, name in _files_in_order(feed):
        batch = typed.where(F.col("source_file") == name).drop("source_file")
        # Columns are bound by name, whatever order the batch has them in.
        wh.append("sink_transactions", batch.select(*reversed(batch.columns)), skip_empty=True)
    return wh.read("sink_transactions")


def sink_staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction staging table after refilling it with each file in turn."""
    from cardwatch.operators.prepare import validated_transactions
    from cardwatch.plans.nightly import new_warehouse
    feed = InputTables(spark, folder).txn_feed
    wh = new_warehouse(spark)
    wh.create("stg_transactions")
    for _, name in _files_in_order(feed):
        wh.replace("stg_transactions", validated_transactions(feed.where(F.col("source_file") == name)))
    return wh.read("stg_transactions")


def sink_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report after appending all rules' hits twice, on two run dates: the second adds nothing."""
    from cardwatch.plans.nightly import new_warehouse
    from cardwatch.plans.backlog import rows_to_add
    wh = new_warehouse(spark)
    wh.create("rep_fraud")
    hits = fraud_report_all_rules(spark, folder).withColumn("judged", F.lit(1)).checkpoint()
    for run_date in (config.DEFAULT_REPORT_DT, config.DEFAULT_REPORT_DT + _dt.timedelta(days=1)):
        wh.append("rep_fraud", rows_to_add(hits, wh.read("rep_fraud"), run_date, None))
    return _report(wh)


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions watermark after each file's facts are stored, file by file."""
    from cardwatch.plans.nightly import load_transactions, new_warehouse, stage_transactions
    from cardwatch.plans.warehouse import advance_watermark
    feed = InputTables(spark, folder).txn_feed
    wh = new_warehouse(spark)
    wh.create("fact_transactions", "meta_watermarks")
    steps = []
    for step, (d, name) in enumerate(_files_in_order(feed), start=1):
        load_transactions(wh, stage_transactions(wh, feed.where(F.col("source_file") == name)))
        wh.replace("meta_watermarks", advance_watermark(wh.read("meta_watermarks"),
                                                        config.FEED_TRANSACTIONS, d))
        steps.append((step, d, wh.watermark(config.FEED_TRANSACTIONS)))
    return small_table(spark, steps, "step bigint, business_date date, max_update_dt timestamp_ntz")


def max_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions watermark after every file is loaded: the latest file date at midnight."""
    feed = InputTables(spark, folder).txn_feed
    latest = feed.agg(F.max(date_from_name(F.col("source_file"))).alias("d"))
    return latest.select(F.lit(config.FEED_TRANSACTIONS).alias("table_name"),
                         midnight("d").alias("max_update_dt"))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bad transaction rows set aside with a reason; good rows go on to staging."""
    from cardwatch.plans.nightly import new_warehouse
    feed = InputTables(spark, folder).txn_feed
    wh = new_warehouse(spark)
    wh.create("quarantine_transactions")
    wh.append("quarantine_transactions", prepare.quarantine_rows(feed))
    quarantined = wh.read("quarantine_transactions")
    wh.replace("stg_transactions", prepare.validated_transactions(prepare.good_rows(feed, quarantined)))
    return quarantined


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per transactions file: rows, rows dated before the file's date, and the largest delay in days.

    The nightly rules report only transactions at or after the file's date, so
    late rows are loaded but never reported as fraud on their own; this shows
    how many there are.
    """
    feed = InputTables(spark, folder).txn_feed
    d = feed.select(date_from_name(F.col("source_file")).alias("business_date"),
                    F.to_date("transaction_date").alias("_own"))
    late = F.col("_own") < F.col("business_date")
    return d.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("business_date", "_own"))), F.lit(0))
        .cast("int").alias("max_days_late"))
