"""The four fraud rules, as functions from warehouse DataFrames to report rows.

Inputs:

* ``txns``: transactions, one row per transaction_id, with the feed's column
  names (transaction_id, transaction_date, amount as text or decimal,
  card_num, oper_type, oper_result, terminal).
* ``owners``: the card owner lookup of :func:`cardwatch.operators.owners.card_owners`
  (card_key, passport_num, passport_valid_to, valid_to, fio, phone).
* ``blacklist``: distinct (passport, date) entries.
* ``cities``: terminal_id -> terminal_city.

Every rule takes ``since`` (report only transactions at or after it) and
``report_dt`` and returns the six report columns. The bank tables are joined
to each other (and to the blacklist) before they meet the transactions, so the
large side is shuffled once per rule.

Three variations hold for all rules:

* Owners and known cards with ``held_from`` and ``held_until`` dates count only
  for transactions from the one date up to, not including, the other.
* With ``by``, a rule runs separately for each value of those columns, which
  transactions, blacklist and cities carry; ``since`` may then be one of them.
* ``also`` adds columns to the report's, such as ``transaction_id`` or the owner's ``client_id``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import card_key, clean_amount, passed, reached
from cardwatch.operators.sequences import (band_partners, flagged_chain_rows,
                                           qualifying_chains)


def report_rows(df: DataFrame, event_type: str, report_dt: _dt.datetime, by=()) -> DataFrame:
    """Project rule hits onto the report's six columns, and those of ``by``."""
    return df.select(
        F.col("transaction_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone",
        F.lit(event_type).alias("event_type"),
        F.lit(report_dt).cast("timestamp_ntz").alias("report_dt"), *by)


def _since(df: DataFrame, since, earlier_seconds: int = 0) -> DataFrame:
    # ``since`` is an instant, a column or None for no bound.
    if since is None:
        return df
    bound = since if isinstance(since, Column) else F.lit(since).cast("timestamp_ntz")
    return df.where(F.col("transaction_date") >= bound - F.expr(f"INTERVAL {earlier_seconds} SECONDS"))


def _with_card(t: DataFrame, held: DataFrame, by=(), how: str = "inner") -> DataFrame:
    # Join on the card's key, and on the time it was held where ``held`` states it.
    dated = "held_from" in held.columns
    held = held.withColumnsRenamed({c: f"_{c}" for c in ("card_key", "held_from", "held_until", *by)})
    match = F.col("card_key") == F.col("_card_key")
    for c in by:
        match = match & (F.col(c) == F.col(f"_{c}"))
    if dated:
        day = F.to_date("transaction_date")
        match = match & (F.col("_held_from") <= day) & (day < F.col("_held_until"))
    return t.join(held, match, how).drop("_card_key", "_held_from", "_held_until", *[f"_{c}" for c in by])


def _keyed(txns: DataFrame, cols=()) -> DataFrame:
    return txns.select("transaction_id", "transaction_date", *cols,
                       card_key("card_num").alias("card_key"))


# ---------------------------------------------------------------- passports

def passport_hits(txns: DataFrame, owners: DataFrame, blacklist: DataFrame,
                  since=config.WATERMARK_SEED, report_dt=config.DEFAULT_REPORT_DT,
                  include_unlisted_expired: bool = False,
                  one_row_per_transaction: bool = False, by=(), also=()) -> DataFrame:
    """Transactions on a blacklisted or expired passport.

    One row per transaction and matching blacklist entry, where the entry date
    or the passport's end date has been reached at the transaction's time.
    Options: ``include_unlisted_expired`` also reports expired passports that
    were never listed; ``one_row_per_transaction`` reports a transaction once
    however many entries match.
    """
    entries = blacklist.select(F.col("passport").alias("passport_num"), F.col("date").alias("entry_dt"), *by)
    listed = owners.join(entries, "passport_num")
    if one_row_per_transaction:
        # The earliest entry decides whether any entry has been reached.
        listed = listed.groupBy(*owners.columns, *by).agg(F.min("entry_dt").alias("entry_dt"))
    t = _since(_keyed(txns, by), since)
    hits = _with_card(t, listed, by).where(
        reached("entry_dt", "transaction_date") | reached("passport_valid_to", "transaction_date"))
    if include_unlisted_expired:
        expired = _with_card(t, owners.where(F.col("passport_valid_to").isNotNull())).where(
            reached("passport_valid_to", "transaction_date"))
        unlisted = expired.join(entries.drop("entry_dt").distinct(), ["passport_num", *by], "left_anti")
        if one_row_per_transaction:
            hits, unlisted = (h.dropDuplicates(["transaction_id", *by]) for h in (hits, unlisted))
        hits = hits.drop("entry_dt").unionByName(unlisted)
    elif one_row_per_transaction:
        hits = hits.dropDuplicates(["transaction_id", *by])
    return report_rows(hits, config.EVENT_PASSPORT, report_dt, (*by, *also))


# ---------------------------------------------------------------- ended contracts

def invalid_contract_hits(txns: DataFrame, owners: DataFrame, since=config.WATERMARK_SEED,
                          report_dt=config.DEFAULT_REPORT_DT,
                          valid_through_last_day: bool = False, by=(), also=()) -> DataFrame:
    """Transactions on or after the end date of the card's account contract.

    By default a contract is invalid from the first instant of its end day;
    ``valid_through_last_day`` keeps it valid through that whole day.
    """
    test = passed if valid_through_last_day else reached
    ended = owners.where(F.col("valid_to").isNotNull())
    hits = _with_card(_since(_keyed(txns, by), since), ended).where(test("valid_to", "transaction_date"))
    return report_rows(hits, config.EVENT_INVALID_CONTRACT, report_dt, (*by, *also))


# ---------------------------------------------------------------- different cities

def located_transactions(txns: DataFrame, owners: DataFrame, cities: DataFrame, by=()) -> DataFrame:
    """Transactions with the owner's passport and the terminal's city; rows lacking either drop."""
    o = owners.where(F.col("passport_num").isNotNull()).drop(
        "card_num", "account", "client_id", "valid_to", "passport_valid_to")
    c = cities.where(F.col("terminal_city").isNotNull()).select(
        F.col("terminal_id").alias("terminal"), "terminal_city", *by)
    return _with_card(_keyed(txns, ["terminal", *by]).join(c, ["terminal", *by]), o)


def different_cities_hits(txns: DataFrame, owners: DataFrame, cities: DataFrame,
                          since=config.WATERMARK_SEED, report_dt=config.DEFAULT_REPORT_DT,
                          window_seconds: int = config.CITY_WINDOW_SECONDS,
                          tuning: config.Tuning = config.DEFAULT_TUNING, by=(), also=()) -> DataFrame:
    """Transactions of one passport holder with another in a different city within the window.

    Partners may be on any card and before ``since``; only the rows at or after
    ``since`` are reported, as distinct report rows. Only the transactions from
    ``since - window`` on can be partners of a reported row, so older ones are
    never read. Names and phones join the hits only, so that not every transaction is sorted with them.
    """
    people = owners.select("card_key", "passport_num", *[c for c in ("held_from", "held_until") if c in owners.columns])
    located = located_transactions(_since(txns, since, window_seconds), people, cities, by)
    kept = [c for c in also if c not in owners.columns]
    rows = located.select(F.struct("passport_num", *by).alias("_person"), "card_key", "transaction_date", "terminal_city", *kept)
    partners = band_partners(rows, "_person", "transaction_date", "terminal_city", window_seconds, tuning)
    hits = _since(partners.where(F.col("partners") >= 1).select("_person.*", "card_key", "transaction_date", *kept), since)
    owned = _with_card(hits, owners, ("passport_num",))
    return report_rows(owned, config.EVENT_DIFFERENT_CITIES, report_dt, (*by, *also)).distinct()


# ---------------------------------------------------------------- amount guessing

def chain_transactions(txns: DataFrame, known_cards: DataFrame, since=config.WATERMARK_SEED,
                       amount_col: str = "amount", by=()) -> DataFrame:
    """Transactions of cards known to the bank, since the watermark, with cleaned amounts.

    ``known_cards`` holds ``card_key`` values; a semi-join keeps each
    transaction once even when two cards trim to one key.
    """
    typed = dict(txns.dtypes)[amount_col].startswith("decimal")
    amt = F.col(amount_col) if typed else clean_amount(amount_col)
    t = _since(txns, since).select(
        "transaction_id", "transaction_date", card_key("card_num").alias("card_key"),
        amt.alias("amt"), "oper_result", *by)
    return _with_card(t, known_cards, how="left_semi")


def guessing_transactions(txns: DataFrame, known_cards: DataFrame, since=config.WATERMARK_SEED,
                          window_seconds: int = config.CHAIN_WINDOW_SECONDS,
                          min_length: int = config.CHAIN_MIN_LENGTH,
                          min_rejects: int = config.CHAIN_MIN_REJECTS,
                          tuning: config.Tuning = config.DEFAULT_TUNING, by=()) -> DataFrame:
    """Transactions flagged as amount guessing: card_key, transaction_id, transaction_date.

    For each start, its longest qualifying chain is taken; its final success
    and its rejects are flagged.
    """
    t = chain_transactions(txns, known_cards, since, by=by)
    t = t.withColumn("_card", F.struct("card_key", *by))
    chains = qualifying_chains(t, key="_card", window_seconds=window_seconds, min_length=min_length,
                               min_rejects=min_rejects, tuning=tuning)
    return flagged_chain_rows(chains, key="_card").select("_card.*", "transaction_id", "transaction_date")


def amount_guessing_hits(txns: DataFrame, owners: DataFrame, known_cards: DataFrame,
                         since=config.WATERMARK_SEED, report_dt=config.DEFAULT_REPORT_DT,
                         window_seconds: int = config.CHAIN_WINDOW_SECONDS,
                         min_length: int = config.CHAIN_MIN_LENGTH,
                         min_rejects: int = config.CHAIN_MIN_REJECTS,
                         tuning: config.Tuning = config.DEFAULT_TUNING, by=(), also=()) -> DataFrame:
    """Amount guessing: falling amounts with enough rejects and a final success in the window.

    One row per flagged transaction and owner.
    """
    flagged = guessing_transactions(txns, known_cards, since, window_seconds, min_length, min_rejects, tuning, by)
    return report_rows(_with_card(flagged, owners), config.EVENT_AMOUNT_GUESSING, report_dt, (*by, *also))


def all_rule_hits(txns: DataFrame, owners: DataFrame, known_cards: DataFrame,
                  blacklist: DataFrame, cities: DataFrame, since=config.WATERMARK_SEED,
                  report_dt=config.DEFAULT_REPORT_DT, city_since=None, chain_since=None,
                  tuning: config.Tuning = config.DEFAULT_TUNING, by=(), also=()) -> DataFrame:
    """Multiset union of the four rules' hits.

    ``city_since`` and ``chain_since`` default to ``since``; a daily run with
    lookback passes earlier values so that pairs and chains crossing midnight
    are seen whole.
    """
    city_since = since if city_since is None else city_since
    chain_since = since if chain_since is None else chain_since
    more = {"by": by, "also": also}
    return (passport_hits(txns, owners, blacklist, since, report_dt, **more)
            .unionByName(invalid_contract_hits(txns, owners, since, report_dt, **more))
            .unionByName(different_cities_hits(txns, owners, cities, city_since, report_dt, tuning=tuning, **more))
            .unionByName(amount_guessing_hits(txns, owners, known_cards, chain_since, report_dt, tuning=tuning, **more)))


def hits_by_rule_and_day(report: DataFrame) -> DataFrame:
    """Daily count of report rows per rule, and of distinct people among them."""
    return report.groupBy("event_type", F.to_date("event_dt").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("passport").alias("people"))
