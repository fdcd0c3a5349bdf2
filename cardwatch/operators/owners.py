"""Enrichment joins: who owns a card, where a terminal stands, which passports are listed.

The joins follow the chain transaction -> card (by trimmed number) -> account
-> client. The bank tables are joined to each other first, so the large
transaction table is shuffled once, against one owner lookup keyed by
``card_key``. Join algorithms are left to adaptive execution: a side that turns
out small at run time is broadcast, anything else is a sort-merge join, and a
hot card key (a corporate card) is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import card_key, date_from_name, full_name
from cardwatch.operators.keys import one_row_per_key


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Owner of each card through its account and the account's client.

    Inputs carry the bank's column names (cards: card_num, account; accounts:
    account, valid_to, client; clients: client_id, names, passport_num,
    passport_valid_to, phone). Cards without the whole chain drop out; two cards
    that trim to one key both stay.
    """
    c = cards.select(card_key("card_num").alias("card_key"), "card_num", "account")
    a = accounts.select("account", "valid_to", F.col("client").alias("client_id"))
    cl = clients.select("client_id", "passport_num", "passport_valid_to",
                        full_name().alias("fio"), "phone")
    return c.join(a, "account").join(cl, "client_id")


def owners_from_dimensions(cards_dim: DataFrame, accounts_dim: DataFrame,
                           clients_dim: DataFrame) -> DataFrame:
    """Card owners from the current versions of the three history dimensions."""
    cur = F.col("deleted_flg") == F.lit(False)
    cards = cards_dim.where(cur).select(F.col("cards_num").alias("card_num"),
                                        F.col("account_num").alias("account"))
    accounts = accounts_dim.where(cur).select(F.col("account_num").alias("account"),
                                              "valid_to", "client")
    clients = clients_dim.where(cur)
    return card_owners(cards, accounts, clients)


def known_card_keys(cards: DataFrame) -> DataFrame:
    """Distinct trimmed card numbers known to the bank."""
    return cards.select(card_key("card_num").alias("card_key")).where(
        F.col("card_key").isNotNull()).distinct()


def current_terminal_rows(terminal_feed: DataFrame) -> DataFrame:
    """Each terminal's row in the latest-dated file that lists it.

    Exact repeats within a file collapse; two different rows for one terminal in
    one file stop the job. Rows without a terminal_id cannot be joined and are skipped.
    """
    values = ["terminal_type", "terminal_city", "terminal_address"]
    per_file = one_row_per_key(
        terminal_feed.where(F.col("terminal_id").isNotNull())
        .withColumn("file_date", date_from_name(F.col("source_file"))),
        ["terminal_id", "file_date"], values, what="terminal file")
    latest = F.max(F.struct("file_date", *values)).alias("_t")
    return per_file.groupBy("terminal_id").agg(latest).select("terminal_id", "_t.*")


def terminal_cities(terminal_feed: DataFrame) -> DataFrame:
    """terminal_id -> terminal_city of its latest file (city may be NULL)."""
    return current_terminal_rows(terminal_feed).select("terminal_id", "terminal_city")


def blacklist_entries(blacklist_feed: DataFrame) -> DataFrame:
    """Distinct (passport, date) entries of the blacklist files."""
    return blacklist_feed.select("passport", "date").distinct()


def client_card_pairs(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                      date_col: str = "snapshot_date") -> DataFrame:
    """Distinct (client_id, card_num) pairs over all extract dates, linked within one date."""
    c = cards.select(date_col, "card_num", "account")
    a = accounts.select(date_col, "account", F.col("client").alias("client_id"))
    cl = clients.select(date_col, "client_id")
    return c.join(a, [date_col, "account"]).join(cl, [date_col, "client_id"]).select(
        "client_id", "card_num").distinct()
