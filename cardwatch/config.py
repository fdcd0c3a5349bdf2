"""Constants and load specifications of the card-fraud warehouse.

Everything a data team might want to change lives here: sentinel dates, report
labels, rule thresholds, the feed file patterns, the column mappings of the
history and fact loads, and the character limits of the warehouse columns.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Sentinel dates of the history tables: an open version ends on OPEN_END, a
# version whose change time is unknown starts on UNKNOWN_START, and every
# watermark starts at WATERMARK_SEED.
OPEN_END = _dt.date(3000, 1, 1)
UNKNOWN_START = _dt.date(1800, 1, 1)
WATERMARK_SEED = _dt.datetime(1900, 1, 1)

# Default run date written to report_dt.
DEFAULT_REPORT_DT = _dt.datetime(2026, 3, 29)

# Report labels (event_type) of the four fraud rules, as the report must read.
EVENT_PASSPORT = "Заблокированный или просроченный паспорт"
EVENT_INVALID_CONTRACT = "Недействующий договор"
EVENT_DIFFERENT_CITIES = "Операции в разных городах за короткое время"
EVENT_AMOUNT_GUESSING = "Попытка подбора суммы"

# Operation results that carry meaning for the amount-guessing rule (exact case).
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"

# Rule thresholds.
CITY_WINDOW_SECONDS = 3600
CHAIN_WINDOW_SECONDS = 1200
CHAIN_MIN_LENGTH = 4
CHAIN_MIN_REJECTS = 3

# Feed names and the file names they arrive under (full match on the file name).
FEED_TRANSACTIONS = "transactions"
FEED_TERMINALS = "terminals"
FEED_BLACKLIST = "blacklist"
FEED_PATTERNS = {
    FEED_TRANSACTIONS: r"transactions_[0-9]{8}\.txt",
    FEED_BLACKLIST: r"passport_blacklist_[0-9]{8}\.xlsx",
    FEED_TERMINALS: r"terminals_[0-9]{8}\.xlsx",
}
# Order in which one business date's feeds are staged and loaded.
FEED_ORDER = (FEED_TRANSACTIONS, FEED_BLACKLIST, FEED_TERMINALS)

# Staging tables that own a watermark row, in seed order.
WATERMARK_TABLES = ("transactions", "terminals", "blacklist", "clients", "accounts", "cards")

# Business-date pattern inside a file name, and its format.
FILE_DATE_PATTERN = r"([0-9]{8})"
FILE_DATE_FORMAT = "ddMMyyyy"

# Separator of the delimited transaction files.
CSV_SEPARATOR = ";"

# Money type of amounts.
AMOUNT_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class HistorySpec:
    """How a staging table maps onto a type 2 history dimension."""

    name: str
    key: str                     # staging key column
    dim_key: str                 # key column in the dimension
    mapping: dict                # staging column -> dimension column, key included
    change_col: str              # staging column holding the change time

    @property
    def compared(self) -> list:
        """Dimension columns compared to detect a change (all mapped but the key)."""
        return [d for s, d in self.mapping.items() if s != self.key]

    @property
    def dim_columns(self) -> list:
        return list(self.mapping.values())


CLIENTS = HistorySpec(
    name="clients", key="client_id", dim_key="client_id",
    mapping={"client_id": "client_id", "last_name": "last_name", "first_name": "first_name",
             "patronymic": "patronymic", "date_of_birth": "date_of_birth",
             "passport_num": "passport_num", "passport_valid_to": "passport_valid_to",
             "phone": "phone"},
    change_col="update_dt")
ACCOUNTS = HistorySpec(
    name="accounts", key="account", dim_key="account_num",
    mapping={"account": "account_num", "valid_to": "valid_to", "client": "client"},
    change_col="update_dt")
CARDS = HistorySpec(
    name="cards", key="card_num", dim_key="cards_num",
    mapping={"card_num": "cards_num", "account": "account_num"},
    change_col="update_dt")
TERMINALS = HistorySpec(
    name="terminals", key="terminal_id", dim_key="terminal_id",
    mapping={"terminal_id": "terminal_id", "terminal_type": "terminal_type",
             "terminal_city": "terminal_city", "terminal_address": "terminal_address"},
    change_col="date")

# Fact loads: staging column -> fact column.
TRANSACTION_MAPPING = {
    "transaction_id": "trans_id", "transaction_date": "trans_date", "card_num": "card_num",
    "oper_type": "oper_type", "amount": "amt", "oper_result": "oper_result", "terminal": "terminal",
}

# Character limits of the warehouse columns.
TRANSACTION_LIMITS = {"transaction_id": 12, "card_num": 20, "oper_type": 8,
                      "oper_result": 8, "terminal": 5}
BLACKLIST_LIMITS = {"passport": 15}

# The seven value columns of a transaction row, as it arrives in a feed file.
TRANSACTION_COLUMNS = ("transaction_id", "transaction_date", "amount", "card_num",
                       "oper_type", "oper_result", "terminal")

# Report columns.
REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")


@dataclass(frozen=True)
class Tuning:
    """Knobs of the skew-safe sequence operators.

    Rows of one card or one person are split into time slices of
    ``slice_seconds`` so that a single busy key never lands in one task; rows
    near a slice edge are copied into the neighbour slice that needs them.
    """

    slice_seconds: int = 6 * 3600


DEFAULT_TUNING = Tuning()
