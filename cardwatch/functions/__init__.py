"""Scalar column functions of the warehouse (amount cleaning, file dates, names, time)."""

from cardwatch.functions.scalar import (
    abs_seconds_between,
    card_key,
    clean_amount,
    cleaned_amount_text,
    date_from_name,
    effective_date,
    epoch_micros,
    fail,
    file_name,
    full_name,
    is_reject,
    is_success,
    midnight,
    parsed_amount,
    passed,
    reached,
    too_long,
    within_seconds,
)

__all__ = [
    "abs_seconds_between", "card_key", "clean_amount", "cleaned_amount_text", "date_from_name",
    "effective_date", "epoch_micros", "fail", "file_name", "full_name", "is_reject", "is_success",
    "midnight", "parsed_amount", "passed", "reached", "too_long", "within_seconds",
]
