"""Column expressions used across the warehouse.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row. Where a check would name a parsed
value twice, ``coalesce`` takes its place, so that each text is parsed once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch import config


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fail(message: str) -> Column:
    """An expression that stops the job with ``message`` when it is evaluated."""
    return F.raise_error(F.lit(message))


def cleaned_amount_text(col) -> Column:
    """Amount text with commas turned into dots and every other non-digit, non-dot removed.

    ``'1 234,56'`` becomes ``'1234.56'``, ``'-50,00'`` becomes ``'50.00'``.
    """
    return F.regexp_replace(F.translate(_c(col), ",", "."), r"[^0-9.]", "")


def parsed_amount(col) -> Column:
    """Cleaned amount as ``decimal(18,2)``; NULL when the text is empty or not a number."""
    return cleaned_amount_text(col).try_cast(config.AMOUNT_TYPE)


def clean_amount(col, on_error: str = "raise") -> Column:
    """Cleaned amount as ``decimal(18,2)``.

    With ``on_error='raise'`` an amount that is missing, empty after cleaning or
    not a number stops the job; with ``on_error='null'`` it becomes NULL.
    """
    value = parsed_amount(col)
    if on_error == "null":
        return value
    return F.coalesce(value, fail("amount does not parse as a decimal number"))


def file_name(path) -> Column:
    """Last element of a file path or URI."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def date_from_name(name, strict: bool = True) -> Column:
    """Business date written as DDMMYYYY in a file name: the first run of eight digits.

    With ``strict`` a name without such a run, or with an impossible date such as
    31022026, stops the job.
    """
    parsed = F.try_to_date(F.regexp_extract(_c(name), config.FILE_DATE_PATTERN, 1), config.FILE_DATE_FORMAT)
    if not strict:
        return parsed
    return F.coalesce(parsed, fail("file name carries no valid DDMMYYYY date"))


def card_key(col) -> Column:
    """Card number without leading and trailing spaces, the join key of cards."""
    return F.trim(_c(col))


def full_name(last="last_name", first="first_name", patronymic="patronymic") -> Column:
    """Full name as the report writes it: parts joined by single spaces, a NULL part empty.

    Separators stay even around an empty part, so a missing patronymic leaves a
    trailing space. The result is never NULL.
    """
    return F.concat_ws(" ", *[F.coalesce(_c(p), F.lit("")) for p in (last, first, patronymic)])


def effective_date(col) -> Column:
    """Date part of a change time, or 1800-01-01 when the time is unknown."""
    return F.coalesce(F.to_date(_c(col)), F.lit(config.UNKNOWN_START))


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Independent of the session time zone, so distances between two rows are exact.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"),
                            _c(col))


def abs_seconds_between(a, b) -> Column:
    """Absolute distance of two timestamps in seconds, fractions included."""
    return F.abs(epoch_micros(b) - epoch_micros(a)) / F.lit(1_000_000.0)


def within_seconds(earlier, later, seconds: int) -> Column:
    """True when ``later`` is at most ``seconds`` after ``earlier``, the bound included."""
    return (epoch_micros(later) - epoch_micros(earlier)) <= F.lit(seconds * 1_000_000)


def midnight(date_col) -> Column:
    """A date as the timestamp of its first instant, without time zone."""
    return _c(date_col).cast("timestamp_ntz")


def reached(date_col, ts_col) -> Column:
    """True when a date has been reached at an instant: the date as midnight <= the instant.

    A contract or passport is invalid from the first instant of its end day;
    a NULL date never matches.
    """
    return midnight(date_col) <= _c(ts_col)


def passed(date_col, ts_col) -> Column:
    """True when an instant falls on a day strictly after the date (valid through the end day)."""
    return F.to_date(_c(ts_col)) > _c(date_col)


def is_reject(col) -> Column:
    """1 for an operation result of exactly 'REJECT', 0 for anything else, NULL included."""
    return F.when(_c(col) == config.RESULT_REJECT, 1).otherwise(0)


def is_success(col) -> Column:
    return F.coalesce(_c(col) == config.RESULT_SUCCESS, F.lit(False))


def too_long(col, limit: int) -> Column:
    """True when a text exceeds ``limit`` characters (spaces count)."""
    return F.coalesce(F.char_length(_c(col)) > limit, F.lit(False))
