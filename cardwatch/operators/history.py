"""Type 2 history dimensions and insert-if-absent fact loads.

A history dimension keeps every version of a key with ``effective_from``,
``effective_to`` and ``deleted_flg`` (true once a version is superseded).
A merge touches only the current versions: closed versions never change, so
they pass through without a shuffle.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import fail
from cardwatch.session import small_table

HISTORY_COLUMNS = ("effective_from", "effective_to", "deleted_flg")


def _differs(a: Column, b: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def changed_keys(held: DataFrame, newest: DataFrame, key: str, compared, null_safe: bool = False):
    """Rows of ``newest`` whose key is in ``held`` and some compared column differs.

    By default a change only to or from NULL does not count; ``null_safe``
    counts it.
    """
    h = held.select(key, *[F.col(c).alias(f"_h_{c}") for c in compared])
    j = newest.join(h, key)
    cond = None
    for c in compared:
        d = _differs(F.col(f"_h_{c}"), F.col(c), null_safe)
        cond = d if cond is None else (cond | d)
    return j.where(cond).select(*newest.columns)


def empty_dimension(spark, spec: config.HistorySpec, types: dict) -> DataFrame:
    """An empty history dimension for ``spec`` with the given column types."""
    cols = ", ".join(f"`{c}` {types[c]}" for c in spec.dim_columns)
    schema = f"{cols}, effective_from date, effective_to date, deleted_flg boolean"
    return small_table(spark, [], schema)


def merge_extracts(dim: DataFrame, extracts: DataFrame, spec: config.HistorySpec, day_col: str,
                   null_safe: bool = False, close_missing: list | None = None, skip_older: bool = False) -> DataFrame:
    """Merge any number of extracts into a type 2 history dimension; returns the whole new dimension.

    ``day_col`` orders the extracts. Each key's current version and its extract rows meet in one
    shuffle and are folded in that order, so a backlog costs no more jobs than a single extract.
    Per extract row: a key without a current version opens one from its change date (1800-01-01 if
    unknown); a key whose compared columns differ (both sides non-NULL, or also to/from NULL with
    ``null_safe``) has its current version closed at the change date and a new one opened from it;
    anything else changes nothing.

    ``close_missing`` lists the days of all extracts: a current key absent from one of them is closed
    at that day, and a key that comes back opens from the day of its extract. A NULL key, a key with
    two different rows in one extract, a change without a change date, or one dated before the version
    it closes, stops the job; with ``skip_older`` such older changes are passed over, as when files
    that the history already holds are read again.
    """
    key, compared = spec.dim_key, spec.compared
    names = {dst: src for src, dst in spec.mapping.items()}
    change = F.to_date(F.col(spec.change_col))
    rows = extracts.select(
        F.when(F.col(names[key]).isNull(), fail(f"{spec.name}: NULL key")).otherwise(F.col(names[key])).alias(key),
        _event("row", F.col(day_col), F.struct(*[F.col(names[c]).alias(c) for c in compared]), change))
    closed, current = dim.where(F.col("deleted_flg")), dim.where(~F.col("deleted_flg"))
    no_values = F.lit(None).cast(rows.schema["event"].dataType["values"].dataType)
    events = rows.unionByName(current.select(
        key, _event("held", F.lit(None), F.struct(*compared), F.col("effective_from"))))
    if close_missing is not None:
        events = events.unionByName(closed.select(key).distinct().select(
            key, _event("closed", F.lit(None), no_values, F.lit(None))))
    gathered = events.groupBy(key).agg(F.collect_set("event").alias("events"))

    days = F.transform(F.filter("events", lambda e: e["kind"] == "row"), lambda e: e["day"])
    checked = F.when(F.size(F.array_distinct(days)) < F.size(days),
                     fail(f"{spec.name}: one key carries two different rows")).otherwise(F.col("events"))
    if close_missing is not None:
        every = F.array(*[F.lit(d) for d in close_missing]).cast("array<date>")
        checked = F.concat(checked, F.transform(F.array_except(every, days), lambda d: _event("absent", d, no_values, F.lit(None))))
    history = _fold(F.sort_array(checked), no_values, spec, null_safe, close_missing is not None, skip_older)
    merged = gathered.select(key, F.explode(history).alias("_v")).select(
        key, "_v.values.*", F.col("_v.start").alias("effective_from"), F.coalesce("_v.end", F.lit(config.OPEN_END)).alias("effective_to"),
        F.col("_v.end").isNotNull().alias("deleted_flg"))
    columns = spec.dim_columns + list(HISTORY_COLUMNS)
    return closed.select(*columns).unionByName(merged.select(*columns))


def _event(kind: str, day: Column, values: Column, date: Column) -> Column:
    # What the history holds has no day and so comes before all extracts.
    return F.struct(day.cast("date").alias("day"), F.lit(kind).alias("kind"), values.alias("values"), date.cast("date").alias("date")).alias("event")


def _fold(events: Column, no_values: Column, spec: config.HistorySpec, null_safe: bool, close_missing: bool, skip_older: bool) -> Column:
    """Versions of one key (values, start, end; the current one has no end) after its events in order."""
    def version(values: Column, start: Column, end: Column) -> Column:
        return F.struct(values.alias("values"), start.cast("date").alias("start"), end.cast("date").alias("end"))

    nothing = F.lit(None)
    none = F.when(F.lit(False), version(no_values, nothing, nothing))

    def step(state: Column, event: Column) -> Column:
        held, closed, kind, date = state["current"], state["closed"], event["kind"], event["date"]
        differs = reduce(or_, [_differs(held["values"][c], event["values"][c], null_safe) for c in spec.compared])
        if skip_older:
            differs = differs & (date >= held["start"])
        changed = (kind == "row") & held.isNotNull() & differs
        at = (F.when(date.isNull(), fail(f"{spec.name}: change without a change date"))
              .when(date < held["start"], fail(f"{spec.name}: change dated before its version")).otherwise(date))
        start = F.coalesce(date, F.lit(config.UNKNOWN_START))
        if close_missing:
            start = F.when(F.size(closed) > 0, event["day"]).otherwise(start)
        current = (F.when(kind == "held", version(event["values"], date, nothing))
                   .when(kind == "absent", none)
                   .when((kind == "row") & held.isNull(), version(event["values"], start, nothing))
                   .when(changed, version(event["values"], at, nothing)).otherwise(held))
        ended = (F.when(kind == "closed", F.array(none))
                 .when((kind == "absent") & held.isNotNull(), F.array(version(held["values"], held["start"], event["day"])))
                 .when(changed, F.array(version(held["values"], held["start"], at))))
        return F.struct(F.when(ended.isNull(), closed).otherwise(F.concat(closed, ended)).alias("closed"), current.alias("current"))

    start = F.struct(F.filter(F.array(none), lambda v: v.isNotNull()).alias("closed"), none.alias("current"))
    versions = F.aggregate(events, start, step, lambda state: F.concat(state["closed"], F.array(state["current"])))
    return F.filter(versions, lambda v: v.isNotNull())


def scd2_merge(dim: DataFrame, extract: DataFrame, spec: config.HistorySpec, null_safe: bool = False,
               close_missing: bool = False, snapshot_date: _dt.date | None = None) -> DataFrame:
    """Merge one extract, taken on ``snapshot_date``, into a type 2 history dimension (see :func:`merge_extracts`)."""
    day = snapshot_date or config.UNKNOWN_START
    return merge_extracts(dim, extract.withColumn("_extract_day", F.lit(day)), spec, "_extract_day", null_safe, [day] if close_missing else None)


def insert_if_absent(facts: DataFrame, batch: DataFrame, key, columns, more: tuple = (), near: Column | None = None) -> DataFrame:
    """Rows of ``batch`` to append to ``facts``: those equal to no fact in all ``columns``.

    The columns ``more`` are returned as well but not compared. NULLs count as equal. A key already holding a different row stops the job.
    ``near`` tells which facts can equal a row of the batch at all, such as those of its days; only the keys of the others are read.
    Facts are first narrowed to the batch's keys. A small batch is broadcast for
    that, so the fact table is scanned but not shuffled.
    """
    keys = list(key) if isinstance(key, (list, tuple)) else [key]
    values = [c for c in columns if c not in keys]
    if not values:
        held = facts.select(*[F.col(c).alias(f"_held_{c}") for c in keys])
        return batch.select(*columns, *more).join(held, [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in keys], "left_anti")
    held = facts.where(F.lit(True) if near is None else near).select(*keys, F.struct(*values).alias("_old"), F.lit(True).alias("_held"))
    if near is not None:
        nothing = F.lit(None).cast(held.schema["_old"].dataType).alias("_old")
        held = held.unionByName(facts.where(~near).select(*keys, nothing, F.lit(True).alias("_held")))
    existing = held.join(batch.select(*keys), keys, "left_semi")
    cand = batch.select(*columns, *more).withColumn("_new", F.struct(*values))
    j = cand.join(existing, keys, "left")
    checked = (F.when(F.col("_held").isNull(), F.lit(True))
               .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit(False))
               .otherwise(fail("fact key already holds a different row")))
    return j.where(checked).select(*columns, *more)
