"""Per-key time-ordered operators, split by time so that no key lands in one task.

The rules look at each card's (or each person's) transactions in time order.
A plain window partitioned by card would send a corporate card that carries a
large share of all rows to a single task. Instead, rows are cut into time
slices per key, and each window runs per (key, slice):

* Operators that need the whole history before a row (positions, previous
  and next row) combine the per-slice window with a small per-(key, slice)
  summary table: row counts give each slice its offset, and the last row of
  the previous slice (first row of the next) bridges the slice edge.
* Operators that only look a bounded time ahead or back (chains within 20
  minutes, partners within an hour) copy the rows near a slice edge into the
  neighbour slice that needs them as context. The copy is bounded by the
  look-ahead, never by the number of rows of a key.

Every window is partitioned by (key, slice); the hash partitioning on those
columns is reused by every later window, so each operator shuffles its input once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import epoch_micros, is_reject, is_success

MICROS = 1_000_000


def _floor_div(col: Column, divisor: int) -> Column:
    # Exact floor division of a long by a positive constant.
    return ((col - F.pmod(col, F.lit(divisor))) / F.lit(divisor)).cast("long")


def spread(df: DataFrame, *keys: str, mb: int = 16) -> DataFrame:
    """Deal rows out by ``keys`` into more partitions than the session's where the input calls for it.

    One partition is meant for each ``mb`` MB of the files behind ``df``, so that a task has as many
    rows to sort whether the tables are small or large.
    """
    spark = df.sparkSession
    path, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
    files = [path(spark._jvm.java.net.URI(file)) for file in df.inputFiles()]
    size = sum(file.getFileSystem(conf).getFileStatus(file).getLen() for file in files)
    wanted = size // (mb * 1_000_000)
    return df.repartition(wanted, *keys) if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else df


def with_slices(df: DataFrame, ts: str, slice_seconds: int, before_seconds: int = 0,
                after_seconds: int = 0) -> DataFrame:
    """Add ``_e`` (epoch micros), ``_home`` (own slice) and ``_slice``, one row per slice needing it.

    A row whose own time slice holds rows that look up to ``before_seconds``
    back or ``after_seconds`` ahead is copied into every slice that needs it;
    ``_is_home`` tells the original from the copies.
    """
    s = slice_seconds * MICROS
    e = epoch_micros(ts)
    d = df.withColumn("_e", e).withColumn("_home", _floor_div(F.col("_e"), s))
    if before_seconds == 0 and after_seconds == 0:
        return d.withColumn("_slice", F.col("_home")).withColumn("_is_home", F.lit(True))
    lo = _floor_div(F.col("_e") - F.lit(after_seconds * MICROS), s)
    hi = _floor_div(F.col("_e") + F.lit(before_seconds * MICROS), s)
    return (d.withColumn("_slice", F.explode(F.sequence(lo, hi)))
            .withColumn("_is_home", F.col("_slice") == F.col("_home")))


def ordered_positions(df: DataFrame, key: str, ts: str, tie: str,
                      tuning: config.Tuning = config.DEFAULT_TUNING) -> DataFrame:
    """Add each row's place in its key's time order (ties broken by ``tie``).

    Adds ``rn`` (1-based position), ``prev_ts``/``prev_tie`` (the row before)
    and ``next_ts``/``next_tie`` (the row after); NULL at the ends.
    """
    d = with_slices(df, ts, tuning.slice_seconds).drop("_is_home").withColumn("_slice", F.col("_home"))
    row = F.struct(F.col("_e").alias("e"), F.col(ts).alias("ts"), F.col(tie).alias("tie"))
    summary = d.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min(row).alias("_first"),
                                           F.max(row).alias("_last"))
    ws = Window.partitionBy(key).orderBy("_slice")
    summary = summary.select(
        key, "_slice",
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lag("_last").over(ws).alias("_prev_last"),
        F.lead("_first").over(ws).alias("_next_first"))
    summary = summary.withColumnsRenamed({key: "_of_key", "_slice": "_of_slice"})
    joined = d.join(summary, F.col(key).eqNullSafe(F.col("_of_key")) & F.col("_slice").eqNullSafe(F.col("_of_slice"))) \
        .drop("_of_key", "_of_slice")
    w = Window.partitionBy(key, "_slice").orderBy("_e", tie)
    cur = F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"))
    prev = F.coalesce(F.lag(cur).over(w), F.col("_prev_last").dropFields("e"))
    nxt = F.coalesce(F.lead(cur).over(w), F.col("_next_first").dropFields("e"))
    out = (joined.withColumn("rn", F.row_number().over(w) + F.col("_offset"))
           .withColumn("_prev", prev).withColumn("_next", nxt))
    return (out.withColumn("prev_ts", F.col("_prev.ts")).withColumn("prev_tie", F.col("_prev.tie"))
            .withColumn("next_ts", F.col("_next.ts")).withColumn("next_tie", F.col("_next.tie"))
            .drop("_prev", "_next", "_offset", "_prev_last", "_next_first", "_e", "_home", "_slice"))


def latest_per_key(df: DataFrame, key: str, ts: str, tie: str, cols=()) -> DataFrame:
    """Top one per group: the row with the latest ``ts`` of each key, ties to the larger ``tie``.

    An aggregation, not a window, so it combines map-side and a hot key costs
    one row per task.
    """
    best = F.max(F.struct(ts, tie, *cols)).alias("_b")
    return df.groupBy(key).agg(best).select(key, "_b.*")


# ---------------------------------------------------------------- chains

def chain_context(txns: DataFrame, key: str = "card_key", ts: str = "transaction_date",
                  tie: str = "transaction_id", amount: str = "amt", result: str = "oper_result",
                  window_seconds: int = config.CHAIN_WINDOW_SECONDS,
                  tuning: config.Tuning = config.DEFAULT_TUNING) -> DataFrame:
    """Rows of each (key, slice) with what chain detection needs.

    Each slice holds its own rows and the rows up to ``window_seconds`` past its
    end, since a chain starting in the slice may run into the next one. Adds
    ``_pos`` (position within the slice's rows), ``_run`` (a new run starts
    whenever the amount is not strictly below the previous one), ``_rej``
    (running count of rejects), ``_peer_lo``/``_peer_hi`` (first and last
    position sharing this row's time), and ``_is_home``.
    """
    d = spread(with_slices(txns, ts, tuning.slice_seconds, after_seconds=window_seconds), key, "_slice")
    w = Window.partitionBy(key, "_slice").orderBy("_e", tie)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy(key, "_slice").orderBy("_e").rangeBetween(0, 0)
    falling = F.coalesce(F.col(amount) < F.lag(amount).over(w), F.lit(False))
    return (d.withColumn("_pos", F.row_number().over(w))
            .withColumn("_run", F.sum(F.when(falling, 0).otherwise(1)).over(running))
            .withColumn("_isrej", is_reject(result))
            .withColumn("_rej", F.sum("_isrej").over(running))
            .withColumn("_peer_lo", F.min("_pos").over(peers))
            .withColumn("_peer_hi", F.max("_pos").over(peers)))


def chain_reach(ctx: DataFrame, key: str = "card_key", ts: str = "transaction_date",
                tie: str = "transaction_id", result: str = "oper_result",
                window_seconds: int = config.CHAIN_WINDOW_SECONDS) -> DataFrame:
    """For every row of a chain context: the furthest success it can chain to.

    Within one run and ``window_seconds`` of the start, every row after the
    start continues the chain, so the longest chain ending in a success ends at
    ``_far`` (a struct of position, running rejects, tie, time, peer end).
    """
    frame = (Window.partitionBy(key, "_slice", "_run").orderBy("_e")
             .rangeBetween(0, window_seconds * MICROS))
    success_row = F.when(is_success(result), F.struct(
        F.col("_pos").alias("pos"), F.col("_rej").alias("rej"), F.col(tie).alias("tie"),
        F.col(ts).alias("ts"), F.col("_peer_hi").alias("peer_hi")))
    return ctx.withColumn("_far", F.max(success_row).over(frame))


def qualifying_chains(txns: DataFrame, key: str = "card_key", ts: str = "transaction_date",
                      tie: str = "transaction_id", amount: str = "amt", result: str = "oper_result",
                      window_seconds: int = config.CHAIN_WINDOW_SECONDS,
                      min_length: int = config.CHAIN_MIN_LENGTH,
                      min_rejects: int = config.CHAIN_MIN_REJECTS,
                      tuning: config.Tuning = config.DEFAULT_TUNING) -> DataFrame:
    """Chain context rows with ``_end`` set on each start that has a qualifying chain.

    Rows of slices without enough rejects are left out.

    A chain qualifies with at least ``min_length`` rows, ``min_rejects`` rejects
    and a final success. Both counts only grow along a run, so the furthest
    success decides: when it fails the thresholds, every shorter chain fails too.
    ``_end`` is that struct for home rows whose chain qualifies, NULL otherwise.
    """
    ctx = chain_context(txns, key, ts, tie, amount, result, window_seconds, tuning)
    # Most slices have too few rejects for any chain and need no further sorting.
    enough = F.sum("_isrej").over(Window.partitionBy(key, "_slice"))
    ctx = ctx.withColumn("_all_rej", enough).where(F.col("_all_rej") >= min_rejects).drop("_all_rej")
    ctx = chain_reach(ctx, key, ts, tie, result, window_seconds)
    far = F.col("_far")
    length = far["pos"] - F.col("_pos") + 1
    rejects = far["rej"] - F.col("_rej") + F.col("_isrej")
    ok = (F.col("_is_home") & far.isNotNull() & (far["pos"] >= F.col("_pos"))
          & (length >= min_length) & (rejects >= min_rejects))
    return (ctx.withColumn("_end", F.when(ok, far))
            .withColumn("_length", F.when(ok, length).cast("long"))
            .withColumn("_rejects", F.when(ok, rejects).cast("long")))


def _where_chains(chains: DataFrame, key: str) -> DataFrame:
    # Rows of the slices in which some chain qualifies, all that flags and intervals can concern.
    return chains.withColumn("_any", F.max(F.col("_end")["pos"]).over(Window.partitionBy(key, "_slice"))).where(
        F.col("_any").isNotNull()).drop("_any")


def flagged_chain_rows(chains: DataFrame, key: str = "card_key", ts: str = "transaction_date",
                       tie: str = "transaction_id") -> DataFrame:
    """Transactions flagged by qualifying chains: each chain's final success and its rejects.

    A reject is inside some qualifying chain when a start at or before it has
    its end at or after it (chains are contiguous), which is a running maximum.
    Returns one row per flagged transaction: key, tie, ts.
    """
    chains = _where_chains(chains, key)
    w = (Window.partitionBy(key, "_slice").orderBy("_pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    covered = F.max(F.col("_end")["pos"]).over(w)
    rejects = (chains.withColumn("_cover", covered)
               .where((F.col("_isrej") == 1) & (F.col("_cover") >= F.col("_pos")))
               .select(key, tie, ts))
    ends = chains.where(F.col("_end").isNotNull()).select(
        key, F.col("_end")["tie"].alias(tie), F.col("_end")["ts"].alias(ts))
    return rejects.unionByName(ends).dropDuplicates([key, tie])


def chain_starts(chains: DataFrame, key: str = "card_key", tie: str = "transaction_id") -> DataFrame:
    """One row per start with a qualifying chain, describing its longest one."""
    return chains.where(F.col("_end").isNotNull()).select(
        F.col(key).alias("card_key"), F.col(tie).alias("start_id"),
        F.col("_end")["tie"].alias("end_id"), F.col("_length").alias("chain_length"),
        F.col("_rejects").alias("reject_count"))


def chains_listed(txns: DataFrame, key: str = "card_key", ts: str = "transaction_date",
                  tie: str = "transaction_id", amount: str = "amt", result: str = "oper_result",
                  window_seconds: int = config.CHAIN_WINDOW_SECONDS,
                  tuning: config.Tuning = config.DEFAULT_TUNING) -> DataFrame:
    """Every chain (start, end) with its length and reject count.

    The chains from a row are its run's rows from there on within the window, so a window
    function gathers them: each list is as long as the chains that it stands for.
    """
    ctx = chain_context(txns, key, ts, tie, amount, result, window_seconds, tuning)
    frame = (Window.partitionBy(key, "_slice", "_run").orderBy("_e")
             .rangeBetween(0, window_seconds * MICROS))
    row = F.struct(F.col("_pos").alias("pos"), F.col(tie).alias("tie"), F.col("_rej").alias("rej"))
    chains = ctx.withColumn("_ends", F.collect_list(row).over(frame)).where("_is_home").select(
        key, tie, "_pos", "_rej", "_isrej", F.explode("_ends").alias("_end")).where(F.col("_end")["pos"] >= F.col("_pos"))
    return chains.select(
        F.col(key).alias("card_key"), F.col(tie).alias("start_id"), F.col("_end")["tie"].alias("end_id"),
        (F.col("_end")["pos"] - F.col("_pos") + 1).cast("long").alias("chain_length"),
        (F.col("_end")["rej"] - F.col("_rej") + F.col("_isrej")).cast("long").alias("reject_count"))


def chain_interval_rows(txns: DataFrame, key: str = "card_key", ts: str = "transaction_date",
                        tie: str = "transaction_id", amount: str = "amt",
                        result: str = "oper_result",
                        window_seconds: int = config.CHAIN_WINDOW_SECONDS,
                        min_length: int = config.CHAIN_MIN_LENGTH,
                        min_rejects: int = config.CHAIN_MIN_REJECTS,
                        tuning: config.Tuning = config.DEFAULT_TUNING) -> DataFrame:
    """Transactions of a card inside each qualifying interval [start time, end time], ends included.

    Rows sharing the start's or the end's time belong to the interval too. Each row gathers the
    qualifying starts up to the window before it and keeps those whose chain ends at its time or later.
    """
    chains = _where_chains(qualifying_chains(txns, key, ts, tie, amount, result, window_seconds,
                                             min_length, min_rejects, tuning), key)
    by_time = Window.partitionBy(key, "_slice").orderBy("_e")
    # Only rows up to the end of some interval gather starts, however busy the card is otherwise.
    last = F.max(F.col("_end")["peer_hi"]).over(by_time.rangeBetween(Window.unboundedPreceding, 0))
    chains = chains.withColumn("_last", last).where(F.col("_pos") <= F.col("_last"))
    frame = by_time.rangeBetween(-window_seconds * MICROS, 0)
    start = F.when(F.col("_end").isNotNull(), F.struct(F.col(tie).alias("tie"), F.col("_end")["peer_hi"].alias("last")))
    inside = chains.withColumn("_starts", F.collect_list(start).over(frame)).select(
        key, tie, "_pos", F.explode("_starts").alias("_start")).where(F.col("_pos") <= F.col("_start")["last"])
    return inside.select(F.col(key).alias("card_key"), F.col("_start")["tie"].alias("start_id"), F.col(tie).alias("transaction_id"))


# ---------------------------------------------------------------- partners in a time band

def band_partners(rows: DataFrame, key: str, ts: str, group: str,
                  window_seconds: int = config.CITY_WINDOW_SECONDS,
                  tuning: config.Tuning = config.DEFAULT_TUNING) -> DataFrame:
    """Count, for each row, the rows of the same key within ``window_seconds`` in another group.

    Used for "one person in two cities within an hour": key = passport, group =
    city. The count is (rows of the key in the band) - (rows of the key and the
    same group in the band); each is a difference of two running counts, so the
    cost is linear in the rows of a slice, never quadratic in a busy key.
    Rows must have non-NULL key, ts and group. Returns the home rows with ``partners``.
    """
    d = with_slices(rows, ts, tuning.slice_seconds, before_seconds=window_seconds,
                    after_seconds=window_seconds)
    band = window_seconds * MICROS

    def band_count(*parts):
        w = Window.partitionBy(*parts).orderBy("_e")
        upto = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, band))
        before = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, -band - 1))
        return upto - before

    return (d.withColumn("_all", band_count(key, "_slice"))
            .withColumn("_same", band_count(key, "_slice", group))
            .where("_is_home")
            .withColumn("partners", (F.col("_all") - F.col("_same")).cast("long"))
            .drop("_all", "_same", "_e", "_home", "_slice", "_is_home"))


def global_rank(df: DataFrame, ts: str, out: str, slice_seconds: int = 86400) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a strictly earlier ``ts`` (ties share a rank).

    Rows are ranked inside day slices; each slice's offset is the row count of
    the slices before it, taken from a table with one row per slice, so no
    single task ever sees all rows.
    """
    s = slice_seconds * MICROS
    d = df.withColumn("_e", epoch_micros(ts)).withColumn(
        "_slice", F.coalesce(_floor_div(F.col("_e"), s), F.lit(-(2 ** 62))))
    counts = d.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_slice").orderBy("_e")
    return (d.join(offsets, "_slice").withColumn(out, (F.rank().over(w) + F.col("_offset")).cast("long"))
            .drop("_e", "_slice", "_offset"))
