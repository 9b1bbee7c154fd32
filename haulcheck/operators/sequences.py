"""Time-ordered operators that stay balanced when one key holds most of the rows.

A window partitioned by employee or by load puts every row of that key into one
task; a batch actor holding a tenth of all credits would make that task the
whole job. Both operators here first cut each key's timeline into fixed time
chunks, work inside a chunk, and carry information across chunks through a
per-chunk summary that has at most one row per key and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_micros


def _chunk(ts: Column | str, chunk_seconds: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def session_starts(rows: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Map every (key, chunk) to the start of the session that holds it.

    A session breaks where the gap between consecutive times exceeds
    ``gap_seconds``. With chunks exactly ``gap_seconds`` wide, two times in one
    chunk are always closer than the gap, so only the first time of a chunk can
    start a session, and only when the previous non-empty chunk ended more than
    the gap before it. The result has one row per (key, chunk) and carries the
    chunk id as ``_chunk``.
    """
    gap_us = gap_seconds * 1_000_000
    chunks = rows.where(F.col(ts).isNotNull()).groupBy(
        key, _chunk(ts, gap_seconds).alias("_chunk")
    ).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(w)
    starts = chunks.withColumn(
        "_is_start",
        prev_last.isNull() | ((epoch_micros("_first") - epoch_micros(prev_last)) > F.lit(gap_us)),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn(
        "session_start", F.max(F.when(F.col("_is_start"), F.col("_first"))).over(running)
    ).select(key, "_chunk", "session_start")


def with_session(rows: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Rows with the start of their session (per key, split by idle gaps) as ``session_start``."""
    starts = session_starts(rows, key, ts, gap_seconds)
    tagged = rows.withColumn("_chunk", _chunk(ts, gap_seconds))
    return tagged.join(starts, [key, "_chunk"], "inner").drop("_chunk")


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                right_ts: str, value: str, chunk_seconds: int = 86400) -> DataFrame:
    """For each left row, the latest right row of the same keys at or before ``left_ts``.

    ``right`` must hold one row per (keys, ``right_ts``) with the payload in the
    column ``value``. Adds ``_asof_ts`` and ``_asof_value`` (null when there is
    none) to every left row; left rows are never dropped or multiplied.

    Inside each time chunk the two sides are merged and scanned in time order;
    for earlier chunks a per-(keys, chunk) summary of the right side is scanned
    instead. No pairs of rows are formed, so a key with many rows on both sides
    costs no more than its row count.
    """
    keys = list(keys)
    lcols = [c for c in left.columns if c not in keys]
    rsel = right.where(F.col(right_ts).isNotNull()).select(
        *keys, F.col(right_ts).alias("_t"), F.col(value).alias("_v")
    )
    lsel = left.select(*keys, F.col(left_ts).alias("_t"), F.lit(None).alias("_v"),
                        F.struct(*lcols).alias("_l"))

    # Same chunk: right rows at an equal time sort before the left row.
    merged = rsel.withColumn("_l", F.lit(None).cast(lsel.schema["_l"].dataType)).withColumn(
        "_side", F.lit(0)
    ).unionByName(lsel.withColumn("_v", F.lit(None).cast(rsel.schema["_v"].dataType)).withColumn(
        "_side", F.lit(1)
    )).withColumn("_c", _chunk("_t", chunk_seconds))
    w_in = Window.partitionBy(*keys, "_c").orderBy("_t", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    best_in = F.last(F.when(F.col("_side") == 0, F.struct(F.col("_t").alias("t"), F.col("_v").alias("v"))),
                     ignorenulls=True).over(w_in)
    same_chunk = merged.withColumn("_in", best_in).where(F.col("_side") == 1)

    # Earlier chunks: latest right row of every chunk before the left row's chunk.
    summary = rsel.groupBy(*keys, _chunk("_t", chunk_seconds).alias("_c")).agg(
        F.max(F.struct(F.col("_t").alias("t"), F.col("_v").alias("v"))).alias("_best"),
        F.lit(1).alias("_side"),
    )
    probes = same_chunk.select(*keys, "_c").distinct().withColumn(
        "_best", F.lit(None).cast(summary.schema["_best"].dataType)
    ).withColumn("_side", F.lit(0))
    # A probe sorts before the summary of its own chunk, so it sees earlier chunks only.
    w_prev = Window.partitionBy(*keys).orderBy("_c", "_side").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = summary.unionByName(probes).withColumn("_prev", F.max("_best").over(w_prev)).where(
        F.col("_side") == 0
    ).select(*keys, "_c", "_prev")

    cond = F.lit(True)
    for k in keys:
        cond = cond & same_chunk[k].eqNullSafe(earlier[k])
    cond = cond & (same_chunk["_c"].eqNullSafe(earlier["_c"]))
    joined = same_chunk.join(earlier, cond, "left")
    best = F.coalesce(F.col("_in"), F.col("_prev"))
    return joined.select(
        *[same_chunk[k] for k in keys], "_l.*",
        best["t"].alias("_asof_ts"), best["v"].alias("_asof_value"),
    )


def greatest_before(events: DataFrame, ts: str, value: str, chunk_seconds: int = 600) -> DataFrame:
    """For each distinct ``ts``, the greatest ``value`` of all events strictly earlier, as ``_before``.

    This is a running maximum over the whole time order. Events of one instant
    are reduced first. Each time chunk then has its own running maximum, and only
    one row per chunk takes part in the one that carries over between chunks.
    """
    instants = events.groupBy(ts).agg(F.max(value).alias("_v")).withColumn("_c", _chunk(ts, chunk_seconds))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("_c").agg(F.max("_v").alias("_m")).select(
        "_c", F.max("_m").over(earlier(Window.orderBy("_c"))).alias("_carried"))
    inside = F.max("_v").over(earlier(Window.partitionBy("_c").orderBy(ts)))
    return instants.withColumn("_inside", inside).join(carried, "_c").select(
        ts, F.greatest("_inside", "_carried").alias("_before"))


def with_successor(rows: DataFrame, key: str, order: Sequence[str], seen: str) -> DataFrame:
    """``rows`` with ``succeeded``: the earliest ``seen`` of all rows of the key that come later in ``order``.

    A row that arrives late may be older than one already known, so the row that
    counted at some moment is the one seen before it and not succeeded before it.
    ``succeeded`` is null for the last row. ``order`` is unique within a key.
    """
    later = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("succeeded", F.min(seen).over(later))
