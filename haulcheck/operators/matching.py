"""Matching operators: time buckets, validity intervals, first-per-group, latest match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import time_bucket


def actor_time_buckets(rows: DataFrame, actor: str, ts: str, seconds: int) -> DataFrame:
    """Collapse rows to one per (actor, bucket start), counting the rows in each.

    The group-by has a map-side partial count, so a burst of many rows per actor
    shrinks before the shuffle. A null actor forms its own bucket rows.
    """
    return (
        rows.select(F.col(actor).alias("actor"), time_bucket(ts, seconds).alias("bucket"))
        .groupBy("actor", "bucket")
        .agg(F.count(F.lit(1)).alias("uploads"))
    )


def flag_bucket_match(rows: DataFrame, buckets: DataFrame, actor: str, ts: str,
                      flag: str = "flag") -> DataFrame:
    """Add ``flag`` = 1 where a bucket of the same actor starts exactly at ``ts``, else 0.

    Buckets are unique per (actor, bucket), so the left join keeps the row count
    of ``rows``. Both the actor and the time are join keys, so a batch actor
    holding many rows is spread over many shuffle partitions.
    """
    keys = buckets.select(
        F.col("actor").alias("_b_actor"), F.col("bucket").alias("_b_start")
    ).distinct()
    joined = rows.join(
        keys, (F.col(actor) == F.col("_b_actor")) & (F.col(ts) == F.col("_b_start")), "left"
    )
    return joined.withColumn(
        flag, F.when(F.col("_b_start").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    ).drop("_b_actor", "_b_start")


def join_valid_at(rows: DataFrame, history: DataFrame, key: Column, hist_key: Column,
                  ts: Column, start: Column, end: Column, how: str = "left") -> DataFrame:
    """Join each row to the history rows whose closed interval holds ``ts``.

    An equi-join on the key with a residual range test: a null end never
    matches, and a shared boundary instant matches both intervals.
    """
    cond = (key == hist_key) & (ts >= start) & (ts <= end)
    return rows.join(history, cond, how)


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
               payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Implemented as ``min(struct(order..., payload...))``, an aggregate with a
    map-side partial step, so even a huge group is reduced before the shuffle.
    Remaining ties are broken by the payload values, which makes the choice
    deterministic.
    """
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(
        *[o.alias(n) for o, n in zip(order, order_names)],
        *[F.col(p).alias(p) for p in payload],
    )
    best = rows.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def flag_latest_match(rows: DataFrame, group: Sequence[str], match: str, ts: str,
                      tiebreak: str, flag: str = "flag") -> DataFrame:
    """Flag 1 on the latest matching row of each group, 0 on all other rows.

    Equivalent to ``row_number() over (partition by group, match order by ts
    desc, tiebreak desc) = 1 and match``, without sorting whole groups: the
    winner per group is found with a partially aggregated ``max``. When several
    rows tie with the winner, one keeps flag 1 and the rest get 0; those
    duplicates are returned with a ``_copies`` column so callers can emit both
    flag values. All rows of ``rows`` are returned, none is dropped.
    """
    matching = rows.where(F.col(match))
    per_instant = matching.groupBy(*group, ts, tiebreak).agg(F.count(F.lit(1)).alias("_n"))
    winners = per_instant.groupBy(*group).agg(
        F.max(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"), F.col("_n").alias("n")))
        .alias("_w")
    ).select(
        *[F.col(g).alias(f"_g_{g}") for g in group],
        F.col("_w.t").alias("_w_t"), F.col("_w.k").alias("_w_k"), F.col("_w.n").alias("_copies"),
    )
    cond = F.lit(True)
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = rows.join(winners, cond, "left")
    is_winner = (
        F.col(match)
        & F.col(ts).eqNullSafe(F.col("_w_t"))
        & F.col(tiebreak).eqNullSafe(F.col("_w_k"))
    )
    return joined.withColumn(flag, F.when(is_winner, F.lit(1)).otherwise(F.lit(0))).withColumn(
        "_copies", F.when(is_winner, F.col("_copies")).otherwise(F.lit(1))
    ).drop(*[f"_g_{g}" for g in group], "_w_t", "_w_k")
