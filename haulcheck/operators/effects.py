"""Additive effects of several groupings on a value, by penalised least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store


def additive_effects(rows: DataFrame, value: str, penalties: dict[str, float], tolerance: float = 1e-4) -> DataFrame:
    """Model ``value`` as a sum of one effect per grouping; returns ``grouping, key, effect``.

    ``penalties`` maps each grouping column (text, not null) to the weight of its
    squared effects next to the squared errors; at least one is above 0. Effects of
    penalised groupings are exact to about ``tolerance``.

    The minimum is found by conjugate gradients. Rows are first reduced to one per
    combination of keys; each step then joins the effects to the combinations and
    sums them up by key, so neither rows nor effects pass through the driver, and
    the steps (about ten) do not grow with the data.
    """
    total: Column = F.sum("_amount").alias("amount")

    def by_key(cells: DataFrame, amount: Column) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("key"), F.lit(float(w)).alias("penalty"))
                         for g, w in penalties.items()])
        return cells.select(amount.alias("_amount"), "n", F.inline(keys)).groupBy("grouping", "key", "penalty").agg(
            total, F.sum("n").alias("n"))

    cells = store(rows.groupBy(*penalties).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("sum")), "cells").frame
    effects = by_key(cells, F.col("sum")).select(
        "grouping", "key", "penalty", (F.col("n") + F.col("penalty")).alias("scale"), F.lit(0.0).alias("effect"),
        F.col("amount").alias("rest"), (F.col("amount") / (F.col("n") + F.col("penalty"))).alias("move"))
    enough = min(w for w in penalties.values() if w > 0) * tolerance**2
    last = None
    while True:
        fitted = cells
        for g in penalties:
            fitted = fitted.join(effects.where(F.col("grouping") == g).select(
                F.col("key").alias(g), F.col("move").alias(f"_{g}")), g)
        moved = by_key(fitted, F.col("n") * sum(F.col(f"_{g}") for g in penalties)).select("grouping", "key", "amount")
        state = store(effects.join(moved, ["grouping", "key"]).withColumn(
            "change", F.col("amount") + F.col("penalty") * F.col("move")).drop("amount"), "effects")
        if last:
            last.discard()
        last = state
        dot = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("scale"))
        curve, now, mixed, squares = state.frame.agg(
            F.sum(F.col("move") * F.col("change")), dot("rest", "rest"), dot("rest", "change"), dot("change", "change")).first()
        if not curve or not now:
            return state.frame.select("grouping", "key", "effect")
        step = now / curve
        after = max(0.0, now - 2 * step * mixed + step**2 * squares)
        effects = state.frame.withColumn("effect", F.col("effect") + step * F.col("move")).withColumn(
            "rest", F.col("rest") - step * F.col("change")).withColumn(
            "move", F.col("rest") / F.col("scale") + after / now * F.col("move")).drop("change")
        # What a step gains bounds the error that is left, as the steps shrink geometrically.
        if step * now < enough:
            return effects.select("grouping", "key", "effect")
