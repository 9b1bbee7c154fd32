"""Mixing of sources to target weights by balanced sampling.

A source's target divided by its size says how often each of its documents is
taken. The whole part of that number is certain; the fraction is a probability,
and the cube method turns it into yes or no. It moves the probabilities of a few
documents at a time along a direction that changes neither the expected number
of documents nor the expected number of words, until one of them reaches 0 or 1.
Blocks of documents do this side by side, and what each block leaves open meets
in the next round. At the end a source has at most two open documents, which are
set so that its words come nearest to the target.

Long documents go first, because nothing could make up for them at the end. Each
moves against all shorter ones at once, and what the longest documents of a source
miss or exceed in words is shared by the rest of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store
from .ordering import with_rank
from .words import word_count

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
_BLOCK = 2_000
_OPEN = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources by code point, null last, weigh ``weights`` in turn and share the
    size of all. A target above ``max_repeats`` times its source's size stops
    there, and the others share the excess by weight until none is above.
    """
    ranked = with_rank(sizes, F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    table = store(ranked.select("source", "source_size", weight.alias("weight")), "sources").frame
    most = F.col("source_size") * max_repeats
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) >= most if capped >= 0 else F.lit(False)
        held, free, n = table.agg(F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight"))),
                                  F.count_if(above)).first()
        if n == capped or not free:
            break
        level, capped = (total - (held or 0)) / free, n
    return table.select("source", "source_size", F.least(
        (F.col("weight") * F.lit(level)).cast("double"), most.cast("double")).alias("target"))


def _counter_moves(size: np.ndarray, room: np.ndarray) -> list[np.ndarray]:
    """Directions that move the first document up and the others against it, by their ``room``.

    The first one keeps number and words, the second one only the words.
    """
    rest = size[1:]
    n, words, squares = room.sum(), room @ rest, room @ rest**2
    spread = n * squares - words**2
    both = [] if spread <= 1e-9 * n * squares else [
        (squares - words * size[0] + (n * size[0] - words) * rest) / spread]
    return [np.concatenate(([1.0], -room * by)) for by in [*both, rest * size[0] / squares]]


def _reach(p: np.ndarray, step: np.ndarray) -> float:
    """How far ``p`` can go along ``step`` until one of them is 0 or 1."""
    moving = np.abs(step) > 1e-15
    p, step = p[moving], step[moving]
    return float((np.where(step > 0, 1 - p, p) / np.abs(step)).min())


def settle_long(p: np.ndarray, size: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Move the probabilities of documents with over a thousandth of all words to 0 or 1, longest first.

    All shorter documents make up for each. The sum of ``p * size`` stays, and the
    sum of ``p`` wherever this does not keep a long document open. A document goes
    by chance, unless the others can make up for one way only.
    """
    p, long = p.copy(), size.sum() / 1000
    is_open = lambda i: (p[i] > _OPEN) & (p[i] < 1 - _OPEN)
    left = np.argsort(-size, kind="stable")
    left = left[is_open(left)]
    while len(left) > 1 and size[left[0]] > long:
        q = p[left]
        for step in _counter_moves(size[left], q[1:] * (1 - q[1:])):
            ahead, back = _reach(q, step), _reach(q, -step)
            can_take, can_leave = ahead > 1 - q[0] - _OPEN, back > q[0] - _OPEN
            if can_take and can_leave:
                break
        take = can_take if can_take != can_leave else up[left[0]] * (ahead + back) < back
        p[left] = np.clip(q + (ahead if take else -back) * step, 0, 1)
        left = left[is_open(left)]
    return p


def flight(p: np.ndarray, size: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Move the probabilities ``p`` to 0 or 1, all but at most two.

    Keeps the sum of ``p`` and of ``p * size``. ``up`` has a random number in
    [0, 1) per document, which picks the direction. Changes and returns ``p``.
    """
    p, size, up = p.tolist(), size.tolist(), up.tolist()
    held: list[int] = []
    for i in range(len(p)):
        if _OPEN < p[i] < 1 - _OPEN:
            held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(step):
            step = (1, -1, 0)
        ahead = min((1 - p[k]) / s if s > 0 else -p[k] / s for k, s in zip(held, step) if s)
        back = min(p[k] / s if s > 0 else (p[k] - 1) / s for k, s in zip(held, step) if s)
        move = ahead if up[i] * (ahead + back) < back else -back
        for k, s in zip(held, step):
            p[k] += move * s
        held = [k for k in held if _OPEN < p[k] < 1 - _OPEN]
    return np.array(p)


def landing(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the open documents so that the words come nearest to their expected number."""
    open_ = np.flatnonzero((p > _OPEN) & (p < 1 - _OPEN))
    want = float((p[open_] * size[open_]).sum())
    best = min(range(1 << len(open_)), key=lambda m: (
        abs(want - sum(size[k] for j, k in enumerate(open_) if m >> j & 1)), m))
    out = np.round(p)
    out[open_] = [best >> j & 1 for j in range(len(open_))]
    return out


def _fly(groups: DataFrame, last: bool) -> DataFrame:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=[False, True])
        up = np.array([xxhash.xxh3_64_intdigest(int(i).to_bytes(8, "little", signed=True)) / 2**64 for i in rows["id"]])
        size = rows["size"].to_numpy(float)
        p = flight(settle_long(rows["p"].to_numpy(float), size, up), size, up)
        return rows.assign(p=landing(p, size) if last else p)[["id", "source", "size", "p"]]

    return groups.groupBy("source", "block").applyInPandas(run, "id long, source string, size long, p double")


def _with_sums(units: DataFrame, *sums: Column) -> DataFrame:
    """``units`` with sums over each source."""
    sums = units.groupBy(F.col("source").alias("s")).agg(*sums)
    return units.join(sums, F.col("source").eqNullSafe(F.col("s"))).drop("s")


def _settle_longest(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle the documents that could spoil a source's total; the others share what that misses.

    These are at most ``_BLOCK`` documents a source: those with over that share of
    its words, or all of a small source. Returns the settled and the other documents.
    """
    sized = store(_with_sums(units, F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "units").frame
    long = (F.col("n") <= _BLOCK) | (F.col("size") * _BLOCK > F.col("words"))
    settled = store(_fly(sized.where(long).withColumn("block", F.lit(0)), last=True), "longest").frame
    words = lambda rows, sign: rows.select("source", (F.col("p") * F.col("size") * sign).alias("missing"), F.lit(0).alias("rest"))
    rest = sized.where(~long).select("id", "source", "size", "p")
    shares = words(sized.where(long), 1).unionByName(words(settled, -1)).unionByName(
        rest.select("source", F.lit(0.0).alias("missing"), F.col("size").alias("rest"))).groupBy(
        F.col("source").alias("s")).agg(F.try_divide(F.sum("missing"), F.sum("rest")).alias("more"))
    shared = rest.join(shares, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "source", "size", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("p") + F.col("more"))).alias("p"))
    return settled, shared


def sample_balanced(units: DataFrame) -> DataFrame:
    """Choose units with probability ``p``, keeping number and size of each source's choice.

    ``units`` has ``id, source, size, p``. Returns ``id, chosen``. Reruns agree.
    """
    chosen = (F.col("p") > 0.5).alias("chosen")
    longest, rest = _settle_longest(units)
    settled = longest.select("id", chosen)
    while True:
        dealt = store(_with_sums(rest, F.count(F.lit(1)).alias("n")), "open").frame
        n = dealt.agg(F.max("n")).first()[0] or 0
        if not n:
            return settled
        last = n <= _BLOCK
        blocks = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / _BLOCK)))
        flown = store(_fly(blocks, last), "flight").frame
        open_ = (F.col("p") > _OPEN) & (F.col("p") < 1 - _OPEN)
        settled = settled.unionByName(flown.where(~open_).select("id", chosen))
        rest = flown.where(open_).select("id", "source", "size", "p")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often each document is taken: ``doc_id, size, source_size, target, repeats``.

    Size is the number of words; null texts have none. Rows that share an id are
    drawn together. A row without an id cannot be drawn and is taken once.
    """
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes").frame
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sizes, weights, max_repeats), "targets").frame
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop(
        "s").withColumn("sure", F.floor(rate + _OPEN)).withColumn("p", F.greatest(rate - F.col("sure"), F.lit(0.0)))
    open_ = wanted.where((F.col("p") > _OPEN) & (F.col("size") > 0) & F.col("doc_id").isNotNull())
    chosen = sample_balanced(open_.select(F.col("doc_id").alias("id"), "source", "size", "p"))
    drawn = chosen.groupBy(F.col("id").alias("doc_id")).agg(F.max("chosen").cast("long").alias("drawn"))
    return wanted.join(drawn, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.when(F.col("doc_id").isNull(), F.lit(1)).otherwise(
            F.col("sure") + F.coalesce("drawn", F.lit(0))).alias("repeats"))


def mixing_report(docs: DataFrame) -> DataFrame:
    """The words the mix takes from each document, next to its source's size and target."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("repeats")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    taken = mix_sources(docs).groupBy("doc_id").agg(F.max("repeats").cast("int").alias("_repeats"))
    times = F.when(F.col("doc_id").isNull(), F.lit(1)).otherwise(F.col("_repeats"))
    return docs.join(taken, "doc_id", "left").withColumn("_copies", F.explode(F.array_repeat(F.lit(0), times))).select(
        *docs.columns)
