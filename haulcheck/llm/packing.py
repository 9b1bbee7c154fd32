"""Packing of token documents into training sequences by reciprocal-capacity classes.

A piece whose length lies between 1/(k+1) and 1/k of a sequence belongs to class
k, and any k pieces of that class fill one sequence. So sequences need no search:
a piece's place follows from its rank in its class. Documents are cut where that
saves padding, into pieces of just 1/k of a sequence and a short rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import store
from .tokens import encoder
from .words import in_parts

_REST, _CRUMB = 64, 16
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, fit int, part int, nth long")


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document with ``n`` tokens."""
    whole, rest = divmod(n, capacity)
    out = [capacity] * whole
    while rest > _REST:
        k = -(-capacity // rest)
        size = capacity // k
        if 0 < rest - size < _CRUMB:
            size = capacity // (k + 1)
        out.append(size)
        rest -= size
    return [*out, rest] if rest else out


def token_pieces(docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int = 1024) -> DataFrame:
    """Encode every text, append ``end_id`` and cut the ids into pieces.

    ``fit`` is the class of a piece, and ``part, nth`` its place among the
    pieces of that class made by one task. A null text is empty and gives the
    end id alone; every input row is a document of its own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, part, seen = encoder(tokenizer.value), TaskContext.get().partitionId(), Counter()
        for batch in in_parts(batches):
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids, start = enc.ids(text or "") + end, 0
                for size in cut_lengths(len(ids) // 4, capacity):
                    fit = capacity // size
                    rows.append((doc, start, size, ids[4 * start : 4 * (start + size)], len(ids) // 4, fit, part, seen[fit]))
                    seen[fit] += 1
                    start += size
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(cut, _PIECES)


def _first_fit(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place the pieces that are too few to fill a sequence of their class, longest first."""
    rows = rows.sort_values(["length", "fit", "part", "nth"], ascending=[False, True, True, True])
    free: list[int] = []
    bins = []
    for size in rows["length"]:
        at = next((i for i, room in enumerate(free) if room >= size), len(free))
        if at == len(free):
            free.append(capacity)
        free[at] -= size
        bins.append(at)
    return rows.assign(bin=bins)[["fit", "part", "nth", "bin"]]


def assign_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    Sequences are numbered without gaps. All but the last few are filled by one
    class. The last pieces of each class, fewer than its count per sequence, are
    packed together; their number depends on ``capacity`` alone.
    """
    counts = pieces.groupBy("fit", "part").agg(F.count(F.lit(1)).alias("n"))
    by_class = Window.partitionBy("fit")
    ranks = counts.select("fit", "part", F.sum("n").over(by_class).alias("total"), F.coalesce(
        F.sum("n").over(by_class.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    totals = counts.groupBy("fit").agg(F.floor(F.sum("n") / F.col("fit")).alias("full"))
    # One row per class, at most ``capacity``.
    bases = totals.select("fit", "full", F.coalesce(
        F.sum("full").over(Window.orderBy("fit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
        F.sum("full").over(Window.partitionBy()).alias("all_full"))
    placed = pieces.join(ranks.join(bases, "fit"), ["fit", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    in_class = F.col("rank") < F.col("full") * F.col("fit")
    rest = placed.where(~in_class).select("fit", "part", "nth", "length", F.lit(0).alias("all")).groupBy(
        "all").applyInPandas(lambda rows: _first_fit(rows, capacity), "fit int, part int, nth long, bin long")
    full = placed.where(in_class).withColumn("sequence_id", F.col("base") + F.floor(F.col("rank") / F.col("fit")))
    last = placed.where(~in_class).join(rest, ["fit", "part", "nth"]).withColumn(
        "sequence_id", F.col("all_full") + F.col("bin")).drop("bin")
    inside = Window.partitionBy("sequence_id").orderBy("fit", "rank")
    return full.unionByName(last).withColumn("offset", F.sum("length").over(inside) - F.col("length")).drop(
        "fit", "part", "nth", "before", "total", "full", "base", "all_full", "rank")


def pack_documents(docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pieces of all documents with their ids, sequence and offset in it."""
    return assign_sequences(store(token_pieces(docs, tokenizer, end_id, capacity), "pieces").frame, capacity)


def packing_report(docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int = 1024) -> DataFrame:
    """The packing without the ids themselves; each piece has their checksum instead."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(store(pieces, "pieces").frame, capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", F.col("sequence_id").cast("long"),
        F.col("offset").cast("long"))
