"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Many universal hash functions each
keep their minimum over the set; documents that agree in a whole band of minima
meet in a bucket. Bucket mates are compared by signature, promising pairs are
confirmed on the full sets, and confirmed links are joined to components by
alternating star contraction.

Only the components matter, not every link. So each document first proposes its
two most similar mates, then documents outside the largest component of their
bucket propose a few mates of other components. The few that still have untried
mates are compared with the full sets of all of them, inside bounded blocks. A
group of a million near copies thus costs a few links per copy instead of all
pairs, and no link between two components is missed. Documents with equal sets
are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import store
from .substring_dedup import window_hashes
from .words import WordHashes, in_parts, map_batches, mix

BANDS, ROWS = 25, 5
_BLOCK = 384
#: Stands for a missing id inside the workers, where whole numbers cannot be null.
_NO_ID = 2**63 - 1
_DRAW = np.random.Generator(np.random.PCG64(20210401))
_A = _DRAW.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
_B = _DRAW.integers(0, 2**32, BANDS * ROWS, np.uint32)


def shingle_set(known: WordHashes, text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the ``k``-word shingles, A-Z lower-cased; a shorter text is one shingle."""
    words = known.of((text or "").encode().lower().split())
    return np.unique(window_hashes(words, min(k, len(words)))) if len(words) else np.empty(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_A), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(x), 512):
        np.minimum(out, (_A[:, None] * x[None, i : i + 512] + _B[:, None]).min(axis=1), out=out)
    return out


def _bands(low: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64))
    return key.view(np.int64)


def _signatures(texts: DataFrame, k: int) -> DataFrame:
    """``doc, n, same, bands, sig``: set size, digest of the set, bucket keys and shortened minima.

    Only the size is given for documents that link with nothing: those without words or id.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in in_parts(batches):
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                s = shingle_set(known, text, k)
                if not len(s) or doc == _NO_ID:
                    rows.append((doc, len(s), None, None, None))
                    continue
                low = minima(s)
                rows.append((doc, len(s), xxhash.xxh3_128_digest(s.tobytes()), _bands(low),
                             low.astype(np.uint16).tobytes()))
            yield pd.DataFrame(rows, columns=["doc", "n", "same", "bands", "sig"])

    known_ids = texts.withColumn("doc", F.coalesce("doc", F.lit(_NO_ID)))
    return known_ids.mapInPandas(run, "doc long, n long, same binary, bands array<long>, sig binary").withColumn(
        "doc", F.nullif("doc", F.lit(_NO_ID)))


def _propose(groups: DataFrame, width: int, least: float) -> DataFrame:
    """The ``width`` most similar mates of other components for each asking document of a group.

    ``ask`` is set on pairs of a document that has further mates above ``least`` in the bucket ``key``.
    """

    def best(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, docs, roots, asks, sigs in zip(batch["key"], batch["docs"], batch["roots"], batch["asks"], batch["sigs"]):
            sig = np.frombuffer(b"".join(sigs), np.uint16).reshape(len(docs), -1)
            docs, roots = np.asarray(docs), np.asarray(roots)
            for i in np.flatnonzero(np.asarray(asks, bool)):
                alike = (sig == sig[i]).mean(axis=1)
                near = np.flatnonzero((alike >= least) & (roots != roots[i]))
                if len(near):
                    top = near[np.argsort(-alike[near], kind="stable")[:width]]
                    out.append(np.column_stack([np.minimum(docs[i], docs[top]), np.maximum(docs[i], docs[top]),
                                                np.full(len(top), docs[i]), np.full(len(top), len(near) > width),
                                                np.full(len(top), key)]))
        found = np.concatenate(out) if out else np.empty((0, 5), np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1], "ask": found[:, 2], "more": found[:, 3].astype(bool),
                             "key": found[:, 4]})

    return map_batches(groups, best, "a long, b long, ask long, more boolean, key long").select(
        "a", "b", "key", F.when(F.col("more"), F.col("ask")).alias("ask"))


def _link_all(groups: DataFrame, percent: int) -> DataFrame:
    """Links of the asking documents of a group to each other component in it, from the full sets."""

    def exact(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for docs, roots, asks, sets in zip(batch["docs"], batch["roots"], batch["asks"], batch["sigs"]):
            docs, roots = np.asarray(docs), np.asarray(roots)
            sizes = np.array([len(s) // 8 for s in sets])
            words, place = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
            ends = np.cumsum(sizes)
            for i in np.flatnonzero(np.asarray(asks, bool)):
                mark = np.zeros(len(words), np.int64)
                mark[place[ends[i] - sizes[i] : ends[i]]] = 1
                both = np.add.reduceat(mark[place], ends - sizes)
                linked = (100 * both >= percent * (sizes + sizes[i] - both)) & (roots != roots[i])
                for j in np.unique(roots[linked], return_index=True)[1]:
                    j = np.flatnonzero(linked)[j]
                    out.append((min(docs[i], docs[j]), max(docs[i], docs[j])))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return map_batches(groups, exact, "a long, b long")


def _first_blocks(buckets: DataFrame) -> DataFrame:
    """Every bucket dealt into blocks of bounded size; its smallest document joins each, and all ask."""
    blocks = F.ceil(F.col("size") / _BLOCK).cast("int")
    return buckets.select(
        "key", "doc", F.col("doc").alias("root"), F.lit(True).alias("asks"), F.lit(0).alias("chunk"),
        F.explode(F.when(F.col("doc") == F.col("lead"), F.sequence(F.lit(0), blocks - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("doc"), blocks).cast("int")))).alias("part"))


def _other_blocks(members: DataFrame) -> DataFrame:
    """Blocks in which the documents that ask meet their whole bucket.

    Of the members with ``asks``, those in the largest component of a bucket
    need not ask there. Buckets in which nobody is left to ask are left out.
    """
    per_root = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking"))
    tops = per_root.groupBy("key").agg(
        F.max(F.struct("n", "root", "asking")).alias("top"), F.sum("n").alias("size"), F.sum("asking").alias("asking")
    ).select("key", F.col("top.root").alias("top"), "size", (F.col("asking") - F.col("top.asking")).alias("asking")).where(
        "asking > 0")
    blocks, chunks = (F.ceil(F.col(c) / _BLOCK).cast("int") for c in ("size", "asking"))
    part, chunk = F.pmod(F.xxhash64("doc"), blocks).cast("int"), F.pmod(F.xxhash64("doc", F.lit(1)), chunks).cast("int")

    asked = F.transform(F.sequence(F.lit(0), chunks - 1), lambda i: F.struct(
        part.alias("part"), i.alias("chunk"), F.lit(False).alias("asks")))
    asking = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(
        i.alias("part"), chunk.alias("chunk"), F.lit(True).alias("asks")))
    return members.join(tops, "key").select("key", "doc", "root", F.explode(
        F.when(F.col("asks") & (F.col("root") != F.col("top")), F.concat(asked, asking)).otherwise(asked)).alias("place")
    ).select("key", "doc", "root", "place.*")


def _gather(blocks: DataFrame, signs: DataFrame) -> DataFrame:
    """One row per block, with the ``sig`` of every document."""
    return blocks.join(signs, "doc").groupBy("key", "part", "chunk").agg(
        F.collect_list(F.struct("doc", "root", "asks", "sig")).alias("g")).where(F.size("g") > 1).select(
        "key", F.col("g.doc").alias("docs"), F.col("g.root").alias("roots"), F.col("g.asks").alias("asks"),
        F.col("g.sig").alias("sigs"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(percent * (len(x) + len(y) - both) <= 100 * both)
        return pd.Series(out, dtype=bool)

    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").distinct().join(left, "a").join(right, "b").where(linked("left", "right")).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Component of near-duplicate documents for every document.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``threshold`` (in whole hundredths). Returns ``id_col,
    n_shingles, component_id``, the smallest id reachable over links. A null,
    empty or blank text has no shingles and stays alone. A row without an id is
    linked with nothing and has no component; rows that share an id are one
    document.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    signed = store(_signatures(texts, shingle), "signatures").frame
    classes = store(signed.where("same is not null").groupBy("same").agg(F.min("doc").alias("doc")), "equal-sets").frame
    keys = signed.select("doc", "bands").join(classes.select("doc"), "doc", "left_semi").select(
        "doc", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc").alias("lead"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("size"))
    buckets = store(keys.join(shared.where("lead < last").drop("last"), "key"), "buckets").frame
    mates = buckets.select("doc").distinct()

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in in_parts(batches):
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [
                shingle_set(known, t, shingle).tobytes() for t in batch["text"]]})

    sets = store(texts.join(mates, "doc", "left_semi").mapInPandas(to_sets, "doc long, shingles binary"), "sets")
    signs = signed.where("sig is not null").select("doc", "sig")
    percent, least = round(100 * threshold), threshold - 0.13

    pairs = _propose(_gather(_first_blocks(buckets), signs), 2, least)
    roots = connected_components(_confirm(pairs, sets.frame, percent), "a", "b").frame
    members = store(buckets.select("key", "doc").join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "root", F.coalesce("root", "doc")), "members").frame
    pairs = store(_propose(_gather(_other_blocks(members.withColumn("asks", F.lit(True))), signs), 16, least), "pairs").frame
    links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(_confirm(pairs, sets.frame, percent))
    untried = pairs.select("key", F.col("ask").alias("doc")).where("doc is not null").distinct()
    if not untried.isEmpty():
        # Full sets travel only for buckets in which someone still asks.
        asking = members.join(untried.withColumn("asks", F.lit(True)), ["key", "doc"], "left").withColumn(
            "asks", F.coalesce("asks", F.lit(False)))
        links = links.unionByName(_link_all(_gather(
            _other_blocks(asking), sets.frame.withColumnRenamed("shingles", "sig")), percent))
    roots = connected_components(links, "a", "b")
    sets.discard()
    of_class = classes.join(roots.frame.withColumnRenamed("node", "doc"), "doc", "left").select(
        "same", F.coalesce("root", "doc").alias("component"))
    return signed.select("doc", "n", "same").join(of_class, "same", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate component; rows without an id stay."""
    copies = near_duplicates(docs, shingle, threshold).where("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
