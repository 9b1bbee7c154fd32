"""Removal of passages that an earlier document already has.

The Rabin-Karp hash of a window of consecutive words is a polynomial over the
word hashes, so all windows of a document come from one running sum. Spark
counts in how many documents each window starts; windows that also start in an
earlier document are merged into maximal spans, and the spans are cut out.

Most windows of a corpus occur once, and sending every one of them through a
shuffle would cost several times the corpus. So the count takes two steps, and
the first loses nothing. The *anchor* of a window is the smallest hash among the
short windows inside it, and neighbours mostly have the same one. Equal windows
have equal anchors, so only windows whose anchor several documents share can be
repeated, and only these are counted in the second step.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.marks import with_marks
from ..session import store
from .words import SPACES, WordHashes, in_parts, map_batches, mix, spaced

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_WORD = re.compile(rb"[^ \t\n\x0b\f\r]+")


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n; odd numbers have an inverse."""
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    return up, down


def window_hashes(words: np.ndarray, window: int, base: int = _BASES[0]) -> np.ndarray:
    """Rabin-Karp hash of every run of ``window`` consecutive word hashes."""
    n = len(words)
    if n < window:
        return np.empty(0, np.uint64)
    up, down = _powers(base, 1 << max(10, int(n).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:n], dtype=np.uint64)])
    return mix((sums[window:] - sums[:-window]) * down[: n - window + 1])


def anchors(short: np.ndarray, span: int) -> np.ndarray:
    """The smallest hash of each run of ``span`` neighbours."""
    if len(short) < span:
        return np.empty(0, np.uint64)
    low, width = short, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    return np.minimum(low[: len(low) - (span - width)], low[span - width :])


def repeated_spans(docs: DataFrame, window: int = 50, short: int = 12, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Maximal word spans covered by windows that also start in a document with a smaller id.

    Returns ``doc_id, spans`` (array of first word and word after the last) for
    documents with at least one span. An equal copy of an earlier text is not
    compared window by window: its span runs from 0 to -1 and means the whole
    text, if that has a full window. Windows are judged on the input, not on
    what is left after removal. Null, empty and short texts have no windows.
    An id stands for one text, but its row may be repeated; rows without an id
    take no part. Any number of documents may share a window.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null and text is not null")
    keys = texts.select("doc", F.md5("text").alias("same"))
    copied = keys.groupBy("same").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = keys.join(copied, "same").where("doc > first").select("doc").distinct()

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in in_parts(batches):
            ids, found, same = [], [], []
            for doc, text in zip(batch["doc"], batch["text"]):
                if not text:
                    continue
                a = np.unique(anchors(window_hashes(known.of(text.encode().split()), short), window - short + 1))
                ids.append(np.full(len(a), doc, np.int64))
                found.append(a)
                same.append(np.full(len(a), xxhash.xxh3_64_intdigest(text) >> 1, np.int64))
            if ids:
                yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64), "doc": np.concatenate(ids),
                                    "same": np.concatenate(same)})

    anchored = store(texts.mapInPandas(find_anchors, "anchor long, doc long, same long"), "anchors")
    found = anchored.frame
    # Shared by different texts; what only equal texts share is settled already.
    shared = found.groupBy("anchor").agg(F.min("same").alias("a"), F.max("same").alias("b")).where("a < b")
    suspects = store(found.select("anchor", "doc").join(shared.select("anchor"), "anchor").groupBy("doc").agg(
        F.collect_list("anchor").alias("anchors")
    ).join(copies, "doc", "left_anti"), "suspects")
    anchored.discard()

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in in_parts(batches):
            out = []
            for doc, text, hits in zip(batch["doc"], batch["text"], batch["anchors"]):
                words = known.of(text.encode().split())
                own = anchors(window_hashes(words, short), window - short + 1)
                at = np.flatnonzero(np.isin(own, np.asarray(hits, np.int64).view(np.uint64)))
                first = window_hashes(words, window)
                out.append(pd.DataFrame({
                    "h1": first[at].view(np.int64), "h2": window_hashes(words, window, _BASES[1])[at].astype(np.uint32).view(np.int32),
                    "doc": np.full(len(at), doc, np.int64), "at": at.astype(np.int32)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    # Texts are wide, and most have no such window: these stay where they are.
    marked = with_marks(texts, suspects.frame.select("doc"), "doc", "suspect").where("suspect").drop("suspect")
    counted = store(marked.join(suspects.frame, "doc").mapInPandas(hash_windows, "h1 long, h2 int, doc long, at int"), "windows")
    suspects.discard()
    windows = counted.frame
    first_seen = windows.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    repeated = windows.join(first_seen.where("first < last"), ["h1", "h2"]).where("first < doc")

    def merge(starts: pd.DataFrame) -> pd.DataFrame:
        spans = []
        for at in starts["starts"]:
            at = np.sort(np.asarray(at, np.int64))
            cut = np.flatnonzero(np.diff(at) > window) + 1
            firsts, lasts = at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [-1]])]
            spans.append([{"first": int(a), "end": int(b) + window} for a, b in zip(firsts, lasts)])
        return pd.DataFrame({"doc": starts["doc"], "spans": spans})

    starts = repeated.groupBy("doc").agg(F.collect_list("at").alias("starts"))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.lit(-1).alias("end")))
    spans = store(map_batches(starts, merge, "doc long, spans array<struct<first:int,end:int>>").unionByName(
        copies.withColumn("spans", whole)).withColumnRenamed("doc", id_col), "spans")
    counted.discard()
    return spans.frame


def _cut(text: str, spans, window: int) -> tuple[str, int]:
    """The text without the words of ``spans``, and their number; white space between kept neighbours stays."""
    raw = text.encode()
    if spans[0]["end"] < 0:
        n = len(raw.split())
        return ("", n) if n >= window else (text, 0)
    bounds = [m.span() for m in _WORD.finditer(raw)]
    out, at, n = [], 0, 0
    for span in spans:
        first, end = span["first"], span["end"]
        out.append(raw[at : bounds[first][0]])
        at = bounds[end][0] if end < len(bounds) else len(raw)
        n += end - first
    return b"".join([*out, raw[at:]]).decode(), n


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and ``n_removed`` words.

    All other columns and all rows are kept (a column ``n_removed`` is replaced); a text that is wholly repeated
    becomes empty, a null text stays null, and a row without an id keeps its text.
    """
    spans = repeated_spans(docs, window, id_col=id_col, text_col=text_col).withColumnRenamed("spans", "_spans")

    @F.pandas_udf("text string, n long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if s is None else _cut(t, s, window) for t, s in zip(texts, found)],
                            columns=["text", "n"])

    kept = [c for c in docs.columns if c != "n_removed"]
    marked = with_marks(docs.select(kept), spans.select(id_col), id_col, "_marked")
    hit = F.col("_spans").isNotNull()
    changed = marked.where("_marked").join(spans, id_col, "left").withColumn("_cut", cut(F.when(hit, F.col(text_col)), "_spans")).withColumn(
        text_col, F.coalesce("_cut.text", text_col)
    ).select(*kept, F.col("_cut.n").alias("n_removed"))
    return changed.unionByName(marked.where("not _marked").select(*kept, F.lit(0).cast("long").alias("n_removed")))


def drop_emptied(cleaned: DataFrame) -> DataFrame:
    """The result of ``remove_repeats`` without the texts that lost all their words; ``n_chars`` is brought up to date."""
    changed = F.col("n_removed") > 0
    return cleaned.where(~changed | F.col("text").rlike(f"[^{SPACES}]")).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop("n_removed")


def repeat_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and the digest of the rest."""
    left = remove_repeats(docs.select("doc_id", "text"), window)
    kept = spaced(F.col("text"))
    n = F.when(kept == "", F.lit(0)).otherwise(F.length(kept) - F.length(F.replace(kept, F.lit(" "))) + 1)
    return left.select(
        "doc_id", (n + F.col("n_removed")).cast("long").alias("n_words"), "n_removed",
        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
