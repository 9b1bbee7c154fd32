"""Frequent phrases and how strongly their parts belong together.

Phrases are counted by dynamic itemset counting. The corpus is cut into shards
that are scanned in turn, again and again. Words are counted from the start. A
longer phrase joins in at the first shard at whose start both phrases that it
extends, the one without its last and the one without its first word, have been
seen often enough, and leaves after one full cycle. So lengths overlap in
time, rare phrases are never counted, and every count covers the whole corpus.

Executors learn which phrases have been seen often enough from a table of fixed
size that is addressed by hash. Phrases that share a slot may start earlier than
needed. That costs time, and changes no count.
"""

from __future__ import annotations

import functools
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import StoredTable, shared_dir, store
from .words import mix

#: Ends a piece. This byte occurs in no UTF-8 text.
_BREAK = b"\xff"
_FOLD = bytes(255 if chr(b) in ".,;:!?" or 10 <= b <= 13 else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
              for b in range(256))
_NEVER = 255
_SLOT_BITS = 24
#: Bytes of text that a task gathers before it counts, and that it hashes at once.
_HELD, _BLOCK = 6_000_000, 250_000
_COUNTS = "h long, tag int, n long"
_PHRASES = "h long, phrase string, heads array<long>, tails array<long>"
_BASE = 0x5851F42D4C957F2D
_LETTERS = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)


def _seed(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(lang.encode(), seed=1))


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Language and joined texts of many documents, in lower case and with a break after each piece."""
    texts, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            texts[lang].append(text.encode())
            held += len(texts[lang][-1])
            if held >= _HELD:
                yield from ((lang, _BREAK.join(found).translate(_FOLD)) for lang, found in texts.items())
                texts, held = defaultdict(list), 0
    yield from ((lang, _BREAK.join(found).translate(_FOLD)) for lang, found in texts.items())


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, base, np.uint64))


def _block_words(block: bytes, seed: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word, and before which words a break lies."""
    data = np.frombuffer(block, np.uint8)
    breaks = data == 255
    edges = np.flatnonzero(np.diff((data == 32) | breaks, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    size, sums = max(_BLOCK, len(data)), np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    # The inverse power of its place makes a word's sum the same everywhere.
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts]
    return mix(hashes + seed) | np.uint64(1), starts, ends, np.unique(np.searchsorted(starts, np.flatnonzero(breaks)))


def _words(text: bytes, lang: str, places: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of the words of a text of any length, different in each language, and 0 for each break between them.

    With ``places``, also where each word starts and ends.
    """
    parts, at, seed = [], 0, _seed(lang)
    while at < len(text):
        end = len(text) if len(text) - at <= _BLOCK else text.rfind(b" ", at, at + _BLOCK)
        if end <= at:
            end = text.find(b" ", at + _BLOCK)
            end = len(text) if end < 0 else end
        hashes, starts, ends, before = _block_words(text[at:end], seed)
        found = (hashes, starts + at, ends + at) if places else (hashes,)
        parts.append([np.insert(x, before, 0) for x in found])
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts))


def _longer(shorter: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer than ``shorter``."""
    return mix(shorter * np.uint64(0x9E3779B97F4A7C15) + last)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _active(words: np.ndarray, since: np.ndarray, step: int, shards: int, longest: int) -> Iterator[tuple]:
    """Length, hashes and starting steps of the phrase occurrences that count in this step."""
    if step < shards:
        at = words[words != 0]
        yield 1, at, np.zeros(len(at), np.uint8)
    phrase, reached = words, np.where(words == 0, _NEVER, since[_slot(words)])
    for k in range(2, longest + 1):
        start = np.maximum(reached[:-1], reached[1:])
        phrase = _longer(phrase[:-1], words[k - 1 :])
        counts = (start <= step) & (start > step - shards)
        yield k, phrase[counts], start[counts]
        # Another phrase may have taken the slot first: what extends a phrase never starts before it.
        reached = np.maximum(start, since[_slot(phrase)])


def _tally(hashes: np.ndarray, tag: int) -> pd.DataFrame:
    """How often each hash occurs."""
    hashes = np.sort(hashes)
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return pd.DataFrame({"h": hashes[first].view(np.int64), "tag": tag, "n": np.diff(first, append=len(hashes))})


def _count(since: Broadcast, step: int, shards: int, longest: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text in _gathered(batches):
            words = _words(text, lang)[0]
            if step < shards:
                yield pd.DataFrame({"h": _seed(lang).reshape(1).view(np.int64), "tag": 0, "n": np.count_nonzero(words)})
            for k, hashes, start in _active(words, since.value, step, shards, longest):
                for first in range(max(0, step - shards + 1), step + 1):
                    same = hashes[start == first]
                    if len(same):
                        yield _tally(same, first * 8 + k)

    return run


def _new_slots(counts: DataFrame, least: int, longest: int) -> np.ndarray:
    """Whether each slot holds a phrase that has been seen ``least`` times and may be extended.

    The bits are packed by the executors: at most ``2 ** _SLOT_BITS`` bits reach the driver.
    """
    at = F.shiftrightunsigned("h", 64 - _SLOT_BITS) + 1
    rows = counts.where((F.col("n") >= least) & (F.col("tag") % 8).between(1, longest - 1)).groupBy(
        F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(1 << _SLOT_BITS, bool)
    for bucket, bits in rows.collect():
        flags = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        out[(bucket - 1) * len(flags) : bucket * len(flags)] = flags
    return out


def _sharded(docs: DataFrame, shards: int) -> StoredTable:
    """The texts in ``shards`` parts of like size, so that a scan of one part reads nothing else."""
    spark, path = docs.sparkSession, f"{shared_dir(docs.sparkSession)}/haulcheck/phrases-{uuid.uuid4().hex}"
    rows = docs.where("text <> ''").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text",
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    rows.write.partitionBy("shard").parquet(path)
    return StoredTable(spark.read.schema(rows.schema).parquet(path), path)


def count_phrases(texts: DataFrame, least: int, longest: int = 4, shards: int = 2) -> StoredTable:
    """Count words and all phrases of up to ``longest`` words found ``least`` times or more.

    ``texts`` has the columns ``lang, text, shard``. The result has a hash per
    phrase, its length in the lower three bits of ``tag`` (0: all words of a
    language) and its count ``n``.
    """
    spark = texts.sparkSession
    since = np.full(1 << _SLOT_BITS, _NEVER, np.uint8)
    total, step, last_start = None, 0, 0
    while step < last_start + shards:
        shared = spark.sparkContext.broadcast(since)
        found = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInPandas(
            _count(shared, step, shards, longest), _COUNTS)
        if total is not None:
            found = found.unionByName(total.frame)
        # A phrase that has had its full cycle and is still rare is forgotten.
        unfinished = F.floor(F.col("tag") / 8) + shards - 1 > step
        now = store(found.groupBy("h", "tag").agg(F.sum("n").alias("n")).where(
            (F.col("n") >= least) | unfinished | (F.col("tag") == 0)), "phrase-counts")
        if total is not None:
            total.discard()
        total, step = now, step + 1
        fresh = _new_slots(total.frame, least, longest) & (since == _NEVER)
        if fresh.any():
            since = np.where(fresh, np.uint8(step), since)
            last_start = step
        shared.destroy()
    return total


def _spell(wanted: Broadcast, longest: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, np.uint64)
        for lang, text in _gathered(batches):
            words, starts, ends = _words(text, lang, places=True)
            by_size, inside, rows = [words], words != 0, []
            signed = [words.view(np.int64)]
            for k in range(2, longest + 1):
                by_size.append(_longer(by_size[-1][:-1], words[k - 1 :]))
                signed.append(by_size[-1].view(np.int64))
                inside = inside[:-1] & (words[k - 1 :] != 0)
                at = np.flatnonzero(inside & wanted.value[_slot(by_size[-1])])
                found, first = np.unique(by_size[-1][at], return_index=True)
                new = ~np.isin(found, seen)
                seen = np.concatenate([seen, found[new]])
                for i in at[first[new]].tolist():
                    phrase = b" ".join(text[starts[i] : ends[i + k - 1]].split()).decode()
                    rows.append((signed[k - 1][i], phrase, [signed[j - 1][i] for j in range(1, k)],
                                 [signed[k - j - 1][i + j] for j in range(1, k)]))
            yield pd.DataFrame(rows, columns=["h", "phrase", "heads", "tails"]).assign(lang=lang)

    return run


def _spelled(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Text and parts of each phrase in ``frequent``.

    Every task spells a phrase that it meets. So a small share of the texts is read first, and more
    texts only for the phrases that are still missing; the last share is all the rest.
    """
    spark, found, missing = texts.sparkSession, [], frequent.select("h", "tag", "n")
    share = F.pmod(F.xxhash64("text"), F.lit(32))
    for part in (share < 1, share.between(1, 4), share > 4):
        wanted = spark.sparkContext.broadcast(_new_slots(missing, 0, longest + 1))
        rows = texts.where(part).select("lang", "text").mapInPandas(_spell(wanted, longest), f"{_PHRASES}, lang string")
        once = rows.join(missing, "h", "left_semi").groupBy("h").agg(
            F.min(F.struct("lang", "phrase", "heads", "tails")).alias("p")).select("h", "p.*")
        found.append(store(once, "phrases").frame)
        missing = missing.join(found[-1], "h", "left_anti")
        if missing.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, found)


def phrase_table(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases with their text and count ``a``, and the counts that they are judged by.

    Each phrase has the hashes of its beginnings (``heads``) and of what follows them (``tails``).
    """
    texts = _sharded(docs, shards)
    counts = count_phrases(texts.frame, least, longest, shards).frame
    frequent = counts.where((F.col("tag") % 8 > 1) & (F.col("n") >= least))
    phrases = _spelled(texts.frame, frequent, longest).join(frequent.select("h", F.col("n").alias("a")), "h")
    texts.discard()
    return phrases, counts


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80,
                 shards: int = 2) -> DataFrame:
    """The phrases of each language whose parts are most often found together.

    A phrase is cut where its parts belong together least: there its score, the
    count ``a`` over the mean of the counts ``l`` and ``r`` of both parts, in
    millionths, is lowest. A phrase found inside a longer one in ``covered`` percent of
    cases or more is left out. The ``top`` scores of each language are returned
    with its number of words ``n``.

    Words end at blanks and tabs, phrases also at punctuation and line ends. Case
    matters for letters other than A to Z. A null text has no words; a null
    language is ``und``. Repeated rows count as often as they occur. Other
    columns are ignored. Without documents the result is empty.
    """
    phrases, counts = phrase_table(docs, least, longest, shards)
    part = lambda name, of: counts.where(F.col("tag") % 8 > 0).select(F.col("h").alias(of), F.col("n").alias(name))
    cuts = phrases.select("h", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "at")).select(
        "h", "a", "cut", "at.*").join(part("l", "heads"), "heads").join(part("r", "tails"), "tails")
    score = F.expr("cast(a as decimal(20)) * 2000000 div (l + r)")
    weakest = cuts.groupBy("h").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("c")).select("h", "c.*")
    # The longest phrases around a phrase are found no more often than those with one word more.
    around = phrases.where(F.size("heads") > 1).select(
        F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1))).alias("h"), "a").groupBy("h").agg(
        F.max("a").alias("longer"))
    free = phrases.join(around, "h", "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20)") * 100 < F.col("a") * covered))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.join(weakest, "h").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = counts.where("tag = 0").select(F.col("h").alias("of_lang"), "n")
    seed = F.pandas_udf(lambda langs: langs.map(lambda x: int(_seed(x).astype(np.int64))), "long")
    return ranked.withColumn("of_lang", seed("lang")).join(sizes, "of_lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
