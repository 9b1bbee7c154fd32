"""Groups of words that differ by one letter, each with its most frequent spelling.

Every word gets an end mark and is written as a ring. Read from just behind one of
its letters, the ring shows all the others and then that letter. So two words that differ in
one letter share such a reading but for the last letter, and a word that lacks
the letter shares all of it. Sorted by what is shared, near words lie side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store

#: Letters A to Z, a to z and U+00C0 to U+00FF; all else separates words. Only A to Z are lowered.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
_HELD = 300_000
_END = "$"


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of at least ``shortest`` letters found ``least`` times or more in all texts, with their count ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= shortest]
            found.clear()
            return pd.DataFrame(kept, columns=["word", "n"])

        for batch in batches:
            for text in batch["text"].dropna():
                # Latin-1 has one byte per letter; what it lacks becomes a question mark and separates words.
                found.update(text.encode("latin-1", "replace").translate(_LETTERS).split())
                if len(found) >= _HELD:
                    yield rows()
        yield rows()

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def _readings(words: DataFrame) -> DataFrame:
    """All readings of each word's ring, split into what near words share and the letter skipped.

    A word is also read as the shorter one of a pair, with nothing skipped. Of equal letters in a row
    only the first counts as left out, since leaving out any of them gives the same word.
    """
    at, size = F.col("at"), F.char_length("word")
    ring = F.concat(F.expr("substr(word, at + 1)"), F.lit(_END), F.expr("substr(word, 1, at - 1)"))
    letter = F.expr("substr(word, at, 1)")
    skipped = words.select("word", "n", F.explode(F.sequence(F.lit(1), size)).alias("at")).select(
        "word", "n", ring.alias("shared"), letter.alias("letter"),
        ((at == 1) | (letter != F.expr("substr(word, at - 1, 1)"))).alias("omits"))
    whole = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at")).select(
        "word", "n", F.concat(F.expr("substr(word, at + 1)"), F.lit(_END), F.expr("substr(word, 1, at)")).alias("shared"),
        F.lit("").alias("letter"), F.lit(True).alias("omits"))
    return skipped.unionByName(whole)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number ``n_near`` and the most frequent, as ``near`` and ``near_n``.

    Words that share a reading differ in the skipped letter, so there are no more
    of them than letters in the alphabet, however many words there are. No pairs are
    built: each word looks through its own group and keeps a count and the best.
    """
    members = F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "letter", "omits"))
    groups = _readings(words).groupBy("shared").agg(members.alias("group")).where(F.size("group") > 1)

    def others(me: Column) -> Column:
        differs = lambda x: (x["letter"] != me["letter"]) & (
            ((x["letter"] != "") & (me["letter"] != "")) | (x["omits"] & me["omits"]))
        return F.filter("group", differs)

    seen = groups.select("group", F.explode("group").alias("me")).select(
        F.col("me.word").alias("word"), others(F.col("me")).alias("near")).where(F.size("near") > 0)
    return seen.groupBy("word").agg(
        F.sum(F.size("near")).alias("n_near"),
        F.min(F.array_min(F.transform("near", lambda x: F.struct(x["order"], x["word"])))).alias("best"),
    ).select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to.

    Each round doubles the steps taken. Counts at least double from form to form, so
    a chain has fewer than 64 steps and six rounds are enough for any corpus.
    """
    roots = store(forms.select("word", F.col("form").alias("root")), "spellings")
    while True:
        further = roots.frame.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = store(roots.frame.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spellings")
        roots.discard()
        if now.frame.where("moved").isEmpty():
            return now.frame.drop("moved")
        roots = now


def spelling_groups(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word with its usual spelling.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other. ``form`` is the most frequent near word (the first in code-point order, if several), if it is
    at least ``ratio`` times as frequent as the word; ``root`` follows forms to the last one and is the
    word itself if it has none. Words are found in whole texts, repeated rows included; a null text has
    none, and without words the result is empty. ``ratio`` must be 2 or more.
    """
    counted = store(word_counts(docs, shortest, least), "words")
    words = counted.frame
    known = store(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("near_n") >= ratio * F.col("n"), F.col(c)).alias(name) for c, name in (("near", "form"), ("near_n", "form_n"))],
    ), "near-words").frame
    counted.discard()
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
