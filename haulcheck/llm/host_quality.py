"""Text quality rules with a verdict per source.

Each text is measured and checked on its own. Failures are then counted per
source, and each failure rate is shrunk towards the rate of all sources: a beta
distribution fitted to the sources' rates is the prior, so a source with few
documents is judged mostly by the others. Documents of a source whose shrunk
rate is above the limit are rejected too, because most of such a source is junk.

Everything is built from Spark expressions and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store
from .words import SPACES, spaced

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Most symbols a text may have for 100 characters of its words.
MAX_SYMBOL_PERCENT = 10
#: Most lines that may repeat an earlier one. Good short texts do have one repeat in three lines.
MAX_DUP_LINE_PERCENT = 35
#: A source is rejected when more than this share of its documents is expected to fail.
MAX_FAILURE_RATE = 0.8


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_word_count(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in ``words``."""
    hashes = lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.greatest(F.size(w) - 2, F.lit(0)))
    by_hash = lambda h: F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeated = lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, k: same(F.get(s, k - 1), x) | same(F.get(s, k + 1), x)), lambda x: x["i"]))
    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"), i.alias("last")), lambda a: a["n"])
    # Most texts repeat no window; a set of the hashes tells so without sorting.
    return _with(words, lambda w: _with(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_with(by_hash(h), lambda s: covered(repeated(s))))))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with word, character, symbol, repeated-line and repeated-word counts, ``base_failed`` and ``text_failed``.

    ``base_failed`` tells texts that are too short or repeat their words;
    ``text_failed`` adds those with too many symbols or repeated lines. A null
    text counts as an empty one, which fails both.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    in_words = lambda joined: _with(
        F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, " ")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(joined) - F.greatest(F.size(words) - 1, F.lit(0))).cast("long").alias("word_chars"),
            repeated_word_count(words).cast("long").alias("n_repeat_words")))
    out = docs.withColumns({
        "_in_words": _with(spaced(F.col(text_col)), in_words),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_in_lines": _with(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
    })
    out = out.withColumns({c: F.col(f"_in_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")} | {
        c: F.col(f"_in_lines.{c}") for c in ("n_lines", "n_dup_lines")}).drop("_in_words", "_in_lines")
    out = out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return out.withColumn("text_failed", F.col("base_failed") | (
        100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")) | (
        100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines")))


def beta_prior(rates: DataFrame) -> tuple[float, float]:
    """Beta distribution with the mean and spread of the sources' failure rates, by moments.

    Without spread between sources, or with one source, the prior weighs as much as two documents.
    """
    mean, spread = rates.agg(F.avg(F.col("failed") / F.col("n")), F.var_samp(F.col("failed") / F.col("n"))).first()
    if mean is None:
        return 1.0, 1.0
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    weight = max(mean * (1 - mean) / spread - 1, 2.0) if spread else 2.0
    return mean * weight, (1 - mean) * weight


def host_verdicts(measured: DataFrame, host_col: str = "source", max_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """``host, failure_rate, host_failed`` for every source; documents without one share the null source."""
    rates = store(measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("text_failed").alias("failed")), "failure-rates").frame
    a, b = beta_prior(rates)
    rate = (F.col("failed") + a) / (F.col("n") + a + b)
    return rates.select("host", rate.alias("failure_rate"), (rate > max_rate).alias("host_failed"))


def quality_report(docs: DataFrame, host_col: str = "source", max_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Measures of every document, whether it is too short or repetitive, and whether it passes all rules and is kept.

    The measures are computed once and stored without the texts; the verdict of
    the source is joined back to each document.
    """
    measured = store(text_measures(docs.select("doc_id", host_col, "text")).drop("text"), "measures").frame
    hosts = host_verdicts(measured, host_col, max_rate)
    return measured.join(hosts, F.col(host_col).eqNullSafe(F.col("host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("text_failed") & ~F.col("host_failed")).alias("kept"), "failure_rate")


def keep_good(docs: DataFrame, host_col: str = "source", max_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """The documents that pass the rules themselves and come from a source that passes.

    All columns are kept, and repeated rows stay or go together. A row without an
    id stays, because no verdict can be joined to it.
    """
    bad = quality_report(docs, host_col, max_rate).where(~F.col("kept")).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti")
