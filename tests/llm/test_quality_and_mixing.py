"""Quality measures, source verdicts and the balanced mix against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulcheck.llm import host_quality, source_mixing

from .conftest import SCHEMA, documents


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i : i + 3])].append(i)
    covered = {i + d for places in at.values() if len(places) > 1 for i in places for d in range(3)}
    n, repeats = len(words), len(covered)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeats,
            n < 50 or 100 * repeats > 50 * n)


def test_measures_match_plain_python(spark, texts):
    odd = [*texts, "a b a b a b a", "x\n\nx\n x\nx", "#<b> & 5%\n" * 60, "é ü\x0bß\x0cz", "same same same"]
    got = {r.doc_id: tuple(r)[1:7] for r in host_quality.quality_report(documents(spark, odd)).collect()}
    assert got == {i: measures(t) for i, t in enumerate(odd)}


def test_a_bad_source_takes_its_good_texts_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 40 else "short", "en", f"s{i % 4}", 1) for i in range(400)]
    rows += [(1000 + i, "short" if i else good, "en", "farm", 1) for i in range(300)] + [(2000, good, "en", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in host_quality.keep_good(docs).collect()}
    assert 1000 not in kept and 2000 in kept and kept == {i for i, t, *_ in rows if t == good} - {1000}


def test_symbol_junk_and_repeated_lines_go(spark):
    """The texts are made up for the test, the corrupted ones too."""
    words = [f"w{i}" for i in range(100)]
    good = " ".join(words)
    junk = " ".join(w + "#|" * (i % 2) for i, w in enumerate(words))
    few_symbols = good + " #*$%&"
    menu = good + "\nHome" * 4
    one_repeat = good + "\nHome" * 2
    docs = documents(spark, [good, junk, few_symbols, menu, one_repeat])
    report = {r.doc_id: r for r in host_quality.quality_report(docs).collect()}
    assert not any(r.base_failed for r in report.values())
    assert {i for i, r in report.items() if r.kept} == {r.doc_id for r in host_quality.keep_good(docs).collect()} == {0, 2, 4}


def test_symbol_junk_counts_against_its_source(spark):
    """The texts are made up for the test, the corrupted ones too."""
    good = " ".join(f"w{i}" for i in range(60))
    junk = good.replace("w", "#|")
    rows = [(i, good, "en", f"s{i % 4}", 1) for i in range(400)] + [(1000 + i, junk if i else good, "en", "farm", 1) for i in range(300)]
    assert {r.doc_id for r in host_quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()} == set(range(400))


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 490)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert got["b"] == 30 and sum(got.values()) == pytest.approx(2000)
    assert got["c"] == pytest.approx(3 * got["a"]) and got[None] == pytest.approx(got["a"])


def test_flight_keeps_number_and_size():
    r = np.random.default_rng(0)
    p, size = r.random(500), r.integers(1, 900, 500).astype(float)
    q = source_mixing.flight(p, size, r.random(500))
    assert q.sum() == pytest.approx(p.sum()) and (q * size).sum() == pytest.approx((p * size).sum())
    assert ((q > 1e-9) & (q < 1 - 1e-9)).sum() <= 2


@pytest.mark.parametrize("chance", [0.04, 0.5, 0.93])
def test_long_documents_leave_no_error_behind(chance):
    r = np.random.default_rng(3)
    size = np.concatenate(([12_000, 9_000, 4_000], r.integers(5, 400, 400))).astype(float)
    p = np.full(len(size), chance)
    for seed in range(20):
        q = source_mixing.settle_long(p, size, np.random.default_rng(seed).random(len(size)))
        assert ((q >= 0) & (q <= 1)).all() and (q * size).sum() == pytest.approx((p * size).sum())
        assert set(np.round(q[:3], 9)) <= {0, 1}


@pytest.mark.parametrize("block", [100, 2000])
def test_a_source_with_one_very_long_document_comes_near_its_target(spark, monkeypatch, block):
    monkeypatch.setattr(source_mixing, "_BLOCK", block)
    r = np.random.default_rng(2)
    words = [*(int(x) for x in r.integers(1, 90, 1200)), 6000, 5000]
    rows = [(i, "w " * n, "en", "ab"[i % 2], 1) for i, n in enumerate(words)]
    taken, target = defaultdict(int), {}
    for x in source_mixing.mixing_report(spark.createDataFrame(rows, SCHEMA)).collect():
        taken[x.target] += x.taken
    assert len(taken) == 2 and all(abs(have - want) <= 0.005 * want for want, have in taken.items())


def test_mix_reaches_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "_BLOCK", 100)
    r = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(r.integers(0, 90))), "en", [None, "a", "b", "b", "b"][i % 5], 1) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, None, "en", "a", 0)], SCHEMA)
    found = source_mixing.mixing_report(docs).collect()
    assert sorted(found) == sorted(source_mixing.mixing_report(docs.repartition(3)).collect())
    taken, target = defaultdict(int), {}
    for x in found:
        assert x.taken <= 3 * x.size
        taken[x.target] += x.taken
    assert len(found) == 2001 and all(abs(have - want) <= 90 for want, have in taken.items())
    assert source_mixing.take_mix(docs).columns == docs.columns


def test_repeated_rows_and_missing_ids(docs, untidy_docs):
    """Repeated rows share their fate; a row without an id stays, once."""
    n = docs.count()
    good = {r.doc_id for r in host_quality.quality_report(untidy_docs).where("kept").collect()} - {None}
    kept = [r.doc_id for r in host_quality.keep_good(untidy_docs).collect()]
    assert kept.count(None) == n and sorted(i for i in kept if i is not None) == sorted(2 * list(good))
    found = source_mixing.mix_sources(untidy_docs).collect()
    assert len(found) == 3 * n and {r.repeats for r in found if r.doc_id is None} == {1}
    times = {r.doc_id: r.repeats for r in found if r.doc_id is not None}
    taken = Counter(r.doc_id for r in source_mixing.take_mix(untidy_docs).collect())
    assert taken == Counter({None: n, **{i: 2 * t for i, t in times.items()}})


def test_no_documents(no_docs):
    assert host_quality.quality_report(no_docs).collect() == []
    assert source_mixing.mixing_report(no_docs).collect() == []
