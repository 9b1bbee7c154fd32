"""Repeated passages and near duplicates against direct comparison of all texts."""

import hashlib
import itertools
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcheck.llm import minhash_dedup, substring_dedup
from haulcheck.llm.words import WordHashes, in_parts
from haulcheck.operators import marks

from .conftest import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeats_by_comparison(texts, window):
    seen, out = {}, {}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        drop = set()
        for j in range(len(w) - window + 1):
            if seen.setdefault(tuple(w[j : j + window]), i) < i:
                drop.update(range(j, j + window))
        kept = [x for j, x in enumerate(w) if j not in drop]
        out[i] = (len(w), len(drop), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


@pytest.mark.parametrize("window", [20, 50])
def test_repeats_match_comparison_of_all_windows(docs, texts, window):
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.repeat_report(docs, window).collect()}
    assert got == repeats_by_comparison(texts, window)
    assert any(removed for _, removed, _ in got.values())


def test_removal_keeps_columns_and_white_space(spark):
    shared = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [f"start\n\n{shared}", f"own  text\n{shared}\nlast line", shared, None]).withColumn(
        "n_removed", F.lit("old")).withColumn("spans", F.lit(1))
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert got[1].text == "own  text\nlast line" and got[1].n_removed == 60
    assert got[0].text.endswith("w59") and got[2].text == "" and got[3].text is None and got[0].spans == 1


def components_by_comparison(texts, k, percent):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[j : j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if x == b else x for x in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_groups_match_comparison_of_all_pairs(docs, texts):
    got = {r.doc_id: tuple(r)[1:] for r in minhash_dedup.near_duplicates(docs, 3, 0.85).collect()}
    assert got == components_by_comparison(texts, 3, 85)


def test_large_group_of_near_copies_is_split_into_blocks(spark, monkeypatch):
    """Copies that differ from each other more than from their origin hang together through few links."""
    monkeypatch.setattr(minhash_dedup, "_BLOCK", 16)
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(150):
        w = list(base)
        for at in rng.integers(0, 150, rng.integers(0, 9)):
            w[at] = f"x{rng.integers(1e6)}"
        texts.append(" ".join(w))
    got = {r.doc_id: tuple(r)[1:] for r in minhash_dedup.near_duplicates(documents(spark, texts), 3, 0.85).collect()}
    assert got == components_by_comparison(texts, 3, 85)


def test_repeated_rows_and_missing_ids(docs, untidy_docs, texts):
    """Repeated rows are one document; rows without an id change nothing and keep their text."""
    want = repeats_by_comparison(texts, 50)
    got = substring_dedup.repeat_report(untidy_docs).collect()
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == sorted(2 * [(i, *w) for i, w in want.items()])
    assert [r.n_removed for r in got if r.doc_id is None] == [0] * len(texts)
    groups = components_by_comparison(texts, 5, 80)
    got = minhash_dedup.near_duplicates(untidy_docs).collect()
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == sorted(2 * [(i, *w) for i, w in groups.items()])
    assert sorted(r.n_shingles for r in got if r.doc_id is None) == sorted(n for n, _ in groups.values())
    left = [r.doc_id for r in minhash_dedup.drop_near_duplicates(untidy_docs).collect()]
    assert left.count(None) == len(texts) and {i for i in left if i is not None} == {i for i, (_, c) in groups.items() if i == c}


def test_no_documents(no_docs):
    assert substring_dedup.repeat_report(no_docs).collect() == []
    assert minhash_dedup.near_duplicates(no_docs).collect() == []
    assert minhash_dedup.drop_near_duplicates(no_docs).columns == no_docs.columns


def test_anchors_are_shared_by_equal_windows():
    words = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    a, b = words, np.concatenate([words[200:250], words[:30]])
    pick = lambda w: set(substring_dedup.anchors(substring_dedup.window_hashes(w, 12), 39).tolist())
    assert pick(a) & pick(b) and len(pick(a)) < 60


def test_only_texts_with_repeats_are_joined(spark):
    """Texts without a mark go past the join; every id that is asked for has its mark."""
    rows = spark.range(-500, 20_000).withColumn("text", F.lit("wide"))
    flagged = marks.with_marks(rows, spark.range(-500, 20_000, 100), "id", "hit").where("hit")
    found = {r.id for r in flagged.collect()}
    assert found >= set(range(-500, 20_000, 100)) and len(found) < 250


def test_workers_keep_few_words_and_make_small_frames():
    known = WordHashes()
    known.of([b"%d" % i for i in range(250_000)])
    assert len(known) <= 100_000
    frame = pd.DataFrame({"doc": range(1201)})
    parts = list(in_parts(iter([frame, frame[:0]])))
    assert [len(p) for p in parts] == [500, 500, 201] and pd.concat(parts).equals(frame)
