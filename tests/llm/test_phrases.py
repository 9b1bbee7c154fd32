"""Phrase counts and scores against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulcheck.llm import phrases

from .conftest import documents


def plain_collocations(rows, least, longest, top, covered):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and " " in p}
        rows = []
        for p, a in found.items():
            inside = any(f" {p} " in f" {q} " and q != p and 100 * b >= covered * a for q, b in found.items())
            if not inside:
                w = p.split(" ")
                cuts = [(2_000_000 * a // (f[" ".join(w[:k])] + f[" ".join(w[k:])]), k) for k in range(1, len(w))]
                score, k = min(cuts)
                rows.append((-score, -a, p.encode(), f[" ".join(w[:k])], f[" ".join(w[k:])]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return out


@pytest.mark.parametrize("shards", [2, 3])
def test_collocations_equal_a_plain_count(spark, shards):
    r = random.Random(4)
    common = ["New York", "in the end", "für", "at the end of", "a", "b", "c", "ÄB", "x\x1cy", "the"]
    text = lambda: "".join(r.choice(common) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(r.randint(0, 80)))
    rows = [(r.choice(["en", "en", "de", None]), text()) for _ in range(120)]
    rows += [("fr", None), ("fr", ""), ("fr", " \n"), ("de", "once " * 3000), *rows[:20]]
    frame = spark.createDataFrame([(i, t, lang, "clash") for i, (lang, t) in enumerate(rows)],
                                  "doc_id long, text string, lang string, h string")
    got = phrases.collocations(frame, least=12, longest=4, top=25, shards=shards).collect()
    want = plain_collocations(rows, 12, 4, 25, 80)
    assert len(want) > 40 and sorted(tuple(x) for x in got) == sorted(want)


def test_counts_are_whole_when_two_phrases_share_a_slot(spark):
    # Made-up words: a pair "w w" has the slot of another word, which is frequent earlier than w.
    hashes = phrases._words(" ".join(f"w{i}" for i in range(20_000)).encode(), "en")[0]
    others = phrases._words(" ".join(f"x{i}" for i in range(20_000)).encode(), "en")[0]
    _, w, x = np.intersect1d(phrases._slot(phrases._longer(hashes, hashes)), phrases._slot(others), return_indices=True)
    rows = [("en", f"w{w[0]} " * 10 + "." + f"x{x[0]}. " * 12)] * 2
    frame = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)],
                                  "doc_id long, text string, lang string").coalesce(1)
    got = phrases.collocations(frame, least=12).collect()
    want = plain_collocations(rows, 12, 4, 2000, 80)
    assert len(want) == 1 and [tuple(x) for x in got] == want


def test_word_hashes_do_not_depend_on_their_place(monkeypatch):
    text = b"ab\xffcd ab  cd a\xff\xff x ab cd\xff" + b"long" * 30 + b" ab"
    hashes, starts, ends = phrases._words(text, "en", places=True)
    found = defaultdict(set)
    for h, start, end in zip(hashes.tolist(), starts.tolist(), ends.tolist()):
        found[text[start:end] if h else b"\xff"].add(h)
    assert all(len(h) == 1 for h in found.values()) and len(set.union(*found.values())) == len(found) == 6
    for block in (8, 20, 64, 5000):
        monkeypatch.setattr(phrases, "_BLOCK", block)
        again, begin, end = phrases._words(text, "en", places=True)
        assert (again == hashes).all() and (begin[again != 0] == starts[hashes != 0]).all()
        assert (end[again != 0] == ends[hashes != 0]).all()
    assert not set(phrases._words(text, "de")[0].tolist()) & set(hashes[hashes != 0].tolist())


def test_no_documents_have_no_phrases(spark, no_docs):
    assert phrases.collocations(no_docs).collect() == []
    assert phrases.collocations(documents(spark, [None, "", "a b"])).collect() == []
