"""Spelling groups against a comparison of all words."""

import random
import re
from collections import Counter

from haulcheck.llm import spelling

from .conftest import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts, shortest, least):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def test_groups_equal_a_comparison_of_all_words(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abé", k=r.randint(3, 7))) for _ in range(150)] + ["aaaaa", "aaaaaa", "aaaab", "×÷×÷×", "ÀÀÀÀa"]
    texts = [r.choice([" ", "-", "3", "\n", "ł", "漢"]).join(r.choices(words, weights=range(1, 156), k=60)) for _ in range(120)]
    texts += [None, "", "12 34", "ABABA Ababa abÉba", "longer" * 5000, texts[0]]
    got = spelling.spelling_groups(documents(spark, texts).withColumnRenamed("source", "word")).collect()
    want = plain_groups(texts, 5, 3)
    assert sorted((x.word, x.form or "", x.root, x.n, x.n_near, x.form_n) for x in got) == want
    assert sum(w[1] != "" for w in want) > 10


def test_long_chains_reach_their_root(spark):
    chain = ["x" * (10 + i) for i in range(9)]
    texts = [" ".join([w] * 3 * 2 ** i) for i, w in enumerate(chain)]
    got = {x.word: x.root for x in spelling.spelling_groups(documents(spark, texts)).collect()}
    assert got == dict.fromkeys(chain, chain[-1])


def test_no_words(spark, no_docs):
    assert spelling.spelling_groups(no_docs).collect() == []
    assert spelling.spelling_groups(documents(spark, [None, "", "seldom"])).collect() == []
