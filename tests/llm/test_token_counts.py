"""Token counts of the compiled machine against the tokenizer itself."""

import functools
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulcheck.llm import token_counts

from .conftest import documents
from .test_tokens import ODD


@functools.cache
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@functools.cache
def plain():
    return Tokenizer.from_str(definition())


def expected(text):
    return len(plain().encode(text or "", add_special_tokens=False).ids)


PARTS = ["It's", " the", "end", ".", ",", "  ", "\n", "\n\n", "\t", "\u2028", "\u3000", " ", "\xa0", " ", "\x1c", "\x85", "é", "日本", "12", "'ll",
         "<|endoftext|>", "<|endof", "text|>", "?!", "a" * 30, "x", "🙂", "\x00", '"', "İ"]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(PARTS), max_size=14), st.lists(st.integers(0, 60), max_size=4))
def test_chunks_in_any_grouping_count_like_the_tokenizer(parts, cuts):
    machine, text = token_counts.counter(definition()), "".join(parts)
    assert machine.count(text) == expected(text)
    at = sorted({0, len(text), *[c for c in cuts if c < len(text)]})
    maps = [machine.chunk_map(text[a:b]) for a, b in zip(at, at[1:])]
    if maps:
        assert machine.total(functools.reduce(machine.compose, maps)) == expected(text)
        right = functools.reduce(lambda b, a: machine.compose(a, b), reversed(maps))
        assert machine.total(right) == expected(text)


def test_full_machine_still_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "_STATES", 20)
    monkeypatch.setattr(token_counts, "_COUNTS", 5)
    machine = token_counts.TokenCounter(definition())
    for text in ["some words beyond the states that are kept, and again: some words", *ODD]:
        assert machine.count(text) == expected(text)
    assert machine.states < 200


def test_counts_of_all_documents(spark, texts, byte_tokenizer):
    texts = [*texts, *ODD, "no blank " * 400, "x" * 3000, texts[5]]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.limit(30)).withColumnRenamed("source", "digest")
    got = token_counts.count_tokens(docs, byte_tokenizer, limit=200, chunk=1000).collect()
    assert len(got) == len(texts) + 30
    for r in got:
        n = expected(texts[r.doc_id])
        assert tuple(r) == (r.doc_id, len((texts[r.doc_id] or "").encode()), n, n > 200)


def test_without_documents(no_docs, byte_tokenizer):
    assert token_counts.count_tokens(no_docs, byte_tokenizer).collect() == []


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            token_counts.TokenCounter(f.read())
