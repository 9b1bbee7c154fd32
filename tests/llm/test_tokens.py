"""Encoding, token files and packing as exact round trips."""

import functools
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulcheck.llm import packing, token_blocks
from haulcheck.llm.tokens import Encoder, encoder
from haulcheck.llm.words import WordHashes


@functools.cache
def plain(name):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return t


def plain_ids(name, text):
    return plain(name).encode(text or "", add_special_tokens=False).ids


ODD = ["It's 12.5% of  Größe,\n\n\tnaïve… ", "a  b  c", "x\x1cy \x1f z", " lead", "trail  \n", "ÀÉ İstanbul ΣΑΣ σ",
       "<|endoftext|> a", "é ö", "日本語 テスト 🙂", "don't WE'LL 'tis", "a.b,c;d! 3rd", "½ ² ª º"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_ids(name, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        enc = encoder(f.read())
    for t in [*ODD, *[t for t in texts if t]]:
        assert np.frombuffer(enc.ids(t), "<u4").tolist() == plain_ids(name, t), t[:80]


@pytest.mark.parametrize("name, remembered", [
    ("byte_bpe_50k.json", {"Word", " word", "word", ",", ".", "\n", " (", ")"}), ("word_bpe_49k.json", {"word", ",", ".", "(", ")"})])
def test_a_word_is_remembered_without_the_marks_around_it(name, remembered):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        enc = Encoder(f.read())
    text = "Word, word. word\nword, (word) word."
    assert np.frombuffer(enc.ids(text), "<u4").tolist() == plain_ids(name, text)
    assert set(enc) == remembered


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(st.text(st.one_of(st.sampled_from("ab 'sStTlLdm.,1 2\n\t\x85\xa0\x1cÉσΣ日\u0301"), st.characters(codec="utf-8", max_codepoint=0x2100))))
def test_any_mix_of_characters_gives_the_tokenizers_ids(name, text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        enc = encoder(f.read())
    assert np.frombuffer(enc.ids(text), "<u4").tolist() == plain_ids(name, text)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=300))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert token_blocks.decode_block(b"xy" + token_blocks.encode_block(ids), 2).tolist() == ids.tolist()


def test_blocks_are_small_and_start_where_the_index_says():
    ids = np.random.default_rng(2).geometric(0.01, 5000).astype(np.uint32)
    starts, data = token_blocks.encode_ids(ids)
    assert token_blocks.decode_block(data, starts[3]).tolist() == ids[3072:4096].tolist()
    assert len(data) < 1.5 * len(ids)


def test_files_hold_all_documents_in_order(spark, docs, texts, word_tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_blocks.write_token_files(docs, path, word_tokenizer, end_id=1)
    at = 0
    rows = sorted(token_blocks.read_token_files(spark, path).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*plain_ids("word_bpe_49k.json", text), 1] and r.start == at
        at += len(ids)


@pytest.mark.parametrize("n", [1, 63, 64, 65, 341, 342, 512, 515, 1023, 1024, 1025, 5000])
def test_cut_lengths_cover_a_document(n):
    sizes = packing.cut_lengths(n, 1024)
    assert sum(sizes) == n and min(sizes) > 0 and max(sizes) <= 1024 and len(sizes) <= n // 1024 + 5


def test_sequences_hold_every_id_once_without_gaps(docs, texts, byte_tokenizer):
    by_doc, by_seq = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, byte_tokenizer, end_id=0).collect():
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_seq[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i])
        assert [x for _, ids in pieces for x in ids] == [*plain_ids("byte_bpe_50k.json", text), 0]
    assert sorted(by_seq) == list(range(len(by_seq)))
    filled = []
    for pieces in by_seq.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces])
        assert [at for at, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 1024
        filled.append(ends[-1])
    assert sum(filled) > 0.95 * 1024 * len(filled)


def test_no_documents(spark, no_docs, byte_tokenizer, tmp_path):
    assert packing.packing_report(no_docs, byte_tokenizer, 0).collect() == []
    token_blocks.write_token_files(no_docs, str(tmp_path / "t"), byte_tokenizer, 0)
    assert token_blocks.read_token_files(spark, str(tmp_path / "t")).collect() == []


def test_hashing_words_frees_the_encoder(byte_tokenizer):
    encoder(byte_tokenizer.value).ids("some words")
    assert encoder.cache_info().currsize > 0
    WordHashes()
    assert encoder.cache_info().currsize == 0
