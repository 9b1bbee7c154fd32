"""Number of tokens of each text, from a tokenizer compiled into a state machine.

The machine reads a text character by character. Each transition tells the next
state and how many tokens are now certain. States are the pieces of text that
are still open: a piece ends where no token can reach across. Transitions are
compiled when they are first taken, so a worker compiles the words it meets.

A chunk that begins in the middle of a text starts from an unknown state. What it
does to any state is known all the same: it completes the open piece, emits a
fixed number of tokens and leaves another piece open. Two such maps compose into
one, in any grouping, so the chunks of a long text are read in parallel.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_BLANK = frozenset(" \t\n\x0b\f\r")
#: White space by some definitions only; it may join a blank behind it in one token.
_UNSURE = frozenset(map(chr, [*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                              0x205F, 0x3000]))
_MARKS = frozenset(".,;:!?")
#: States kept by a worker, and piece counts remembered for words beyond them.
_STATES, _COUNTS = 200_000, 200_000
#: Longer pieces, such as unspaced scripts or encoded data, are collected and not compiled.
_LONG = 40


def _ends(last: str, char: str) -> bool:
    """Whether a piece that ends in ``last`` is complete when ``char`` follows."""
    if char in _BLANK:
        return last not in _BLANK and last not in _UNSURE
    return char in _MARKS and last.isascii() and last.isalpha()


class _State(dict):
    """Transitions of one state: character to next state and number of tokens emitted."""

    __slots__ = ("machine", "piece")

    def __init__(self, machine: TokenCounter, piece: str):
        self.machine, self.piece = machine, piece

    def __missing__(self, char: str) -> tuple:
        machine, piece = self.machine, self.piece
        if piece and _ends(piece[-1], char):
            move = machine.start[char][0], machine.tokens(piece)
        elif len(piece) < _LONG:
            move = _State(machine, piece + char), 0
        else:
            return _LongPiece(machine, piece + char), 0
        if machine.states < _STATES or not piece:
            machine.states += 1
            self[char] = move
        return move


class _LongPiece:
    """The state of a piece that is too long to compile."""

    def __init__(self, machine: TokenCounter, piece: str):
        self.machine, self.read = machine, list(piece)

    @property
    def piece(self) -> str:
        return "".join(self.read)

    def __getitem__(self, char: str) -> tuple:
        if _ends(self.read[-1], char):
            return self.machine.start[char][0], self.machine.tokens(self.piece)
        self.read.append(char)
        return self, 0


class ChunkMap(NamedTuple):
    """What a chunk does to any state: ``head`` completes the open piece, ``inner`` tokens follow, ``tail`` stays open.

    A chunk in which no piece ends has only a ``head``; its ``inner`` is -1.
    """

    head: str
    inner: int
    tail: str


class TokenCounter:
    """Counts the tokens of texts as a byte-level tokenizer gives them, without added special tokens.

    Special strings inside a text are single tokens, as the tokenizer's default has it.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"] or any(
                set(t["content"]) & (_BLANK | _MARKS) for t in parts["added_tokens"]):
            raise ValueError("only byte-level tokenizers without normalizer can be compiled")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.known: dict[str, int] = {}
        self.states = 0
        self.start = _State(self, "")

    def tokens(self, piece: str) -> int:
        """Tokens of one complete piece."""
        n = self.known.get(piece)
        if n is None:
            word = piece.removeprefix(" ")
            if word.isascii() and word.isalpha():
                n = len(self.model.tokenize(piece.replace(" ", "Ġ")))
            else:
                n = len(self.tokenizer.encode(piece, add_special_tokens=False))
            if len(self.known) >= _COUNTS:
                self.known.clear()
            if len(piece) <= _LONG:
                self.known[piece] = n
        return n

    def run(self, text: str) -> tuple[int, str]:
        """Tokens that are certain after ``text``, and the piece that is still open."""
        state, total = self.start, 0
        for char in text:
            state, n = state[char]
            total += n
        return total, state.piece

    def count(self, text: str) -> int:
        total, rest = self.run(text)
        return total + (self.tokens(rest) if rest else 0)

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The map of a chunk whose starting state is unknown."""
        cut = next((i for i in range(1, len(chunk)) if _ends(chunk[i - 1], chunk[i])), None)
        return ChunkMap(chunk, -1, "") if cut is None else ChunkMap(chunk[:cut], *self.run(chunk[cut:]))

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of chunk ``a`` followed by chunk ``b``."""
        if a.inner < 0 and b.inner < 0:
            return self.chunk_map(a.head + b.head) if _ends(a.head[-1], b.head[0]) else ChunkMap(a.head + b.head, -1, "")
        if a.inner < 0:
            first, rest = self.chunk_map(a.head + b.head), b
            if first.inner < 0:
                return ChunkMap(first.head, b.inner, b.tail)
            return ChunkMap(first.head, first.inner + self.tokens(first.tail) + b.inner, b.tail)
        total, rest = self.run(a.tail + b.head)
        if b.inner < 0:
            return ChunkMap(a.head, a.inner + total, rest)
        return ChunkMap(a.head, a.inner + total + self.tokens(rest) + b.inner, b.tail)

    def total(self, chunk: ChunkMap) -> int:
        """Tokens of a whole text from its map."""
        return self.count(chunk.head) + (0 if chunk.inner < 0 else chunk.inner + self.tokens(chunk.tail))


@functools.lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """One machine per worker process, shared by its tasks."""
    return TokenCounter(definition)


def _long_text_counts(docs: DataFrame, tokenizer: Broadcast, chunk: int) -> DataFrame:
    """Token count per distinct long text, by its digest. The chunks of a text are spread over all tasks."""
    parts = docs.select(F.sha2("text", 256).alias("digest"), "text", F.explode(F.sequence(
        F.lit(0), F.floor((F.char_length("text") - 1) / chunk).cast("int"))).alias("part"))
    parts = parts.groupBy("digest", "part").agg(
        F.any_value(F.expr(f"substr(text, part * {chunk} + 1, {chunk})")).alias("chunk"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = counter(tokenizer.value)
        for batch in batches:
            maps = pd.DataFrame([machine.chunk_map(c) for c in batch["chunk"]], columns=ChunkMap._fields)
            yield pd.concat([batch[["digest", "part"]], maps], axis=1)

    def compose(maps: pd.DataFrame) -> pd.DataFrame:
        machine = counter(tokenizer.value)
        rows = maps.sort_values("part")[list(ChunkMap._fields)].itertuples(index=False, name=None)
        whole = functools.reduce(machine.compose, (ChunkMap(*row) for row in rows))
        return pd.DataFrame({"digest": maps["digest"][:1], "n_tokens": [machine.total(whole)]})

    maps = parts.mapInPandas(read, "digest string, part int, head string, inner long, tail string")
    return maps.groupBy("digest").applyInPandas(compose, "digest string, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: Broadcast, limit: int = 1024, chunk: int = 1 << 20) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    A null text is empty and has no tokens. Every row is counted, repeated rows and
    rows without ``doc_id`` too; other columns are ignored. Texts of more than
    ``chunk`` characters are read in chunks of that size.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        machine = counter(tokenizer.value)
        return texts.map(lambda text: machine.count(text) if text else 0)

    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    long = docs.where(is_long)
    counted = docs.where(~is_long).select("doc_id", "text", tokens("text").alias("n_tokens")).unionByName(
        long.select("doc_id", "text", F.sha2("text", 256).alias("digest")).join(
            _long_text_counts(long, tokenizer, chunk), "digest").select("doc_id", "text", "n_tokens"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
