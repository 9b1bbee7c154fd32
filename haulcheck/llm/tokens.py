"""Fast exact encoding of whole texts with a public byte-pair tokenizer.

Byte-pair merges never cross a word, so the ids of a text are the ids of its
words in a row. Each worker remembers the ids of the words it has met, without
the marks around them.
"""

from __future__ import annotations

import functools
import os
import re
import struct

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from .words import forget_earlier

#: Words per generation; the last full generation is still looked up, so frequent words stay known.
_REMEMBERED = 250_000
#: Letters, numbers and white space among the characters whose kind is listed here: Latin, Cyrillic and common marks.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-įı-ſЀ-ҁҊ-ԯ", "0-9²³¹¼½¾", "\\t-\\r \x85\xa0"
_UNLISTED = re.compile("[^\\x00-įı-ſЀ-ҁҊ-ԯ‐-‧‰-⁞€]")
_SHORT = "'(?:s|t|re|ve|m|ll|d)"
#: The ways in which known tokenizers cut a text before they merge, for texts of listed characters.
_CUTS = [re.compile(f" ?[{_LETTER}]+|{_SHORT}| ?[{_NUMBER}]+| ?[^{_LETTER}{_NUMBER}{_SPACE}]+"
                    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"),
         re.compile(f"[{_LETTER}]+|{_SHORT}|[{_NUMBER}]|[^{_LETTER}{_NUMBER}{_SPACE}]+")]
_SAMPLE = "it's 1234 'tis we'll a-b, (c)  d.\n\n e\t 5f  "
#: Larger pieces for all other texts.
_PIECE = re.compile(r"[ \t\n\x0b\f\r]*[^ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+")
#: White space that may join a blank in one token; such a text with unlisted characters is encoded as a whole.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Control characters that ``str.split`` takes for white space and tokenizers do not.
_SEPARATOR = re.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """Ids per word as little-endian bytes, remembered; ``ids`` encodes a whole text."""

    def __init__(self, definition: str):
        super().__init__()
        self.before: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.drops_space = self._full(" a  b") == self._full("a") + self._full("b")
        self.lowers = self._full("A") == self._full("a")
        known = [shown for shown, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(_SAMPLE)]
        self.cut = next((c for c in _CUTS if [self._shown(p) for p in c.findall(_SAMPLE)] == known), None)

    def _full(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _shown(self, piece: str) -> str:
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", self.letters[32])
        return "".join([self.letters[b] for b in piece.encode()])

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            if not self.cut or not piece.isascii() and _UNLISTED.search(piece):
                ids = self._full(piece)
            elif self.cut.fullmatch(piece):
                shown = self._shown(piece.lower() if self.lowers else piece)
                ids = _packed([t.id for t in self.model.tokenize(shown)])
            else:
                ids = b"".join([self[p] for p in self.cut.findall(piece)])
        if len(self) >= _REMEMBERED:
            self.before = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.cut and (text.isascii() or not _UNLISTED.search(text)):
            return b"".join(map(self.__getitem__, self.cut.findall(text.lower() if self.lowers else text)))
        if self.drops_space:
            return self._full(text) if _SEPARATOR.search(text) else b"".join(map(self.__getitem__, text.split()))
        if _OTHER_SPACE.search(text):
            return self._full(text)
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process, shared by its tasks."""
    return Encoder(definition)


forget_earlier.append(encoder.cache_clear)


def share_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few MB at most) to the executors; they need no copy of their own.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
