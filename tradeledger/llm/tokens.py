"""Token ids of texts, with the cost of a word paid once per worker."""

from __future__ import annotations

import os
import re
from array import array

from pyspark.sql import SparkSession

#: Most distinct words whose ids a worker remembers (about 200 bytes each).
REMEMBERED_WORDS = 900_000
_CHUNKS = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+").findall
# A word that the tokenizer merges as a whole, and a mark behind it that it sees on its own.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
_MARKS = frozenset(",.;:!?")
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts as the library's byte-level tokenizer does, word by word.

    The tokenizer never merges across the start of white space, so a text is cut
    there and each piece's ids are looked up.  A piece that ends in white
    space would break that rule; its text is then encoded whole.  New words of Latin letters
    go straight to the tokenizer's merges, without the steps that cut a text into words.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(spec)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._known: dict[str, bytes | None] = {"": b""}
        self._last: dict[str, bytes] = {}  # pieces ending in white space, allowed at a text's end only

    def _plain(self, texts: list[str]) -> list[bytes]:
        import numpy as np
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn_words(self, words: list[str]) -> None:
        if words:
            spelt = "\n".join(words).encode().decode("latin-1").translate(self._letters).split("\n")
            for word, letters in zip(words, spelt):
                self._known[word] = array("I", [t.id for t in self._merge(letters)]).tobytes()

    def _learn(self, chunks: set[str]) -> None:
        known, new = self._known, []
        ended = []
        for chunk in chunks:
            if chunk not in known:
                if chunk[-1] in _MARKS and _WORD(chunk[:-1]):
                    ended.append(chunk)
                else:
                    new.append(chunk)
        words = {c[:-1] for c in ended if c[:-1] not in known}
        words.update(c for c in new if _WORD(c))
        self._learn_words(list(words))
        if ended:
            self._learn({c[-1] for c in ended})
            for chunk in ended:
                known[chunk] = known[chunk[:-1]] + known[chunk[-1]]
        new = [c for c in new if c not in words]
        for start in range(0, len(new), 20_000):
            some = new[start:start + 20_000]
            for chunk, ids in zip(some, self._plain(some)):
                self._known[chunk] = ids
                if chunk[-1].isspace():
                    self._known[chunk], self._last[chunk] = None, ids

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; null is empty."""
        text = text or ""
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._last = {"": b""}, {}
        if "\0" not in text:
            chunks = text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")
        else:
            chunks = _CHUNKS(text)
        for again in (False, True):
            self._learn(set(chunks))
            ids = [self._known[c] for c in chunks]
            if ids[-1:] == [None]:
                ids[-1] = self._last[chunks[-1]]
            if None not in ids:
                return b"".join(ids)
            if not again:
                chunks = _CHUNKS(text)
        return self._plain([text])[0]


def _byte_letters() -> dict[int, str]:
    """The letter for which each byte stands in a byte-level vocabulary: printable ones for themselves,
    the others for those from U+0100 on.  A line feed is kept, to tell words apart."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others) if b != 10}


def encoder(spec: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer's JSON text."""
    if spec not in _encoders:
        _encoders[spec] = WordEncoder(spec)
    return _encoders[spec]


def shared_spec(spark: SparkSession, tokenizer_file: str):
    """The tokenizer's file (a few MB), sent to every executor once."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
