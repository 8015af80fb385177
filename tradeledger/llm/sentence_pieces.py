"""Encoding texts as subword pieces with a weighted finite-state transducer.

The machine is compiled from a vocabulary: a normaliser (white space becomes a
mark, and one stands before the text), an arc path for every piece, and byte
pieces for characters that no piece covers.  Composed with a text it holds all ways to
cut it; the encoding is the path of least total cost (the tropical semiring adds along a
path and takes the minimum over paths).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
REMEMBERED_WORDS = 250_000
_SPLIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall


@dataclass
class PieceMachine:
    """Pieces with their costs, and an automaton that reads a text and names each piece that ends at a character."""

    pieces: list[str]
    costs: list[float]
    byte_ids: list[int]
    unknown_cost: float
    prefix: bool = True
    known: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        from ahocorasick import Automaton
        special, self._ends = set(self.byte_ids), Automaton()
        self._joined = {pair for p in self.pieces for pair in zip(p, p[1:])}
        self._single = set()
        for number, piece in enumerate(self.pieces):
            if piece and number not in special:
                self._ends.add_word(piece, (len(piece), number, self.costs[number]))
                if len(piece) == 1:
                    self._single.add(piece)
        self._ends.make_automaton()
        self._spelt = [p.encode() for p in self.pieces]
        for value, number in enumerate(self.byte_ids):
            self._spelt[number] = bytes([value])

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """Piece ids of least total cost; of equal paths the one whose last piece is longest."""
        size = len(text)
        best = [0.0] + [float("inf")] * size
        came, piece = [0] * (size + 1), [-1] * (size + 1)
        arcs = self._ends.iter(text)  # for each character the longest piece first
        if not self._single.issuperset(text):
            unknown = [(i, (1, -1, self.unknown_cost)) for i, char in enumerate(text) if char not in self._single]
            arcs = sorted([*arcs, *unknown], key=lambda arc: arc[0])
        for end, (length, number, own) in arcs:
            start, end = end + 1 - length, end + 1
            if best[start] + own < best[end]:
                best[end], came[end], piece[end] = best[start] + own, start, number
        out, end = [], size
        while end:
            start, number = came[end], piece[end]
            out += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(text[start:end].encode())]
            end = start
        return tuple(reversed(out))

    def encode(self, text: str | None) -> np.ndarray:
        """The text's piece ids.  No piece has a mark after another character, so words are solved one by one."""
        text = (text or "").replace(" ", MARK)
        if text and self.prefix:
            text = MARK + text
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, learnt = self.known.get, self._learnt
        return np.frombuffer(b"".join([known(word) or learnt(word) for word in _SPLIT(text)]), "i4")

    def _learnt(self, word: str) -> bytes:
        """A new word's path.  No piece crosses a pair of characters that no piece holds, so a mark at the end
        is often solved on its own."""
        if len(word) > 1 and (word[-2], word[-1]) not in self._joined:
            return (self.known.get(word[:-1]) or self._learnt(word[:-1])) + (self.known.get(word[-1]) or self._learnt(word[-1]))
        ids = np.array(self.shortest_path(word), "i4").tobytes()
        if len(word) < 100:
            self.known[word] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of some piece ids; the mark that encoding put first is dropped."""
        text = b"".join(map(self._spelt.__getitem__, ids.tolist()))
        plain = text.decode("utf-8", "replace").replace(MARK, " ")
        return plain[1:] if self.prefix and plain.startswith(" ") else plain


def compile_machine(model: bytes, ranked: bool = True) -> PieceMachine:
    """The machine of a vocabulary file's content.

    ``ranked``: the file scores pieces by the order in which they were merged,
    so cost is one for each piece plus a small share for its rank: fewest pieces
    first, then the most common ones.  Otherwise scores are log probabilities.
    """
    import sentencepiece
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    normal = sentencepiece.SentencePieceNormalizer(model_proto=model)
    sample = "Ａ é  ﬁ"
    if normal.normalize(sample).lstrip(MARK) != sample.replace(" ", MARK):
        raise ValueError("vocabularies that rewrite characters are not supported")
    size = vocabulary.get_piece_size()
    ids = range(size)
    plain = [not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)) for i in ids]
    pieces = [vocabulary.id_to_piece(i) if plain[i] else "" for i in ids]
    scores = [vocabulary.get_score(i) for i in ids]
    costs = [1 + min(-s, size) / (100 * size) for s in scores] if ranked else [-s for s in scores]
    by_value = {int(vocabulary.id_to_piece(i)[3:-1], 16): i for i in ids if vocabulary.is_byte(i)}
    if len(by_value) != 256:
        raise ValueError("the vocabulary has no piece for every byte")
    return PieceMachine(pieces, costs, [by_value[b] for b in range(256)], max(costs) + 10,
                        normal.normalize("a").startswith(MARK))


_machines: dict[bytes, PieceMachine] = {}


def machine(model: bytes) -> PieceMachine:
    """The compiled machine of this worker process."""
    if model not in _machines:
        _machines[model] = compile_machine(model)
    return _machines[model]


def encoded(text: Column, model) -> Column:
    """Piece ids of a text; null and empty texts have none.  ``model`` is a broadcast file content."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        run = machine(model.value).encode
        return pd.Series([run(t) for t in texts], dtype="object")

    return encode(text)


def decoded(ids: Column, model) -> Column:
    """The text of piece ids; null is empty."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        run = machine(model.value).decode
        return pd.Series([run(np.zeros(0, "i4") if r is None else r) for r in rows], dtype="object")

    return decode(ids)


def round_trips(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text", rows: int = 500) -> DataFrame:
    """(id, ids, round_trip): every text's piece ids and whether they decode to it; null counts as empty.

    Results leave a task ``rows`` texts at a time, so memory does not follow the size of its input.
    """
    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = machine(model.value)
        for frame in frames:
            for start in range(0, len(frame), rows):
                some = frame.iloc[start:start + rows]
                ids = [run.encode(t) for t in some["text"]]
                fits = [run.decode(i) == (t or "") for i, t in zip(ids, some["text"])]
                yield pd.DataFrame({"id": some["id"].to_numpy(), "ids": ids, "round_trip": fits})

    # Ids travel as text: pandas would round large ones where others are null.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(check, "id string, ids array<int>, round_trip boolean").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "ids", "round_trip")
