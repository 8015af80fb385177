"""Collocations: word sequences that stand together more often than their parts suggest.

Phrases are counted one length after the other.  A phrase can only be frequent if its
first and its last words are, so each length counts just the places where two frequent
phrases of the length before overlap, as pairs (code of the first phrase, code of the
word behind it).  Every block of text counts its pairs in counting quotient filters, one for each
range of keys, and the filters of a range are merged across all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.quotient_filter import counted, gathered, merged, packed, unpacked
from tradeledger.llm.storage import written

#: Most places that a block of text holds, but for one piece without any break.
BLOCK_WORDS = 1_000_000
#: About how many words or pairs all blocks have together in one range.
RANGE_KEYS = 1_000_000
_READ = 4_000_000  # bytes split into words at a time
_BREAK = b"\xff"  # stands for what ends a piece; UTF-8 never has this byte
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)


class _Codes(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


class _Block:
    """Text of one language as word codes; 0 is a break."""

    def __init__(self):
        self.codes, self.parts, self.words = _Codes({_BREAK: 0}), [], 0

    def add(self, data: bytes) -> None:
        words = data.replace(_BREAK, b" \xff ").split()
        self.parts.append(np.fromiter(map(self.codes.__getitem__, words), "u4", len(words)))
        self.words += len(words)

    def row(self, block: int, lang: str) -> pd.DataFrame:
        places, words = np.concatenate(self.parts), list(self.codes)[1:]
        counts = np.bincount(places, minlength=len(words) + 1)[1:]
        return pd.DataFrame([(block, lang, places.tobytes(), b" ".join(words), counts.tobytes(), len(words), int(counts.sum()))],
                            columns=["block", "lang", "places", "words", "counts", "distinct", "n"])


def _pieces(data: bytes) -> Iterator[bytes]:
    """The text in parts of about ``_READ`` bytes that end where a piece does."""
    at = 0
    while at < len(data):
        end = data.find(_BREAK, at + _READ) + 1 or len(data)
        yield data[at:end]
        at = end


def _blocks(size: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every block with its places, its words in the order of their codes, and how often each stands there."""
    first, made, open_ = TaskContext.get().partitionId() << 32, 0, {}

    def closed(least):
        nonlocal made
        for lang, block in open_.items():
            if block.words >= least:
                yield block.row(first + made, lang)
                made, open_[lang] = made + 1, _Block()

    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            block = open_.setdefault(lang, _Block())
            for piece in _pieces(_BREAK.join([*texts, b""]).translate(_BYTES)):
                block.add(piece)
                if block.words >= size:
                    yield from closed(size)
                    block = open_[lang]
        if sum(b.words for b in open_.values()) >= 2 * size:  # many languages, none of them full
            yield from closed(1)
            open_.clear()
    yield from closed(1)


def _split(words: bytes) -> list[bytes]:
    return words.split(b" ") if words else []


def _word_ranges(bits: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of every block, dealt into 2^bits ranges by their checksums."""
    for frame in frames:
        for row in frame.itertuples():
            words = _split(row.words)
            ranges = np.fromiter(map(crc32, words), "u4", len(words)) >> np.uint32(32 - bits)
            order = np.argsort(ranges, kind="stable")
            counts, cuts = np.frombuffer(row.counts, "i8")[order], np.searchsorted(ranges[order], np.arange((1 << bits) + 1))
            parts = [(i, row.block, row.lang, b" ".join([words[k] for k in order[x:y]]), (order[x:y] + 1).astype("u4").tobytes(),
                      counts[x:y].tobytes()) for i, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y]
            yield pd.DataFrame(parts, columns=["range", "block", "lang", "words", "codes", "counts"])


_WORDS = "block bigint, lang string, words binary, codes binary, ids binary, counts binary"


def _frequent_words(bits: int, least: int, key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Merges a range of words: the frequent ones, and for each block their codes there and everywhere.

    The rows without a block list the frequent words of a language with their counts.
    """
    totals: dict[str, dict] = {}
    for row in frame.itertuples():
        found = totals.setdefault(row.lang, {})
        for word, count in zip(_split(row.words), np.frombuffer(row.counts, "i8").tolist()):
            found[word] = found.get(word, 0) + count
    rows, ids, made = [], {}, 0
    for lang, found in totals.items():
        words = sorted(w for w, a in found.items() if a >= least)
        new = ((np.arange(len(words), dtype="u8") + np.uint64(made)) << np.uint64(bits)) + np.uint64(int(key[0]) + 1)
        ids[lang], made = dict(zip(words, new.tolist())), made + len(words)
        if words:
            rows.append((None, lang, b" ".join(words), None, new.astype("u4").tobytes(),
                         np.array([found[w] for w in words], "i8").tobytes()))
    for row in frame.itertuples():
        known = np.array([ids[row.lang].get(w, 0) for w in _split(row.words)], "u4")
        if known.any():
            rows.append((row.block, None, None, np.frombuffer(row.codes, "u4")[known > 0].tobytes(),
                         known[known > 0].tobytes(), None))
    return pd.DataFrame(rows, columns=["block", "lang", "words", "codes", "ids", "counts"]).astype({"block": "Int64"})


def _listed_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each frequent word."""
    for frame in frames:
        for row in frame.itertuples():
            yield pd.DataFrame({"id": np.frombuffer(row.ids, "u4").astype("i8"), "lang": row.lang,
                                "word": _split(row.words), "a": np.frombuffer(row.counts, "i8")})


def _recoded(key: tuple, blocks: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
    """The places of frequent words in a block, with the words' final codes."""
    if blocks.empty or codes.empty:
        return pd.DataFrame(columns=_PLACE)
    places = np.frombuffer(blocks["places"].iloc[0], "u4")
    table = np.zeros(int(places.max()) + 1, "u4")
    table[np.frombuffer(b"".join(codes["codes"]), "u4")] = np.frombuffer(b"".join(codes["ids"]), "u4")
    return pd.DataFrame([(key[0], None, table[places].tobytes(), None, len(places), int(table.max()))], columns=_PLACE)


#: Where frequent phrases start in a block, their codes, and the codes of their last words.  For single words
#: only ``code``: one for every place, 0 where no frequent word stands.  ``top`` is the largest code.
_PLACE = ["block", "at", "code", "tail", "places", "top"]
_PLACES = "block bigint, at binary, code binary, tail binary, places bigint, top bigint"


def _pairs(tail_bits: int, at: bytes | None, code: bytes, tail: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, pair, last word) of each place where two frequent phrases overlap.

    A pair packs the code of the first phrase and, in its lowest ``tail_bits``, that of the word behind it.
    """
    shift = np.uint64(tail_bits)
    code = np.frombuffer(code, "u4")
    if at is None:
        here = np.flatnonzero((code[1:] > 0) & (code[:-1] > 0))
        return here.astype("u4"), code[here].astype("u8") << shift | code[here + 1], code[here + 1]
    at, tail = np.frombuffer(at, "u4"), np.frombuffer(tail, "u4")
    here = np.flatnonzero(at[1:] == at[:-1] + 1)
    return at[here], code[here].astype("u8") << shift | tail[here + 1], tail[here + 1]


def _filters(bits: int, tail_bits: int, width: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of every block as one filter for each of 2^bits ranges of keys."""
    for frame in frames:
        for row in frame.itertuples():
            keys, counts = counted(_pairs(tail_bits, row.at, row.code, row.tail)[1], width)
            low_bits = width - bits
            cuts = np.searchsorted((keys >> np.uint64(low_bits)).astype("i8"), np.arange((1 << bits) + 1))
            low = keys & np.uint64((1 << low_bits) - 1)
            some = np.flatnonzero(cuts[1:] > cuts[:-1])
            yield pd.DataFrame({"range": some, "block": row.block, "filter": [
                packed(low[cuts[i]:cuts[i + 1]], counts[cuts[i]:cuts[i + 1]], low_bits) for i in some]})


_FOUND = "block bigint, pairs binary, ids binary, counts binary"


def _frequent(bits: int, width: int, least: int, key: tuple, filters: pd.DataFrame) -> pd.DataFrame:
    """Merges the filters of a range: its frequent pairs, and for each block those that it holds.

    The row without a block lists all of them with their new codes and counts.
    """
    parts = [unpacked(x) for x in filters["filter"]]
    keys, counts = merged(parts)
    keys, counts = keys[counts >= least], counts[counts >= least]
    if not len(keys):
        return pd.DataFrame(columns=["block", "pairs", "ids", "counts"])
    ids = ((np.arange(len(keys), dtype="u8") << np.uint64(bits)) + np.uint64(int(key[0]) + 1)).astype("u4")
    pairs = gathered(keys | np.uint64(int(key[0]) << (width - bits)), width)
    rows = [(None, pairs.tobytes(), ids.tobytes(), counts.tobytes())]
    for block, (own, _) in zip(filters["block"], parts):
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        at = at[keys[at] == own]
        if len(at):
            rows.append((block, pairs[at].tobytes(), ids[at].tobytes(), None))
    return pd.DataFrame(rows, columns=["block", "pairs", "ids", "counts"]).astype({"block": "Int64"})


def _extended(tail_bits: int, key: tuple, blocks: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The places of a block where the next longer phrase is frequent too."""
    if blocks.empty or found.empty:
        return pd.DataFrame(columns=_PLACE)
    at, pairs, tail = _pairs(tail_bits, *blocks[["at", "code", "tail"]].iloc[0])
    known = np.frombuffer(b"".join(found["pairs"]), "u8")
    ids = np.frombuffer(b"".join(found["ids"]), "u4")
    order = np.argsort(known)
    known, ids = known[order], ids[order]
    place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    here = known[place] == pairs
    columns = [x.tobytes() for x in (at[here], ids[place[here]], tail[here])]
    return pd.DataFrame([(key[0], *columns, int(here.sum()), int(ids.max()))], columns=_PLACE)


def _listed(tail_bits: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each frequent pair."""
    for frame in frames:
        for row in frame.itertuples():
            pairs = np.frombuffer(row.pairs, "u8")
            yield pd.DataFrame({"id": np.frombuffer(row.ids, "u4").astype("i8"), "head": (pairs >> np.uint64(tail_bits)).astype("i8"),
                                "tail": (pairs & np.uint64((1 << tail_bits) - 1)).astype("i8"),
                                "a": np.frombuffer(row.counts, "i8")})


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text",
                     lang_col: str = "lang", block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in its language, and the languages' sizes.

    Returns (lang, phrase, size, a) with the phrase joined by spaces and the exact number
    ``a`` of its occurrences, overlapping ones included, and (lang, n) with all words.  Words
    are what spaces and tabs part; a phrase does not reach over punctuation or line ends.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    blocks = written(texts.mapInPandas(partial(_blocks, block_words), "block bigint, lang string, places binary, "
                                       "words binary, counts binary, distinct bigint, n bigint"), "blocks")
    bits = _range_bits(blocks, "distinct")
    ranges = blocks.select("block", "lang", "words", "counts").mapInPandas(
        partial(_word_ranges, bits), "range int, block bigint, lang string, words binary, codes binary, counts binary")
    words = written(ranges.groupBy("range").applyInPandas(partial(_frequent_words, bits, least), _WORDS), "words")
    frequent = (words.where("block is null").mapInPandas(_listed_words, "id bigint, lang string, word binary, a bigint")
                .select("id", "lang", F.col("word").cast("string").alias("phrase"), "a"))
    codes = words.where("block is not null").select("block", "codes", "ids")
    places = written(blocks.select("block", "places").groupBy("block").cogroup(codes.groupBy("block"))
                     .applyInPandas(_recoded, _PLACES), "places")
    tails = frequent.select(F.col("id").alias("tail"), F.col("phrase").alias("last"))
    phrases = [frequent]
    tail_bits = 0
    for size in range(2, longest + 1):
        bits, code_bits = _range_bits(places, "places"), (places.agg(F.max("top")).first()[0] or 0).bit_length()
        tail_bits = tail_bits or code_bits
        width = max(code_bits + tail_bits, bits + 1)
        filters = places.mapInPandas(partial(_filters, bits, tail_bits, width), "range int, block bigint, filter binary")
        found = written(filters.groupBy("range").applyInPandas(partial(_frequent, bits, width, least), _FOUND), "pairs")
        pairs = found.where("block is null").mapInPandas(partial(_listed, tail_bits), "id bigint, head bigint, tail bigint, a bigint")
        heads = phrases[-1].select(F.col("id").alias("head"), "lang", "phrase")
        phrases.append(written(pairs.join(heads, "head").join(tails, "tail").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "a"), "phrases"))
        if size < longest:
            places = written(places.groupBy("block").cogroup(found.where("block is not null").groupBy("block"))
                             .applyInPandas(partial(_extended, tail_bits), _PLACES), "places")
    listed = [p.select("lang", "phrase", F.lit(i + 1).alias("size"), "a") for i, p in enumerate(phrases)]
    return reduce(DataFrame.unionByName, listed), blocks.groupBy("lang").agg(F.sum("n").alias("n"))


def _range_bits(blocks: DataFrame, column: str) -> int:
    """So many bits that no range of keys gets much more than ``RANGE_KEYS`` of them."""
    return max(((blocks.agg(F.sum(column)).first()[0] or 0) // RANGE_KEYS).bit_length(), 3)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, covered: int = 100,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than chance would have it.

    A phrase of 2 to ``longest`` words with ``a`` >= ``least`` occurrences is cut where that makes it
    least surprising: into parts with l and r occurrences, for the smallest score
    1000 * a * n / (l * r), rounded down (ties: the first cut).  Phrases that stand inside a
    longer one for ``covered`` percent of their occurrences or more are left out.
    Returns (lang, rank, phrase, a, l, r, n, score); equal scores go by ``a``, then by the phrase's bytes.

    A null language is ``und``, a null text empty.  Repeated rows count as often as they
    stand; an empty table gives no rows; other columns are ignored.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, text_col, lang_col)
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    several = phrases.where("size > 1")
    cuts = (several.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)")))
    both = (cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
            .join(sizes, "lang"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.expr("(1000BD * wa * wn) div (wl * wr)")
    scored = both.select("*", *(v.alias(f"w{c}") for c, v in wide.items())).withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "n", "a")).alias("b"))
    inner = (several.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (best.select("lang", "phrase", "b.*").join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
