"""Collocations against plain counting, and quotient filters against their input."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tradeledger.llm import phrases
from tradeledger.llm.phrases import collocations, frequent_phrases
from tradeledger.llm.quotient_filter import counted, gathered, merged, packed, scattered, unpacked


@pytest.mark.parametrize("width", [64, 60, 8])
def test_filters_lose_nothing(width):
    rng = np.random.default_rng(width)
    for n in (0, 1, 2, 50, 5000):
        keys = np.unique(rng.integers(0, 2 ** width, min(n, 200) if width == 8 else n, "u8", endpoint=False)
                         if width < 64 else rng.integers(0, 2 ** 63, n).astype("u8") * np.uint64(2))
        counts = rng.choice([1, 2, 254, 255, 256, 10 ** 12], len(keys))
        again = unpacked(packed(keys, counts, width))
        assert (again[0] == keys).all() and (again[1] == counts).all()


def test_scattering_is_undone_and_counts_merge():
    keys = np.random.default_rng(1).integers(0, 50, 1000).astype("u8") << np.uint64(58)
    assert (gathered(scattered(keys)) == keys).all()
    for width in (3, 8, 33):
        some = np.arange(2 ** min(width, 12), dtype="u8")
        assert len(set(scattered(some, width).tolist())) == len(some) and (gathered(scattered(some, width), width) == some).all()
    found, counts = merged([counted(keys[:400]), counted(keys[400:]), counted(keys[:0])])
    assert dict(zip(gathered(found).tolist(), counts.tolist())) == Counter(keys.tolist())


def plain(rows, least, longest, top):
    """Counts every phrase of every text."""
    found, sizes = {}, Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    found.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in found.items():
        several = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in several.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in several.items():
            if p not in inner:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_equals_plain_counting(spark):
    rng = random.Random(1)
    words = ["the", "The", "sea", "salt", "ÉTÉ", "ß", " ", "a\x00b", "x" * 300, "-", "日本"]
    made = []
    for _ in range(400):  # made-up texts with odd spacing
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "!", "\r\n"])
                       for _ in range(rng.randrange(30)))
        made.append((rng.choice(["en", "en", "de", None, ""]), text))
    made += [("en", "by the way of the sea " * 200), ("en", None), ("en", ""), ("xx", "once only"), (None, "a a a a a a a a a a a")]
    df = spark.createDataFrame([(*r, 1) for r in made], "lang string, text string, a int").repartition(5)
    expected = plain(made, 8, 5, 60)
    assert len(expected) > 100
    assert sorted(map(tuple, collocations(df, least=8, top=60).collect())) == expected
    assert collocations(df.limit(0)).count() == 0
    assert collocations(df.where("lang = 'xx'")).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "_READ", 10)
    data = b"one two three\xfffour\xfffive six seven eight nine ten\xffend"
    parts = list(phrases._pieces(data))
    assert b"".join(parts) == data and len(parts) == 3 and all(p.endswith(b"\xff") for p in parts[:-1])


def test_small_blocks_give_the_same_counts(spark):
    texts = [(f"l{i % 40}", "to be or not to be, " * (i % 7 + 1)) for i in range(400)]
    df = spark.createDataFrame(texts, "lang string, text string").repartition(3)
    whole, sizes = frequent_phrases(df, 10)
    some, again = frequent_phrases(df, 10, block_words=50)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, some.collect()))
    assert sorted(map(tuple, sizes.collect())) == sorted(map(tuple, again.collect())) and sizes.count() == 40
