"""Licence notices in texts, exact and with small errors.

A notice with at most ``k`` errors, cut into ``k + 1`` parts, holds at least one part
unchanged.  One pass over the text finds all parts of all notices; only around
those places does a bounded-error match check the whole notice.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices, as words, that are also found with errors.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution 4 0": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
ERROR_EVERY = 12  # characters of a notice for each error allowed

# One byte for each byte: A-Z in lower case, other ASCII that is no letter or digit as a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

RESULT = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
          "labels array<string>, score double, notices array<struct<label:string,first_word:long,last_word:long,errors:int>>")


def parts(notice: str, errors: int) -> list[tuple[int, str]]:
    """(offset, text) of ``errors + 1`` parts that cover a notice."""
    cuts = [round(i * len(notice) / (errors + 1)) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@cache
def _seeds():
    import ahocorasick
    import regex
    places, fuzzy = {}, []
    for number, notice in enumerate(NOTICES):
        errors = len(notice) // ERROR_EVERY
        fuzzy.append((notice, errors, regex.compile(rf"(?b)\b(?:{regex.escape(notice)}){{e<={errors}}}\b")))
        for offset, part in parts(notice, errors):
            places.setdefault(part, []).append((number, offset))
    automaton = ahocorasick.Automaton()
    for part, where in places.items():
        automaton.add_word(part, (len(part), where))
    automaton.make_automaton()
    return automaton, fuzzy


def _matches(pattern, words: str, start: int, end: int, shortest: int):
    """The best match of a stretch, then those before and behind it."""
    stretches = [(start, end)]
    while stretches:
        a, b = stretches.pop()
        if b - a >= shortest and (m := pattern.search(words, a, b)):
            yield m
            stretches += [(a, m.start()), (m.end(), b)]


def find_notices(words: str) -> list[tuple[str, int, int, int]]:
    """(label, start, end, errors) of notices in a text of single-spaced words."""
    automaton, fuzzy = _seeds()
    windows: dict[int, list[list[int]]] = {}
    for last, (size, where) in automaton.iter(words):
        for number, offset in where:
            notice, errors, _ = fuzzy[number]
            start = last + 1 - size - offset - errors
            window, end = windows.setdefault(number, []), start + len(notice) + 2 * errors
            if window and start <= window[-1][1]:
                window[-1] = [min(start, window[-1][0]), max(end, window[-1][1])]
            else:
                window.append([start, end])
    found = []
    for number, spans in windows.items():
        notice, errors, pattern = fuzzy[number]
        for start, end in spans:
            for m in _matches(pattern, words, max(0, start), min(len(words), end), len(notice) - errors):
                found.append((NOTICES[notice], *m.span(), sum(m.fuzzy_counts)))
    return sorted(found, key=lambda f: (f[1], f[0]))


def _words_before(text: str | bytes, places: list[int]) -> dict[int, int]:
    """How many spaces stand before each place; the text is read once."""
    space, counts, n, last = " " if isinstance(text, str) else b" ", {}, 0, 0
    for at in sorted(set(places)):
        n += text.count(space, last, at)
        counts[at], last = n, at
    return counts


def scan(text: str | None) -> dict:
    """All phrases and notices of one text."""
    tokens = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    words = b" %s " % b" ".join(tokens)
    found, phrase_labels = [], set()
    for phrase, label in PHRASES.items():
        sought = b" %s " % phrase.encode()
        at = words.find(sought)
        while at >= 0:
            found.append(at)
            phrase_labels.add(label)
            at = words.find(sought, at + 1)
    before = _words_before(words, found)
    starts = [before[at] for at in found]
    plain = words.decode("utf-8", "replace")
    near = find_notices(plain)
    before = _words_before(plain, [x for _, a, b, _ in near for x in (a + 1, b)])
    notices = [{"label": label, "first_word": before[a + 1] - 1, "last_word": before[b] - 1, "errors": errors,
                "fit": 1 - errors / max(1, b - a)} for label, a, b, errors in near]
    return {"n_words": len(tokens), "n_phrases": len(starts), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "phrase_labels": sorted(phrase_labels),
            "labels": sorted(phrase_labels | {n["label"] for n in notices}),
            "score": 1.0 if starts else max((n.pop("fit") for n in notices), default=0.0),
            "notices": [{k: n[k] for k in ("label", "first_word", "last_word", "errors")} for n in notices]}


def licence_notices(text: Column) -> Column:
    """What licences a text names: a struct with the fields of ``RESULT``.

    Words are runs of letters and digits, counted from 0; all non-ASCII characters
    belong to words.  ``n_phrases`` counts all places of the exact phrases.
    ``score`` is 1 with an exact phrase, else the share of the best notice that is
    free of errors, else 0.  Null and empty texts have no words and no labels.
    """
    @F.pandas_udf(RESULT)
    def look(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in RESULT.split(", ")], dtype="object")
        return rows.astype({"n_words": "i8", "n_phrases": "i8", "score": "f8", "first_word": "Int64", "last_word": "Int64"})

    return look(text)
