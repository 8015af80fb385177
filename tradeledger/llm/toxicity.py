"""Toxic texts, found by weighted finite-state transducers over clauses.

A clause is read as a string of symbols: insult, threat, target, negation, report
or other word.  Four transducers are composed into one machine.  Three of them
rewrite the symbols (an insult in reported speech or after a negation is weakened,
one beside a target is strengthened), the last one weighs what is left.  A text's
clauses add up to a sum that a logistic curve turns into a score.  Insulting word
stems beyond the built-in ones, and the curve, are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSULTS = {"idiot", "moron", "scum", "loser", "stupid", "worthless", "pathetic", "disgusting", "trash",
           "dummkopf", "abschaum", "imbécile", "ordure", "estúpido", "escoria"}
THREATS = {"kill", "murder", "strangle", "umbringen", "töten", "tuer", "matar"}
TARGETS = {"you", "your", "they", "du", "ihr", "dich", "tu", "vous", "tus", "vosotros", "usted"}
NEGATIONS = {"not", "never", "isn", "aren", "nicht", "kein", "keine", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "wrote", "claimed", "quoted", "sagte", "schrieb", "disait", "écrit", "dijo", "escribió"}

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")


@dataclass
class Transducer:
    """moves[state][symbol] = (next state, output symbol, weight); weights multiply."""

    moves: dict
    start: object = 0

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        start = (self.start, other.start)
        moves, todo = {}, deque([start])
        while todo:
            state = todo.popleft()
            if state in moves:
                continue
            moves[state] = {}
            for symbol, (a, middle, weight) in self.moves[state[0]].items():
                b, out, more = other.moves[state[1]][middle]
                moves[state][symbol] = ((a, b), out, weight * more)
                todo.append((a, b))
        return Transducer(moves, start)

    def weigh(self, symbols: list[tuple[str, float]]) -> float:
        """The sum over the symbols of their own weight times their move's."""
        state, total = self.start, 0.0
        for symbol, own in symbols:
            state, _, weight = self.moves[state][symbol]
            total += own * weight
        return total


def _rewriter(symbols: str, states: int, changes: dict) -> Transducer:
    """Copies every symbol and keeps its state, but for ``changes``."""
    return Transducer({s: {x: changes.get((s, x), (s, x, 1.0)) for x in symbols} for s in range(states)})


# I insult, T threat, Y target, N negation, R report, O other; i and t weakened, J and U strengthened.
REPORTED = _rewriter("ITYNRO", 2, {(0, "R"): (1, "R", 1.0), (1, "I"): (1, "i", 1.0), (1, "T"): (1, "t", 1.0)})
# A negation reaches over the next two words.
NEGATED = _rewriter("ITYNROit", 3, {
    **{(s, "N"): (2, "N", 1.0) for s in range(3)},
    **{(s, x): (s - 1, y, 1.0) for s in (1, 2) for x, y in zip("ITYROit", "itYROit")}})
TARGETED = _rewriter("ITYNROit", 2, {(0, "Y"): (1, "Y", 1.0), (1, "I"): (1, "J", 1.0), (1, "T"): (1, "U", 1.0)})
WEIGHED = _rewriter("ITYNROitJU", 1, {
    **{(0, x): (0, x, 0.0) for x in "YNRO"}, (0, "i"): (0, "i", 0.4), (0, "t"): (0, "t", 0.1),
    (0, "T"): (0, "T", 0.3), (0, "J"): (0, "J", 1.5), (0, "U"): (0, "U", 1.0)})
GRAMMAR = REPORTED.then(NEGATED).then(TARGETED).then(WEIGHED)


@dataclass
class ToxicityModel:
    """Stems of insulting words with their weights, and the logistic curve."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 1.0))
    curve: tuple[float, float, float] = (-3.0, 3.0, 2.0)

    def __post_init__(self):
        words = sorted(set(self.stems) | THREATS, key=lambda w: (-len(w), w))
        self._hit = re.compile(r"(?<![^\W\d_])(?:%s)" % "|".join(map(re.escape, words)))
        self._lengths = sorted({len(s) for s in self.stems}, reverse=True)
        self._symbols: dict[str, tuple[str, float]] = {}

    def _symbol(self, word: str) -> tuple[str, float]:
        if word not in self._symbols:
            if len(self._symbols) > 200_000:
                self._symbols.clear()
            stem = next((word[:n] for n in self._lengths if word[:n] in self.stems), None)
            self._symbols[word] = ("I", self.stems[stem]) if stem else next(
                ((s, 1.0) for s, known in zip("TYNR", (THREATS, TARGETS, NEGATIONS, REPORTS)) if word in known),
                ("O", 1.0))
        return self._symbols[word]

    def clauses(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, weight) of the clauses that hold an insult or a threat."""
        text, out, end = (text or "").lower(), [], 0
        hit = self._hit.search(text)
        while hit:
            start = end
            for stop in _CLAUSE.finditer(text, end):
                if stop.start() > hit.start():
                    end = stop.end()
                    break
                start = stop.end()
            else:
                end = len(text)
            out.append((start, end, GRAMMAR.weigh([self._symbol(w) for w in _WORD.findall(text, start, end)])))
            hit = self._hit.search(text, end)
        return out

    def features(self, text: str | None) -> tuple[float, float]:
        weights = [w for _, _, w in self.clauses(text)]
        return math.log1p(sum(weights)), min(2.0, max(weights, default=0.0))

    def score(self, text: str | None) -> float:
        a, (b, c), (x, y) = self.curve[0], self.curve[1:], self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x + c * y))))


STEM_LETTERS = range(4, 9)


def _stems(text: str) -> set[str]:
    return {w[:n] for w in set(_WORD.findall(text.lower())) for n in STEM_LETTERS if len(w) >= n}


def _count_stems(frames, only: frozenset | None):
    for frame in frames:
        seen = Counter()
        for text in frame["text"].dropna():
            stems = _stems(text)
            seen.update(stems if only is None else stems & only)
        yield pd.DataFrame({"stem": list(seen), "n": list(seen.values())})


def _frequent(texts: DataFrame, least: float, only: frozenset | None = None) -> dict[str, int]:
    counts = texts.mapInPandas(lambda f: _count_stems(f, only), "stem string, n long").groupBy("stem").agg(
        F.sum("n").alias("n"))
    return dict(map(tuple, counts.where(F.col("n") >= least).collect()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most_rows: int = 20_000) -> ToxicityModel:
    """Learns from at most ``most_rows`` labelled texts, chosen by a hash of their id.

    A stem is learned if it occurs in at least 2 % (and 5) of the toxic
    texts and at least 20 times as often there as in clean ones; so few stems can pass that they
    fit in one message.  Without labels of both kinds the built-in stems and curve stay.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "toxic").limit(most_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
            .select("text", "toxic").persist())
    sizes = dict(map(tuple, rows.groupBy("toxic").count().collect()))
    if len(sizes) < 2:
        rows.unpersist()
        return ToxicityModel()
    toxic = _frequent(rows.where("toxic = 1"), max(5, 0.02 * sizes[1]))
    clean = _frequent(rows.where("toxic = 0"), 1, frozenset(toxic)) if toxic else {}
    ratio = {s: (n / sizes[1]) / ((clean.get(s, 0) + 0.5) / sizes[0]) for s, n in toxic.items()}
    stems = dict.fromkeys(INSULTS, 1.0)
    for stem in sorted((s for s in ratio if ratio[s] >= 20), key=lambda s: (-toxic[s], -len(s), s)):
        if not any(stem.startswith(known) or known.startswith(stem) for known in stems):
            stems[stem] = min(1.0, math.log(ratio[stem]) / math.log(200))
    model = ToxicityModel(stems)

    def measured(frames):
        for frame in frames:
            found = Counter((int(y), *(round(v, 2) for v in model.features(t)))
                            for t, y in zip(frame["text"], frame["toxic"]))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["toxic", "total", "most", "n"])

    table = rows.mapInPandas(measured, "toxic int, total double, most double, n long").toPandas()
    rows.unpersist()
    from tradeledger.llm.personal_data import fit_logistic
    x = np.column_stack([np.ones(len(table)), table["total"], table["most"]])
    return ToxicityModel(stems, tuple(fit_logistic(x, table["toxic"].to_numpy("f8"), table["n"].to_numpy("f8"), 0.1)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic.  Null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="f8")

    return score(text)
