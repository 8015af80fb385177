"""Personal data in texts, found by labelers that vote.

Firm patterns give spans that always count.  Looser patterns propose more
candidates, on which three labelers vote: the strictness of the pattern,
gazetteers of known values, and words near the span.  Expectation-maximisation over
the votes of the whole corpus estimates how reliable each labeler is for each
kind; its beliefs then train a classifier that decides on the loose candidates.
Votes and features have few values, so the corpus is summed up in a small table
of counts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "name")
YES, NO, SILENT = 1, 0, 2  # a labeler's votes

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# A match can only start where a run of digits starts, as every earlier digit would join it.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}").finditer
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer

_LOOSE_PHONE = re.compile(r"[0-9(](?<![\w+.-][0-9(])[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w.-])").finditer
_HIDDEN_EMAIL = re.compile(
    r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64}){1,4}", re.I).finditer
_NAME = re.compile(r"[MDHFS](?<!\w[MDHFS])(?:r|rs|s|iss|adame|onsieur|err|rau|eñora?)\.? "
                   r"([A-ZÀ-Þ][a-zß-ÿ]+(?: [A-ZÀ-Þ][a-zß-ÿ]+)?)").finditer

# Values that speak for a kind.
DOMAIN_ENDINGS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "ch", "at", "mx", "gh"}
GIVEN_NAMES = {"anna", "ana", "maria", "marie", "peter", "pierre", "pedro", "john", "jean", "juan", "hans", "paul",
               "pablo", "james", "mary", "michael", "michel", "miguel", "thomas", "sarah", "laura", "david", "daniel",
               "kofi", "ama", "kwame", "akua", "emma", "sofia", "lucas", "louis", "luis", "martin", "julia", "elena"}
# Words near a span that speak for a kind, and words that speak against any.
CUES = {"email": {"email", "mail", "e-mail", "contact", "write", "correo", "courriel"},
        "ip": {"ip", "host", "server", "address", "login", "client"},
        "card": {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"},
        "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"},
        "name": {"name", "dear", "contact", "called", "patient", "customer"}}
COUNTER_CUES = {"version", "order", "invoice", "isbn", "page", "article", "figure", "table", "section", "serial"}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def firm_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the patterns that always count, by kind and place."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN(text, at + 1) if start < at else None
        if found:
            free = found.end()
            out.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    out += [("ip", *m.span()) for m in _IP(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                                          for p in m.group().split("."))]
    for m in _CARD(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE(text) if 8 <= len(_digits(m.group())) <= 15]
    return out


def _loose_spans(text: str, firm: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    found = [("phone", *m.span()) for m in _LOOSE_PHONE(text)]
    if "[at]" in text or "(at)" in text or "[AT]" in text or "(AT)" in text:
        found += [("email", *m.span()) for m in _HIDDEN_EMAIL(text)]
    found += [("name", *m.span(1)) for m in _NAME(text)]
    return [(k, a, b) for k, a, b in found if all(b <= s or e <= a for _, s, e in firm)]


def _votes(text: str, kind: str, start: int, end: int, firm: bool) -> tuple[int, int, int, int]:
    """(pattern, gazetteer, context, shape) of a candidate."""
    value = text[start:end]
    near = set(re.findall(r"[\w-]+", text[max(0, start - 40):start].lower())[-5:])
    context = YES if near & CUES[kind] else NO if near & COUNTER_CUES else SILENT
    if kind == "email":
        listed = value.rpartition(".")[2].strip("]) ").lower() in DOMAIN_ENDINGS
    elif kind == "name":
        listed = value.split(" ")[0].lower() in GIVEN_NAMES
    elif kind == "card":
        listed = value[0] in "3456"
    elif kind == "phone":
        listed = _digits(value)[-10:-9] not in ("0", "1", "")
    else:
        listed = value.split(".")[0] not in ("0", "10", "127", "255")
    shape = (" " in value) + 2 * ("(" in value or "[" in value)
    return (YES if firm else NO if kind != "name" else SILENT), (YES if listed else NO), context, shape


def candidates(text: str):
    """(kind, start, end, firm, votes) of all spans of a text."""
    firm = firm_spans(text)
    for spans, sure in ((firm, True), (_loose_spans(text, firm), False)):
        for kind, start, end in spans:
            yield kind, start, end, sure, _votes(text, kind, start, end, sure)


def _count_votes(frames):
    for frame in frames:
        seen = Counter((kind, *votes) for text in frame["text"].dropna() for kind, _, _, _, votes in candidates(text))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()],
                           columns=["kind", "pattern", "gazetteer", "context", "shape", "n"])


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over (pattern, gazetteer, context) votes.

    Returns each row's belief that its spans are personal data, and the
    chance of each vote given the truth, by labeler.  Labelers are taken to be right
    more often than not at the start, which fixes the meaning of the classes.
    """
    chance = np.tile(np.array([[0.6, 0.1, 0.3], [0.1, 0.6, 0.3]]), (3, 1, 1))  # labeler, truth, vote
    share = 0.5
    for _ in range(rounds):
        fit = np.stack([np.prod([chance[k, t, votes[:, k]] for k in range(3)], axis=0) for t in (0, 1)])
        fit *= np.array([[1 - share], [share]])
        belief = fit[1] / fit.sum(axis=0)
        share = (belief @ counts + 1) / (counts.sum() + 2)
        for k in range(3):
            for t, weight in ((0, counts * (1 - belief)), (1, counts * belief)):
                seen = np.bincount(votes[:, k], weight, 3) + 10 * np.array([[0.6, 0.1, 0.3], [0.1, 0.6, 0.3]])[t]
                chance[k, t] = seen / seen.sum()
    return belief, chance


def _features(kind: str, pattern: int, gazetteer: int, context: int, shape: int) -> np.ndarray:
    x = np.zeros(len(KINDS) + 9)
    x[KINDS.index(kind)] = 1
    for place, on in enumerate((pattern == YES, pattern == NO, gazetteer == YES, context == YES, context == NO,
                                shape & 1, shape & 2, context == YES and gazetteer == YES, True)):
        x[len(KINDS) + place] = on
    return x


def fit_logistic(x: np.ndarray, belief: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (belief - p)) - ridge * w
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


@dataclass
class SpanModel:
    """What the corpus taught: classifier weights and each labeler's reliability by kind."""

    weights: np.ndarray
    reliability: dict[str, np.ndarray]

    def score(self, kind: str, votes: tuple[int, int, int, int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(_features(kind, *votes) @ self.weights, -30, 30))))


def fit_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learns from the votes on all candidates of all texts."""
    table = (docs.select(F.col(text_col).alias("text"))
             .mapInPandas(_count_votes, "kind string, pattern int, gazetteer int, context int, shape int, n long")
             .groupBy("kind", "pattern", "gazetteer", "context", "shape").agg(F.sum("n").alias("n"))
             .orderBy("kind", "pattern", "gazetteer", "context", "shape").toPandas())  # at most 540 rows
    if table.empty:
        return SpanModel(np.zeros(len(KINDS) + 9), {})
    belief, reliability = np.zeros(len(table)), {}
    for kind, part in table.groupby("kind"):
        votes = part[["pattern", "gazetteer", "context"]].to_numpy("i8")
        belief[part.index], reliability[kind] = estimate_reliability(votes, part["n"].to_numpy("f8"))
    x = np.stack([_features(*row) for row in table.drop(columns="n").itertuples(index=False)])
    return SpanModel(fit_logistic(x, belief, table["n"].to_numpy("f8")), reliability)


SPANS = "array<struct<kind:string,start:int,end:int,firm:boolean,score:double>>"


def _finder(model: SpanModel, threshold: float):
    order = {k: i for i, k in enumerate(KINDS)}

    def find(texts: pd.Series) -> pd.Series:
        out, known = [], {}
        for t in texts:
            spans = []
            for kind, start, end, firm, votes in candidates(t or ""):
                if (kind, votes) not in known:
                    known[kind, votes] = model.score(kind, votes)
                if firm or known[kind, votes] >= threshold:
                    spans.append({"kind": kind, "start": start, "end": end, "firm": firm, "score": known[kind, votes]})
            out.append(sorted(spans, key=lambda s: (order[s["kind"]], s["start"])))
        return pd.Series(out, dtype="object")

    return find


def personal_spans(text: Column, model: SpanModel, threshold: float = 0.5) -> Column:
    """The spans of a text: all firm ones, and loose ones the classifier accepts.

    Sorted by kind as in ``KINDS``, then by place; offsets count code points,
    the end is exclusive.  A null text has none.
    """
    find = _finder(model, threshold)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return find(texts)

    return spans(text)


def text_and_spans(text: Column, model: SpanModel, threshold: float = 0.5) -> Column:
    """A struct of the text and its ``personal_spans``, for ``redacted``."""
    find = _finder(model, threshold)

    @F.pandas_udf(f"text string, spans {SPANS}")
    def both(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": texts, "spans": find(texts)})

    return both(text)


def redacted(text: Column, spans: Column | None = None) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``.

    Of spans that overlap, the first names the replacement and all are covered.
    Texts without spans are unchanged.  Give ``text_and_spans`` alone where the spans are not
    stored: Spark then finds and replaces in the same Python worker.  Two columns
    cost each task a second worker, which is sent every text again.
    """
    found = text if spans is None else F.struct(text.alias("text"), spans.alias("spans"))

    @F.pandas_udf("string")
    def replace(rows: pd.DataFrame) -> pd.Series:
        out = []
        for t, spans in zip(rows["text"], rows["spans"]):
            parts, done, last = [], 0, len(t or "")
            for s in sorted(spans if spans is not None else [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= done:
                    parts += [t[done:s["start"]], f"<{s['kind'].upper()}>"]
                done = max(done, s["end"])
            out.append("".join([*parts, t[done:last]]) if parts else t)
        return pd.Series(out, dtype="object")

    return replace(found)
