"""Personal data, licences, toxicity, language model and pieces on small made-up texts."""

import math
import os
import re
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import redact_personal_data
from tradeledger.llm import language_model as lm
from tradeledger.llm.licenses import PHRASES, licence_notices, scan
from tradeledger.llm.personal_data import estimate_reliability, firm_spans, fit_spans, luhn, personal_spans, redacted, text_and_spans
from tradeledger.llm.sentence_pieces import compile_machine, decoded, encoded, round_trips
from tradeledger.llm.toxicity import GRAMMAR, fit_toxicity, toxicity_score

# Invented contact details and fragments of them.
FRAGMENTS = ["jo.b%x@mail.example.com", "a@b", "@x.y", "x@y.z.", "@", "ü@é.de", "_", "c_d@e.f", "10.0.0.255", "1.2.3.4.5.6",
             "300.1.1.1", "0001.2.3.4", "4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6468", "12", "+1 (555) 010-7788",
             "+", "+5(", "+49 30 123456", ".", "-", " ", " ", "\n", "🙂", "7" * 25, "555 010-7788"]


def plain_spans(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_firm_spans_equal_the_plain_patterns():
    rng = np.random.default_rng(1)
    assert luhn("4539148803436467") and not luhn("4539148803436468")
    for _ in range(4000):
        text = "".join(rng.choice(FRAGMENTS, 7))
        assert firm_spans(text) == list(plain_spans(text)), text
    assert firm_spans("a" * 300_000 + "1" * 300_000) == []  # long runs take linear time


def test_spans_are_voted_on_and_redacted(spark):
    texts = [None, "", "mail jo@example.com", "call 555 010-7788 now", "version 555 010-7788", "dear Mr. Peter Hill",
             "both jo@example.com +49 30 1234567 jo@example.com"] + ["phone 555 010-7788"] * 20
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    model = fit_spans(docs)
    out = docs.withColumn("spans", personal_spans(F.col("text"), model)).withColumn("clean", redacted(F.col("text"), F.col("spans")))
    clean = [r.clean for r in out.orderBy("doc_id").collect()]
    assert clean[:3] == [None, "", "mail <EMAIL>"] and clean[3] == "call <PHONE> now"
    assert clean[6] == "both <EMAIL> <PHONE> <EMAIL>"
    assert personal_spans(F.col("text"), fit_spans(docs.limit(0))) is not None


def test_redaction_takes_one_python_worker_a_task(spark, tmp_path):
    texts = [None, "", "mail jo@example.com", "a jo@example.com@10.0.0.1 b", "nothing", "🙂 +49 30 1234567"]  # made up
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    out = redact_personal_data(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    model = fit_spans(docs)
    want = docs.select("doc_id", redacted(F.col("text"), personal_spans(F.col("text"), model)).alias("text"))
    assert sorted(map(tuple, out.select("doc_id", "text").collect())) == sorted(map(tuple, want.collect()))


def test_reliability_is_recovered_from_votes():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.4
    right = rng.random((20_000, 3)) < [0.95, 0.8, 0.7]
    votes, counts = np.unique(np.where(right, truth[:, None], ~truth[:, None]).astype(int), axis=0, return_counts=True)
    _, chance = estimate_reliability(votes, counts.astype(float), 500)
    assert np.allclose(chance[:, 1, 1], [0.95, 0.8, 0.7], atol=0.04)


def test_licence_phrases_and_notices(spark):
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(rng.choice(["Under the", " MIT", "-license ", "CC-BY-NC ", "cc by ", "é", "nc. ", "Apache License,", " Version 2 "], 9))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        got = scan(text)
        assert (got["n_words"], got["n_phrases"]) == (len(words), len(hits))
        assert (got["first_word"], got["last_word"]) == (min(hits)[0], max(hits)[0]) if hits else got["first_word"] is None
        assert got["phrase_labels"] == sorted({label for _, label in hits})
    spoiled = "Some code. Permision is hereby grantd, free of charge, to any persons obtaining a copy of it"  # made-up errors
    texts = [None, "", spoiled, "permission granted", "GNU General Public License"]
    rows = [tuple(r) for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        licence_notices(F.col("text")).alias("f")).select("f.labels", "f.score", "f.notices").collect()]
    assert rows[0][:2] == rows[1][:2] == rows[3][:2] == ([], 0.0)
    assert rows[2][0] == ["mit"] and 0.9 < rows[2][1] < 1
    assert (rows[2][2][0].first_word, rows[2][2][0].last_word, rows[2][2][0].errors) == (2, 14, 3)
    assert rows[4][:2] == (["gpl"], 1.0)


def test_the_grammar_reads_whole_clauses():
    def weigh(symbols):
        return GRAMMAR.weigh([(c, 1.0) for c in symbols])

    assert weigh("OIO") == 1 and weigh("YOI") > weigh("I") > weigh("NOI") > 0
    assert weigh("ROI") < weigh("I") and weigh("NOOOI") == 1 and weigh("YRN") == 0


def test_toxic_texts_are_told_from_clean_ones(spark):
    rng = np.random.default_rng(4)
    plain = ["river", "stone", "walks", "quiet", "bread", "under", "letters", "morning"]
    rows = []
    for i in range(600):
        words, toxic = rng.choice(plain, 30).tolist(), i % 5 == 0
        if toxic:
            for place in rng.integers(0, 30, 3):
                words[place] = "grubnak" + str(rng.choice(["s", "en", "ly"]))  # an invented insult to be learned
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.where("doc_id % 4 <> 0").select("doc_id", "toxic"))
    assert "grubnak" in model.stems
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "Idiot! " * 50_000, 1)], table.schema)
    out = table.where("doc_id % 4 = 0").union(odd).select("toxic", toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) for r in out)
    assert fit_toxicity(table.limit(0), table.limit(0)).score("") < 0.5


def test_forward_recursion_and_baum_welch_equal_enumeration():
    model = lm.HiddenMarkovModel.random(3, 1)
    texts = [np.array(t) for t in ([5, 7, 7, 0], [0], [900, 3], [1, 2, 3, 4, 0])]

    def paths(text):
        for states in product(range(3), repeat=len(text)):
            p = model.start[states[0]] * model.emit[states[0], text[0]]
            for t in range(1, len(text)):
                p *= model.move[states[t - 1], states[t]] * model.emit[states[t], text[t]]
            yield states, p

    exact = [math.log(sum(p for _, p in paths(t))) for t in texts]
    assert np.allclose(model.log_likelihood(np.concatenate(texts), np.array([len(t) for t in texts])), exact)
    total = sum(p for _, p in paths(texts[0]))
    moves = np.zeros((3, 3))
    for states, p in paths(texts[0]):
        for a, b in zip(states, states[1:]):
            moves[a, b] += p / total
    assert np.allclose(model.expected_counts(texts[0][None])[1], moves)


def test_scores_of_texts_and_held_out_gain(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):  # two invented languages that do not mix within a text
        words = rng.choice([f"{c}{k}{'en' if i % 2 else 'os'}" for c in "abcd" for k in range(9)], 40)
        rows.append((i, " ".join(words), "x"))
    rows += [(300, None, "x"), (301, " \n", "x"), (302, "Never SEEN", "x"), (302, "Never SEEN", "x"), (None, "lost id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    out = lm.score_texts(docs, F.col("doc_id") % 5 != 2).collect()
    training = [w for i, t, _ in rows if i is not None and i % 5 != 2 for w in [*(t or "").lower().split(), ""]]
    counts = {w: training.count(w) for w in set(training)}
    assert len(out) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in out:
        words = [*(texts[r.doc_id] or "").lower().split(), ""]
        assert r.held_out == (r.doc_id is None or r.doc_id % 5 == 2) and r.train_tokens == len(training)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(r.base_score, sum(math.log10((counts.get(w, 0) + 1) / (len(training) + len(counts) + 1)) for w in words))
        assert r.score < 0
    held = [r for r in out if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def pieces_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_decode_to_the_text(spark, pieces_file):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "é 你好 🙂 ﬁ", "a" * 5000, "▁ mark"]
    model = spark.sparkContext.broadcast(pieces_file)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", decoded(encoded(F.col("text"), model), model).alias("back")).collect()
    assert [r.back for r in rows] == [(r.text or "").replace("▁", " ") for r in rows]


def test_round_trips_keep_every_row(spark, pieces_file):
    model = spark.sparkContext.broadcast(pieces_file)
    rows = [(2 ** 62 + 1, "a b", 0), (None, None, 0), (5, "", 0), (5, "é, é.", 0), (6, "▁", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").coalesce(1)
    found = round_trips(docs, model, rows=2).collect()
    assert [(r.doc_id, r.round_trip) for r in found] == [(i, t != "▁") for i, t, _ in rows]
    assert found[0].ids == compile_machine(pieces_file).encode("a b").tolist() and found[1].ids == []
    assert round_trips(docs.limit(0), model).count() == 0


def test_paths_are_shortest(pieces_file):
    machine = compile_machine(pieces_file)
    cost = {p: c for p, c in zip(machine.pieces, machine.costs) if p}

    def least(text):
        return min((cost[text[:n]] + least(text[n:]) for n in range(1, len(text) + 1) if text[:n] in cost), default=math.inf) if text else 0

    for word in ("▁the", "▁heating", "▁unfold", "▁réels", "▁ableness"):
        assert math.isclose(sum(machine.costs[i] for i in machine.shortest_path(word)), least(word))
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces_file)
    assert machine.encode("the house").tolist() == library.encode("the house")


def test_a_notice_with_errors_before_the_same_one_without():
    text = "gnu genral public licence gnu general public license"  # made-up errors
    assert [(n["first_word"], n["last_word"], n["errors"]) for n in scan(text)["notices"] if n["label"] == "gpl"] == [(0, 3, 2), (4, 7, 0)]


def test_long_numbers_and_repeated_phrases_are_harmless():
    assert firm_spans("x " + "0" * 5000 + ".1.2.3") == [("ip", 2, 5008)]
    found = scan("cc by nc " * 20_000 + "mit license")
    assert (found["n_phrases"], found["first_word"], found["last_word"], found["n_words"]) == (20_000, 0, 59_997, 60_002)
