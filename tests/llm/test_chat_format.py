"""Formatted conversations: their looks, and exact round trips of awkward texts."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from tradeledger.llm.chat_format import chat_digests, formatted_chats, joined, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def test_adjacent_turns_share_a_run(spark):
    rows = [(1, 3, "assistant", "Yes.", 0), (1, 1, "user", "Hello?", 0), (1, 0, "system", "Be brief.", 0),
            (1, 2, "user", "Anyone?", 0), (1, 4, "tool", None, 0), (2, 0, None, "a</s>", 0)]  # made-up chats
    found = {r.conv_id: r for r in formatted_chats(spark.createDataFrame(rows, SCHEMA)).select(
        "conv_id", joined(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned")).collect()}
    assert found[1].text == "[SYS]Be brief.</s>[INST]Hello?[AND]Anyone?</s>[/INST]Yes.</s>[ROLE]tool[/ROLE]</s>"
    assert found[1].learned == "Yes."
    assert found[2].text == "[ROLE][/ROLE]a<\\/s></s>"


def test_awkward_texts_come_back(spark):
    rng = random.Random(1)
    bits = ["<", "[", "\\", "/", "s>", "INST]", "AND]", "SYS]", "ROLE]", "</s>", "[AND]", "é", "\n", "$1", " ", "]"]
    chats = {}
    for conv in range(300):  # made-up chats full of control strings
        chats[conv] = [(rng.choice(["user", "assistant", "system", "a</s>", "[/ROLE]", "", None]),
                        rng.choice([None, "", "".join(rng.choices(bits, k=rng.randrange(12)))]))
                       for _ in range(rng.randrange(1, 7))]
    rows = [(conv, i, *turn, 0) for conv, turns in chats.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    found = formatted_chats(df).select("conv_id", read_turns(joined(F.col("segments"))).alias("turns"),
                                       learned_text(F.col("segments")).alias("learned")).collect()
    digests = {r.conv_id: r for r in chat_digests(df).collect()}
    assert len(found) == len(digests) == len(chats)
    for row in found:
        turns = [(role or "", text or "") for role, text in chats[row.conv_id]]
        assert [tuple(t) for t in row.turns] == turns
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row.learned == learned
        digest = digests[row.conv_id]
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digest.n_turns == len(turns) and digest.loss_chars == len(learned)
        assert digest.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert digest.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_ties_nulls_long_chats_and_no_rows(spark):
    rows = [(None, None, "user", "b", 0), (None, None, "user", "a", 0), (None, None, "user", "a", 0)]
    found = formatted_chats(spark.createDataFrame(rows, SCHEMA)).select(joined(F.col("segments"))).collect()
    assert [r[0] for r in found] == ["[INST]a[AND]a[AND]b</s>"]
    assert formatted_chats(spark.createDataFrame([], SCHEMA)).count() == 0
    long = spark.range(20_000).selectExpr("1L as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role",
                                          "repeat('x', 50) as text", "0 as segments")
    row = chat_digests(long).first()
    assert row.n_turns == 20_000
    texts = itertools.chain.from_iterable(("user" if i % 3 == 0 else "assistant", "\n", "x" * 50, "\n") for i in range(20_000))
    assert row.turns_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest()
