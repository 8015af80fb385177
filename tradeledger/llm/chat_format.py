"""Conversations as single training texts, built and read back with Spark expressions alone.

A conversation becomes the runs of its speakers, one after the other::

    [SYS]Be brief.</s>[INST]Hello?[AND]Anyone?</s>[/INST]Yes.</s>

Adjacent turns of one role share a run, with ``[AND]`` between their texts.  Roles
without a mark of their own are named: ``[ROLE]tool[/ROLE]...</s>``.  Where a text
itself holds one of these control strings, a backslash behind the first character
takes its force (``<\\/s>``); one that already has backslashes there gets one more, so
every text can be restored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What opens the runs of a role.
MARKS = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
BETWEEN, END = "[AND]", "</s>"
NAMED, NAME_END = "[ROLE]", "[/ROLE]"
#: What can follow the first character of a control string.
_REST = r"(?=/?s>|/?INST\]|SYS\]|AND\]|/?ROLE\])"


def escaped(text: Column) -> Column:
    """The text with every control string in it disarmed."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _REST, r"$1\\")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _REST, "$1")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _runs(turns: Column) -> Column:
    """Adjacent turns of one role, merged: (role, texts).  Every turn is looked at once, however many there are."""
    last = F.size(turns) - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (
        F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))

    def merged(starts):
        return F.transform(starts, lambda start, k: F.struct(
            F.get(turns, start)["role"].alias("role"),
            F.slice(turns, start + 1, F.coalesce(F.get(starts, k + 1), last + 1) - start)["text"].alias("texts")))

    return _let(starts, merged)


def _segments(run: Column, learned: str) -> Column:
    """A run as (text, learned) parts: marks and texts in turn."""
    opening = F.concat(F.lit(NAMED), escaped(run["role"]), F.lit(NAME_END))
    for role, mark in MARKS.items():
        opening = F.when(run["role"] == role, mark).otherwise(opening)

    def part(text, flag):
        return F.struct(text.alias("text"), flag.alias("learned"))

    parts = F.flatten(F.transform(run["texts"], lambda text, i: F.array(
        part(F.when(i == 0, opening).otherwise(BETWEEN), F.lit(False)),
        part(escaped(text), run["role"] == learned))))
    return F.concat(parts, F.array(part(F.lit(END), F.lit(False))))


def formatted_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text", learned: str = "assistant") -> DataFrame:
    """One row per conversation: (id, segments), segments being (text, learned) parts in order.

    Joined, the parts are the formatted conversation; the ``learned`` ones, texts of that role
    and nothing else, are what a model is trained to write.

    Turns go by ``turn_col``, nulls first, then by role and text, so ties and repeated
    rows (all kept) have one order.  A null text or role counts as empty; rows without an id form one
    conversation.  An empty table gives none.  Other columns are ignored.
    """
    empty = F.lit("")
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, empty).alias("role"),
                    F.coalesce(text_col, empty).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_col).alias(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    runs = sorted_turns.select(id_col, _let(F.col("turns"), _runs).alias("runs"))
    return runs.select(id_col, F.flatten(F.transform("runs", lambda r: _segments(r, learned))).alias("segments"))


def joined(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All that a model is trained to write, as it stood in the conversation."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    def opened(run):
        name = F.substring_index(F.substr(run, F.lit(len(NAMED) + 1)), NAME_END, 1)
        role, used = unescaped(name), F.length(name) + len(NAMED + NAME_END)
        for known, mark in MARKS.items():
            here = F.startswith(run, F.lit(mark))
            role, used = F.when(here, known).otherwise(role), F.when(here, len(mark)).otherwise(used)
        return F.struct(role.alias("role"), F.substr(run, used + 1).alias("texts"))

    def turns(run):
        return F.transform(F.split(run["texts"], r"\[AND\]", -1),
                           lambda text: F.struct(run["role"].alias("role"), unescaped(text).alias("text")))

    runs = F.split(formatted, END, -1)
    return F.flatten(F.transform(F.transform(F.slice(runs, 1, F.size(runs) - 1), opened), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what their formatted texts hold when read back.

    Per conversation: number and SHA-256 of its turns (role, line feed, text, line feed
    each), length and SHA-256 of the learned text, length of the formatted one.
    """
    found = formatted_chats(turns).select("conv_id", joined(F.col("segments")).alias("formatted"),
                                          learned_text(F.col("segments")).alias("learned"))
    found = found.withColumn("turns", read_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
