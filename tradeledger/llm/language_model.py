"""Scoring texts with a hidden Markov language model.

Latent states follow each other as a Markov chain; a state emits a word class, and a
class emits its words as often as the corpus does.  Classes are few and fixed (a hash
of a word's first and last letters), so the parameters that Baum-Welch trains have a fixed
size, while the word counts beneath them cover the whole corpus and stay distributed.

Texts are cut into blocks once.  A block holds its own word list and its texts as
numbers in that list, so counting and looking up words moves each word once per
block, not once per use.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written

CLASSES = 1024
END = b""  # stands for the end of a text; no word is empty
WINDOW = 64  # tokens of a training sequence
BLOCK_BYTES = 12 << 20
_BLOCK = ("block long, ids array<long>, training binary, lengths binary, tokens binary, classes binary, "
          "words array<binary>, counts array<long>")


def word_class(word: bytes) -> int:
    """Class 0 is the end of a text."""
    return 1 + zlib.crc32(word[:1] + word[-2:]) % (CLASSES - 1) if word else 0


def _blocks(frames):
    """Numbers the words of about ``BLOCK_BYTES`` of text at a time."""
    def block():
        words = list(numbers)
        tokens = np.concatenate(texts)
        trained = np.repeat(np.array(training, bool), lengths)
        counts = np.bincount(tokens[trained], minlength=len(words))
        name = (zlib.crc32(repr(ids).encode()) & 0x7FFFFFFF) << 32 | zlib.crc32(tokens.tobytes())
        classes = np.fromiter(map(word_class, words), "<i2", len(words))
        return pd.DataFrame([{"block": name, "ids": ids, "training": np.array(training, "u1").tobytes(),
                              "lengths": np.array(lengths, "<i8").tobytes(), "tokens": tokens.astype("<i4").tobytes(),
                              "classes": classes.tobytes(), "words": words, "counts": counts}])

    def fresh():
        return {END: 0}, [], [], [], [], 0

    numbers, texts, ids, training, lengths, size = fresh()
    for frame in frames:
        for doc, trains, text in zip(frame["id"].astype("object").where(frame["id"].notna(), None),
                                     frame["trains"], frame["text"]):
            raw = text or b""
            words = raw.lower().split()
            for word in words:
                if word not in numbers:
                    numbers[word] = len(numbers)
            texts.append(np.fromiter(map(numbers.__getitem__, [*words, END]), "i4", len(words) + 1))
            ids.append(None if doc is None else int(doc))
            training.append(bool(trains))
            lengths.append(len(words) + 1)
            size += len(raw)
            if size >= BLOCK_BYTES:
                yield block()
                numbers, texts, ids, training, lengths, size = fresh()
    if ids:
        yield block()


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission chances; rows of each sum to one."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # state, class

    @classmethod
    def random(cls, states: int, seed: int) -> HiddenMarkovModel:
        """States that last: from there, training soon tells languages and styles apart."""
        move = 0.9 * np.eye(states) + 0.1 / states
        emit = np.random.default_rng(seed).dirichlet(np.ones(CLASSES), states)
        return cls(np.full(states, 1 / states), move, emit)

    def expected_counts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Baum-Welch counts of sequences of equal length, and their log likelihood."""
        n, length = rows.shape
        seen = np.ascontiguousarray(self.emit.T)[rows]  # sequence, place, state
        forward, scale = np.empty_like(seen), np.empty((n, length))
        now = self.start * seen[:, 0]
        for t in range(length):
            if t:
                now = (now @ self.move) * seen[:, t]
            scale[:, t] = now.sum(axis=1)
            now = now / scale[:, t, None]
            forward[:, t] = now
        moves = np.zeros_like(self.move)
        back = np.ones_like(now)
        belief = np.empty_like(seen)
        for t in reversed(range(length)):
            belief[:, t] = forward[:, t] * back
            if t:
                ahead = seen[:, t] * back / scale[:, t, None]
                moves += forward[:, t - 1].T @ ahead
                back = ahead @ self.move.T
        emits = np.stack([np.bincount(rows.ravel(), belief[:, :, k].ravel(), CLASSES) for k in range(len(self.start))])
        return belief[:, 0].sum(axis=0), moves * self.move, emits, float(np.log(scale).sum())

    def log_likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log likelihood of each text, by the scaled forward recursion.

        ``classes`` holds the texts one after another.  All texts advance
        together, the longest first, so those still running are a prefix.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        emit, total = np.ascontiguousarray(self.emit.T), np.zeros(len(lengths))
        now = np.tile(self.start, (len(lengths), 1))
        for t, n in enumerate(running.tolist()):
            now = (now[:n] @ self.move if t else now[:n]) * emit[classes[starts[:n] + t]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:n] += np.log(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out


def _windows(classes: np.ndarray, lengths: np.ndarray):
    """Training sequences: each text in windows of ``WINDOW``, the rests by length."""
    starts = np.cumsum(lengths) - lengths
    whole = lengths // WINDOW
    first = np.repeat(starts, whole) + WINDOW * (np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole))
    yield from np.array_split(classes[first[:, None] + np.arange(WINDOW)], max(1, len(first) // 4096))
    rest, at = lengths % WINDOW, starts + whole * WINDOW
    for size in range(1, WINDOW):
        some = at[rest == size]
        if len(some):
            yield classes[some[:, None] + np.arange(size)]


def _classes(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    of_word = np.frombuffer(row.classes, "<i2")
    tokens = np.frombuffer(row.tokens, "<i4")
    return of_word, tokens, np.frombuffer(row.lengths, "<i8"), np.frombuffer(row.training, "u1").astype(bool)


def _count_partition(frames, model: HiddenMarkovModel):
    """Expected counts of a partition, as one row."""
    total = None
    for frame in frames:
        for row in frame.itertuples():
            of_word, tokens, lengths, training = _classes(row)
            classes = of_word[tokens[np.repeat(training, lengths)]]
            for rows in _windows(classes, lengths[training]):
                if len(rows):
                    found = model.expected_counts(rows)
                    total = found if total is None else tuple(a + b for a, b in zip(total, found))
    if total is not None:
        yield pd.DataFrame([{"counts": np.concatenate([np.ravel(x) for x in total])}])


def train(blocks: DataFrame, states: int = 6, passes: int = 5, seed: int = 3) -> HiddenMarkovModel:
    """Baum-Welch over all training texts; each pass sums the counts of all partitions."""
    model = HiddenMarkovModel.random(states, seed)
    sizes = [states, states * states, states * CLASSES, 1]
    for _ in range(passes):
        now = model
        sums = (blocks.select("training", "lengths", "tokens", "classes")
                .mapInPandas(lambda f: _count_partition(f, now), "counts array<double>")
                .select(F.posexplode("counts").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n"))
                .orderBy("place").toPandas()["n"].to_numpy())  # as many numbers as the model has
        if not len(sums):
            break
        start, move, emit, _ = np.split(sums, np.cumsum(sizes)[:-1])
        # A little of everything keeps classes that training lacks possible.
        share = lambda x: (x + 0.01) / (x + 0.01).sum(axis=-1, keepdims=True)
        model = HiddenMarkovModel(share(start), share(move.reshape(states, states)), share(emit.reshape(states, CLASSES)))
    return model


def _scores(frames, model: HiddenMarkovModel, sizes: np.ndarray, tokens_seen: int, words_seen: int):
    for frame in frames:
        for row in frame.itertuples():
            of_word, tokens, lengths, training = _classes(row)
            counts = np.zeros(len(of_word), "i8")
            counts[np.asarray(row.places, "i8")] = row.known
            in_class = np.log(counts + 1) - np.log(sizes[of_word])
            base = np.log10((counts + 1) / (tokens_seen + words_seen + 1))
            starts = np.cumsum(lengths) - lengths
            add = lambda x: np.add.reduceat(x[tokens], starts)
            out = pd.DataFrame({
                "id": pd.array([None if i is None or i != i else int(i) for i in row.ids], "Int64"),
                "held_out": ~training, "n_tokens": lengths, "n_known": add((counts > 0).astype("i8")),
                "train_tokens": tokens_seen, "base_score": add(base),
                "score": (model.log_likelihood(of_word[tokens], lengths) + add(in_class)) / np.log(10)})
            yield out


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                states: int = 6, passes: int = 5) -> DataFrame:
    """One row per text: how likely a model of the training texts finds it.

    ``trains`` is a condition on the rows of ``docs`` that marks the training texts.
    Columns: id, held_out, n_tokens (words and the end), n_known (tokens that occur in
    training), train_tokens, base_score (log10 under add-one word frequencies) and score
    (log10 probability under the hidden Markov model).  A-Z are lower-cased and words
    end at ASCII white space.  Null and empty texts are one token, the end.  A word that
    training lacks has the add-one share of its class.
    """
    blocks = written(docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"),
        F.col(text_col).cast("binary").alias("text")).mapInPandas(_blocks, _BLOCK), "blocks")
    model = train(blocks, states, passes)

    places = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = written(places.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")

    def by_class(frames):
        for frame in frames:
            kind = np.fromiter(map(word_class, frame["word"]), "i8", len(frame))
            yield pd.DataFrame({"class": np.arange(CLASSES), "tokens": np.bincount(kind, frame["n"], CLASSES).astype("i8"),
                                "words": np.bincount(kind, minlength=CLASSES)})

    sums = (counts.mapInPandas(by_class, "class int, tokens long, words long").groupBy("class")
            .agg(F.sum("tokens"), F.sum("words")).toPandas().set_index("class").reindex(range(CLASSES), fill_value=0)
            .to_numpy("f8"))
    tokens_seen, words_seen = (int(x) for x in sums.sum(axis=0))
    sizes = sums.sum(axis=1) + 1

    known = (places.select("block", "place", "word").join(counts, "word").groupBy("block")
             .agg(F.collect_list(F.struct("place", "n")).alias("found"))
             .select("block", F.col("found.place").alias("places"), F.col("found.n").alias("known")))
    nothing = F.array().cast("array<int>"), F.array().cast("array<long>")
    looked_up = blocks.drop("words", "counts").join(known, "block", "left").withColumns(
        {"places": F.coalesce("places", nothing[0]), "known": F.coalesce("known", nothing[1])})
    return looked_up.mapInPandas(
        lambda frames: _scores(frames, model, sizes, tokens_seen, words_seen),
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)
