"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written
from tradeledger.llm.tokens import encoder, shared_spec

PIECES = ["id", "start", "length", "ids_crc32", "doc_tokens", "salt"]


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest first, into the first bin with room.

    A tournament tree holds the largest room below each node, so the first
    fitting bin is found in logarithmic time.
    """
    leaves = 1 << max(0, (max(1, len(lengths)) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _pieces(batches, spec, end_id: int, capacity: int):
    encode = encoder(spec.value).encode
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        out = []
        for doc, text in zip(*batch.columns):  # one text at a time: a batch may hold many long ones
            ids = encode(text.as_py()) + end
            total, whole = len(ids) // 4, zlib.crc32(ids)
            for start in range(0, total, capacity):
                part = ids[4 * start:4 * (start + capacity)]
                out.append((doc.as_py(), start, len(part) // 4, zlib.crc32(part), total, whole))
        columns = zip(*out) if out else [()] * len(PIECES)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES)


def _packed(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    group = group.sort_values(["id", "salt", "start"], kind="stable", ignore_index=True)
    bins, offsets = first_fit_decreasing(group["length"].to_numpy("i8"), capacity)
    return group.assign(sequence_id=group["pack"] * 2**32 + bins, offset=offsets).drop(columns=["salt", "pack"])


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 1, capacity: int = 2048, group_docs: int = 8192, seed: int = 11) -> DataFrame:
    """One row per piece of a document: where its ids lie in which sequence.

    Columns: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    A document is its token ids and ``end_id``; it is cut every ``capacity``
    ids, and only its last piece can be shorter.  Pieces are dealt at random into
    groups of about ``group_docs``, each packed on its own by first-fit decreasing,
    so no task grows with the input.  Null and empty texts are a piece with
    only the end id.  Repeated rows and null ids are packed like any other.
    """
    spec = shared_spec(docs.sparkSession, tokenizer_file)
    pieces = written(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(lambda batches: _pieces(batches, spec, end_id, capacity), ", ".join(f"{c} long" for c in PIECES)), "pieces")
    groups = max(1, round(pieces.count() / group_docs))
    # A very long document is spread too: its full pieces fill a sequence wherever they are.
    group = F.pmod(F.xxhash64("id", "salt", F.floor(F.col("start") / (64 * capacity)), F.lit(seed)), F.lit(groups))
    result = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (pieces.withColumn("pack", group).groupBy("pack")
            .applyInPandas(lambda g: _packed(g, capacity), result).withColumnRenamed("id", id_col))
