"""Token files: one compressed frame per document and a table to find them.

Layout of a file::

    frame 0 | frame 1 | ... | seek table | footer

Each frame is an independent zstandard frame, with a checksum, of one
document's ids as little-endian unsigned 32-bit numbers.  The seek table has one
``ENTRY`` per frame: document id, whether it is known, number of ids, compressed
size, and the CRC-32 of the ids.  The footer holds the number of entries and
``MAGIC``.  Table and footer lie in a skippable zstandard frame, so plain
zstandard tools can decompress a whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeledger.llm.storage import written
from tradeledger.llm.tokens import encoder, shared_spec

ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("n_tokens", "<u8"), ("size", "<u8"), ("crc32", "<u4")])
SKIPPABLE = 0x184D2A5E
MAGIC = b"TOKSEEK1"
_HEAD, _FOOT = struct.Struct("<II"), struct.Struct("<Q8s")
FILE_BYTES = 256 << 20  # a new file is begun beyond this


def _filesystem(path: str):
    from pyarrow.fs import FileSystem
    return FileSystem.from_uri(path)


class TokenFileWriter:
    """Appends documents to a new file; the seek table is written on close."""

    def __init__(self, path: str):
        fs, name = _filesystem(path)
        self._out, self._entries, self.path, self.size = fs.open_output_stream(name), [], path, 0
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compress(ids)
        self._out.write(frame)
        self.size += len(frame)
        self._entries.append((doc_id or 0, doc_id is not None, len(ids) // 4, len(frame), zlib.crc32(ids)))

    def close(self) -> tuple[int, int]:
        """(documents, ids) in the file."""
        table = np.array(self._entries, ENTRY)
        body = table.tobytes() + _FOOT.pack(len(table), MAGIC)
        self._out.write(_HEAD.pack(SKIPPABLE, len(body)) + body)
        self._out.close()
        return len(table), int(table["n_tokens"].sum())


def seek_table(file) -> np.ndarray:
    """The entries of an open file, each with the offset of its frame."""
    end = file.size()
    file.seek(end - _FOOT.size)
    count, magic = _FOOT.unpack(file.read(_FOOT.size))
    if magic != MAGIC:
        raise ValueError("not a complete token file")
    file.seek(end - _FOOT.size - count * ENTRY.itemsize)
    return np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)


def read_documents(path: str, doc_ids: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of the wanted documents, or of all, in the file's order.

    Only their frames are read and decompressed.  A frame whose ids do not have
    the checksum of the seek table raises ``ValueError``.
    """
    fs, name = _filesystem(path)
    wanted = None if doc_ids is None else np.fromiter(doc_ids, "i8")
    with fs.open_input_file(name) as file:
        table = seek_table(file)
        starts = np.concatenate([[0], np.cumsum(table["size"], dtype="i8")])
        rows = range(len(table)) if wanted is None else \
            np.flatnonzero(np.isin(table["doc_id"], wanted) & (table["known"] == 1)).tolist()
        expand = zstandard.ZstdDecompressor().decompress
        for k in rows:
            file.seek(int(starts[k]))
            ids = expand(file.read(int(table["size"][k])))
            if zlib.crc32(ids) != table["crc32"][k]:
                raise ValueError(f"{path}: frame {k} is damaged")
            yield (int(table["doc_id"][k]) if table["known"][k] else None), np.frombuffer(ids, "<u4")


def _write_partition(frames, spec, end_id: int, folder: str):
    encode, end = encoder(spec.value).encode, np.array([end_id], "<u4").tobytes()
    partition, out, number, rows = TaskContext.get().partitionId(), None, 0, []

    def closed():
        return (partition, number, out.path, *out.close())

    for frame in frames:
        for doc, text in zip(frame["id"].astype("object").where(frame["id"].notna(), None), frame["text"]):
            if out is None:
                # A name for each attempt: a task that runs again never meets the files of the lost one.
                out = TokenFileWriter(f"{folder}/{partition:06d}-{number:04d}-{uuid.uuid4().hex}.tokens")
            out.add(None if doc is None else int(doc), encode(text) + end)
            if out.size >= FILE_BYTES:
                rows.append(closed())
                out, number = None, number + 1
    if out is not None:
        rows.append(closed())
    yield pd.DataFrame(rows, columns=["partition", "part", "path", "documents", "tokens"])


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2) -> DataFrame:
    """Writes all documents in ascending id order; returns the list of files.

    ``folder`` is one that all executors reach.  One row per file: partition,
    part, path, documents, tokens, and first_token, the number of ids in all files
    before it.  Only files in this list belong to the result.  Null ids come
    first, repeated ids in the order of their texts; null texts are empty.
    """
    spec = shared_spec(docs.sparkSession, tokenizer_file)
    _filesystem(folder)[0].create_dir(_filesystem(folder)[1], recursive=True)
    files = written(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInPandas(lambda frames: _write_partition(frames, spec, end_id, folder),
                     "partition int, part int, path string, documents long, tokens long"), "token-files")
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read_files(frames):
    for frame in frames:
        for path, position in zip(frame["path"], frame["first_token"]):
            rows = []
            for doc, ids in read_documents(path):
                rows.append((doc, position, len(ids), zlib.crc32(ids.tobytes())))
                position += len(ids)
            out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})


def token_file_contents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per document, read from the files: doc_id, start, n_tokens, ids_crc32."""
    many = max(1, files.count())
    return files.select("path", "first_token").repartition(many).mapInPandas(
        _read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")
