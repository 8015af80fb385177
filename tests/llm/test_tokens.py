"""Token encoding, packing and token files."""

import os
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tradeledger.llm.packing import _pieces, first_fit_decreasing, pack_documents
from tradeledger.llm.token_files import read_documents, token_file_contents, write_token_files
from tradeledger.llm.tokens import WordEncoder

ODD = [None, "", " ", "a", "two  spaces   and\n\n\nlines \n x", "trailing \n", "tab\tand\r\nreturn", "nul\0 in\0side",
       "wide　 space　  here", "x\x85 y   z", "<|endoftext|> is text", "can't we'll I'd", "é 你好 🙂 ñ", "  lead"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def whole(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_encoding_equals_the_library(vocabulary, whole):
    encoder = WordEncoder(open(vocabulary, encoding="utf-8").read())
    rng = np.random.default_rng(1)
    parts = [" ", "\n", "\t", "　", "\x85", "a", "Be", "é", ".", "..", "'s", "7", "\0", "  "]
    texts = ODD + ["".join(rng.choice(parts, 12)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(text), repr(text)


def test_first_fit_decreasing_equals_a_plain_scan():
    lengths = np.random.default_rng(2).integers(1, 100, 300)
    bins, offsets = first_fit_decreasing(lengths, 100)
    used = []
    for item in np.argsort(-lengths, kind="stable"):
        k = next((k for k, u in enumerate(used) if u + lengths[item] <= 100), len(used))
        used += [0] * (k == len(used))
        assert (bins[item], offsets[item]) == (k, used[k])
        used[k] += lengths[item]


def test_packed_pieces_cover_every_document_once(spark, vocabulary, whole):
    texts = ODD + ["many words here " * 900, "a b c " * 5000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "a", 1), (None, "lost id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    out = pack_documents(docs.where("doc_id <> 3"), vocabulary, group_docs=8).toPandas()
    for doc, pieces in out.groupby("doc_id"):
        ids = np.array([*whole(texts[doc]), 1], "<u4")
        pieces = pieces.sort_values("start")
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == len(ids)
        assert (pieces.doc_tokens == len(ids)).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    for _, s in out.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 2048
    assert len(pack_documents(docs, vocabulary).where("doc_id = 3 or doc_id is null").collect()) == 3
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def test_token_files_round_trip(spark, vocabulary, whole, tmp_path):
    rows = [(7 * i % 101, t, "x") for i, t in enumerate(ODD)] + [(None, "lost id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(3)
    files = write_token_files(docs, vocabulary, f"file://{tmp_path}/tokens")
    got = {r.doc_id: r for r in token_file_contents(spark, files).collect()}
    position = 0
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*whole(text), 2], "<u4")
        assert tuple(got[doc]) == (doc, position, len(ids), zlib.crc32(ids.tobytes()))
        position += len(ids)
    path = next(r.path for r in files.collect() if r.documents > 1)
    every = [(doc, ids.tolist()) for doc, ids in read_documents(path)]
    last = every[-1]
    assert [(doc, ids.tolist()) for doc, ids in read_documents(path, [last[0]])] == [last]
    assert token_file_contents(spark, write_token_files(docs.limit(0), vocabulary, str(tmp_path / "none"))).count() == 0


def test_a_damaged_frame_is_noticed(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    path = write_token_files(docs, vocabulary, str(tmp_path)).first().path
    data = bytearray(open(path, "rb").read())
    data[9] ^= 1  # damage made for the test
    open(path, "wb").write(data)
    with pytest.raises(Exception):
        list(read_documents(path))


def test_packing_holds_one_text_of_a_batch_at_a_time(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        spec = SimpleNamespace(value=f.read())
    batch = pa.record_batch({"id": pa.array(range(300)), "text": pa.array(["word " * 20_000] * 300)})
    assert next(_pieces(iter([batch.slice(0, 0)]), spec, 1, 2048)).num_rows == 0
    tracemalloc.start()
    try:
        pieces = next(_pieces(iter([batch]), spec, 1, 2048))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(set(pieces["id"].to_pylist())) == 300
    assert peak < batch.nbytes / 2
