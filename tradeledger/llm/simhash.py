"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits are linked.  Cut
into ``max_bits // 2 + 1`` segments, two such fingerprints have a segment in
which they differ by at most one bit.  Every fingerprint is therefore indexed
under each of its segments with one bit wiped out, for each bit in turn; an
equality join on these variants finds all links, and counting the differing
bits confirms them.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.components import connected_components
from tradeledger.llm.storage import written

_STEP = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space.  A text shorter
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 or len(words) == shingle_words \
        else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _STEP):
        part = np.fromiter(hashes, "<u8", min(_STEP, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches, shingle_words: int):
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], "<u8").view("<i8")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "bits"])


def _segment(bits: Column, number: int, width: int) -> Column:
    moved = F.shiftrightunsigned(bits, number * width)
    return moved.bitwiseAND(F.lit((1 << width) - 1)) if width < 64 else moved


def similar_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between the ids of (id, bits), each pair once."""
    segments = max_bits // 2 + 1
    width = -(-64 // segments)
    number = F.col("place") / F.lit(width)
    value = F.lit(None).cast("long")
    for s in range(segments):
        value = F.when(number.cast("int") == s, _segment(F.col("bits"), s, width)).otherwise(value)
    wiped = F.expr(f"~shiftleft(1L, place % {width})")
    variants = (prints.select("id", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place"))
                .select("id", "bits", "place", value.bitwiseAND(wiped).alias("rest")))
    # Spark takes the 64 variants of a fingerprint for one row and would broadcast them all.
    a, b = variants.hint("merge").alias("a"), variants.hint("merge").alias("b")
    differ = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    # Pairs share several variants if a segment is equal or both nearly are: count the first.
    first = F.lit(-1)
    for s in reversed(range(segments)):
        part = _segment(differ, s, width)
        place = F.when(part == 0, 0).otherwise(F.bit_count(part - 1)) + s * width
        first = F.when(F.bit_count(part) <= 1, place).otherwise(first)
    return (a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.bits") < F.col("b.bits")) & (F.bit_count(differ) <= max_bits)
                   & (F.col("a.place") == first))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Repeated rows are kept, each with the same answer.  A null id
    gives no links of its own, but gets the component of its fingerprint (null if
    no other id is near).  Equal fingerprints are one row while links are
    searched, so copies never meet as pairs.  Other columns are ignored.
    """
    prints = written(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(lambda batches: _fingerprint_batches(batches, shingle_words), "id long, bits long"),
        "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("id").alias("id"))
    groups = connected_components(similar_fingerprints(distinct.where("id is not null"), max_bits))
    named = distinct.join(groups, "id", "left").select(
        "bits", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
