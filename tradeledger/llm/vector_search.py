"""Approximate nearest neighbours with a permutation index.

A fixed set of pivots orders every vector by how near each pivot is.  A vector
is posted in the inverted files of its nearest pivots; a query looks into those of
its own nearest pivots.  In a file, rows are ranked by the footrule distance of
their pivot order to the query's, and the best are ranked again by the exact inner product.

Vectors are indexed in bands of similar length, as beside a very long vector all
others would look alike.  Every query searches all bands.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.storage import written
from tradeledger.llm.vectors import matrix, usable

SMALL = -1  # stands for all bands with too few rows for an index


def _on_sphere(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of length one, with one more part, such that near means a large inner product."""
    x = x / longest
    rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
    return np.column_stack([x, rest])


def _nearest(y: np.ndarray, pivots: np.ndarray, seen: int) -> list[np.ndarray]:
    return list(np.argsort(-(y @ pivots.T), axis=1, kind="stable")[:, :seen].astype("<i4"))


def _posted(frames, bands: dict[tuple, tuple], seen: int):
    """Every row with the number of its band and its nearest pivots there; small bands have neither."""
    for frame in frames:
        for key, part in frame.groupby([frame["vector"].map(len), "band"]):
            number, near = SMALL, None
            if key in bands:
                number, longest, pivots = bands[key]
                near = _nearest(_on_sphere(matrix(part["vector"]), longest), pivots, seen)
            yield part[["vector", "ids"]].assign(band=number, near=near)


def _asked(frames, bands: dict[tuple, tuple], small: set[int], seen: int):
    """Every query once for all small bands, and once for each other band with its nearest pivots there."""
    for frame in frames:
        yield frame[frame["vector"].map(len).isin(small)].assign(band=SMALL, near=None)
        for size, part in frame.groupby(frame["vector"].map(len)):
            x = matrix(part["vector"])
            x /= np.abs(x).max(axis=1, keepdims=True)
            x = np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])
            for (length, _), (number, _, pivots) in bands.items():
                if length == size:
                    yield part.assign(band=number, near=_nearest(x, pivots, seen))


def _searched(rows: pd.DataFrame, queries: pd.DataFrame, k: int, pivots: int, share: float) -> pd.DataFrame:
    """The best ``k`` rows of one part of an inverted file for each of its queries."""
    found = []
    if len(rows) and len(queries):
        x, ids, keep = matrix(rows["vector"]), rows["ids"].to_numpy(), len(rows)
        if rows["band"].iloc[0] != SMALL:
            orders = np.stack(rows["near"].to_numpy())
            seen = orders.shape[1]
            place = np.full((len(rows), pivots), seen, "i2")  # a pivot beyond the kept ones counts as next
            np.put_along_axis(place, orders, np.arange(seen, dtype="i2")[None, :], axis=1)
            place = np.ascontiguousarray(place.T)
            keep = max(4 * k, int(share * len(rows)))
            steps = np.arange(seen, dtype="i2")[:, None]
        for query, vector, near in zip(queries["id"], queries["vector"], queries["near"]):
            some = np.arange(len(rows))
            if keep < len(rows):
                footrule = np.abs(place[near] - steps).sum(axis=0, dtype="i4")
                some = np.argpartition(footrule, keep)[:keep]
            scores = (x[some] * np.asarray(vector, "f8")).sum(axis=1)
            if len(some) > k + 1:
                edge = np.partition(scores, -(k + 1))[-(k + 1)]
                some, scores = some[scores >= edge], scores[scores >= edge]
            best = sorted((-s, i) for s, row in zip(scores.tolist(), some) for i in ids[row] if i != query)[:k]
            found += [(query, i, -s) for s, i in best]
    return pd.DataFrame(found, columns=["query_id", "id", "score"])


def _dealt(rows: DataFrame, queries: DataFrame, parts: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of every file in ``parts`` and ``blocks``, such that each part meets each block once."""
    def own(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    return (rows.withColumn("part", own("vector", parts)).withColumn("block", every(blocks)),
            queries.withColumn("block", own("id", blocks)).withColumn("part", every(parts)))


def nearest_vectors(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", pivots: int = 256, posted: int = 24, seen: int = 64,
                    share: float = 0.6, part_rows: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product found.

    ``is_query`` marks the queries among the rows; a query is never its own
    answer.  Ties go to the smaller id.  Vectors that are null, zero or hold null
    or non-finite parts take no part, nor do rows with a null id; vectors are compared with those of
    their own length only.  Lengths in a band differ by a factor of two at most.  ``pivots`` vectors
    of each band, the bounded sample its index is fitted on, are chosen by a hash; every row is
    posted under ``posted`` of them.  Bands with no more rows than that have no index, and queries
    are compared with all their rows.  ``share`` of an inverted file survives the footrule ranking.
    Long files are dealt out in parts of about ``part_rows``, and so are their queries.  Of equal
    vectors only the ``k + 1`` smallest ids can be answers, so a vector that is copied very often
    makes no file long.
    """
    rows = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    size, norm = F.size("vector").alias("size"), F.aggregate("vector", F.lit(0.0), lambda s, x: F.hypot(s, x))
    indexed = written(rows.select("id", "vector").distinct().withColumn("n", order).where(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                      .withColumn("norm", norm).withColumn("band", F.rint(F.log2("norm")) + 0.0), "vectors")
    facts = indexed.groupBy(size, "band").agg(F.count("*").alias("n"), F.max("norm").alias("longest")).collect()
    if not facts:
        answer = "query_id long, rank int, id long, score double"
        return df.sparkSession.createDataFrame([], answer).withColumnRenamed("id", id_col)
    in_band = Window.partitionBy(size, "band").orderBy(F.xxhash64("vector"), F.col("ids")[0])
    chosen = (indexed.withColumn("n", F.row_number().over(in_band)).where(F.col("n") <= pivots)
              .select(size, "band", "vector").toPandas())
    chosen = dict(list(chosen.groupby(["size", "band"])["vector"]))
    bands = {(f["size"], f["band"]): (i, f["longest"], _on_sphere(matrix(chosen[f["size"], f["band"]]), f["longest"]))
             for i, f in enumerate(facts) if f["n"] > pivots}
    small = {f["size"] for f in facts if f["n"] <= pivots}

    kind, files = indexed.schema["vector"].dataType.simpleString(), {}
    asked = written(rows.where("asks").select("vector", "id").distinct(), "queries")
    parts, blocks = (max(1, round(n * posted / pivots / part_rows)) for n in (sum(f["n"] for f in facts), asked.count()))
    for name, source, look, own in (
            ("rows", indexed.select("vector", "ids", "band"), lambda frames: _posted(frames, bands, seen), "ids array<long>"),
            ("queries", asked, lambda frames: _asked(frames, bands, small, seen), "id long")):
        near = source.mapInPandas(look, f"vector {kind}, {own}, band int, near array<int>")
        under = F.when(F.col("near").isNull(), F.array(F.lit(SMALL))).otherwise(F.slice("near", 1, posted))
        files[name] = near.select("*", F.explode(under).alias("pivot"), size)
    keys = ["size", "band", "pivot", "part", "block"]
    dealt_rows, dealt_queries = _dealt(files["rows"], files["queries"], parts, blocks)
    found = (dealt_rows.groupBy(*keys).cogroup(dealt_queries.groupBy(*keys))
             .applyInPandas(lambda a, b: _searched(a, b, k, pivots, share), "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
