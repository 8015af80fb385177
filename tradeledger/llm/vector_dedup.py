"""Near-duplicate vectors by p-stable hashing.

Each vector is scaled to length one and projected on Gaussian directions; the
quantised projections of one table form its bucket there.  Vectors at a
small Euclidean distance, which is a cosine near one, fall into the same bucket of
at least one table with high probability.  Within buckets the cosine is
computed exactly, in double precision.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.components import connected_components
from tradeledger.llm.storage import written
from tradeledger.llm.vectors import distinct_vectors, matrix, sorted_groups, whole_groups

WIDTH = 2.0  # of a quantisation step, for vectors of length one
CELL = ["table", "bucket", "low", "high"]  # vectors compared with each other: two blocks of a bucket, mostly the same one


def same_step(distance: float, width: float = WIDTH) -> float:
    """The chance that a projection puts two vectors at this distance into one step."""
    c = width / distance
    below = 0.5 * (1 + math.erf(-c / math.sqrt(2)))
    return 1 - 2 * below - math.sqrt(2 / math.pi) / c * (1 - math.exp(-c * c / 2))


def hash_plan(rows: int, min_cosine: float, recall: float, bucket_rows: int = 16) -> tuple[int, int]:
    """(projections a table, tables).

    Projections grow with the logarithm of the rows, so that unrelated vectors
    fill a bucket to about ``bucket_rows`` at any size; tables are added until a
    pair just at ``min_cosine`` is found with probability ``recall``.
    """
    near, far = same_step(math.sqrt(2 * max(1e-9, 1 - min_cosine))), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(2, rows / bucket_rows)) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections)))


@lru_cache(maxsize=8)
def _directions(size: int, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, size])
    return _on_grid(rng.standard_normal((size, count))), _on_grid(rng.uniform(0, WIDTH, count))


def _on_grid(x: np.ndarray) -> np.ndarray:
    """Rounded so that sums of products are exact, whatever their order: a vector has the same buckets in every task."""
    return np.round(x * 2**20) / 2**20


def _unit(vectors: pd.Series) -> np.ndarray:
    x = matrix(vectors)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_numbers(x: np.ndarray, first: int, projections: int, tables: int, seed: int) -> np.ndarray:
    """The buckets of unit vectors in the first of the tables, a column each."""
    size = x.shape[1]
    directions, shifts = _directions(size, tables * projections, seed)
    used = first * projections
    steps = np.floor((_on_grid(x) @ directions[:, :used] + shifts[:used]) / WIDTH).astype("i8")
    mix = np.random.default_rng(seed).integers(1, 2**62, projections, dtype="i8") * 2 + 1
    return (steps.reshape(len(x), first, projections) * mix).sum(axis=2) * 1_000_003 + size


def _hashed(frames, projections: int, tables: int, seed: int):
    """Each vector's buckets and its sketch: its parts as shares of the largest, in steps of 1/127."""
    for frame in frames:
        for _, part in frame.groupby(frame["vector"].map(len)):
            x = _unit(part["vector"])
            sketches = np.round(x / np.abs(x).max(axis=1, keepdims=True) * 127).astype("i1")
            yield pd.DataFrame({"id": part["id"].to_numpy(), "print": part["print"].to_numpy(),
                                "sketch": [row.tobytes() for row in sketches],
                                "buckets": list(bucket_numbers(x, tables, projections, tables, seed))})


def _perhaps_linked(sketches: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which rows of each group (groups, rows, parts) may have a partner at ``min_cosine``.

    Rounding moves a part by half a step at most, which bounds the angle between
    a vector and its sketch; no pair at ``min_cosine`` is missed.
    """
    x = sketches.astype("f4")
    length = np.linalg.norm(x, axis=2, keepdims=True)
    turned = np.arcsin(np.minimum(1, math.sqrt(x.shape[2]) / 2 / length)).max(axis=(1, 2))
    least = np.cos(np.minimum(math.pi, math.acos(min_cosine) + 2 * turned)) - 1e-4
    x /= length
    near = x @ x.transpose(0, 2, 1) >= least[:, None, None]
    rows = np.arange(x.shape[1])
    near[:, rows, rows] = False
    return near.any(axis=2)


def _candidates(frames, min_cosine: float):
    """The rows of each cell that may have a partner there, by their sketches."""
    for frame in whole_groups(frames, CELL):
        k = frame[CELL].to_numpy()
        starts = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(k)])
        sketches = frame["sketch"].to_numpy()
        parts = np.array([len(sketches[i]) for i in starts])
        found = np.zeros(len(k), bool)
        for rows, width in set(zip(sizes.tolist(), parts.tolist())):
            if rows < 2:
                continue
            same = starts[(sizes == rows) & (parts == width)]
            for some in np.array_split(same, -(-len(same) * rows * max(rows, width) // 2**22)):
                at = some[:, None] + np.arange(rows)
                x = np.frombuffer(b"".join(sketches[at.ravel()]), "i1").reshape(len(some), rows, width)
                found[at] = _perhaps_linked(x, min_cosine)
        yield frame.loc[found, ["id", "print", *CELL, "block"]]


def _smallest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    while True:
        before = roots.copy()
        np.minimum.at(roots, i, roots[j])
        np.minimum.at(roots, j, roots[i])
        if (before == roots).all():
            return roots


def _compared(frames, min_cosine: float, projections: int, tables: int, seed: int):
    """Links within each cell; a pair counts in the first table that holds it."""
    for group in sorted_groups(frames, CELL):
        if len(group) < 2:
            continue
        x = _unit(group["vector"])
        i, j = np.nonzero(np.triu(x @ x.T >= min_cosine, 1))
        low, high, table = (int(group[c].iloc[0]) for c in ("low", "high", "table"))
        if len(i) and low != high:
            across = group["block"].to_numpy()
            i, j = (v[across[i] != across[j]] for v in (i, j))
        if len(i) and table:
            earlier = bucket_numbers(x, table, projections, tables, seed)
            fresh = np.ones(len(i), bool)
            for t in range(table):
                fresh &= earlier[i, t] != earlier[j, t]
            i, j = i[fresh], j[fresh]
        if not len(i):
            continue
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy().astype("f8")
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = links > 0
        yield pd.DataFrame({"id": ids[some], "links": links[some].astype("i8"),
                            "root": _smallest_linked(ids, i, j)[some]})


def vector_groups(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  min_cosine: float = 0.95, recall: float = 0.9999, cell_rows: int = 512,
                  seed: int = 7) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    ``n_links`` counts the other vectors at a cosine of at least
    ``min_cosine``, exact copies included; ``component_id`` is the smallest id
    that links reach; ``kept`` marks the vector with that id.  Vectors that are null,
    zero or hold a null or non-finite part link with nothing, nor do vectors of
    different lengths.  Rows with a null id take part in no comparison.

    Exact copies are one row with a count while vectors are compared.  Buckets
    are filled with sketches of a byte for each part; only vectors whose sketch is
    close to another's are fetched in full for the exact cosine.  A bucket with more than ``cell_rows`` different vectors is dealt out in
    blocks, and each pair of blocks is a task of its own, so a hot bucket
    spreads over the cluster and only counts and roots leave it, never pairs.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    # Different vectors may share an id, so a vector is known by its id and its hash.
    distinct = written(distinct_vectors(rows.where("id is not null"), "id", "vector")
                       .withColumn("print", F.xxhash64("vector")), "vectors")
    projections, tables = hash_plan(distinct.count(), min_cosine, recall)
    hashed = written(distinct.select("id", "print", "vector").mapInPandas(
        lambda frames: _hashed(frames, projections, tables, seed),
        "id long, print long, sketch binary, buckets array<long>"), "hashed")

    # Written first, so that Spark knows the size of this table, mostly an empty one, when it plans the join.
    crowded = written(hashed.select(F.posexplode("buckets").alias("table", "bucket")).groupBy("table", "bucket")
                      .agg(F.count("*").alias("size")).where(F.col("size") > cell_rows), "crowded")
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / cell_rows).cast("int")
    cells = (hashed.select("id", "print", "sketch", F.posexplode("buckets").alias("table", "bucket"))
             .join(crowded, ["table", "bucket"], "left")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("id", "print", "sketch", "table", "bucket", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "block"))
    close = written(cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInPandas(
        lambda frames: _candidates(frames, min_cosine),
        "id long, print long, table int, bucket long, low int, high int, block int"), "close")
    found = written(close.join(distinct, ["id", "print"]).repartition(*CELL).sortWithinPartitions(*CELL).mapInPandas(
        lambda frames: _compared(frames, min_cosine, projections, tables, seed), "id long, links long, root long"),
        "links")

    groups = connected_components(found.select("id", "root"))
    named = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    plain = F.transform("vector", lambda x: x + F.lit(0).cast("float"))
    return (rows.withColumn("vector", plain).join(named, "vector", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(False))))
