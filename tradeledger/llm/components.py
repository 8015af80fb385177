"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every linked id but the smallest of its component.

    ``links`` has two bigint columns, in either direction and with repeats;
    rows with a null end or two equal ends count for nothing.  Each pass
    hangs the neighbours of every id on the smallest of them (first the
    larger neighbours, then the smaller ones) until nothing moves, which
    takes few passes even for long chains.  All steps are joins and minima,
    so a hub with very many links is split like any skewed key.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    edges = written(links.where(x != y).select(
        F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = upper.groupBy("a").agg(F.min("b").alias("m"))
        edges = written(
            upper.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
