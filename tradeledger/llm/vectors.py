"""What the vector operators share: valid rows, packing for numpy, sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """Rows of equal length in double precision."""
    return np.stack(column.to_numpy()).astype("f8") if len(column) else np.zeros((0, 0))


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of a partition that is sorted by ``keys``, in frames that never part a group."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        k = frame[keys].to_numpy()
        start = len(k) - np.argmax((k[::-1] != k[-1]).any(axis=1)) if (k != k[-1]).any() else 0
        if start:
            yield frame.iloc[:start].reset_index(drop=True)
        rest = frame.iloc[start:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``keys``, one at a time."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        k = frame[keys].to_numpy()
        cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
        starts = [0, *cuts.tolist()]
        for a, b in zip(starts, starts[1:]):
            yield frame.iloc[a:b]
        rest = frame.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def distinct_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vector, id, copies): each usable vector once, with its smallest id and its row count."""
    vector = F.transform(vector_col, lambda x: x + F.lit(0).cast("float"))  # -0 is 0
    return (df.where(usable(F.col(vector_col))).select(vector.alias("vector"), F.col(id_col).alias("id"))
            .groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
