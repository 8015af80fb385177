"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tradeledger.session import scratch_path


def new_folder(spark, purpose: str) -> str:
    """A path of its own below the shared checkpoint folder."""
    return scratch_path(spark, f"{purpose}-{uuid.uuid4().hex}")


def written(df: DataFrame, purpose: str = "step") -> DataFrame:
    """The rows of ``df``, written once as Parquet and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, and
    several readers do not repeat the work.  The files stay in the shared
    folder, as later queries may still read them.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
