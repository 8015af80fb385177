"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents`` and ``labels`` in ``folder`` and applies
``STAGES`` in order.  Every stage gets what its predecessor kept, written as
Parquet in the session's shared folder, so lost work is repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm import jobs
from tradeledger.llm.packing import pack_documents
from tradeledger.llm.personal_data import fit_spans, redacted, text_and_spans
from tradeledger.llm.simhash import simhash_groups
from tradeledger.llm.storage import written
from tradeledger.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the labels, does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~jobs.held_out(5, 0)))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id, once.

    Different texts are told apart even where they share an id.  Documents without an id are all kept.
    """
    named = docs.where("doc_id is not null").withColumn("text_key", F.xxhash64("doc_id", "text"))
    groups = simhash_groups(named, "text_key").select("text_key", "component_id").distinct()
    kept = (named.select("text_key", "doc_id").distinct().join(groups, "text_key")
            .groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key"))["text_key"].alias("text_key")))
    one = named.dropDuplicates(["text_key"]).join(kept, "text_key", "left_semi").drop("text_key")
    return one.unionByName(docs.where("doc_id is null"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with each piece of personal data replaced by its kind."""
    found = docs.withColumn("text", redacted(text_and_spans(F.col("text"), fit_spans(docs))))
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's documents to packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
