"""Ready-made training-data jobs over a folder with one Parquet file per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm.language_model import score_texts
from tradeledger.llm.licenses import licence_notices
from tradeledger.llm.packing import pack_documents
from tradeledger.llm.personal_data import fit_spans, personal_spans
from tradeledger.llm.phrases import collocations
from tradeledger.llm.sentence_pieces import round_trips
from tradeledger.llm.simhash import simhash_groups
from tradeledger.llm.storage import new_folder
from tradeledger.llm.token_files import token_file_contents, write_token_files
from tradeledger.llm.toxicity import fit_toxicity, toxicity_score
from tradeledger.llm.vector_dedup import vector_groups
from tradeledger.llm.vector_search import nearest_vectors
from tradeledger.llm.whitening import whitened_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """True for the documents of one fold, by the CRC-32 of the id's text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return vector_groups(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash_groups(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads every one back."""
    files = write_token_files(_table(spark, folder, "documents"), tokenizer_file(), new_folder(spark, "tokens"))
    return token_file_contents(spark, files)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` is a digest of the firm spans, each as kind:start:end; ``spans`` lists
    them with those that the classifier adds.
    """
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_spans(docs)).alias("found"))
    firm = F.filter("found", lambda s: s["firm"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter(firm, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(counted, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed(firm), 256).alias("base_sha256"), listed("found").alias("spans"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = _table(spark, folder, "documents").select("doc_id", licence_notices(F.col("text")).alias("f"))
    return found.select("doc_id", "f.n_words", F.col("f.n_phrases").alias("n_base"), "f.first_word", "f.last_word",
                        F.array_join("f.phrase_labels", ",").alias("base_labels"),
                        F.array_join("f.labels", ",").alias("labels"), "f.score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    return score_texts(_table(spark, folder, "documents"), ~held_out(7, 2))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (_table(spark, folder, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out(5, 0)))
    return (docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    return round_trips(_table(spark, folder, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trip")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in their 32 largest principal components, scaled to unit variance."""
    return whitened_vectors(_table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of phrases that occur 100 times or more."""
    return collocations(_table(spark, folder, "documents"))
