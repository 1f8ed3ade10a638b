"""One job per corpus operator, over the tables of a source folder.

Every job takes (spark, source_dir) and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    html_text, line_dedup, mixing, nearest, personal_data, phrase_index, simhash, substring_dedup, toxicity, vectors)
from starloom.llm.tables import utf8

TOXIC_SCORE = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(~F.col("first.unnamed"), F.col("first.id")).alias("component_id"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each document because other documents repeat them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.index_lines(docs).clean(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    index = phrase_index.build_index(_table(spark, source_dir, "documents").select("doc_id", "text"))
    found = phrase_index.find_phrases(index, _table(spark, source_dir, "benchmark"), length=10)
    hit = phrase_index.n_hit()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from each document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).taken().select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model fitted on the labelled documents that are not held out."""
    sample = toxicity.labelled_sample(docs, labels.where(~_held_out(4, 2)))
    return toxicity.train([text for text, _ in sample], [label for _, label in sample])


def _held_out(parts: int, part: int):
    """Whether a hash of the document id puts it in the part kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each document because a run of 35 words around them occurs elsewhere."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs, window=35).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of each embedding to others with cosine 0.95 or more, and its group."""
    found = vectors.near_duplicates(_table(spark, source_dir, "embeddings").select("vec_id", "embedding"), 0.95)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds mail and IP addresses, payment cards and phone numbers."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", personal_data.personal_data(docs["text"]).alias("found")).select(
        "doc_id", "found.n_email", "found.n_ip", "found.n_card", "found.n_phone",
        F.sha2("found.regular", 256).alias("base_sha256"), "found.spans")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every page."""
    return _table(spark, source_dir, "pages").select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every 20th one."""
    return nearest.nearest_vectors(_table(spark, source_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0, 20)
