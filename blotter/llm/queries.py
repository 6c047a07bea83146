"""The corpus operators over the tables of a dataset folder.

Each function takes ``(spark, folder)`` and applies one operator, with
production settings, to every row and whole text of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.embedding_dedup import vector_duplicates
from blotter.llm.exact_dedup import exact_duplicates
from blotter.llm.licenses import find_licenses
from blotter.llm.line_dedup import repeated_lines as find_repeated_lines
from blotter.llm.mixing import mix_sources
from blotter.llm.near_dedup import near_duplicates
from blotter.llm.packing import default_tokenizer, pack_documents
from blotter.llm.private_data import find_private_data
from blotter.llm.quality import is_held_out, labelled_texts, score_quality, train
from blotter.llm.sharding import cut_shards
from blotter.llm.substring_dedup import remove_repeats
from blotter.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages seen earlier are removed."""
    return remove_repeats(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix with sources weighing 5, 2 and 1."""
    return mix_sources(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learnt from labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = train(labelled_texts(docs, _table(spark, folder, "labels")))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and terms that give it away."""
    return find_private_data(_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    return vector_duplicates(_table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return find_licenses(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that repeat an earlier line but for one word at most."""
    return find_repeated_lines(_table(spark, folder, "documents"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards, cut along a curve over language,
    source and length; shards differ by at most one document."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return cut_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on up to 32 whitened components, one row for each."""
    done = whiten(_table(spark, folder, "embeddings"))
    parts = done.withColumn("deviation", F.col("deviation").try_cast("long"))
    parts = parts.select("*", F.posexplode("whitened").alias("at", "value"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"), "identity_error",
    )
