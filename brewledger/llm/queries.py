"""Each operator applied to its whole table: functions of (spark, source_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewledger.llm import exact, fill_in_middle, language, mixing, neighbours, packing, phrases, scoring, sharding, simhash, toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _id_remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.cut_documents(_table(spark, source_dir, "documents"), default_tokenizer())
    placed = packing.fill_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "per_sequence")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = _id_remainder(4) == 2
    profiles = language.language_profiles(docs.where(~held_out))
    return language.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document, by a model that learned from six sevenths of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = _id_remainder(7) == 2
    scores = scoring.score_texts(docs, scoring.fit_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact.exact_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and the slot of the schedule where it first does."""
    mix = mixing.mix_sources(_table(spark, source_dir, "documents"))
    return mix.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.min("position").alias("position")
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shard and place in it; shards are nearly equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_by_bytes(_table(spark, source_dir, "documents"), shards=24).select(
        "doc_id",
        "size",
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def gap_filling_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, source_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones; the rest is held out."""
    docs, labels = (_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = _id_remainder(3) == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return phrases.collocations(_table(spark, source_dir, "documents"))
