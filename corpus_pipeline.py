"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewledger.llm import exact, language, mixing, packing, simhash
from brewledger.llm.queries import default_tokenizer
from brewledger.plans.workspace import new_run_folder


def expect_long_rows(spark: SparkSession) -> None:
    """Hand Python workers fewer documents at once than Spark's default of 10,000, as some are very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled documents teach."""
    expect_long_rows(spark)
    return language.keep_identified(docs, language.language_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.keep_latest_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    expect_long_rows(spark)
    return simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the training sequences, piece by piece, as unsigned 16-bit numbers."""
    expect_long_rows(spark)
    return packing.pack_documents(docs, default_tokenizer(), id_type="<u2")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
