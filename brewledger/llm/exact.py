"""Exact deduplication with keyed streaming state that never expires."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.functions.joins import small_side
from brewledger.llm.rows import ascii_lower, from_row, named, split_by_id, with_row, written
from brewledger.plans.workspace import new_run_folder

# Keep state on disk, and reserve no disk space ahead: that would cost megabytes for each small partition.
_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _normalised(text_column: str) -> Column:
    return ascii_lower(F.coalesce(named(text_column).cast("string"), F.lit("")))


class TextRegistry:
    """Remembers every text ever added, in a folder on shared storage.

    A stream keeps one state entry per digest: the largest id seen, the file that
    holds that row's text, and how many rows had the digest.  The state lives on disk,
    has no expiry and carries on from the stream's checkpoint, so later additions
    meet all earlier ones.
    """

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, arrivals: DataFrame) -> None:
        """Take in rows of (doc_id, digest, file); returns when their groups are up to date."""
        arrivals.write.mode("append").parquet(f"{self.folder}/arrivals")
        stream = self.spark.readStream.schema(arrivals.schema).parquet(f"{self.folder}/arrivals")
        groups = stream.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"),
            F.max_by("file", "doc_id").alias("keep_file"),
            F.count(F.lit(1)).alias("group_size"),
        )

        def save(changed: DataFrame, batch_id: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.folder}/groups/batch={batch_id}")

        before = {name: self.spark.conf.get(name, None) for name in _STORE_SETTINGS}
        for name, value in _STORE_SETTINGS.items():
            self.spark.conf.set(name, value)
        try:
            query = (
                groups.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(save)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        finally:
            for name, value in before.items():
                self.spark.conf.unset(name) if value is None else self.spark.conf.set(name, value)

    def groups(self) -> DataFrame:
        """The current (digest, keep_id, keep_file, group_size) of every digest."""
        saved = self.spark.read.parquet(f"{self.folder}/groups")
        latest = F.max_by(F.struct("keep_id", "keep_file", "group_size"), "batch")
        return saved.groupBy("digest").agg(latest.alias("now")).select("digest", "now.*")


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Which documents have the same text, but for the case of A to Z, and which one of them stays.

    Returns doc_id, keep_id (the largest id with that text), keep_file (where the text can be
    read, empty if `docs` does not come from files), group_size, kept and digest, one row per input row.
    Every group with more than one row is checked byte by byte: should
    different texts share a digest, their rows are grouped by the whole text instead.

    Null texts count as empty.  Rows that repeat an id and its text are kept or dropped together.
    A group of rows without ids keeps them all.
    """
    rows = docs.select(
        named(id_column).alias("doc_id"), _normalised(text_column).alias("content"), F.input_file_name().alias("file")
    )
    rows = rows.withColumn("digest", digest(F.col("content")))
    registry = TextRegistry(docs.sparkSession, new_run_folder(docs.sparkSession, "exact-dedup"))
    registry.add(rows.select("doc_id", "digest", "file"))
    arrived = docs.sparkSession.read.schema("doc_id " + rows.schema["doc_id"].dataType.simpleString() + ", digest string")
    groups = written(registry.groups(), "digest-groups")
    decided = arrived.parquet(f"{registry.folder}/arrivals").join(groups, "digest")

    # Only texts whose digest occurs again are compared.  Minimum and maximum are taken in each task
    # first, so a text's many copies do not meet in one.
    again = small_side(groups.where("group_size > 1").select(F.xxhash64("digest").alias("_again")))
    compared = rows.join(again, F.xxhash64("digest") == F.col("_again"), "left_semi").groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    clashes = written(compared.where("low <> high").select("digest"), "digest-clashes")
    if not clashes.isEmpty():
        apart = rows.join(clashes, "digest", "left_semi")
        by_text = apart.groupBy("digest", "content").agg(
            F.max("doc_id").alias("keep_id"), F.max_by("file", "doc_id").alias("keep_file"), F.count(F.lit(1)).alias("group_size")
        )
        regrouped = apart.select("digest", "content", "doc_id").join(by_text, ["digest", "content"]).drop("content")
        decided = decided.join(clashes, "digest", "left_anti").unionByName(regrouped)
    return decided.select(
        "doc_id", "keep_id", "keep_file", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def keep_latest_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One document of each text, its columns as they were: the one with the largest id.

    Where several rows share that id, or none of a text's rows has one, any one of them stays.
    """
    found = exact_duplicates(docs, id_column, text_column, **options)
    ids = written(found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("kept").alias("kept")), "kept-ids")
    once, repeated = split_by_id(docs, ids, id_column, text_column)
    if repeated is None:
        return once
    # An id that several rows share does not say which of them stays, so their texts do.
    same_text = with_row(docs, doc_id=named(id_column), text=_normalised(text_column))
    repeated = repeated.withColumn("text", ascii_lower(F.coalesce("text", F.lit(""))))
    last = same_text.join(repeated.select("text").distinct(), "text", "left_semi").groupBy("text").agg(F.max("doc_id").alias("last"))
    stays = repeated.join(last, "text").where(F.col("doc_id").eqNullSafe(F.col("last"))).dropDuplicates(["text"])
    return once.union(from_row(stays))
