"""Parquet source tables of the point-of-sale warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` stored as `<folder>/<name>.parquet`, unchanged."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SalesSources:
    """The four source tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def pos_batches(self) -> DataFrame:
        return self.table("pos_batches")

    @property
    def landed_sales(self) -> DataFrame:
        return self.table("landed_sales")

    @property
    def sales_corrections(self) -> DataFrame:
        return self.table("sales_corrections")
