"""Entering manual corrections from CSV files into the corrections table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brewledger.plans.publish import Publisher
from brewledger.schema import CORRECTIONS_SCHEMA, KEY
from brewledger.sources.typed_csv import read_corrections_csv

# Every correction says which sale it is for, who entered it and when.
_REQUIRED = (KEY, "corrected_by", "corrected_at")


def enter_corrections(
    publisher: Publisher, csv_path: str, layer: str, name: str, entered_at: dt.datetime | None = None
) -> list[str]:
    """Add the corrections of one CSV file to the table `layer.name`; return why the file was refused, if it was.

    A file is entered whole or not at all.  It is refused when a required value
    is missing, or when a sale is corrected twice, in the file or by a correction already in
    the table.  The first file entered creates the table.  Corrections without an
    entry time get `entered_at`, by default the moment of loading.
    """
    spark = publisher.spark
    # Written once, so that the checks and the table see the same rows and the same time.
    entered = read_corrections_csv(spark, csv_path, entered_at).checkpoint()
    if spark.catalog.tableExists(f"{layer}.{name}"):
        current = spark.table(publisher.qualified(layer, name))
    else:
        current = spark.createDataFrame([], CORRECTIONS_SCHEMA)
    gaps = entered.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in _REQUIRED]).first()
    refused = [f"{c} is missing" for c in _REQUIRED if gaps[c]]
    if not entered.groupBy(KEY).count().filter(F.col(KEY).isNotNull() & (F.col("count") > 1)).isEmpty():
        refused.append(f"{KEY} is repeated in the file")
    if not entered.join(current, KEY, "left_semi").isEmpty():
        refused.append(f"{KEY} is already corrected")
    if not refused:
        publisher.table(current.unionByName(entered), layer, name)
    return refused
