"""Every version that a sale had in the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.operators.ingest import latest_per_key
from brewledger.schema import KEY, VALUE_COLUMNS


def sale_versions(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Versions of each sale, with the feed file that brought each one and the file that replaced it.

    `landed` is the landing table before `lines`, the prepared lines of valid files,
    apply in batch order.  A file that sends the values a sale already has starts no
    version; a return to earlier values does.  `from_batch` is NULL for stored rows,
    `to_batch` for the version that is current.  Lines are reduced to one per
    file and key before they meet in a window, so a key holds at most one row per file.
    """
    stored = landed.select(KEY, F.lit(None).cast(T.LongType()).alias("from_batch"), *VALUE_COLUMNS)
    sent = latest_per_key(lines).select(KEY, F.col("batch_id").alias("from_batch"), *VALUE_COLUMNS)
    in_order = Window.partitionBy(KEY).orderBy(F.col("from_batch").asc_nulls_first())
    values = F.struct(*VALUE_COLUMNS)
    return (
        stored.unionByName(sent)
        .withColumn("_same", F.lag(values).over(in_order).eqNullSafe(values))
        .filter(~F.col("_same"))
        .select(
            KEY,
            F.row_number().over(in_order).cast(T.LongType()).alias("version"),
            *VALUE_COLUMNS,
            "from_batch",
            F.lead("from_batch").over(in_order).alias("to_batch"),
        )
    )
