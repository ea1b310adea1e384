"""Loading typed tables, such as the manual corrections, from CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.schema import CORRECTIONS_SCHEMA


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header into `schema`'s declared types.

    The header must name the schema's columns; a value that does not parse as
    its type fails the read.  Quoted fields may span lines, so a file is read
    by one task; an empty quoted string stays '' while an empty unquoted field
    is NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        # An unquoted empty field is NULL; making nullValue a character that never
        # occurs in a field keeps a quoted "" from also reading as NULL.
        .option("nullValue", "\u0000")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def read_corrections_csv(spark: SparkSession, path: str, entered_at: dt.datetime | None = None) -> DataFrame:
    """The manual corrections with their declared column types.

    A file without the column corrected_at gives every correction the time
    `entered_at`, by default the moment of loading.
    """
    names = spark.read.option("header", True).option("multiLine", True).csv(path).columns
    if "corrected_at" in names:
        return read_typed_csv(spark, path, CORRECTIONS_SCHEMA)
    untimed = T.StructType([field for field in CORRECTIONS_SCHEMA if field.name != "corrected_at"])
    time = F.localtimestamp() if entered_at is None else F.lit(entered_at).cast(T.TimestampNTZType())
    return read_typed_csv(spark, path, untimed).withColumn("corrected_at", time).select(*CORRECTIONS_SCHEMA.names)
