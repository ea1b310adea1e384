"""Column names, types and value lists shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "transaction_id"

# The eight sales columns, in the order the loader requires them.
SALES_COLUMNS = (
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
)

# The seven columns a sale carries besides its key.
VALUE_COLUMNS = SALES_COLUMNS[1:]

TEXT_VALUE_COLUMNS = ("item", "payment_method", "location")

MONEY = T.DecimalType(18, 4)

# Cells that the feed's CSV exporter and pandas' reader treat as missing: the empty
# string plus pandas' default NA strings, matched exactly and case-sensitively.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Values the till writes when it failed to record a field; the clean layer nulls them.
SENTINELS = ("ERROR", "UNKNOWN")

LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

FEED_LINES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header_line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CLEAN_TYPES = {
    "quantity": T.IntegerType(),
    "price_per_unit": MONEY,
    "total_spent": MONEY,
    "transaction_date": T.DateType(),
}

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price_per_unit", MONEY),
        T.StructField("total_spent", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("corrected_by", T.StringType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Label dimensions: source column, key column, name column, unknown member's name.
LABEL_DIMENSIONS = {
    "item": ("item_key", "item_name", "Unknown Item"),
    "location": ("location_key", "location_name", "Unknown Location"),
    "payment_method": ("payment_method_key", "payment_method_name", "Unknown Payment Method"),
}

UNKNOWN_KEY = -1
