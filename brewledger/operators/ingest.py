"""Validating and upserting feed files into the keyed landing table.

A feed file is a set of lines (batch_id, line_no and the eight sales columns as
text) plus a header line.  Applying files one after another as keyed upserts,
where the later line of a key wins, is the same as keeping for every key the line
with the greatest (batch_id, line_no) among the valid files, and the stored row
for keys no valid file mentions.  The operators here express it that way: one
aggregation by key instead of one pass per file, and independent of the order in
which files are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.headers import missing_columns, normalized_titles
from brewledger.functions.joins import small_side
from brewledger.functions.tokens import is_invalid_key, null_tokens
from brewledger.schema import KEY, MISSING_TOKENS, SALES_COLUMNS, VALUE_COLUMNS

LOADED = "loaded"
MISSING_COLUMNS = "missing_columns"
EMPTY = "empty"
INVALID_KEY = "invalid_key"


def invalid_keys(lines: DataFrame, key: str = KEY) -> DataFrame:
    """Lines whose key is NULL, blank or a missing-value token; each one rejects its file."""
    return lines.filter(is_invalid_key(F.col(key))).select("batch_id", "line_no", key)


def require_keys(lines: DataFrame, key: str = KEY) -> DataFrame:
    """`lines` unchanged when no key is NULL, blank or a token; otherwise the whole batch fails."""
    if not lines.filter(is_invalid_key(F.col(key))).isEmpty():
        raise ValueError(f"batch rejected: a {key} is missing, blank or a missing-value token")
    return lines


def latest_per_key(lines: DataFrame, key: str = KEY, order: str = "line_no") -> DataFrame:
    """Within each file keep the line with the highest `order` per key; NULL keys are dropped."""
    other = [c for c in lines.columns if c not in ("batch_id", key)]
    return (
        lines.filter(F.col(key).isNotNull())
        .groupBy("batch_id", key)
        .agg(F.max(F.struct(order, *[c for c in other if c != order])).alias("_w"))
        .select("batch_id", F.col(f"_w.{order}").alias(order), key,
                *[F.col(f"_w.{c}").alias(c) for c in other if c != order])
        .select(*lines.columns)
    )


def file_status(
    feed_files: DataFrame,
    lines: DataFrame,
    key: str = KEY,
    required: Sequence[str] = SALES_COLUMNS,
) -> DataFrame:
    """One row per feed file with its line count and validation outcome.

    Columns: batch_id, file_name, received_at, input_rows, invalid_key_lines,
    missing (required names its header lacks) and status, checked in order:
    'missing_columns', 'empty' (no lines), 'invalid_key', else 'loaded'.
    Line counts come from one partial aggregation over the lines, so only one
    small row per file and task crosses the network.
    """
    per_file = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(is_invalid_key(F.col(key))).alias("invalid_key_lines"),
    )
    files = feed_files.select(
        "batch_id",
        "file_name",
        "received_at",
        missing_columns(normalized_titles(F.col("header_line")), required).alias("missing"),
    )
    joined = files.join(per_file, "batch_id", "left").select(
        "batch_id",
        "file_name",
        "received_at",
        F.coalesce("input_rows", F.lit(0)).cast(T.LongType()).alias("input_rows"),
        F.coalesce("invalid_key_lines", F.lit(0)).cast(T.LongType()).alias("invalid_key_lines"),
        "missing",
    )
    return joined.withColumn(
        "status",
        F.when(F.size("missing") > 0, F.lit(MISSING_COLUMNS))
        .when(F.col("input_rows") == 0, F.lit(EMPTY))
        .when(F.col("invalid_key_lines") > 0, F.lit(INVALID_KEY))
        .otherwise(F.lit(LOADED)),
    )


def loaded_lines(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Lines of files whose status is 'loaded'; lines of files without a status are left out."""
    loaded = status.filter(F.col("status") == LOADED).select("batch_id").checkpoint()
    return lines.join(small_side(loaded), "batch_id", "left_semi")


def prepare_lines(lines: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Null the missing-value tokens in the seven value columns of feed lines."""
    return null_tokens(lines, tokens, VALUE_COLUMNS)


def merge_upserts(
    target: DataFrame, lines: DataFrame, key: str = KEY, values: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Upsert validated `lines` onto the keyed `target`: the latest line of a key wins.

    "Latest" is the greatest (batch_id, line_no).  See upsert_by_key for what
    happens to stored rows.
    """
    return upsert_by_key(target, winning_lines(lines, key, values), key, values)


def upsert_by_key(
    target: DataFrame,
    winners: DataFrame,
    key: str = KEY,
    values: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Replace or add the rows of `winners` (one row per key) in `target`, as a full outer join.

    A stored row whose key is in `winners` takes all of its values, NULLs
    included; other stored rows are kept, and nothing is deleted.  A key stored
    twice stays stored twice, so the unique test still finds it.  When `target` is stored bucketed by `key` and the
    winners are partitioned into as many partitions, the join reads the target
    bucket by bucket and only the winners are shuffled.
    """
    incoming = winners.select(key, F.lit(True).alias("_applied"), *[F.col(c).alias("_new_" + c) for c in values])
    joined = target.select(key, *values).join(incoming, key, "full")
    applied = F.col("_applied").isNotNull()
    return joined.select(key, *[F.when(applied, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) for c in values])


def winning_lines(lines: DataFrame, key: str = KEY, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """For each key of `lines`, its latest line: key, batch_id, line_no and the values."""
    w = lines.groupBy(key).agg(
        F.max_by(F.struct("batch_id", "line_no", *values), F.struct("batch_id", "line_no")).alias("_w")
    )
    return w.select(key, *[F.col(f"_w.{c}").alias(c) for c in ("batch_id", "line_no", *values)])

