"""Carrying whole input rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.functions.joins import small_side
from brewledger.plans.workspace import new_run_folder

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def named(column: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + column.replace("`", "``") + "`")


def with_row(df: DataFrame, **derived: Column) -> DataFrame:
    """One struct column `row` holding the input row, beside the derived columns."""
    return df.select(F.struct(*[named(c) for c in df.columns]).alias("row"), *[c.alias(n) for n, c in derived.items()])


def from_row(df: DataFrame, *added: str) -> DataFrame:
    """The input rows again with the `added` columns, which replace input columns of the same name."""
    taken = {a.lower() for a in added}
    fields = df.schema["row"].dataType.names
    return df.select(*[F.col("row").getField(f).alias(f) for f in fields if f.lower() not in taken], *added)


def split_by_id(docs: DataFrame, ids: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows to keep whose id occurs once, and the rows (row, doc_id, text) whose id repeats, or None if no id does.

    `ids` has each doc_id, null included, with the number `n` of its rows and whether it is `kept`.
    """
    # The ids that go are few where most documents stay; while they are proven small, no text moves for them.
    leaving = small_side(ids.where("n > 1 or not kept").select(F.col("doc_id").alias("_leaving")))
    kept = docs.join(leaving, named(id_column).eqNullSafe(leaving["_leaving"]), "left_anti")
    again = ids.where("n > 1").select(F.col("doc_id").alias("again"))
    if again.isEmpty():
        return kept, None
    rows = with_row(docs, doc_id=named(id_column), text=named(text_column).cast("string"))
    return kept, rows.join(again, F.col("doc_id").eqNullSafe(F.col("again")), "left_semi")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    A text with as many bytes as characters is pure ASCII, where the general
    lower() does the same and is much faster than translate().
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def written(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new folder on shared storage and read it back.

    Later steps then read these files instead of repeating the work before
    them, also after an executor is lost.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def count_passed(bounds: list[Column]) -> Column:
    """How many of the conditions hold, by binary search; each implies all before it."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high + 1) // 2
        return F.when(bounds[middle - 1], search(middle, high)).otherwise(search(low, middle - 1))

    return search(0, len(bounds))
