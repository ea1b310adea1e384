"""Data tests: each check returns its violations, and an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.joins import lookup_side
from brewledger.schema import KEY


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where `column` is NULL."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once: value and occurrences."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str, proven_small: bool = False
) -> DataFrame:
    """Child rows whose non-NULL `column` has no `field` in `parent`.

    A parent whose size is small, proven by the caller or here, is broadcast, so that child rows with a
    common key never meet in one task.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        lookup_side(keys, proven_small), F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_corrections(corrections: DataFrame, key: str = KEY) -> DataFrame:
    """Violations of the corrections table's constraints: transaction_id, violation.

    'null_key', 'duplicate_key' (one row per repeated key), 'null_author' and
    'null_time'.  A blank author is not a violation.
    """
    per_row = corrections.select(
        key,
        F.filter(
            F.array(
                F.when(F.col(key).isNull(), F.lit("null_key")),
                F.when(F.col("corrected_by").isNull(), F.lit("null_author")),
                F.when(F.col("corrected_at").isNull(), F.lit("null_time")),
            ),
            lambda v: v.isNotNull(),
        ).alias("_v"),
    ).select(key, F.explode("_v").alias("violation"))
    duplicates = unique(corrections, key).select(
        F.col("value").alias(key), F.lit("duplicate_key").alias("violation")
    )
    return per_row.unionByName(duplicates)


@dataclass(frozen=True)
class DataTest:
    """One declared data test of the warehouse."""

    kind: str  # 'not_null', 'unique' or 'relationships'
    relation: str
    column: str
    parent: str | None = None
    field: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.relation}_{self.column}"


# The warehouse's declared tests: twelve not-null, eight unique and four relationships.
DECLARED_TESTS: tuple[DataTest, ...] = (
    DataTest("not_null", "landed_sales", "transaction_id"),
    DataTest("not_null", "sales_corrections", "transaction_id"),
    DataTest("not_null", "clean_sales", "transaction_id"),
    DataTest("not_null", "dim_date", "date_key"),
    DataTest("not_null", "dim_item", "item_key"),
    DataTest("not_null", "dim_location", "location_key"),
    DataTest("not_null", "dim_payment_method", "payment_method_key"),
    DataTest("not_null", "fact_sales", "transaction_id"),
    DataTest("not_null", "fact_sales", "date_key"),
    DataTest("not_null", "fact_sales", "item_key"),
    DataTest("not_null", "fact_sales", "payment_method_key"),
    DataTest("not_null", "fact_sales", "location_key"),
    DataTest("unique", "landed_sales", "transaction_id"),
    DataTest("unique", "sales_corrections", "transaction_id"),
    DataTest("unique", "clean_sales", "transaction_id"),
    DataTest("unique", "dim_date", "date_key"),
    DataTest("unique", "dim_item", "item_key"),
    DataTest("unique", "dim_location", "location_key"),
    DataTest("unique", "dim_payment_method", "payment_method_key"),
    DataTest("unique", "fact_sales", "transaction_id"),
    DataTest("relationships", "fact_sales", "date_key", "dim_date", "date_key"),
    DataTest("relationships", "fact_sales", "item_key", "dim_item", "item_key"),
    DataTest("relationships", "fact_sales", "payment_method_key", "dim_payment_method", "payment_method_key"),
    DataTest("relationships", "fact_sales", "location_key", "dim_location", "location_key"),
)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(relations: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """relation, column_name, violations for not-null tests; one conditional scan per relation."""
    frames = []
    by_relation: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.kind == "not_null":
            by_relation.setdefault(t.relation, []).append(t)
    for relation, ts in by_relation.items():
        counts = relations[relation].agg(
            *[F.count_if(F.col(t.column).isNull()).alias(t.column) for t in ts]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(relation).alias("relation"),
                                F.lit(t.column).alias("column_name"),
                                F.col(t.column).cast(T.LongType()).alias("violations"),
                            )
                            for t in ts
                        ]
                    )
                ).alias("_r")
            ).select("_r.*")
        )
    return _union_all(frames)


def repeated_values(relations: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """relation, column_name, value (as text), occurrences for unique tests."""
    frames = [
        unique(relations[t.relation], t.column).select(
            F.lit(t.relation).alias("relation"),
            F.lit(t.column).alias("column_name"),
            F.col("value").cast(T.StringType()).alias("value"),
            F.col("occurrences").cast(T.LongType()).alias("occurrences"),
        )
        for t in tests
        if t.kind == "unique"
    ]
    return _union_all(frames)


def orphan_keys(
    relations: Mapping[str, DataFrame], tests: Sequence[DataTest], key: str = KEY, parents_small: bool = False
) -> DataFrame:
    """transaction_id, column_name, key_value for relationship tests; repeated rows repeat."""
    frames = [
        relationships(relations[t.relation], t.column, relations[t.parent], t.field, parents_small).select(
            F.col(key).alias("transaction_id"),
            F.lit(t.column).alias("column_name"),
            F.col(t.column).cast(T.LongType()).alias("key_value"),
        )
        for t in tests
        if t.kind == "relationships"
    ]
    return _union_all(frames)


def _relation_failures(
    relations: Mapping[str, DataFrame], relation: str, tests: Sequence[DataTest], parents_small: bool = False
) -> DataFrame:
    """Failure counts of all tests of one relation, from one pass over it.

    `tests` holds at most one unique test.  When there is one, rows are grouped by that column
    once: the NULL group gives its not-null count, groups of more than one row
    are its failures, and every other test is counted per group and summed.
    Each parent's distinct keys are looked up with a left join (broadcast when
    their size is proven small), so a child row is never repeated.
    """
    df = relations[relation]
    row_checks = {}
    for i, t in enumerate(tests):
        if t.kind == "not_null":
            row_checks[t.name] = F.col(t.column).isNull()
        elif t.kind == "relationships":
            key, found = f"_parent_key_{i}", f"_found_{i}"
            keys = (
                relations[t.parent]
                .select(F.col(t.field).alias(key))
                .filter(F.col(key).isNotNull())
                .distinct()
                .withColumn(found, F.lit(True))
            )
            df = df.join(lookup_side(keys, parents_small), F.col(t.column) == F.col(key), "left")
            row_checks[t.name] = F.col(t.column).isNotNull() & F.col(found).isNull()
    uniques = [t for t in tests if t.kind == "unique"]
    if not uniques:
        counts = df.agg(*[F.count_if(c).alias(n) for n, c in row_checks.items()])
    else:
        grouped = uniques[0]
        per_value = df.groupBy(F.col(grouped.column).alias("_value")).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(n) for n, c in row_checks.items()]
        )
        finals = []
        for t in tests:
            if t.kind == "unique" and t.column == grouped.column:
                finals.append(F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1)).alias(t.name))
            elif t.kind == "not_null" and t.column == grouped.column:
                finals.append(F.sum(F.when(F.col("_value").isNull(), F.col("_rows")).otherwise(0)).alias(t.name))
            elif t.name in row_checks:
                finals.append(F.sum(t.name).alias(t.name))
        counts = per_value.agg(*finals)
    rows = F.array(
        *[
            F.struct(
                F.lit(t.name).alias("test_name"),
                F.lit(t.kind).alias("test_type"),
                F.lit(t.relation).alias("relation"),
                F.lit(t.column).alias("column_name"),
                F.coalesce(F.col(t.name), F.lit(0)).cast(T.LongType()).alias("failures"),
            )
            for t in tests
        ]
    )
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")


def failure_counts(
    relations: Mapping[str, DataFrame], tests: Sequence[DataTest], parents_small: bool = False
) -> DataFrame:
    """One row per test: test_name, test_type, relation, column_name, failures, status.

    failures counts NULL rows, distinct repeated values or orphan child rows.
    All tests of one relation share one pass over it.  `parents_small` says
    the parents of relationship tests are already proven small enough to
    broadcast; otherwise their size is checked.
    """
    by_relation: dict[str, list[DataTest]] = {}
    for t in tests:
        by_relation.setdefault(t.relation, []).append(t)
    frames = []
    for relation, ts in by_relation.items():
        uniques = [t for t in ts if t.kind == "unique"]
        main = [t for t in ts if t.kind != "unique"] + uniques[:1]
        frames.append(_relation_failures(relations, relation, main, parents_small))
        frames += [_relation_failures(relations, relation, [t], parents_small) for t in uniques[1:]]
    report = _union_all(frames)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
