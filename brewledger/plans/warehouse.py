"""The warehouse: twelve relations built from the landing table and the corrections.

`Warehouse` defines each relation lazily from the previous ones, so a query
that needs only the curated layer never plans the marts.  `publish_warehouse`
writes the layers in order and rebuilds each one from the published previous
layer, which cuts lineage at every layer and lets later layers be rerun alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewledger.operators.clean import clean_sales, clean_view_sql
from brewledger.operators.curate import curate
from brewledger.operators.marts import daily_sales, daily_sales_by
from brewledger.operators.quality import DECLARED_TESTS, DataTest, failure_counts
from brewledger.functions.joins import DEFAULT_BROADCAST_ROWS
from brewledger.functions.partitions import partitions_for
from brewledger.operators.star import build_fact, dimension_members, dimensions_from_members, member_counts
from brewledger.plans.publish import Publisher
from brewledger.schema import KEY, SALES_COLUMNS

RELATIONS = (
    "bronze_sales",
    "clean_sales",
    "curated_sales",
    "dim_date",
    "dim_item",
    "dim_location",
    "dim_payment_method",
    "fact_sales",
    "daily_sales",
    "daily_sales_by_item",
    "daily_sales_by_location",
    "daily_sales_by_payment",
)

DIMENSIONS = ("dim_date", "dim_item", "dim_location", "dim_payment_method")
MARTS = ("daily_sales", "daily_sales_by_item", "daily_sales_by_location", "daily_sales_by_payment")


class Warehouse:
    """Lazily defined relations of one build over `landed` and `corrections`."""

    def __init__(self, landed: DataFrame, corrections: DataFrame):
        self.landed = landed
        self.corrections = corrections

    @cached_property
    def bronze_sales(self) -> DataFrame:
        return self.landed.select(*SALES_COLUMNS)

    @cached_property
    def clean_sales(self) -> DataFrame:
        return clean_sales(self.bronze_sales)

    @cached_property
    def curated_sales(self) -> DataFrame:
        return curate(self.clean_sales, self.corrections)

    @cached_property
    def _members(self) -> tuple[DataFrame, dict[str, int]]:
        # Members of all four dimensions come from one pass over the curated
        # layer; they are checkpointed once and counted per attribute, which
        # proves each dimension's size for the numbering and every lookup.
        members = dimension_members(self.curated_sales).checkpoint()
        return members, member_counts(members)

    @cached_property
    def _dimensions(self) -> dict[str, DataFrame]:
        members, counts = self._members
        return dimensions_from_members(members, counts)

    @property
    def dims_small(self) -> bool:
        """Whether every dimension (members plus the unknown row) is proven broadcastable."""
        return max(self._members[1].values()) + 1 <= DEFAULT_BROADCAST_ROWS

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._dimensions["dim_date"]

    @cached_property
    def dim_item(self) -> DataFrame:
        return self._dimensions["dim_item"]

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._dimensions["dim_location"]

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return self._dimensions["dim_payment_method"]

    @cached_property
    def fact_sales(self) -> DataFrame:
        return build_fact(
            self.curated_sales,
            self.dim_date,
            self.dim_item,
            self.dim_payment_method,
            self.dim_location,
            proven_small=self.dims_small,
        )

    @cached_property
    def daily_sales(self) -> DataFrame:
        return daily_sales(self.fact_sales, self.dim_date, proven_small=self.dims_small)

    @cached_property
    def daily_sales_by_item(self) -> DataFrame:
        return daily_sales_by(self.fact_sales, self.dim_date, self.dim_item, "item", proven_small=self.dims_small)

    @cached_property
    def daily_sales_by_location(self) -> DataFrame:
        return daily_sales_by(self.fact_sales, self.dim_date, self.dim_location, "location", proven_small=self.dims_small)

    @cached_property
    def daily_sales_by_payment(self) -> DataFrame:
        return daily_sales_by(
            self.fact_sales, self.dim_date, self.dim_payment_method, "payment_method", proven_small=self.dims_small
        )

    def relation(self, name: str) -> DataFrame:
        if name == "landed_sales":
            return self.landed
        if name == "sales_corrections":
            return self.corrections
        return getattr(self, name)

    def relations(self) -> Mapping[str, DataFrame]:
        """A mapping view of the relations, built on first access."""
        return _LazyRelations(self.relation)


class _LazyRelations(Mapping):
    def __init__(self, get: Callable[[str], DataFrame]):
        self._get = get

    def __getitem__(self, name: str) -> DataFrame:
        return self._get(name)

    def __iter__(self):
        return iter(("landed_sales", "sales_corrections", *RELATIONS))

    def __len__(self) -> int:
        return len(RELATIONS) + 2


# Layers in build order, with the relations each one publishes.
LAYERS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("sources", ("landed_sales", "sales_corrections")),
    ("clean", ("bronze_sales", "clean_sales")),
    ("curated", ("curated_sales",)),
    ("dimensions", DIMENSIONS),
    ("fact", ("fact_sales",)),
    ("marts", MARTS),
)

# Catalog namespace of each relation.
NAMESPACE = {
    "landed_sales": "sources",
    "sales_corrections": "sources",
    "bronze_sales": "bronze",
    "clean_sales": "silver",
    "curated_sales": "silver",
    **{d: "gold" for d in DIMENSIONS},
    "fact_sales": "gold",
    **{m: "marts" for m in MARTS},
}


class PublishedWarehouse:
    """Builds and publishes the warehouse one layer at a time.

    Each layer is computed from the published tables of the layers before it.
    Row counts of written tables are observed during their writes.  The fact
    is bucketed by transaction_id into `fact_buckets` files (default: by its
    number of rows), so the marts count distinct transactions
    per group without shuffling the fact again.
    """

    def __init__(
        self,
        spark: SparkSession,
        publisher: Publisher,
        landed_path: str | None,
        corrections_path: str,
        fact_buckets: int | None = None,
        landed_table: str | None = None,
        landed_rows: int | None = None,
    ):
        """`landed_table` names an already published landing table (such as one kept
        bucketed by key); otherwise the files at `landed_path` are registered.
        `landed_rows` is the landing table's number of rows where the caller knows it; else it is counted."""
        if landed_path is None and landed_table is None:
            raise ValueError("give landed_path or landed_table")
        self.fact_buckets = fact_buckets
        self.landed_table = landed_table
        self.landed_rows = landed_rows
        self.spark = spark
        self.publisher = publisher
        self.landed_path = landed_path
        self.corrections_path = corrections_path
        self.tables: dict[str, DataFrame] = {}
        self.row_counts: dict[str, int] = {}
        self.dims_small = False

    def _table(self, name: str) -> DataFrame:
        return self.tables[name]

    def _write(self, name: str, df: DataFrame, bucket_by: str | None = None) -> None:
        buckets = (self.fact_buckets or partitions_for(self.spark, self.row_counts["curated_sales"])) if bucket_by else None
        table, rows = self.publisher.table(df, NAMESPACE[name], name, bucket_by, buckets)
        self.tables[name] = table
        self.row_counts[name] = rows

    def publish_layer(self, layer: str) -> None:
        p = self.publisher
        t = self._table
        if layer == "sources":
            if self.landed_table is not None:
                self.tables["landed_sales"] = self.spark.table(self.landed_table)
            else:
                self.tables["landed_sales"] = p.register("sources", "landed_sales", self.landed_path)
            self.tables["sales_corrections"] = p.register("sources", "sales_corrections", self.corrections_path)
        elif layer == "clean":
            landed_q = self.landed_table or p.qualified("sources", "landed_sales")
            cols = ", ".join(f"`{c}`" for c in SALES_COLUMNS)
            self.tables["bronze_sales"] = p.view(f"SELECT {cols} FROM {landed_q}", "bronze", "bronze_sales")
            self.tables["clean_sales"] = p.view(
                clean_view_sql(p.qualified("bronze", "bronze_sales")), "silver", "clean_sales"
            )
        elif layer == "curated":
            # Counting each clean column during the write casts every value, also those that a correction
            # replaces, so a value that does not parse always fails the build.
            clean = t("clean_sales")
            clean = clean.observe(f"clean_casts_{uuid.uuid4().hex}", *[F.count(c).alias(c) for c in clean.columns])
            self._write("curated_sales", curate(clean, t("sales_corrections")))
        elif layer == "dimensions":
            members = dimension_members(t("curated_sales")).checkpoint()
            counts = member_counts(members)
            self.dims_small = max(counts.values()) + 1 <= DEFAULT_BROADCAST_ROWS
            dims = dimensions_from_members(members, counts)
            for name in DIMENSIONS:
                self._write(name, dims[name])
        elif layer == "fact":
            self._write(
                "fact_sales",
                build_fact(
                    t("curated_sales"),
                    t("dim_date"),
                    t("dim_item"),
                    t("dim_payment_method"),
                    t("dim_location"),
                    proven_small=self.dims_small,
                ),
                bucket_by=KEY,
            )
        elif layer == "marts":
            fact, dates, small = t("fact_sales"), t("dim_date"), self.dims_small
            self._write("daily_sales", daily_sales(fact, dates, small))
            self._write("daily_sales_by_item", daily_sales_by(fact, dates, t("dim_item"), "item", small))
            self._write("daily_sales_by_location", daily_sales_by(fact, dates, t("dim_location"), "location", small))
            self._write(
                "daily_sales_by_payment", daily_sales_by(fact, dates, t("dim_payment_method"), "payment_method", small)
            )
        else:
            raise ValueError(f"unknown layer {layer}")

    def view_counts(self) -> None:
        """Row counts of the two views; clean keeps every landed row."""
        n = self.tables["landed_sales"].count() if self.landed_rows is None else self.landed_rows
        self.row_counts["bronze_sales"] = n
        self.row_counts["clean_sales"] = n

    def build(self) -> dict[str, int]:
        """Publish every layer; return each relation's row count."""
        for layer, _ in LAYERS:
            self.publish_layer(layer)
        self.view_counts()
        return {name: self.row_counts[name] for name in RELATIONS}

    def tests_of(self, layer: str) -> tuple[DataTest, ...]:
        names = dict(LAYERS)[layer]
        return tuple(t for t in DECLARED_TESTS if t.relation in names)

    def run_tests(self, tests: tuple[DataTest, ...]) -> list:
        if not tests:
            return []
        return failure_counts(self.tables, tests, parents_small=self.dims_small).collect()

    def publish_test_results(self, tests: tuple[DataTest, ...] = DECLARED_TESTS) -> DataFrame:
        """Run `tests` over the published layers and publish the results as quality.test_results."""
        results = failure_counts(self.tables, tests, parents_small=self.dims_small)
        table, _ = self.publisher.table(results, "quality", "test_results")
        return table


def row_count_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """relation, row_count as a DataFrame, in build order."""
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in RELATIONS], "relation string, row_count bigint"
    )


def checked_refresh(warehouse: PublishedWarehouse) -> DataFrame:
    """Publish layer by layer, test each, and stop before later layers when a test fails.

    Returns one row per declared test: test_name, failures (NULL when not run)
    and status 'pass', 'fail' or 'skipped'.
    """
    results: dict[str, tuple[int | None, str]] = {}
    failed = False
    for layer, _ in LAYERS:
        tests = warehouse.tests_of(layer)
        if failed:
            for t in tests:
                results[t.name] = (None, "skipped")
            continue
        warehouse.publish_layer(layer)
        for row in warehouse.run_tests(tests):
            results[row.test_name] = (int(row.failures), row.status)
            failed = failed or row.status == "fail"
    rows = [(t.name, *results[t.name]) for t in DECLARED_TESTS]
    return warehouse.spark.createDataFrame(rows, "test_name string, failures bigint, status string")


