"""Publishing relations into layer namespaces of the session catalog.

Tables are written as Parquet into a new version folder and registered as
external tables; republishing writes a new version and repoints the table, so a
rebuild replaces the old contents and never appends to them, and readers of the
previous version are not disturbed.  Views are stored SQL over published tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Publisher:
    """Writes and registers relations under `root`, one database per layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def qualified(self, layer: str, name: str) -> str:
        return f"{_ident(layer)}.{_ident(name)}"

    def _ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(layer)}")

    def register(
        self, layer: str, name: str, path: str, source: str = "parquet", schema: T.StructType | None = None
    ) -> DataFrame:
        """Expose existing files at `path` as table `layer.name` without copying them.

        A known `schema` spares reading the files' footers to infer it.
        """
        self._ensure_layer(layer)
        self._drop(layer, name)
        self.spark.catalog.createTable(f"{layer}.{name}", path=path, source=source, schema=schema)
        return self.spark.table(self.qualified(layer, name))

    def _drop(self, layer: str, name: str) -> None:
        """Unregister `layer.name`; tables are external, so their files stay for current readers."""
        q = self.qualified(layer, name)
        if self._is_view(layer, name):
            self.spark.sql(f"DROP VIEW {q}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {q}")

    def bucket_count(self, layer: str, name: str) -> int | None:
        """Into how many buckets the stored table is split, as the catalog has it."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}")
        found = details.filter(F.col("col_name") == "Num Buckets").select("data_type").first()
        return int(found.data_type) if found else None

    def _is_view(self, layer: str, name: str) -> bool:
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return False
        return self.spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW"

    def table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        bucket_by: str | None = None,
        buckets: int | None = None,
        partitioned: bool = False,
    ) -> tuple[DataFrame, int]:
        """Write `df` as a new version of table `layer.name`; return the table and its row count.

        The count is observed during the write, so the data is not read twice.
        With `bucket_by`, rows are hash-partitioned into `buckets` files on that
        column and the table records it, so later aggregations and joins keyed
        on the column read the buckets without shuffling the table again.
        `partitioned` says `df` is already hash-partitioned on `bucket_by` into
        `buckets` partitions, so it is written without another shuffle.
        """
        path = f"{self.root}/{layer}/{name}/v-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if bucket_by is None:
            observed.write.parquet(path)
            table = self.register(layer, name, path, schema=df.schema)
        else:
            n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self._ensure_layer(layer)
            # Registered under a name of its own until it is complete: a failed write leaves the old version in place.
            staged = f"{name}__{uuid.uuid4().hex[:12]}"
            (
                (observed if partitioned else observed.repartition(n, bucket_by))
                .write.bucketBy(n, bucket_by)
                .option("path", path)
                .format("parquet")
                .saveAsTable(f"{layer}.{staged}")
            )
            self._drop(layer, name)
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, staged)} RENAME TO {self.qualified(layer, name)}")
            table = self.spark.table(self.qualified(layer, name))
        return table, int(obs.get["rows"])

    def view(self, sql: str, layer: str, name: str, properties: dict[str, str] | None = None) -> DataFrame:
        """Publish `sql` as the view `layer.name`, with `properties` kept beside it in the catalog."""
        self._ensure_layer(layer)
        q = self.qualified(layer, name)
        if self.spark.catalog.tableExists(f"{layer}.{name}") and not self._is_view(layer, name):
            self.spark.sql(f"DROP TABLE {q}")
        kept = ", ".join(f"'{key}' = '{value}'" for key, value in (properties or {}).items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {q} {f'TBLPROPERTIES ({kept})' if kept else ''} AS {sql}")
        return self.spark.table(q)
