"""A stored table bucketed by key, to which small upserts are added without writing it anew.

Rewriting a large table for every upsert costs as much as the table is large, however
little changes.  An upsert that is small beside the stored rows is therefore appended to
a table of changes, bucketed alike, and `layer.name` becomes a view that shows each key's
latest change in place of its stored row.  Once changes would exceed half of the stored
rows, all of it is written as one plain table again, so over many upserts a row is
written a few times only.

Which keys an upsert added shows only beside all stored keys.  They are read when a number
of rows is asked for, once for all upserts since the last count.
"""

from __future__ import annotations

import json
import time
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brewledger.plans.publish import Publisher
from brewledger.schema import KEY, SALES_COLUMNS, VALUE_COLUMNS

# The view's property that describes its parts.
PARTS = "brewledger.parts"
# Changes up to this share of the stored rows, and from so many upserts, are kept apart.
MOST_CHANGED = 0.5
MOST_LOADS = 50


@dataclass(frozen=True)
class Parts:
    """What `layer.name` consists of: a stored table, and the loads of a table of changes that count."""

    stored: str
    stored_rows: int
    rows: int  # of the whole, without what the uncounted loads added
    changes: str | None = None
    changed_rows: int = 0
    loads: list[int] = field(default_factory=list)
    uncounted: list[int] = field(default_factory=list)

    def takes(self, rows: int) -> bool:
        """Whether an upsert of `rows` rows is small enough to be kept apart."""
        return self.changed_rows + rows <= MOST_CHANGED * self.stored_rows and len(self.loads) < MOST_LOADS


class KeyedTable:
    """The table `layer.name`, written by `publisher`; `parts` is None while it does not exist.

    With `fresh`, a table of that name counts as missing until it is replaced.  `version` is a number
    that every upsert raises.
    """

    def __init__(self, publisher: Publisher, layer: str, name: str, fresh: bool = False):
        self.publisher, self.layer, self.name = publisher, layer, name
        self.parts = None if fresh else self._read_parts()
        self.buckets = publisher.bucket_count(layer, self.parts.stored) if self.parts else None
        self.version = max(self.parts.loads, default=0) if self.parts else 0
        self._rows = {}
        if not (self.parts and self.parts.uncounted):
            self._rows[self.version] = self.parts.rows if self.parts else 0

    def _exists(self) -> bool:
        return self.publisher.spark.catalog.tableExists(f"{self.layer}.{self.name}")

    def _table(self, name: str) -> DataFrame:
        return self.publisher.spark.table(self.publisher.qualified(self.layer, name))

    def _read_parts(self) -> Parts | None:
        if (found := self._parts_apart()) or not self._exists():
            return found
        rows = self._table(self.name).count()
        return Parts(self.name, rows, rows)

    def _parts_apart(self) -> Parts | None:
        """The parts that the catalog has for a table with changes kept apart; None for any other."""
        if not self._exists():
            return None
        properties = self.publisher.spark.sql(f"SHOW TBLPROPERTIES {self.publisher.qualified(self.layer, self.name)}")
        found = properties.filter(F.col("key") == PARTS).first()
        return Parts(**json.loads(found.value)) if found else None

    def stored(self) -> DataFrame:
        """The stored rows, without later changes."""
        return self._table(self.parts.stored)

    def changes(self) -> DataFrame | None:
        """The changes since the stored rows were written, with the `load` that brought each; None without any."""
        return self._table(self.parts.changes).filter(F.col("load").isin(self.parts.loads)) if self.parts.loads else None

    def add(self, winners: DataFrame) -> int:
        """Upsert `winners`, at least one row and one per key, in `buckets` partitions by key; return their number.

        The rows count only once the view lists their load, so a failed write changes nothing.
        """
        parts, load, sent = self.parts, self._next_version(), Observation()
        changes = parts.changes or f"{self.name}__changes_{load}"
        observed = winners.withColumn("load", F.lit(load)).observe(sent, F.count(F.lit(1)).alias("keys"))
        rows = observed.write.bucketBy(self.buckets, KEY).format("parquet")
        if not parts.changes:
            rows = rows.option("path", f"{self.publisher.root}/{self.layer}/{self.name}/changes-{load}")
        rows.mode("append").saveAsTable(f"{self.layer}.{changes}")
        keys = sent.get["keys"]
        self._show(replace(
            parts, changes=changes, changed_rows=parts.changed_rows + keys,
            loads=[*parts.loads, load], uncounted=[*parts.uncounted, load],
        ))
        self.version = load
        return keys

    def _next_version(self) -> int:
        return max(time.time_ns(), self.version + 1)

    def rows_at(self, version: int) -> int:
        """How many rows the table had at `version`, one that this object has found or written."""
        if version not in self._rows:
            self._count_added()
        return self._rows[version]

    def _count_added(self) -> None:
        """Count the keys that each uncounted load was the first to bring, in one pass over the stored keys for all loads."""
        parts = self.parts
        first = self.changes().groupBy(KEY).agg(F.min("load").alias("load")).filter(F.col("load").isin(parts.uncounted))
        # The stored keys stream past the fewer changed ones, bucket by bucket: nothing is sorted or exchanged.
        held = self.stored().select(KEY).join(first.hint("shuffle_hash"), KEY).distinct()
        brought, known = (dict(map(tuple, keys.groupBy("load").count().collect())) for keys in (first, held))
        rows = parts.rows
        for load in parts.uncounted:
            rows += brought.get(load, 0) - known.get(load, 0)
            self._rows[load] = rows
        self._show(replace(parts, rows=rows, uncounted=[]))

    def _show(self, parts: Parts) -> None:
        """Let `layer.name` show `parts`."""
        qualified = self.publisher.qualified
        if parts.stored == self.name:
            parts = replace(parts, stored=f"{self.name}__stored_{parts.loads[0]}")
            self.publisher.spark.sql(
                f"ALTER TABLE {qualified(self.layer, self.name)} RENAME TO {qualified(self.layer, parts.stored)}"
            )
        values = ", ".join(f"if(c.{KEY} IS NULL, s.{v}, c.latest.{v}) AS {v}" for v in VALUE_COLUMNS)
        self.publisher.view(
            f"""SELECT coalesce(s.{KEY}, c.{KEY}) AS {KEY}, {values}
            FROM {qualified(self.layer, parts.stored)} s FULL JOIN (
              SELECT {KEY}, max_by(struct({", ".join(VALUE_COLUMNS)}), load) AS latest
              FROM {qualified(self.layer, parts.changes)} WHERE load IN ({", ".join(map(str, parts.loads))}) GROUP BY {KEY}
            ) c ON s.{KEY} = c.{KEY}""",
            self.layer, self.name, {PARTS: json.dumps(asdict(parts))},
        )
        self.parts = parts

    def with_changes(self, winners: DataFrame, buckets: int) -> DataFrame:
        """`winners`, which are marked as `sent`, and the latest earlier change of every other key, in `buckets` partitions by key."""
        earlier = self.changes() if self.parts else None
        if earlier is None:
            return winners.withColumn("sent", F.lit(True))
        last = F.lit(2**63 - 1)
        both = earlier.unionByName(winners.withColumn("load", last)).repartition(buckets, KEY)
        latest = both.groupBy(KEY).agg(F.max_by(F.struct(*VALUE_COLUMNS), "load").alias("_w"), (F.max("load") == last).alias("sent"))
        return latest.select(KEY, "_w.*", "sent")

    def replace(self, rows: DataFrame, buckets: int) -> int:
        """Write `rows`, already in `buckets` partitions by key, as the whole table; return their number.

        Tables that held the old parts are unregistered; their files stay for current readers.
        """
        if self.parts and self.parts.uncounted:
            self._count_added()
        old = self._parts_apart()
        _, count = self.publisher.table(
            rows.select(*SALES_COLUMNS), self.layer, self.name, bucket_by=KEY, buckets=buckets, partitioned=True
        )
        for part in (old.stored, old.changes) if old else ():
            self.publisher.spark.sql(f"DROP TABLE IF EXISTS {self.publisher.qualified(self.layer, part)}")
        self.parts, self.buckets, self.version = Parts(self.name, count, count), buckets, self._next_version()
        self._rows[self.version] = count
        return count

    def current(self) -> DataFrame:
        return self._table(self.name)
