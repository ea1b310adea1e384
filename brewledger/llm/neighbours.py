"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewledger.llm.rows import named, written


def rotate(vectors: np.ndarray, table: int, rounds: int = 3) -> np.ndarray:
    """Pseudo-random rotation of each row: random signs, then a fast Hadamard transform, three times over."""
    signs = np.random.default_rng(table)
    n, width = vectors.shape
    size = 1 << max(0, width - 1).bit_length()
    turned = np.zeros((n, size))
    turned[:, :width] = vectors
    for _ in range(rounds):
        turned *= signs.choice((-1.0, 1.0), size)
        step = 1
        while step < size:
            pairs = turned.reshape(n, -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
    return turned


def nearest_axes(vectors: np.ndarray, tables: int, probes: int | None = None) -> np.ndarray:
    """The buckets of each vector: signed axes near its rotations, numbered across tables.

    Without `probes`, the nearest axis in each table, under which a vector is indexed.
    With it, that many axes: the nearest over all tables, where a query looks.
    """
    near = []
    for table in range(tables):
        turned = rotate(vectors, table)
        near.append(np.concatenate([turned, -turned], axis=1))
    if probes is None:
        return np.stack([n.argmax(axis=1) + t * n.shape[1] for t, n in enumerate(near)], axis=1)
    return np.argsort(-np.concatenate(near, axis=1), axis=1, kind="stable")[:, :probes]


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and vector of the rows that can be compared.

    Null and zero vectors, and those with null or non-finite components, are left out, as are
    vectors of another length than most.
    """
    vector = named(vector_column)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = df.select(named(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 10,
    tables: int = 16,
    probes: int = 112,
) -> DataFrame:
    """The k nearest rows found for each query row, by Euclidean distance of the original vectors.

    Every row is indexed in `tables` hash tables, under the signed axis nearest to its rotated
    direction; a query looks under the `probes` signed axes nearest to it over all tables.  All rows
    found there are compared exactly.  Queries that find fewer than k rows are compared
    with all rows, block by block.

    Returns query_id, rank (from 1), vec_id and score (the distance), nearest first and
    ties to the smaller vec_id.  `is_query` is a condition on `df`'s vec_id.  A query is never its own
    neighbour; rows that repeat an id are one neighbour, at the smaller distance.  See usable_vectors for rows left out.
    """
    rows = usable_vectors(df, id_column, vector_column)
    # Of many equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = rows.dropDuplicates(["vec_id", "vector"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    index = written(_with_buckets(kept, tables), "vector-index")
    queries = written(_with_buckets(rows.where(is_query), tables, probes), "vector-queries")

    hits = _compare(index.withColumn("bucket", F.explode("buckets")), queries.withColumn("bucket", F.explode("buckets")), k)
    found = written(hits, "vector-hits")
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
    short = written(queries.join(enough, queries["vec_id"] == enough["query_id"], "left_anti"), "vector-short")
    if not short.isEmpty():
        everywhere = F.lit(0).alias("bucket")
        found = found.union(_compare(index.select("*", everywhere), short.select("*", everywhere), k))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_buckets(rows: DataFrame, tables: int, probes: int | None = None) -> DataFrame:
    def hashed(batches):
        for batch in batches:
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            if batch.num_rows:
                buckets = nearest_axes(flat.reshape(batch.num_rows, -1), tables, probes).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(buckets, pa.list_(pa.int32()))],
                    names=["vec_id", "vector", "buckets"],
                )

    return rows.mapInArrow(hashed, f"vec_id long, vector {dict(rows.dtypes)['vector']}, buckets array<int>")


def _compare(index: DataFrame, queries: DataFrame, k: int, rows_at_once: int = 5_000) -> DataFrame:
    """The k nearest ids of each query within each bucket; large buckets are compared in blocks."""
    sizes = index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / rows_at_once).cast("int").alias("blocks"))
    sizes = F.broadcast(sizes)  # one row per signed axis and table
    blocks = index.join(sizes, "bucket").select(
        "bucket", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "vector"
    )
    asked = queries.join(sizes, "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "vector"
    )

    def nearest(there: pa.Table, asking: pa.Table) -> pa.Table:
        query_ids, ids, scores = [], [], []
        if there.num_rows and asking.num_rows:
            there_ids = there["vec_id"].to_numpy()
            repeated = len(np.unique(there_ids)) < len(there_ids)
            vectors, wanted = (
                t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(t.num_rows, -1)
                for t in (there, asking)
            )
            for query_id, query in zip(asking["vec_id"].to_pylist(), wanted):
                distance = np.sqrt(np.square(vectors - query).sum(axis=1))
                others = np.flatnonzero(there_ids != query_id)
                best = others[np.lexsort((there_ids[others], distance[others]))]
                if repeated:
                    best = best[np.sort(np.unique(there_ids[best], return_index=True)[1])]
                best = best[:k]
                query_ids += [query_id] * len(best)
                ids += there_ids[best].tolist()
                scores += distance[best].tolist()
        return pa.table(
            {"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())}
        )

    keys = ["bucket", "block"]
    return blocks.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(nearest, "query_id long, vec_id long, score double")
