"""Histogram sort of documents into shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.llm.rows import count_passed, from_row, named, with_row, written
from brewledger.llm.totals import cell_offsets, cells_for, running_start

# Bits of a 64-bit key still open after each refinement; each pass splits a cell 4,096 ways.
_OPEN_BITS = (52, 40, 28, 16, 4, 0)
_LOWEST = -(2**63)


def _cell(level: int) -> tuple[Column, Column]:
    """The cell that a row falls into at a refinement level: by text first, by id within one text."""
    if level < len(_OPEN_BITS):
        return F.shiftright("by_text", _OPEN_BITS[level]), F.lit(0).cast("long")
    return F.col("by_text"), F.shiftright("by_id", _OPEN_BITS[level - len(_OPEN_BITS)])


def _first_key(level: int, cell: tuple[int, int]) -> tuple[int, int]:
    if level < len(_OPEN_BITS):
        return cell[0] << _OPEN_BITS[level], _LOWEST
    return cell[0], cell[1] << _OPEN_BITS[level - len(_OPEN_BITS)]


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Key boundaries that cut the bytes into `shards` nearly equal parts.

    `keys` has by_text, by_id and size.  Each pass counts the exact bytes
    below the candidate boundaries of the cells that still hold an open
    splitter, over all partitions.  A splitter is settled once a boundary lies
    within `tolerance` of a shard's bytes from its aim, or when its cell
    holds a single row.  The driver sees at most 4,097 counts per open splitter.
    """
    best: dict[int, tuple[float, tuple[int, int]]] = {}
    open_in: dict[tuple[int, int], list[int]] = {}
    below: dict[tuple[int, int], int] = {}
    total = 0
    for level in range(2 * len(_OPEN_BITS)):
        rows = keys
        if level:
            outer = _cell(level - 1)
            rows = keys.where(
                F.concat_ws("/", *outer).isin([f"{a}/{b}" for a, b in open_in])
            )
        outer = _cell(level - 1) if level else (F.lit(0), F.lit(0))
        counted = (
            rows.groupBy(outer[0].alias("pa"), outer[1].alias("pb"), _cell(level)[0].alias("a"), _cell(level)[1].alias("b"))
            .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
            .collect()
        )
        if not level:
            total = sum(r.bytes for r in counted)
            open_in, below = {(0, 0): list(range(1, shards))}, {(0, 0): 0}
        inside: dict[tuple[int, int], list] = {}
        for r in sorted(counted, key=lambda r: (r.a, r.b)):
            inside.setdefault((r.pa, r.pb), []).append(r)
        still_open: dict[tuple[int, int], list[int]] = {}
        starts: dict[tuple[int, int], int] = {}
        for parent, splitters in open_in.items():
            at, waiting = below[parent], list(splitters)
            for r in inside.get(parent, []):
                start, end = at, at + r.bytes
                at = end
                key = _first_key(level, (r.a, r.b))
                for s in splitters:
                    off = abs(start - total * s / shards)
                    if s not in best or off < best[s][0]:
                        best[s] = (off, key)
                holds = [s for s in waiting if start <= total * s / shards < end]
                waiting = [s for s in waiting if s not in holds]
                if holds and r.n > 1:
                    still_open[(r.a, r.b)], starts[(r.a, r.b)] = holds, start
        allowed = tolerance * total / shards
        open_in = {c: left for c, held in still_open.items() if (left := [s for s in held if best[s][0] > allowed])}
        below = starts
        if not open_in:
            break
    return sorted(key for _, key in best.values())


def shard_by_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 24, tolerance: float = 0.002
) -> DataFrame:
    """Add `size`, `shard` (0 to shards - 1) and `slot` (gapless from 0 in a shard) to every row.

    A row's size is its text's UTF-8 bytes plus eight.  Rows are ordered by a
    digest of the text, then of the id, and cut where the exact byte counts say,
    so a text's copies share a shard unless they must be split to keep shards
    equal.  Texts cross the network once, when rows move to their shard.

    Null texts have no bytes and count as copies of each other.  Rows that
    repeat with the same id and text keep separate slots.  Input columns named
    size, shard or slot are replaced.  An empty table gives an empty result.
    """
    size = (F.coalesce(F.octet_length(named(text_column)), F.lit(0)) + 8).cast("long")
    # xxhash64 maps distinct 64-bit ids to distinct values, so only repeated ids tie.
    rows = with_row(docs, size=size, by_text=F.xxhash64(named(text_column)), by_id=F.xxhash64(named(id_column)))
    keys = written(rows.select("size", "by_text", "by_id"), "shard-keys")
    after = [
        (F.col("by_text") > t) | ((F.col("by_text") == t) & (F.col("by_id") >= i))
        for t, i in find_splitters(keys, shards, tolerance)
    ]
    cells = cells_for(keys.count() // shards)
    dealt = {"shard": count_passed(after).cast("int"), "cell": F.pmod("by_id", F.lit(cells))}
    offsets = cell_offsets(keys.withColumns(dealt), ["shard"], F.lit(1))
    placed = running_start(rows.withColumns(dealt), offsets, ["shard"], ["by_id", "by_text"], F.lit(1), "slot")
    return from_row(placed, "size", "shard", "slot")


def write_shards(docs: DataFrame, folder: str, **options) -> None:
    """Write shard_by_bytes(docs, **options) as one Parquet folder per shard."""
    shard_by_bytes(docs, **options).write.partitionBy("shard").parquet(folder)
