"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.llm.components import connected_components
from brewledger.llm.rows import from_row, named, split_by_id, written

HASH_SEED = 42
SHINGLE_WORDS = 4
BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if over half of their hashes set it."""
    words = (text or "").encode("utf-8").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:].tolist()
    first = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for some in range(0, n, 65536):
        counts += np.unpackbits(hashes[some : some + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """doc_id and its text's `fingerprint` as a signed 64-bit number."""
    rows = docs.select(named(id_column).alias("doc_id"), named(text_column).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "fingerprint"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {id_type}, fingerprint long")


class _Groups:
    """Labels of linked entries: the smallest entry known to be connected."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.of, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (up := self.of[self.of]).tobytes() != self.of.tobytes():
                self.of = up

    def joined(self, lo: np.ndarray, hi: np.ndarray, lo2: np.ndarray, hi2: np.ndarray) -> np.ndarray:
        """Whether all entries of [lo, hi) and [lo2, hi2) already have one label."""
        changes = np.concatenate([[0], np.cumsum(self.of[1:] != self.of[:-1])])
        one = lambda a, b: changes[a] == changes[b - 1]
        return one(lo, hi) & one(lo2, hi2) & (self.of[lo] == self.of[lo2])


def trie_self_join(keys: np.ndarray, group: np.ndarray, max_distance: int, at_once: int = 20_000) -> np.ndarray:
    """For each key, the first key of its group that it connects to through links of at most `max_distance` bits.

    `keys` (unsigned) are sorted within each `group`, and the groups lie one after another.  The sorted keys are
    a binary trie: a node is a range of keys that share their leading bits.  The
    walk starts with each group's root paired with itself and splits both
    nodes of a pair at the next bit.  A pair whose prefixes differ in more bits
    than allowed is dropped, and so is one whose keys are all connected already, so
    large clusters are never compared pair by pair.
    """
    groups = _Groups(len(keys))
    roots = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    ends = np.append(roots[1:], len(keys))
    # For each bit, how many keys before a position have it set: splits any node without searching.
    stack = [(BITS - 1, roots, ends, roots, ends, np.zeros(len(roots), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, a, a2, b, b2, errors = stack.pop()
        keep = (errors <= max_distance) & (a < a2) & (b < b2) & ~((a == b) & (a2 - a < 2))
        a, a2, b, b2, errors = a[keep], a2[keep], b[keep], b2[keep], errors[keep]
        if len(a) and bit < BITS - 1:
            keep = ~groups.joined(a, a2, b, b2)
            a, a2, b, b2, errors = a[keep], a2[keep], b[keep], b2[keep], errors[keep]
        if not len(a):
            continue
        if bit < 0:
            groups.link(a, b)
            continue
        if len(a) > at_once:
            half = len(a) // 2
            stack += [(bit, *[x[part] for x in (a, a2, b, b2, errors)]) for part in (slice(half, None), slice(half))]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        set_before = ones[bit]
        a1, b1 = a2 - (set_before[a2] - set_before[a]), b2 - (set_before[b2] - set_before[b])
        cross = errors + np.int8(1)
        other = a != b  # a node paired with itself gives its two halves only once
        stack.append(
            (
                bit - 1,
                np.concatenate([a, a1, a, a1[other]]),
                np.concatenate([a1, a2, a1, a2[other]]),
                np.concatenate([b, b1, b1, b[other]]),
                np.concatenate([b1, b2, b2, b1[other]]),
                np.concatenate([errors, errors, cross, cross[other]]),
            )
        )
    return groups.of


def block_masks(max_distance: int, equal_blocks: int = 2) -> list[int]:
    """Bit masks of which at least one has no differing bit in any two keys within `max_distance`.

    The key is cut into max_distance + equal_blocks blocks; that many differing
    bits leave at least `equal_blocks` of them untouched.
    """
    n = max_distance + equal_blocks
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in itertools.combinations(blocks, equal_blocks)]


def near_links(prints: DataFrame, max_distance: int, split_above: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_distance` bits, directly or through others.

    `prints` has distinct `fingerprint`s.  Each is looked up once per mask of
    block_masks, among those that agree on the mask's bits: these bits are the trie's top
    levels, where no error is allowed.  A set of more than `split_above`
    fingerprints is split into parts, and every two parts meet in a task of their own.
    """
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in block_masks(max_distance)]
    tables = F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("table", "mask")
    keyed = prints.select("fingerprint", tables).select(
        "fingerprint", "table", F.expr("fingerprint & mask").alias("shared")
    )
    sizes = keyed.groupBy("table", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = keyed.join(sizes, ["table", "shared"])
    parts = F.ceil(F.col("n") / split_above).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda p: F.struct(F.least(p, F.col("mine")).alias("x"), F.greatest(p, F.col("mine")).alias("y"))
    )
    dealt = (
        met.withColumn("mine", mine)
        .withColumn("part", F.explode(pairs))
        .select("fingerprint", "table", "shared", "part")
        .repartition("table", "shared", "part")
        .sortWithinPartitions("table", "shared", "part")
        .select("fingerprint", F.xxhash64("table", "shared", "part").alias("set"))
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _whole_sets(batches):
            order = np.lexsort((keys, sets))
            keys, sets = keys[order], sets[order]
            first = trie_self_join(keys, sets, max_distance)
            linked = first != np.arange(len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[linked].view("i8")), pa.array(keys[first[linked]].view("i8"))], names=["a", "b"]
            )

    return dealt.mapInArrow(joined, "a long, b long").distinct()


def _whole_sets(batches: Iterator[pa.RecordBatch], at_least: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and their sets, regrouped so that no set is cut."""
    keys, sets = np.empty(0, "u8"), np.empty(0, "i8")
    for batch in batches:
        keys = np.concatenate([keys, batch["fingerprint"].to_numpy().view("u8")])
        sets = np.concatenate([sets, batch["set"].to_numpy()])
        if len(sets) >= at_least and sets[0] != sets[-1]:
            cut = int(np.flatnonzero(sets != sets[-1])[-1]) + 1
            yield keys[:cut], sets[:cut]
            keys, sets = keys[cut:], sets[cut:]
    if len(keys):
        yield keys, sets


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints link up within `max_distance` differing bits.

    Returns doc_id, fingerprint (16 hex digits), component_id: the smallest doc_id reachable,
    its own included, and component: a fingerprint that stands for the group.  Texts without words, also null ones, have fingerprint zero and link like
    any other.  Each input row gives one row; rows with a null id are grouped but never name a group,
    so a group of only such rows has a null component_id.
    """
    hashed = written(fingerprints(docs, id_column, text_column, shingle_words), "simhash-fingerprints")
    prints = written(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct"
    )
    linked = connected_components(near_links(prints, max_distance))
    members = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = members.join(least, "component").select("fingerprint", "component_id", "component")
    return hashed.join(of_print, "fingerprint").select(
        "doc_id", _as_hex("fingerprint").alias("fingerprint"), "component_id", _as_hex("component").alias("component")
    )


def _as_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, its columns as they were: the one with the smallest id.

    Where several rows of the group share that id, or none has one, any one of them stays.
    """
    groups = near_duplicates(docs, id_column, text_column, **options)
    named_group = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = written(groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or(named_group).alias("kept")), "kept-ids")
    once, repeated = split_by_id(docs, ids, id_column, text_column)
    if repeated is None:
        return once
    # An id that several rows share does not say which of them stays, so their fingerprints do.
    shingle_words = options.get("shingle_words", SHINGLE_WORDS)
    prints = fingerprints(repeated.select("text").distinct(), "text", "text", shingle_words).select(
        F.col("doc_id").alias("of_text"), _as_hex("fingerprint").alias("fingerprint")
    )
    group_of = groups.select("fingerprint", "component_id", "component").distinct()
    stays = (
        repeated.join(prints, F.col("text").eqNullSafe(F.col("of_text")))
        .join(group_of, "fingerprint")
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .dropDuplicates(["component"])
    )
    return once.union(from_row(stays))
