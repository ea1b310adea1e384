"""Collocations: word sequences that occur together far more often than their parts would by chance.

Words in a row form a weighted graph: an edge is a run of `longest` words, and it joins the
nodes of its first and its last words but one.  Only edges are counted in the corpus.  The count of a
shorter run is what flows out of its node, plus the runs that end there with their piece of text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewledger.llm.rows import named, written

UNKNOWN = "und"
BLOCK_BYTES = 1_000_000
FILTER_BITS = 27  # 16 MB, whatever the corpus size

_OTHER, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The batch's texts as (language, bytes) in blocks; a line feed ends each text.

    A text longer than a block is cut where a piece ends; only a single piece can make a block longer.
    """
    for lang in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        held, size = [], 0
        for text in texts:
            raw = text.as_buffer() if text.is_valid else b""
            held.append(raw)
            held.append(b"\n")
            size += len(raw) + 1
            if size >= BLOCK_BYTES:
                yield from _cut(lang.as_py(), b"".join(held))
                held, size = [], 0
        if size:
            yield from _cut(lang.as_py(), b"".join(held))


def _cut(lang: str, raw: bytes) -> Iterator[tuple[str, np.ndarray]]:
    whole, start = _LOWER[np.frombuffer(raw, np.uint8)], 0
    while start < whole.size:
        end = min(whole.size, start + BLOCK_BYTES)
        while end < whole.size and not (ends := np.flatnonzero(_KIND[whole[end : end + BLOCK_BYTES]] == _BREAK)).size:
            end = min(whole.size, end + BLOCK_BYTES)
        if end < whole.size:
            end += int(ends[0]) + 1
        yield lang, whole[start:end]
        start = end


def _spread(key: np.ndarray) -> np.ndarray:
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(size, _BASE, np.uint64)), np.cumprod(np.full(size, _BACK, np.uint64))


class _Words:
    """The words of a block: where they start and end, which follow each other in a piece, and 64-bit keys of words and pairs.

    Keys only tell what may be left out, so two words that share one cost time, not correctness.
    """

    def __init__(self, lang: str, text: np.ndarray):
        kind = _KIND[text]
        edge = np.flatnonzero(np.diff(np.concatenate(([1], kind != _OTHER, [1])).astype(np.int8)))
        self.text, self.starts, self.ends = text, edge[::2], edge[1::2]
        breaks = np.concatenate(([0], np.cumsum(kind == _BREAK, dtype=np.int32)))[self.starts]
        self.followed = np.concatenate((breaks[1:] == breaks[:-1], [False]))[: self.starts.size]
        power, back = _powers(max(text.size + 1, 2 * BLOCK_BYTES))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * power[: text.size])))
        own = _spread((sums[self.ends] - sums[self.starts]) * back[self.starts])
        self.word_keys = _spread(own + np.uint64(int.from_bytes(lang.encode()[:7], "little")))
        self.pair_keys = _spread(self.word_keys[:-1] * np.uint64(_BASE) + own[1:])


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A fixed-size bit array that holds the key of every word and pair with at least `least` occurrences, and few others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in _blocks(batch):
                words = _Words(lang, text)
                keys = np.concatenate((words.word_keys, words.pair_keys[words.followed[:-1]]))
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            places = np.asarray(batch["place"])
            for block in np.unique(places >> 16):
                bits = found.setdefault(int(block), np.zeros(1 << 16, bool))
                bits[places[places >> 16 == block] & 0xFFFF] = True
        packed = [np.packbits(bits).tobytes() for bits in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(packed, pa.binary())], names=["block", "bits"])

    counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    places = counts.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("place"))
    blocks = places.repartition(F.shiftright("place", 16)).mapInArrow(gather, "block long, bits binary")
    bits = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for block, packed in blocks.collect():  # at most FILTER_BITS in all
        bits[block << 13 : (block + 1) << 13] = np.frombuffer(packed, np.uint8)
    return bits


def _runs(texts: DataFrame, bits: np.ndarray, longest: int) -> DataFrame:
    """lang, phrase, words, n: every word that may matter, with the words after it, up to `longest`.

    A run ends early where its piece does, or before a pair too rare for any candidate.  Rare words are
    counted together as the phrase ''.
    """
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("words", pa.int32()), ("n", pa.int64())])

    def known(keys: np.ndarray) -> np.ndarray:
        place = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in _blocks(batch):
                words = _Words(lang, text)
                if not words.starts.size:
                    continue
                kept = known(words.word_keys)
                goes_on = words.followed & kept
                goes_on[:-1] &= kept[1:] & known(words.pair_keys)
                at = np.flatnonzero(kept)
                rare = words.starts.size - at.size
                # Offsets over words and the gaps between them; the words are the even entries.
                offsets = np.stack((words.starts, words.ends), 1).ravel()
                all_parts = pa.Array.from_buffers(
                    pa.binary(), offsets.size - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)]
                )
                coded = all_parts.take(pa.array(at * 2)).dictionary_encode()
                codes = np.full(words.starts.size + longest, -1, np.int32)
                codes[at] = np.asarray(coded.indices)
                columns, going = [codes[at]], np.ones(at.size, bool)
                goes_on = np.concatenate((goes_on, np.zeros(longest, bool)))
                for step in range(1, longest):
                    going = going & goes_on[at + step - 1]
                    columns.append(np.where(going, codes[at + step], -1))
                names = [f"w{i}" for i in range(longest)]
                counted = pa.table(columns, names=names).group_by(names, use_threads=False).aggregate([([], "count_all")])
                parts = [np.asarray(counted[name].combine_chunks()) for name in names]
                phrase = pc.binary_join_element_wise(
                    *[coded.dictionary.take(pa.array(part, mask=part < 0)) for part in parts], pa.scalar(b" "), null_handling="skip"
                )
                length = sum((part >= 0).astype(np.int32) for part in parts)
                n = counted["count_all"].combine_chunks()
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrase, pa.array(length), n], schema=schema)
                if rare:
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": b"", "words": 0, "n": rare}], schema=schema)

    return texts.mapInArrow(list_runs, "lang string, phrase binary, words int, n long")


def _first(phrase: Column, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _last(phrase: Column, words: int) -> Column:
    return F.substring_index(phrase, " ", -words)


def phrase_counts(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """lang, phrase, words, n: exact counts of all runs of 1 to `longest` words with at least `least`; '' counts all words."""
    runs = _runs(texts, _frequent(texts, least), longest)
    runs = runs.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).withColumn("phrase", F.col("phrase").cast("string"))
    runs = written(runs, "phrase-runs")
    flow = runs.where(F.col("words") == longest).select("lang", "phrase", "n")
    counted = [flow.where(F.col("n") >= least).withColumn("words", F.lit(longest))]
    for words in range(longest - 1, 0, -1):
        ending = runs.where(F.col("words") == words).select("lang", "phrase", "n")
        leaving = flow.select("lang", _first(F.col("phrase"), words).alias("phrase"), "n")
        flow = leaving.union(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        if words > 1:  # the rest of the way needs all of it
            flow = written(flow, "phrase-flow")
        counted.append(flow.where(F.col("n") >= least).withColumn("words", F.lit(words)))
    total = runs.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("phrase"), "n", F.lit(0).alias("words"))
    found = total
    for part in counted:
        found = found.unionByName(part)
    return written(found, "phrase-counts")


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    least: int = 100,
    longest: int = 5,
    most: int = 2000,
) -> DataFrame:
    """The `most` strongest collocations of 2 to `longest` words in each language.

    A-Z are lower-cased; sentence marks and line ends cut texts into pieces, spaces and tabs
    into words.  A phrase with `a` >= `least` occurrences is cut in two where the score
    floor(1000 · a · n / (l · r)) is lowest; l and r count its parts, n all words of the language.
    A phrase is left out if a longer one within `longest` words contains it as often as it occurs:
    a path without a branch stays whole.

    Returns lang, rank (from 1), phrase, a, l, r, n, score.  Rows without a language form
    'und'; null texts hold no words; repeated rows count each time.
    """
    texts = docs.select(
        F.coalesce(named(language_column).cast("string"), F.lit(UNKNOWN)).alias("lang"),
        named(text_column).cast("string").cast("binary").alias("text"),
    )
    counts = phrase_counts(texts, least, longest)
    phrases = counts.where("words > 1")
    around = [
        phrases.where("words > 2").select("lang", F.expr(side).alias("phrase"), "n")
        for side in ("substring_index(phrase, ' ', words - 1)", "substring_index(phrase, ' ', 1 - words)")
    ]
    widest = around[0].union(around[1]).groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    open_ends = phrases.join(widest, ["lang", "phrase"], "left").where("inside is null or inside < n")

    cuts = open_ends.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    cuts = cuts.withColumns(
        {"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")}
    )
    parts = counts.where((F.col("words") > 0) & (F.col("words") < longest))
    total = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(total, "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(18)) * cast(all_words as decimal(15))) div (cast(l as decimal(18)) * r)"))
    )
    best = scored.groupBy("lang", "phrase", "a", "all_words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    cell = F.pmod(F.xxhash64("phrase"), F.lit(200))
    leading = best.withColumn("place", F.row_number().over(Window.partitionBy("lang", cell).orderBy(*order))).where(F.col("place") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
