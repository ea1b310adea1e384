"""Harmonic packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewledger.llm.rows import named, written
from brewledger.llm.tokens import worker_tokenizer
from brewledger.llm.totals import cell_offsets, cells_for, running_start


def size_classes(capacity: int) -> list[int]:
    """How many pieces a sequence of each class holds: 1, 2, 3 ... with gaps of at most a quarter from 8 on."""
    classes, k = [], 1
    while k <= capacity:
        classes.append(k)
        k += max(1, k // 8)
    return classes


def cut_lengths(tokens: int, capacity: int, slack: float = 0.03) -> list[tuple[int, int]]:
    """Cut a document of `tokens` into (length, class) pieces that nearly fill their class's share.

    A piece of class k may be as long as capacity / k.  Whole sequences come
    off first.  A rest that would leave over `slack` of its share empty gives off
    a piece that fills the next smaller share exactly, and so on.
    """
    classes = size_classes(capacity)
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        at = max(i for i, k in enumerate(classes) if capacity // k >= rest)
        share = capacity // classes[at]
        if share - rest <= slack * share or at + 1 == len(classes):
            pieces.append((rest, classes[at]))
            break
        pieces.append((capacity // classes[at + 1], classes[at + 1]))
        rest -= capacity // classes[at + 1]
    return pieces


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenise whole texts, add `end_id` to each and cut them into pieces for fill_sequences.

    Returns piece (a number of its own), doc_id, start (tokens of the document before the
    piece), length, doc_tokens, per_sequence (the piece's class) and ids, which
    numpy.frombuffer(ids, id_type) reads; "<u2" halves them where the vocabulary has at most 65,536 tokens.
    Null and empty texts are just the end id.
    """
    rows = docs.select(named(id_column).alias("doc_id"), named(text_column).cast("string").alias("text"))
    end = np.asarray([end_id], "<u4").tobytes()
    doc_id_type = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cuts = worker_tokenizer(tokenizer_file), {}
        piece = TaskContext.get().partitionId() << 40
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                of, starts, lengths, totals, kinds, ids = [], [], [], [], [], []
                for row, packed in enumerate(tokenizer.encode_batch(batch["text"].to_pylist())):
                    packed += end
                    tokens, start = len(packed) // 4, 0
                    if tokens not in cuts:
                        cuts[tokens] = cut_lengths(tokens, capacity)
                    for length, kind in cuts[tokens]:
                        of.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(tokens)
                        kinds.append(kind)
                        ids.append(_narrowed(packed[4 * start : 4 * (start + length)], id_type))
                        start += length
                numbers = np.arange(piece, piece + len(of))
                piece += len(of)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(numbers, pa.int64()),
                        batch["doc_id"].take(pa.array(of, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(kinds, pa.int32()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["piece", "doc_id", "start", "length", "doc_tokens", "per_sequence", "ids"],
                )

    return rows.mapInArrow(
        cut,
        f"piece long, doc_id {doc_id_type}, start long, length long, doc_tokens long, per_sequence int, ids binary",
    )


def _narrowed(packed: bytes, id_type: str) -> bytes:
    if id_type == "<u4":
        return packed
    ids = np.frombuffer(packed, "<u4")
    if ids.max() > np.iinfo(id_type).max:
        raise ValueError(f"token id {ids.max()} does not fit {id_type}")
    return ids.astype(id_type).tobytes()


def fill_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to the pieces of cut_documents; other columns pass through.

    Every sequence of class k takes the next k pieces of that class, so workers
    fill them independently: a piece's place follows from its number within
    its class.  The pieces left over in each class are too few for one more sequence
    (under k, whatever the input size); one task packs them best fit first.
    Only the last of those sequences can be far from full.
    """
    pieces = written(pieces, "packing-pieces")
    lengths = pieces.select("piece", "per_sequence", "length")
    counts = lengths.groupBy("per_sequence").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per class
    counts = sorted((r.per_sequence, r.n) for r in counts)
    spark, firsts, full = pieces.sparkSession, [], 0
    for k, n in counts:
        firsts.append((k, full, n // k * k))
        full += n // k
    by_class = F.broadcast(spark.createDataFrame(firsts, "per_sequence int, first long, placed long"))

    dealt = lengths.withColumn("cell", F.pmod(F.xxhash64("piece"), F.lit(cells_for(max((n for _, n in counts), default=0)))))
    offsets = cell_offsets(dealt, ["per_sequence"], F.lit(1))
    numbered = running_start(dealt, offsets, ["per_sequence"], ["piece"], F.lit(1), "number").join(by_class, "per_sequence")
    in_full = F.col("number") < F.col("placed")
    numbered = numbered.select(
        "piece",
        "per_sequence",
        "length",
        F.when(in_full, F.col("first") + F.floor(F.col("number") / F.col("per_sequence"))).alias("sequence_id"),
        F.pmod("number", "per_sequence").alias("place"),
    )
    rest = (
        numbered.where(F.col("sequence_id").isNull())
        .groupBy(F.lit(0).alias("all"))
        .applyInPandas(lambda left: _best_fit(left, capacity, full), numbered.schema)
    )
    in_order = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        numbered.where(F.col("sequence_id").isNotNull())
        .union(rest)
        .select("piece", "sequence_id", F.coalesce(F.sum("length").over(in_order), F.lit(0)).alias("offset"))
    )
    return pieces.join(places, "piece").drop("piece")


def _best_fit(left: pd.DataFrame, capacity: int, first_id: int) -> pd.DataFrame:
    """Place each piece, longest first, in the open sequence with the least room that still takes it."""
    left = left.sort_values(["length", "piece"], ascending=[False, True])
    rooms: list[int] = []
    held: list[int] = []
    ids, places = [], []
    for length in left["length"]:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        at = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(capacity)
            held.append(0)
        rooms[at] -= length
        ids.append(first_id + at)
        places.append(held[at])
        held[at] += 1
    return left.assign(sequence_id=ids, place=places)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, **options) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` tokens.

    One row per piece: doc_id, start, length, doc_tokens, per_sequence, ids, sequence_id
    and offset.  Every token lies in exactly one piece.  Rows with a repeated
    or null id are packed like any other; an empty table gives no sequences.
    """
    return fill_sequences(cut_documents(docs, tokenizer_file, capacity=capacity, **options), capacity)
