"""Toxicity of documents from the character n-grams of their words.

A word's vector is the mean of its n-grams' vectors, a text's vector the mean of its
words' vectors, and a linear softmax over the two classes reads the text's vector.  All
vectors are learned together with the softmax.  A misspelled word shares most
n-grams with the word it stands for, so it counts nearly like that word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewledger.llm.rows import named

SIZES = (3, 4, 5)
BUCKET_BITS = 20
LEAST_WORDS = 30  # shorter texts are averaged as if filled up with neutral words, so that one odd word does not decide
MOST_AT_ONCE = 1_000_000  # characters handled in one step
# Odd multipliers that spread characters over 64 bits, one per place in an n-gram.
_ODD = np.asarray([0x9E3779B97F4A7C15 * (2 * k + 1) ** 9 % (1 << 64) for k in range(max(SIZES))], np.uint64)
_EXAMPLE = pa.schema([("toxic", pa.int32()), ("buckets", pa.binary()), ("shares", pa.binary())])


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each n-gram bucket's part in the log odds, and the log odds of a text without words."""

    weights: np.ndarray
    bias: float


def _blocks(texts: Iterable) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in blocks of about MOST_AT_ONCE characters, as (number of its text, part); long texts are cut between words."""
    of, parts, held = [], [], 0
    for number, text in enumerate(texts):
        text, start = (text.as_py() if isinstance(text, pa.Scalar) else text) or "", 0
        while start < len(text):
            end = min(len(text), start + MOST_AT_ONCE)
            if end < len(text):  # a longer word than that is cut itself
                end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
            of.append(number)
            parts.append(text[start:end])
            held, start = held + end - start, end
            if held >= MOST_AT_ONCE:
                yield of, parts
                of, parts, held = [], [], 0
    if parts:
        yield of, parts


def _word_grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of its word, bucket) of every n-gram, and the number of its part for each word.

    Words are runs of ASCII letters and digits and of all characters above ASCII,
    lower-cased.  Their n-grams include the gap before and after the word.
    """
    lower = [part.lower() for part in parts]
    points = np.frombuffer(("\n" + "\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    gap = points < 128
    ascii_points = points[gap]
    gap[gap] = ~(((ascii_points >= 97) & (ascii_points <= 122)) | ((ascii_points >= 48) & (ascii_points <= 57)))
    starts = ~gap & np.concatenate(([True], gap[:-1]))
    word = np.cumsum(starts) - 1
    firsts = np.cumsum([1] + [len(part) + 1 for part in lower[:-1]])
    part_of_word = np.searchsorted(firsts, np.flatnonzero(starts), side="right") - 1

    mixed = np.where(gap, 0, points).astype(np.uint64) * _ODD[0]
    mixed ^= mixed >> np.uint64(29)
    grams = points.size - 1
    key, whole = mixed[:-1] + mixed[1:] * _ODD[1], np.ones(grams, bool)
    words, buckets = [], []
    for size in range(3, max(SIZES) + 1):
        key = key[:-1] + mixed[size - 1 :] * _ODD[size - 1]
        whole = whole[:-1] & ~gap[size - 2 : -1]  # no gap but at the ends
        if size in SIZES:
            at = np.flatnonzero(whole)
            words.append(word[at + 1])
            buckets.append((key[at] * _ODD[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(words), np.concatenate(buckets), part_of_word


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct buckets and the share of each in the mean over its words."""
    found, shares, words = [], [], 0
    for _, parts in _blocks([text]):
        word, bucket, part_of_word = _word_grams(parts)
        kinds, place = np.unique(bucket, return_inverse=True)
        found.append(kinds)
        shares.append(np.bincount(place, weights=1 / np.bincount(word, minlength=1)[word], minlength=kinds.size))
        words += part_of_word.size
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    kinds, place = np.unique(np.concatenate(found), return_inverse=True)
    return kinds, (np.bincount(place, weights=np.concatenate(shares)) / max(words, LEAST_WORDS)).astype(np.float32)


def train(
    features: list[tuple[np.ndarray, np.ndarray]],
    toxic: np.ndarray,
    width: int = 8,
    steps: int = 700,
    rate: float = 0.1,
    scale: float = 30.0,
    batch: int = 64,
) -> ToxicityModel:
    """Learn n-gram vectors and the softmax together, by adaptive gradient steps that shrink to nothing.

    `scale` stretches the text vectors, as few words of a toxic text are toxic ones.
    The result folds vectors and softmax into one number per bucket, which gives the same scores.
    """
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32)
    softmax = random.normal(0, 0.1, (width, 2)).astype(np.float32)
    bias = np.log(np.bincount(toxic, minlength=2) + 1.0)
    seen, seen_softmax = np.full(len(vectors), 1e-8, np.float32), 1e-8
    if np.unique(toxic).size < 2:
        return ToxicityModel(np.zeros(len(vectors), np.float32), float(bias[1] - bias[0]))
    order = random.permutation(len(toxic))
    for number in range(steps):
        rows = order[np.arange(number * batch, number * batch + min(batch, len(toxic))) % len(toxic)]
        now = rate * (1 - number / steps)
        buckets, place = np.unique(np.concatenate([features[i][0] for i in rows]), return_inverse=True)
        shares = scale * np.concatenate([features[i][1] for i in rows])
        of = np.repeat(np.arange(len(rows)), [len(features[i][0]) for i in rows])
        parts = vectors[buckets][place] * shares[:, None]
        text = np.stack([np.bincount(of, parts[:, k], len(rows)) for k in range(width)], 1)
        odds = text @ softmax + bias
        error = np.exp(odds - odds.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(rows)), toxic[rows]] -= 1
        error /= len(rows)
        back = (error @ softmax.T)[of] * shares[:, None]
        slope = np.stack([np.bincount(place, back[:, k], buckets.size) for k in range(width)], 1)
        seen[buckets] += (slope**2).mean(1)
        vectors[buckets] -= now * slope / np.sqrt(seen[buckets])[:, None]
        slope = text.T @ error
        seen_softmax += (slope**2).mean()
        softmax -= now * slope / np.sqrt(seen_softmax)
        bias -= now * error.sum(0)
    return ToxicityModel(scale * (vectors @ (softmax[:, 1] - softmax[:, 0])), float(bias[1] - bias[0]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most_toxic: int = 2500,
    most_clean: int = 5000,
) -> ToxicityModel:
    """Learn from the documents that `labels` (id and 0 or 1) marks.

    About `most_toxic` and `most_clean` of them are used, chosen by a digest of the id;
    each is read whole, in the executors, and only its n-gram shares reach the
    driver.  Null ids and labels teach nothing; an id labelled both ways counts as toxic.
    Without examples of both classes every text scores the same.
    """
    marked = (
        labels.select(named(id_column).alias("id"), named(label_column).cast("int").alias("toxic"))
        .where("id is not null and toxic in (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = marked.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    chance = F.when(F.col("toxic") == 1, most_toxic / max(1, toxic)).otherwise(most_clean / max(1, clean))
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < chance * 1_000_003)
    examples = docs.select(named(id_column).alias("id"), named(text_column).cast("string").alias("text")).join(
        F.broadcast(chosen), "id"  # most_toxic + most_clean rows
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                buckets, shares = _features(text.as_py())
                yield pa.RecordBatch.from_pylist(
                    [{"toxic": toxic, "buckets": buckets.tobytes(), "shares": shares.tobytes()}], schema=_EXAMPLE
                )

    table = examples.select("toxic", "text").mapInArrow(digest, "toxic int, buckets binary, shares binary").toArrow()
    features = [
        (np.frombuffer(b.as_py(), np.int32), np.frombuffer(s.as_py(), np.float32))
        for b, s in zip(table["buckets"], table["shares"])
    ]
    return train(features, np.asarray(table["toxic"].to_pylist(), int))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id and `score`, the probability (0 to 1) that the whole text is toxic.

    Null and empty texts, and texts without words, score the share of toxic
    examples that the model saw.  Repeated rows are scored each.
    """
    rows = docs.select(named(id_column).alias("doc_id"), named(text_column).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds, words = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for of, parts in _blocks(batch["text"]):
                word, bucket, part_of_word = _word_grams(parts)
                grams = np.bincount(word, minlength=part_of_word.size)
                of_word = np.bincount(word, model.weights[bucket], part_of_word.size) / np.maximum(1, grams)
                text_of_word = np.asarray(of)[part_of_word]
                odds += np.bincount(text_of_word, of_word, batch.num_rows)
                words += np.bincount(text_of_word, minlength=batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(odds / np.maximum(LEAST_WORDS, words) + model.bias, -700, 700)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
