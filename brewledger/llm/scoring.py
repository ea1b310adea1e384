"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewledger.llm.rows import SPACES, ascii_lower, named, written

# Classes of tokens: the end of a text (also what precedes its first word), all words without a vector of their
# own, then the groups of words that follow the same words.
END, OTHER, FIRST_GROUP = 0, 1, 2


@dataclass(frozen=True)
class WordTable:
    """What every task needs: the looked-up words by falling frequency, and the model's log10 probabilities.

    The last element of `logs` and `classes` stands for any word that is not looked up.
    """

    numbers: dict[bytes, int]
    logs: np.ndarray  # log10 of each word's count plus one
    classes: np.ndarray
    class_scores: np.ndarray  # class two words back × class of the last word × class
    word_scores: np.ndarray  # word with a vector × class of the last word; within the word's class

    def read(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        """A text's words and their numbers, -1 for those not looked up."""
        words = (text or "").encode("utf-8").lower().split()
        return words, np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))


@dataclass(frozen=True)
class LanguageModel:
    """Word counts of the training texts and the trained model."""

    counts: DataFrame  # word, n: every training word
    table: WordTable
    texts: int
    tokens: int
    distinct: int
    other_tokens: int
    other_distinct: int


def train_nce(
    seen: np.ndarray, width: int = 24, noise: float = 10.0, steps: int = 300, rate: float = 0.05, seed: int = 1
) -> np.ndarray:
    """Fit a log-bilinear model to counts and return the log10 probabilities of the last axis given the others.

    A context is the sum of one vector per leading axis, such as the last word and the one before it.
    The score of a target after a context is the product of their vectors plus the target's
    bias.  Training tells seen pairs from `noise` times as many drawn
    from the target frequencies; as both are known as counts, the objective is summed over all pairs
    rather than sampled.  A normal prior keeps the vectors of rare contexts and targets small.
    The scores are normalised per context at the end.
    """
    shape, n = seen.shape[:-1], seen.shape[-1]
    places = [tuple(-1 if i == axis else 1 for i in range(len(shape))) + (width,) for axis in range(len(shape))]
    others = [tuple(i for i in range(len(shape)) if i != axis) for axis in range(len(shape))]
    seen = seen.reshape(-1, n)
    total = max(seen.sum(), 1)
    share = (seen.sum(axis=0) + 1) / (seen.sum() + n)
    data = seen / total
    drawn = noise * data.sum(axis=1, keepdims=True) * share
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.1, (size, width)) for size in (*shape, n)] + [np.log(share)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    offset = np.log(noise * share)

    def contexts() -> np.ndarray:
        return sum(w.reshape(place) for w, place in zip(weights, places)).reshape(-1, width)

    for step in range(1, steps + 1):
        context, target, bias = contexts(), weights[-2], weights[-1]
        margin = np.clip(context @ target.T + bias - offset, -30, 30)
        real = 1 / (1 + np.exp(-margin))
        pull = data * (1 - real) - drawn * real
        by_context = (pull @ target).reshape(*shape, width)
        slopes = [by_context.sum(axis=other) - w / total for other, w in zip(others, weights)]
        slopes += [pull.T @ context - target / total, pull.sum(axis=0)]
        for i, slope in enumerate(slopes):
            mean, square = moments[i]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            change = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
            weights[i] = weights[i] + rate * (1 - step / (steps + 1)) * change
    scores = contexts() @ weights[-2].T + weights[-1]
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).reshape(*shape, n)


def _contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word and the text's end, the classes of the last two words before it that have a vector."""
    own = classes != OTHER
    history = np.concatenate([[END, END], classes[own]])
    passed = np.concatenate([[0], np.cumsum(own)])
    return history[passed], history[passed + 1]


def _count_cells(texts: DataFrame, size: int, cells_of: Callable[[str | None], np.ndarray]) -> DataFrame:
    """How often each cell below `size` occurs among the cells of all texts: cell and n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(seen, cells_of(text.as_py()), 1)
        cells = np.flatnonzero(seen)
        for start in range(0, len(cells), 100_000):
            some = cells[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["cell", "n"])

    return texts.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def _dense(cells: DataFrame, size: int) -> np.ndarray:
    """The counts as one array; there are at most `size` rows."""
    found = cells.toArrow()
    seen = np.zeros(size)
    seen[found["cell"].to_numpy()] = found["n"].to_numpy()
    return seen


def group_words(followed: np.ndarray, groups: int, rounds: int = 12) -> np.ndarray:
    """Put words that follow the same frequent words into one group, by k-means over the roots of their shares.

    `followed` counts, per word, the frequent words before it.  Returns group numbers without gaps.
    """
    if not len(followed):
        return np.zeros(0, np.int64)
    points = np.sqrt(followed / np.maximum(followed.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    centres = points[np.linspace(0, len(points) - 1, min(groups, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    return np.unique(nearest, return_inverse=True)[1]


def fit_language_model(
    training: DataFrame,
    text_column: str = "text",
    own_share: float = 2e-6,
    own_count: int = 5,
    groups: int = 62,
    looked_up: int = 100_000,
) -> LanguageModel:
    """Count all words of the training texts and fit the model to all their (context, word) pairs.

    Every word that makes up `own_share` of all words, and occurs `own_count` times, has a vector: at most
    1 / own_share words, however large the corpus.  A word's probability is that of its class after the
    last two such words, times its own within the class after the last one.  Each class's words
    are trained by a task of their own.  These words, or the `looked_up` most frequent
    if those are more, travel to every task with their counts.
    """
    spark = training.sparkSession
    text = F.coalesce(named(text_column).cast("string"), F.lit(""))
    words = training.select(F.explode(F.split(ascii_lower(text), SPACES)).alias("word")).where("word <> ''")
    counts = written(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    texts = training.count()
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    own = counts.where(F.col("n") >= max(own_count, own_share * whole.n)).count()
    top = counts.orderBy(F.desc("n"), "word").limit(max(own, looked_up)).collect()
    table = WordTable(
        numbers={r.word.encode("utf-8"): i for i, r in enumerate(top)},
        logs=np.log10(np.array([r.n for r in top] + [0], float) + 1),
        classes=np.full(len(top) + 1, OTHER),
        class_scores=np.zeros(0),
        word_scores=np.zeros(0),
    )
    only_text = training.select(text.alias("text"))

    # Words are grouped by the last very frequent word before them.
    leading = min(own, groups)
    classes = table.classes.copy()
    classes[:leading] = FIRST_GROUP + np.arange(leading)
    shared = spark.sparkContext.broadcast(replace(table, classes=classes))

    def followed(text: str | None) -> np.ndarray:
        _, numbers = shared.value.read(text)
        _, last = _contexts(shared.value.classes[numbers])
        kept = (numbers >= 0) & (numbers < own)
        return numbers[kept] * (FIRST_GROUP + leading) + last[:-1][kept]

    size = own * (FIRST_GROUP + leading)
    found = group_words(_dense(_count_cells(only_text, size, followed), size).reshape(own, FIRST_GROUP + leading), groups)
    table.classes[:own] = FIRST_GROUP + found
    n = FIRST_GROUP + (found.max() + 1 if own else 0)
    grouped = spark.sparkContext.broadcast(table)

    def pairs(text: str | None) -> np.ndarray:
        _, numbers = grouped.value.read(text)
        classes = grouped.value.classes[numbers]
        before, last = _contexts(classes)
        kept = classes != OTHER
        return np.concatenate([numbers[kept] * n + last[:-1][kept], own * n + (before * n + last) * n + np.append(classes, END)])

    cells = written(_count_cells(only_text, own * n + n**3, pairs), "word-pairs")
    of_classes = _dense(cells.where(F.col("cell") >= own * n).withColumn("cell", F.col("cell") - own * n), n**3)
    members = spark.createDataFrame(pa.table({"word": np.arange(own), "group": table.classes[:own]}))

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        words, place = np.unique(rows["word"], return_inverse=True)
        seen = np.zeros((n, len(words)))
        seen[rows["last"], place] = rows["n"]
        return pd.DataFrame({"word": words, "scores": list(train_nce(seen, width=8, steps=150).T.astype(np.float32))})

    of_words = (
        cells.where(F.col("cell") < own * n)
        .select(F.floor(F.col("cell") / n).alias("word"), (F.col("cell") % n).alias("last"), "n")
        .join(F.broadcast(members), "word")  # at most 1 / own_share rows
        .groupBy("group")
        .applyInPandas(trained, "word long, scores array<float>")
    )
    word_scores = np.zeros((own, n), np.float32)
    if own:
        rows = of_words.toArrow().combine_chunks()
        word_scores[rows["word"].to_numpy()] = np.concatenate([c.flatten() for c in rows["scores"].chunks]).reshape(-1, n)
    own_tokens = sum(r.n for r in top[:own])
    return LanguageModel(
        counts=counts,
        table=replace(table, class_scores=train_nce(of_classes.reshape(n, n, n)).astype(np.float32), word_scores=word_scores),
        texts=texts,
        tokens=whole.n + texts,
        distinct=whole.words + (texts > 0),
        other_tokens=whole.n - own_tokens,
        other_distinct=whole.words - own,
    )


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the white-space separated words, A to Z in lower case, and one end per text.  `base_score` sums
    each token's smoothed share of the training tokens.  `score` is the model's: the class of each token after
    its context, and the word within its class; a word without a vector has its smoothed share among such words.
    Null texts count as empty and consist of their end; each input row gives one row.
    """
    rows = docs.select(named(id_column).alias("doc_id"), named(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model.table)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        serial = TaskContext.get().partitionId() << 40
        for batch in batches:
            columns: list[list] = [[] for _ in range(8)]
            for text in batch["text"]:
                words, numbers = table.read(text.as_py())
                classes, logs, known = table.classes[numbers], table.logs[numbers], numbers >= 0
                before, last = _contexts(classes)
                own = classes != OTHER
                serial += 1
                values = (
                    serial,
                    len(words) + 1,
                    int(known.sum()),
                    int((~own).sum()),
                    float(logs.sum()),
                    float(logs[~own].sum()),
                    float(table.class_scores[before, last, np.append(classes, END)].sum(dtype=float))
                    + float(table.word_scores[numbers[own], last[:-1][own]].sum(dtype=float)),
                    [words[i] for i in np.flatnonzero(~known)],
                )
                for column, value in zip(columns, values):
                    column.append(value)
            serials, n_tokens, n_known, n_others, logs, other_logs, model_scores, rare = columns
            ends = np.cumsum([0] + [len(r) for r in rare])
            rare_words = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(chain.from_iterable(rare), pa.binary()).cast(pa.string())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(serials, pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array(n_known, pa.int64()),
                    pa.array(n_others, pa.int64()),
                    pa.array(logs, pa.float64()),
                    pa.array(other_logs, pa.float64()),
                    pa.array(model_scores, pa.float64()),
                    rare_words,
                ],
                names=["doc_id", "serial", "n_tokens", "n_known", "n_others", "logs", "other_logs", "model_score", "rare"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    partly = written(
        rows.mapInArrow(
            scored,
            f"doc_id {id_type}, serial long, n_tokens long, n_known long, n_others long, logs double, "
            "other_logs double, model_score double, rare array<string>",
        ),
        "text-scores",
    )
    found = (
        partly.select("serial", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("serial")
        .agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    end_count = float(np.log10(model.texts + 1))
    base_share = float(np.log10(model.tokens + model.distinct + 1))
    other_share = float(np.log10(model.other_tokens + model.other_distinct + 1))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return (
        partly.drop("rare")
        .join(found, "serial", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            (F.col("logs") + rare_logs + end_count - F.col("n_tokens") * base_share).alias("base_score"),
            (F.col("model_score") + F.col("other_logs") + rare_logs - F.col("n_others") * other_share).alias("score"),
        )
    )
