"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewledger.llm.rows import named

PROFILE_SIZE = 300
UNKNOWN = "und"
_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of a text, two and three long, with their counts.

    Everything but letters counts as one space between words.  A gram packs its code points, 21 bits each.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    points = np.where(_letters()[points.astype(np.int64)], points, np.uint64(_SPACE))
    spaced = np.concatenate([[np.uint64(_SPACE)], points, [np.uint64(_SPACE)]])
    points = spaced[np.concatenate([[True], (spaced[1:] != _SPACE) | (spaced[:-1] != _SPACE)])]
    if len(points) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    pairs = (points[:-1] << np.uint64(21)) | points[1:]
    triples = (pairs[:-1] << np.uint64(21)) | points[2:]
    return np.unique(np.concatenate([pairs, triples]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent grams, most frequent first."""
    if len(grams) > PROFILE_SIZE:
        most = counts >= np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        grams, counts = grams[most], counts[most]
    return grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]


def language_profiles(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    id_column: str = "doc_id",
    most_documents: int = 10_000,
) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, most frequent first.

    Learns from about `most_documents` documents per language, chosen by a digest of
    their id, or from all if there are fewer.  Rows without a language or text teach nothing.
    The driver gets PROFILE_SIZE grams per language.
    """
    language = named(language_column)
    rows = labelled.where(language.isNotNull() & named(text_column).isNotNull())
    known = rows.groupBy(language.alias("language")).count().collect()
    shares = {r["language"]: most_documents / r["count"] for r in known}
    partly = [F.when(language == name, share) for name, share in shares.items() if share < 1]
    chosen = F.pmod(F.xxhash64(named(id_column)), F.lit(1_000_000)) / 1_000_000 < F.coalesce(*partly, F.lit(2.0))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for language, text in zip(batch["language"].to_pylist(), batch["text"]):
                found.setdefault(language, []).append(ngram_counts(text.as_py()))
            for language, parts in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                sums = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams)), pa.array(grams.view(np.int64)), pa.array(sums)],
                    names=["language", "gram", "n"],
                )

    texts = rows.where(chosen).select(language.cast("string").alias("language"), named(text_column).cast("string").alias("text"))
    counts = texts.mapInArrow(counted, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.select("language", "place", "gram").collect()):
        profiles.setdefault(r["language"], []).append(r["gram"])
    return profiles


def out_of_place(profile: np.ndarray, languages: list[tuple[str, np.ndarray, np.ndarray]]) -> tuple[str, float]:
    """The language whose ranks differ least from the document's, and 1 minus the mean difference's share of the most possible.

    `languages` has each language's grams in sorted order and their ranks.  A gram that a language lacks is PROFILE_SIZE places off.
    """
    here = np.arange(len(profile))
    best, least = languages[0][0] if languages else UNKNOWN, 1.0
    for name, grams, ranks in languages:
        at = np.minimum(np.searchsorted(grams, profile), len(grams) - 1)
        off = np.where(grams[at] == profile, np.abs(ranks[at] - here), PROFILE_SIZE)
        if (distance := float(off.mean()) / PROFILE_SIZE) < least:
            best, least = name, distance
    return best, 1 - least


def _sorted_profiles(profiles: dict[str, list[int]]) -> list[tuple[str, np.ndarray, np.ndarray]]:
    languages = []
    for name in sorted(profiles):
        grams = np.array(profiles[name], np.uint64)
        order = np.argsort(grams)
        languages.append((name, grams[order], order))
    return languages


def _identify(text: str | None, languages: list[tuple[str, np.ndarray, np.ndarray]]) -> tuple[str, float]:
    profile = ranked(*ngram_counts(text))
    return out_of_place(profile, languages) if len(profile) else (UNKNOWN, 0.0)


def identify_languages(
    docs: DataFrame, profiles: dict[str, list[int]], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row, from its whole text.

    A text without letters is `und` with score 0.  Equal distances go to the first language in code
    point order, also for a text that shares no n-gram with any profile; its score is 0.
    """
    rows = docs.select(named(id_column).alias("doc_id"), named(text_column).cast("string").alias("text"))

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = _sorted_profiles(profiles)
        for batch in batches:
            found = [_identify(text.as_py(), languages) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(told, f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(
    docs: DataFrame, profiles: dict[str, list[int]], text_column: str = "text", above: float = 0.0
) -> DataFrame:
    """The rows of `docs` whose text has letters and a language that scores above `above`, unchanged."""
    place = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = _sorted_profiles(profiles)
        for batch in batches:
            found = [_identify(text.as_py(), languages) for text in batch.column(place)]
            yield batch.filter(pa.array([name != UNKNOWN and score > above for name, score in found], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
