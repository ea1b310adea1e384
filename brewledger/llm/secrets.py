"""Secret scanning: find candidates by their shape and drop false positives with a random forest."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.llm.rows import named

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{12,}={0,2}")
# Keys that their form gives away; a group named `value` holds the secret where it is only a part.
KNOWN_FORMAT = re.compile(
    r"""-----BEGIN[ ][A-Z ]*PRIVATE[ ]KEY(?:[ ]BLOCK)?-----
        (?:[\s\S]{0,20000}?-----END[ ][A-Z ]*PRIVATE[ ]KEY(?:[ ]BLOCK)?-----|(?:\s+[A-Za-z0-9+/=]{16,})*)
    |(?<![A-Za-z0-9])(?:
        (?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])
        |gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w\-]{20,}
        |xox[a-z]-[A-Za-z0-9\-]{10,}|AIza[\w\-]{35}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-[\w\-]{20,}
        |eyJ[\w\-]+\.[\w\-]+\.[\w\-]*
        |[Bb](?:earer|EARER)[ ]+(?P<bearer>[\w.~+/\-]{16,}=*)
    )
    |://[^\s/:@]*:(?P<password>[^\s/@]+)@""",
    re.VERBOSE,
)
_SEPARATOR = re.compile(r"[=:]+>?[ \t]*")
# What stands before the separator: a name that speaks of a credential, perhaps with a closing quote or a type.
_CREDENTIAL_NAME = re.compile(
    r"""(?:(?i:passw(?:or)?d|passwort|passphrase|passcode|pwd|secret|token|credential|authorization)
        |(?<![A-Za-z])(?i:pass|auth|key|pin)|Key|Pass
        |(?i:api|access|private|signing|encryption|master|account)(?i:key))
        s?(?:[A-Z0-9_.\-][\w.\-]*)?["'`\])]*[ \t]*(?::[ \t]*[\w.\[\]| ]+)?$""",
    re.VERBOSE,
)
_VALUE = re.compile(
    r"""(?:(?i:bearer|basic)[ ]+)?(?:[A-Za-z]{0,2}(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])+)(?P=quote)
        |(?P<bare>[^\s"'`](?:(?![&;,][\w.\-]+[=:])\S)*))""",
    re.VERBOSE,
)
_BUCKETS = 16


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    """Where values stand that are assigned to a credential-like name, of any length and characters."""
    done = 0
    for separator in _SEPARATOR.finditer(text):
        at = separator.start()
        if at < done or not _CREDENTIAL_NAME.search(text[max(0, at - 80) : at].rpartition("\n")[2]):
            continue
        if value := _VALUE.match(text, separator.end()):
            start, done = value.span("quoted" if value["quoted"] else "bare")
            if value["bare"]:
                done = start + (len(value["bare"].rstrip("\"'`,;)]}")) or len(value["bare"]))
            yield start, done


def _spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every candidate, in order and without overlaps."""
    found = [(*m.span(m.lastgroup or 0), "format") for m in KNOWN_FORMAT.finditer(text)]
    found += [(*span, "assigned") for span in _assigned(text)]
    found.sort(key=lambda s: (s[0], -s[1], s[2] != "format"))
    first: list[tuple[int, int, str]] = []
    for span in found:
        if not first or span[0] >= first[-1][1]:
            first.append(span)
    spans, following = [], 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while following < len(first) and first[following][1] <= start:
            following += 1
        if (following == len(first) or end <= first[following][0]) and any(c.isdigit() for c in match.group()):
            spans.append((start, end, "run"))
    return sorted(first + spans)


def find_candidates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source"
) -> DataFrame:
    """Every value assigned to a credential-like name, key of a known format, and other long run with a digit.

    Returns doc_id, path, start and end (characters), value, the words `before` and `after` it on its line, and
    `kind`: assigned, format or run (12 or more key-like characters).
    Null and empty texts have none; a null path counts as empty.
    """
    rows = docs.select(
        named(id_column).alias("doc_id"),
        F.coalesce(named(path_column).cast("string"), F.lit("")).alias("path"),
        F.coalesce(named(text_column).cast("string"), F.lit("")).alias("text"),
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, starts, ends, values, before, after, kinds = [], [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                for start, end, kind in _spans(text):
                    line = text.rfind("\n", max(0, start - 80), start) + 1 or max(0, start - 80)
                    left = re.findall(r"[^\W\d_]+", text[line:start])
                    right = re.findall(r"[^\W\d_]+", text[end : end + 80].partition("\n")[0])
                    of.append(row)
                    starts.append(start)
                    ends.append(end)
                    values.append(text[start:end])
                    kinds.append(kind)
                    before.append(left[-1].lower() if left else "")
                    after.append(right[0].lower() if right else "")
            if of:
                rows = pa.array(of, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(rows),
                        batch["path"].take(rows),
                        pa.array(starts, pa.int64()),
                        pa.array(ends, pa.int64()),
                        pa.array(values),
                        pa.array(before),
                        pa.array(after),
                        pa.array(kinds),
                    ],
                    names=["doc_id", "path", "start", "end", "value", "before", "after", "kind"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        found,
        f"doc_id {id_type}, path string, start long, end long, value string, before string, after string, kind string",
    )


def frequent_words(docs: DataFrame, text_column: str = "text", most: int = 5_000) -> list[str]:
    """The `most` frequent words of four letters or more: the dictionary for features()."""
    words = docs.select(F.explode(F.split(F.lower(named(text_column).cast("string")), r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.char_length("word") >= 4).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def features(dictionary: list[str]) -> Column:
    """The forest's view of a candidate, as an ML vector.

    Length; shares of digits, capitals and small letters; share of neighbouring characters of different
    kinds; entropy of characters; share of characters inside dictionary words; whether it is assigned to a
    credential-like name or has a known format; and buckets of the path's last part, the word before and the word after.
    """
    known = frozenset(dictionary)
    longest = min(20, max(map(len, known), default=0))

    @F.pandas_udf("array<double>")
    def measured(
        value: pd.Series, path: pd.Series, before: pd.Series, after: pd.Series, kind: pd.Series
    ) -> pd.Series:
        return pd.Series([_measures(*c, known, longest) for c in zip(value, path, before, after, kind)])

    return array_to_vector(measured("value", "path", "before", "after", "kind"))


def _measures(
    value: str, path: str, before: str, after: str, kind: str, dictionary: frozenset[str], longest: int
) -> list[float]:
    kinds = ["d" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    changes = sum(x != y for x, y in zip(kinds, kinds[1:]))
    shares = np.unique(list(value), return_counts=True)[1] / len(value)
    lower, covered, at = value.lower(), 0, 0
    while at < len(lower):
        word = next((n for n in range(min(longest, len(lower) - at), 3, -1) if lower[at : at + n] in dictionary), 0)
        covered += word
        at += word or 1
    near = [0.0] * (3 * _BUCKETS)
    for i, word in enumerate((path.rpartition("/")[2], before, after)):
        near[i * _BUCKETS + zlib.crc32(word.encode("utf-8")) % _BUCKETS] = 1.0
    n = len(value)
    return [
        float(n),
        kinds.count("d") / n,
        kinds.count("A") / n,
        kinds.count("a") / n,
        changes / max(1, n - 1),
        float(-(shares * np.log2(shares)).sum()),
        covered / n,
        float(kind == "assigned"),
        float(kind == "format"),
        *near,
    ]


def train_filter(findings: DataFrame, dictionary: list[str], trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """A random forest that tells secrets from look-alikes.

    `findings` has find_candidates' columns and `is_secret`; both answers must occur.
    """
    known = findings.where(F.col("is_secret").isNotNull())
    shown = known.select(features(dictionary).alias("features"), F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(shown)


def scan_secrets(
    docs: DataFrame, forest: RandomForestClassificationModel, dictionary: list[str], threshold: float = 0.5, **columns
) -> DataFrame:
    """All candidates of `docs` with the forest's probability that they are secrets, and is_secret above `threshold`."""
    candidates = find_candidates(docs, **columns).withColumn("features", features(dictionary))
    judged = forest.transform(candidates).withColumn("score", vector_to_array("probability")[1])
    return judged.select(
        "doc_id", "path", "start", "end", "value", "before", "after", "score", (F.col("score") > threshold).alias("is_secret")
    )
