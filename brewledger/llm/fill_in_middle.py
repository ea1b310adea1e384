"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.llm.rows import named

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
CHARACTER = "(?s:.)"


def draws(key: str) -> list[int]:
    """Four numbers of 32 bits that follow from `key` alone."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]


def cut_points(text: str, unit: regex.Pattern, one: int, other: int) -> tuple[int, int, int, int, int]:
    """Units in the text, then the lower and upper cut, in units and in characters.

    One match of the whole text keeps every repetition of the unit, about 100 bytes each;
    where they end gives both the number of units and the cuts.
    """
    match = unit.fullmatch(text)
    if match is None:
        raise ValueError("the unit's pattern does not cover the text")
    ends = [0, *match.ends(1)]
    low, high = sorted((one % len(ends), other % len(ends)))
    return len(ends) - 1, low, high, ends[low], ends[high]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    unit: str = CHARACTER,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    turn: int = 1,
) -> DataFrame:
    """Rewrite each whole text so that a model learns to fill a gap.

    Returns doc_id, `units` (in the text), `form`, `prefix_units`, `middle_units`
    and `output`.  The form is 'psm' (prefix, suffix, middle, each behind its mark),
    'spm' (suffix first) or 'plain': the text as it is, which `plain_percent` of the texts
    stay, and all that are empty or hold a mark.  Cuts and form depend on the id and `turn`
    alone, so a rerun agrees and another turn over the corpus cuts elsewhere.

    `unit` is the pattern of what is never cut: a character unless stated, or for example r"\\X"
    (with its accents) or r"\\S+\\s*|\\s+" (a word).  Null texts count as empty.  A
    repeated id cuts equal texts alike.
    """
    rows = docs.select(named(id_column).alias("doc_id"), named(text_column).cast("string").alias("text"))
    schema = "units long, form string, prefix_units long, middle_units long, output string"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = regex.compile(f"({unit})*")
        for batch in batches:
            made = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py() or ""
                one, other, keep, order = draws(f"{turn}:{doc_id.as_py()}")
                n, low, high, first, second = cut_points(text, whole, one, other)
                if not text or keep % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    made.append((n, PLAIN, None, None, text))
                    continue
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                if order % 100 < suffix_first_percent:
                    made.append((n, SPM, low, high - low, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle))
                else:
                    made.append((n, PSM, low, high - low, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*made), kinds)] if made else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], names=["doc_id", "units", "form", "prefix_units", "middle_units", "output"]
            )

    return rows.mapInArrow(rewrite, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def restored(output: Column, form: Column) -> Column:
    """The text that fill_in_middle rewrote, from its output and form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # an empty part comes first
    return (
        F.when(form == PSM, F.concat(part[1], part[3], part[2]))
        .when(form == SPM, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
