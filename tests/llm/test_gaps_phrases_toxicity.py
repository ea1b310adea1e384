"""Fill-in-the-middle, collocations and toxicity against plain versions and made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewledger.llm import phrases
from brewledger.llm.fill_in_middle import draws, fill_in_middle, restored
from brewledger.llm.toxicity import fit_toxicity, score_toxicity

LONG = "né́e 日本 " * 20_000
TEXTS = [None, "", "x", "a\nb\r\n c", "text with <P> inside", "<", "tail <S", "M> head", "same", "same", LONG]


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [(i, t, "kept", 1) for i, t in enumerate(TEXTS * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, units int")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    return {r.doc_id: r for r in made.collect()}


def test_gap_examples_rebuild_every_text(rewritten):
    assert len(rewritten) == 5 * len(TEXTS)
    for i, row in rewritten.items():
        text = TEXTS[i % len(TEXTS)] or ""
        assert row.back == text and row.units == len(text)


def test_gap_examples_cut_where_the_digest_says(rewritten):
    for i, row in rewritten.items():
        text = TEXTS[i % len(TEXTS)] or ""
        one, other, keep, order = draws(f"1:{i}")
        low, high = sorted((one % (len(text) + 1), other % (len(text) + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if not text or "<P>" in text or keep % 100 >= 90:
            assert (row.form, row.output, row.prefix_units, row.middle_units) == ("plain", text, None, None)
        elif order % 100 < 20:
            assert (row.form, row.output) == ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert (row.form, row.output) == ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_gaps_can_respect_words(spark):
    docs = spark.createDataFrame([(i, "one two  three four ") for i in range(30)], "doc_id long, text string")
    for row in fill_in_middle(docs, unit=r"\S+\s*|\s+", plain_percent=0).collect():
        assert row.units == 4
        assert all(re.fullmatch(r"(\S+\s+)*", part) for part in re.split("<[PSM]>", row.output))


def plain_collocations(rows, least, longest):
    """Count every run of words one by one."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        seen = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        held = {
            p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= seen[p[i : i + k]]
        }
        kept = []
        for p, a in found.items():
            if p not in held:
                score, k = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept), 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3_000)  # cut into many blocks
    random.seed(5)
    vocabulary = ["a", "É", "É", "the", "THE", "of", "new", "york", "日本", "x y", "z"]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("de", ".,;"), ("en", "new york city hall tower\v" * 400)]
    for _ in range(300):
        text = "".join(random.choice(vocabulary) + random.choice(["  ", " ", "\t", " ", ", ", "\n"]) for _ in range(random.randint(1, 60)))
        rows.append((random.choice(["en", "de", None, "und"]), text))
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows + rows[-20:]], "lang string, text string, n int, phrase string")
    got = phrases.collocations(docs.repartition(5), least=20)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows + rows[-20:], 20, 5)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_toxicity_knows_unseen_misspellings(spark):
    """Mild made-up insults mark toxic texts; held-out ones are misspelled."""
    random.seed(1)
    plain = ["river", "garden", "window", "market", "yellow", "paper", "morning", "bread", "quiet", "travel"]

    def text(insult=None):
        words = random.choices(plain, k=40)
        return " ".join(words + ([insult] * 2 if insult else []))

    rows = [(i, text(random.choice(["nincompoop", "blockhead"]) if i % 3 == 0 else None), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5000, None)], "doc_id long, toxic int"))
    model = fit_toxicity(docs.drop("toxic"), labels)
    odd = [(0, text("nincompooop")), (1, text("BLOCKHEAAD")), (2, text()), (3, None), (4, ""), (5, "?!"), (6, text() * 30_000), (6, text())]
    scores = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [(r.doc_id, r.score >= 0.7) for r in sorted(scores)] == [(0, True), (1, True)] + [(i, False) for i in (2, 3, 4, 5, 6, 6)]


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert 0 <= score_toxicity(docs, fit_toxicity(docs, labels)).first().score <= 1
