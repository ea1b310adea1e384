"""Mixing reaches its targets on a steady schedule; shards are equal and gapless."""

from collections import Counter, defaultdict
from glob import glob

import pytest
from pyspark.sql import functions as F

from brewledger.llm import mixing
from brewledger.llm.mixing import mix_sources, mixed_documents, share_targets
from brewledger.llm.sharding import shard_by_bytes, write_shards

ROWS = "doc_id long, text string, source string, shard string, words string"


def _documents(spark):
    rows = [(i, "word " * (i % 40), "hot" if i % 3 else f"s{i % 4}", "input", None) for i in range(600)]
    rows += [(600, None, None, None, None), (601, " lead ing\n spaces ", None, "a", "b"), (5, "word " * 5, "hot", "again", None)]
    return rows, spark.createDataFrame(rows, ROWS)


def test_excess_over_a_cap_is_shared_again():
    assert share_targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert share_targets([10, 1000], [5, 1], 1.5, 2) == pytest.approx([20, 1495])
    assert share_targets([], [], 1.5, 2) == [] and share_targets([0, 0], [1, 1], 1.5, 2) == [0, 0]


def test_mix_reaches_every_target(spark):
    rows, docs = _documents(spark)
    mix = mix_sources(docs, block_words=16).collect()
    taken, targets, times = Counter(), {}, Counter()
    for r in mix:
        taken[r.source] += r.words
        targets[r.source] = r.target
        times[r.doc_id] += r.words
        assert 0 <= r.words <= r.size and (r.position is None) == (r.words == 0)
    assert {r.doc_id for r in mix} == {r[0] for r in rows}
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    # Any long stretch of the schedule holds each source in proportion.
    hot = sorted(r.position for r in mix if r.source == "hot" and r.words)
    end = max(r.position for r in mix if r.words)
    assert abs(sum(p < end / 2 for p in hot) / len(hot) - 0.5) < 0.1
    again = {(r.doc_id, r.pass_no, r.shard): (r.words, r.position) for r in mix_sources(docs, block_words=16).collect()}
    assert again == {(r.doc_id, r.pass_no, r.shard): (r.words, r.position) for r in mix}


def test_mixed_documents_hold_the_words_taken(spark):
    _, docs = _documents(spark)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = Counter()
    for r in mixed.collect():
        found[r.doc_id] += len(r.text.split())
    planned = Counter()
    for r in mix_sources(docs).collect():
        planned[r.doc_id] += r["words"]
    assert found == +planned
    assert mixed_documents(docs.limit(0)).count() == 0


def test_schedule_decides_what_the_mix_takes(spark, monkeypatch):
    _, docs = _documents(spark)
    whole = mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda *given: whole(*given).where("turn_no < 3"))
    taken = Counter()
    for r in mix_sources(docs, block_words=16).collect():
        taken[r.source] += r["words"]
    assert taken["hot"] == 3 * 16 and max(taken.values()) == 3 * 16


def test_every_source_gets_its_slots(spark):
    wanted = {"a": 1, "b": 700, "c": 2, "d": 0, "e": 90}
    slots = mixing.schedule(spark, list(wanted.items())).collect()
    assert Counter(r.group for r in slots) == +Counter(wanted)
    assert len({r.slot for r in slots}) == len(slots)


def test_mixed_documents_keep_the_order_of_the_schedule(spark, scratch):
    docs = spark.range(900).selectExpr("id doc_id", "repeat('word ', 20) text", "if(id % 3 = 0, 'a', 'b') source")
    positions = {}
    for r in mix_sources(docs, block_words=16).where("words > 0").collect():
        positions.setdefault(r.doc_id, set()).add(r.position)
    mixed_documents(docs, block_words=16).write.parquet(scratch + "/mix")
    reached = 0
    for file in sorted(glob(scratch + "/mix/part-*")):
        for r in spark.read.parquet(file).collect():
            reached = min(p for p in positions[r.doc_id] if p >= reached)
    assert reached == max(max(p) for p in positions.values())


def test_shards_are_equal_and_gapless(spark):
    rows, docs = _documents(spark)
    placed = shard_by_bytes(docs, shards=7).collect()
    assert len(placed) == len(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        assert r.size == len((r.text or "").encode()) + 8
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 2 * (40 * 5 + 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_text_may_fill_several_shards(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    sizes = [r["count"] for r in shard_by_bytes(docs, shards=4).groupBy("shard").count().collect()]
    assert sorted(sizes) == [250] * 4


def test_few_or_no_rows_still_shard(spark):
    _, docs = _documents(spark)
    assert shard_by_bytes(docs.limit(0)).count() == 0
    assert shard_by_bytes(docs.limit(2), shards=24).count() == 2


def test_written_shards_read_back(spark, scratch):
    _, docs = _documents(spark)
    write_shards(docs, scratch + "/shards", shards=3)
    assert spark.read.parquet(scratch + "/shards/shard=1").count() > 0
    assert spark.read.parquet(scratch + "/shards").count() == docs.count()
