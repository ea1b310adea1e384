"""Exact and near-duplicate documents against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from brewledger.llm.components import connected_components
from brewledger.llm.exact import TextRegistry, exact_duplicates, keep_latest_copies
from brewledger.llm.simhash import block_masks, keep_one_of_each, near_duplicates, near_links, trie_self_join

ROWS = "doc_id long, text string, digest string, fingerprint int, file string"


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def _table(spark, texts):
    return spark.createDataFrame([(i, t, "input", 1, None) for i, t in texts], ROWS)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


ODD_TEXTS = [(1, "One Text"), (2, "one text"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "ONE TEXT"), (7, "ONE TEXT"), (9, "x" * 200_000)]


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(text, 1, 1)], ids=["sha256", "clashing digest"])
def test_exact_duplicates(spark, digest):
    found = exact_duplicates(_table(spark, ODD_TEXTS), **({"digest": digest} if digest else {})).collect()
    assert len(found) == len(ODD_TEXTS)
    groups = {}
    for i, text in ODD_TEXTS:
        groups.setdefault(_lower(text), []).append(i)
    of = {i: groups[_lower(text)] for i, text in ODD_TEXTS}
    for r in found:
        assert (r.keep_id, r.group_size, r.kept) == (max(of[r.doc_id]), len(of[r.doc_id]), r.doc_id == max(of[r.doc_id]))
        if not digest:
            assert r.digest == hashlib.sha256(_lower(dict(ODD_TEXTS)[r.doc_id]).encode()).hexdigest()


def test_kept_documents_are_unchanged(spark):
    kept = keep_latest_copies(_table(spark, ODD_TEXTS[:6])).orderBy("doc_id")
    assert [tuple(r) for r in kept.collect()] == [(i, t, "input", 1, None) for i, t in ODD_TEXTS[1:6] if i != 3]
    assert keep_latest_copies(_table(spark, [])).count() == 0


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    far = " ".join(f"word{i}" for i in range(50))
    rows = [(1, "a b"), (1, "c d"), (2, "A b"), (3, "e f"), (3, "e f"), (None, "g h"), (None, "g h"), (None, "a B"), (None, far), (4, None)]
    kept = keep_latest_copies(_table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "g h"), (0, far), (1, "c d"), (2, "A b"), (3, "e f"), (4, "")]

    near = [(5, far), (5, "other words"), (5, far + " "), (6, far.upper()), (7, "Other words"), (None, "no id"), (None, "no id"), (None, far), (8, None)]
    kept = keep_one_of_each(_table(spark, near)).collect()
    assert sorted((r.doc_id or 0, (r.text or "").strip()) for r in kept) == [(0, "no id"), (5, "other words"), (5, far), (8, "")]


def test_registry_remembers_earlier_additions(spark, scratch):
    registry = TextRegistry(spark, scratch + "/registry")
    schema = "doc_id long, digest string, file string"
    registry.add(spark.createDataFrame([(1, "a", "f1"), (5, "b", "f1")], schema))
    registry.add(spark.createDataFrame([(3, "a", "f2"), (2, "b", "f2")], schema))
    assert sorted(tuple(r) for r in registry.groups().collect()) == [("a", 3, "f2", 2), ("b", 5, "f1", 2)]


def test_trie_walk_matches_all_pairs():
    random = np.random.default_rng(3)
    for at_once in (7, 20_000):
        keys = random.integers(0, 2**64, 5, dtype="u8")[random.integers(0, 5, 150)]
        for _ in range(5):
            keys = keys ^ (np.uint64(1) << random.integers(0, 64, 150).astype("u8"))
        keys = np.unique(keys)
        near = [(i, j) for i in range(len(keys)) for j in range(i) if bin(int(keys[i] ^ keys[j])).count("1") <= 4]
        found = trie_self_join(keys, np.zeros(len(keys), int), 4, at_once)
        assert found.tolist() == list(_components(range(len(keys)), near).values())


def test_some_mask_is_untouched_by_few_errors():
    pick = random.Random(2)
    for _ in range(300):
        changed = sum(1 << bit for bit in pick.sample(range(64), 4))
        assert any(not changed & mask for mask in block_masks(4))


def test_large_sets_are_split_without_losing_links(spark):
    prints = [0b11 << i for i in range(0, 40, 3)] + [2**50 + 2**40, 2**60]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = [(a, b) for a in prints for b in prints if bin(a ^ b).count("1") <= 4]
    for split_above in (2, 20_000):
        links = [(r.a, r.b) for r in near_links(table, 4, split_above).collect()]
        assert _components(prints, links) == _components(prints, near)


def test_components_of_chains_and_stars(spark):
    pick = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(pick.randrange(200, 260), pick.randrange(200, 260)) for _ in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    assert found == _components(nodes, [e for e in edges if e[0] != e[1]])


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(1)
    base = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(120)) for _ in range(6)]
    texts = [(0, None), (1, ""), (2, "one"), (3, "One "), (4, " \n")]
    for i in range(60):
        words = pick.choice(base).split()
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = "changed"
        texts.append((10 + i, " \t".join(words)))
    texts.append((11, dict(texts)[11]))

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {i: fingerprint(t) for i, t in texts}
    near = [(a, b) for a in prints for b in prints if bin(prints[a] ^ prints[b]).count("1") <= 4]
    groups = _components(prints, near)
    found = near_duplicates(_table(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints
    }
    kept = {r.doc_id for r in keep_one_of_each(_table(spark, texts)).collect()}
    assert kept == set(groups.values())


def test_no_documents_have_no_near_duplicates(spark):
    assert near_duplicates(_table(spark, [])).count() == 0
