"""Deduplication operators against brute force, on texts that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm.byte_dedup import remove_repeats
from ledgerlens.llm.embedding_dedup import near_duplicates
from ledgerlens.llm.interval_expansion import repeated_starts
from ledgerlens.llm.passage_dedup import dealt_suffixes, remove_passages
from ledgerlens.llm.shingle_join import group_visits, similar_documents


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, near copies, shared passages, blank and missing texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(rng.randint(20, 160))] for _ in range(12)]
    passage = [rng.choice(words) for _ in range(120)]
    rows = [" ".join(b) for b in base] + [" ".join(base[0]), " ".join(base[1] + ["end"]), " ".join(base[2][:10] + passage), " ".join(passage + base[3])]
    return list(enumerate([*rows, None, "", " \n\t", "one", "one", "a" * 900, "É é " * 150]))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in texts], "doc_id long, text string, kept string")


def test_passages_removed_after_their_first_document(spark, texts):
    owner, expected = {}, {}
    for i, text in texts:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 12):
            if owner.setdefault(tuple(words[k : k + 13]), i) != i:
                gone |= set(range(k, k + 13))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_passages(table(spark, texts)).collect()}
    assert found == expected


def test_frequent_phrase_does_not_fill_one_tree(spark):
    rng = random.Random(7)
    # A single phrase in many contexts, half of which a later document repeats.
    contexts = [" ".join([*(f"a{rng.random()}" for _ in range(9)), "as we all know", *(f"b{rng.random()}" for _ in range(9))]) for _ in range(200)]
    rows = table(spark, list(enumerate(contexts + contexts[:100])))
    trees = {}
    for row in dealt_suffixes(rows, most=50).collect():
        words = row.words.split(b" ")
        trees.setdefault(row.prefix, set()).update(tuple(words[i : i + 13]) for i in range(len(words) - 12))
    assert max(map(len, trees.values())) <= 50
    removed = {r.doc_id: r.n_removed for r in remove_passages(rows, most=50).collect()}
    assert removed == {i: 22 * (i >= 200) for i in range(300)}
    few = {r.doc_id: r.n_removed for r in remove_passages(rows, most=1).collect()}
    assert few == removed


def test_repeated_bytes_removed_everywhere(spark, texts):
    raw, expected = {i: (t or "").encode() for i, t in texts}, {}
    least = 400
    counts = Counter(t[k : k + least] for t in raw.values() for k in range(len(t) - least + 1))
    for i, t in raw.items():
        gone = {p for k in range(len(t) - least + 1) if counts[t[k : k + least]] > 1 for p in range(k, k + least)}
        expected[i] = (len(t), len(gone), bytes(b for p, b in enumerate(t) if p not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeats(table(spark, texts)).collect()}
    assert found == expected


def test_interval_expansion_equals_counting():
    rng = np.random.default_rng(3)
    for _ in range(60):
        text = np.append(rng.integers(1, 4, rng.integers(8, 150)), 0)
        least = int(rng.integers(2, 9))
        windows = [tuple(text[i : i + least]) for i in range(len(text) - least)]
        counts = Counter(windows)
        assert repeated_starts(text, least)[: len(windows)].tolist() == [counts[w] > 1 for w in windows]


def test_similar_sets_share_a_component(spark, texts):
    sets = {}
    for i, text in texts:
        words = (text or "").split()
        lowered = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        sets[i] = {tuple(lowered[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_members_meet_all_visitors_in_bounded_blocks(spark):
    members, visitors = range(70), range(70, 1000)
    asked = spark.createDataFrame([(i, 5, 5 if i in members else 6) for i in range(1000)] + [(1, 9, 5)], "doc_id long, group long, home long")
    cells = {}
    for row in group_visits(asked, most=50).collect():
        cells.setdefault((row.group, row.part, row.block), {})[row.doc_id] = row.member
    assert {group for group, _, _ in cells} == {5}
    assert max(map(len, cells.values())) <= 150
    met = {(a, b) for cell in cells.values() for a, member in cell.items() if member for b in cell}
    assert met == {(a, b) for a in members for b in [*members, *visitors]}


def test_embeddings_link_within_their_label_only(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(40 + i, (base[i] * 3 + 1e-3).tolist(), i % 2) for i in range(6)]
    rows += [(50, base[0].tolist(), 1), (51, None, 0), (52, [0.0] * 16, 0), (53, [float("nan")] * 16, 0), (54, base[0].tolist(), None), (55, base[1].tolist(), 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows)
    assert found[0] == (1, 0) and found[40] == (1, 0) and found[41] == (2, 1) and found[55] == (2, 1)
    assert all(found[i] == (0, i) for i in (20, 50, 51, 52, 53, 54))


def test_few_links_between_shards_are_all_found(spark):
    rng = np.random.default_rng(2)
    # Distant vectors around a common centre are hard to reach in a graph: near ones take all places among the links.
    base = rng.normal(size=256) + rng.normal(size=(3000, 256)) * np.geomspace(3, 0.3, 3000)[:, None]
    vectors = np.concatenate([base, base[:120] + rng.normal(size=(120, 256)) * 0.05]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(rows, shard_rows=1600).collect()}
    assert expected.sum() == 240
    assert found == {i: (expected[i], i - 3000 if i >= 3000 else i) for i in range(len(vectors))}


def test_empty_tables(spark):
    empty = table(spark, [])
    for operator in (remove_passages, remove_repeats, similar_documents):
        assert operator(empty).count() == 0
