"""Importance sampling towards a target, against plain Python over the same made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from ledgerlens.llm.target_sampling import draw_like_target

SCHEMA = "doc_id long, text string"


def features(text, most):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def plain_draw(documents, target, most, buckets, percent, least):
    counts = []
    for rows in (documents, target):
        counts.append([0] * buckets)
        for _, text in rows:
            for f in features(text, most)[1]:
                counts[-1][zlib.crc32(f.encode()) % buckets] += 1
    (s, t), (s_all, t_all) = counts, map(sum, counts)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in documents:
        words, found = features(text, most)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("most,buckets", [(1, 10_000), (3, 500)])
def test_draw_equals_plain_python(spark, most, buckets):
    rng = random.Random(most)
    words = ["Apple", "ähre", "b2", "ÉTÉ", "the", "of", "x", "river", "don't", "日本 語"]
    texts = [rng.choice([" ", "\n", "-"]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)] + [None, "", "\x00 ...", "one"]
    documents = list(enumerate(texts))
    target = [(0, "The river of apple trees. " * 9), (1, None), (2, "ähre x")]
    found = draw_like_target(
        spark.createDataFrame([(*r, 1.5) for r in documents], SCHEMA + ", score double"), spark.createDataFrame(target, SCHEMA), max_words=most, buckets=buckets, percent=30, least_words=20
    )
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_draw(documents, target, most, buckets, 30, 20)


def test_empty_tables_and_repeated_ids(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    rows = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b"), (None, None)], SCHEMA)
    assert draw_like_target(nothing, rows).count() == 0
    found = draw_like_target(rows, nothing, least_words=1, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [r["n_words"] for r in found if r["rank"] is None] == [0]
