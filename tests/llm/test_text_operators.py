"""Filters, token counts, token files and packing, on rows that the tests make up."""

from __future__ import annotations

import os
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.decontamination import find_items
from ledgerlens.llm.packing import pack_documents, plan_sequences
from ledgerlens.llm.secret_scan import masked, scan_versions, spans_text
from ledgerlens.llm.token_codec import decode_blocks, encode_blocks
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.llm.toxicity import fit, score

TEXTS = ["Hello  world,\n\n it's  fine ", None, "", "a \n \n b\tc", "<|endoftext|> x <|startoftext|>", "naïve Ünïcode  text   end", "word " * 3000, "a"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def encoded(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for most_common in (1, 10, 1000):
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, TEXTS), path, most_common).collect()}
        assert found == {i: (len((TEXTS[i] or "").encode()), len(ids)) for i, ids in enumerate(encoded("word_bpe_49k.json"))}
    assert count_tokens(documents(spark, TEXTS).limit(0), path).count() == 0


def test_token_files_round_trip(spark, scratch_dir):
    write_token_files(documents(spark, TEXTS), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{scratch_dir}/ids")
    start = 0
    for row, ids in zip(sorted(read_token_files(spark, f"{scratch_dir}/ids").collect()), encoded("byte_bpe_50k.json")):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, [*ids, 2])
        start += len(ids) + 1


def test_blocks_round_trip_and_refuse_damage():
    rng = np.random.default_rng(0)
    for ids in (np.array([7]), np.repeat(9, 5000), rng.integers(0, 60000, 3000), np.tile(rng.integers(0, 99, 50), 100)):
        assert (decode_blocks(encode_blocks(ids)) == ids).all()
    blocks = encode_blocks(rng.integers(0, 500, 3000))
    damaged = bytearray(blocks[1])
    damaged[40] ^= 255
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([blocks[0], bytes(damaged), *blocks[2:]])


def test_blocks_of_several_calls_are_read_together_and_none_may_be_missing():
    rng = np.random.default_rng(1)
    parts = [rng.zipf(1.3, n) % 50000 for n in (5000, 1, 70000)]
    blocks = [block for part in parts for block in encode_blocks(part)]
    assert (decode_blocks(blocks) == np.concatenate(parts)).all()
    with pytest.raises(ValueError, match="incomplete"):
        decode_blocks(blocks[:-1])


def test_coding_takes_little_more_time_than_general_compression():
    ids = np.random.default_rng(2).zipf(1.2, 1 << 20) % 50000
    started = time.process_time()
    zlib.compress(ids.astype("<u4").tobytes(), 6)
    compressed = time.process_time()
    assert (decode_blocks(encode_blocks(ids)) == ids).all()
    assert time.process_time() - compressed < 4 * (compressed - started)


def test_packing_keeps_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(documents(spark, TEXTS), path).collect()
    ids = [[*own, 0] for own in encoded("word_bpe_49k.json")]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(own.tobytes()) == r.ids_crc32 and r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sum(r.length for r in rows) == sum(map(len, ids)) and max(ends.values()) <= 2048


def test_plan_is_near_the_least_number_of_sequences():
    rng = np.random.default_rng(2)
    counts = {int(n): int(c) for n, c in zip(*np.unique(rng.integers(1, 2049, 5000), return_counts=True))}
    plan = plan_sequences(counts)
    used = max(first + count for _, _, count, first, _ in plan)
    assert sum(count for _, _, count, _, _ in plan) == 5000
    assert used <= 1.05 * sum(n * c for n, c in counts.items()) / 2048


def test_secrets_are_found_once_per_content_and_masked(spark):
    # Credentials made up for the test.
    text = "é token = abcdefgh1 and AKIAABCDEFGHIJKL, PASSWORD:short"
    rows = documents(spark, [text, text, None, "nothing"])
    found, ledger = scan_versions(rows)
    spans = {r.doc_id: r.text for r in found.select("doc_id", spans_text(found.spans).alias("text")).collect()}
    assert spans == {0: "assign:2:19,access:24:40", 1: "assign:2:19,access:24:40", 2: "", 3: ""}
    assert ledger.count() == 3
    again, fresh = scan_versions(rows, ledger.checkpoint())
    assert fresh.count() == 0 and again.where("size(spans) = 2").count() == 2
    joined = rows.join(found, "doc_id").where("doc_id = 0")
    assert joined.select(masked(joined.text, joined.spans)).first()[0] == "é [assign] and [access], PASSWORD:short"


def test_benchmark_windows_in_any_number_of_passes(spark):
    item = " ".join(f"q{i}" for i in range(14))
    rows = documents(spark, [f"x {item.upper()} y", "q0 q1 q2", None, "tiny, item!", ""])
    items = spark.createDataFrame([(1, item), (2, "Tiny item"), (3, None), (4, "--")], "item_id long, text string")
    for per_pass in (1, 1000):
        found = {r.doc_id: (r.n_words, r.items, [tuple(s) for s in r.spans]) for r in find_items(rows, items, per_pass).collect()}
        assert found == {0: (16, ["1"], [(1, 15)]), 1: (3, [], []), 2: (0, [], []), 3: (2, ["2"], [(0, 2)]), 4: (0, [], [])}


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(4)
    words = ["river", "garden", "window", "letter", "summer", "bridge"]
    texts = [" ".join(rng.choice(words, 30)) + (" grumblefoot" if i % 4 == 0 else "") for i in range(400)]
    rows = documents(spark, [*texts, None, ""]).selectExpr("*", "1 as score", "2 as `a.b`")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in score(rows, fit(rows, labels)).collect()}
    assert all(found[i] == int(i % 4 == 0) for i in range(400)) and found[400] == found[401] == 0
