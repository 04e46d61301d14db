"""Stages of the corpus pipeline on documents whose ids are missing or repeat."""

from __future__ import annotations

import corpus_pipeline


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_secrets_are_masked_whatever_the_id(spark):
    # Credentials made up for the test.
    docs = table(spark, [(None, "key AKIAABCDEFGHIJKL", "a"), (1, "now AKIAABCDEFGHIJKL", "b"), (1, "a clean text that is longer", "c"), (2, None, "d")])
    found = {tuple(r) for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert found == {(None, "key [access]", "a"), (1, "now [access]", "b"), (1, "a clean text that is longer", "c"), (2, None, "d")}


def test_benchmark_passages_drop_their_own_rows_only(spark, scratch_dir):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, [(None, f"é {passage}", "a"), (1, f"{passage} end", "b"), (1, "clean", "c"), (None, "clean too", "d"), (2, None, "e")])
    found = {tuple(r) for r in corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()}
    assert found == {(1, "clean", "c"), (None, "clean too", "d"), (2, None, "e")}


CLASHING = "doc_id long, text string, score double, predicted int, `a.b` string, spans string, n_shingles int"


def test_stages_keep_clashing_columns(spark, scratch_dir):
    # Toxic words made up for the test; every second labelled document has one.
    kind, rude = "a calm walk along the river with old friends and bread", "you filthy gronkwad go away with your vile smorgle face"
    texts = [f"{rude if i % 2 else kind} number {i} {i * 7} {i * 13}" for i in range(60)]
    rows = [(i, t, 0.25, 7, "x", "s", 3) for i, t in enumerate(texts)] + [(None, None, 0.25, 7, "x", "s", 3), (None, f"{kind} too", 0.25, 7, "x", "s", 3)]
    docs = spark.createDataFrame(rows, CLASHING)
    spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, "no document holds these words")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert clean.schema == docs.schema
    assert {tuple(r) for r in clean.collect()} == {r for r in rows if r[0] is None or r[0] % 2 == 0}
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated, corpus_pipeline.mask_secrets):
        assert {tuple(r) for r in stage(spark, docs, scratch_dir).select(*[f"`{c}`" for c in docs.columns]).collect()} == set(rows)


def test_one_of_each_group_of_near_duplicates_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = table(spark, [(3, text, "a"), (5, text, "b"), (4, text + " end", "c"), (None, text, "d"), (9, "other words entirely here now", "e"), (10, None, "f")])
    assert {r["source"] for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {"a", "d", "e", "f"}


def test_run_packs_what_the_stages_keep(spark, scratch_dir):
    rows = [(i, f"document number {i} tells of river {i * 31} and hill {i * 17}", "s") for i in range(30)]
    table(spark, [*rows, (30, rows[0][1], "copy")]).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, rows[3][1])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in pieces} == set(range(30)) - {3}
    assert len({r["sequence_id"] for r in pieces}) == 1
