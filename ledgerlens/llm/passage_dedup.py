"""Passages of many words that repeat across documents, found in suffix trees partitioned by prefix."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import covered, window_runs
from ledgerlens.llm.text_batches import WHITE_SPACE, RangeHash, column_bytes, text_slices, word_spans

WINDOW_WORDS = 13
#: Words of the prefix that deals suffixes to trees.
PREFIX_WORDS = 4
#: Windows of one prefix that a tree may hold in memory; prefixes of more are lengthened.
TREE_WINDOWS = 20_000


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = column_bytes(batch.column("text"))
    return data, *word_spans(data, offsets, WHITE_SPACE)


def dealt_suffixes(documents: DataFrame, window: int = WINDOW_WORDS, most: int = TREE_WINDOWS) -> DataFrame:
    """(prefix, doc_id, start, words): the suffixes of every tree, as long as their windows need.

    Suffixes are dealt to trees by a prefix of four words: of all prefixes
    inside a window, the one with the smallest hash, with the few words before it
    that the window can hold.  Prefixes that only one document has are dropped at
    once.  Where a prefix has more than ``most`` windows, it is lengthened to the
    whole window, so that each of its trees has a single node.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, first = _words(batch)
            runs = window_runs(RangeHash(data)(starts, ends), first, window, PREFIX_WORDS)
            doc_ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(runs.row))
            yield pa.RecordBatch.from_arrays([pa.array(runs.anchor), doc_ids, pa.array(runs.start.astype(np.int32)), pa.array(runs.count.astype(np.int32))], ["prefix", "doc_id", "start", "count"])

    rows = documents.select("doc_id", "text").where("doc_id is not null")
    dealt = rows.mapInArrow(deal, "prefix long, doc_id long, start int, count int")
    together = Window.partitionBy("prefix")
    shared = dealt.withColumn("low", F.min("doc_id").over(together)).withColumn("high", F.max("doc_id").over(together)).withColumn("windows", F.sum("count").over(together)).where("low < high")
    prefix = F.when(F.col("windows") <= most, F.col("prefix")).alias("prefix")  # null: to be lengthened
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.struct(prefix, "start", "count")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, first = _words(batch)
            text, columns = data.tobytes(), ([], [], [], [])
            for row, (doc_id, runs) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("runs").to_pylist())):
                for run in runs:
                    a = first[row] + run["start"]
                    b = a + run["count"] + window - 1
                    words = [text[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())]
                    if run["prefix"] is None:
                        pieces = [(i, b" ".join(words[i : i + window])) for i in range(run["count"])]
                        suffixes = [(int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "little", signed=True), doc_id, run["start"] + i, piece) for i, piece in pieces]
                    else:
                        suffixes = [(run["prefix"], doc_id, run["start"], b" ".join(words))]
                    for suffix in suffixes:
                        for column, value in zip(columns, suffix):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["prefix", "doc_id", "start", "words"])

    return rows.join(wanted, "doc_id").mapInArrow(cut, "prefix long, doc_id long, start int, words binary")


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS, most: int = TREE_WINDOWS) -> DataFrame:
    """(doc_id, start, end): words in windows that also start in a document with a smaller id.

    A tree is cut off at the depth of a window, where each node stands for one
    repeated passage; it takes the documents in ascending order, so a node that
    is already there belongs to a smaller id.
    """

    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, nodes = None, {}
        for batch in batches:
            found = ([], [], [])
            for own, doc_id, start, words in zip(*(c.to_pylist() for c in batch.columns)):
                if own != prefix:
                    prefix, nodes = own, {}
                split = words.split(b" ")
                for i in range(len(split) - window + 1):
                    if nodes.setdefault(tuple(split[i : i + window]), doc_id) != doc_id:
                        if found[0] and found[0][-1] == doc_id and found[1][-1] <= start + i <= found[2][-1]:
                            found[2][-1] = start + i + window
                        else:
                            for column, value in zip(found, (doc_id, start + i, start + i + window)):
                                column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "start", "end"])

    return dealt_suffixes(documents, window, most).repartition("prefix").sortWithinPartitions("prefix", "doc_id").mapInArrow(climb, "doc_id long, start int, end int")


def remove_passages(documents: DataFrame, window: int = WINDOW_WORDS, most: int = TREE_WINDOWS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row; ``kept`` are the other words joined by one space.

    Null texts have no words.  Rows with a null id are kept whole, and rows that
    repeat an id count as one document.
    """
    ranges = repeated_windows(documents, window, most).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, first = _words(batch)
            text, n_words, n_removed, kept = data.tobytes(), np.diff(first), [], []
            for row, ranges in enumerate(batch.column("ranges").to_pylist()):
                bounds = np.array([(r["start"], r["end"]) for r in ranges or ()], np.int64).reshape(-1, 2)
                gone = covered(n_words[row], *np.minimum(bounds, n_words[row]).T)
                own = first[row] + np.flatnonzero(~gone)
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join([text[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(n_words), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    # Both joins read the same rows dealt by id, so Spark shuffles the texts once.
    rows, whole = documents.select("doc_id", "text").where("doc_id is not null"), documents.select("doc_id", "text").where("doc_id is null")
    joined = rows.join(ranges, "doc_id", "left").unionByName(whole, allowMissingColumns=True)
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those removed as repeated passages, and a digest of the rest."""
    kept = remove_passages(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
