"""Long byte strings that occur more than once, found by interval expansion on a Burrows-Wheeler transform."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.interval_expansion import repeated_starts
from ledgerlens.llm.repeats import covered, window_runs
from ledgerlens.llm.scratch import stored
from ledgerlens.llm.text_batches import column_bytes, text_slices

LEAST_BYTES = 400
#: Bytes of the grams among which every string chooses its anchor; long enough to be rare in unrelated texts.
ANCHOR_BYTES = 64
#: Segments meet in buckets of whole anchors; so many for each shuffle partition.
BUCKETS_PER_PARTITION = 4
RUNS = "doc_id long, anchor long, start long, count int, h1 long, h2 long"


def repeated_ranges(documents: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """(doc_id, start, end): where strings of ``least`` bytes start that also start anywhere else.

    Every string chooses an anchor inside it by content, so equal strings choose
    equal anchors.  Neighbouring strings with one anchor form a segment.  Equal
    segments are counted by digest.  Only of anchors with different segments one
    copy of each goes to the transform, which finds the strings they share.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = column_bytes(batch.column("text"))
            runs, text = window_runs(data, offsets, least, ANCHOR_BYTES), data.tobytes()
            begin = offsets[runs.row] + runs.start
            digests = b"".join([hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), (begin + runs.count + least - 1).tolist())])
            h1, h2 = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            doc_ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(runs.row))
            arrays = [doc_ids, *map(pa.array, (runs.anchor, runs.start, runs.count.astype(np.int32), h1.copy(), h2.copy()))]
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in RUNS.split(", ")])

    rows = documents.select("doc_id", "text").where("doc_id is not null")
    segments, same = stored(rows.mapInArrow(cut, RUNS), "segments"), ["anchor", "h1", "h2"]
    classes = segments.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "count")).alias("first"))
    anchors = classes.groupBy("anchor").agg(F.count("*").alias("classes"), F.sum("copies").alias("places")).where("places > 1")
    classes = stored(classes.join(anchors, "anchor"), "segment-classes")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("first.count").alias("end")))
    copied = classes.where("copies > 1").select(*same, whole.alias("ranges"))

    # A copied segment needs no search itself, but others may share strings with it.
    asked = classes.where("classes > 1").select(*same, "copies", "first.*").groupBy("doc_id").agg(F.collect_list(F.struct(*same, "copies", "start", "count")).alias("asked"))
    buckets = BUCKETS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = ([], [], [], [], [], [])
            for text, asked in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("asked").to_pylist()):
                for s in asked:
                    own = text[s["start"] : s["start"] + s["count"] + least - 1]
                    for column, value in zip(columns, (s["anchor"] % buckets, s["anchor"], s["h1"], s["h2"], s["copies"], own)):
                        column.append(value)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", *same, "copies", "bytes"])

    texts = rows.join(asked, "doc_id").mapInArrow(load, "bucket int, anchor long, h1 long, h2 long, copies long, bytes binary")

    def expand(table: pa.Table) -> pa.Table:
        parts = [np.append(np.frombuffer(b, np.uint8).astype(np.uint16) + 1, 0).astype(np.uint16) for b in table.column("bytes").to_pylist()]
        repeated, at, ranges = repeated_starts(np.concatenate(parts), least), 0, []
        for part, copies in zip(parts, table.column("copies").to_pylist()):
            own = np.zeros(len(part) - least + 2, bool)
            own[1:-1] = repeated[at : at + len(part) - least] & (copies == 1)
            edges = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2)
            ranges.append([{"start": a, "end": b} for a, b in edges.tolist()])
            at += len(part)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return table.select(same).append_column("ranges", pa.array(ranges, kind))

    shared = texts.groupBy("bucket").applyInArrow(expand, "anchor long, h1 long, h2 long, ranges array<struct<start:int,end:int>>").where(F.size("ranges") > 0)
    found = segments.join(copied.unionByName(shared), same).select("doc_id", "start", F.explode("ranges").alias("range"))
    return found.select("doc_id", (F.col("start") + F.col("range.start")).alias("start"), (F.col("start") + F.col("range.end")).alias("end"))


def remove_repeats(documents: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` are the bytes in no repeated string.

    All places of a repeated string lose it, the first one too.  Null texts are
    empty.  Rows with a null id are kept whole; ids should not repeat.
    """
    ranges = repeated_ranges(documents, least).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = column_bytes(batch.column("text"))
            sizes, removed, spans, kept = np.diff(offsets), [], [], []
            for row, ranges in enumerate(batch.column("ranges").to_pylist()):
                own = data[offsets[row] : offsets[row + 1]]
                if ranges:
                    bounds = np.array([(r["start"], r["end"] + least - 1) for r in ranges], np.int64)
                    gone = covered(len(own), *np.minimum(bounds, len(own)).T)
                    removed.append(int(gone.sum()))
                    spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
                    own = own[~gone]
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(own.tobytes())
            arrays = [batch.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Both joins read the same rows dealt by id, so Spark shuffles the texts once.
    rows, whole = documents.select("doc_id", "text").where("doc_id is not null"), documents.select("doc_id", "text").where("doc_id is null")
    joined = rows.join(ranges, "doc_id", "left").unionByName(whole, allowMissingColumns=True)
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its bytes, those in repeated strings of 400 bytes, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
