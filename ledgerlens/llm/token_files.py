"""Token-id files: documents in id order as compressed, checksummed blocks, and their reader."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import new_folder
from ledgerlens.llm.text_batches import text_slices
from ledgerlens.llm.token_codec import BLOCK_IDS, LANES, decode_blocks, encode_blocks
from ledgerlens.llm.word_ids import word_ids

END_ID = 2
#: A segment, one row of the file, ends with the first document that reaches so many ids.
SEGMENT_IDS = LANES * BLOCK_IDS
SEGMENTS = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
SEGMENT_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text (null: empty), append ``end_id``, and write the ids in ascending doc_id order.

    The files are Parquet rows of segments: (part, segment) give their order, and
    each holds whole documents with their ids and lengths, and the coded blocks.
    Rows with a null id come first.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file)
        part, segment, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            row = (part, segment, size, doc_ids, [len(t) for t in texts], encode_blocks(np.concatenate(texts)))
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, SEGMENT_TYPES)], [c.split()[0] for c in SEGMENTS.split(", ")])

        for batch in text_slices(batches):
            ids, edges = encoder.encode(batch.column("text"))
            ids, edges = np.insert(ids, edges[1:], end_id), edges + np.arange(len(edges))
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), edges[:-1].tolist(), edges[1:].tolist()):
                doc_ids.append(doc_id)
                texts.append(ids[start:end])
                size += end - start
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, texts, segment, size = [], [], segment + 1, 0
        if texts:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document; ``ids`` are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it.  A damaged block fails the read.
    """
    return _read(spark, path, "ids binary", [pa.binary()], lambda ids: (ids,))


def _read(spark: SparkSession, path: str, columns: str, types: list[pa.DataType], summary) -> DataFrame:
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                ids = decode_blocks(one["blocks"])
                ends = np.cumsum(one["lengths"])
                for first in range(0, len(ends), 1000):
                    some = slice(first, first + 1000)
                    own = [summary(ids[e - n : e].tobytes()) for e, n in zip(ends[some].tolist(), one["lengths"][some])]
                    starts = [one["start"] + e - n for e, n in zip(ends[some].tolist(), one["lengths"][some])]
                    arrays = [pa.array(c, t) for c, t in zip(zip(*own), types)]
                    yield pa.RecordBatch.from_arrays([pa.array(one["doc_ids"][some], pa.int64()), pa.array(starts, pa.int64()), *arrays], ["doc_id", "start", *[c.split()[0] for c in columns.split(", ")]])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # Running sums in two steps: over the parts, of which there are few, and inside each part.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = totals.select("part", F.coalesce(F.sum("n_ids").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("segment")), F.lit(0))
    starts = segments.select("part", "segment", inside.alias("inside")).join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("inside")).alias("start"))
    return segments.join(starts, ["part", "segment"]).select("start", "doc_ids", "lengths", "blocks").mapInArrow(documents, f"doc_id long, start long, {columns}")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and report each document's place and checksum."""
    path = new_folder(spark, "token-ids")
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    write_token_files(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return _read(spark, path, "n_tokens long, ids_crc32 long", [pa.int64(), pa.int64()], lambda ids: (len(ids) // 4, zlib.crc32(ids)))
