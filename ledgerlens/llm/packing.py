"""Pack documents into training sequences: large pieces are matched in pairs, small ones fill the gaps best-fit."""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.pre_tokens import text_ids
from ledgerlens.llm.scratch import stored
from ledgerlens.llm.text_batches import text_slices

CAPACITY = 2048
END_ID = 0

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, place long"


class _Gaps:
    """Open sequences as runs of neighbours with one gap: gap -> [(first sequence, count)]."""

    def __init__(self) -> None:
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: list[int] = []

    def add(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in self.runs:
                bisect.insort(self.sizes, gap)
            self.runs[gap].append((first, count))

    def take(self, length: int, wanted: int) -> tuple[int, int, int] | None:
        """(gap, first sequence, count) of up to ``wanted`` sequences with the tightest gap that fits."""
        at = bisect.bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        first, count = self.runs[gap].pop()
        if count > wanted:
            self.runs[gap].append((first + wanted, count - wanted))
        elif not self.runs[gap]:
            del self.runs[gap], self.sizes[at]
        return gap, first, min(count, wanted)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces, known by length only: rows (length, first rank, count, first sequence, offset).

    Pieces of one length are alike, so whole runs of them are placed at once and
    the work depends on the number of lengths, not of pieces.  Pieces above a
    third of the capacity go first, longest first: each joins the fullest
    sequence that holds one such piece and has room, so a sequence gets two at
    most.  Smaller pieces then go, longest first, into the tightest gap; what
    fits nowhere opens sequences.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    single, gaps, opened = _Gaps(), _Gaps(), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        large = 3 * length > capacity
        while left:
            found = (single if large else gaps).take(length, left)
            if found:
                gap, first, count = found
                placed.append((length, rank, count, first, capacity - gap))
                gaps.add(gap - length, first, count)
                rank, left = rank + count, left - count
                continue
            each = min(2 if large else capacity // length, capacity // length)
            full, rest = divmod(left, each)
            for size, sequences in ((each, full), (rest, 1 if rest else 0)):
                if sequences:
                    for k in range(size):
                        placed.append((length, rank, sequences, opened, k * length))
                        rank += sequences
                    (single if large and size == 1 else gaps).add(capacity - size * length, opened, sequences)
                    opened += sequences
            left = 0
        following = max((x for x in counts if x < length), default=0)
        if large and 3 * following <= capacity:
            for gap, runs in single.runs.items():
                for first, count in runs:
                    gaps.add(gap, first, count)
    return placed


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; a null text is empty and still has its end id.

    ``part`` and ``place`` number the pieces of each length within a task.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_ids(tokenizer_file), TaskContext.get().partitionId()
        end, seen = np.array([end_id], "<u4").tobytes(), defaultdict(int)
        for batch in text_slices(batches):
            encoded, first = encoder.encode(batch.column("text"))
            raw, bounds, rows = encoded.astype("<u4").tobytes(), (4 * first).tolist(), []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                ids = raw[a:b] + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


PIECE_NAMES = [c.split()[0] for c in PIECES.split(", ")]
PIECE_TYPES = [{"long": pa.int64(), "int": pa.int32()}[c.split()[1]] for c in PIECES.split(", ")]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` must be a stored table, since it is read for the counts by length
    and again for the result.  Only the counts per length (at most ``capacity``
    of them) and the plan made from them reach the driver.
    """
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 44 | plan[:, 1]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = np.searchsorted(keys, length.astype(np.int64) << 44 | rank, side="right") - 1
            added = [pa.array(plan[row, 3] + rank - plan[row, 1]), pa.array(plan[row, 4])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("place") + F.col("before"))
    return ranked.mapInArrow(locate, T.StructType([*ranked.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize, cut and pack; returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    packed = pack(stored(cut_pieces(documents, tokenizer_file, capacity, end_id), "pieces"), capacity)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
