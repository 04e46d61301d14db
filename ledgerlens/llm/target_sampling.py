"""Draw the documents that read most like a target collection, by hashed n-gram importance weights."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import stored
from ledgerlens.llm.text_batches import text_slices

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The byte 0xFF never occurs in UTF-8, so between spaces it is a word that no text can hold.
BETWEEN_TEXTS = b" \xff "
CACHED_FEATURES = 1 << 18


class _Buckets(dict):
    """Feature -> crc32 modulo the number of buckets; emptied when it has grown large."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED_FEATURES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


def batch_features(texts: list[bytes | None], max_words: int, bucket_of: _Buckets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and (text, bucket) of every run of 1 to ``max_words`` consecutive words.

    All texts are joined with a separator word, one regex pass finds the words,
    and the separators' places then tell each run's text and mask the runs that
    reach into the next one.
    """
    words = WORD.findall(BETWEEN_TEXTS.join(t or b"" for t in texts).lower())
    separator = BETWEEN_TEXTS.strip()
    ends = np.append(np.flatnonzero(np.fromiter(map(separator.__eq__, words), bool, len(words))), len(words))
    owners, buckets = [], []
    for size in range(1, max_words + 1):
        runs = words if size == 1 else map(b" ".join, zip(*(words[k:] for k in range(size))))
        n = max(len(words) - size + 1, 0)
        bucket = np.fromiter(map(bucket_of.__getitem__, runs), np.int64, n)
        first = np.arange(n)
        owner = np.searchsorted(ends, first)
        inside = first + size <= ends[owner]
        owners.append(owner[inside])
        buckets.append(bucket[inside])
    return np.diff(ends, prepend=-1) - 1, np.concatenate(owners), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; only one number a bucket reaches the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            total += np.bincount(batch_features(part.column("text").cast(pa.large_binary()).to_pylist(), max_words, bucket_of)[2], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), float(len(source))
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight): each document's gains summed over its features."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = _Buckets(len(gains))
        for part in text_slices(batches):
            n_words, owner, bucket = batch_features(part.column("text").cast(pa.large_binary()).to_pylist(), max_words, bucket_of)
            n_features = np.bincount(owner, minlength=part.num_rows)
            # Sums of whole numbers far below 2**53 are exact in doubles.
            weight = np.bincount(owner, gains[bucket], part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def chance(doc_id: F.Column, seed: str) -> F.Column:
    """Gumbel noise in thousandths, fixed by the seed and the id (null: no characters)."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like_target(
    documents: DataFrame, target: DataFrame, *, max_words: int = 1, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: str = "2024"
) -> DataFrame:
    """Rank documents for a sample that follows the words of ``target`` (a table with a ``text`` column).

    A document's weight is the log ratio of its features' likelihood under the
    target and under all documents; adding Gumbel noise and taking the highest
    scores draws without replacement in proportion to the likelihood ratios.
    ``percent`` of the documents with ``least_words`` words or more are drawn,
    ties going to the smaller id.

    Returns one row per document: doc_id, n_words, n_features, weight, score and
    rank (null: not drawn).  Null and empty texts have no features and weight 0.
    Rows that share an id are scored each for itself with the same noise; null
    ids are drawn like others.  Other columns of the tables are ignored, and an
    empty table on either side counts as holding no features.
    """
    gains = bucket_gains(bucket_counts(documents, max_words, buckets), bucket_counts(target, max_words, buckets))
    scored = importance_weights(documents, gains, max_words).withColumn("score", F.col("weight") + chance(F.col("doc_id"), seed))
    scored = stored(scored.withColumn("may_rank", F.col("n_words") >= least_words), "weights")
    drawn = scored.where("may_rank").count() * percent // 100
    # Ranks come from one distributed sort: the rows of all earlier parts, then the place in the own part.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("may_rank"), F.desc("score"), F.asc("doc_id")]
    place = F.monotonically_increasing_id()
    sorted_rows = stored(
        scored.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")), "ranks"
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sorted_rows.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place") + 1
    ranked = sorted_rows.join(before, "part")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("may_rank") & (rank <= drawn), rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to read like the benchmark's texts."""
    documents, target = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return draw_like_target(documents, target).select("doc_id", "n_features", "weight", "score", "rank")
