"""Toxic-text scores: a linear model over character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text_batches import text_slices

#: Character n-gram lengths and the number of hash buckets (a power of two) that they fall into.
NGRAMS = (4, 5, 6)
BUCKET_BITS = 18
#: At most so many labelled documents are used for fitting, chosen by a hash of their id.
TRAIN_ROWS = 10_000
#: The n-gram buckets with the most evidence for the toxic class that get a weight.
FEATURES = 2_048
#: Least log-count ratio of such a bucket; weaker ones are mostly chance and make the fit large.
LEAST_RATIO = 1.0
#: Text whose n-grams a task holds at once; they take some hundred times its size.
SLICE_BYTES = 1 << 20
THRESHOLD = 0.3
SMOOTHING = 0.5
RIDGE = 1e-3
STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """weights: one per n-gram bucket, the naive Bayes ratio already multiplied in."""

    weights: np.ndarray
    bias: float


def ngram_positions(texts: list[str | None], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every n-gram occurrence, or only of those whose bucket ``keep`` marks.

    Letters are lower-cased, and ASCII characters other than letters and digits
    count as one kind of gap, so that n-grams see where words begin and end.
    """
    lowered = [f" {t.lower()} " if t else "" for t in texts]
    ends = np.cumsum([len(t) for t in lowered])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4").copy()
    gap = (codes < 0x30) | ((codes > 0x39) & (codes < 0x61)) | ((codes > 0x7A) & (codes < 0xC0))
    codes[gap] = 0x20
    rows, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    hashed = codes * np.uint32(0x9E3779B1)
    for n in range(2, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1 :] * np.uint32(0xC2B2AE35)
        if n in NGRAMS:
            bucket = (hashed ^ (hashed >> np.uint32(16))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - BUCKET_BITS)
            at = np.arange(len(bucket)) if keep is None else np.flatnonzero(keep[bucket])
            row = np.searchsorted(ends, at, side="right")
            whole = at + n <= ends[row]
            rows.append(row[whole])
            buckets.append(bucket[at[whole]].astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for part in text_slices(batches, limit=SLICE_BYTES):
        for label, text in zip(part.column("toxic").to_pylist(), part.column("text").to_pylist()):
            present = np.zeros(1 << BUCKET_BITS, bool)
            present[ngram_positions([text])[1]] = True
            counts[label] += present
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["bucket", "clean", "toxic"])


def training_rows(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Texts and labels of at most ``train_rows`` labelled documents; rows without id, text or label don't count.

    Conflicting labels of one id count as toxic.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    )
    return documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def fit(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn the model; without any labelled text every score is 0.5, with one class only its share counts."""
    rows = training_rows(documents, labels, train_rows).checkpoint()
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean_rows, toxic_rows = totals.get(0, 0), totals.get(1, 0)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    bias = float(np.log((toxic_rows + SMOOTHING) / (clean_rows + SMOOTHING)))
    if not clean_rows or not toxic_rows:
        return ToxicityModel(weights, bias)
    ratio = F.log((F.col("toxic") + SMOOTHING) / (toxic_rows + 2 * SMOOTHING)) - F.log((F.col("clean") + SMOOTHING) / (clean_rows + 2 * SMOOTHING))
    features = (
        rows.mapInArrow(_count_buckets, "bucket long, clean long, toxic long")
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("ratio", ratio).where((F.col("toxic") >= 2) & (F.col("ratio") >= LEAST_RATIO))
        .orderBy(F.desc(F.col("toxic") * F.col("ratio")), "bucket").limit(FEATURES).select("bucket", "ratio").toPandas()
    )
    buckets, ratios = features["bucket"].to_numpy(np.int64), features["ratio"].to_numpy(float)
    keep = np.zeros(1 << BUCKET_BITS, bool)
    keep[buckets] = True

    def active(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            row, bucket = _distinct(*ngram_positions(part.column("text").to_pylist(), keep))
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bucket, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), lists], ["toxic", "buckets"])

    sample = rows.mapInArrow(active, "toxic int, buckets array<int>").toPandas()
    position = np.zeros(1 << BUCKET_BITS, np.int64)
    position[buckets] = np.arange(len(buckets))
    lengths = sample["buckets"].map(len).to_numpy(np.int64)
    columns = position[np.concatenate([np.zeros(0, np.int64), *sample["buckets"]]).astype(np.int64)]
    learned, bias = _logistic(np.repeat(np.arange(len(sample)), lengths), columns, ratios, sample["toxic"].to_numpy(float), bias)
    weights[buckets] = learned * ratios
    return ToxicityModel(weights, bias)


def _distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows * (1 << BUCKET_BITS) + buckets)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _logistic(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on scaled 0/1 features, by accelerated gradient steps."""
    n, values = len(labels), scale[columns]
    w = ahead = np.zeros(len(scale) + 1)
    w[-1] = bias
    per_row = np.bincount(rows, values**2, n)
    rate = 4.0 / (1.0 + per_row.mean() + per_row.max() / 10)
    for step in range(STEPS):
        margin = np.bincount(rows, values * ahead[columns], n) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(columns, values * error[rows], len(scale)), error.sum()) / n
        slope[:-1] += RIDGE * ahead[:-1]
        following = ahead - rate * slope
        ahead = following + step / (step + 3) * (following - w)
        w = following
    return w[:-1], float(w[-1])


def score(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from the threshold on); any earlier columns of these names go.

    Null and empty texts get the score of a text without any known n-gram.
    """
    weights, bias = model.weights, model.bias
    keep = weights != 0
    names = [c for c in documents.columns if c not in ("score", "predicted")]
    # The other columns travel as one, whatever their names are.
    others = F.struct(*[F.col(f"`{c}`") for c in names if c != "text"], F.lit(None).cast("string").alias("text"))
    rows = documents.select("text", others.alias("others"))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            rows, buckets = _distinct(*ngram_positions(part.column("text").to_pylist(), keep))
            margin = np.bincount(rows, weights[buckets], part.num_rows) + bias
            values = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            added = [pa.array(values), pa.array((values >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "score", "predicted"])

    schema = T.StructType([*rows.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    scored = rows.mapInArrow(rate, schema)
    return scored.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in names], "score", "predicted")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of ids that is never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of the held-out quarter."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).where(~held_out())
    scored = score(documents, fit(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
