"""Clean a document corpus and pack it for training, in five stages.

Each stage takes the documents that its predecessor kept; the last returns the
packed pieces.  ``run`` writes every stage's result and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, packing, secret_scan, shingle_join, toxicity
from ledgerlens.llm.scratch import new_folder

#: Near duplicates: five-word shingles, and sets that are 80 percent alike.
NEAR_SHINGLE_WORDS, NEAR_PERCENT = 5, 80


def packed(docs: DataFrame, *apart: str) -> DataFrame:
    """The texts with the row's columns as one, except those set ``apart``, so that no column's name can clash."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in apart]).alias("row"))


def unpacked(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of packed rows in their order, with the given text."""
    return rows.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject; each row is judged by its text.

    Where the labels teach no sign of toxic text, nothing is rejected.
    """
    model = toxicity.fit(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    if not model.weights.any():
        return docs
    scored = toxicity.score(packed(docs, "text"), model)
    return unpacked(scored.where("predicted = 0"), docs.columns, F.col("text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Rows without an id stay; rows that share one stay or go together.
    """
    groups = shingle_join.similar_documents(docs, NEAR_SHINGLE_WORDS, NEAR_PERCENT)
    later = groups.where("component_id < doc_id").select(F.col("doc_id").alias("later")).distinct()
    return docs.join(later, docs["doc_id"] == later["later"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item; the text decides, so ids may be missing or repeat."""
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    found = decontamination.match_items(docs, items).where(F.size("spans") > 0).select(secret_scan.content_address(F.col("text")).alias("address")).distinct()
    return docs.join(found, secret_scan.content_address(docs["text"]) == found["address"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by its kind in brackets; ids may be missing or repeat."""
    located, _ = secret_scan.scan_versions(packed(docs))
    return unpacked(located, docs.columns, secret_scan.masked(F.col("row").getField("text"), F.col("spans")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
