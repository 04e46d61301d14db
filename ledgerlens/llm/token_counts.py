"""Token counts per document from the piece counts of distinct pre-tokens."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.pre_tokens import PreTokens, text_ids
from ledgerlens.llm.scratch import stored
from ledgerlens.llm.text_batches import text_slices

TOKEN_LIMIT = 2048
#: A pre-token is common if it makes up one in so many of all, so there are no more than this.
COMMON = 1_000_000
#: Rows whose pre-tokens are looked up together.
ROWS_AT_ONCE = 200_000

#: A document's own row has no word, and its common pre-tokens' pieces as n; the others have a word and its frequency.
FREQUENCIES = pa.schema([("key", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("word", pa.string()), ("n", pa.int64())])


def common_pieces(documents: DataFrame, tokenizer_file: str, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """(hashes in order, piece counts) of the common pre-tokens, ``most`` at most.

    Pre-tokens that no slice of the texts has twice are not counted; they are rare.
    """

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = PreTokens(batch.column("text"))
            _, examples, n = np.unique(found.hashes(), return_index=True, return_counts=True)
            words = [None, *found.texts(examples[n > 1])]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.append(n.sum(), n[n > 1]), pa.int64())], ["word", "n"])

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_pieces = text_ids(tokenizer_file).count(batch.column("word"))
            hashes = PreTokens(batch.column("word")).hashes()
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n_pieces)], ["hash", "pieces"])

    counts = stored(documents.select("text").mapInArrow(repeated, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "pre-tokens")
    total = counts.where("word is null").first()
    common = counts.where(F.col("word").isNotNull() & (F.col("n") * most >= (total.n if total else 0)))
    table = common.select("word").mapInArrow(pieces, "hash long, pieces long").toArrow()
    hashes = table.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table.column("pieces").to_numpy()[order]


def count_tokens(documents: DataFrame, tokenizer_file: str, most_common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents``; null and empty texts have 0 of both.

    Every task knows the piece counts of the common pre-tokens.  The frequencies
    of the others go to the task that owns the pre-token and encodes it once; none
    of them has enough rows to burden one task.  Repeated or null ids keep one row
    for each row given.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_pieces(documents, tokenizer_file, most_common))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, pieces = (np.append(a, a.dtype.type(0)) for a in common.value)
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            found, size = PreTokens(batch.column("text")), batch.num_rows
            distinct, examples, which = np.unique(found.hashes(), return_index=True, return_inverse=True)
            at = np.searchsorted(hashes[:-1], distinct)
            known = (hashes[at] == distinct) & (at < len(hashes) - 1)
            sums = np.append(0, np.cumsum(np.where(known, pieces[at], 0)[which]))[found.first]
            rare = np.flatnonzero(~known[which])
            docs = np.searchsorted(found.first, rare, side="right") - 1
            pairs, n = np.unique(which[rare] * size + docs, return_counts=True)
            word, doc = np.divmod(pairs, size)
            needed, listed = np.unique(word, return_inverse=True)
            rows, none = row + np.arange(size), pa.nulls(len(pairs), pa.int64())
            words = pa.array(found.texts(examples[needed]), pa.string()).take(pa.array(listed))
            own = [pa.array(rows), pa.array(rows), batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(found.offsets)), pa.nulls(size, pa.string()), pa.array(np.diff(sums))]
            yield pa.RecordBatch.from_arrays(own, schema=FREQUENCIES)
            yield pa.RecordBatch.from_arrays([pa.array(distinct[word].view(np.int64)), pa.array(row + doc), none, none, words, pa.array(n)], schema=FREQUENCIES)
            row += size

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _joined(batches):
            n_pieces = text_ids(tokenizer_file).count(table.column("word"))
            own = table.column("word").is_null().to_numpy(zero_copy_only=False)
            n_tokens = table.column("n").to_numpy() * np.where(own, 1, n_pieces)
            yield pa.RecordBatch.from_arrays([*(table.column(c) for c in ("row", "doc_id", "n_bytes")), pa.array(n_tokens)], ["row", "doc_id", "n_bytes", "n_tokens"])

    frequencies = documents.select("doc_id", "text").mapInArrow(split, "key long, row long, doc_id long, n_bytes long, word string, n long")
    parts = frequencies.repartition("key").mapInArrow(count, "row long, doc_id long, n_bytes long, n_tokens long")
    return parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")).drop("row")


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches into ones of about ``ROWS_AT_ONCE`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context of 2048 tokens."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    counts = count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
