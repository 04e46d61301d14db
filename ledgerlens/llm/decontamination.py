"""Benchmark decontamination: a prefix-filtered set join of item windows with documents."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text_batches import byte_table, lower_ascii, text_slices

WINDOW_WORDS = 10
#: Words of one shingle, the element of the sets that are joined.
SHINGLE_WORDS = 3
#: Benchmark windows that are sent to the tasks at once; more of them go in further passes over the documents.
WINDOWS_PER_PASS = 200_000
#: ASCII bytes that are no letters or digits (after lower-casing).
SEPARATORS = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_TO_WORDS = bytes(0x20 if SEPARATORS[b] else b for b in lower_ascii(np.arange(256, dtype=np.uint8)).tolist())
HITS = "doc_id long, text string, n_words long, items array<string>, spans array<struct<start:int,end:int>>"


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and everything beyond ASCII."""
    return text.translate(_TO_WORDS).split() if text else []


def shingles(window: tuple[bytes, ...]) -> list[tuple[bytes, ...]]:
    """The shingles of a window by position; a shorter window is one shingle."""
    size = min(SHINGLE_WORDS, len(window))
    return [window[i : i + size] for i in range(len(window) - size + 1)]


def item_windows(texts: Iterable[tuple[str, bytes | None]]) -> dict[tuple[bytes, ...], set[str]]:
    """Every window of ten words, or the whole of a shorter item, with the items that hold it."""
    windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in texts:
        own = words(text)
        for i in range(max(1, len(own) - WINDOW_WORDS + 1) if own else 0):
            windows[tuple(own[i : i + WINDOW_WORDS])].add(item)
    return windows


class PrefixIndex:
    """Windows filed under their rarest shingle.

    A document that contains a window contains all of the window's shingles, so
    it is enough to look for one, and the rarest leads to the fewest candidates.
    """

    def __init__(self, windows: Iterable[tuple[bytes, ...]], frequency: dict[tuple[bytes, ...], int]) -> None:
        self.filed: dict[tuple[bytes, ...], list[tuple[int, tuple[bytes, ...]]]] = defaultdict(list)
        for window in windows:
            own = shingles(window)
            at = min(range(len(own)), key=lambda i: (frequency.get(own[i], 0), own[i]))
            self.filed[own[at]].append((at, window))
        self.by_first: dict[bytes, set[int]] = defaultdict(set)
        for shingle in self.filed:
            self.by_first[shingle[0]].add(len(shingle))

    def find(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(start, window) of every occurrence in a document's words."""
        first = self.by_first
        for i in [i for i, word in enumerate(text) if word in first]:
            for size in first[text[i]]:
                for before, window in self.filed.get(tuple(text[i : i + size]), ()):
                    start = i - before
                    # The window has to lie inside the document, and all of its words must agree.
                    if start >= 0 and start + len(window) <= len(text) and tuple(text[start : start + len(window)]) == window:
                        yield start, window


def shingle_frequency(documents: DataFrame, wanted: set[tuple[bytes, ...]]) -> dict[tuple[bytes, ...], int]:
    """How often the wanted shingles occur in all documents."""
    firsts = {(s[0], len(s)) for s in wanted}
    sizes: dict[bytes, list[int]] = defaultdict(list)
    for word, size in sorted(firsts):
        sizes[word].append(size)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in text_slices(batches):
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                own = words(text)
                for i in [i for i, word in enumerate(own) if word in sizes]:
                    for size in sizes[own[i]]:
                        shingle = tuple(own[i : i + size])
                        if shingle in wanted:
                            found[b" ".join(shingle)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["shingle", "n"])

    counted = documents.select("text").mapInArrow(count, "shingle binary, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {tuple(bytes(r["shingle"]).split(b" ")): r["n"] for r in counted.toLocalIterator()}


def find_items(documents: DataFrame, items: DataFrame, windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """(doc_id, n_words, items, spans) for every row of ``documents``.

    ``items`` are the sorted ids, as text, of benchmark items with a window in
    the document, ``spans`` the covered word ranges without overlap.  A window is
    any ten consecutive words of an item, or all words of a shorter one.  Texts
    that are null or have no words match nothing.  Items are read in blocks of
    at most ``windows_per_pass`` windows, each matched against all documents.
    """
    return match_items(documents, items, windows_per_pass).drop("text")


def match_items(documents: DataFrame, items: DataFrame, windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """What ``find_items`` returns, with the text of every row."""
    blocks: list[dict] = [{}]
    for r in items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where("text is not null and item is not null").toLocalIterator():
        for window, own in item_windows([(r["item"], bytes(r["text"]))]).items():
            if len(blocks[-1]) >= windows_per_pass and window not in blocks[-1]:
                blocks.append({})
            blocks[-1].setdefault(window, set()).update(own)
    found = documents.select("doc_id", "text", *[F.expr(f"cast(array() as {kind}) {name}") for name, kind in (("items", "array<string>"), ("spans", "array<struct<start:int,end:int>>"))])
    for windows in blocks:
        found = _match(documents, found, windows)
    return found


def merged(spans: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges in order, with those joined that overlap or touch."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _match(documents: DataFrame, found: DataFrame, windows: dict[tuple[bytes, ...], set[str]]) -> DataFrame:
    """Add the matches of one block of windows to those of the blocks before."""
    wanted = {s for window in windows for s in shingles(window)}
    index = PrefixIndex(windows, shingle_frequency(documents, wanted) if wanted else {})

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n_words, all_items, all_spans = [], [], []
            for text, items, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("items").to_pylist(), batch.column("spans").to_pylist()):
                own = words(text)
                hits = set(index.find(own))
                n_words.append(len(own))
                all_items.append(sorted(set(items).union(*(windows[window] for _, window in hits))))
                all_spans.append(merged([(s["start"], s["end"]) for s in spans] + [(start, start + len(window)) for start, window in hits]))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("text"), pa.array(n_words, pa.int64()), pa.array(all_items, pa.list_(pa.string())), pa.array(all_spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in HITS.split(", ")])

    return found.mapInArrow(match, HITS)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, how many of them repeat benchmark text, and the items concerned."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = find_items(documents, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (n_hit > 0).alias("contaminated"))
