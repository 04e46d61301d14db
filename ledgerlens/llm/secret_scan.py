"""Secret scans over a ledger of text contents, with SQL functions only."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names the rules below; a change of any rule needs a new version, which rescans every content.
RULE_VERSION = "1"
#: Per kind: pattern, the group whose length counts, and the least length.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
LEDGER_COLUMNS = "content string, rule_version string, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, kind: str) -> Column:
    """Matches of one rule as (start, rank, kind, end) in code points.

    The pieces between the matches and the matches themselves alternate, so
    running lengths of both give the positions.
    """
    pattern, group, least = RULES[kind]
    rank = list(RULES).index(kind)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), F.transform(found, F.length).alias("size"), F.transform(judged, F.length).alias("judged"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (start + step["size"]).alias("end"))
        kept = F.when(step["judged"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + step["size"]).alias("at"), kept.alias("spans"))

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def scan_contents(contents: DataFrame, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows (content, rule_version, spans) of distinct (content, text) rows."""
    spans = F.array_sort(F.concat(*[_spans(F.col("text"), kind) for kind in RULES]))
    return contents.select("content", F.lit(rule_version).alias("rule_version"), spans.alias("spans"))


def content_address(text: Column) -> Column:
    """SHA-256 of the text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rule_version: str = RULE_VERSION) -> tuple[DataFrame, DataFrame]:
    """Findings of every stored version, and the ledger rows to append for the next run.

    ``versions`` has a text column and any others; each row is one version of a
    document at some path.  Only contents that the ledger lacks for this rule
    version are scanned, each once however many versions share it.  Returns the
    versions with a column ``spans`` in place of ``text``, one row for each row
    given, and the new ledger rows.  Null texts count as empty.
    """
    spark = versions.sparkSession
    ledger = ledger if ledger is not None else spark.createDataFrame([], LEDGER_COLUMNS)
    known = ledger.where(F.col("rule_version") == rule_version).select("content", "spans").dropDuplicates(["content"])
    addressed = versions.drop("content", "spans").withColumn("content", content_address(F.col("text")))
    # Copies of a content meet as short rows first; only one text of each moves on, spread by its own place.
    place = F.xxhash64(*[F.col(f"`{c}`") for c in versions.columns if c not in ("content", "spans", "text")])
    texts = addressed.select("content", place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = texts.groupBy("content").agg(F.min("place").alias("place")).join(known.select("content"), "content", "left_anti")
    suspects = texts.where(F.greatest(*[F.col("text").rlike(pattern) for pattern, _, _ in RULES.values()]))
    found = scan_contents(suspects.join(unseen, ["content", "place"], "left_semi").dropDuplicates(["content", "place"]), rule_version).where(F.size("spans") > 0).checkpoint()
    fresh = unseen.select("content").join(found.select("content", "spans"), "content", "left").select("content", F.lit(rule_version).alias("rule_version"), F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))
    hits = known.where(F.size("spans") > 0).unionByName(found.select("content", "spans"))
    located = addressed.drop("text").join(hits, "content", "left").drop("content")
    return located.withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))), fresh


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.struct(F.concat(state["out"], between, F.lit("["), span["kind"], F.lit("]")).alias("out"), span["end"].alias("at"))
        return F.when(span["start"] >= state["at"], out).otherwise(state)

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    result = F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.coalesce(F.size(spans), F.lit(0)) > 0, result).otherwise(text)


def spans_text(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans and a digest of them."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    located, _ = scan_versions(documents)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in RULES]
    return located.select("doc_id", *counts, F.sha2(spans_text(F.col("spans")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
