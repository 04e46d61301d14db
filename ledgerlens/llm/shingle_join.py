"""Documents with similar shingle sets, by a matrix of tokens and document groups."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.scratch import stored
from ledgerlens.llm.text_batches import WHITE_SPACE, RangeHash, column_bytes, lower_ascii, mix, text_slices, word_spans

SHINGLE_WORDS = 4
#: Least similarity, in percent.
LEAST_PERCENT = 85
#: The shingles of most documents that are put last in the common order; the order changes the work, never the result.
COMMON_SHINGLES = 1_000_000
#: Shingles that the first parts of two similar sets must share; small sets need one.
SHARED = 16
#: Members of one group, and visitors to them, that are opened together.
GROUP_ROWS = 4_096
#: Shingles of all rows that are gathered in one task to find near copies.
GROUP_SHINGLES = 2_000_000
#: Text whose shingles a task holds at once.
SLICE_BYTES = 1 << 20
#: Similarity, in percent, from which sets with one smallest shingle form a group.
GROUP_PERCENT = 25
#: Orders of all shingles whose first ones bring near copies together; they save work and decide nothing.
ORDERS = np.array([0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
SETS = "doc_id long, n_shingles long, h1 long, h2 long, firsts array<long>, prefix array<long>"
LINKS = "a long, b long"


def shingle_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The distinct shingles of every text as sorted 64-bit hashes; a text of fewer words is one shingle."""
    data, offsets = column_bytes(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, WHITE_SPACE)
    if not len(starts):
        return [np.zeros(0, np.int64)] * batch.num_rows
    sequence = RangeHash(RangeHash(data)(starts, ends))
    sets = []
    for low, high in zip(first[:-1], first[1:]):
        begin = np.arange(low, max(high - size + 1, low + 1) if high > low else low)
        sets.append(np.unique(sequence(begin, np.minimum(begin + size, high)).view(np.int64)))
    return sets


def common_shingles(documents: DataFrame, size: int, most: int = COMMON_SHINGLES) -> np.ndarray:
    """Shingles that many documents share, counted over all documents (those that a block of text holds once are left out)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, n = np.unique(np.concatenate(shingle_sets(batch, size)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[n > 1]), pa.array(n[n > 1])], ["shingle", "n"])

    counted = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(counted.orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toPandas()["shingle"].to_numpy(np.int64))


def group_visits(asked: DataFrame, most: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, group, part, block, member): where the documents of ``asked`` (doc_id, group, home) are compared.

    Members of a group, whose home it is, are dealt to parts, and all others that
    visit a part to blocks.  Each part's members go to all of its blocks, so every
    member meets every document of its group, while one block of one part holds
    about ``most`` members and ``most`` visitors.
    """
    at_home = F.col("home") == F.col("group")
    sizes = asked.groupBy("group").agg(F.count("*").alias("rows"), F.count_if(at_home).alias("members")).where("members > 0")
    sizes = sizes.withColumn("parts", F.ceil(F.col("members") / most).cast("int"))
    sizes = sizes.withColumn("blocks", F.greatest(F.ceil((F.col("rows") - F.col("members") / F.col("parts")) / most), F.lit(1)).cast("int"))
    own_part, own_block = F.pmod(F.xxhash64("doc_id"), "parts").cast("int"), F.pmod(F.xxhash64("doc_id", F.lit("block")), "blocks").cast("int")
    visits = asked.join(sizes, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("member", at_home & (own_part == F.col("part")))
    blocks = F.when(F.col("member"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own_block))
    return visits.select("doc_id", "group", "part", F.explode(blocks).alias("block"), "member")


def near_places(rows: DataFrame, most: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, group, part, block, member) for the groups of ``rows`` (doc_id, n_shingles, group) that hold several.

    Large groups are dealt to parts that don't meet: what they miss is found later.
    """
    sizes = rows.groupBy("group").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles")).where("rows > 1")
    parts = F.ceil(F.greatest(F.col("rows") / most, F.col("shingles") / GROUP_SHINGLES))
    placed = rows.join(sizes.select("group", parts.alias("parts")), "group")
    return placed.select("doc_id", "group", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), F.lit(0).alias("block"), F.lit(True).alias("member"))


def similar_documents(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents``.

    Documents link when their shingle sets overlap in ``percent`` of their union
    or more; component_id is the smallest doc_id reachable by links.  Null texts
    and texts without words have no shingles and link with nothing; a null id
    stays alone.  Rows that share an id are one document with several sets.

    Equal sets are compared once.  Sets that are a quarter alike are brought together
    first, by their smallest shingles, and form the groups of the matrix; others
    are groups of their own.  Two similar sets also share some of the first
    shingles (rarest first) of each, so the matrix of these shingles and groups
    leads a document to every other group that may hold a partner.  Of two groups
    the smaller one's documents visit the larger, so that a large group of near
    copies is no one's visitor.  A group is opened for its members and for those
    visitors only whose overlap with the union of its members' shingles is large
    enough.
    """
    common = np.append(common_shingles(documents, size), np.iinfo(np.int64).max)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            rows = []
            for own in shingle_sets(batch, size):
                digest = np.frombuffer(hashlib.blake2b(own.tobytes(), digest_size=16).digest(), np.int64)
                least = (percent * len(own) + 99) // 100
                needed = len(own) - least + min(SHARED, least)
                last = common[np.searchsorted(common, own)] == own
                prefix = np.concatenate([own[~last], own[last]])[:needed]
                firsts = [int(mix(own.view(np.uint64) ^ order).min().view(np.int64)) for order in ORDERS] if len(own) else []
                rows.append((len(own), *digest.tolist(), firsts, prefix))
            types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], [c.split()[0] for c in SETS.split(", ")])

    sets = stored(documents.select("doc_id", "text").mapInArrow(summarise, SETS), "shingle-sets")
    same = ["n_shingles", "h1", "h2"]
    firsts = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    one_each = sets.join(firsts, [*same, "doc_id"])
    tokens = one_each.select("doc_id", F.explode("prefix").alias("token"))
    holders = Window.partitionBy("token")
    shared = tokens.select("doc_id", "token", F.min("doc_id").over(holders).alias("low"), F.max("doc_id").over(holders).alias("high")).where("low < high")
    # A partner has at least ``percent`` of a set's shingles, so both have to share SHARED unless one may be too small for that.
    small = F.col("n_shingles") * percent * percent < SHARED * 10_000
    matrix = shared.groupBy("doc_id").agg(F.collect_list("token").alias("tokens"))
    able = matrix.join(one_each.select("doc_id", "n_shingles", "firsts"), "doc_id").where(small | (F.size("tokens") >= SHARED))
    able = stored(able, "token-groups")

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            packed = [own.tobytes() for own in shingle_sets(batch, size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    wanted = documents.select("doc_id", "text").join(able.select("doc_id").distinct(), "doc_id")
    loaded = stored(wanted.mapInArrow(load, "doc_id long, shingles binary"), "shingles")

    def links(places: DataFrame, least: int) -> DataFrame:
        def open_group(table: pa.Table) -> pa.Table:
            a, b = _link_rows(table.column("doc_id").to_numpy(), table.column("member").to_numpy(), [np.frombuffer(x, np.int64) for x in table.column("shingles").to_pylist()], least)
            return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        return loaded.join(places, "doc_id").groupBy("group", "part", "block").applyInArrow(open_group, LINKS)

    def grouped(components: DataFrame) -> DataFrame:
        return able.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("home", F.coalesce("component_id", "doc_id"))

    # Groups: by the first shingle in one order, then with one document of each group so far in the other orders.
    near = connected_components(links(near_places(able.select("doc_id", "n_shingles", F.col("firsts")[0].alias("group"))), GROUP_PERCENT))
    others = grouped(near).select("doc_id", "n_shingles", "home", F.explode(F.slice("firsts", 2, len(ORDERS))).alias("group"))
    one_of_each = others.groupBy("group", "home").agg(F.min(F.struct("doc_id", "n_shingles")).alias("row")).select("row.*", "group")
    more = links(near_places(one_of_each), GROUP_PERCENT).unionByName(near.select(F.col("id").alias("a"), F.col("component_id").alias("b")))
    groups = stored(grouped(connected_components(more)).select("doc_id", "n_shingles", "tokens", "home"), "groups")

    sizes = groups.groupBy("home").agg(F.count("*").alias("members"))
    rows = groups.join(sizes, "home").select("doc_id", "n_shingles", F.struct("members", "home").alias("place"), F.explode("tokens").alias("token"))
    columns = rows.select("token", F.col("place").alias("other")).distinct()
    overlap = rows.join(columns, "token").where("other > place").groupBy("doc_id", "n_shingles", "place", "other").agg(F.count("*").alias("shared"))
    visitors = stored(overlap.where(small | (F.col("shared") >= SHARED)).select("doc_id", F.col("other.home").alias("group"), F.col("place.home").alias("home")), "group-visits")
    opened = visitors.select(F.col("group").alias("home")).union(sizes.where("members > 1").select("home")).distinct()
    members = groups.join(opened, "home", "left_semi").select("doc_id", F.col("home").alias("group"), "home")
    components = connected_components(links(group_visits(visitors.unionByName(members)), percent)).withColumnRenamed("id", "doc_id")

    classes = firsts.join(components, "doc_id", "left").select(*same, F.coalesce("component_id", "doc_id").alias("component_id"))
    found = sets.select("doc_id", *same).join(classes, same, "left")
    alone = F.col("doc_id").isNull() | F.col("component_id").isNull()
    return found.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _link_rows(ids: np.ndarray, member: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that join all similar rows of a group; rows already joined aren't compared with each other again."""
    if not member.any() or len(ids) < 2:
        return [], []
    union = np.unique(np.concatenate([s for s, m in zip(sets, member) if m]))
    # A visitor can't be more similar to a member than its overlap with the union allows.
    enough = [m or 100 * np.isin(s, union, assume_unique=True).sum() >= percent * len(s) for s, m in zip(sets, member)]
    left = np.flatnonzero(enough)
    sizes = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate([sets[i] for i in left]))
    places = {i: np.searchsorted(tokens, sets[i]) for i in left.tolist()}
    flat, ends = np.concatenate([places[i] for i in left.tolist()]), np.cumsum(sizes[left])
    present = np.zeros(len(tokens), np.int64)
    a, b = [], []
    while len(left) > 1:
        waiting = [int(left[0])]
        keep = np.ones(len(left), bool)
        keep[0] = False
        while waiting:
            flat, left, ends = flat[np.repeat(keep, np.diff(ends, prepend=0))], left[keep], np.cumsum(sizes[left[keep]])
            if not len(left):
                break
            own = waiting.pop()
            present[places[own]] = 1
            both = np.add.reduceat(present[flat], ends - sizes[left])
            present[places[own]] = 0
            near = 100 * both >= percent * (sizes[left] + sizes[own] - both)
            waiting += left[near].tolist()
            a += [int(ids[own])] * int(near.sum())
            b += ids[left[near]].tolist()
            keep = ~near
        else:
            flat, left, ends = flat[np.repeat(keep, np.diff(ends, prepend=0))], left[keep], np.cumsum(sizes[left[keep]])
    return a, b


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 percent alike."""
    return similar_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
