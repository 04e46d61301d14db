"""Near-duplicate embeddings: small-world graphs per shard, queried by every vector of the same label."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, local_components
from ledgerlens.llm.small_world import BATCH, SmallWorld

LEAST_COSINE = 0.98
#: Vectors of one graph; labels with more are cut into several shards.
SHARD_ROWS = 8_192
BEAM = 32
#: Queries with links that an audit compares with the whole shard; where fewer have any, it compares all queries.
AUDIT_LINKED = 1_024
AUDIT_RECALL = 0.999
#: Rounding of single precision that the search allows for; the exact check follows in double precision.
SLACK = 1e-4


def usable(embedding: str = "embedding", label: str = "label") -> F.Column:
    """Whether a row can link at all: it has a label and a finite vector other than zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _unit(binary: bytes, size: int) -> np.ndarray:
    rows = np.frombuffer(binary, np.float32).reshape(-1, size).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _beam_links(graph: SmallWorld, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """Links (query, node) that a beam search finds, in two rows."""
    pairs = [np.zeros((2, 0), np.int64)]
    for first in range(0, len(queries), BATCH):
        nodes, sims = graph.search(queries[first : first + BATCH].astype(np.float32), beam)
        row, column = np.nonzero((sims >= least - SLACK) & (nodes >= 0))
        pairs.append(np.stack([first + row, nodes[row, column]]))
    return np.concatenate(pairs, axis=1)


def _compare(index: np.ndarray, copies: np.ndarray, queries: np.ndarray, least: float, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked nodes of every query, the same counted with copies, and the parts, from all cosines inside what ``pairs`` join."""
    found = local_components(len(queries) + len(index), pairs[0], len(queries) + pairs[1])
    linked_nodes, counts, parts = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64), np.arange(len(found))
    order = np.argsort(found, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(found[order])) + 1):
        asked, nodes = own[own < len(queries)], own[own >= len(queries)]
        if len(asked) and len(nodes):
            linked = queries[asked] @ index[nodes - len(queries)].T >= least
            linked_nodes[asked] = linked.sum(axis=1)
            counts[asked] = linked @ copies[nodes - len(queries)]
            before = None
            while before is None or (before != parts[own]).any():
                before = parts[own]
                parts[asked] = np.minimum(parts[asked], np.where(linked, parts[nodes], len(parts)).min(axis=1))
                parts[nodes] = np.minimum(parts[nodes], np.where(linked.T, parts[asked], len(parts)).min(axis=1))
    return linked_nodes, counts, parts


def _audit(index: np.ndarray, queries: np.ndarray, least: float, same: bool, linked_nodes: np.ndarray) -> tuple[float, np.ndarray, bool]:
    """The share of its links that a linked query has on average, the links of those that lack some, and whether all queries were drawn.

    Every linked query weighs the same, so that large groups don't hide what
    small ones lack.  A node's link to itself counts for nothing.
    """
    shares, missed = [], [np.zeros((2, 0), np.int64)]
    order = np.random.default_rng(0).permutation(len(queries))
    for first in range(0, len(order), BATCH):
        drawn = order[first : first + BATCH]
        near = queries[drawn] @ index.T >= least
        if same:
            near[np.arange(len(drawn)), drawn] = False
        true, found = near.sum(axis=1), linked_nodes[drawn] - same
        shares += (found[true > 0] / true[true > 0]).tolist()
        row, node = np.nonzero(near & (found < true)[:, None])
        missed.append(np.stack([drawn[row], node]))
        if len(shares) >= AUDIT_LINKED:
            break
    return float(np.mean(shares or [1.0])), np.concatenate(missed, axis=1), first + BATCH >= len(order)


def search_shard(index: np.ndarray, copies: np.ndarray, queries: np.ndarray, least: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Links of every query to ``index``, each node counted ``copies`` times, and the parts that the links form.

    With ``same`` the queries are the nodes of the index, in its order.

    The graph leads every query to its neighbourhood.  Inside each part that
    comes together so, all cosines are computed in double precision, which also
    finds what a beam missed.  An audit compares queries drawn at random with
    the whole shard.  Links that it finds missing are added, and beams widen
    until hardly any are, unless the audit has seen all queries anyway.
    """
    graph, beam = SmallWorld(index), BEAM
    itself = np.arange(len(queries) if same else 0)
    pairs = np.concatenate([np.stack([itself, itself]), _beam_links(graph, queries, least, beam)], axis=1)
    while True:
        linked_nodes, counts, parts = _compare(index, copies, queries, least, pairs)
        recall, missed, complete = _audit(index, queries, least, same, linked_nodes)
        if not missed.size:
            return counts, parts
        pairs = np.concatenate([pairs, missed], axis=1)
        if complete or recall >= AUDIT_RECALL or beam >= len(index):
            return _compare(index, copies, queries, least, pairs)[1:]
        beam *= 4
        pairs = np.concatenate([pairs, _beam_links(graph, queries, least, beam)], axis=1)


def near_duplicates(embeddings: DataFrame, least: float = LEAST_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``embeddings`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is ``least`` or
    more.  Rows without a label, and vectors that are null, zero or not finite,
    have no links and are their own component.  Vectors of different lengths
    never link.  Equal vectors are searched once and counted as many.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.col("label").cast("string").alias("label"))
    digest = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.reverse("embedding")).alias("h2"), F.size("embedding").alias("size")]
    keyed = rows.where(usable() & F.col("vec_id").isNotNull()).select("vec_id", "label", *digest, "embedding")
    same = ["label", "size", "h1", "h2"]
    firsts = keyed.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    vectors = keyed.join(firsts.withColumnRenamed("first", "vec_id"), [*same, "vec_id"]).dropDuplicates(["vec_id"]).checkpoint()
    sizes = vectors.groupBy("label", "size").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = vectors.join(sizes, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))

    def gather(rows: pa.Table) -> pa.Table:
        values = np.concatenate([np.asarray(c.flatten(), np.float32) for c in rows.column("embedding").chunks])
        packed = [values.tobytes(), *(rows.column(c).to_numpy().astype(np.int64).tobytes() for c in ("vec_id", "copies"))]
        gathered = rows.select(["label", "size", "shard"]).slice(0, 1)
        for name, value in zip(("vectors", "ids", "copies"), packed):
            gathered = gathered.append_column(name, pa.array([value], pa.binary()))
        return gathered

    shards = dealt.select("label", "size", "shard", "vec_id", "copies", "embedding").groupBy("label", "size", "shard").applyInArrow(gather, "label string, size int, shard int, vectors binary, ids binary, copies binary").checkpoint()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = batch.slice(row, 1).to_pylist()[0]
                index, queries = _unit(cell["vectors"], cell["size"]), _unit(cell["asked"], cell["size"])
                ids, asked, copies = (np.frombuffer(cell[c], np.int64) for c in ("ids", "asked_ids", "copies"))
                counts, parts = search_shard(index, copies, queries, least, cell["same"])
                if cell["same"]:
                    counts -= copies  # a vector is no link of itself or of its copies
                place = np.concatenate([asked, ids])
                # Of the links, only one from each vector to the first of its part goes on.
                moved = len(asked) + np.flatnonzero(parts[len(asked) :] != np.arange(len(asked), len(place)))
                rows = np.concatenate([np.arange(len(asked)), moved])
                n_links = np.concatenate([counts, np.zeros(len(moved), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(place[rows]), pa.array(n_links), pa.array(place[parts[rows]])], ["vec_id", "n_links", "root"])

    asked = shards.select("label", "size", F.col("shard").alias("asked_shard"), F.col("vectors").alias("asked"), F.col("ids").alias("asked_ids"))
    cells = shards.join(asked, ["label", "size"])
    n_cells = int(sizes.agg(F.coalesce(F.sum(F.col("shards").cast("long") * F.col("shards")), F.lit(1))).first()[0])
    spread = cells.repartition(min(n_cells, 100_000), "label", "size", "shard", "asked_shard")
    found = spread.select("size", "vectors", "ids", "copies", "asked", "asked_ids", (F.col("shard") == F.col("asked_shard")).alias("same")).mapInArrow(search, "vec_id long, n_links long, root long").checkpoint()
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first")
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    classes = firsts.join(links, "first").join(parts, "first", "left").select(*same, (F.col("others") + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    members = keyed.select("vec_id", *same).join(classes, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable() | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(alone)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the first vector of each group is kept."""
    found = near_duplicates(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
