"""Random forests whose trees are grown and kept in Spark tasks, so that their size never meets the driver.

Values are coded as numbers of bins.  While a branch of a tree holds many rows, its
best split comes from counts over all tasks; then the branch's rows meet in one task,
which grows the rest of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.encoding import FEATURES
from ledgerlens.sources.tables import materialize

#: Rows times features that a task holds at once, as one byte each, when it grows a branch or scores rows.
BRANCH_CELLS, SCORED_CELLS = 10_000_000, 48_000_000
#: Rows of one coded piece, and nodes times features whose counts are held at once.
PIECE_ROWS, COUNTED_CELLS = 100_000, 1_000_000
#: Bytes of branches that one task scores with.
TEAM_BYTES = 16 << 20
#: Row counts and those with label 1 are summed as one number: the latter count so much.
ONE = float(1 << 26)
PIECES = "piece long, ids binary, labels binary, bins binary, marks binary"
DEALT = "tree int, branch long, width int, labels binary, draws binary, bins binary, marks binary"
COUNTS = "tree int, place long, feature int, bin int, n long, ones long"
COUNT_TYPES = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
BRANCHES = "tree int, branch long, feature binary, cut binary, left binary, share binary, gains array<double>"
Splits = dict[int, dict[int, tuple[int, int, float]]]


@dataclass(frozen=True)
class Bins:
    """How features are coded: those in ``edges`` by the bins between these values, all others hold 0 or 1."""

    size: int
    edges: dict[int, list[float]]

    def code(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per row: the bins of the features with edges, and which other features are 1 (filled up with ``size``)."""
        row, feature, value = _entries(vectors)
        bins = np.zeros((len(vectors), len(self.edges)), np.uint8)
        marked = value != 0
        for i, (number, edges) in enumerate(self.edges.items()):
            own = feature == number
            values = np.zeros(len(vectors))
            values[row[own]] = value[own]
            bins[:, i] = np.searchsorted(edges[:-1], _rounded(values))
            marked &= ~own
        row, feature = row[marked], feature[marked]
        counts = np.bincount(row, minlength=len(vectors))
        marks = np.full((len(vectors), counts.max(initial=1)), self.size, np.int32)
        marks[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = feature
        return bins, marks

    def pieces(self, rows: DataFrame) -> DataFrame:
        """The coded rows (id, label, features) of each task, in pieces."""

        def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[tuple[np.ndarray, ...]] = []
            number = TaskContext.get().partitionId() << 32

            def piece() -> pa.RecordBatch:
                width = max(h[3].shape[1] for h in held)
                marks = [np.pad(h[3], ((0, 0), (0, width - h[3].shape[1])), constant_values=self.size) for h in held]
                parts = [np.concatenate(p).tobytes() for p in (*list(zip(*held))[:3], marks)]
                return pa.RecordBatch.from_arrays([pa.array([number]), *[pa.array([p], pa.binary()) for p in parts]], _names(PIECES))

            for batch in batches:
                ids, labels = batch.column("id").to_numpy(zero_copy_only=False), batch.column("label").to_numpy(zero_copy_only=False)
                held.append((ids.astype(np.int64), labels.astype(np.uint8), *self.code(batch.column(FEATURES))))
                if sum(len(h[0]) for h in held) >= PIECE_ROWS:
                    yield piece()
                    held, number = [], number + 1
            if held:
                yield piece()

        return rows.mapInArrow(code, PIECES)

    def table(self, bins: bytes, marks: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
        """All coded features of n rows as one byte each, and the marks."""
        places = _per_row(marks, np.int32, n)
        cells = np.zeros((n, self.size + 1), np.uint8)
        cells[np.arange(n)[:, None], places] = 1
        cells[:, list(self.edges)] = _per_row(bins, np.uint8, n)
        return cells, places


@dataclass(frozen=True)
class Forest:
    """``splits`` are the first ones of each tree, by place (1 is the root, 2p and 2p + 1 follow p); ``branches`` the rest."""

    trees: int
    bins: Bins
    splits: Splits
    branches: DataFrame

    def save(self, folder: str) -> None:
        self.branches.write.parquet(f"{folder}/branches")
        edges, splits = list(self.bins.edges.items()), [(t, p, *s) for t, own in self.splits.items() for p, s in own.items()]
        schema = "trees int, size int, edges array<struct<feature:int,edges:array<double>>>, splits array<struct<tree:int,place:long,feature:int,cut:int,gain:double>>"
        self.branches.sparkSession.createDataFrame([(self.trees, self.bins.size, edges, splits)], schema).coalesce(1).write.parquet(f"{folder}/layout")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Forest:
        layout = spark.read.parquet(f"{folder}/layout").first()
        splits: Splits = {t: {} for t in range(layout["trees"])}
        for s in layout["splits"]:
            splits[s["tree"]][s["place"]] = (s["feature"], s["cut"], s["gain"])
        bins = Bins(layout["size"], {e["feature"]: e["edges"] for e in layout["edges"]})
        return Forest(layout["trees"], bins, splits, spark.read.schema(BRANCHES).parquet(f"{folder}/branches"))

    def importances(self) -> np.ndarray:
        """Mean decrease in impurity of every feature: shares within each tree, averaged; they sum to 1."""
        own = self.branches.select("tree", F.posexplode("gains").alias("feature", "gain")).where("gain > 0")
        first = [(t, f, g) for t, splits in self.splits.items() for f, _, g in splits.values()]
        if first:
            own = own.unionByName(self.branches.sparkSession.createDataFrame(first, "tree int, feature int, gain double"))
        # Decimals add up to the same sum in any order, so equal forests give equal figures.
        sums = own.groupBy("tree", "feature").agg(F.sum(F.col("gain").cast("decimal(28,8)")).alias("gain"))
        share = F.col("gain").cast("double") / F.sum("gain").over(Window.partitionBy("tree")).cast("double")
        shares = sums.select("feature", share.cast("decimal(20,18)").alias("share")).groupBy("feature").agg(F.sum("share").alias("share"))
        out = np.zeros(self.bins.size)
        for r in shares.collect():
            out[r["feature"]] = r["share"]
        return out / (out.sum() or 1)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``: 1 where the trees' mean share of label 1 exceeds one half, else 0."""
        rows = materialize(rows.withColumn("_id", F.monotonically_increasing_id()))
        pieces = materialize(self.bins.pieces(rows.select(F.col("_id").alias("id"), F.lit(0).alias("label"), FEATURES)))
        blocks = -(-rows.count() * self.bins.size // SCORED_CELLS) or 1
        size = self.branches.agg(F.sum(F.length("feature") * 4)).first()[0] or 0
        teams = max(-(-size // TEAM_BYTES), min(self.trees, 32))
        bins, splits, trees = self.bins, self.splits, self.trees

        def vote(key: tuple, branches: pa.Table, pieces: pa.Table) -> pa.Table:
            held: dict[int, dict[int, tuple[np.ndarray, ...]]] = {}
            for b in branches.select(_names(BRANCHES)[:6]).to_pylist():
                held.setdefault(b["tree"], {})[b["branch"]] = tuple(np.frombuffer(b[c], t) for c, t in NODES.items())
            votes = []
            for p in pieces.select(_names(PIECES)).to_pylist():
                cells, _ = bins.table(p["bins"], p["marks"], len(p["labels"]))
                total = np.zeros(len(cells))
                for tree, own in held.items():
                    for place, at in _members(cells, splits[tree]).items():
                        if place in own:
                            total[at] += _shares(cells, at, *own[place])
                votes.append({"piece": p["piece"], "ids": p["ids"] if key[1].as_py() == 0 else None, "votes": total.tobytes()})
            return pa.Table.from_pylist(votes, pa.schema([("piece", pa.int64()), ("ids", pa.binary()), ("votes", pa.binary())]))

        def count(table: pa.Table) -> pa.Table:
            ids = next(i for i in table.column("ids").to_pylist() if i is not None)
            total = sum(np.frombuffer(v) for v in table.column("votes").to_pylist())
            return pa.table({"_voted": np.frombuffer(ids, np.int64), "prediction": (2 * total > trees).astype(float)})

        every = F.explode(F.sequence(F.lit(0), F.lit(teams - 1)))
        teamed = self.branches.withColumn("team", F.pmod(F.xxhash64("tree", "branch"), F.lit(teams)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        asked = pieces.withColumn("team", every).withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)).cast("int"))
        keys = ["block", "team"]
        teamed, asked = (t.repartition(blocks * teams, *keys).groupBy(*keys) for t in (teamed, asked))
        votes = teamed.cogroup(asked).applyInArrow(vote, "piece long, ids binary, votes binary")
        counted = votes.groupBy("piece").applyInArrow(count, "_voted long, prediction double")
        return rows.join(counted, F.col("_id") == F.col("_voted")).drop("_id", "_voted")


#: The arrays of a branch: feature (-1: a leaf), last bin that goes left, left child (the right one follows), share of label 1.
NODES = {"feature": np.int32, "cut": np.uint8, "left": np.int32, "share": np.float32}


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _per_row(data: bytes, kind: type, n: int) -> np.ndarray:
    """Values of n rows, as many for each."""
    values = np.frombuffer(data, kind)
    return values.reshape(n, len(values) // max(n, 1))


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of the stored entries of dense and sparse vectors."""
    kind, _, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    feature = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    feature[kind.to_numpy()[row] == 0] = indices.flatten().to_numpy()
    return row, feature, values.flatten().to_numpy()


def _rounded(values: np.ndarray) -> np.ndarray:
    """Values cut to 17 binary digits, so that a feature has a bounded number of them."""
    return (values.astype(np.float32).view(np.int32) & ~127).view(np.float32).astype(float)


def fit_bins(train: DataFrame, most: int) -> Bins:
    """Bins of about equal size for every feature with values besides 0 and 1; one for each value if these are few."""

    def others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, feature, value = _entries(batch.column(FEATURES))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(feature[(value != 0) & (value != 1)]).astype(np.int32))], ["feature"])

    first = train.select(FEATURES).first()
    numbers = sorted(r["feature"] for r in train.select(FEATURES).mapInArrow(others, "feature int").distinct().collect())

    def values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, feature, value = _entries(batch.column(FEATURES))
            for number in numbers:
                own, found = feature == number, np.zeros(batch.num_rows)
                found[row[own]] = value[own]
                distinct, n = np.unique(_rounded(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), number, np.int32)), pa.array(distinct), pa.array(n)], ["feature", "value", "n"])

    counts = train.select(FEATURES).mapInArrow(values, "feature int, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("value")
    even = F.floor((F.sum("n").over(upto) - 1) * most / F.sum("n").over(whole))
    bucket = F.when(F.count("*").over(whole) <= most, F.row_number().over(upto)).otherwise(even)
    edges = counts.withColumn("bucket", bucket).groupBy("feature", "bucket").agg(F.max("value").alias("edge")).collect()
    return Bins(len(first[0]) if first else 0, {f: sorted(r["edge"] for r in edges if r["feature"] == f) for f in numbers})


def _draws(seed: int, tree: int, piece: int, n: int) -> np.ndarray:
    """How often each row of a piece is in the tree's bootstrap sample."""
    return np.random.default_rng((seed, tree, piece)).poisson(1.0, n).astype(np.uint8)


def _members(cells: np.ndarray, splits: dict[int, tuple[int, int, float]]) -> dict[int, np.ndarray]:
    """The rows at each place where the first splits of a tree end."""
    members = {1: np.arange(len(cells))}
    for place in sorted(splits):
        own, (feature, cut, _) = members.pop(place), splits[place]
        right = cells[own, feature] > cut
        members[2 * place], members[2 * place + 1] = own[~right], own[right]
    return members


def _shares(cells: np.ndarray, at: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The share of label 1 in the leaf that each of the rows ``at`` reaches."""
    node, going = np.zeros(len(at), np.int32), np.arange(len(at))
    while len(going):
        going = going[feature[node[going]] >= 0]
        own = node[going]
        node[going] = left[own] + (cells[at[going], feature[own]] > cut[own])
    return share[node]


def _impurity(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    return 2 * ones * (n - ones) / np.maximum(n, 1)


def _parted(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ones = np.floor(sums / ONE)
    return sums - ones * ONE, ones


def best_splits(cells: np.ndarray, marks: np.ndarray, numbers: list[int], weights: np.ndarray, at: np.ndarray, node: np.ndarray, count: int, tries: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, cut, gain) of the best split of each node among ``tries`` random features; gain 0 where none helps.

    Row ``at[i]`` belongs to node ``node[i]``.
    """
    size = cells.shape[1] - 1
    chosen = np.argpartition(rng.random((count, size), np.float32), tries - 1)[:, :tries]
    weights = weights[at]
    n, ones = (x[:, None] for x in _parted(np.bincount(node, weights, count)))
    whole = _impurity(n, ones)
    sums = np.bincount((node[:, None] * (size + 1) + marks[at]).ravel(), np.repeat(weights, marks.shape[1]), count * (size + 1))
    right, right_ones = _parted(sums.reshape(count, -1)[np.arange(count)[:, None], chosen])
    gains = whole - _impurity(right, right_ones) - _impurity(n - right, ones - right_ones)
    best = gains.argmax(1)
    feature, gain, cut = chosen[np.arange(count), best], gains[np.arange(count), best], np.zeros(count, np.uint8)
    for number in numbers:
        asking = np.flatnonzero((chosen == number).any(1))
        place = np.full(count, -1)
        place[asking] = np.arange(len(asking))
        own = np.flatnonzero(place[node] >= 0)
        if not len(own):
            continue
        values = cells[at[own], number]
        bins = int(values.max()) + 1
        sums = np.bincount(place[node[own]] * bins + values, weights[own], len(asking) * bins).reshape(-1, bins)
        low, low_ones = _parted(np.cumsum(sums, 1))
        gains = whole[asking] - _impurity(low, low_ones) - _impurity(n[asking] - low, ones[asking] - low_ones)
        best = gains.argmax(1)
        better = gains[np.arange(len(asking)), best] > gain[asking]
        feature[asking[better]], cut[asking[better]] = number, best[better]
        gain[asking[better]] = gains[np.arange(len(asking)), best][better]
    return feature, cut, np.where(gain > 1e-7, gain, 0)


def grow_branch(cells: np.ndarray, marks: np.ndarray, numbers: list[int], labels: np.ndarray, draws: np.ndarray, depth: int, tries: int, rng: np.random.Generator) -> tuple[list[np.ndarray], np.ndarray]:
    """The nodes of a tree over these rows, level by level (see ``NODES``), and each feature's gain in impurity."""
    size = cells.shape[1] - 1
    weights = draws * (1 + labels * ONE)
    levels, gains = [], np.zeros(size)
    at, node, count, made = np.arange(len(cells)), np.zeros(len(cells), np.int64), 1, 1
    for level in range(depth + 1):
        n, ones = _parted(np.bincount(node, weights[at], count))
        feature, cut = np.full(count, -1, np.int32), np.zeros(count, np.uint8)
        mixed = np.flatnonzero((ones > 0) & (ones < n)) if level < depth else np.zeros(0, np.int64)
        step = max(COUNTED_CELLS // max(size, 1), 1)
        for first in range(0, len(mixed), step):
            own = mixed[first : first + step]
            place = np.full(count, -1)
            place[own] = np.arange(len(own))
            rows = np.flatnonzero(place[node] >= 0)
            found, where, gain = best_splits(cells, marks, numbers, weights, at[rows], place[node[rows]], len(own), tries, rng)
            good = gain > 0
            feature[own[good]], cut[own[good]] = found[good], where[good]
            gains += np.bincount(found, gain, size)
        split = feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        # Shares of 2**-20 add up to the same sum in any order.
        levels.append((feature, cut, np.where(split, made + child, 0).astype(np.int32), (np.round(ones / np.maximum(n, 1) * 2**20) / 2**20).astype(np.float32)))
        if not split.any():
            break
        going = split[node]
        at, node = at[going], node[going]
        node = child[node] + (cells[at, feature[node]] > cut[node])
        count = 2 * int(split.sum())
        made += count
    return [np.concatenate(c) for c in zip(*levels)], gains


def _first_splits(pieces: DataFrame, bins: Bins, trees: int, tries: int, depth: int, seed: int, most: int) -> Splits:
    """Split all branches of more than ``most`` rows by counts over all pieces."""
    splits: Splits = {t: {} for t in range(trees)}
    rows = pieces.agg(F.sum(F.length("labels"))).first()[0] or 0
    large = {(t, 1) for t in range(trees)} if rows > most else set()
    while large:

        def counts(batches: Iterable[pa.RecordBatch], large: frozenset = frozenset(large)) -> Iterator[pa.RecordBatch]:
            for p in (row for batch in batches for row in batch.to_pylist()):
                labels = np.frombuffer(p["labels"], np.uint8)
                cells, _ = bins.table(p["bins"], p["marks"], len(labels))
                for tree in range(trees):
                    weights, found = _draws(seed, tree, p["piece"], len(labels)) * (1 + labels * ONE), []
                    for place, at in _members(cells, splits[tree]).items():
                        if (tree, place) in large:
                            for feature in np.random.default_rng((seed, tree, place)).permutation(bins.size)[:tries].tolist():
                                n, ones = _parted(np.bincount(cells[at, feature], weights[at]))
                                found += [(tree, place, feature, b, int(n[b]), int(ones[b])) for b in np.flatnonzero(n).tolist()]
                    if found:
                        yield pa.RecordBatch.from_pylist([dict(zip(_names(COUNTS), f)) for f in found], pa.schema(list(zip(_names(COUNTS), COUNT_TYPES))))

        branch, feature = ["tree", "place"], ["tree", "place", "feature"]
        summed = pieces.mapInArrow(counts, COUNTS).groupBy(*feature, "bin").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
        low, whole = Window.partitionBy(*feature).orderBy("bin"), Window.partitionBy(*feature)
        sides = summed.select(*feature, "bin", *[F.sum(c).over(w).cast("double").alias(f"{c}_{s}") for c in ("n", "ones") for w, s in ((low, "low"), (whole, "all"))])

        def impurity(n, ones):
            return 2 * ones * (n - ones) / F.greatest(n, F.lit(1.0))

        n, ones, left, left_ones = (F.col(c) for c in ("n_all", "ones_all", "n_low", "ones_low"))
        gain = impurity(n, ones) - impurity(left, left_ones) - impurity(n - left, ones - left_ones)
        best = sides.withColumn("gain", gain).where("gain > 1e-7").groupBy(*branch).agg(F.max(F.struct("gain", "feature", "bin", "n_low", "n_all")).alias("best"))
        large = set()
        for r in best.select(*branch, "best.*").collect():
            tree, place = r["tree"], r["place"]
            splits[tree][place] = (r["feature"], r["bin"], r["gain"])
            sizes = ((2 * place, r["n_low"]), (2 * place + 1, r["n_all"] - r["n_low"]))
            large |= {(tree, p) for p, n in sizes if n > most and p.bit_length() <= depth}
    return splits


def grow_forest(train: DataFrame, trees: int, depth: int, max_bins: int, seed: int, branch_rows: int | None = None) -> Forest:
    """Fit ``trees`` trees (Gini impurity, bootstrap samples of all rows, square root of the features tried per split).

    Branches of more than ``branch_rows`` rows are split over all tasks first.  Equal
    rows in equal partitions give equal forests.
    """
    bins = fit_bins(train, max_bins)
    tries = int(np.ceil(np.sqrt(bins.size)))
    pieces = materialize(bins.pieces(train.select(F.lit(0).alias("id"), "label", FEATURES)).drop("ids"))
    most = branch_rows or max(BRANCH_CELLS // max(bins.size, 1), 1)
    splits = _first_splits(pieces, bins, trees, tries, depth, seed, most)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in (row for batch in batches for row in batch.to_pylist()):
            labels = np.frombuffer(p["labels"], np.uint8)
            n = len(labels)
            cells, marks = bins.table(p["bins"], p["marks"], n)
            marks, coded = marks.astype(np.min_scalar_type(bins.size)), _per_row(p["bins"], np.uint8, n)
            for tree in range(trees):
                draws, rows = _draws(seed, tree, p["piece"], n), []
                for place, at in (_members(cells, splits[tree]) if splits[tree] else {1: np.arange(n)}).items():
                    at = at[draws[at] > 0]
                    rows.append((tree, place, marks.shape[1], *[c[at].tobytes() for c in (labels, draws, coded, marks)]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4))], _names(DEALT))

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        tree, place = (k.as_py() for k in key)
        width, kind = max(table.column("width").to_pylist()), np.min_scalar_type(bins.size)
        parts = table.to_pylist()
        labels, draws, coded = (b"".join(p[c] for p in parts) for c in ("labels", "draws", "bins"))
        marks = [_per_row(p["marks"], kind, len(p["labels"])) for p in parts]
        marks = np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1])), constant_values=bins.size) for m in marks]).astype(np.int32)
        cells, marks = bins.table(coded, marks.tobytes(), len(labels))
        rng = np.random.default_rng((seed, tree, place))
        nodes, gains = grow_branch(cells, marks, list(bins.edges), np.frombuffer(labels, np.uint8), np.frombuffer(draws, np.uint8), depth + 1 - place.bit_length(), tries, rng)
        arrays = [pa.array([n.astype(t).tobytes()], pa.binary()) for n, t in zip(nodes, NODES.values())]
        return pa.table([pa.array([tree], pa.int32()), pa.array([place]), *arrays, pa.array([gains.tolist()], pa.list_(pa.float64()))], _names(BRANCHES))

    ends = sum(len(s) + 1 for s in splits.values())
    dealt = pieces.mapInArrow(deal, DEALT).repartition(ends, "tree", "branch")
    return Forest(trees, bins, splits, materialize(dealt.groupBy("tree", "branch").applyInArrow(grow, BRANCHES)))
