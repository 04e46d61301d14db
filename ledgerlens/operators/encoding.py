"""Model features of a table: numeric columns, then one 0/1 indicator per category.

The categories live in a table with a position for each, so a column may have
any number of them; only one count per column reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import q

FEATURES = "features"
#: A vocabulary below this size goes to every task; a larger one is joined by shuffling.
BROADCAST_BYTES = 10 << 20


@dataclass(frozen=True)
class Encoding:
    """``vocabulary`` holds (column, value, feature, position) of every indicator, positions from 1.

    ``sizes`` counts the indicators of each category column, and ``small`` tells
    whether the vocabulary was found small enough to send to every task.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    sizes: tuple[int, ...]
    vocabulary: DataFrame
    small: bool

    def first_position(self, column: int) -> int:
        """Position of the first indicator of the category column with this number."""
        return len(self.numeric) + sum(self.sizes[:column]) + 1

    def shared(self, table: DataFrame) -> DataFrame:
        """Part of the vocabulary, marked for sending to every task if it is small."""
        return F.broadcast(table) if self.small else table


def fit_encoding(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> Encoding:
    """Encoding of whichever of the listed columns ``df`` has.

    A category column gets an indicator ``<column>_<value>`` for every distinct
    non-null value except the first in binary string order.
    """
    numeric, categorical = (tuple(c for c in columns if c in df.columns) for columns in (numeric, categorical))
    cells = [F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), q(c).cast("string").alias("value")) for i, c in enumerate(categorical)]
    if not cells:
        empty = df.sparkSession.createDataFrame([], "column string, value string, feature string, position int")
        return Encoding(numeric, (), (), empty, True)
    values = df.select(F.inline(F.array(*cells))).where("value is not null").distinct()
    rank = F.row_number().over(Window.partitionBy("place").orderBy("value"))
    ranked = values.withColumn("rank", rank).where("rank > 1").checkpoint()
    counts = {r["place"]: r for r in ranked.groupBy("place").agg(F.count("*").alias("n"), F.sum(F.length("value") + 50).alias("bytes")).collect()}
    sizes = tuple(counts[i]["n"] if i in counts else 0 for i in range(len(categorical)))
    starts = F.array(*[F.lit(len(numeric) + sum(sizes[:i])) for i in range(len(categorical))])
    vocabulary = ranked.select(
        "column", "value", F.concat_ws("_", "column", "value").alias("feature"), (F.get(starts, F.col("place")) + F.col("rank") - 1).cast("int").alias("position")
    )
    return Encoding(numeric, categorical, sizes, vocabulary, sum(r["bytes"] for r in counts.values()) <= BROADCAST_BYTES)


def feature_names(encoding: Encoding) -> list[str]:
    """All feature names in position order: as many as a fitted model has weights on the driver anyway."""
    rows = encoding.vocabulary.select("position", "feature").collect()
    return [*encoding.numeric, *[r["feature"] for r in sorted(rows)]]


def with_positions(df: DataFrame, encoding: Encoding, names: Sequence[str]) -> DataFrame:
    """Add, under ``names``, the position of each category column's indicator that is 1 (null: none)."""
    for column, name in zip(encoding.categorical, names):
        words = encoding.vocabulary.where(F.col("column") == column).select(F.col("value").alias("_value"), F.col("position").alias(name))
        df = df.join(encoding.shared(words), q(column).cast("string") == F.col("_value"), "left").drop("_value")
    return df


def assemble_features(df: DataFrame, encoding: Encoding, label: str) -> DataFrame:
    """Add a ``features`` vector, sparse where that is smaller, and a double ``label``.

    Categories that the encoding does not know give 0 on all indicators of their
    column.  Rows with a null numeric feature must be removed beforehand.
    """
    used = [i for i, size in enumerate(encoding.sizes) if size]
    places, hot = [f"_position{i}" for i in range(len(encoding.sizes))], [f"_hot{i}" for i in range(len(encoding.sizes))]
    numbers = {f"_number{i}": q(c).cast("double") for i, c in enumerate(encoding.numeric)}
    data = with_positions(df, encoding, places).withColumns(numbers).withColumn("label", q(label).cast("double"))
    for i in used:
        # A category number at or past the declared count is encoded as all zeros.
        size, first = encoding.sizes[i], encoding.first_position(i)
        number = F.coalesce(q(places[i]) - first, F.lit(size)).cast("double")
        data = data.withColumn(places[i], number.alias(places[i], metadata={"ml_attr": {"type": "nominal", "num_vals": size}}))
    if used:
        encoder = OneHotEncoder(inputCols=[places[i] for i in used], outputCols=[hot[i] for i in used], handleInvalid="keep", dropLast=True)
        data = encoder.fit(data).transform(data)
    assembler = VectorAssembler(inputCols=[*numbers, *[hot[i] for i in used]], outputCol=FEATURES, handleInvalid="error")
    return assembler.transform(data).drop(*numbers, *places, *hot)


def _is_value(encoding: Encoding) -> Column:
    """Whether the row's category in the vocabulary row's column is that row's value."""
    own = F.coalesce(*[F.when(F.col("column") == c, q(f"_own{i}")) for i, c in enumerate(encoding.categorical)])
    return F.coalesce(own == F.col("value"), F.lit(False))


def one_hot_long(df: DataFrame, key_columns: Sequence[str], encoding: Encoding) -> DataFrame:
    """One row per (row of ``df``, indicator) with ``feature``, ``position`` and the 0/1 ``value``.

    The result is the full grid of rows and indicators, so rows and vocabulary
    are cross joined.
    """
    own = [q(c).cast("string").alias(f"_own{i}") for i, c in enumerate(encoding.categorical)]
    grid = df.select(*[q(k) for k in key_columns], *own).crossJoin(encoding.shared(encoding.vocabulary))
    value = _is_value(encoding) if own else F.lit(False)
    return grid.select(*[q(k) for k in key_columns], "feature", "position", value.cast("int").alias("value"))


def long_features(df: DataFrame, key_columns: Sequence[str], encoding: Encoding) -> DataFrame:
    """One row per (row of ``df``, feature): ``feature``, ``position`` and ``value`` as a double."""
    keys = [q(k) for k in key_columns]
    indicators = one_hot_long(df, key_columns, encoding).withColumn("value", F.col("value").cast("double"))
    if not encoding.numeric:
        return indicators
    cells = [F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), q(c).cast("double").alias("value")) for i, c in enumerate(encoding.numeric, 1)]
    return df.select(*keys, F.inline(F.array(*cells))).unionByName(indicators)
