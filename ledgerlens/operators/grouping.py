"""Group-wise operators: first value in export order, group fill, exact median.

All of them are plain aggregations with partial (map-side) aggregation, so a
group holding a large share of the rows is reduced on every map task before
the shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import q
from ledgerlens.sources.exports import ROW_POS


def first_non_null(value: Column, order: Column | None = None) -> Column:
    """Aggregate: the first non-null ``value`` by ``order`` (export position by default).

    ``min_by`` skips rows whose ordering value is null, so nulls are masked
    out of the ordering rather than the value; a plain ``min_by`` would return
    a leading null.
    """
    order = F.col(ROW_POS) if order is None else order
    return F.min_by(value, F.when(value.isNotNull(), order))


def first_per_key(df: DataFrame, key: str, value: str, order: Column | None = None) -> DataFrame:
    """One row per non-null ``key``: the first non-null ``value`` in export order."""
    return (
        df.where(q(key).isNotNull() & q(value).isNotNull())
        .groupBy(q(key).alias(key))
        .agg(first_non_null(q(value), order).alias(value))
    )


def spread_null_key(key: Column, salt: Column) -> Column:
    """A join key equal to ``key``, with null keys replaced by distinct salted values.

    Rows whose key is null can never match, but a hash partitioner would
    still send all of them to one task.  Giving each a different stand-in
    value spreads them over all partitions; the join condition must also
    require the original key to be non-null so a stand-in can never match.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000null:"), salt.cast("string")))


def propagate_first_non_null_by_group(
    df: DataFrame, group_col: str, target_col: str, order: Column | None = None
) -> DataFrame:
    """Fill null ``target_col`` values with their group's first non-null value.

    Rows before the group's first value are filled too (this is not a forward
    fill).  Existing values are kept and rows with a null group are neither
    filled nor used.  The lookup has one row per group and is joined back on
    the group.  Null-group rows, which can be a large share of the table
    (guest checkouts), are spread over all partitions by a salted stand-in
    key instead of landing in one task.
    """
    lookup = first_per_key(df, group_col, target_col, order).select(
        q(group_col).alias("_fill_key"), q(target_col).alias("_fill_value")
    )
    salt = F.xxhash64(F.col(ROW_POS)) if ROW_POS in df.columns else F.monotonically_increasing_id()
    keyed = df.withColumn("_join_key", spread_null_key(q(group_col), salt))
    cond = (F.col("_join_key") == F.col("_fill_key")) & q(group_col).isNotNull()
    joined = keyed.join(lookup, cond, "left")
    return joined.withColumn(target_col, F.coalesce(q(target_col), F.col("_fill_value"))).drop(
        "_fill_key", "_fill_value", "_join_key"
    )


def median_of(value: Column, weight: Column | None = None) -> Column:
    """Aggregate: exact median (mean of the two middle values for an even count).

    Spark's exact percentile keeps one count per distinct value in its
    buffer and merges partial buffers, so a group with very many rows costs
    only as much as its number of distinct values, which for amounts of money
    is small.  With ``weight`` each row counts that many times.  Nulls are
    ignored; a group without values gets null.
    """
    if weight is None:
        return F.median(value).cast("double")
    return F.percentile(value, 0.5, weight).cast("double")
