"""Statistics: correlation, contingency counts and the chi-square test."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import q
from ledgerlens.operators.encoding import Encoding, with_positions

def correlation_matrix(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Pairwise-complete Pearson correlations of numeric columns and 0/1 indicators.

    Returns one row per ordered pair: ``row_feature``, ``col_feature``,
    ``correlation`` (null with fewer than two complete rows or a constant
    side), ``row_pos`` and ``col_pos``.

    A row has at most one indicator that is 1 per category column.  The
    statistics are therefore gathered from those only, and nothing grows with
    the square of the vocabulary except the result itself:

    * numeric x numeric: one aggregation of ``regr_sxx``/``regr_syy``/``regr_sxy``;
    * numeric x indicator: per indicator, the count and sum of each numeric
      over the rows where it is 1;
    * indicator x indicator: counts of rows where both are 1, at most a few pairs per row.
    """
    p = len(encoding.numeric)
    places = [f"_p{i}" for i in range(len(encoding.categorical))]
    numbers = [q(c).cast("double").alias(f"_x{i}") for i, c in enumerate(encoding.numeric)]
    active = F.array_compact(F.array(*places)) if places else F.array().cast("array<int>")
    base = with_positions(df, encoding, places).select(*numbers, active.alias("_act")).checkpoint()
    xs = [f"_x{i}" for i in range(p)]
    sums = [x for i, own in enumerate(xs) for x in (F.count(own).alias(f"n{i}"), F.avg(own).alias(f"m{i}"), F.regr_sxx(own, own).alias(f"v{i}"))]
    pairs = [f(b, a).alias(f"{name}{i}_{j}") for i, a in enumerate(xs) for j, b in enumerate(xs) for name, f in (("xy", F.regr_sxy), ("xx", F.regr_sxx), ("yy", F.regr_syy))]
    stats = base.agg(F.count("*").alias("rows"), *sums, *pairs).first()
    parts = [_numeric_correlations(df.sparkSession, encoding.numeric, stats)]
    if any(encoding.sizes):
        ones = base.select(F.explode("_act").alias("position"), *xs)
        counts = ones.groupBy("position").agg(F.count("*").alias("n"), *[F.count(x).alias(f"c{x}") for x in xs], *[F.sum(x).alias(f"s{x}") for x in xs])
        # Each indicator carries its name from here on, so that a filter on features reaches the grid's sides.
        indicators = counts.join(encoding.shared(encoding.vocabulary.select("position", "feature")), "position").checkpoint()
        parts += _mixed_correlations(encoding.numeric, indicators, stats)
        parts.append(_indicator_correlations(base, indicators, stats["rows"]))
    return reduce(DataFrame.unionByName, parts)


PAIR_COLUMNS = "row_feature string, col_feature string, correlation double, row_pos int, col_pos int"


def _numeric_correlations(spark: SparkSession, numeric: Sequence[str], stats: Row) -> DataFrame:
    """The correlations of the numeric columns, from one row of sums."""
    found = []
    for i, a in enumerate(numeric):
        for j, b in enumerate(numeric):
            xy, xx, yy = (stats[f"{name}{i}_{j}"] for name in ("xy", "xx", "yy"))
            known = xy is not None and xx and yy and xx > 0 and yy > 0
            found.append((a, b, xy / math.sqrt(xx * yy) if known else None, i + 1, j + 1))
    return spark.createDataFrame(found, PAIR_COLUMNS)


def _mixed_correlations(numeric: Sequence[str], indicators: DataFrame, stats: Row) -> list[DataFrame]:
    """The correlations of every numeric column with every indicator, in both orders."""
    out = []
    for i, name in enumerate(numeric):
        n, mean, spread = (F.lit(float(stats[f"{k}{i}"] or 0)) for k in "nmv")
        ones = F.col(f"c_x{i}").cast("double")
        together = F.coalesce(F.col(f"s_x{i}"), F.lit(0.0)) - ones * mean
        correlation = F.try_divide(together, F.sqrt(spread * F.try_divide(ones * (n - ones), n)))
        number, indicator = (F.lit(name), F.lit(i + 1)), (F.col("feature"), F.col("position"))
        for row, col in ((number, indicator), (indicator, number)):
            out.append(indicators.select(row[0].alias("row_feature"), col[0].alias("col_feature"), correlation.alias("correlation"), row[1].alias("row_pos"), col[1].alias("col_pos")))
    return out


def _indicator_correlations(base: DataFrame, indicators: DataFrame, total: int) -> DataFrame:
    """The correlations of all pairs of indicators; the result is that grid, hence the cross join."""
    both = base.select(F.explode("_act").alias("row_pos"), "_act").select("row_pos", F.explode("_act").alias("col_pos"))
    both = both.groupBy("row_pos", "col_pos").agg(F.count("*").alias("n_both"))
    left, right = (indicators.select(F.col("position").alias(f"{side}_pos"), F.col("feature").alias(f"{side}_feature"), F.col("n").cast("double").alias(f"n_{side}")) for side in ("row", "col"))
    n, a, b = F.lit(float(total)), F.col("n_row"), F.col("n_col")
    together = F.coalesce("n_both", F.lit(0)) - a * b / n
    spread = F.sqrt((a * (n - a) / n) * (b * (n - b) / n))
    return left.crossJoin(right).join(both, ["row_pos", "col_pos"], "left").select("row_feature", "col_feature", F.try_divide(together, spread).alias("correlation"), "row_pos", "col_pos")


def contingency_counts(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Counts of rows per (row value, column value); rows with a null in either are left out."""
    return (
        df.where(q(row_col).isNotNull() & q(col_col).isNotNull())
        .groupBy(q(row_col).alias(row_col), q(col_col).alias(col_col))
        .agg(F.count(F.lit(1)).alias("observed"))
    )


def chi2_survival(x: float, dof: int) -> float:
    """Upper-tail probability of the chi-square distribution: Q(dof/2, x/2)."""
    if dof <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    log_front = a * math.log(z) - z - math.lgamma(a)
    if z < a + 1.0:
        term = total = 1.0 / a
        k = a
        for _ in range(100_000):
            k += 1.0
            term *= z / k
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    # Lentz's continued fraction for Q(a, z).
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h


def chi_square_test(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Chi-square test of independence of two columns, one output row per cell.

    Margins, expected counts and the statistic are computed on the cluster; only
    totals reach the driver, for the p-value.  The result has a cell for every
    pair of values, also for pairs that never occur.  Yates' continuity
    correction applies when there is one degree of freedom; with none, chi2 is 0
    and the p-value 1.
    """
    counts = contingency_counts(df, row_col, col_col).checkpoint()
    rows = counts.groupBy(q(row_col)).agg(F.sum("observed").alias("_in_row"))
    columns = counts.groupBy(q(col_col)).agg(F.sum("observed").alias("_in_column"))
    size = counts.agg(F.sum("observed").alias("n"), F.count_distinct(q(row_col)).alias("rows"), F.count_distinct(q(col_col)).alias("columns")).first()
    dof = max(size["rows"] - 1, 0) * max(size["columns"] - 1, 0)
    expected = F.col("_in_row").cast("double") * F.col("_in_column") / F.lit(float(size["n"] or 1))
    cells = rows.crossJoin(columns).join(counts, [row_col, col_col], "left").select(
        q(row_col), q(col_col), F.coalesce("observed", F.lit(0).cast("bigint")).alias("observed"), expected.alias("expected")
    )
    chi2 = 0.0
    if dof:
        distance = F.abs(F.col("observed") - F.col("expected"))
        if dof == 1:
            distance = F.greatest(distance - 0.5, F.lit(0.0))
        chi2 = cells.agg(F.sum(distance * distance / F.col("expected"))).first()[0]
    p_value = chi2_survival(chi2, dof)
    return cells.select("*", F.lit(chi2).alias("chi2"), F.lit(p_value).alias("p_value"), F.lit(dof).alias("dof"))
