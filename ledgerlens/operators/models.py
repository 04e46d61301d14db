"""Missed-payment models: feature assembly, exact stratified split, model fits, reports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import FOREST_MAX_DEPTH, FOREST_TREES, LOGISTIC_MAX_ITER, RANDOM_STATE, TEST_SIZE
from ledgerlens.operators.cleaning import q
from ledgerlens.operators.encoding import FEATURES
from ledgerlens.operators.forest import Forest, grow_forest

ROWS_PER_TRAINING_PARTITION = 100_000


def split_quotas(class_counts: dict, test_size: float) -> dict:
    """Exact number of test rows per class: ``ceil(test_size * n)`` shared by largest remainder."""
    n = sum(class_counts.values())
    t = math.ceil(test_size * n)
    if len(class_counts) == 1:
        return {c: t for c in class_counts}
    small = [c for c, k in class_counts.items() if k < 2]
    if small:
        raise ValueError(f"label value(s) {small} have a single row; a stratified split needs at least two")
    quotas = {c: (k * t) // n for c, k in class_counts.items()}
    remainders = sorted(class_counts, key=lambda c: (-((class_counts[c] * t) % n), str(c)))
    for c in remainders[: t - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


_BUCKET_BITS = 10


def stratified_split(
    df: DataFrame,
    label: str,
    key_columns: Sequence[str],
    test_size: float = TEST_SIZE,
    seed: int = RANDOM_STATE,
) -> DataFrame:
    """Add ``is_test``: an exact-size, seeded split stratified by ``label``.

    Rows are ordered within their class by a seeded 64-bit hash of their key,
    and the first ``quota`` rows of each class are test rows.  To avoid
    sorting a whole class in one task, the hash range is cut into 1024
    order-preserving buckets whose sizes are counted first; rows in buckets
    below a class's boundary bucket are test rows, and only the boundary
    bucket is ranked.  The same input and seed give the same split.
    """
    keys = [q(k) for k in key_columns]
    h = F.xxhash64(F.lit(seed), *keys)
    work = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - _BUCKET_BITS))
    counts = {r[label]: int(r["n"]) for r in work.groupBy(q(label).alias(label)).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, test_size)
    bucket_rows = work.groupBy(q(label).alias(label), "_b").agg(F.count(F.lit(1)).alias("n")).collect()
    boundary: dict = {}
    for c, quota in quotas.items():
        acc = 0
        chosen = None
        for r in sorted((r for r in bucket_rows if r[label] == c), key=lambda r: r["_b"]):
            if acc + r["n"] >= quota:
                chosen = (r["_b"], quota - acc)
                break
            acc += r["n"]
        boundary[c] = chosen if chosen is not None else (None, 0)
    lab = q(label)
    below = F.lit(False)
    at_boundary = F.lit(False)
    for c, (b, _) in boundary.items():
        if b is None:
            continue
        below = below | ((lab == F.lit(c)) & (F.col("_b") < F.lit(b)))
        at_boundary = at_boundary | ((lab == F.lit(c)) & (F.col("_b") == F.lit(b)))
    need = F.create_map(*[x for c, (b, r) in boundary.items() if b is not None for x in (F.lit(c), F.lit(r))]) if any(
        b is not None for b, _ in boundary.values()
    ) else None
    edge = work.where(at_boundary)
    if need is not None:
        rank = F.row_number().over(Window.partitionBy(lab, F.col("_b")).orderBy("_h", *keys))
        edge_test = edge.withColumn("_r", rank).where(F.col("_r") <= F.element_at(need, lab)).select(
            *[q(k).alias(f"_e_{k}") for k in key_columns]
        ).withColumn("_edge", F.lit(True))
        cond = None
        for k in key_columns:
            part = q(k).eqNullSafe(F.col(f"_e_{k}"))
            cond = part if cond is None else cond & part
        work = work.join(edge_test, cond, "left").drop(*[f"_e_{k}" for k in key_columns])
        is_test = below | F.coalesce(F.col("_edge"), F.lit(False))
    else:
        is_test = below
    return work.withColumn("is_test", is_test).drop("_h", "_b", "_edge")


def stable_layout(df: DataFrame, key_columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Give rows a fixed partition and order, so seeded fits repeat exactly.

    Bootstrap sampling draws per row from a stream seeded by the partition
    index, and shuffles do not fix the order of rows inside a partition, so
    without this two fits with the same seed can differ.  Rows are
    hash-partitioned on the key and sorted by the key inside each partition.
    The partition count follows from the row count (about 100,000 rows per
    partition) and nothing else, so it is the same on every cluster, and small
    training sets are not spread thin.
    """
    if partitions is None:
        partitions = max(1, math.ceil(df.count() / ROWS_PER_TRAINING_PARTITION))
    n = partitions
    keys = [q(k) for k in key_columns]
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def fit_logistic(train: DataFrame, max_iter: int = LOGISTIC_MAX_ITER) -> LogisticRegressionModel:
    """L2-regularised logistic regression: minimises sum of log-losses + 1/2 |w|^2.

    MLlib averages the loss over rows, so the penalty weight is 1/n; the
    features are not standardised and the intercept is not penalised.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol="label",
        maxIter=max_iter,
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-10,
        family="binomial",
    )
    return lr.fit(train)


def fit_forest(
    train: DataFrame,
    num_trees: int = FOREST_TREES,
    max_depth: int = FOREST_MAX_DEPTH,
    seed: int = RANDOM_STATE,
    max_bins: int = 128,
) -> Forest:
    """Random forest: Gini impurity, bootstrap samples of all rows, sqrt(features) per split, deep trees.

    Deep trees grow with the rows, so they are grown and stay in Spark tasks.
    """
    return grow_forest(train, num_trees, max_depth, max_bins, seed)


def logistic_coefficients(model: LogisticRegressionModel, names: Sequence[str]) -> DataFrame:
    """``feature``, ``coefficient``, ``odds_ratio`` and ``rank`` (coefficient descending), intercept included."""
    coefs = list(zip(names, [float(x) for x in model.coefficients.toArray()]))
    coefs.append(("intercept", float(model.intercept)))
    coefs.sort(key=lambda fc: (-fc[1], fc[0]))
    rows = [(f, c, math.exp(c) if c < 709 else float("inf"), i + 1) for i, (f, c) in enumerate(coefs)]
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, coefficient double, odds_ratio double, rank int")


def forest_importances(model: Forest, names: Sequence[str]) -> DataFrame:
    """``feature`` and normalised impurity ``importance`` (sums to 1)."""
    imp = model.importances()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(names)]
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, importance double")


def score(
    test: DataFrame,
    lr_model: LogisticRegressionModel,
    rf_model: Forest,
    key_columns: Sequence[str],
    label: str,
) -> DataFrame:
    """Logistic probability and predictions of both models for the given rows."""
    lr = lr_model.transform(test).select(
        *[q(k) for k in key_columns], q(label), FEATURES,
        vector_to_array("probability")[1].alias("lr_probability"),
    )
    both = rf_model.transform(lr)
    return both.select(
        *[q(k) for k in key_columns],
        q(label).cast("int").alias(label),
        F.col("lr_probability"),
        (F.col("lr_probability") >= 0.5).cast("int").alias("lr_prediction"),
        F.col("prediction").cast("int").alias("rf_prediction"),
    )


def classification_report(scored: DataFrame, label: str, predictions: dict[str, str]) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Only the confusion counts (at most classes squared per model) reach the
    driver.  A metric with a zero denominator is 0.
    """
    rows = []
    for model_name, pred_col in predictions.items():
        conf = {
            (int(r["t"]), int(r["p"])): int(r["n"])
            for r in scored.groupBy(q(label).alias("t"), q(pred_col).alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
        }
        classes = sorted({t for t, _ in conf} | {p for _, p in conf})
        total = sum(conf.values())
        per = []
        for c in classes:
            tp = conf.get((c, c), 0)
            fp = sum(v for (t, p), v in conf.items() if p == c and t != c)
            fn = sum(v for (t, p), v in conf.items() if t == c and p != c)
            prec = tp / (tp + fp) if tp + fp else 0.0
            rec = tp / (tp + fn) if tp + fn else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            support = tp + fn
            per.append((str(c), prec, rec, f1, support))
            rows.append((model_name, str(c), prec, rec, f1, support))
        acc = sum(conf.get((c, c), 0) for c in classes) / total if total else 0.0
        rows.append((model_name, "accuracy", acc, acc, acc, total))
        k = len(per) or 1
        rows.append((model_name, "macro avg", sum(r[1] for r in per) / k, sum(r[2] for r in per) / k, sum(r[3] for r in per) / k, total))
        w = total or 1
        rows.append((
            model_name, "weighted avg",
            sum(r[1] * r[4] for r in per) / w, sum(r[2] * r[4] for r in per) / w, sum(r[3] * r[4] for r in per) / w, total,
        ))
    return SparkSession.getActiveSession().createDataFrame(
        rows, "model string, label string, precision double, recall double, f1 double, support bigint"
    )
