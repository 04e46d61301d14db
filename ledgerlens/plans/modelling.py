"""Missed-payment modelling jobs over the model dataset."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, RANDOM_STATE, TEST_SIZE
from ledgerlens.operators.encoding import Encoding, assemble_features, feature_names, fit_encoding, long_features, one_hot_long
from ledgerlens.operators.forest import Forest
from ledgerlens.operators.models import (
    classification_report,
    fit_forest,
    fit_logistic,
    forest_importances,
    logistic_coefficients,
    score,
    stable_layout,
    stratified_split,
)
from ledgerlens.operators.reports import top_k
from ledgerlens.plans.retention import model_dataset_frame
from ledgerlens.sources.tables import materialize

log = logging.getLogger(__name__)

KEYS = ["client_id", "postcode"]
PREDICTIONS = {"logistic": "lr_prediction", "random_forest": "rf_prediction"}


@dataclass
class ModelInputs:
    """The model rows and their encoding, computed once per job."""

    rows: DataFrame          # all model dataset rows
    kept: DataFrame          # rows with every numeric feature present
    left_out: int            # rows dropped for a null numeric feature
    encoding: Encoding


def model_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    """Model rows (materialised once), vocabulary taken over all rows before any split."""
    return inputs_from_rows(materialize(model_dataset_frame(spark, data_dir)))


def complete_rows(rows: DataFrame) -> DataFrame:
    """The rows in which no numeric feature is null; absent features are no hindrance."""
    return rows.na.drop(subset=[c for c in NUMERIC_FEATURES if c in rows.columns])


def inputs_from_rows(rows: DataFrame) -> ModelInputs:
    """Encoding of already materialised model dataset rows, from whichever features they have."""
    encoding = fit_encoding(rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    kept = complete_rows(rows)
    left_out = rows.count() - kept.count()
    if left_out:
        log.warning("left out %d model rows with a null numeric feature", left_out)
    return ModelInputs(rows, kept, left_out, encoding)


def one_hot_client_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot indicators of postcode and class day, time and type for each model row,
    dropping each column's first category."""
    inputs = model_inputs(spark, data_dir)
    return one_hot_long(inputs.rows, KEYS, inputs.encoding).drop("position")


def feature_matrix(inputs: ModelInputs) -> DataFrame:
    """Every feature of every complete row with the row's label, in long form."""
    return long_features(inputs.kept, [*KEYS, LABEL], inputs.encoding).select(*KEYS, "feature", "position", "value", LABEL)


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and one-hot features with the label for each complete model row, in long form."""
    return feature_matrix(model_inputs(spark, data_dir))


def split_frame(inputs: ModelInputs, test_size: float = TEST_SIZE, seed: int = RANDOM_STATE) -> DataFrame:
    return stratified_split(inputs.kept, LABEL, KEYS, test_size, seed)


def stratified_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split of the complete model rows with exact, stratified sizes."""
    return split_frame(model_inputs(spark, data_dir)).select(*KEYS, LABEL, "is_test")


def training_rows(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Encoded rows in a fixed layout, stored once for all fits."""
    return materialize(stable_layout(assemble_features(rows, encoding, LABEL), KEYS))


def logistic_missed_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularised logistic regression of missed_payment on all complete model
    rows, as coefficients and odds ratios."""
    inputs = model_inputs(spark, data_dir)
    return logistic_coefficients(fit_logistic(training_rows(inputs.kept, inputs.encoding)), feature_names(inputs.encoding))


@dataclass
class TrainedModels:
    inputs: ModelInputs
    split: DataFrame
    train: DataFrame
    test: DataFrame
    logistic: LogisticRegressionModel | None
    forest: Forest | None


def train_models(
    spark: SparkSession, data_dir: str, *, logistic: bool = True, forest: bool = True
) -> TrainedModels:
    """Split, then fit the models on the training rows."""
    return train_from_inputs(model_inputs(spark, data_dir), logistic=logistic, forest=forest)


def train_from_inputs(inputs: ModelInputs, *, logistic: bool = True, forest: bool = True) -> TrainedModels:
    """Split the encoded model rows and fit both models on the training rows."""
    split = materialize(split_frame(inputs))
    train = training_rows(split.where(~F.col("is_test")), inputs.encoding)
    test = assemble_features(split.where("is_test"), inputs.encoding, LABEL)
    return TrainedModels(
        inputs, split, train, test, fit_logistic(train) if logistic else None, fit_forest(train) if forest else None
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importances of a 300-tree forest fitted on the training rows."""
    models = train_models(spark, data_dir, logistic=False)
    return forest_importances(models.forest, feature_names(models.inputs.encoding))


def top10_forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features with the highest forest importance."""
    imp = forest_feature_importance(spark, data_dir)
    return top_k(imp, [F.desc("importance"), F.asc("feature")], 10).select("rank", "feature", "importance")


def score_test_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of both models, fitted on the training rows, for the test rows."""
    models = train_models(spark, data_dir)
    return score(models.test, models.logistic, models.forest, KEYS, LABEL)


def missed_payment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages for both models."""
    scored = materialize(score_test_clients(spark, data_dir))
    return classification_report(scored, LABEL, PREDICTIONS)


def train_missed_payment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 75/25, fit both models and report them on the test rows.

    Returns one row per model with its training and test sizes, accuracy and
    macro and weighted F1.
    """
    models = train_models(spark, data_dir)
    scored = materialize(score(models.test, models.logistic, models.forest, KEYS, LABEL))
    report = classification_report(scored, LABEL, PREDICTIONS)
    n_train = models.train.count()
    n_test = scored.count()
    wide = report.groupBy("model").agg(
        F.max(F.when(F.col("label") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("label") == "macro avg", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("label") == "weighted avg", F.col("f1"))).alias("weighted_f1"),
    )
    return wide.select(
        "model", F.lit(n_train).cast("bigint").alias("train_rows"), F.lit(n_test).cast("bigint").alias("test_rows"),
        "accuracy", "macro_f1", "weighted_f1",
    )
