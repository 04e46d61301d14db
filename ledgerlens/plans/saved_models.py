"""Fitted missed-payment models kept on disk, with the encoding of the features they were fitted on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import LABEL
from ledgerlens.operators.encoding import Encoding, assemble_features
from ledgerlens.operators.forest import Forest
from ledgerlens.operators.models import fit_forest, fit_logistic, score
from ledgerlens.operators.retention import build_client_summary, build_model_dataset, client_class_features
from ledgerlens.plans.modelling import KEYS, complete_rows, model_inputs, training_rows
from ledgerlens.plans.primary import build_weighted_transactions, clean_checkout, clean_links, clean_payments
from ledgerlens.plans.refresh import merged_payments_in_order
from ledgerlens.sources.exports import export_state, read_export
from ledgerlens.sources.tables import path_exists, table_dir


@dataclass(frozen=True)
class SavedModels:
    encoding: Encoding
    logistic: LogisticRegressionModel
    forest: Forest

    def save(self, folder: str) -> None:
        """Write models and encoding below ``folder``; the layout comes last and marks them complete."""
        self.logistic.save(f"{folder}/logistic")
        self.forest.save(f"{folder}/forest")
        self.encoding.vocabulary.write.parquet(f"{folder}/vocabulary")
        layout = (list(self.encoding.numeric), list(self.encoding.categorical), list(self.encoding.sizes), self.encoding.small)
        spark = self.encoding.vocabulary.sparkSession
        spark.createDataFrame([layout], "numeric array<string>, categorical array<string>, sizes array<int>, small boolean").coalesce(1).write.parquet(f"{folder}/layout")

    def score(self, rows: DataFrame) -> DataFrame:
        """Predictions for the model rows without a null number; unknown categories count as none."""
        return score(assemble_features(complete_rows(rows), self.encoding, LABEL), self.logistic, self.forest, KEYS, LABEL)


def load_models(spark: SparkSession, folder: str) -> SavedModels | None:
    """The models saved below ``folder``, or ``None`` where none were saved completely."""
    if not path_exists(spark, f"{folder}/layout/_SUCCESS"):
        return None
    layout = spark.read.parquet(f"{folder}/layout").first()
    encoding = Encoding(tuple(layout["numeric"]), tuple(layout["categorical"]), tuple(layout["sizes"]), spark.read.parquet(f"{folder}/vocabulary"), layout["small"])
    return SavedModels(encoding, LogisticRegressionModel.load(f"{folder}/logistic"), Forest.load(spark, f"{folder}/forest"))


def client_models(spark: SparkSession, data_dir: str) -> SavedModels:
    """Both models fitted on all complete model rows, saved for the present state of the exports.

    They are fitted once; later calls load them until one of the three exports changes.
    """
    state = export_state(spark, data_dir, ("payments", "checkout_sessions", "payment_links"))
    folder = f"{table_dir(spark, 'missed_payment_models', data_dir)}/{state}"
    saved = load_models(spark, folder)
    if saved is None:
        inputs = model_inputs(spark, data_dir)
        rows = training_rows(inputs.kept, inputs.encoding)
        SavedModels(inputs.encoding, fit_logistic(rows), fit_forest(rows)).save(folder)
        saved = load_models(spark, folder)
    return saved


def refreshed_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dataset over the payments with the later export merged in."""
    checkout = clean_checkout(read_export(spark, data_dir, "checkout_sessions"))
    links = clean_links(read_export(spark, data_dir, "payment_links"))
    rows = build_weighted_transactions(clean_payments(merged_payments_in_order(spark, data_dir)), checkout, links)
    return build_model_dataset(build_client_summary(rows), client_class_features(rows))


def score_refreshed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed-payment predictions for all clients after a later export, from the models
    saved before it; nothing is fitted again."""
    return client_models(spark, data_dir).score(refreshed_model_rows(spark, data_dir))
