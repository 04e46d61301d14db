"""The full analytics run: every result and both fitted models, saved together."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import LABEL, PROTECTED_COLUMNS
from ledgerlens.operators.encoding import feature_names
from ledgerlens.operators.joins import WEIGHT
from ledgerlens.operators.models import classification_report, forest_importances, logistic_coefficients
from ledgerlens.operators.retention import build_client_summary, build_model_dataset, client_class_features
from ledgerlens.operators.stats import chi_square_test
from ledgerlens.operators.validate import quality_profile
from ledgerlens.plans.modelling import KEYS, PREDICTIONS, feature_matrix, inputs_from_rows, train_from_inputs
from ledgerlens.plans.primary import build_transactions, build_weighted_transactions, load_clean_tables, transaction_columns
from ledgerlens.plans.saved_models import SavedModels, load_models
from ledgerlens.plans.unified import UNIFIED_COLUMNS, client_level_frame, correlation_from, unified_frame
from ledgerlens.sources.exports import ROW_POS
from ledgerlens.sources.tables import latest_table, materialize, table_dir, write_table

log = logging.getLogger(__name__)

RUNS = "analysis_runs"
MODELS = "fitted_models"
PAYMENT_COLUMNS = [*(c for c in PROTECTED_COLUMNS["payments"] if c != "checkout_line_item_summary"), ROW_POS]
WEIGHTED_COLUMNS = ["client_id", "postcode", "created_at", "amount", "amount_refunded", "class_day", "class_time", "class_type", WEIGHT, ROW_POS]


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage over the three exports, save each result as a table and both models beside them.

    Returns the run's list: ``stage``, ``result``, ``row_count`` and ``path``.  The
    list is written last, so readers see a run only when all of it is there,
    and the newest list never names tables of another run.  Every stage reads what
    earlier ones saved.
    """
    folder = f"{table_dir(spark, 'analysis_results', data_dir)}/{uuid.uuid4().hex}"
    saved: list[tuple[int, str, int, str]] = []

    def keep(name: str, result: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        result.write.parquet(path)
        result = spark.read.parquet(path)
        saved.append((len(saved) + 1, name, result.count(), path))
        return result

    payments, checkout, links = load_clean_tables(spark, data_dir)
    payments = materialize(payments.select(*[c for c in PAYMENT_COLUMNS if c in payments.columns]))
    transactions = keep("build_transaction_dataset", transaction_columns(build_transactions(payments, checkout, links)))
    # The rollups read one row per payment carrying its session-match weight
    # rather than the (larger) transaction rows; the results are the same.
    weighted = build_weighted_transactions(payments, checkout, links)
    weighted = materialize(weighted.select(*[c for c in WEIGHTED_COLUMNS if c in weighted.columns]))
    summary = keep("client_retention_summary", build_client_summary(weighted))
    dataset = keep("build_model_dataset", build_model_dataset(summary, client_class_features(weighted)))

    inputs = inputs_from_rows(dataset)
    keep("model_feature_matrix", feature_matrix(inputs))
    models = train_from_inputs(inputs)
    keep("stratified_test_split", models.split.select(*KEYS, LABEL, "is_test"))
    names = feature_names(inputs.encoding)
    keep("logistic_missed_payment", logistic_coefficients(models.logistic, names))
    keep("forest_feature_importance", forest_importances(models.forest, names))
    SavedModels(inputs.encoding, models.logistic, models.forest).save(f"{folder}/{MODELS}")
    fitted = load_models(spark, f"{folder}/{MODELS}")
    scores = keep("score_test_clients", fitted.score(models.split.where("is_test")))
    keep("missed_payment_classification_report", classification_report(scores, LABEL, PREDICTIONS))

    keep("load_unified_payments", unified_frame(spark, data_dir).select(*UNIFIED_COLUMNS))
    rollup = keep("client_level_unified", client_level_frame(spark, data_dir))
    keep("unified_correlation_matrix", correlation_from(rollup).select("row_feature", "col_feature", "correlation"))
    keep("postcode_missed_chi_square", chi_square_test(summary, "postcode", LABEL))
    quality = keep("transaction_quality_top10", quality_profile(transactions).where("rank <= 10"))
    for r in quality.orderBy("rank").collect():
        log.info("null share %s: %.4f (%s nulls)", r["column"], r["null_pct"] or 0.0, r["null_count"])

    listed = spark.createDataFrame(saved, "stage int, result string, row_count bigint, path string")
    return write_table(listed.coalesce(1), RUNS, scope=data_dir)


def saved_result(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Result ``name`` of the newest complete run over the exports in ``data_dir``."""
    row = _latest_run(spark, data_dir).where(F.col("result") == name).first()
    if row is None:
        raise KeyError(f"the saved run has no result {name!r}")
    return spark.read.parquet(row["path"])


def saved_run_models(spark: SparkSession, data_dir: str) -> SavedModels:
    """Both models of the newest complete run."""
    path = _latest_run(spark, data_dir).first()["path"]
    return load_models(spark, f"{path.rsplit('/', 1)[0]}/{MODELS}")


def _latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = latest_table(spark, RUNS, scope=data_dir)
    if listed is None:
        raise FileNotFoundError(f"no complete analysis run over {data_dir} has been saved")
    return listed


def saved_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis, save every result and both models for later sessions, and
    count the rows of the saved copies."""
    return run_analysis(spark, data_dir).select("result", "row_count")


def analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save every stage from the three exports to models and statistics; returns
    the stages in order with the rows and the place of each saved table."""
    return run_analysis(spark, data_dir).orderBy("stage")
