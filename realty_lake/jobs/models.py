"""Jobs that learn from the sales: price predictions for drafted deals, anomaly scores,
and linking of appearances without a usable taxpayer number."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from realty_lake.jobs.sales import facts
from realty_lake.operators import model, resolution
from realty_lake.sources.tables import current_rows, read_table
from realty_lake.workspace import run_folder

log = logging.getLogger(__name__)


def property_value_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted price of every drafted sale from a model learned on the landed sales.

    The model is saved in a run folder and read back for scoring; its mean
    absolute error and the state-median baseline's are stored beside it.
    """
    path = run_folder(spark, "price-model")
    model.fit_price_model(facts(spark, tables_dir)).save(path)
    fitted = model.PriceModel.load(spark, path)
    drafts = read_table(spark, tables_dir, "deal_drafts")
    predictions = model.predict_prices(fitted, drafts.drop("property_value"))
    errors = model.price_errors(fitted, predictions, drafts)
    errors.write.parquet(f"{path}/errors")
    report = spark.read.parquet(f"{path}/errors").first()
    log.info("price model MAE %.0f, state-median baseline %.0f over %d drafts", report.model_mae or 0,
             report.baseline_mae or 0, report.n_drafts)
    return predictions


def deal_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current sale scored for how unusual it is."""
    return model.deal_anomaly_scores(facts(spark, tables_dir))


def person_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances without a valid taxpayer number linked to known persons by phone or name."""
    return resolution.resolve_persons(current_rows(read_table(spark, tables_dir, "landed_sales")))
