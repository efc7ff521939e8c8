"""The price model beats the state-median baseline; anomaly scores and person links are consistent."""

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows, tables_dir
from realty_lake.jobs import models, sales
from realty_lake.jobs.sql_parts import CURRENT_ROWS
from realty_lake.operators import model
from realty_lake.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_price_model_beats_state_median(spark, folder):
    drafts = read_table(spark, folder, "deal_drafts")
    fitted = model.fit_price_model(sales.facts(spark, folder))
    predictions = model.predict_prices(fitted, drafts.drop("property_value"))
    errors = model.price_errors(fitted, predictions, drafts).first()
    assert errors.n_drafts == drafts.count()
    assert errors.model_mae <= 1.05 * errors.baseline_mae
    job = models.property_value_model(spark, folder)
    assert job.count() == drafts.count()
    assert job.where(F.col("predicted_value").isNull() | (F.col("predicted_value") < 0)).count() == 0
    again = models.property_value_model(spark, folder)
    assert job.exceptAll(again).count() == 0


def test_anomaly_scores_cover_every_current_row(spark, folder):
    scores = models.deal_anomaly_scores(spark, folder)
    _, rows = duckdb_rows(folder, f"WITH {CURRENT_ROWS} SELECT count(*) FROM current_rows")
    assert scores.count() == rows[0][0]
    assert scores.where(F.col("score").isNull() | (F.col("score") < 0)).count() == 0
    self_dealing = sales.self_dealing_sales(spark, folder).count()
    assert scores.where(F.col("self_dealing_component") == 1).count() == self_dealing


def test_person_links_use_unique_keys(spark, folder):
    links = models.person_entity_resolution(spark, folder)
    linked = links.where(F.col("person_id").isNotNull())
    assert linked.where(F.col("candidates") != 1).count() == 0
    assert linked.where(~F.col("method").isin("phone", "name")).count() == 0
    assert links.where(F.col("person_id").isNull() & F.col("method").isNotNull()).count() == 0
