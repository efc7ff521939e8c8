"""Sale-price model and anomaly scores for deals.

The price model is learned with aggregations only: the median price per
state, the last known price of each property, and the median ratio between a
property's consecutive sale prices.  A drafted sale of a property sold before
is predicted as its last price times that ratio (resales follow the previous
price closely), any other as its state's median (the minimiser of absolute
error within the state), else the overall median.  Fitting and scoring are
joins and grouped aggregates, so they scale with the sales; the model is
three small tables saved as Parquet.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.functions import cpf_is_valid, flatten_address, state_or_null
from realty_lake.operators.properties import sales_of_properties
from realty_lake.operators.sales import median_and_mad
from realty_lake.schemas import CPF_COLUMNS
from realty_lake.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceModel:
    """State medians, last price per property, and one row of global parameters."""

    state_medians: DataFrame
    last_prices: DataFrame
    params: DataFrame

    def save(self, path: str) -> None:
        for name in ("state_medians", "last_prices", "params"):
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in ("state_medians", "last_prices", "params")))


def fit_price_model(facts: DataFrame) -> PriceModel:
    """Learn the model from sales facts (rows without a parsed value are ignored)."""
    priced = facts.where(F.col("value").isNotNull())
    state_medians = priced.where(F.col("property_state").isNotNull()).groupBy("property_state").agg(
        F.percentile("value", 0.5).alias("state_median")
    )
    history = sales_of_properties(priced)
    last_prices = history.groupBy("property_id").agg(F.max_by("value", "sale_no").alias("last_value"))
    ratios = history.where(F.col("previous_value") > 0).select((F.col("value") / F.col("previous_value")).alias("r"))
    params = priced.agg(F.percentile("value", 0.5).alias("overall_median")).select(
        "overall_median",
        F.coalesce(ratios.agg(F.percentile("r", 0.5)).scalar(), F.lit(1.0)).alias("resale_ratio"),
    )
    return PriceModel(state_medians, last_prices, params)


def draft_state(address: Column | str) -> Column:
    """The state of a drafted (multi-line) address, as the trusted rule reads it once flattened."""
    return state_or_null(flatten_address(address))


def predict_prices(model: PriceModel, drafts: DataFrame) -> DataFrame:
    """Drafts with ``predicted_value``; the draft's own price is never used."""
    features = drafts.select("plan_id", "row_index", "property_id", draft_state("property_address").alias("property_state"))
    overall = model.params.select("overall_median").scalar()
    ratio = model.params.select("resale_ratio").scalar()
    joined = features.join(model.last_prices, "property_id", "left").join(model.state_medians, "property_state", "left")
    prediction = F.coalesce(F.col("last_value") * ratio, F.col("state_median"), overall)
    return joined.select("plan_id", "row_index", F.greatest(prediction.cast("double"), F.lit(0.0)).alias("predicted_value"))


def price_errors(model: PriceModel, predictions: DataFrame, drafts: DataFrame) -> DataFrame:
    """One row: mean absolute error of the model and of the state-median baseline over the drafts."""
    truth = drafts.select("plan_id", "row_index", "property_value", draft_state("property_address").alias("property_state"))
    overall = model.params.select("overall_median").scalar()
    scored = predictions.join(truth, ["plan_id", "row_index"]).join(model.state_medians, "property_state", "left")
    baseline = F.coalesce(F.col("state_median"), overall)
    return scored.agg(
        F.avg(F.abs(F.col("predicted_value") - F.col("property_value"))).alias("model_mae"),
        F.avg(F.abs(baseline - F.col("property_value"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_drafts"),
    )


# Weights of the anomaly components, in units of a robust z-score.
ANOMALY_WEIGHTS = {
    "price": 1.0,
    "terms": 1.0,
    "agent_share": 1.0,
    "self_dealing": 4.0,
    "bad_cpf": 2.0,
    "unparsed": 3.0,
}


def _robust_z(value: Column, med: Column, mad: Column) -> Column:
    return F.when(mad > 0, F.abs(F.lit(0.6745) * (value - med) / mad)).otherwise(F.lit(0.0))


def deal_anomaly_scores(facts: DataFrame) -> DataFrame:
    """Score every current sale: the larger, the more unusual its combination.

    Components: the price's robust z-score within its state; how rare its
    (rate, share) pair is (-log10 of its share of sales); the agent share's
    robust z-score against the agent's own deals; buyer equal to seller;
    taxpayer numbers failing their check digits; price or rates that do not
    parse.  Every baseline is a grouped aggregate joined back by key.  The baselines are
    stored first: Spark then knows how small they are and broadcasts them, instead of
    sending all sales of a large state to one task.
    """
    states = median_and_mad(facts, "property_state", "value").withColumnsRenamed({"med": "state_med", "mad": "state_mad"})
    agents = median_and_mad(facts, "agent_id", "share").withColumnsRenamed({"med": "agent_med", "mad": "agent_mad"})
    terms = facts.groupBy("rate", "share").agg(F.count(F.lit(1)).alias("pair_n"))
    states, agents, terms = (materialize(df, "deal-baselines") for df in (states, agents, terms))
    n_total = facts.agg(F.count(F.lit(1))).scalar()
    rows = (
        facts.join(states, "property_state", "left")
        .join(agents, "agent_id", "left")
        .join(terms, ["rate", "share"], "left")
    )
    components = {
        "price": F.coalesce(_robust_z(F.col("value"), F.col("state_med"), F.col("state_mad")), F.lit(0.0)),
        "terms": F.coalesce(-F.log10(F.col("pair_n") / n_total), F.lit(0.0)),
        "agent_share": F.coalesce(_robust_z(F.col("share"), F.col("agent_med"), F.col("agent_mad")), F.lit(0.0)),
        "self_dealing": F.coalesce((F.col("seller_id") == F.col("buyer_id")).cast("double"), F.lit(0.0)),
        "bad_cpf": sum(
            ((F.col(c).isNotNull() & ~cpf_is_valid(c)).cast("double") for c in CPF_COLUMNS), F.lit(0.0)
        ),
        "unparsed": (
            F.col("value").isNull().cast("double") + F.col("rate").isNull().cast("double") + F.col("share").isNull().cast("double")
        ),
    }
    score = sum((F.lit(w) * components[k] for k, w in ANOMALY_WEIGHTS.items()), F.lit(0.0))
    return rows.select(
        "source_file",
        "_c0",
        "property_state",
        "agent_id",
        "value",
        *[components[k].alias(f"{k}_component") for k in ANOMALY_WEIGHTS],
        score.alias("score"),
    )
