"""Sales analytics over the analytic zone or the equivalent sales facts.

All aggregations are hash aggregations with map-side partial combine, so a
very common state or agent only sends one partial row per task through the
shuffle.  Windows run over already-aggregated rows (per state and month, per
state and agent), never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realty_lake.functions import parse_rate, parse_value

def _count() -> Column:
    """Rows of a group, NULLs included."""
    return F.count(F.lit(1))


def sales_by_day_state(analytic: DataFrame) -> DataFrame:
    """Sales and total parsed value per batch date and state (NULLs are groups)."""
    return analytic.groupBy("date", "property_state").agg(
        _count().alias("n_sales"),
        F.sum(parse_value("property_value")).alias("total_value"),
    )


def typed_sales(analytic: DataFrame) -> DataFrame:
    """Every analytic row with typed price, rates and the two commission amounts."""
    value = parse_value("property_value")
    rate = parse_rate("total_comission_percentage")
    share = parse_rate("agent_comission_share")
    return analytic.select(
        "filepath",
        "_c0",
        "date",
        "property_state",
        "property_id",
        value.alias("value"),
        rate.alias("rate"),
        share.alias("share"),
        (value * rate).alias("commission"),
        (value * rate * share).alias("agent_amount"),
    )


def quarter_sales_by_state(analytic: DataFrame, start: str, end: str) -> DataFrame:
    """Sales, value and active days per state for batch dates in [start, end].

    The date bounds are a filter on the partition column, so only the folders
    of those dates are listed and read.
    """
    in_range = analytic.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return in_range.groupBy("property_state").agg(
        _count().alias("n_sales"),
        F.sum(parse_value("property_value")).alias("total_value"),
        F.countDistinct("date").alias("n_days"),
    )


def commission_by_agent_month(facts: DataFrame) -> DataFrame:
    """Per agent and calendar month: sales, sold value, commission and the agent's earnings."""
    rows = facts.where(F.col("agent_id").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("agent_id", "month").agg(
        _count().alias("n_sales"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_value"),
        F.coalesce(F.sum("commission"), F.lit(0.0)).alias("commission"),
        F.coalesce(F.sum("agent_amount"), F.lit(0.0)).alias("earnings"),
    )


def top_agents_by_state(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` agents with the highest sold value per state (ties by agent_id).

    Ranking with a filter on the rank lets Spark keep only the top ``k`` per
    state within each task before the shuffle (window group limit).
    """
    rows = facts.where(
        F.col("property_state").isNotNull() & F.col("agent_id").isNotNull() & F.col("value").isNotNull()
    )
    totals = rows.groupBy("property_state", "agent_id").agg(
        F.sum("value").alias("total_value"), _count().alias("n_sales")
    )
    order = Window.partitionBy("property_state").orderBy(F.desc("total_value"), F.asc("agent_id"))
    ranked = totals.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k)
    return ranked.select("property_state", "rank_no", "agent_id", "total_value", "n_sales")


def agent_monthly_rank(facts: DataFrame) -> DataFrame:
    """Dense rank of agents by sales within each month, and their share of the month.

    The dense rank of a count is the number of distinct higher counts plus one,
    so it is computed over the distinct (month, count) pairs, a far smaller
    table than the agents, and joined back.
    """
    rows = facts.where(F.col("agent_id").isNotNull() & F.col("month").isNotNull())
    counts = rows.groupBy("month", "agent_id").agg(_count().alias("n_sales"))
    levels = counts.groupBy("month", "n_sales").agg(F.sum("n_sales").alias("level_rows"))
    ranks = levels.select(
        "month",
        "n_sales",
        F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("n_sales"))).alias("rank_no"),
        F.sum("level_rows").over(Window.partitionBy("month")).alias("month_rows"),
    )
    return counts.join(ranks, ["month", "n_sales"]).select(
        "month",
        "agent_id",
        "n_sales",
        F.col("rank_no").cast("int").alias("rank_no"),
        (F.col("n_sales") / F.col("month_rows")).alias("share_of_month"),
    )


def _month_index(month: str) -> F.Column:
    return F.year(month) * 12 + F.month(month)


def monthly_state_moving_total(facts: DataFrame) -> DataFrame:
    """Per state and month: sold value and the total over that month and the two before.

    The frame is a range over a month number, so calendar months without
    sales count as zero rather than shifting the window.
    """
    rows = facts.where(F.col("property_state").isNotNull() & F.col("month").isNotNull())
    totals = rows.groupBy("property_state", "month").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_value")
    )
    frame = Window.partitionBy("property_state").orderBy(_month_index("month")).rangeBetween(-2, 0)
    return totals.select(
        "property_state",
        "month",
        "total_value",
        F.sum("total_value").over(frame).cast("bigint").alias("moving_3m"),
    )


def state_month_rollup(facts: DataFrame) -> DataFrame:
    """Counts and value by (state, month), per-state subtotals and a grand total.

    grouping_level is 0, 1 or 2 and tells a subtotal apart from a NULL state
    or month.
    """
    rolled = facts.rollup("property_state", "month").agg(
        _count().alias("n_sales"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_value"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("grouping_level"), "property_state", "month", "n_sales", "total_value"
    )


# Percentiles reported by the quantile queries.
QUANTILES = [0.1, 0.5, 0.9]


def price_quantiles_by_state(facts: DataFrame) -> DataFrame:
    """Exact interpolated 10th, 50th and 90th percentiles of value per state.

    Spark's exact percentile keeps one count per distinct value, so a state's
    memory is bounded by its distinct prices, not its rows.
    """
    rows = facts.where(F.col("property_state").isNotNull() & F.col("value").isNotNull())
    agg = rows.groupBy("property_state").agg(
        _count().alias("n"), F.percentile(F.col("value"), F.array(*map(F.lit, QUANTILES))).alias("q")
    )
    return agg.select(
        "property_state", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])]
    )


def median_and_mad(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, med, mad): exact median of ``value`` per key and median absolute deviation from it.

    Both are taken from one count per key and distinct value, so the rows are read once.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    counts = known.groupBy(key, value).agg(_count().alias("n"))
    med = counts.groupBy(key).agg(F.percentile(value, 0.5, F.col("n")).alias("med"))
    deviation = F.abs(F.col(value) - F.col("med"))
    return counts.join(med, key).groupBy(key, "med").agg(F.percentile(deviation, 0.5, F.col("n")).alias("mad"))


def price_outliers(facts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Sales whose robust z-score 0.6745 (value - median) / MAD exceeds ``threshold``.

    Median and MAD are exact per state; states with MAD 0 give no rows.  Both
    are small per-state aggregates joined back to the rows.
    """
    rows = facts.where(F.col("property_state").isNotNull() & F.col("value").isNotNull())
    spread = median_and_mad(rows, "property_state", "value").where(F.col("mad") > 0)
    scored = rows.join(spread, "property_state").withColumn(
        "z", F.lit(0.6745) * (F.col("value") - F.col("med")) / F.col("mad")
    )
    return scored.where(F.abs("z") > threshold).select(
        F.col("source_file").alias("filepath"), "_c0", "property_state", "value", "med", "mad", "z"
    )


def state_share_shift(facts: DataFrame) -> DataFrame:
    """Each state's share of its month's sales and the change from the previous calendar month.

    The previous share is 0 when the state had no sales then, and NULL in the
    first month of the data.  Everything is computed over per-(state, month)
    counts.
    """
    rows = facts.where(F.col("month").isNotNull())
    counts = rows.groupBy("property_state", "month").agg(_count().alias("n_sales"))
    months = counts.groupBy("month").agg(F.sum("n_sales").alias("month_sales"))
    months = months.withColumn("first_month", counts.agg(F.min("month")).scalar())
    shares = counts.join(months, "month").withColumn("share", F.col("n_sales") / F.col("month_sales"))
    previous = shares.select(
        "property_state",
        F.add_months("month", 1).alias("month"),
        F.col("share").alias("prev"),
    )
    # A NULL state is a group of its own, so match it null-safely.
    joined = shares.alias("s").join(
        previous.alias("p"),
        F.col("s.property_state").eqNullSafe(F.col("p.property_state")) & (F.col("s.month") == F.col("p.month")),
        "left",
    )
    previous_share = F.when(F.col("s.month") == F.col("s.first_month"), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("p.prev"), F.lit(0.0))
    )
    return joined.select(
        F.col("s.property_state").alias("property_state"),
        F.col("s.month").alias("month"),
        F.col("s.n_sales").alias("n_sales"),
        F.col("s.share").alias("share"),
        previous_share.alias("previous_share"),
        (F.col("s.share") - previous_share).alias("change"),
    )


def self_dealing_sales(facts: DataFrame) -> DataFrame:
    """Current sales whose buyer and seller have the same taxpayer number."""
    same = facts.where(F.col("seller_id").isNotNull() & (F.col("seller_id") == F.col("buyer_id")))
    return same.select("source_file", "_c0", F.col("seller_id").alias("person_id"), "property_id", "value")
