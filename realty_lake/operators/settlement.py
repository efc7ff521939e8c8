"""Monthly settlement of agents' earnings: as known when the month was closed, and as known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realty_lake.functions import batch_date, parse_value, person_id

AMOUNT_TYPE = "decimal(20,2)"


def exact_rate(column: str) -> Column:
    """A rate written '0.' and digits as a decimal, exact up to ten of them; anything else is NULL."""
    return F.when(F.col(column).rlike(r"^0\.[0-9]+\z"), F.col(column).try_cast("decimal(12,10)"))


def agent_amount() -> Column:
    """The agent's part of a sale's commission, rounded half up to the cent; 0 if any field is unreadable."""
    value = parse_value("property_value").cast("decimal(9,0)")
    exact = value * exact_rate("total_comission_percentage") * exact_rate("agent_comission_share")
    return F.coalesce(F.round(exact, 2), F.lit(0)).cast(AMOUNT_TYPE)


def deliveries_of_closed_months(landed: DataFrame) -> DataFrame:
    """Per file of a dated batch: its month, its latest delivery, and the latest one before the month
    was closed (``settled_at``, else NULL): at the start of the second day of the next month."""
    # The rules read a copy of the name: filters on the join key would be repeated on every row.
    each = landed.groupBy("source_file", "landed_at").agg(F.max("source_file").alias("name"))
    dated = each.withColumn("month", F.trunc(batch_date("name"), "month").cast("date"))
    closed_at = F.date_add(F.add_months("month", 1), 1).cast("timestamp_ntz")
    return dated.groupBy("source_file").agg(
        F.first("month").alias("month"),
        F.max("landed_at").alias("current_at"),
        F.max(F.when(F.col("landed_at") < closed_at, F.col("landed_at"))).alias("settled_at"),
    )


def settle_commissions(landed: DataFrame) -> DataFrame:
    """Per agent and month: sales and earnings settled at the close, those known now, and what is due.

    Late files and corrected ones change only the current figures.  Each row is read once and counts
    on either side or both; sums are exact decimals and are combined before the shuffle.
    """
    rows = landed.join(deliveries_of_closed_months(landed), "source_file")
    settled, current = (F.coalesce(F.col("landed_at") == F.col(c), F.lit(False)) for c in ("settled_at", "current_at"))
    rows = rows.select(
        person_id("agent_cpf").alias("agent_id"), "month", agent_amount().alias("amount"), settled.alias("settled"), current.alias("current")
    ).where((F.col("settled") | F.col("current")) & F.col("agent_id").isNotNull() & F.col("month").isNotNull())

    def total(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(side), F.col("amount"))), F.lit(0)).cast(AMOUNT_TYPE)

    sums = rows.groupBy("agent_id", "month").agg(
        F.count_if("settled").alias("settled_sales"),
        F.count_if("current").alias("current_sales"),
        total("settled").alias("settled_amount"),
        total("current").alias("current_amount"),
    )
    return sums.withColumn("due", (F.col("current_amount") - F.col("settled_amount")).cast(AMOUNT_TYPE))
