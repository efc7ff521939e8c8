"""Property histories: each property's sales in time order, its owner, and broken ownership chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realty_lake.functions import stamp_date, strip_name_title
from realty_lake.operators.facts import one_per_row_key
from realty_lake.operators.ordering import number_within


# Time order of a property's sales.
SALE_ORDER = ["batch", "c0_num", "source_file", "_c0"]


def _count() -> Column:
    return F.count(F.lit(1))


def _known_sales(facts: DataFrame) -> DataFrame:
    """Sales of properties with an 11-digit number, repeats counted once."""
    return one_per_row_key(facts).where(F.col("property_id").rlike(r"^[0-9]{11}\z")).select(
        "property_id", "batch", "c0_num", "source_file", "_c0", "seller_id", "buyer_id", "buyer_name", "value"
    )


def sales_of_properties(facts: DataFrame) -> DataFrame:
    """Sales of properties with an 11-digit number, repeats counted once, numbered per property.

    Order per property: batch stamp, _c0 as a number, then source file.
    Adds sale_no, previous_batch, previous_value, change and previous_buyer_id; keeps
    buyer_name for the owner table.  Numbering does not gather a property's
    sales in one task (see :func:`number_within`).
    """
    numbered = number_within(_known_sales(facts), "property_id", SALE_ORDER, ["batch", "value", "buyer_id"])
    return numbered.select(
        "property_id",
        F.col("seq").cast("int").alias("sale_no"),
        "batch",
        "seller_id",
        "buyer_id",
        "buyer_name",
        "value",
        F.col("prev_batch").alias("previous_batch"),
        F.col("prev_value").alias("previous_value"),
        (F.try_divide("value", "prev_value") - F.lit(1)).alias("change"),
        F.col("prev_buyer_id").alias("previous_buyer_id"),
    )


def property_sales_history(facts: DataFrame) -> DataFrame:
    """Each property's sales numbered in time order with the price change from the previous sale."""
    return sales_of_properties(facts).select(
        "property_id", "sale_no", "batch", "seller_id", "buyer_id", "value", "previous_value", "change"
    )


def property_latest_owner(facts: DataFrame) -> DataFrame:
    """Per property: the buyer of its latest sale, that sale's date and price, and its sale count.

    An aggregation (the last in the order of :func:`sales_of_properties`), so no
    property's sales are ever gathered in one place, nor put in order.
    """
    latest = F.max(F.struct(*SALE_ORDER, "buyer_id", "buyer_name", "value"))
    per_property = _known_sales(facts).groupBy("property_id").agg(latest.alias("s"), _count().alias("n_sales"))
    return per_property.select(
        "property_id",
        F.col("s.buyer_id").alias("owner_id"),
        strip_name_title("s.buyer_name").alias("owner_name"),
        stamp_date("s.batch").alias("date"),
        F.col("s.value").alias("value"),
        "n_sales",
    )


def ownership_chain_breaks(facts: DataFrame) -> DataFrame:
    """Resales whose seller is not the buyer of the property's previous sale."""
    history = sales_of_properties(facts)
    broken = history.where(
        (F.col("sale_no") >= 2)
        & F.col("seller_id").isNotNull()
        & F.col("previous_buyer_id").isNotNull()
        & (F.col("seller_id") != F.col("previous_buyer_id"))
    )
    return broken.select("property_id", "sale_no", "batch", "previous_buyer_id", "seller_id")
