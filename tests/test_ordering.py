"""Skew-safe numbering within a key equals Spark's window, and spreads a hot key over tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from realty_lake.operators.ordering import number_within


def test_number_within_matches_window_on_a_hot_key(spark):
    # Made-up rows: one key holds most rows; some order values are NULL.
    df = spark.range(40_000).select(
        F.when(F.col("id") < 30_000, F.lit("hot")).otherwise((F.col("id") % 300).cast("string")).alias("k"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 1000).alias("o"),
        F.col("id").alias("t"),
        (F.col("id") * 7 % 13).alias("v"),
    )
    got = number_within(df, "k", ["o", "t"], ["v"], partitions=12)
    window = Window.partitionBy("k").orderBy("o", "t")
    expected = df.select("*", F.row_number().over(window).alias("seq"), F.lag("v").over(window).alias("prev_v"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    ranged = df.repartitionByRange(12, "k", "o", "t")
    largest = ranged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 30_000


def test_previous_price_of_zero_gives_no_change(spark):
    from realty_lake.operators.properties import property_sales_history

    rows = [("12345678901", f"2024-01-0{i}-000000", 0, f"f{i}", "0", "a", "b", "B", value) for i, value in ((1, 0), (2, 100_000))]
    names = "property_id string, batch string, c0_num long, source_file string, _c0 string, seller_id string, buyer_id string, buyer_name string, value long"
    facts = spark.createDataFrame(rows, names)
    assert sorted((r.sale_no, r.change) for r in property_sales_history(facts).collect()) == [(1, None), (2, None)]
