"""A lake of newly drawn batches: sizes, agents and repeatability."""

import datetime as dt

from oracle import tables_dir
from pyspark.sql import functions as F

from realty_lake.jobs import generate as jobs
from realty_lake.operators.generate import draw_plans
from realty_lake.plans.simulate import simulate_batches
from realty_lake.schemas import ANALYTIC_COLUMNS
from realty_lake.sources.tables import read_table


def test_whole_simulation(spark):
    zone = jobs.simulate_lake(spark, tables_dir("sf0.01")).cache()
    assert zone.columns == ANALYTIC_COLUMNS
    number = F.col("_c0").cast("int")
    days = zone.groupBy("date").agg(F.count("*").alias("n"), F.countDistinct(number).alias("d"), F.min(number).alias("lo"), F.max(number).alias("hi")).collect()
    assert {r.date for r in days} == {dt.date(2025, 1, 1) + dt.timedelta(k) for k in range(100)}
    assert all(r.lo == 0 and r.n == r.d == r.hi + 1 <= 5_000 for r in days)
    assert 1_778 <= sum(r.n for r in days) / 100 <= 3_223
    sizes = draw_plans(spark.range(100), jobs.FIRST_BATCH, jobs.MAX_BATCH_ROWS, jobs.SEED)
    drawn = sizes.select(F.substring("batch", 1, 10).cast("date").alias("date"), "num_agents", "num_transactions")
    assert {(r.date, r.num_transactions) for r in drawn.collect()} == {(r.date, r.n) for r in days}
    agents = zone.join(drawn, "date").groupBy("date", (number % F.col("num_agents")).alias("slot"))
    assert agents.agg(F.countDistinct("agent_cpf", "agent_name", "agent_phone").alias("n")).where("n != 1").count() == 0
    zone.unpersist()


def test_rows_follow_the_seed_only(spark, tmp_path):
    words = read_table(spark, tables_dir("sf0.01"), "word_lists")
    first = dt.datetime(2024, 2, 28, 23, 59, 1)

    def rows(name, words, seed):
        zone = simulate_batches(spark, words, str(tmp_path / name), 3, 40, first, seed).analytic
        return sorted(map(str, zone.drop("filepath").collect()))

    one = rows("a", words, 7)
    assert one == rows("b", words.repartition(5), 7) != rows("c", words, 8)
    names = sorted(p.name for p in (tmp_path / "a" / "transactions").iterdir() if p.suffix == ".csv")
    assert names == ["2024-02-28-235901.csv", "2024-02-29-235901.csv", "2024-03-01-235901.csv"]
