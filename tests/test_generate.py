"""Properties of the generators: formats, valid check digits, repeatability and even loads."""

import pytest
from pyspark.sql import functions as F

from oracle import tables_dir
from realty_lake.functions import cpf_is_valid, normalize_phone
from realty_lake.functions.values import bind
from realty_lake.jobs import generate as jobs
from realty_lake.operators import generate as gen
from realty_lake.sources.tables import read_table, valid_plans

NAME = r"^\S+( \S+){1,5}$"
CPF = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}$"
ADDRESS = r"^\S+ .+, ([0-9]+|s/n), .+, [0-9]{5}-[0-9]{3} .+ / [A-Z]{2}$"


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _phone_ok(spark, folder, column):
    codes = [r.word for r in read_table(spark, folder, "word_lists").where("list_name = 'area_code'").collect()]
    pattern = rf"^(55)?({'|'.join(codes)})9[0-9]{{8}}$"
    return normalize_phone(column).rlike(pattern)


def test_agents(spark, folder):
    agents = jobs.generate_agents(spark, folder)
    plans = valid_plans(read_table(spark, folder, "batch_plans"), need_key=True)
    expected = plans.agg(F.sum("num_agents")).first()[0]
    assert agents.count() == expected
    per_plan = agents.groupBy("plan_id").agg(F.count("*").alias("n"), F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    bad = per_plan.join(plans, "plan_id").where("n != num_agents OR lo != 0 OR hi != num_agents - 1")
    assert bad.count() == 0
    checks = agents.select(
        F.col("agent_name").rlike(NAME).alias("name"),
        (F.col("agent_cpf").rlike(CPF) & bind(F.col("agent_cpf"), cpf_is_valid)).alias("cpf"),
        _phone_ok(spark, folder, F.col("agent_phone")).alias("phone"),
    )
    assert checks.where("NOT (name AND cpf AND phone)").count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _same(agents, jobs.generate_agents(spark, folder).repartition(7))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_identities_and_terms(spark, folder):
    ids = jobs.generate_identity_columns(spark, folder)
    terms = jobs.generate_deal_terms(spark, folder)
    plans = valid_plans(read_table(spark, folder, "batch_plans"), need_key=True)
    assert ids.count() == terms.count() == plans.agg(F.sum("num_transactions")).first()[0]
    words = read_table(spark, folder, "word_lists")
    cities = {(r.word, r.uf) for r in words.where("list_name = 'city'").collect()}
    bad = ids.where(
        ~F.col("property_address").rlike(ADDRESS)
        | F.col("property_address").contains("\n")
        | ~F.col("property_id").rlike(r"^[0-9]{11}$")
        | ~bind(F.col("seller_cpf"), cpf_is_valid)
        | ~bind(F.col("buyer_cpf"), cpf_is_valid)
        | ~_phone_ok(spark, folder, F.col("seller_phone"))
    )
    assert bad.count() == 0
    for r in ids.select("property_address").limit(200).collect():
        city_uf = r.property_address.rsplit(", ", 1)[1]
        city, uf = city_uf[10:].rsplit(" / ", 1)
        assert (city, uf) in cities
    levels = terms.agg(
        F.min("property_value"), F.max("property_value"),
        F.count_if(F.col("property_value") % 1000 != 0),
        F.count_if(~F.col("total_comission_percentage").isin(0.04, 0.05, 0.06)),
        F.count_if(F.abs(F.col("agent_comission_share") * 100 - F.round(F.col("agent_comission_share") * 100)) > 1e-9),
        F.min("agent_comission_share"), F.max("agent_comission_share"),
    ).first()
    assert levels[0] >= 100000 and levels[1] <= 799000 and levels[2] == 0 and levels[3] == 0 and levels[4] == 0
    assert levels[5] >= 0.2 and levels[6] <= 0.8


def test_batches_take_their_plans_agents(spark, folder):
    batches = jobs.generate_batches(spark, folder)
    plans = valid_plans(read_table(spark, folder, "batch_plans"), need_key=True)
    agents = jobs.generate_agents(spark, folder)
    assert batches.count() == plans.agg(F.sum("num_transactions")).first()[0]
    joined = (
        batches.join(plans.select("plan_id", "batch", "num_agents", "num_transactions"), "batch")
        .withColumn("slot", (F.col("_c0").cast("bigint") % F.col("num_agents")).cast("int"))
        .join(agents.withColumnsRenamed({c: "g_" + c for c in ("agent_name", "agent_cpf", "agent_phone")}), ["plan_id", "slot"])
    )
    assert joined.where(
        (F.col("agent_cpf") != F.col("g_agent_cpf")) | (F.col("agent_name") != F.col("g_agent_name"))
    ).count() == 0
    assert joined.count() == batches.count()
    rates = {r[0] for r in batches.select("total_comission_percentage").distinct().collect()}
    assert rates <= {"0.04", "0.05", "0.06"}
    shares = {r[0] for r in batches.select("agent_comission_share").distinct().collect()}
    assert shares <= {f"0.{k}".rstrip("0") if k % 10 == 0 else f"0.{k}" for k in range(20, 81)}


def test_large_batch_round_robin_and_uniform(spark, folder):
    sales = jobs.generate_transactions(spark, folder)
    n = jobs.TRANSACTIONS
    per_agent = sales.groupBy("agent_cpf", "agent_name", "agent_phone").agg(
        F.count("*").alias("n"), F.countDistinct(F.col("row_index") % jobs.AGENTS).alias("slots")
    )
    stats = per_agent.agg(F.count("*"), F.min("n"), F.max("n"), F.max("slots")).first()
    assert tuple(stats) == (jobs.AGENTS, n // jobs.AGENTS, n // jobs.AGENTS, 1)
    for column, levels in (("property_value", 700), ("total_comission_percentage", 3), ("agent_comission_share", 61)):
        counts = [r[1] for r in sales.groupBy(column).count().collect()]
        p = 1 / levels
        sigma = (n * p * (1 - p)) ** 0.5
        assert len(counts) == levels
        assert all(abs(c - n * p) <= 5 * sigma for c in counts)


def test_plan_rows_are_chunked(spark):
    plans = spark.createDataFrame([(1, 7, 2, 5, "2024-10-01-000000")], "plan_id long, random_key long, num_agents int, num_transactions int, batch string")
    rows = gen.plan_rows(plans.withColumn("num_transactions", F.lit(gen.CHUNK_ROWS * 2 + 3)), 4)
    assert rows.count() == gen.CHUNK_ROWS * 2 + 3
    assert rows.agg(F.countDistinct("row_index")).first()[0] == gen.CHUNK_ROWS * 2 + 3
