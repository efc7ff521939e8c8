"""Repeatable generation of fictitious batches on the executors.

Every value is a pure function of a key (the plan's random_key or a seed, the
plan, the row or slot, and a field tag) through a 64-bit hash, so reruns
under any partitioning give identical rows and nothing depends on task order.
Words come from the ``word_lists`` table, one array for each list in a scalar subquery.

Rows of a plan are produced by exploding a sequence in bounded chunks that are
spread over tasks first, so a large plan never lands in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realty_lake.functions.paths import format_stamp
from realty_lake.functions.values import cpf_check_digits
from realty_lake.sources.tables import word_array

# Rows generated per task-sized chunk of a plan.
CHUNK_ROWS = 50_000
# Lists of word_lists used by the generators.
LISTS = ["title", "first_name", "surname", "street_type", "street_name", "district", "city", "area_code"]


@dataclass(frozen=True)
class Vocabulary:
    """Words of each list, by index, and the state (uf) of each city."""

    words: dict[str, Column]
    city_uf: Column

    @classmethod
    def from_table(cls, word_lists: DataFrame) -> "Vocabulary":
        """All lists as arrays in one row, which every expression shares."""
        arrays = [word_array(name).alias(name) for name in LISTS]
        row = word_lists.agg(F.struct(*arrays, word_array("city", "uf").alias("city_uf"))).scalar()
        return cls({name: row[name] for name in LISTS}, row["city_uf"])


class Drawer:
    """Hash-based draws for one key: ``draw(tag)`` is a non-negative 63-bit integer."""

    def __init__(self, *key: Column):
        self.key = key

    def draw(self, tag: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(tag), *self.key), F.lit(2**62))

    def below(self, tag: str, n: int | Column) -> Column:
        """Uniform integer in [0, n)."""
        return F.pmod(self.draw(tag), n if isinstance(n, Column) else F.lit(n))

    def chance(self, tag: str, per_thousand: int) -> Column:
        return self.below(tag, 1000) < per_thousand

    def pick(self, tag: str, words: Column) -> Column:
        return F.element_at(words, (self.below(tag, F.size(words)) + 1).cast("int"))

    def digits(self, tag: str, n: int) -> Column:
        return F.lpad(self.below(tag, 10**n).cast("string"), n, "0")


def person_name(d: Drawer, vocab: Vocabulary, role: str) -> Column:
    """[title ] first [second-first ] surname [second-surname], single spaces."""
    w = vocab.words
    return F.concat_ws(
        " ",
        F.when(d.chance(f"{role}.title", 150), d.pick(f"{role}.title_word", w["title"])),
        d.pick(f"{role}.first", w["first_name"]),
        F.when(d.chance(f"{role}.first2", 250), d.pick(f"{role}.first2_word", w["first_name"])),
        d.pick(f"{role}.surname", w["surname"]),
        F.when(d.chance(f"{role}.surname2", 500), d.pick(f"{role}.surname2_word", w["surname"])),
    )


def taxpayer_base(d: Drawer, role: str) -> Column:
    """The nine leading digits of a taxpayer number, never all equal."""
    nine = d.digits(f"{role}.cpf", 9)
    last = (F.substring(nine, 9, 1).cast("int") + 1) % 10
    return F.when(nine.rlike(r"^([0-9])\1{8}$"), F.concat(F.substring(nine, 1, 8), last.cast("string"))).otherwise(nine)


def taxpayer_number(base: Column) -> Column:
    """'ddd.ddd.ddd-dd' from nine digits and their two check digits.

    ``base`` should be a column reference: the check digits read it many
    times, so it is drawn in an earlier projection (see :func:`with_bases`).
    """
    return F.concat(
        F.substring(base, 1, 3), F.lit("."), F.substring(base, 4, 3), F.lit("."),
        F.substring(base, 7, 3), F.lit("-"), cpf_check_digits(base),
    )


def with_bases(df: DataFrame, d: Drawer, roles: list[str]) -> DataFrame:
    """Add the nine-digit taxpayer bases ``_<role>_cpf9`` drawn with ``d``."""
    return df.withColumns({f"_{role}_cpf9": taxpayer_base(d, role) for role in roles})


def mobile_phone(d: Drawer, vocab: Vocabulary, role: str) -> Column:
    """A mobile number as typed in one of three common shapes; cleaning gives [55]DD9NNNNNNNN."""
    area = d.pick(f"{role}.area", vocab.words["area_code"])
    a, b = d.digits(f"{role}.phone_a", 4), d.digits(f"{role}.phone_b", 4)
    shape = d.below(f"{role}.phone_shape", 3)
    return (
        F.when(shape == 0, F.concat(F.lit("+55 (0"), area, F.lit(") 9"), a, F.lit("-"), b))
        .when(shape == 1, F.concat(F.lit("("), area, F.lit(") 9"), a, F.lit("-"), b))
        .otherwise(F.concat(F.lit("+55 "), area, F.lit(" 9 "), a, F.lit(" "), b))
    )


def one_line_address(d: Drawer, vocab: Vocabulary) -> Column:
    """'<type> <street>, <number or s/n>, <district>, <ddddd-ddd> <city> / <uf>'."""
    w = vocab.words
    city_no = (d.below("address.city", F.size(w["city"])) + 1).cast("int")
    number = F.when(d.chance("address.no_number", 30), F.lit("s/n")).otherwise(
        (d.below("address.number", 3000) + 1).cast("string")
    )
    return F.concat(
        d.pick("address.type", w["street_type"]), F.lit(" "), d.pick("address.street", w["street_name"]),
        F.lit(", "), number, F.lit(", "), d.pick("address.district", w["district"]), F.lit(", "),
        d.digits("address.zip_a", 5), F.lit("-"), d.digits("address.zip_b", 3), F.lit(" "),
        F.element_at(w["city"], city_no), F.lit(" / "),
        F.element_at(vocab.city_uf, city_no),
    )


def agent_columns(d: Drawer, vocab: Vocabulary) -> list[Column]:
    return [
        person_name(d, vocab, "agent").alias("agent_name"),
        taxpayer_number(F.col("_agent_cpf9")).alias("agent_cpf"),
        mobile_phone(d, vocab, "agent").alias("agent_phone"),
    ]


def identity_columns(d: Drawer, vocab: Vocabulary) -> list[Column]:
    cols = []
    for role in ("seller", "buyer"):
        cols += [
            person_name(d, vocab, role).alias(f"{role}_name"),
            taxpayer_number(F.col(f"_{role}_cpf9")).alias(f"{role}_cpf"),
            mobile_phone(d, vocab, role).alias(f"{role}_phone"),
        ]
    return cols + [one_line_address(d, vocab).alias("property_address"), d.digits("property.id", 11).alias("property_id")]


def deal_terms(d: Drawer) -> list[Column]:
    """Price 100,000..799,000 in steps of 1,000; rate 0.04..0.06; agent share 0.20..0.80."""
    return [
        ((F.lit(100) + d.below("terms.value", 700)) * 1000).alias("property_value"),
        ((F.lit(4) + d.below("terms.rate", 3)) / F.lit(100.0)).alias("total_comission_percentage"),
        ((F.lit(20) + d.below("terms.share", 61)) / F.lit(100.0)).alias("agent_comission_share"),
    ]


def rate_text(cents: Column) -> Column:
    """Shortest decimal text of cents / 100 for 0 < cents < 100: 5 -> '0.05', 20 -> '0.2'."""
    two = F.lpad(cents.cast("string"), 2, "0")
    return F.concat(F.lit("0."), F.regexp_replace(two, "0$", ""))


def draw_plans(batches: DataFrame, first: dt.datetime, max_rows: int, seed: int) -> DataFrame:
    """A plan for each batch number in column ``id``, one a day from ``first`` on.

    Its number of sales is drawn uniformly from 1..max_rows, then its number of agents
    from 1..number of sales.
    """
    d = Drawer(F.lit(seed), F.col("id"))
    stamp = format_stamp(F.lit(first).cast("timestamp_ntz") + F.make_dt_interval(F.col("id").cast("int")))
    sized = batches.withColumn("num_transactions", (d.below("batch.rows", max_rows) + 1).cast("int"))
    return sized.select(
        F.col("id").alias("plan_id"),
        stamp.alias("batch"),
        "num_transactions",
        (d.below("batch.agents", F.col("num_transactions")) + 1).cast("int").alias("num_agents"),
        F.lit(seed).cast("bigint").alias("random_key"),
    )


def plan_slots(plans: DataFrame) -> DataFrame:
    """(plan_id, random_key, slot) for slot 0..num_agents-1 of each plan."""
    return plans.select(
        "plan_id", "random_key", F.explode(F.sequence(F.lit(0), F.col("num_agents") - 1)).alias("slot")
    )


def plan_rows(plans: DataFrame, partitions: int) -> DataFrame:
    """(plan columns..., row_index) for row_index 0..num_transactions-1 of each plan.

    Plans are cut into chunks of at most CHUNK_ROWS rows, the chunks are
    spread over ``partitions`` tasks, and only then expanded into rows.
    """
    n = F.col("num_transactions").cast("bigint")
    chunks = plans.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / CHUNK_ROWS).cast("bigint")))
    ).where(n > 0)
    spread = chunks.repartition(max(1, partitions), "plan_id", "chunk")
    start = F.col("chunk") * CHUNK_ROWS
    end = F.least(start + CHUNK_ROWS, n) - 1
    return spread.withColumn("row_index", F.explode(F.sequence(start, end))).drop("chunk")


def generate_agents(plans: DataFrame, vocab: Vocabulary) -> DataFrame:
    """num_agents agents per plan: name, taxpayer number and phone from (random_key, plan, slot)."""
    d = Drawer(F.col("random_key"), F.col("plan_id"), F.col("slot"))
    slots = with_bases(plan_slots(plans), d, ["agent"])
    return slots.select("plan_id", F.col("slot").cast("int").alias("slot"), *agent_columns(d, vocab))


def generate_identities(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Seller, buyer and property identity columns for (plan_id, row_index) rows."""
    d = Drawer(F.col("random_key"), F.col("plan_id"), F.col("row_index"))
    return with_bases(rows, d, ["seller", "buyer"]).select("plan_id", "row_index", *identity_columns(d, vocab))


def generate_terms(rows: DataFrame) -> DataFrame:
    """Price, commission rate and agent share for (plan_id, row_index) rows."""
    d = Drawer(F.col("random_key"), F.col("plan_id"), F.col("row_index"))
    return rows.select("plan_id", "row_index", *deal_terms(d))


def generate_batch_rows(plans: DataFrame, vocab: Vocabulary, partitions: int) -> DataFrame:
    """Every sale of every plan as the 14 landed text fields plus batch and _c0.

    Sale i takes agent slot i mod num_agents of its own plan; the agent
    columns are computed from the slot directly, so no join is needed.
    """
    d = Drawer(F.col("random_key"), F.col("plan_id"), F.col("row_index"))
    slot = F.pmod(F.col("row_index"), F.col("num_agents").cast("bigint"))
    agent = Drawer(F.col("random_key"), F.col("plan_id"), slot.cast("int"))
    rows = with_bases(with_bases(plan_rows(plans, partitions), d, ["seller", "buyer"]), agent, ["agent"])
    value = (F.lit(100) + d.below("terms.value", 700)) * 1000
    return rows.select(
        "batch",
        F.col("row_index").cast("string").alias("_c0"),
        *identity_columns(d, vocab)[:6],
        *agent_columns(agent, vocab),
        *identity_columns(d, vocab)[6:],
        value.cast("string").alias("property_value"),
        rate_text(F.lit(4) + d.below("terms.rate", 3)).alias("total_comission_percentage"),
        rate_text(F.lit(20) + d.below("terms.share", 61)).alias("agent_comission_share"),
    )


def generate_transactions(
    rows: DataFrame, agents: DataFrame, n_agents: int, vocab: Vocabulary, seed: int
) -> DataFrame:
    """One batch of sales over ``rows`` (column ``id``), agents assigned round robin.

    ``agents`` holds (slot, agent_name, agent_cpf, agent_phone) for slots
    0..n_agents-1; row i takes slot i mod n_agents through an equi-join.  Spark
    picks the join from the agent table's real size.
    """
    if n_agents < 1:
        raise ValueError("num_agents must be at least 1")
    d = Drawer(F.lit(seed), F.col("id"))
    sales = with_bases(rows, d, ["seller", "buyer"]).select(
        F.col("id").alias("row_index"),
        F.pmod(F.col("id"), F.lit(n_agents)).cast("int").alias("slot"),
        *identity_columns(d, vocab),
        *deal_terms(d),
    )
    joined = sales.join(agents, "slot")
    return joined.select(
        "row_index",
        "seller_name", "seller_cpf", "seller_phone",
        "buyer_name", "buyer_cpf", "buyer_phone",
        "agent_name", "agent_cpf", "agent_phone",
        "property_address", "property_id",
        F.col("property_value").cast("bigint").alias("property_value"),
        "total_comission_percentage", "agent_comission_share",
    )


def generate_agent_table(spark_range: DataFrame, vocab: Vocabulary, seed: int) -> DataFrame:
    """(slot, agent_name, agent_cpf, agent_phone) for slots 0..n-1 of a generated batch."""
    d = Drawer(F.lit(seed), F.lit("agents"), F.col("id"))
    return with_bases(spark_range, d, ["agent"]).select(F.col("id").cast("int").alias("slot"), *agent_columns(d, vocab))
