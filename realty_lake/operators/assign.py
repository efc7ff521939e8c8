"""Round-robin assignment of agents to the sales of a batch plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realty_lake.sources.tables import valid_plans


def with_agents(plans: DataFrame, rosters: DataFrame, drafts: DataFrame) -> DataFrame:
    """All draft columns plus ``batch``, ``slot`` and the slot's agent columns, for drafts of valid plans."""
    plan_sizes = valid_plans(plans).select("plan_id", "batch", "num_agents")
    slotted = drafts.join(plan_sizes, "plan_id").withColumn(
        "slot", F.pmod(F.col("row_index"), F.col("num_agents").cast("bigint")).cast("int")
    )
    roster = rosters.select("plan_id", "slot", "agent_name", "agent_cpf", "agent_phone").dropDuplicates(
        ["plan_id", "slot"]
    )
    return slotted.join(roster, ["plan_id", "slot"]).drop("num_agents")


def assign_round_robin(plans: DataFrame, rosters: DataFrame, drafts: DataFrame) -> DataFrame:
    """Sale ``row_index`` of a plan takes the roster row in slot ``row_index mod num_agents``.

    Plans listed twice count once; plans whose num_agents is NULL or below 1
    are skipped.  Drafts without a roster row for their slot are left out.
    Both joins are equi-joins on (plan_id[, slot]); every roster slot is one
    key, so a very active agent holding many slots causes no skew.
    """
    assigned = with_agents(plans, rosters, drafts.select("plan_id", "row_index"))
    return assigned.select("plan_id", "row_index", "slot", "agent_name", "agent_cpf", "agent_phone")
