"""Lake jobs: land the delivered files, rebuild the zones and query them.

Each job takes a session and the folder holding the input tables, and writes
its zones in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from realty_lake.jobs import sql_parts as q
from realty_lake.jobs.sql_parts import SALES_FACTS
from realty_lake.operators import sales
from realty_lake.plans import lake
from realty_lake.plans.expiry import expire_personal_data as expire
from realty_lake.plans.landing import land_deliveries, read_landed_zone
from realty_lake.plans import landing
from realty_lake.plans.publish import describe_tables, publish_lake
from realty_lake.plans.reconcile import reconcile, reconcile_or_fail
from realty_lake.plans.sharing import publish_shareable_sales
from realty_lake.schemas import ANALYTIC_SCHEMA, RAW_COLUMNS, ROLES
from realty_lake.sources.tables import read_table, word_list
from realty_lake.sources.zones import scan_analytic
from realty_lake.workspace import run_folder


@dataclass(frozen=True)
class LakeRun:
    raw_root: str
    trusted_root: str
    analytic_root: str
    refresh: lake.LakeRefresh


def land_landed_sales(spark: SparkSession, tables_dir: str) -> str:
    """Land every delivery of ``landed_sales`` as the raw zone; return the zone root."""
    root = run_folder(spark, "raw") + "/transactions"
    land_deliveries(read_table(spark, tables_dir, "landed_sales"), root)
    return root


def run_lake(spark: SparkSession, tables_dir: str, segment: int | None = None) -> LakeRun:
    """Land the raw zone from ``landed_sales`` and refresh both zones."""
    raw_root = land_landed_sales(spark, tables_dir)
    base = run_folder(spark, "zones")
    trusted_root, analytic_root = f"{base}/trusted", f"{base}/analytic"
    refresh = lake.refresh_lake(spark, raw_root, trusted_root, analytic_root, segment)
    return LakeRun(raw_root, trusted_root, analytic_root, refresh)


def land_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery landed as a headed CSV under its own name, read back."""
    return read_landed_zone(spark, land_landed_sales(spark, tables_dir))


def build_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trusted zone built from the landed raw zone, read back."""
    raw_root = land_landed_sales(spark, tables_dir)
    return lake.build_trusted(spark, raw_root, run_folder(spark, "trusted"))


def build_analytic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic zone built through the raw and trusted zones, read back."""
    return run_lake(spark, tables_dir).refresh.analytic


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and schema of the analytic zone."""
    return lake.table_shape(run_lake(spark, tables_dir).refresh.analytic)


def refresh_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition of the trusted and analytic zones after a full refresh."""
    run = run_lake(spark, tables_dir)
    return lake.zone_partitions(spark, run.refresh, run.trusted_root)


def sales_by_day_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and value per batch date and state, read from a freshly refreshed analytic zone."""
    return sales.sales_by_day_state(run_lake(spark, tables_dir).refresh.analytic)


SALES_BY_DAY_STATE_SQL = f"""WITH {SALES_FACTS}
SELECT date, property_state, count(*) AS n_sales, CAST(sum(value) AS BIGINT) AS total_value
FROM facts GROUP BY date, property_state"""


def quarter_sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state totals of the first quarter of 2024, reading only those date partitions."""
    analytic = run_lake(spark, tables_dir).refresh.analytic
    return sales.quarter_sales_by_state(analytic, "2024-01-01", "2024-03-31")


QUARTER_SALES_BY_STATE_SQL = f"""WITH {SALES_FACTS}
SELECT property_state, count(*) AS n_sales, CAST(sum(value) AS BIGINT) AS total_value,
       count(DISTINCT date) AS n_days
FROM facts WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY property_state"""


LAND_RAW_ZONE_SQL = f"""WITH {SALES_FACTS}
SELECT regexp_extract(source_file, 'transactions/(.*)$', 1) AS file, {", ".join(RAW_COLUMNS)}
FROM current_rows"""

TABLE_SHAPE_SQL = f"""WITH {SALES_FACTS}
SELECT count(*) AS n_rows, {len(ANALYTIC_SCHEMA.fields)} AS n_columns, '{ANALYTIC_SCHEMA.simpleString()}' AS schema
FROM current_rows"""

REFRESH_LAKE_SQL = f"""WITH {SALES_FACTS}
SELECT 'trusted' AS zone, property_state AS part_value, count(*) AS n_rows FROM facts GROUP BY property_state
UNION ALL
SELECT 'analytic', strftime(date, '%Y-%m-%d'), count(*) FROM facts GROUP BY date"""


def lake_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each raw file in the raw, trusted and analytic zones after a refresh; fails on a mismatch."""
    run = run_lake(spark, tables_dir)
    report = reconcile(read_table(spark, tables_dir, "landed_sales"), run.refresh.trusted, run.refresh.analytic)
    return reconcile_or_fail(report, run_folder(spark, "reconciliation"))


LAKE_RECONCILIATION_SQL = f"""WITH {SALES_FACTS}
SELECT source_file, count(*) AS raw_rows, count(*) AS trusted_rows, count(*) AS analytic_rows, true AS ok
FROM current_rows GROUP BY source_file"""


def land_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid batch plan landed as one CSV batch, read back."""
    plans, rosters, drafts = (read_table(spark, tables_dir, t) for t in ("batch_plans", "agent_rosters", "deal_drafts"))
    base = run_folder(spark, "pending")
    return landing.land_pending_batches(spark, plans, rosters, drafts, f"{base}/transactions", f"{base}/rejected-plans")


def _text_or_null(c: str) -> str:
    return f"nullif({c}, '')"


LAND_PENDING_BATCHES_SQL = f"""
WITH valid AS (SELECT DISTINCT plan_id, batch, num_agents FROM batch_plans WHERE num_agents >= 1)
SELECT v.batch, CAST(d.row_index AS VARCHAR) AS _c0,
       {", ".join(_text_or_null("d." + c) + " AS " + c for c in ("seller_name", "seller_cpf", "seller_phone", "buyer_name", "buyer_cpf", "buyer_phone"))},
       {", ".join(_text_or_null("r." + c) + " AS " + c for c in ("agent_name", "agent_cpf", "agent_phone"))},
       nullif(replace(d.property_address, chr(10), ', '), '') AS property_address,
       {_text_or_null("d.property_id")} AS property_id,
       CAST(d.property_value AS VARCHAR) AS property_value,
       CAST(d.total_comission_percentage AS VARCHAR) AS total_comission_percentage,
       CAST(d.agent_comission_share AS VARCHAR) AS agent_comission_share
FROM deal_drafts d JOIN valid v USING (plan_id)
JOIN agent_rosters r ON r.plan_id = d.plan_id AND r.slot = d.row_index % v.num_agents"""


def shareable_sales(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The analytic sales without personal data.  Tokens follow the key; without one each run draws its own."""
    analytic = run_lake(spark, tables_dir).refresh.analytic
    states = word_list(read_table(spark, tables_dir, "word_lists"), "state")
    return publish_shareable_sales(analytic, states, key or secrets.token_bytes(32), run_folder(spark, "shared-sales"))


SHAREABLE_SALES_SQL = f"""WITH {SALES_FACTS}
SELECT date, CASE WHEN property_state IN (SELECT word FROM word_lists WHERE list_name = 'state') THEN property_state END AS property_state,
       seller_id, buyer_id, agent_id, property_id, value, rate, share FROM facts"""


def publish_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the three zones as published under their names, in a database of this run."""
    run = run_lake(spark, tables_dir)
    tables = publish_lake(spark, run.raw_root, run.trusted_root, run.analytic_root, f"lake_{uuid.uuid4().hex[:12]}")
    return describe_tables(spark, tables)


def expire_personal_data(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """The analytic sales after the data of people without a deal since ``cutoff`` left all zones."""
    run = run_lake(spark, tables_dir)
    expire(spark, run.raw_root, run.trusted_root, run.analytic_root, cutoff)
    return scan_analytic(spark, run.analytic_root)


def _unless_expired(role: str, cleaned: str) -> str:
    expired = f"CASE WHEN {role}_id IS NULL THEN date < DATE '2024-01-01' ELSE {role}_id IN (SELECT person_id FROM expired) END"
    return f"CASE WHEN NOT coalesce({expired}, false) THEN {cleaned} END"


# The file's name stands for its path, which differs from run to run.
EXPIRE_PERSONAL_DATA_SQL = f"""WITH {SALES_FACTS},
people AS ({" UNION ALL ".join(f"SELECT {r}_id AS person_id, date FROM facts" for r in ROLES)}),
expired AS (SELECT person_id FROM people WHERE person_id IS NOT NULL GROUP BY person_id HAVING max(date) < DATE '2024-01-01')
SELECT _c0, {", ".join(f"{_unless_expired(r, f'{r}_cpf')} AS {r}_cpf" for r in ROLES)},
       property_address, property_id, property_value, total_comission_percentage, agent_comission_share,
       regexp_extract(source_file, 'transactions/(.*)$', 1) AS file,
       {", ".join(f"{_unless_expired(r, q.phone(f'{r}_phone'))} AS {r}_phone" for r in ROLES)},
       {", ".join(f"{_unless_expired(r, q.name(f'{r}_name'))} AS {r}_name" for r in ROLES)},
       property_state, date FROM facts"""
