"""Data-quality jobs: profiles of delivered files, re-delivery diffs, quarantine and plan checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from realty_lake.functions.cleaning import WHITE_SPACE
from realty_lake.jobs import sql_parts as q
from realty_lake.operators import quality
from realty_lake.operators.assign import assign_round_robin as assign
from realty_lake.schemas import CPF_COLUMNS, RAW_COLUMNS, SALE_FIELDS
from realty_lake.plans.quarantine import quarantine_and_load
from realty_lake.sources.tables import current_rows, read_table, word_list
from realty_lake.workspace import run_folder


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_sales")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values, lengths and outer white space of every raw text column."""
    return quality.column_profile(_landed(spark, tables_dir))


def _column_profile_part(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
        f"count(DISTINCT {c}) AS n_distinct, CAST(min(length({c})) AS INTEGER) AS min_length, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length, "
        f"count(*) FILTER (WHERE length({c}) <> length(trim({c}, '{WHITE_SPACE}'))) AS n_outer_space "
        f"FROM landed_sales"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_column_profile_part(c) for c in RAW_COLUMNS)


def phone_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw phone values counted by their digit-masked shape."""
    return quality.phone_format_profile(_landed(spark, tables_dir))


PHONE_FORMAT_PROFILE_SQL = f"""
WITH phones AS (SELECT seller_phone AS v FROM landed_sales UNION ALL SELECT buyer_phone FROM landed_sales
                UNION ALL SELECT agent_phone FROM landed_sales)
SELECT regexp_replace(v, '[0-9]', '9', 'g') AS shape, count(*) AS n, count(DISTINCT v) AS n_distinct,
       CAST(max(length({q.phone('v')})) AS INTEGER) AS max_normalized_length
FROM phones WHERE v IS NOT NULL GROUP BY shape"""


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeated exactly inside one delivered file."""
    return quality.duplicate_rows_report(_landed(spark, tables_dir))


_ALL_LANDED = ", ".join(["source_file", "landed_at", *RAW_COLUMNS])
DUPLICATE_ROWS_REPORT_SQL = f"""
SELECT source_file, landed_at, _c0, count(*) AS copies FROM landed_sales
GROUP BY {_ALL_LANDED} HAVING count(*) > 1"""


def relanded_batch_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values changed by the latest delivery of a re-delivered file against the one before it."""
    return quality.relanded_batch_diff(_landed(spark, tables_dir))


_DIFF_PARTS = "\nUNION ALL\n".join(
    f"SELECT p.source_file, p._c0, '{c}' AS column_name, p.{c} AS previous, n.{c} AS latest "
    f"FROM prev p JOIN last n USING (source_file, _c0) WHERE p.{c} IS DISTINCT FROM n.{c}"
    for c in SALE_FIELDS
)
RELANDED_BATCH_DIFF_SQL = f"""
WITH ranked AS (
  SELECT source_file, landed_at,
         row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC) AS recency,
         count(*) OVER (PARTITION BY source_file) AS n_deliveries
  FROM (SELECT DISTINCT source_file, landed_at FROM landed_sales)),
rows_ AS (SELECT DISTINCT ON (l.source_file, l.landed_at, l._c0) l.*, r.recency
          FROM landed_sales l JOIN ranked r USING (source_file, landed_at)
          WHERE r.n_deliveries > 1 AND r.recency <= 2),
prev AS (SELECT * FROM rows_ WHERE recency = 2),
last AS (SELECT * FROM rows_ WHERE recency = 1)
{_DIFF_PARTS}
UNION ALL
SELECT coalesce(p.source_file, n.source_file), coalesce(p._c0, n._c0), '_c0', p._c0, n._c0
FROM prev p FULL OUTER JOIN last n ON p.source_file = n.source_file AND p._c0 = n._c0
WHERE p._c0 IS NULL OR n._c0 IS NULL"""


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, repeats, agents, properties, missing fields and lateness of each current raw file."""
    landed = _landed(spark, tables_dir)
    return quality.batch_profile(landed, current_rows(landed))


_NULL_FIELDS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in SALE_FIELDS)
BATCH_PROFILE_SQL = f"""
WITH {q.CURRENT_ROWS},
n_deliveries AS (SELECT source_file, count(DISTINCT landed_at) AS n_deliveries FROM landed_sales GROUP BY source_file),
distinct_rows AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM current_rows) GROUP BY source_file),
per_file AS (
  SELECT source_file, any_value(landed_at) AS landed_at, count(*) AS n_rows,
         count(DISTINCT {q.person_id('agent_cpf')}) AS n_agents, count(DISTINCT property_id) AS n_properties,
         CAST(sum({_NULL_FIELDS}) AS BIGINT) AS n_null_fields
  FROM current_rows GROUP BY source_file)
SELECT f.source_file, {q.stamp('f.source_file')} AS batch, f.landed_at,
       CAST(floor((epoch_us(f.landed_at) - epoch_us({q.stamp_time(q.stamp('f.source_file'))})) / 1000000) AS BIGINT)
         AS delay_seconds,
       d.n_deliveries, f.n_rows, f.n_rows - r.n_distinct AS n_repeats, f.n_agents, f.n_properties, f.n_null_fields
FROM per_file f JOIN n_deliveries d USING (source_file) JOIN distinct_rows r USING (source_file)"""


def late_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch date, deliveries and rows that arrived after the date was closed."""
    return quality.late_partition_report(_landed(spark, tables_dir))


LATE_PARTITION_REPORT_SQL = f"""
WITH per_delivery AS (SELECT source_file, landed_at, count(*) AS n_rows FROM landed_sales GROUP BY source_file, landed_at),
dated AS (SELECT *, {q.stamp_date(q.stamp('source_file'))} AS date FROM per_delivery),
flagged AS (SELECT *, landed_at >= CAST(date + INTERVAL 2 DAY AS TIMESTAMP) AS late FROM dated WHERE date IS NOT NULL)
SELECT date, count(*) AS n_deliveries, count(*) FILTER (WHERE late) AS n_late,
       CAST(coalesce(sum(n_rows) FILTER (WHERE late), 0) AS BIGINT) AS n_late_rows, max(landed_at) AS last_landed_at
FROM flagged GROUP BY date"""


def _states(spark: SparkSession, tables_dir: str) -> Column:
    return word_list(read_table(spark, tables_dir, "word_lists"), "state")


def state_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per trusted state value, telling real state codes from malformed values."""
    current = current_rows(_landed(spark, tables_dir))
    return quality.state_partition_profile(current, _states(spark, tables_dir))


STATE_PARTITION_PROFILE_SQL = f"""
WITH {q.CURRENT_ROWS},
states AS (SELECT {q.state_or_null('property_address')} AS property_state FROM current_rows)
SELECT property_state, count(*) AS n_rows,
       coalesce(property_state IN (SELECT word FROM word_lists WHERE list_name = 'state'), false) AS known,
       CAST(length(property_state) AS INTEGER) AS length
FROM states GROUP BY property_state"""


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw rows that fail validation, with their sorted reasons, read back from the
    quarantine table; the valid rows are loaded into a trusted zone of the same run."""
    base = run_folder(spark, "quarantine")
    run = quarantine_and_load(
        spark, current_rows(_landed(spark, tables_dir)), _states(spark, tables_dir), f"{base}/trusted", f"{base}/quarantine"
    )
    return run.quarantine.select("source_file", "_c0", "reasons")


_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in SALE_FIELDS)
_BAD_CPF = " OR ".join(f"({c} IS NOT NULL AND NOT coalesce({q.cpf_valid(q.digits(c))}, false))" for c in CPF_COLUMNS)
QUARANTINE_INVALID_ROWS_SQL = f"""
WITH {q.CURRENT_ROWS},
flags AS (
  SELECT source_file, _c0, [
    CASE WHEN {_ANY_NULL} THEN 'missing_field' END,
    CASE WHEN NOT coalesce(regexp_full_match(property_value, '[0-9]{{1,9}}'), false) THEN 'bad_value' END,
    CASE WHEN NOT coalesce(regexp_full_match(total_comission_percentage, '0\\.[0-9]+'), false) THEN 'bad_rate' END,
    CASE WHEN NOT coalesce(regexp_full_match(agent_comission_share, '0\\.[0-9]+'), false) THEN 'bad_share' END,
    CASE WHEN NOT coalesce({q.state('property_address')} IN (SELECT word FROM word_lists WHERE list_name = 'state'), false)
         THEN 'bad_state' END,
    CASE WHEN {_BAD_CPF} THEN 'bad_cpf' END] AS flagged
  FROM current_rows),
reasons AS (SELECT source_file, _c0, list_sort(list_filter(flagged, lambda x: x IS NOT NULL)) AS reasons FROM flags)
SELECT * FROM reasons WHERE len(reasons) > 0"""


def _plans(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, tables_dir, t) for t in ("batch_plans", "agent_rosters", "deal_drafts"))


def plan_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch plan checked against its roster and drafts before landing."""
    return quality.plan_validation(*_plans(spark, tables_dir))


PLAN_VALIDATION_SQL = """
WITH listed AS (SELECT plan_id, count(*) AS n_listed, any_value(batch) AS batch,
                       any_value(num_transactions) AS n, any_value(num_agents) AS a, any_value(random_key) AS k
                FROM batch_plans GROUP BY plan_id),
slots AS (SELECT plan_id, count(*) AS n_slots, count(DISTINCT slot) AS sv, min(slot) AS lo, max(slot) AS hi
          FROM agent_rosters GROUP BY plan_id),
drafts AS (SELECT plan_id, count(*) AS n_drafts, count(DISTINCT row_index) AS iv, min(row_index) AS lo, max(row_index) AS hi
           FROM deal_drafts GROUP BY plan_id),
j AS (SELECT l.*, coalesce(s.n_slots, 0) AS n_slots, s.sv, s.lo AS slo, s.hi AS shi,
             coalesce(d.n_drafts, 0) AS n_drafts, d.iv, d.lo AS dlo, d.hi AS dhi
      FROM listed l LEFT JOIN slots s USING (plan_id) LEFT JOIN drafts d USING (plan_id)),
r AS (SELECT *, list_sort(list_filter([
        CASE WHEN NOT coalesce(CASE WHEN n_drafts = 0 THEN n = 0
                                    ELSE n_drafts = n AND iv = n AND dlo = 0 AND dhi = n - 1 END, false)
             THEN 'draft_mismatch' END,
        CASE WHEN a IS NULL OR a < 1 THEN 'no_agents' END,
        CASE WHEN k IS NULL THEN 'no_key' END,
        CASE WHEN a >= 1 AND NOT coalesce(n_slots = a AND sv = a AND slo = 0 AND shi = a - 1, false)
             THEN 'roster_mismatch' END,
        CASE WHEN coalesce(a > n, false) THEN 'too_many_agents' END], lambda x: x IS NOT NULL)) AS reasons
      FROM j)
SELECT plan_id, batch, n_listed, n_slots, n_drafts, reasons, len(list_filter(reasons, lambda x: x <> 'no_key')) = 0 AS ok
FROM r"""


def pending_batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and commission each valid pending batch will land."""
    plans, _, drafts = _plans(spark, tables_dir)
    return quality.pending_batch_totals(plans, drafts)


PENDING_BATCH_TOTALS_SQL = """
WITH valid AS (SELECT DISTINCT plan_id, batch FROM batch_plans WHERE num_agents >= 1)
SELECT plan_id, batch, count(*) AS n_sales, CAST(sum(property_value) AS BIGINT) AS total_value,
       sum(property_value * total_comission_percentage) AS commission,
       sum(property_value * total_comission_percentage * agent_comission_share) AS agent_earnings
FROM deal_drafts JOIN valid USING (plan_id) GROUP BY plan_id, batch"""


def assign_round_robin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drafted sale with the agent of roster slot row_index mod num_agents."""
    plans, rosters, drafts = _plans(spark, tables_dir)
    return assign(plans, rosters, drafts)


ASSIGN_ROUND_ROBIN_SQL = """
WITH valid AS (SELECT DISTINCT plan_id, num_agents FROM batch_plans WHERE num_agents >= 1)
SELECT d.plan_id, d.row_index, CAST(d.row_index % v.num_agents AS INTEGER) AS slot,
       r.agent_name, r.agent_cpf, r.agent_phone
FROM deal_drafts d JOIN valid v USING (plan_id)
JOIN agent_rosters r ON r.plan_id = d.plan_id AND r.slot = d.row_index % v.num_agents"""
