"""Sales analytics jobs over the current landed rows (the rows the analytic zone holds).

Queries whose input is "the analytic zone" by definition (sales per day and
state, the first-quarter report) run on a freshly built zone in
:mod:`realty_lake.jobs.lake`; the others compute the same rows directly from
``landed_sales``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realty_lake.jobs import sql_parts as q
from realty_lake.jobs.sql_parts import SALES_FACTS
from realty_lake.operators import sales, settlement
from realty_lake.operators.facts import analytic_rows, sales_facts
from realty_lake.sources.tables import current_rows_dated, read_table


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales facts of the current rows of ``landed_sales``."""
    return sales_facts(current_rows_dated(read_table(spark, tables_dir, "landed_sales")))


def typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current sale with typed price, rates and commission amounts."""
    return sales.typed_sales(analytic_rows(current_rows_dated(read_table(spark, tables_dir, "landed_sales"))))


TYPED_SALES_SQL = f"""WITH {SALES_FACTS}
SELECT source_file AS filepath, _c0, date, property_state, property_id, value, rate, share, commission, agent_amount
FROM facts"""


def commission_by_agent_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and month: sales, sold value, commission and the agent's earnings."""
    return sales.commission_by_agent_month(facts(spark, tables_dir))


COMMISSION_BY_AGENT_MONTH_SQL = f"""WITH {SALES_FACTS}
SELECT agent_id, month, count(*) AS n_sales, CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value,
       coalesce(sum(commission), 0.0) AS commission, coalesce(sum(agent_amount), 0.0) AS earnings
FROM facts WHERE agent_id IS NOT NULL AND date IS NOT NULL GROUP BY agent_id, month"""


def top_agents_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five agents with the highest sold value in each state."""
    return sales.top_agents_by_state(facts(spark, tables_dir))


TOP_AGENTS_BY_STATE_SQL = f"""WITH {SALES_FACTS},
totals AS (SELECT property_state, agent_id, CAST(sum(value) AS BIGINT) AS total_value, count(*) AS n_sales
           FROM facts WHERE property_state IS NOT NULL AND agent_id IS NOT NULL AND value IS NOT NULL
           GROUP BY property_state, agent_id)
SELECT property_state, CAST(rank_no AS INTEGER) AS rank_no, agent_id, total_value, n_sales
FROM (SELECT *, row_number() OVER (PARTITION BY property_state ORDER BY total_value DESC, agent_id) AS rank_no
      FROM totals)
WHERE rank_no <= 5"""


def agent_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents ranked by sales within each month, equal counts sharing a rank."""
    return sales.agent_monthly_rank(facts(spark, tables_dir))


AGENT_MONTHLY_RANK_SQL = f"""WITH {SALES_FACTS},
counts AS (SELECT month, agent_id, count(*) AS n_sales FROM facts
           WHERE agent_id IS NOT NULL AND month IS NOT NULL GROUP BY month, agent_id)
SELECT month, agent_id, n_sales,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY n_sales DESC) AS INTEGER) AS rank_no,
       n_sales / sum(n_sales) OVER (PARTITION BY month) AS share_of_month
FROM counts"""


def monthly_state_moving_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and month, sold value and its three-calendar-month moving total."""
    return sales.monthly_state_moving_total(facts(spark, tables_dir))


MONTHLY_STATE_MOVING_TOTAL_SQL = f"""WITH {SALES_FACTS},
totals AS (SELECT property_state, month, CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value FROM facts
           WHERE property_state IS NOT NULL AND month IS NOT NULL GROUP BY property_state, month)
SELECT a.property_state, a.month, a.total_value, CAST(sum(b.total_value) AS BIGINT) AS moving_3m
FROM totals a JOIN totals b
  ON a.property_state = b.property_state
 AND b.month BETWEEN CAST(a.month - INTERVAL 2 MONTH AS DATE) AND a.month
GROUP BY a.property_state, a.month, a.total_value"""


def state_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by state and month with state subtotals and a grand total."""
    return sales.state_month_rollup(facts(spark, tables_dir))


STATE_MONTH_ROLLUP_SQL = f"""WITH {SALES_FACTS}
SELECT CAST(CASE grouping(property_state, month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
       property_state, month, count(*) AS n_sales, CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value
FROM facts GROUP BY ROLLUP (property_state, month)"""


def price_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of sold value per state."""
    return sales.price_quantiles_by_state(facts(spark, tables_dir))


PRICE_QUANTILES_BY_STATE_SQL = f"""WITH {SALES_FACTS}
SELECT property_state, count(*) AS n, quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.9) AS p90
FROM facts WHERE property_state IS NOT NULL AND value IS NOT NULL GROUP BY property_state"""


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales far from their state's typical price by a robust z-score."""
    return sales.price_outliers(facts(spark, tables_dir))


PRICE_OUTLIERS_SQL = f"""WITH {SALES_FACTS},
rows_ AS (SELECT * FROM facts WHERE property_state IS NOT NULL AND value IS NOT NULL),
med AS (SELECT property_state, quantile_cont(value, 0.5) AS med FROM rows_ GROUP BY property_state),
dev AS (SELECT rows_.*, med.med FROM rows_ JOIN med USING (property_state)),
mad AS (SELECT property_state, quantile_cont(abs(value - med), 0.5) AS mad FROM dev GROUP BY property_state)
SELECT source_file AS filepath, _c0, property_state, value, med, mad, 0.6745 * (value - med) / mad AS z
FROM dev JOIN mad USING (property_state)
WHERE mad > 0 AND abs(0.6745 * (value - med) / mad) > 3.5"""


def state_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's share of monthly sales and its change from the previous month."""
    return sales.state_share_shift(facts(spark, tables_dir))


STATE_SHARE_SHIFT_SQL = f"""WITH {SALES_FACTS},
counts AS (SELECT property_state, month, count(*) AS n_sales FROM facts WHERE month IS NOT NULL
           GROUP BY property_state, month),
months AS (SELECT month, sum(n_sales) AS month_sales FROM counts GROUP BY month),
shares AS (SELECT counts.*, counts.n_sales / months.month_sales AS share FROM counts JOIN months USING (month)),
first_month AS (SELECT min(month) AS first FROM counts),
joined AS (
  SELECT s.property_state, s.month, s.n_sales, s.share,
         CASE WHEN s.month = f.first THEN NULL ELSE coalesce(p.share, 0.0) END AS previous_share
  FROM shares s CROSS JOIN first_month f
  LEFT JOIN shares p ON p.property_state IS NOT DISTINCT FROM s.property_state
                    AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE))
SELECT *, share - previous_share AS change FROM joined"""


def self_dealing_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales whose buyer is the seller, by taxpayer number."""
    return sales.self_dealing_sales(facts(spark, tables_dir))


SELF_DEALING_SALES_SQL = f"""WITH {SALES_FACTS}
SELECT source_file, _c0, seller_id AS person_id, property_id, value FROM facts
WHERE seller_id IS NOT NULL AND seller_id = buyer_id"""


def settle_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agent's monthly earnings as settled at month close, as known now, and the difference due."""
    return settlement.settle_commissions(read_table(spark, tables_dir, "landed_sales"))


def _exact_rate(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '0\\.[0-9]+') THEN CAST({x} AS DECIMAL(12,10)) END"


SETTLE_COMMISSIONS_SQL = f"""
WITH dated AS (
  SELECT *, CAST(date_trunc('month', {q.stamp_date(q.stamp('source_file'))}) AS DATE) AS month FROM landed_sales),
sides AS (
  SELECT *, landed_at = max(landed_at) OVER (PARTITION BY source_file) AS is_current,
         coalesce(landed_at = max(landed_at) FILTER (WHERE landed_at < month + INTERVAL 1 MONTH + INTERVAL 1 DAY)
                  OVER (PARTITION BY source_file), false) AS is_settled
  FROM dated WHERE month IS NOT NULL),
amounts AS (
  SELECT *, {q.person_id('agent_cpf')} AS agent_id,
         coalesce(round(CAST({q.value('property_value')} AS DECIMAL(9,0)) * ({_exact_rate('total_comission_percentage')})
                        * ({_exact_rate('agent_comission_share')}), 2), 0) AS amount
  FROM sides WHERE is_current OR is_settled)
SELECT agent_id, month, count(*) FILTER (WHERE is_settled) AS settled_sales, count(*) FILTER (WHERE is_current) AS current_sales,
       CAST(coalesce(sum(amount) FILTER (WHERE is_settled), 0) AS DECIMAL(20,2)) AS settled_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE is_current), 0) AS DECIMAL(20,2)) AS current_amount,
       CAST(current_amount - settled_amount AS DECIMAL(20,2)) AS due
FROM amounts WHERE agent_id IS NOT NULL GROUP BY agent_id, month"""
