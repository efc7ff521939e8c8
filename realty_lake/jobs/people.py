"""Jobs about people and properties: the person dimension, phone history, name spellings,
repeat buyers, agents' clients, seller-buyer networks and property ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realty_lake.jobs import sql_parts as q
from realty_lake.jobs.sales import facts
from realty_lake.operators import graph, people, price_index, properties


def person_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per taxpayer number with canonical name, latest phone, dates and role counts."""
    return people.person_dimension(facts(spark, tables_dir))


# Appearances of people in the current sales, one per role, with an 11-digit number.
APPEARANCES = f"""{q.SALES_FACTS},
appearances AS (
  SELECT * FROM (
    SELECT source_file, _c0, c0_num, batch, date, 'seller' AS role, 0 AS role_order, seller_id AS person_id,
           seller_name AS raw_name, seller_phone AS raw_phone FROM facts
    UNION ALL
    SELECT source_file, _c0, c0_num, batch, date, 'buyer', 1, buyer_id, buyer_name, buyer_phone FROM facts
    UNION ALL
    SELECT source_file, _c0, c0_num, batch, date, 'agent', 2, agent_id, agent_name, agent_phone FROM facts)
  WHERE person_id IS NOT NULL)"""

PERSON_DIMENSION_SQL = f"""WITH {APPEARANCES},
names AS (SELECT person_id, name, count(*) AS n FROM (SELECT person_id, {q.name('raw_name')} AS name FROM appearances)
          WHERE name IS NOT NULL GROUP BY person_id, name),
best AS (SELECT person_id, name FROM (
           SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY n DESC, name) AS rn FROM names) WHERE rn = 1),
phones AS (SELECT person_id, phone FROM (
             SELECT person_id, {q.phone('raw_phone')} AS phone,
                    row_number() OVER (PARTITION BY person_id ORDER BY batch DESC NULLS LAST, c0_num DESC NULLS LAST,
                                       role_order DESC, {q.phone('raw_phone')} DESC) AS rn
             FROM appearances WHERE raw_phone IS NOT NULL) WHERE rn = 1),
activity AS (SELECT person_id, min(date) AS first_date, max(date) AS last_date,
                    count(*) FILTER (WHERE role = 'seller') AS n_seller, count(*) FILTER (WHERE role = 'buyer') AS n_buyer,
                    count(*) FILTER (WHERE role = 'agent') AS n_agent
             FROM appearances GROUP BY person_id)
SELECT a.person_id, b.name, p.phone, a.first_date, a.last_date, a.n_seller, a.n_buyer, a.n_agent
FROM activity a LEFT JOIN best b USING (person_id) LEFT JOIN phones p USING (person_id)"""


def phone_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned phone numbers per person, a new version at every change."""
    return people.phone_history_scd2(facts(spark, tables_dir))


PHONE_HISTORY_SCD2_SQL = f"""WITH {APPEARANCES},
numbers AS (SELECT person_id, batch, c0_num, role_order,
                   CASE WHEN length({q.digits('raw_phone')}) >= 11 THEN right({q.digits('raw_phone')}, 11) END AS number
            FROM appearances),
ordered AS (SELECT *, lag(number) OVER (PARTITION BY person_id ORDER BY batch NULLS FIRST, c0_num NULLS FIRST,
                                                  role_order, number) AS prev
            FROM numbers WHERE number IS NOT NULL),
starts AS (SELECT * FROM ordered WHERE prev IS NULL OR prev <> number)
SELECT person_id, CAST(row_number() OVER w AS INTEGER) AS version, number, {q.stamp_time('batch')} AS valid_from,
       lead({q.stamp_time('batch')}) OVER w AS valid_to, lead(number) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY person_id ORDER BY batch NULLS FIRST, c0_num NULLS FIRST, role_order, number)"""


def name_variants_per_cpf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer numbers that appear under more than one spelling of the name."""
    return people.name_variants_per_cpf(facts(spark, tables_dir))


NAME_VARIANTS_PER_CPF_SQL = f"""WITH {APPEARANCES}
SELECT person_id, count(DISTINCT raw_name) AS n_variants, count(DISTINCT {q.name('raw_name')}) AS n_clean,
       list_sort(list(DISTINCT raw_name)) AS variants
FROM appearances WHERE raw_name IS NOT NULL GROUP BY person_id HAVING count(DISTINCT raw_name) >= 2"""


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who bought at least three properties, with spend and spread across states."""
    return people.repeat_buyers(facts(spark, tables_dir))


REPEAT_BUYERS_SQL = f"""WITH {q.SALES_FACTS},
once AS (SELECT DISTINCT ON (source_file, _c0) * FROM facts)
SELECT buyer_id, count(*) AS n_purchases, count(DISTINCT property_id) AS n_properties,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value, count(DISTINCT property_state) AS n_states,
       min(date) AS first_date, max(date) AS last_date
FROM once WHERE buyer_id IS NOT NULL GROUP BY buyer_id HAVING count(*) >= 3"""


def agent_client_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: distinct clients served and how many came back."""
    return people.agent_client_reach(facts(spark, tables_dir))


AGENT_CLIENT_REACH_SQL = f"""WITH {q.SALES_FACTS},
once AS (SELECT DISTINCT ON (source_file, _c0) * FROM facts WHERE agent_id IS NOT NULL),
n_sales AS (SELECT agent_id, count(*) AS n_sales FROM once GROUP BY agent_id),
clients AS (SELECT agent_id, seller_id AS client, source_file, _c0 FROM once WHERE seller_id IS NOT NULL
            UNION
            SELECT agent_id, buyer_id, source_file, _c0 FROM once WHERE buyer_id IS NOT NULL),
per_client AS (SELECT agent_id, client, count(*) AS n FROM clients GROUP BY agent_id, client),
reach AS (SELECT agent_id, count(*) AS n_clients, count(*) FILTER (WHERE n >= 2) AS n_returning
          FROM per_client GROUP BY agent_id)
SELECT agent_id, n_sales, coalesce(n_clients, 0) AS n_clients, coalesce(n_returning, 0) AS n_returning
FROM n_sales LEFT JOIN reach USING (agent_id)"""


def people_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People grouped into networks linked by sales between them."""
    return graph.people_network_components(facts(spark, tables_dir))


def property_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each property's sales numbered in time order with price changes."""
    return properties.property_sales_history(facts(spark, tables_dir))


PROPERTY_HISTORY = f"""{q.SALES_FACTS},
once AS (SELECT DISTINCT ON (source_file, _c0) * FROM facts WHERE regexp_full_match(property_id, '[0-9]{{11}}')),
history AS (
  SELECT property_id, CAST(row_number() OVER w AS INTEGER) AS sale_no, batch, seller_id, buyer_id, buyer_name, value,
         lag(value) OVER w AS previous_value, lag(buyer_id) OVER w AS previous_buyer_id
  FROM once
  WINDOW w AS (PARTITION BY property_id ORDER BY batch NULLS FIRST, c0_num NULLS FIRST, source_file, _c0))"""

PROPERTY_SALES_HISTORY_SQL = f"""WITH {PROPERTY_HISTORY}
SELECT property_id, sale_no, batch, seller_id, buyer_id, value, previous_value, value / previous_value - 1 AS change
FROM history"""


def property_latest_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property, the buyer of its latest sale with that sale's date and price."""
    return properties.property_latest_owner(facts(spark, tables_dir))


PROPERTY_LATEST_OWNER_SQL = f"""WITH {PROPERTY_HISTORY}
SELECT property_id, buyer_id AS owner_id, {q.name('buyer_name')} AS owner_name, {q.stamp_date('batch')} AS date,
       value, n_sales
FROM (SELECT *, count(*) OVER (PARTITION BY property_id) AS n_sales,
             max(sale_no) OVER (PARTITION BY property_id) AS last_sale FROM history)
WHERE sale_no = last_sale"""


def ownership_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resales whose seller is not the previous sale's buyer."""
    return properties.ownership_chain_breaks(facts(spark, tables_dir))


OWNERSHIP_CHAIN_BREAKS_SQL = f"""WITH {PROPERTY_HISTORY}
SELECT property_id, sale_no, batch, previous_buyer_id, seller_id FROM history
WHERE sale_no >= 2 AND seller_id IS NOT NULL AND previous_buyer_id IS NOT NULL AND seller_id <> previous_buyer_id"""


def resale_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A monthly price index from properties sold more than once."""
    return price_index.resale_price_index(facts(spark, tables_dir))
