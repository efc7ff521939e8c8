"""The lake's rules written as DuckDB SQL, to check the Spark jobs against.

Each function returns an SQL expression over the text of another expression;
the job modules assemble them into whole reference queries over the input
tables registered as views under their own names.
"""

from __future__ import annotations

from realty_lake.functions.cleaning import WHITE_SPACE


def phone(x: str) -> str:
    return (
        f"translate(CASE WHEN regexp_matches({x}, '^[^()]*\\([^()]{{3}}') "
        f"THEN replace({x}, '(0', '') ELSE {x} END, '()+- ', '')"
    )


def second_piece(x: str, sep: str) -> str:
    return f"CASE WHEN contains({x}, '{sep}') THEN trim(split_part({x}, '{sep}', 2), '{WHITE_SPACE}') ELSE {x} END"


def name(x: str) -> str:
    return second_piece(x, ".")


def state(x: str) -> str:
    return second_piece(x, "/")


def state_or_null(x: str) -> str:
    return f"nullif({state(x)}, '')"


def stamp(path: str) -> str:
    leaf = f"regexp_extract({path}, '[^/]*$')"
    folder = "(^|/)batch=([0-9]{4}-[0-9]{2}-[0-9]{2}[^/]*)/part-[^/]*$"
    return (
        f"CASE WHEN regexp_matches({leaf}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN regexp_replace({leaf}, '\\.csv$', '') "
        f"WHEN regexp_matches({path}, '{folder}') "
        f"THEN regexp_replace(regexp_extract({path}, '{folder}', 2), '\\.csv$', '') END"
    )


def stamp_date(s: str) -> str:
    head = f"substr({s}, 1, 10)"
    return f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({head} AS DATE) END"


def stamp_time(s: str) -> str:
    text = f"substr({s}, 1, 10) || ' ' || substr({s}, 12, 2) || ':' || substr({s}, 14, 2) || ':' || substr({s}, 16, 2)"
    return f"CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{6}}') THEN try_cast({text} AS TIMESTAMP) END"


def value(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,9}}') THEN CAST({x} AS BIGINT) END"


def rate(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '0\\.[0-9]+') THEN CAST({x} AS DOUBLE) END"


def digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def person_id(x: str) -> str:
    return f"CASE WHEN length({digits(x)}) = 11 THEN {digits(x)} END"


def cpf_valid(d: str) -> str:
    digit = [f"CAST(substr({d}, {i}, 1) AS INTEGER)" for i in range(1, 12)]
    first = " + ".join(f"{10 - i} * {digit[i]}" for i in range(9))
    second = " + ".join(f"{11 - i} * {digit[i]}" for i in range(10))

    def check(total: str) -> str:
        return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"

    return (
        f"(length({d}) = 11 AND {d} <> repeat(substr({d}, 1, 1), 11) "
        f"AND {digit[9]} = {check(first)} AND {digit[10]} = {check(second)})"
    )


# Current rows: the latest delivery of every source file, repeats kept.
CURRENT_ROWS = (
    "current_rows AS (SELECT * FROM landed_sales "
    "QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file))"
)

# Current rows with the typed and derived columns used by the analytic queries.
SALES_FACTS = f"""{CURRENT_ROWS},
facts_stamped AS (
  SELECT *, {stamp('source_file')} AS batch, {state_or_null('property_address')} AS property_state,
         {value('property_value')} AS value, {rate('total_comission_percentage')} AS rate,
         {rate('agent_comission_share')} AS share,
         {person_id('seller_cpf')} AS seller_id, {person_id('buyer_cpf')} AS buyer_id,
         {person_id('agent_cpf')} AS agent_id, try_cast(_c0 AS BIGINT) AS c0_num
  FROM current_rows),
facts AS (
  SELECT *, {stamp_date('batch')} AS date, CAST(date_trunc('month', {stamp_date('batch')}) AS DATE) AS month,
         value * rate AS commission, value * rate * share AS agent_amount
  FROM facts_stamped)"""
