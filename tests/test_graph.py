"""Connected components against a brute-force union-find, on made-up edges and on the sales."""

from oracle import duckdb_rows, tables_dir
from realty_lake.jobs import people
from realty_lake.jobs.sql_parts import SALES_FACTS
from realty_lake.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: (min(members), len(members)) for members in groups.values() for node in members}


def test_chain_star_and_self_loop(spark):
    chain = [(f"{i:02d}", f"{i + 1:02d}") for i in range(30)]
    star = [("50", f"{60 + i}") for i in range(5)]
    edges = chain + star + [("99", "99"), ("03", "01")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_sales_network(spark):
    folder = tables_dir("odd")
    _, edges = duckdb_rows(
        folder,
        f"""WITH {SALES_FACTS} SELECT coalesce(seller_id, buyer_id), coalesce(buyer_id, seller_id)
        FROM facts WHERE seller_id IS NOT NULL OR buyer_id IS NOT NULL""",
    )
    _, people_seen = duckdb_rows(
        folder,
        f"WITH {SALES_FACTS} SELECT seller_id FROM facts WHERE seller_id IS NOT NULL UNION SELECT buyer_id FROM facts WHERE buyer_id IS NOT NULL",
    )
    got = {r.person_id: (r.component, r.size) for r in people.people_network_components(spark, folder).collect()}
    assert got == union_find(edges)
    assert set(got) == {p for (p,) in people_seen}
