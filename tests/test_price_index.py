"""The resale price index against a direct least-squares fit; all sales are made up for the tests."""

import math

import numpy as np
import pytest
from oracle import duckdb_rows, tables_dir

from realty_lake.jobs import people
from realty_lake.operators.price_index import resale_price_index, solve_levels

PAIRS_SQL = f"""WITH {people.PROPERTY_HISTORY}, dated AS (
  SELECT property_id, sale_no, value, CAST(date_trunc('month', try_cast(substr(batch, 1, 10) AS DATE)) AS DATE) AS month FROM history)
SELECT a.month, b.month, ln(b.value / a.value) FROM dated a JOIN dated b ON a.property_id = b.property_id AND b.sale_no = a.sale_no + 1
WHERE a.value > 0 AND b.value > 0 AND a.month <> b.month"""


def fitted(pairs):
    """Month, pairs and index by a dense fit over single pairs, for linked months only."""
    months = sorted({m for a, b, _ in pairs for m in (a, b)})
    design = np.zeros((len(pairs) + 1, len(months)))
    for row, (a, b, _) in enumerate(pairs):
        design[row, months.index(b)], design[row, months.index(a)] = 1, -1
    design[-1, 0] = 1
    levels = np.linalg.lstsq(design, np.array([r for *_, r in pairs] + [0.0]), rcond=None)[0]
    return {m: (sum(m in (a, b) for a, b, _ in pairs), 100 * math.exp(x)) for m, x in zip(months, levels)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_a_direct_fit(spark, scale):
    _, pairs = duckdb_rows(tables_dir(scale), PAIRS_SQL)
    expected = fitted(pairs)
    got = {r.month: (r.n_pairs, r.price_index) for r in people.resale_price_index(spark, tables_dir(scale)).collect()}
    assert set(got) == set(expected) and got[min(got)][1] == 100
    for month, (n_pairs, index) in expected.items():
        assert got[month][0] == n_pairs and math.isclose(got[month][1], index, rel_tol=1e-9)


def sales(spark, rows):
    """rows: property, stamp, value."""
    data = [(f"{p:011d}", stamp, i, f"f{i}", str(i), None, None, None, value) for i, (p, stamp, value) in enumerate(rows)]
    return spark.createDataFrame(
        data, "property_id string, batch string, c0_num long, source_file string, _c0 string, seller_id string, buyer_id string, buyer_name string, value long"
    )


def test_unlinked_months_and_unusable_pairs(spark):
    rows = [(1, "2024-01-05", 100), (1, "2024-03-05", 200), (2, "2024-02-05", 100), (2, "2024-04-05", 50)]
    rows += [(3, "2024-01-07", 100), (3, "2024-01-09", 900), (4, "2024-05-05", 0), (4, "2024-06-05", 7), (5, None, 5), (5, "2024-07-05", 7)]
    got = {r.month.month: (r.n_pairs, r.price_index) for r in resale_price_index(sales(spark, rows)).collect()}
    assert got == {1: (1, 100.0), 3: (1, pytest.approx(200)), 2: (1, None), 4: (1, None)}
    assert resale_price_index(sales(spark, rows[:1])).collect() == []


def test_levels_along_a_chain():
    a, b = np.array([0, 1, 2]), np.array([1, 2, 0])
    levels = solve_levels(3, a, b, np.array([1, 1, 1]), np.array([1.0, 1.0, -2.0]))
    assert np.allclose(levels, [0, 1, 2])
