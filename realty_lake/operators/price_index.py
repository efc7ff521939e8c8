"""A price index from properties sold more than once.

Each pair of consecutive sales of a property says how prices moved between two months.  The
index fits one level per month to all pairs by least squares, so it follows the price of the same
properties, whatever else is sold.

Pairs are added up by their two months on the executors.  What the driver solves has one row for
each two months that a pair connects, so its size depends on the length of the history, not on the
number of sales.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realty_lake.functions import stamp_date
from realty_lake.operators.properties import sales_of_properties


def resale_moves(facts: DataFrame) -> DataFrame:
    """(earlier, later, n_pairs, log_ratio) for each two months: pairs of sales and their summed log price ratio."""
    month = lambda stamp: F.trunc(stamp_date(stamp), "month").cast("date")
    pairs = sales_of_properties(facts).where((F.col("value") > 0) & (F.col("previous_value") > 0)).select(
        month("previous_batch").alias("earlier"), month("batch").alias("later"), F.log(F.col("value") / F.col("previous_value")).alias("r")
    )
    return pairs.where("earlier != later").groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("r").alias("log_ratio"))


def _linked_to_first(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of ``n`` months a chain of pairs links to month 0."""
    linked = np.arange(n) == 0
    while True:
        reached = linked.copy()
        reached[b[linked[a]]] = True
        reached[a[linked[b]]] = True
        if (reached == linked).all():
            return linked
        linked = reached


def solve_levels(n: int, a: np.ndarray, b: np.ndarray, pairs: np.ndarray, log_ratio: np.ndarray) -> np.ndarray:
    """The log level of each month, 0 for month 0 and NaN for months not linked to it.

    ``pairs`` sales moved from month ``a`` to month ``b`` by ``log_ratio`` in all.
    """
    linked = _linked_to_first(n, a, b)
    use = linked[a]
    normal, moved = np.zeros((n, n)), np.zeros(n)
    for i, j, sign in ((a, b, 1), (b, a, -1)):
        np.add.at(normal, (i[use], i[use]), pairs[use])
        np.add.at(normal, (i[use], j[use]), -pairs[use])
        np.add.at(moved, j[use], sign * log_ratio[use])
    free = np.flatnonzero(linked)[1:]
    levels = np.where(linked, 0.0, np.nan)
    levels[free] = np.linalg.solve(normal[np.ix_(free, free)], moved[free])
    return levels


def resale_price_index(facts: DataFrame) -> DataFrame:
    """(month, n_pairs, price_index) of each month in a pair: 100 in the earliest, NULL if not linked to it."""
    moves = resale_moves(facts).collect()
    months = sorted({m for r in moves for m in (r.earlier, r.later)})
    number = {m: i for i, m in enumerate(months)}
    a, b = (np.array([number[r[k]] for r in moves], dtype=np.int64) for k in (0, 1))
    pairs = np.array([r.n_pairs for r in moves], dtype=np.int64)
    levels = solve_levels(len(months), a, b, pairs, np.array([r.log_ratio for r in moves])) if months else []
    counts = np.bincount(a, pairs, len(months)) + np.bincount(b, pairs, len(months))
    rows = [(m, int(c), None if np.isnan(x) else float(100 * np.exp(x))) for m, c, x in zip(months, counts, levels)]
    return facts.sparkSession.createDataFrame(rows, "month date, n_pairs bigint, price_index double")
