"""Row numbers and previous values within a key, without putting a hot key in one task.

``Window.partitionBy(key)`` sends all rows of a key to one task.  Here rows are
range-partitioned on (key, order), so a key with very many rows spans several
tasks, each holding a contiguous slice of its order.  Rows are numbered
within each (key, slice), and a small table of per-slice counts and last
values (at most one row per key and task) turns those into positions within
the whole key and supplies the previous value across slice boundaries.

The slice of a row is the task that holds it, and range bounds are sampled
from the input, so the numbered slices are stored once as a table and both
the counts and the rows are read from it; a recomputation could cut the
slices differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realty_lake.workspace import materialize


def number_within(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Add ``seq`` (1-based position of the row within ``key`` by ``order``) and
    ``prev_<c>`` (``c`` on the previous row of the key, NULL for the first) for each ``c`` in ``carry``.

    ``order`` must make the order total within a key (add tie-breaking columns).
    NULLs sort first, as in a window.
    """
    counted = (partitions,) if partitions else ()  # else the shuffle setting and the data's size decide
    ranged = df.repartitionByRange(*counted, key, *order).withColumn("_slice", F.spark_partition_id())
    local = Window.partitionBy(key, "_slice").orderBy(*order)
    numbered = materialize(
        ranged.withColumn("_rn", F.row_number().over(local)).withColumns(
            {f"_lag_{c}": F.lag(c).over(local) for c in carry}
        ),
        "ordered-slices",
    )
    last = F.max_by(F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None), F.struct(*order))
    slices = numbered.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    across = Window.partitionBy(key).orderBy("_slice")
    slices = slices.select(
        key,
        "_slice",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_last"),
    )
    joined = numbered.join(slices, [key, "_slice"])
    first_in_slice = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        (F.col("_rn") + F.col("_offset")).alias("seq"),
        *[
            F.when(first_in_slice, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )
