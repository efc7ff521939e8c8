"""Column-level table operators: apply a function to many columns, rename and drop."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Suffix of the columns appended by map_columns.
APPLIED_SUFFIX = "_applied_udf"


def map_columns(
    df: DataFrame,
    columns: Sequence[str],
    fn: Callable[[Column], Column],
    suffix: str = APPLIED_SUFFIX,
) -> DataFrame:
    """Append ``fn(column)`` as ``<column><suffix>`` for each listed column, keeping the inputs.

    ``fn`` is any column function: a native expression builder (preferred, it
    stays in generated code) or a Python/pandas UDF.  All results are added in
    one projection.  An empty list returns ``df``; a missing column raises.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    if not columns:
        return df
    return df.withColumns({f"{c}{suffix}": fn(F.col(c)) for c in columns})


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; a name that is not present is ignored."""
    return df.withColumnRenamed(old, new)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns; absent names are ignored."""
    return df.drop(*columns)


def strip_column_marker(df: DataFrame, marker: str = APPLIED_SUFFIX) -> DataFrame:
    """Remove ``marker`` from every column name, wherever in the name it occurs."""
    mapping = {c: c.replace(marker, "") for c in df.columns if marker in c}
    return df.withColumnsRenamed(mapping) if mapping else df


def string_udf(fn: Callable[[str], str]) -> Callable[[Column], Column]:
    """Wrap a plain ``str -> str`` Python function as an Arrow-batched UDF for map_columns.

    NULL is passed through without calling ``fn``.  Native column functions
    are much faster; this is for users' own logic only.
    """

    def safe(value):
        return None if value is None else fn(value)

    return F.udf(safe, T.StringType(), useArrow=True)


def identity(c: Column) -> Column:
    """The identity column function (NULL to NULL)."""
    return c
