"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the keys appear once.

    Without keys, ``right`` must be a one-row aggregate; its columns are attached
    to every row of ``left``.
    """
    if not keys:
        return attach_row(left, right)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (an aggregate without grouping keys)
    to every row of ``df``.

    The one row is broadcast, so every row of ``df`` meets exactly one row and
    nothing is shuffled; when ``one_row`` is computed from the same input as
    ``df``, Spark reuses that input's exchange within the plan.
    """
    return df.crossJoin(F.broadcast(one_row))
