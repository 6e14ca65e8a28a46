"""Ranking operators: top-N rows per group and the most frequent values.

Filters of the form ``rank <= n`` over a ranking window let Spark insert a
partial group limit before the shuffle, so a very large group sends at most
``n`` rows (plus ties for ``rank``) per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int = 1,
    keep_ties: bool = False,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of every group of ``keys`` in ``order_by`` order.

    ``keep_ties`` uses ``rank`` (rows tied with the n-th are kept);
    otherwise ``row_number`` keeps exactly ``n``.  ``rank_col`` keeps the
    position as an INT column of that name.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    fn = F.rank() if keep_ties else F.row_number()
    name = rank_col or "_rank"
    out = df.withColumn(name, fn.over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def most_frequent(df: DataFrame, col: str, k: int = 1, count_col: str = "purchase_count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``, ties to the lowest value.

    Counting is a two-phase aggregate; the top ``k`` is a bounded global
    top-k (each task keeps ``k`` rows).
    """
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.col(count_col).desc(), F.col(col).asc())
        .limit(k)
    )


# Stand-in day number below every real date, so null days sort first.
_BEFORE_ALL_DAYS = -(2**31)


def earliest_per_group(df: DataFrame, group: str, day: str, item: str) -> DataFrame:
    """Per ``group``, the ``(day, item)`` pair that sorts first, nulls first in both.

    Two hash aggregations instead of a sort: first per (group, day) the
    smallest item (null if any item is null), then per group the item of the
    smallest day (null days first).  Both are partial before their shuffle,
    so a group with a large share of the rows costs one row per task and day.
    ``day`` must be a DATE column.
    """
    per_day = df.groupBy(group, day).agg(
        F.when(F.max(F.isnull(item)), F.lit(None)).otherwise(F.min(item)).alias(item)
    )
    order = F.coalesce(F.unix_date(day), F.lit(_BEFORE_ALL_DAYS))
    return per_day.groupBy(group).agg(
        F.min_by(day, order).alias(day),
        F.min_by(item, order).alias(item),
    )
