"""Ranks of a whole table by distributed radix sort, least significant digit first.

Each pass is a stable counting sort by one digit: rows are counted per digit
and block, running sums of these counts say where the rows of each digit and
block go, and every row moves to its new place.  Blocks are runs of places
with a fixed number of rows, so no task grows with equal keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import saved

DIGIT_BITS = 12
BLOCK_BITS = 20


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with new, gapless values of ``place``: ordered by ``digit``, rows with equal digits by their old place."""
    dealt = rows.withColumn("digit", digit).withColumn("block", F.shiftright("place", BLOCK_BITS))
    counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("held"))
    # At most one row per value of a digit, so one task can add them up.
    starts = (
        counts.groupBy("digit")
        .agg(F.sum("held").alias("held"))
        .select("digit", F.coalesce(F.sum("held").over(Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    )
    blocks_before = F.sum("held").over(Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("digit", "block", F.coalesce(blocks_before, F.lit(0)).alias("before")).join(F.broadcast(starts), "digit")
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    return (
        dealt.withColumn("within", within)
        .join(offsets, ["digit", "block"])
        .select(*[c for c in rows.columns if c != "place"], (F.col("start") + F.col("before") + F.col("within")).alias("place"))
    )


def with_rank(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with their ``rank``, from 1, in ascending order of ``keys``, the first of which decides first.

    Keys are integer columns without nulls.  Rows with equal keys get ranks of
    their own, in any order.  Digits in which no two rows differ are passed over.
    """
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()))
    differing = rows.agg(*[F.bit_or(key).bitwiseXOR(F.bit_and(key)) for key in keys]).first()
    digits = []
    for key, bits in zip(reversed(keys), reversed(differing), strict=True):
        # With its sign bit turned over, a number's bits sort as it does.
        turned = F.col(key).cast("long").bitwiseXOR(F.lit(-(1 << 63)))
        for shift in range(0, 64, DIGIT_BITS):
            if ((bits or 0) >> shift) % (1 << DIGIT_BITS):
                digits.append(F.shiftrightunsigned(turned, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    for digit in digits or [F.lit(0)]:
        rows = saved(_counting_pass(rows, digit))
    return rows.withColumn("rank", F.col("place") + 1).drop("place")
