"""Weighted bags: purchases with a multiplicity column.

The purchase log is a bag, and one account (the house walk-in account) can
hold a large share of all rows.  Collapsing identical rows into one row with a
``units`` count keeps every purchase (nothing is deduplicated away) while
bounding the rows of any one customer by days x products instead of by its
purchase volume.  Operators that follow the collapse multiply by ``units``
when they sum and re-expand it when they must return one row per purchase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PURCHASE_KEYS = ("customer_id", "order_date", "product_id")
UNITS = "units"


def compact(rows: DataFrame, keys: Sequence[str] = PURCHASE_KEYS, units: str = UNITS) -> DataFrame:
    """One row per distinct ``keys`` value with ``units`` = the number of rows it stands for.

    The aggregation is partial before its shuffle, so a hot key costs one row
    per map task on the wire.
    """
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(units))


def unit_rows(rows: DataFrame, keys: Sequence[str] = PURCHASE_KEYS, units: str = UNITS) -> DataFrame:
    """The same bag without collapsing: every row has weight 1 (no shuffle)."""
    return rows.select(*keys, F.lit(1).cast("long").alias(units))


# Rows generated per array when a collapsed row is expanded; bounds the
# memory a single heavily repeated row needs.
EXPAND_CHUNK = 4096


def chunks(count: Column, chunk: int = EXPAND_CHUNK) -> Column:
    """Chunk numbers 0, 1, ... covering ``count`` rows in pieces of ``chunk`` (``count`` >= 1)."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / F.lit(chunk)).cast("long")))


def expand(bag: DataFrame, units: str = UNITS) -> DataFrame:
    """Inverse of :func:`compact`: one row per unit, without the ``units`` column.

    Rows are generated in chunks of :data:`EXPAND_CHUNK`, so even a row
    repeated billions of times never needs more than one chunk in memory.
    """
    n = F.col(units)
    in_chunk = F.least(F.lit(EXPAND_CHUNK).cast("long"), n - F.col("_chunk") * EXPAND_CHUNK)
    return (
        bag.withColumn("_chunk", chunks(n))
        .withColumn("_unit", F.explode(F.array_repeat(F.lit(True), in_chunk.cast("int"))))
        .drop("_unit", "_chunk", units)
    )


# Rows that one task groups or ranks at a time in a large table.
ROWS_A_TASK = 1_000_000


def tasks_for(rows: DataFrame, rows_a_task: int = ROWS_A_TASK) -> int:
    """How many tasks ``rows`` should be spread over, or 0 if a task for each core is enough.

    The session's settings fix how many tasks follow a shuffle, so without
    such a number the memory of each would grow with the table.
    """
    tasks = rows.count() // rows_a_task
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else 0
