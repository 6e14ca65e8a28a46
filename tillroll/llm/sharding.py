"""Training shards that all hold the same mixture of sources.

Each source's rows are shuffled by a seeded hash and ranked; a row's rank
divided by its source's size says how far through the source it lies.  Sorting
all rows by that fraction interleaves the sources in proportion, so cutting
the order into equal lengths gives every shard its share of each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import saved

#: Ranks are counted in this many slices of each group, so that no task sorts a whole group.
SLICES = 4096


def _numbered(rows: DataFrame, group: str | None, slice_of: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` from 1 within ``group`` and the group's size ``total``.

    ``slice_of`` must rise with ``order``.  Rows are numbered within their
    slice; the sizes of the lower slices are added to that.
    """
    keys = [F.lit(0).alias("group") if group is None else F.col(group).alias("group"), F.col("slice")]
    sliced = rows.withColumn("slice", slice_of)
    sizes = sliced.groupBy(*keys).agg(F.count("*").alias("size"))
    whole = Window.partitionBy("group")
    before = F.sum("size").over(whole.orderBy("slice")) - F.col("size")
    sizes = sizes.select("group", F.col("slice").alias("at"), before.alias("before"), F.sum("size").over(whole).alias("total"))
    place = F.row_number().over(Window.partitionBy(*([group] if group else []), "slice").orderBy(*order))
    same = F.col("slice") == F.col("at")
    if group:
        same &= F.col(group).eqNullSafe(F.col("group"))
    return (
        sliced.withColumn("place", place)
        .join(sizes, same)
        .withColumn("rank", F.col("before") + F.col("place"))
        .drop("slice", "at", "before", "place", "group")
    )


def stratified_shards(rows: DataFrame, key: str, source: str, shards: int, seed: int = 11) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless position within the shard from 0.

    Shard sizes differ by one row at most.  Rows without a source are a source
    of their own; rows with equal keys, or none, lie next to each other in the
    shuffle.  Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    lots = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), key).alias("lot"),
    )
    ranked = _numbered(lots, "source", F.shiftright("lot", 52), ["lot", "key", "row"])
    fraction = (F.col("rank") - 0.5) / F.col("total")
    ranked = saved(ranked.select("row", "source", "lot", fraction.alias("fraction")))
    placed = _numbered(ranked, None, F.floor(F.col("fraction") * SLICES), ["fraction", "source", "lot", "row"])
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", F.expr(f"(rank - 1) * {shards} div total"))
        .withColumn("slot", F.col("rank") - 1 - first)
        .select("row.*", F.col("shard").cast("int").alias("shard"), "slot")
    )
