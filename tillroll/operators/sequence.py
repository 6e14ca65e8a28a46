"""Skew-safe numbering of rows within a group (``row_number`` / ``rank``).

A plain ranking window sends all rows of a group to one task and sorts them
there, so one account holding a third of the log would make one task do a
third of the work.  Here the group is split into blocks by its first sort key
(for example a customer's days):

1. rows are collapsed into a weighted bag (identical rows are
   interchangeable, so they share one row and a count) by a two-phase
   aggregate, so even a very hot (group, block) is merged map-side;
2. inside each block a running sum of the counts gives each row's offset
   from the start of the block;
3. per group, a running sum over the block totals gives each block's offset
   (a group has at most as many blocks as distinct first keys, e.g. days);
4. the offsets are joined back and every collapsed row is expanded into its
   consecutive positions.

A large block can be split once more by a prefix of the next sort key (for
example the first characters of a customer id within a product's day), with
one more running sum over the sub-block totals.  Small blocks stay whole,
because the sub-blocks of all blocks would be nearly as many as the rows.

Most groups are small, and splitting them costs more than it spreads: their
blocks are nearly as many as their rows.  On request only large groups are
split, and every other group is numbered by a plain window, which moves its
rows once.

Nulls in the group or block columns are carried as an (is-null, value) pair,
so they form their own group or block and sort where the key asks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.bag import EXPAND_CHUNK, chunks

# The list of groups to split is sent to every task, so it has an end at any
# table size.  A group beyond it has less than a ten-thousandth of the rows.
MOST_SPLIT_GROUPS = 10_000


@dataclass(frozen=True)
class SortKey:
    """One sort key: column name, direction and null placement."""

    name: str
    descending: bool = False
    nulls_last: bool = False

    def column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def _filler(data_type: T.DataType) -> Column:
    """A non-null stand-in value of ``data_type`` used next to an is-null flag."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(data_type, T.TimestampType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp")
    return F.lit(0).cast(data_type)


def _running_offset(total: str, partition: Sequence[str], order: Sequence[Column]) -> Column:
    """Sum of ``total`` over the rows before this one in ``order`` within ``partition``."""
    frame = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(total).over(frame) - F.col(total)


def _pair_order(null_flag: str, value: str, key: SortKey) -> list[Column]:
    """Sort order of an (is-null, value) pair that follows ``key``'s direction and null placement."""
    nulls = F.col(null_flag).asc() if key.nulls_last else F.col(null_flag).desc()
    values = F.col(value).desc() if key.descending else F.col(value).asc()
    return [nulls, values]


def _large_groups(rows: DataFrame, group: str, above: int) -> DataFrame:
    """The largest groups of more than ``above`` rows, as ``_large_group``.

    Ties go by the group itself, so the list is the same whenever it is computed.
    """
    counts = rows.groupBy(F.col(group).alias("_large_group")).agg(F.count(F.lit(1)).alias("_rows"))
    largest = counts.where(F.col("_rows") > above).orderBy(F.desc("_rows"), "_large_group").limit(MOST_SPLIT_GROUPS)
    return largest.select("_large_group")


def number_rows(
    rows: DataFrame,
    group: str,
    first: SortKey,
    rest: Sequence[SortKey] = (),
    rank_col: str = "order_rank",
    ties_share_rank: bool = False,
    split_prefix: int | None = None,
    split_above: int = 0,
    rank_type: str = "int",
    whole_up_to: int | None = None,
) -> DataFrame:
    """Number the rows of every ``group`` 1, 2, 3... by ``first`` then ``rest``.

    Returns one row per input row with the columns ``group``, ``first``,
    ``rest`` and ``rank_col`` (of ``rank_type``).  Rows equal in all of these columns are
    interchangeable, so the result is exact as a multiset.  With
    ``ties_share_rank`` the position is ``1 + rows in earlier blocks``: rows
    with the same ``first`` value share it and a gap follows (``rank()`` by
    ``first`` alone); ``rest`` then does not affect the numbers.

    ``split_prefix`` (for a string first ``rest`` key) splits every block of
    more than ``split_above`` rows further by that many leading characters of
    the key.  A prefix sorts like the strings it starts, so the sub-blocks are
    ordered pieces of the block and even a block holding a large share of the
    rows is spread over tasks.  The list of such blocks is sent to every task.

    With ``whole_up_to`` only groups of more rows than that are split into
    blocks; one task numbers all rows of any other group.
    """
    schema = {f.name: f.dataType for f in rows.schema.fields}
    cols = [group, first.name, *[k.name for k in rest]]
    whole = None
    if whole_up_to is not None:
        large = F.broadcast(_large_groups(rows, group, whole_up_to))
        is_large = F.col(group).eqNullSafe(F.col("_large_group"))
        order = [k.column() for k in ([first] if ties_share_rank else [first, *rest])]
        position = (F.rank() if ties_share_rank else F.row_number()).over(Window.partitionBy(group).orderBy(*order))
        whole = rows.join(large, is_large, "left_anti").select(*cols, position.cast(rank_type).alias(rank_col))
        rows = rows.join(large, is_large, "left_semi")
    gn, gv, bn, bv = "_g_null", "_g_value", "_b_null", "_b_value"
    surrogates = [
        F.isnull(group).alias(gn),
        F.coalesce(F.col(group), _filler(schema[group])).alias(gv),
        F.isnull(first.name).alias(bn),
        F.coalesce(F.col(first.name), _filler(schema[first.name])).alias(bv),
    ]
    block = [gn, gv, bn, bv]
    part = list(block)
    others = [k.name for k in rest]
    # The group and block columns travel only as their (is-null, value)
    # pairs and are rebuilt at the end, so no string is shuffled twice.
    # Collapsing is a two-phase aggregate on all columns: rows of a hot
    # (group, day) are merged inside each map task and spread over tasks by
    # the remaining columns, so no task receives a hot block's raw rows.
    keyed = rows.select(*surrogates, *others)
    collapsed = keyed.groupBy(*block, *others).agg(F.count(F.lit(1)).alias("_units"))
    if whole is None:
        # Blocks are counted where the rows are read: rows of one day lie
        # together there, while the collapsed rows of a block are spread out.
        blocks = keyed.groupBy(*block).agg(F.count(F.lit(1)).alias("_units"))
    else:
        # The blocks of large groups are few beside those of all rows, so
        # they are counted from the collapsed rows, which saves one more scan.
        blocks = collapsed.groupBy(*block).agg(F.sum("_units").alias("_units"))
    starts = blocks.select(*block, _running_offset("_units", [gn, gv], _pair_order(bn, bv, first)).alias("_start"))
    if split_prefix and rest and not ties_share_rank:
        lead = rest[0]
        large = F.broadcast(blocks.where(F.col("_units") > split_above).select(*block, F.lit(True).alias("_large")))
        split = F.col("_large").isNotNull()
        prefix = F.substring(F.coalesce(F.col(lead.name), F.lit("")), 1, split_prefix)
        pieces = {"_s_null": split & F.isnull(lead.name), "_s_value": F.when(split, prefix).otherwise("")}
        part += list(pieces)
        collapsed = collapsed.join(large, block, "left").withColumns(pieces).drop("_large")
        parts = keyed.join(large, block).withColumns(pieces).groupBy(*part).agg(F.count(F.lit(1)).alias("_units"))
        within = parts.select(*part, _running_offset("_units", block, _pair_order("_s_null", "_s_value", lead)).alias("_part_start"))
        # Offsets are joined on the small table of blocks first, so the
        # collapsed rows are joined once, on the keys they are partitioned by.
        starts = starts.join(within, block, "left").select(
            *block,
            F.coalesce("_s_null", F.lit(False)).alias("_s_null"),
            F.coalesce("_s_value", F.lit("")).alias("_s_value"),
            (F.col("_start") + F.coalesce("_part_start", F.lit(0))).alias("_start"),
        )
    if ties_share_rank or not rest:
        # Every collapsed row of a block either shares the block's rank or is
        # the block's only row, so its offset inside the block is 0.
        bag = collapsed.withColumn("_in_part", F.lit(0).cast("long"))
    else:
        bag = collapsed.withColumn("_in_part", _running_offset("_units", part, [k.column() for k in rest]))
    placed = bag.join(starts, part, "inner").withColumn("_chunk", chunks(F.col("_units")))
    # Each chunk of a collapsed row covers at most EXPAND_CHUNK positions.
    first_pos = F.col("_start") + F.col("_in_part") + F.col("_chunk") * EXPAND_CHUNK + 1
    last_pos = F.least(first_pos + (EXPAND_CHUNK - 1), F.col("_start") + F.col("_in_part") + F.col("_units"))
    if ties_share_rank:
        size = (last_pos - first_pos + 1).cast("int")
        position = F.explode(F.array_repeat((F.col("_start") + 1).cast(rank_type), size))
    else:
        position = F.explode(F.sequence(first_pos.cast(rank_type), last_pos.cast(rank_type)))
    original = {
        group: F.when(F.col(gn), F.lit(None).cast(schema[group])).otherwise(F.col(gv)),
        first.name: F.when(F.col(bn), F.lit(None).cast(schema[first.name])).otherwise(F.col(bv)),
    }
    numbered = placed.select(*[original.get(c, F.col(c)).alias(c) for c in cols], position.alias(rank_col))
    return numbered if whole is None else whole.unionByName(numbered)
