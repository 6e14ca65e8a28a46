"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor loses nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _lowest(links: DataFrame) -> DataFrame:
    """The links with the lowest partner of their ``node`` as ``low``."""
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lows, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link, ``root`` being the lowest node it can reach.

    ``links`` has two columns of one integer type; direction, repeats, loops
    and null ends don't matter.  Rounds alternate between hanging each node's
    higher partners and its lower partners under its lowest partner, which
    turns every component into a star in a number of rounds that grows with
    the logarithm of its diameter.  No round gathers a node's partners in one
    task: the lowest partner is an aggregate that is joined back.
    """
    a, b = links.columns
    stars = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if mark == seen or not mark[0]:
            return stars.withColumnRenamed("other", "root")
        seen = mark
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        higher = (
            _lowest(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
            .distinct()
        )
        lower = _lowest(higher)
        stars = saved(
            lower.select("node", F.col("low").alias("other"))
            .unionByName(lower.where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other")))
            .distinct()
        )
