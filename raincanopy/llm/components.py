"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincanopy.session import new_run_dir, stage


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest partner of every ``high`` node (partial minima first, so a hub costs little)."""
    return links.groupBy("high").agg(F.min("low").alias("root"))


def _state(links: DataFrame) -> tuple:
    """A digest of a set of links that tells whether a round changed it."""
    mark = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.sum(mark % (1 << 31)), F.bit_xor(mark)).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has a link to another node.

    ``a`` and ``b`` name the two long columns of ``links``; repeated links,
    links of a node with itself and links with a null end do no harm.  The
    result has one row ``(node, root)`` for each linked node but the smallest
    of its component; ``root`` is that smallest node.  An empty table gives an
    empty result.

    Rounds of "large star" and "small star" (every node hands its larger, then
    all its neighbours to the smallest one it knows) turn each component into
    a star around its smallest node, in a number of rounds that grows with the
    logarithm of its size.  Each round is written to the shared work folder,
    so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = stage(links.distinct(), f"{folder}/0")
    before, now, turn = None, _state(links), 0
    while now != before:
        turn += 1
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        roots = _lowest(both).select(F.col("high"), F.least("high", "root").alias("root"))
        links = both.join(roots, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("root").alias("low"))
        roots = _lowest(links)
        moved = links.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = roots.select("high", F.col("root").alias("low")).unionByName(moved.where(F.col("high") != F.col("low")))
        links = stage(links.distinct(), f"{folder}/{turn}")
        before, now = now, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
