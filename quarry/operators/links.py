"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, whose two columns share an orderable type.

    ``root`` is the smallest node reachable. Nodes that occur only in links to
    themselves, or with a null end, are left out. Each round points every node
    at its smallest neighbour, first over larger neighbours, then over smaller
    ones, until all links lead straight to a root; the number of rounds grows
    with the logarithm of the longest chain. Every round is written to the
    shared folder, and only two numbers a round reach Spark's driver.
    """
    stars = stored(_larger_first(links.select(F.col("a"), F.col("b"))), "links")
    state = _fingerprint(stars)
    while state[0]:
        both = stars.union(stars.select("lo", "hi"))
        least = both.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        large = both.join(least, F.col("hi") == F.col("node")).where("lo > node").select(
            F.col("lo").alias("hi"), F.least("node", "least").alias("lo")
        )
        large = stored(_larger_first(large), "links")
        lowest = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        small = large.join(lowest, F.col("hi") == F.col("node")).select(F.col("lo").alias("a"), F.col("least").alias("b"))
        small = small.union(lowest.select("node", "least"))
        stars = stored(_larger_first(small), "links")
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    roots = stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())


def _larger_first(pairs: DataFrame) -> DataFrame:
    a, b = (F.col(c) for c in pairs.columns)
    return pairs.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
