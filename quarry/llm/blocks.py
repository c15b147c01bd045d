"""Bring the two sides of a search together by cell, in groups of bounded size.

A cell of a search index can hold a large share of all rows. Such a cell is
cut into blocks on both sides, and each pair of blocks becomes a group of its
own, so that no task ever holds more than two blocks and no row is left out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

GROUP = ["cell", "resident_block", "visitor_block"]


def paired_blocks(residents: DataFrame, visitors: DataFrame, rows_per_block: int) -> DataFrame:
    """Union of both sides, ready to be grouped by ``GROUP``.

    ``residents`` and ``visitors`` have the same columns, among them ``cell``
    and ``id``. The result adds ``resident`` (boolean) and the block numbers.
    Cells that lack one of the sides are dropped, as they hold no pair.
    """
    rows = residents.withColumn("resident", F.lit(True)).unionByName(visitors.withColumn("resident", F.lit(False)))
    count = lambda side: F.ceil(F.count_if(side) / rows_per_block).cast("int")
    cells = rows.groupBy("cell").agg(count(F.col("resident")).alias("r"), count(~F.col("resident")).alias("v"))
    cut = stored(cells.where("r > 1 or v > 1 or r = 0 or v = 0"), "blocks")
    r, v = (F.coalesce(F.col(c), F.lit(1)) for c in "rv")
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    span = lambda n: F.sequence(F.lit(0), n - 1)
    return (
        rows.join(cut, "cell", "left")
        .where((r > 0) & (v > 0))
        .withColumn("resident_block", F.explode(F.when(F.col("resident"), F.array(own(r))).otherwise(span(r))))
        .withColumn("visitor_block", F.explode(F.when(F.col("resident"), span(v)).otherwise(F.array(own(v)))))
        .drop("r", "v")
    )


def bits_for(rows: int, per_cell: int, low: int, high: int) -> int:
    """Number of bits that name cells of about ``per_cell`` rows."""
    return min(high, max(low, math.ceil(math.log2(max(1, rows) / per_cell)) if rows > per_cell else low))
