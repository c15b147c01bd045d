"""Reading the input tables by name from a folder of Parquet files, and numbering sorted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored

#: Row numbers within one task take the low bits of monotonically_increasing_id.
TASK_BITS = 33


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; a folder of part files works too."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def numbered(ordered: DataFrame, name: str) -> DataFrame:
    """``ordered`` (a globally sorted frame) with its 1-based position as ``name``.

    The sort runs in many tasks. Each row is written with its task and its place there;
    counts per task, one row each, then give the place in the whole.
    """
    rows = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_at", TASK_BITS).alias("_task")
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(task).agg(F.count("*").alias("_n"))
    starts = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << TASK_BITS) - 1) + 1
    return rows.select("*", task).join(starts, "_task").withColumn(name, place).drop("_task", "_at", "_start")
