"""Session settings and the shared work folder.

Jobs that write tables (reporting sinks, stream checkpoints, round trips)
place them under the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach. When the setting is
absent, a folder of the session's warehouse is used, which is shared as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def use_utc(spark: SparkSession) -> None:
    """All event times in these jobs are UTC instants; render and bucket them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def allow_repeated_keys(spark: SparkSession) -> None:
    """JSON objects may repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextmanager
def steps_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that ``new_work_dir`` names inside this block when it ends.

    Results must be written, or collected, before that, and to a folder named outside of it.
    """
    token = _made.set([])
    try:
        yield
    finally:
        made = _made.get()
        _made.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then prune columns, see real sizes, and survive the loss of an
    executor without repeating the work behind ``df``.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
