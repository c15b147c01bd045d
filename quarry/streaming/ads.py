"""Keeping the four ads reporting tables current while requests arrive.

Ad requests stream in by arrival. Each micro-batch names the requests it touches,
counting only rows that arrive within the horizon (24 hours) of their event time;
later stragglers are kept in the detail but trigger no rebuild. The measures of these
requests are computed again from all their rows there are by then, and their hours are
added up again in the stage, hourly, media and campaign tables. A late row thus costs
its own request and a sum, not its whole hour. A replayed batch (after a failure or
restart) writes the same rows, so the tables stay exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.time import hour_start
from quarry.plans import refresh

HORIZON_HOURS = 24


def touched_requests(batch: DataFrame, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """``(hour, reqId)`` of rows that arrived within ``horizon_hours`` of their event time."""
    on_time = F.col("landedAt") <= F.col("reqTime") + F.make_interval(hours=F.lit(horizon_hours))
    return batch.where(on_time).select(hour_start(F.col("reqTime")).alias("hour"), "reqId").distinct()


def refresh_batch(
    spark: SparkSession, batch: DataFrame, detail: DataFrame, media: DataFrame,
    tables: refresh.ReportTables, horizon_hours: int = HORIZON_HOURS,
) -> list[str]:
    """Rebuild the requests one micro-batch touches; returns the hours replaced."""
    return refresh.rebuild_requests(spark, detail, media, tables, touched_requests(batch, horizon_hours))


def start_refresh(
    spark: SparkSession, arrivals: DataFrame, detail: Callable[[], DataFrame], media: DataFrame,
    tables: refresh.ReportTables, checkpoint: str, horizon_hours: int = HORIZON_HOURS,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the refresh over the ``arrivals`` stream with ``foreachBatch``.

    ``detail`` reads the same table as a batch source. It is called for every
    batch, so a rebuild sees all files there are by then, in whatever order their
    rows arrived.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, detail(), media, tables, horizon_hours)

    writer = arrivals.select("reqId", "reqTime", "landedAt").writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
