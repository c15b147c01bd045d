"""Continuous regression check: a verdict for every stored request as it arrives.

Stored requests stream in; recorded responses and tenants are static tables.
Each arriving row is routed, parsed, paired with the response bodies and
diffed by the same operators as the batch report. Verdict rows go to a
Parquet sink whose commit log, together with the stream checkpoint, makes a
restarted query continue where it stopped: no arrival is lost or written
twice. A malformed record produces an error row and the stream continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import regression as ops
from quarry.session import stored


def verdict_stream(requests: DataFrame, tenants: DataFrame, bodies: DataFrame) -> DataFrame:
    """Streaming verdict rows ``(key, storedAt, verdict, message, diffs)``.

    ``bodies`` holds the recorded responses, one row per key. It is joined to the stream
    on ``key`` (a stream-static left join, so requests with no responses still get
    their error row).
    """
    checked = ops.check_requests(requests, tenants, bodies)
    return checked.select(
        "key", "storedAt", "verdict", "message", F.col("diffs").cast("int").alias("diffs"),
    )


def start_verdicts(
    spark: SparkSession, requests: DataFrame, tenants: DataFrame, responses: DataFrame,
    sink: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Start the check, appending verdict rows to the Parquet table ``sink``.

    With ``available_now`` the query processes what has arrived and stops,
    the shape of a scheduled run; otherwise it keeps running. Responses are brought to one row
    per key and stored before the stream starts, so no batch groups them again.
    """
    bodies = stored(ops.side_bodies(responses).select("key", "baseline", "candidate"), "response-bodies")
    writer = (
        verdict_stream(requests, tenants, bodies)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)
