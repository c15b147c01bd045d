"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (a time exactly on the hour starts it)."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))
