"""Daily figures per bidder, straight from the nested requests.

A redelivered request is an exact copy of the first, so each distinct row counts once.
Everything that belongs to one request is worked out inside its arrays; only bid requests
or delivered items are exploded, and sums combine before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ads import HOUSE_BIDDER, distinct_requests

QUANTILE_PERCENT = 95
KEPT_PERCENT = 99


def _or_empty(items: Column) -> Column:
    return F.coalesce(items, F.array())


def _utc_day(time: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def scorecard(detail: DataFrame) -> DataFrame:
    """Requests, time-outs, bids, wins and response time per UTC day and bidder.

    Counts and amounts are scaled up by the request's sampling percentage; ``p95Took``, the
    smallest response time that 95% of the answers don't exceed, is not. Sums are first taken
    per response time: the quantile then needs one small row per distinct time.
    """
    percent = F.coalesce(F.col("meta")["radPercent"], F.lit(100.0))
    asked = distinct_requests(detail).select(
        _utc_day(F.col("reqTime")).alias("day"),
        F.when(percent == 0, 0.0).otherwise(100.0 / percent).alias("w"),
        F.explode("bidRequests").alias("b"),
    )
    asked = asked.where(~F.col("b")["bidder"].isin("", HOUSE_BIDDER))
    sizes = F.flatten(F.transform(_or_empty(F.col("b")["bidUnits"]), lambda u: _or_empty(u["sizes"])))
    rows = asked.select("day", "w", "b", sizes.alias("sizes")).withColumn("won", F.filter("sizes", lambda s: s["won"]))

    def amount(of: str) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda total, s: total + F.coalesce(s["cpm"], F.lit(0.0)))

    sums = {
        "asked": F.col("w"),
        "timeOuts": F.when(F.col("b")["timedOut"].isNotNull(), F.col("w")).otherwise(0.0),
        "bids": F.col("w") * F.size(F.filter("sizes", lambda s: s["cpm"] > 0)),
        "wins": F.col("w") * F.size("won"),
        "bidAmt": F.col("w") * amount("sizes"),
        "wonAmt": F.col("w") * amount("won"),
    }
    per_time = rows.groupBy("day", F.col("b")["bidder"].alias("bidder"), F.col("b")["took"].alias("took")).agg(
        F.count("b.took").alias("answers"), *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    group = Window.partitionBy("day", "bidder")
    upto = F.sum("answers").over(group.orderBy("took").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    enough = upto * 100 >= F.sum("answers").over(group) * QUANTILE_PERCENT
    ranked = per_time.withColumn("enough", enough)
    return ranked.groupBy("day", "bidder").agg(
        *[F.round(F.sum(c)).cast("bigint").alias(c) for c in ("asked", "timeOuts", "bids", "wins")],
        *[F.sum(c).alias(c) for c in ("bidAmt", "wonAmt")],
        F.min(F.when(F.col("enough"), F.col("took"))).alias("p95Took"),
    )


def unclaimed_revenue(detail: DataFrame) -> DataFrame:
    """Delivered items and revenue per UTC day and bidder, and the part no bid request can claim.

    The hourly reports give an impression or event to its bidder's rows without a bid. A bidder
    has such rows if it left one of the request's ad units unanswered, or the request has no units.
    """
    units = F.col("adUnits")

    def unanswered(bid_units: Column) -> Column:
        answers = lambda unit: F.exists(_or_empty(bid_units), lambda b: b["adUnitId"] == unit["id"])
        return (F.coalesce(F.size(units), F.lit(0)) <= 0) | F.exists(units, lambda u: ~F.coalesce(answers(u), F.lit(False)))

    claimants = F.transform(
        F.filter("bidRequests", lambda b: (b["bidder"] != "") & unanswered(b["bidUnits"])), lambda b: b["bidder"]
    )
    items = distinct_requests(detail).select(
        _utc_day(F.col("reqTime")).alias("day"),
        claimants.alias("claimants"),
        F.explode(F.concat(_or_empty(F.col("imps")), _or_empty(F.col("events")))).alias("item"),
    )
    lost = ~F.coalesce(F.array_contains("claimants", F.col("item")["bidder"]), F.lit(False))
    rows = items.select(
        "day",
        F.coalesce(F.col("item")["bidder"], F.lit("")).alias("bidder"),
        F.coalesce(F.col("item")["rev"], F.lit(0.0)).alias("rev"),
        lost.alias("lost"),
    )
    return rows.groupBy("day", "bidder").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("rev").alias("rev"),
        F.count_if("lost").alias("lostItems"),
        F.sum(F.when(F.col("lost"), F.col("rev")).otherwise(0.0)).alias("lostRev"),
    )


def site_timeouts(detail: DataFrame) -> DataFrame:
    """Per site, the shortest time-out that keeps 99% of the won bid value, and the value it keeps.

    A bid request's value is what it won, scaled up by the request's sampling percentage. Values are first summed
    per site and response time, so a site's running total takes one small row per distinct time.
    """
    percent = F.coalesce(F.col("meta")["radPercent"], F.lit(100.0))
    asked = distinct_requests(detail).select(
        F.coalesce("prebidSiteId", F.lit(0)).alias("prebidSiteId"),
        F.when(percent == 0, 0.0).otherwise(100.0 / percent).alias("w"),
        F.explode("bidRequests").alias("b"),
    )
    asked = asked.where(~F.col("b")["bidder"].isin("", HOUSE_BIDDER) & F.col("b")["took"].isNotNull())
    sizes = F.flatten(F.transform(_or_empty(F.col("b")["bidUnits"]), lambda u: _or_empty(u["sizes"])))
    won = F.transform(F.filter(sizes, lambda s: s["won"]), lambda s: F.coalesce(s["cpm"], F.lit(0.0)))
    value = F.col("w") * F.aggregate(won, F.lit(0.0), lambda total, cpm: total + cpm)
    per_time = asked.groupBy("prebidSiteId", F.col("b")["took"].alias("took")).agg(F.sum(value).alias("value"))
    site = Window.partitionBy("prebidSiteId")
    upto = site.orderBy("took").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_time.select("prebidSiteId", "took", F.sum("value").over(upto).alias("held"), F.sum("value").over(site).alias("wonAmt"))
    enough = held.where((F.col("wonAmt") > 0) & (F.col("held") * 100 >= F.col("wonAmt") * KEPT_PERCENT))
    return enough.groupBy("prebidSiteId", "wonAmt").agg(F.min("took").alias("timeOut"), F.min_by("held", "took").alias("keptAmt"))
