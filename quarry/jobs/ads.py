"""Ads jobs over a folder of input tables (``ad_requests``, ``ad_media``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the ones
that write tables place them in a fresh folder under the shared checkpoint
folder. Times are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.classify import browser_class, device_class, os_class
from quarry.functions.time import hour_start
from quarry.operators import ads as ops
from quarry.operators import bidders
from quarry.plans import ads as plans
from quarry.plans import refresh
from quarry.session import new_work_dir, stored, use_utc
from quarry.sources import ads as sinks
from quarry.sources.tables import read_table
from quarry.streaming import ads as streams
from quarry.streaming.sources import table_stream

SCAN_START = "2026-03-10 00:00:00"
SCAN_END = "2026-03-11 00:00:00"
BACKFILL_NOW = "2026-04-01 10:30:00"
REPLACE_START = "2026-03-10 00:00:00"
REPLACE_END = "2026-03-11 00:00:00"
EMPTY_HOUR = "2026-04-02 00:00:00"
LOCAL_ZONE = "America/Los_Angeles"
REBUILD_STAMP = "2026033116"
REBUILD_HOUR = "2026-03-31 23:00:00"
REBUILD_TYPE = "UDM"
FIRST_BUILD = "2026-03-31 23:00:20"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "ad_requests")


def _media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_media")


def ads_scan_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with event time in ``[2026-03-10, 2026-03-11)`` UTC."""
    rows = ops.scan_range(_requests(spark, tables_dir), SCAN_START, SCAN_END)
    return rows.select("reqId", "reqTime", "landedAt", "reqType", "prebidSiteId")


def ads_unnest_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unit, unit size, bid request, impression and event of each request."""
    flat = ops.unnest_request(_requests(spark, tables_dir).select("reqId", "adUnits", "bidRequests", "imps", "events"))
    return flat.select(
        "reqId",
        F.col("auId").alias("unitId"),
        F.col("szId").alias("sizeId"),
        "bidder",
        "impNum",
        "impBidder",
        "evNum",
        "evBidder",
    )


def ads_match_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit x size x bid request combinations with their matching bid units and sizes."""
    rows = _requests(spark, tables_dir).select("reqId", "adUnits", "bidRequests")
    matched = rows.transform(ops.unnest_slots).transform(ops.unnest_bid_requests).transform(ops.match_bids)
    return matched.select(
        "reqId",
        F.col("auId").alias("unitId"),
        F.col("szId").alias("sizeId"),
        "bidder",
        F.col("buAuId").alias("bidUnitId"),
        F.col("busId").alias("bidSizeId"),
        F.col("busMid").alias("mid"),
        "cpm",
        "won",
    )


def ads_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-level values with reporting defaults."""
    filled = ops.request_defaults(_requests(spark, tables_dir))
    return filled.select(
        "reqId", "reqType", "prebidSiteId", "prebidSiteName", *ops.REQUEST_TEXT,
        "prodType", "clientVers", "style", "sid", "refReqCode", "refNotifyCode",
        "radPercent", "sessionStart", "defaultMidCount",
    )


def ads_split_site_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site name with the mode words moved to ``juiceType``."""
    rows = ops.split_site_mode(_requests(spark, tables_dir).select("reqId", "prebidSiteName"))
    return rows.select("reqId", F.col("prebidSiteName").alias("siteName"), "juiceType")


def ads_size_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``'<w>x<h> <mt>'`` per unit size, with unit and size positions."""
    rows = _requests(spark, tables_dir).select("reqId", F.posexplode("adUnits").alias("unitPos", "au"))
    sizes = rows.select("reqId", "unitPos", F.posexplode(F.col("au")["sizes"]).alias("sizePos", "sz"))
    return sizes.select(
        "reqId",
        F.col("unitPos").cast("bigint").alias("unitPos"),
        F.col("sizePos").cast("bigint").alias("sizePos"),
        ops.size_label_expr(F.col("sz")).alias("label"),
    )


def ads_enrich_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered impressions with ad type, template and advertiser of their media."""
    imps = _requests(spark, tables_dir).select("reqId", F.posexplode("imps").alias("impNum", "imp"))
    imps = imps.select("reqId", F.col("impNum").cast("bigint").alias("impNum"), F.col("imp")["mid"].alias("mid"))
    dim = _media(spark, tables_dir)
    joined = imps.join(dim, "mid", "left")
    return joined.select(
        "reqId",
        "impNum",
        "mid",
        F.coalesce(F.col("adType"), F.lit("")).alias("adType"),
        F.coalesce(F.col("tid"), F.lit(0).cast("bigint")).alias("tid"),
        F.coalesce(F.col("aid"), F.lit(0).cast("bigint")).alias("aid"),
    )


def _classify_values(df: DataFrame, column: str, label, name: str) -> DataFrame:
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(column, label(F.col(column)).alias(name), "rows")


def ads_classify_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device class per distinct raw device value, with its row count."""
    return _classify_values(_requests(spark, tables_dir), "device", device_class, "deviceClass")


def ads_classify_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser family per distinct raw browser value, with its row count."""
    return _classify_values(_requests(spark, tables_dir), "browser", browser_class, "browserClass")


def ads_classify_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS family per distinct raw OS value, with its row count."""
    return _classify_values(_requests(spark, tables_dir), "os", os_class, "osClass")


def ads_hour_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct requests per UTC event hour."""
    return refresh.hour_buckets(_requests(spark, tables_dir))


def ads_hour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour of request type UDM: the probe that decides rebuilds."""
    return refresh.hour_coverage(_requests(spark, tables_dir), "UDM")


def ads_backfill_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours to rebuild at 2026-04-01 10:30 UTC: the latest complete hour plus
    any of the 23 before it with no UDM requests."""
    recent = refresh.within_lookback(_requests(spark, tables_dir), BACKFILL_NOW)
    coverage = refresh.hour_coverage(recent, "UDM")
    return refresh.backfill_hours(spark, coverage, BACKFILL_NOW, 24)


def ads_local_hour_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local Los Angeles hour stamps of the request times, as UTC hour ranges."""
    times = _requests(spark, tables_dir).select("reqTime").distinct()
    stamps = times.select(
        F.date_format(F.from_utc_timestamp("reqTime", LOCAL_ZONE), "yyyyMMddHH").alias("stamp")
    ).distinct()
    return refresh.local_hour_ranges(stamps, LOCAL_ZONE)


def ads_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first and refresh requests served by the house line, per hour and type."""
    return refresh.request_counts(_requests(spark, tables_dir))


def ads_append_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct request counts appended twice to a new table, read back."""
    counts = refresh.requests_per_hour(_requests(spark, tables_dir))
    path = new_work_dir(spark, "request-counts")
    sinks.append_summary(counts, path)
    sinks.append_summary(counts, path)
    return sinks.read_summary(spark, path, counts.schema)


def ads_replace_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly row counts written once, then 24 hours replaced twice and an
    empty hour replaced; the result equals a single computation."""
    counts = refresh.rows_per_hour(_requests(spark, tables_dir))
    path = new_work_dir(spark, "row-counts")
    sinks.write_hourly(counts, path)
    hours = refresh.hour_list(REPLACE_START, REPLACE_END)
    sinks.replace_hours(spark, path, counts, hours)
    sinks.replace_hours(spark, path, counts, hours)
    sinks.replace_hours(spark, path, counts, [EMPTY_HOUR])
    return sinks.read_summary(spark, path, counts.schema)


def _facts_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.windowed_rows(_requests(spark, tables_dir))


def ads_resolve_bidder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rows kept by bidder resolution."""
    rows = ops.flatten(_requests(spark, tables_dir)).transform(ops.resolve_bidder)
    return rows.select("hour", "reqId", "auId", "szId", "auSz", "bidder", "advName", "impNum",
                       "impBidder", "evNum", "evBidder", "buAuId", "busId")


def ads_attribute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved rows with impression and event media and revenue attributed."""
    rows = ops.flatten(_requests(spark, tables_dir)).transform(ops.resolve_bidder).transform(ops.attribute_revenue)
    return rows.select("hour", "reqId", "advName", "adUnitId", "auSz", "impNum", "impMid", "evNum",
                       "evMid", "bidMid", "rev", "pubRev", "eRev", "ePubRev")


def ads_activity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row session, default impression, latency, timeout, paid and click flags."""
    rows = (
        ops.flatten(_requests(spark, tables_dir))
        .transform(ops.resolve_bidder)
        .transform(ops.attribute_revenue)
        .transform(ops.activity_flags)
    )
    return rows.select("hour", "reqId", "advName", "adUnitId", "auSz", "impNum", "evNum", "sessions",
                       "defImps", "took", "timedOut", "paidImps", "clicks")


def ads_winning_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with impression revenue carry the request's winning ad unit."""
    return _facts_stage(spark, tables_dir).select("hour", "reqId", "advName", "adUnitId", "auSz", "won",
                                                  "rev", "adUnit")


def ads_auction_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction count flag per flattened row."""
    return _facts_stage(spark, tables_dir).select("hour", "reqId", "advName", "auSz", "auctions")


def ads_size_bid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-partition bid totals per request, bidder, bid unit and size label."""
    return _facts_stage(spark, tables_dir).select(
        "hour", "reqId", "advName", "adUnitId", "auSz", "impNum", "auSzReqs", "auSzBids",
        "auSzBidAmt", "auSzWins", "auSzWonAmt",
    )


def ads_distinct_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-grain fact rows after collapsing fan-out copies."""
    return ops.facts(_requests(spark, tables_dir))


def ads_resolve_media_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with their resolved media id and blanked house advertiser."""
    facts = plans.resolve_media_id(ops.facts(_requests(spark, tables_dir)))
    return facts.select("hour", "reqId", "impMid", "evMid", "bidMid", "mid", "rawAdvName", "advName")


def ads_sampled_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight sampled auction measures of the stage summary."""
    stage = plans.stage_summary(_requests(spark, tables_dir), _media(spark, tables_dir))
    return stage.select(*plans.STAGE_DIMENSIONS, *plans.SAMPLED_SOURCES)


def ads_delivery_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unscaled delivery measures of the stage summary."""
    stage = plans.stage_summary(_requests(spark, tables_dir), _media(spark, tables_dir))
    return stage.select(*plans.STAGE_DIMENSIONS, *plans.DELIVERY_MEASURES, *plans.REVENUE_MEASURES)


def ads_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: nested requests to 26 dimensions and 17 measures per hour."""
    return plans.stage_summary(_requests(spark, tables_dir), _media(spark, tables_dir))


def stored_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage summary written once, for several roll-ups to read."""
    return stored(ads_stage_summary(spark, tables_dir), "stage-summary")


def ads_hourly_summary(spark: SparkSession, tables_dir: str, stage: DataFrame | None = None) -> DataFrame:
    """Stage summary rolled up to 24 dimensions. ``stage`` is a stage summary at hand, if any."""
    return plans.hourly_summary(stage or ads_stage_summary(spark, tables_dir))


def ads_media_summary(spark: SparkSession, tables_dir: str, stage: DataFrame | None = None) -> DataFrame:
    """UDM stage measures by hour, mode, sid, template, advertiser, country, device, browser, OS."""
    return plans.media_summary(stage or ads_stage_summary(spark, tables_dir), _media(spark, tables_dir), "UDM")


def ads_campaign_summary(spark: SparkSession, tables_dir: str, stage: DataFrame | None = None) -> DataFrame:
    """UDM hourly-summary measures by hour, sid and campaign."""
    return plans.campaign_summary(ads_hourly_summary(spark, tables_dir, stage), "UDM")


def ads_hourly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four reporting tables for every hour in the data, then run
    the regular refresh (latest hour plus uncovered hours of the last day)
    again; returns the stage table, which the rerun leaves unchanged."""
    detail = _requests(spark, tables_dir)
    media = _media(spark, tables_dir)
    root = new_work_dir(spark, "ads-reports")
    tables = refresh.ReportTables.under(root)
    first, last = refresh.event_span(detail)
    refresh.refresh(spark, detail, media, tables, now=last, lookback_hours=refresh.hours_between(first, last) + 1)
    refresh.refresh(spark, detail, media, tables, now=last, lookback_hours=24)
    return tables.read_stage(spark)


def ads_stream_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the four reporting tables current from a stream of ad requests:
    every micro-batch rebuilds the event hours it touches within 24 hours of
    arrival. The stream is run, then restarted from its checkpoint (which
    rebuilds nothing new), and the stage table is read back."""
    use_utc(spark)
    root = new_work_dir(spark, "ads-stream")
    tables = refresh.ReportTables.under(f"{root}/tables")
    for _ in range(2):
        query = streams.start_refresh(
            spark, table_stream(spark, tables_dir, "ad_requests"), lambda: _requests(spark, tables_dir),
            _media(spark, tables_dir), tables, f"{root}/checkpoint",
        )
        query.awaitTermination()
    return tables.read_stage(spark)


def ads_rebuild_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per hour and type as first counted at 23:00:20 on 2026-03-31, with the
    UDM row of the local hour 16:00 counted again, twice, after more requests had landed."""
    detail = _requests(spark, tables_dir)
    first = refresh.requests_per_hour(detail.where(F.col("landedAt") < F.lit(FIRST_BUILD).cast("timestamp")))
    path = new_work_dir(spark, "rebuilt-hour")
    sinks.write_hourly(first, path)
    for _ in range(2):
        refresh.rebuild_request_counts(spark, detail, path, REBUILD_STAMP, LOCAL_ZONE, REBUILD_TYPE)
    return sinks.read_summary(spark, path, first.schema)


def ads_bidder_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bidders compared per day by requests, time-outs, response time, bids and wins."""
    return bidders.scorecard(_requests(spark, tables_dir))


def ads_unclaimed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered revenue per day and bidder that the hourly reports lose."""
    return bidders.unclaimed_revenue(_requests(spark, tables_dir))


def ads_site_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest auction time-out per site that keeps 99 percent of the won bid value."""
    return bidders.site_timeouts(_requests(spark, tables_dir))


def ads_repair_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose reports lack requests that landed over 24 hours late. The reporting tables are
    built from the rows that landed in time; then the hours found are repaired in them."""
    detail, media = _requests(spark, tables_dir), _media(spark, tables_dir)
    tables = refresh.ReportTables.under(new_work_dir(spark, "repaired-reports"))
    in_time = refresh.landed_late(detail).where("not late").drop("late")
    refresh.rebuild_requests(spark, in_time.drop("hour"), media, tables, in_time)
    return refresh.repair_hours(spark, detail, media, tables)


# DuckDB statements over the input tables (registered as views under their
# names, session time zone UTC) stating what some of these jobs return; the
# tests compare the jobs with them.

SCAN_RANGE_SQL = f"""
SELECT reqId, reqTime, landedAt, reqType, prebidSiteId FROM ad_requests
WHERE reqTime >= TIMESTAMPTZ '{SCAN_START}+00' AND reqTime < TIMESTAMPTZ '{SCAN_END}+00'
"""

FILL_DEFAULTS_SQL = """
SELECT reqId, coalesce(reqType, '') AS reqType, coalesce(prebidSiteId, 0) AS prebidSiteId,
  coalesce(prebidSiteName, '') AS prebidSiteName, coalesce(ctry, '') AS ctry, coalesce(state, '') AS state,
  coalesce(dma, '') AS dma, coalesce(domain, '') AS domain, coalesce(device, '') AS device,
  coalesce(browser, '') AS browser, coalesce(os, '') AS os, coalesce(utmCampaign, '') AS utmCampaign,
  coalesce(utmMedium, '') AS utmMedium, coalesce(utmSource, '') AS utmSource, coalesce(utmTerm, '') AS utmTerm,
  coalesce(utmContent, '') AS utmContent, coalesce(subId, '') AS subId,
  coalesce(meta.prodType, '') AS prodType, coalesce(meta.clientVers, '') AS clientVers,
  coalesce(meta.style, '') AS style, coalesce(meta.sid, 0) AS sid, coalesce(meta.refReqCode, 0) AS refReqCode,
  coalesce(meta.refNotifyCode, 0) AS refNotifyCode, coalesce(meta.radPercent, 100.0) AS radPercent,
  coalesce(sessionStart, false) AS sessionStart, coalesce(len(meta.defaultMids), 0) AS defaultMidCount
FROM ad_requests
"""

SPLIT_SITE_MODE_SQL = """
SELECT reqId,
  CASE WHEN prebidSiteName IN ('auto', 'man') THEN '' ELSE coalesce(prebidSiteName, '') END AS siteName,
  CASE WHEN prebidSiteName IN ('auto', 'man') THEN prebidSiteName ELSE '' END AS juiceType
FROM ad_requests
"""

SIZE_LABEL_SQL = """
WITH u AS (SELECT reqId, adUnits[i] AS unit, i - 1 AS unitPos
           FROM (SELECT reqId, adUnits, unnest(generate_series(1, len(adUnits))) AS i FROM ad_requests)),
s AS (SELECT reqId, unitPos, unit.sizes[j] AS size, j - 1 AS sizePos
      FROM (SELECT *, unnest(generate_series(1, len(unit.sizes))) AS j FROM u))
SELECT reqId, unitPos, sizePos,
  CAST(size.w AS VARCHAR) || 'x' || CAST(size.h AS VARCHAR) || ' ' || size.mt AS label
FROM s
"""

ENRICH_MEDIA_SQL = """
WITH i AS (SELECT reqId, imps[n] AS imp, n - 1 AS impNum
           FROM (SELECT reqId, imps, unnest(generate_series(1, len(imps))) AS n FROM ad_requests))
SELECT i.reqId, i.impNum, i.imp.mid AS mid, coalesce(m.adType, '') AS adType,
  coalesce(m.tid, 0) AS tid, coalesce(m.aid, 0) AS aid
FROM i LEFT JOIN ad_media m ON m.mid = i.imp.mid
"""

CLASSIFY_DEVICE_SQL = """
SELECT device,
  CASE WHEN device = '0' THEN 'Desktop'
       WHEN device = 'ipad' OR contains(device, 'tablet') THEN 'Tablet'
       WHEN device = 'iphone' OR contains(device, 'mobile') THEN 'Mobile'
       ELSE 'Other' END AS deviceClass,
  count(*) AS rows
FROM ad_requests GROUP BY device
"""

CLASSIFY_BROWSER_SQL = """
SELECT browser,
  CASE WHEN contains(lower(browser), 'android') THEN 'Android'
       WHEN contains(lower(browser), 'aolshield') THEN 'AOLShield'
       WHEN contains(lower(browser), 'chrome') THEN 'Chrome'
       WHEN contains(lower(browser), 'chromium') THEN 'Chromium'
       WHEN lower(browser) = 'edge' THEN 'Edge'
       WHEN contains(lower(browser), 'facebook') THEN 'Facebook'
       WHEN contains(lower(browser), 'firefox') THEN 'Firefox'
       WHEN contains(lower(browser), 'goanna') THEN 'Goanna'
       WHEN contains(lower(browser), 'internet explorer') THEN 'Internet Explorer'
       WHEN contains(lower(browser), 'mozilla') THEN 'Mozilla'
       WHEN lower(browser) = 'news' THEN 'News'
       WHEN contains(lower(browser), 'opera') THEN 'Opera'
       WHEN contains(lower(browser), 'safari') THEN 'Safari'
       WHEN contains(lower(browser), 'snapchat') THEN 'Snapchat'
       ELSE 'Other' END AS browserClass,
  count(*) AS rows
FROM ad_requests GROUP BY browser
"""

CLASSIFY_OS_SQL = """
SELECT os,
  CASE WHEN contains(lower(os), 'android') THEN 'Android'
       WHEN contains(lower(os), 'cros') THEN 'CrOS'
       WHEN contains(lower(os), 'fedora') THEN 'Fedora'
       WHEN contains(lower(os), 'ios') THEN 'iOS'
       WHEN contains(lower(os), 'linux') THEN 'Linux'
       WHEN contains(lower(os), 'mac os') THEN 'Mac OS'
       WHEN contains(lower(os), 'opera') THEN 'Opera'
       WHEN contains(lower(os), 'ubuntu') THEN 'Ubuntu'
       WHEN contains(lower(os), 'windows') THEN 'Windows'
       ELSE 'Other' END AS osClass,
  count(*) AS rows
FROM ad_requests GROUP BY os
"""

HOUR_BUCKETS_SQL = """
SELECT date_trunc('hour', reqTime) AS hour, count(*) AS rows, count(DISTINCT reqId) AS requests
FROM ad_requests GROUP BY 1
"""

HOUR_COVERAGE_SQL = """
SELECT date_trunc('hour', reqTime) AS hour, count(*) AS rows
FROM ad_requests WHERE reqType = 'UDM' GROUP BY 1
"""

BACKFILL_HOURS_SQL = f"""
WITH c AS (SELECT TIMESTAMPTZ '{BACKFILL_NOW}+00' - INTERVAL 1 HOUR - INTERVAL (k) HOUR AS hour
           FROM range(0, 24) t(k)),
l AS (SELECT date_trunc('hour', TIMESTAMPTZ '{BACKFILL_NOW}+00') - INTERVAL 1 HOUR AS latest)
SELECT date_trunc('hour', c.hour) AS hour,
  CASE WHEN date_trunc('hour', c.hour) = l.latest THEN 'latest' ELSE 'missing' END AS reason
FROM c, l
WHERE date_trunc('hour', c.hour) = l.latest OR NOT EXISTS (
  SELECT 1 FROM ad_requests a WHERE a.reqType = 'UDM'
    AND a.reqTime >= date_trunc('hour', c.hour) AND a.reqTime < date_trunc('hour', c.hour) + INTERVAL 1 HOUR)
"""

LOCAL_HOUR_RANGES_SQL = """
WITH s AS (SELECT DISTINCT strftime(timezone('America/Los_Angeles', reqTime), '%Y%m%d%H') AS stamp,
                  reqTime FROM ad_requests)
SELECT stamp, min(date_trunc('hour', reqTime)) AS startUtc, min(date_trunc('hour', reqTime)) + INTERVAL 1 HOUR AS endUtc
FROM s GROUP BY stamp
"""

REQUEST_COUNTS_SQL = """
SELECT date_trunc('hour', reqTime) AS hour, coalesce(reqType, '') AS reqType,
  count(DISTINCT reqId) FILTER (WHERE coalesce(meta.refReqCode, 0) = 0) AS impRequests,
  count(DISTINCT reqId) FILTER (WHERE coalesce(meta.refReqCode, 0) > 0) AS refRequests
FROM ad_requests
WHERE len(list_filter(bidRequests, lambda b: b.bidder = 'N/A')) > 0
GROUP BY 1, 2
"""

APPEND_SUMMARY_SQL = """
WITH c AS (SELECT date_trunc('hour', reqTime) AS hour, coalesce(reqType, '') AS reqType,
                  count(DISTINCT reqId) AS requests FROM ad_requests GROUP BY 1, 2)
SELECT * FROM c UNION ALL SELECT * FROM c
"""

REPLACE_HOURS_SQL = """
SELECT date_trunc('hour', reqTime) AS hour, coalesce(reqType, '') AS reqType, count(*) AS rows
FROM ad_requests GROUP BY 1, 2
"""

# Outer products: each array contributes positions 1..max(1, length); a
# missing element reads as NULL, which gives the one all-NULL combination.
_COMBINATIONS_SQL = """
WITH u AS (SELECT reqId, adUnits, bidRequests, imps, events,
                  unnest(generate_series(1, greatest(len(adUnits), 1))) AS ui FROM ad_requests),
s AS (SELECT *, adUnits[ui] AS unit, unnest(generate_series(1, greatest(len(adUnits[ui].sizes), 1))) AS si FROM u),
b AS (SELECT *, unit.sizes[si] AS size, unnest(generate_series(1, greatest(len(bidRequests), 1))) AS bi FROM s)
SELECT *, bidRequests[bi] AS br FROM b
"""

UNNEST_REQUEST_SQL = f"""
WITH c AS ({_COMBINATIONS_SQL}),
i AS (SELECT *, unnest(generate_series(1, greatest(len(imps), 1))) AS ii FROM c),
e AS (SELECT *, unnest(generate_series(1, greatest(len(events), 1))) AS ei FROM i)
SELECT reqId, unit.id AS unitId, size.id AS sizeId, br.bidder AS bidder,
  CASE WHEN len(imps) > 0 THEN ii - 1 END AS impNum, imps[ii].bidder AS impBidder,
  CASE WHEN len(events) > 0 THEN ei - 1 END AS evNum, events[ei].bidder AS evBidder
FROM e
"""

MATCH_BIDS_SQL = f"""
WITH c AS ({_COMBINATIONS_SQL}),
m AS (SELECT *, list_filter(br.bidUnits, lambda x: x.adUnitId = unit.id) AS bus FROM c),
k AS (SELECT *, unnest(generate_series(1, greatest(len(bus), 1))) AS bk FROM m),
n AS (SELECT *, bus[bk] AS bu FROM k),
z AS (SELECT *, list_filter(bu.sizes, lambda x: x.id = size.id) AS bss FROM n),
w AS (SELECT *, unnest(generate_series(1, greatest(len(bss), 1))) AS sk FROM z)
SELECT reqId, unit.id AS unitId, size.id AS sizeId, br.bidder AS bidder, bu.adUnitId AS bidUnitId,
  bss[sk].id AS bidSizeId, bss[sk].mid AS mid, bss[sk].cpm AS cpm, bss[sk].won AS won
FROM w
"""

REBUILD_HOUR_SQL = f"""
WITH r AS (SELECT date_trunc('hour', reqTime) AS hour, coalesce(reqType, '') AS reqType, reqId, landedAt FROM ad_requests),
c AS (SELECT *, hour = TIMESTAMPTZ '{REBUILD_HOUR}+00' AND reqType = '{REBUILD_TYPE}' AS chosen FROM r)
SELECT hour, reqType, count(DISTINCT reqId) AS requests FROM c
WHERE chosen OR landedAt < TIMESTAMPTZ '{FIRST_BUILD}+00' GROUP BY 1, 2
"""

BIDDER_SCORECARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM ad_requests),
b AS (SELECT CAST(reqTime AS DATE) AS day, unnest(bidRequests) AS b,
        CASE WHEN meta.radPercent = 0 THEN 0 ELSE 100 / coalesce(meta.radPercent, 100) END AS w FROM d),
s AS (SELECT day, w, b.bidder AS bidder, b.took AS took, b.timedOut AS timedOut,
        flatten(list_transform(coalesce(b.bidUnits, []), lambda u: coalesce(u.sizes, []))) AS sizes
      FROM b WHERE b.bidder NOT IN ('', 'N/A')),
f AS (SELECT *, list_filter(sizes, lambda z: z.won) AS won FROM s)
SELECT day, bidder, CAST(round(sum(w)) AS BIGINT) AS asked,
  CAST(round(coalesce(sum(w) FILTER (WHERE timedOut IS NOT NULL), 0)) AS BIGINT) AS timeOuts,
  CAST(round(sum(w * len(list_filter(sizes, lambda z: z.cpm > 0)))) AS BIGINT) AS bids,
  CAST(round(sum(w * len(won))) AS BIGINT) AS wins,
  sum(w * coalesce(list_sum(list_transform(sizes, lambda z: z.cpm)), 0)) AS bidAmt,
  sum(w * coalesce(list_sum(list_transform(won, lambda z: z.cpm)), 0)) AS wonAmt,
  list_sort(list(took) FILTER (WHERE took IS NOT NULL))[(count(took) * 95 + 99) // 100] AS p95Took
FROM f GROUP BY day, bidder
"""

UNCLAIMED_REVENUE_SQL = """
WITH d AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM ad_requests)),
i AS (SELECT n, CAST(reqTime AS DATE) AS day, unnest(list_concat(coalesce(imps, []), coalesce(events, []))) AS item FROM d),
b AS (SELECT n, adUnits, unnest(bidRequests) AS b FROM d),
u AS (SELECT n, b, unnest(CASE WHEN len(adUnits) > 0 THEN adUnits ELSE [NULL] END) AS unit FROM b),
c AS (SELECT DISTINCT n, b.bidder AS bidder FROM u
      WHERE b.bidder <> '' AND NOT coalesce(list_contains(list_transform(b.bidUnits, lambda x: x.adUnitId), unit.id), false))
SELECT day, coalesce(item.bidder, '') AS bidder, count(*) AS items, sum(coalesce(item.rev, 0)) AS rev,
  count(*) FILTER (WHERE c.n IS NULL) AS lostItems, coalesce(sum(item.rev) FILTER (WHERE c.n IS NULL), 0) AS lostRev
FROM i LEFT JOIN c ON c.n = i.n AND c.bidder = i.item.bidder GROUP BY 1, 2
"""

SITE_TIMEOUTS_SQL = """
WITH b AS (SELECT coalesce(prebidSiteId, 0) AS site, unnest(bidRequests) AS b,
             CASE WHEN meta.radPercent = 0 THEN 0 ELSE 100 / coalesce(meta.radPercent, 100) END AS w
           FROM (SELECT DISTINCT * FROM ad_requests)),
v AS (SELECT site, b.took AS took, w * coalesce(list_sum(list_transform(list_filter(
        flatten(list_transform(coalesce(b.bidUnits, []), lambda u: coalesce(u.sizes, []))), lambda z: z.won), lambda z: z.cpm)), 0) AS value
      FROM b WHERE b.bidder NOT IN ('', 'N/A') AND b.took IS NOT NULL),
s AS (SELECT site, sum(value) AS wonAmt FROM v GROUP BY site HAVING sum(value) > 0),
h AS (SELECT DISTINCT site, took, sum(value) OVER (PARTITION BY site ORDER BY took) AS held FROM v)
SELECT site AS prebidSiteId, wonAmt, min(took) AS timeOut, min(held) AS keptAmt
FROM h JOIN s USING (site) WHERE 100 * held >= 99 * wonAmt GROUP BY site, wonAmt
"""

REPAIR_HOURS_SQL = """
WITH d AS (SELECT DISTINCT *, date_trunc('hour', reqTime) AS hour,
             date_trunc('hour', landedAt) > date_trunc('hour', reqTime) + INTERVAL 24 HOUR AS late FROM ad_requests),
r AS (SELECT hour, reqId, bool_and(late) AS missed,
        sum(coalesce(list_sum(list_transform(imps, lambda i: i.rev)), 0)
            + coalesce(list_sum(list_transform(events, lambda e: e.rev)), 0)) AS rev
      FROM d GROUP BY hour, reqId)
SELECT hour, count(*) FILTER (WHERE NOT missed) AS reported, count(*) FILTER (WHERE missed) AS missed,
  sum(rev) FILTER (WHERE missed) AS missedRev
FROM r GROUP BY hour HAVING bool_or(missed)
"""
