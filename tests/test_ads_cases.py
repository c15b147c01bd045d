"""Worked ad requests: what each change to one request does to the summed measures. All requests are made up."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.jobs import ads as jobs
from quarry.operators import ads as ops

MEASURES = ["impRequests", "auctions", "bidRequests", "bidAmt", "respTook", "paidImps", "rev"]


def request(percent: float = 100.0, imps=(), second_unit: bool = False, events: int = 0, hour: int = 10, kind: str = "UDM") -> dict:
    """One banner unit, the house line without bids, and bidder x winning with 2.0 after 40 ms."""
    size = {"id": 1, "w": 300, "h": 250, "mt": "banner"}
    units = [{"id": u, "sizes": [size]} for u in (["u1", "u2"] if second_unit else ["u1"])]
    bid = {"adUnitId": "u1", "sizes": [{"id": 1, "mid": 7, "cpm": 2.0, "won": True}]}
    return {
        "reqId": f"r-{kind}", "reqTime": dt.datetime(2026, 3, 5, hour, 15, tzinfo=dt.timezone.utc), "reqType": kind,
        "meta": {"radPercent": percent, "refReqCode": 0, "refNotifyCode": 0}, "adUnits": units,
        "bidRequests": [
            {"bidder": "N/A", "took": 0, "timedOut": False, "bidUnits": []},
            {"bidder": "x", "took": 40, "timedOut": False, "bidUnits": [bid]},
        ],
        "imps": [{"bidder": b, "mid": 7, "rev": 0.5, "pubRev": 0.25} for b in imps],
        "events": [{"bidder": "other", "mid": 9, "rev": 0.0, "pubRev": 0.0}] * events,
    }


@pytest.fixture(scope="module")
def detail(spark, small_tables_dir):
    schema = spark.read.parquet(f"{small_tables_dir}/ad_requests.parquet").schema
    return lambda *requests: spark.createDataFrame([copy.deepcopy(r) for r in requests], schema)


@pytest.fixture(scope="module")
def media(spark):
    return spark.createDataFrame([(7, "Banner", 70, 700)], "mid long, adType string, tid long, aid long")


def measures(df) -> dict:
    """Summed measures per hour of the event."""
    return {r[0]: list(r[1:]) for r in df.groupBy(F.hour("hour")).agg(*[F.sum(m) for m in MEASURES]).collect()}


def test_bids_that_nothing_claims_are_dropped_before_deliveries_multiply_them(detail):
    busy = request(imps=["owner", "nobody"], events=3, second_unit=True)
    won = busy["bidRequests"][1]
    others = [{"bidder": b, "took": 5, "bidUnits": []} for b in ("idle", "owner", "other", None)]
    busy["bidRequests"] += [*others, won | {"bidder": ""}]
    rows = ops.hour_buckets(detail(busy, request(kind="AMP")))
    matched = rows.transform(ops.unnest_slots).transform(ops.unnest_bid_requests).transform(ops.match_bids)
    assert {r["bidder"] for r in ops.claimable_bids(matched).collect()} == {"N/A", "x", "owner", "other"}

    whole = ops.flatten(rows).transform(ops.resolve_bidder).transform(ops.attribute_revenue).transform(ops.activity_flags)
    found = ops.attributed_rows(rows)
    assert sorted(map(repr, found.select(whole.columns).collect())) == sorted(map(repr, whole.collect()))


def test_request_values_pass_the_windows_as_one_column(spark, small_tables_dir):
    plans_left = [ops.facts(spark.read.parquet(f"{small_tables_dir}/ad_requests.parquet"))._jdf.queryExecution().optimizedPlan()]
    seen = []
    while plans_left:
        node = plans_left.pop()
        items = lambda found: [found.apply(i) for i in range(found.size())]
        plans_left += items(node.children())
        if node.nodeName() == "Window":
            seen.append({column.name() for column in items(node.output())})
    assert seen and all("request" in names and not names & set(ops.REQUEST_VALUES) for names in seen)


def test_a_request_with_very_many_rows_gets_the_same_values(spark, small_tables_dir, monkeypatch):
    rows = spark.read.parquet(f"{small_tables_dir}/ad_requests.parquet")
    crowd = F.pmod(F.xxhash64("reqId"), F.lit(3)) == 0
    rows = rows.withColumns({"reqTime": F.when(crowd, F.lit("2026-03-05 10:15:00").cast("timestamp")).otherwise(F.col("reqTime")), "reqId": F.when(crowd, "crowd").otherwise(F.col("reqId"))})
    rows = rows.union(rows.where("reqId = 'crowd'"))  # each of them arrives twice
    columns = ["hour", "reqId", "advName", "adUnitId", "auSz", "impNum", "evNum", "adUnit", "auctions", "auSzReqs", "auSzBids", "auSzBidAmt", "auSzWins", "auSzWonAmt"]
    found = []
    for most in (10**6, 50):
        monkeypatch.setattr(ops, "CROWDED_ROWS", most)
        found.append([sorted(map(repr, df.collect())) for df in (ops.windowed_rows(rows).select(columns), ops.facts(rows))])
    assert ops.crowded_requests(rows).count() == 1
    assert found[0] == found[1] and found[0][0]


def test_three_roll_ups_from_one_stored_stage(spark, small_tables_dir):
    stage = jobs.stored_stage(spark, small_tables_dir)
    for job in (jobs.ads_hourly_summary, jobs.ads_media_summary, jobs.ads_campaign_summary):
        from_stage = job(spark, small_tables_dir, stage)
        assert "ad_requests" not in " ".join(from_stage.inputFiles())
        assert sorted(map(repr, from_stage.collect())) == sorted(map(repr, job(spark, small_tables_dir).collect()))
