"""Worked cases for figures per bidder, local hour stamps and result messages. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import ads as requests
from quarry.operators import bidders

DAY = dt.date(2026, 3, 5)


@pytest.fixture(scope="module")
def detail(spark, small_tables_dir):
    schema = spark.read.parquet(f"{small_tables_dir}/ad_requests.parquet").schema
    return lambda *rows: spark.createDataFrame([{"reqTime": dt.datetime(2026, 3, 5, 23, 59, tzinfo=dt.timezone.utc), **r} for r in rows], schema)


def asked(bidder, took=None, cpms=(), won=None, unit="u1", **more):
    sizes = [{"id": 1, "mid": 7, "cpm": cpm, "won": won} for cpm in cpms]
    return {"bidder": bidder, "took": took, "bidUnits": [{"adUnitId": unit, "sizes": sizes}], **more}


def test_scorecard_scales_counts_and_ignores_redeliveries(detail):
    sampled = {"reqId": "a", "meta": {"radPercent": 40.0}, "bidRequests": [asked("x", 10, [2.0, None, 0.0], True), asked("N/A"), asked("")]}
    plain = {"reqId": "b", "bidRequests": [asked("x", 30, timedOut=False), None, {"bidder": "x"}]}
    unsampled = {"reqId": "c", "meta": {"radPercent": 0.0}, "bidRequests": [asked("x", 20, [1.0])]}
    got = bidders.scorecard(detail(sampled, sampled, plain, unsampled, {"reqId": "d"})).collect()
    # 2.5 + 1 + 1 requests round up to 5, and 2.5 bids to 3.
    assert [tuple(r) for r in got] == [(DAY, "x", 5, 1, 3, 8, 5.0, 5.0, 30)]


def test_quantile_is_the_smallest_time_that_covers_95_percent(detail):
    rows = detail(*[{"reqId": str(i), "bidRequests": [asked("x", i)]} for i in range(1, 41)])
    assert bidders.scorecard(rows).first()["p95Took"] == 38


def test_revenue_is_lost_without_an_unanswered_unit(detail):
    item = lambda bidder, rev: {"bidder": bidder, "mid": 7, "rev": rev}
    units = [{"id": "u1"}]
    rows = detail(
        {"reqId": "a", "adUnits": units, "bidRequests": [asked("x"), asked("y", unit=None)], "imps": [item("x", 1.0), item("y", 2.0)], "events": [item("z", 4.0)]},
        {"reqId": "b", "adUnits": [], "bidRequests": [asked("x")], "imps": [item("x", 8.0), item(None, None)]},
        {"reqId": "c", "adUnits": [*units, {"id": None}], "bidRequests": [asked("x")], "events": [item("x", 16.0)]},
    )
    got = {r["bidder"]: tuple(r)[2:] for r in bidders.unclaimed_revenue(rows).collect()}
    assert got == {"x": (3, 25.0, 1, 1.0), "y": (1, 2.0, 0, 0.0), "z": (1, 4.0, 1, 4.0), "": (1, 0.0, 1, 0.0)}


def test_repeated_requests_are_dropped_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(requests, "COMPARED_ROWS", 5)
    rows = spark.range(400).selectExpr(
        "string(id % 200) reqId", "timestamp_seconds(id % 200) reqTime", "array(struct(id % 200 as rev)) imps"
    )
    kept = requests.distinct_requests(rows)
    assert kept.select(F.spark_partition_id()).distinct().count() > 40
    assert sorted(r["reqId"] for r in kept.collect()) == sorted(str(i) for i in range(200))
