"""Round trips through written tables, restartable streams and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from quarry.jobs import ads, policy
from quarry.operators.ads import facts
from quarry.session import new_work_dir, steps_removed, stored
from quarry.sources import policy as policy_io


def test_values_over_a_request_need_one_sort(spark, small_tables_dir):
    detail = spark.read.parquet(f"{small_tables_dir}/ad_requests.parquet")
    plan = facts(detail)._jdf.queryExecution().sparkPlan().toString()
    executed = facts(detail)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 4 and executed.count("Sort [") == 1


def test_report_csv_round_trip_keeps_awkward_text(spark):
    # Made-up report rows with commas, quotes, newlines and empty fields.
    awkward = ['a,b', 'say "hi"', "two\nlines", "", "  padded  ", "Zoë's"]
    rows = [tuple(awkward[(i + j) % len(awkward)] for j in range(len(policy_io.REPORT_COLUMNS))) for i in range(6)]
    report = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in policy_io.REPORT_COLUMNS))
    path = new_work_dir(spark, "report-test")
    policy_io.write_report(report, path)
    back = policy_io.read_report(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_unnest_row_count_per_request_matches_brute_force(spark, small_tables_dir):
    got = ads.ads_unnest_request(spark, small_tables_dir).groupBy("reqId").count().toPandas()
    raw = spark.read.parquet(f"{small_tables_dir}/ad_requests.parquet").select(
        "reqId", "adUnits", "bidRequests", "imps", "events"
    ).toPandas()

    def n(a):
        return 0 if a is None else len(a)

    def rows(r):
        units = r["adUnits"]
        a = 1 if n(units) == 0 else sum(max(1, n(u["sizes"])) for u in units)
        return a * max(1, n(r["bidRequests"])) * max(1, n(r["imps"])) * max(1, n(r["events"]))

    raw["want"] = raw.apply(rows, axis=1)
    want = raw.groupby("reqId")["want"].sum()
    merged = pd.merge(got, want.reset_index(), on="reqId", how="outer")
    assert (merged["count"] == merged["want"]).all()


def test_scan_range_pushes_filter_and_prunes_columns(spark, small_tables_dir):
    plan = ads.ads_scan_range(spark, small_tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "reqTime" in plan.split("PushedFilters")[1][:400]
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "bidRequests" not in read_schema and "adUnits" not in read_schema


def test_stage_summary_measures_are_not_negative(spark, small_tables_dir):
    df = ads.ads_stage_summary(spark, small_tables_dir)
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "double", "integer")]
    bad = df.where(F.greatest(*[F.coalesce(F.col(c), F.lit(0)) < 0 for c in numeric]))
    assert bad.count() == 0


def test_command_payloads_equal_brute_force_objects(spark, tables_dir):
    import json

    got = sorted(
        (r["portalId"], r["lineNo"], json.dumps(json.loads(r["payload"]), sort_keys=True))
        for r in policy.policy_command_payloads(spark, tables_dir).collect()
    )
    want = []
    for r in spark.read.parquet(f"{tables_dir}/policy_txns.parquet").collect():
        num = r["policyNum"]
        base = "" if num is None or "-" not in num else num.rsplit("-", 1)[0]
        if r["portalId"] != "" and r["transType"] == "new business" and base == "":
            obj = {"id": r["portalId"], "lob": r["LOB"], "insuredName": r["acctName"], "migratePolicyInd": True}
            obj = {k: v for k, v in obj.items() if v is not None}
            want.append((r["portalId"], r["lineNo"], json.dumps(obj, sort_keys=True)))
    assert got == sorted(want)


def test_transaction_extract_count_equals_rows_read(spark, small_tables_dir):
    df = policy.policy_read_transactions(spark, small_tables_dir)
    assert df.count() == len(df.collect())


def test_one_large_extract_is_read_by_many_tasks(spark, small_tables_dir, tmp_path):
    txns = spark.read.parquet(f"{small_tables_dir}/policy_txns.parquet")
    # Made-up names that span lines, hold quotes, or look like the end of a record.
    odd = F.element_at(F.array(*map(F.lit, ['two\nlines', 'x"\n"y",\n', "\n\n", 'say "hi"', "", "plain"])), (F.col("lineNo") % 6 + 1).cast("int"))
    txns = txns.withColumn("acctName", F.when(F.col("acctName").isNotNull(), odd))
    parts, whole = new_work_dir(spark, "extract-parts"), str(tmp_path / "whole.csv")
    policy_io.write_transactions(txns, parts)
    files = spark.read.text(parts, wholetext=True).orderBy(F.col("_metadata.file_path")).collect()
    (tmp_path / "whole.csv").write_text("".join(r["value"] for r in files), newline="")
    want, short = ([sorted(map(tuple, df.drop("file").collect())) for df in policy_io.read_transactions(spark, parts)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows, rejects = policy_io.read_transactions(spark, whole)
        assert spark.read.text(whole).rdd.getNumPartitions() > 5
        assert sorted(map(tuple, rows.collect())) == want
        assert sorted(map(tuple, rejects.drop("file").collect())) == short
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(want) + len(short) == txns.count() and short
    assert {r[-2] for r in want} == {r["acctName"] for r in txns.where("acctName is not null").collect()}


def test_steps_are_removed_after_a_run(spark, tmp_path):
    kept, result = stored(spark.range(3).toDF("x"), "kept"), new_work_dir(spark, "result")
    with steps_removed(spark):
        step = stored(kept.selectExpr("x * 2 as x"), "step")
        with steps_removed(spark):
            stored(step, "inner").count()
        step.write.parquet(result)
    left = [os.path.exists(f.removeprefix("file://")) for df in (kept, step, spark.read.parquet(result)) for f in df.inputFiles()[:1]]
    assert left == [True, False, True]
