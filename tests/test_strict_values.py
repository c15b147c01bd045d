"""Values that loose parsing would let through, and late files of a running refresh. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import policy as P
from quarry.operators import policy as ops
from quarry.plans import policy as plans
from quarry.sources.policy import classify_documents
from quarry.streaming.ads import start_refresh

DOCS = {
    '{"a":1}': "ok", ' {"a":1}\n': "ok", '{"a":1,"a":2}': "ok", "{}": "ok", '{"a":1} x': "unparsable", '{"a":1}{"b":2}': "unparsable",
    '{"a":1},"b":2': "unparsable", '{"a":': "unparsable", "[1]": "unparsable", "1": "unparsable", "": "unparsable", '{"a":1}}': "unparsable",
}


def test_final_newline_is_no_part_of_a_date_or_stamp(spark):
    row = spark.createDataFrame([("2024-05-01\n", "1617582548\n")], "d string, s string")
    assert tuple(row.select(P.date_state(F.col("d")), P.stamp_state(F.col("s"))).first()) == (P.INVALID, P.INVALID)


def test_action_lists_with_nulls_do_not_match(spark):
    row = spark.createDataFrame([("a,b", ["a", None])], "old string, new array<string>")
    assert row.select(plans.compare_actions(F.col("old"), F.col("new"))).first()[0] is False


def test_empty_exclusion_id_excludes_empty_ids(spark):
    lists = spark.createDataFrame([("", "exclude"), ("7,x", "exclude"), (None, "exclude")], "portalId string, listName string")
    rows = spark.createDataFrame([("",), ("7",), ("8",)], "portalId string")
    marked = ops.mark_excluded(rows, ops.id_list(lists, "exclude", keep_empty=True))
    assert {r["portalId"]: r["excluded"] for r in marked.collect()} == {"": True, "7": True, "8": False}
