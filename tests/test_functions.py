"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import policy as P


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return dict((r[0], r[1]) for r in df.select("raw", expr(F.col("raw")).alias("out")).collect())


def test_date_cleaning_states_and_values(spark):
    cases = {
        "23/6/13": ("ok", dt.date(2023, 6, 13)),
        "06/07/23": ("ok", dt.date(2006, 7, 23)),
        "2024-5-1": ("ok", dt.date(2024, 5, 1)),
        "2024-02-29": ("ok", dt.date(2024, 2, 29)),
        "20230613": ("missing", None),
        "Invalid date": ("missing", None),
        "": ("missing", None),
        None: ("missing", None),
        "2023/06-13": ("missing", None),
        "2023-06-13-1": ("missing", None),
        "1999-01-01": ("invalid", None),
        "06/13/2023": ("invalid", None),
        "2023-02-30": ("invalid", None),
        " 2024-05-01": ("invalid", None),
        "2a/01/01": ("invalid", None),
    }
    states = _one_column(spark, list(cases), P.date_state)
    values = _one_column(spark, list(cases), P.date_value)
    for raw, (state, value) in cases.items():
        assert states[raw] == state, raw
        assert values[raw] == value, raw


def test_stamps_in_range_only(spark):
    ok_secs = int(dt.datetime(2021, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    cases = {
        str(ok_secs): "ok",
        "+" + str(ok_secs): "ok",
        str(ok_secs * 1000): "invalid",  # milliseconds
        "946684800": "invalid",  # year 2000
        "12:04:33": "invalid",
        "": "invalid",
        None: "invalid",
        " 1617582548": "invalid",
        "99999999999999999999999": "invalid",
    }
    states = _one_column(spark, list(cases), P.stamp_state)
    for raw, state in cases.items():
        assert states[raw] == state, raw


def test_policy_base_drops_last_segment(spark):
    cases = {"HO-000000123-02": "HO-000000123", "A-B-C-D": "A-B-C", "NOHYPHEN": "", "-07": "", None: ""}
    got = _one_column(spark, list(cases), P.policy_base)
    assert got == cases
