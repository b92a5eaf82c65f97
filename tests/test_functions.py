import datetime as dt

import pytest
from pyspark.sql import functions as F

from apron.functions import flight_date, hhmm_to_minutes, is_blank, overlap, utc_date


def _values(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_clock_minutes_decodes_hhmm(spark):
    got = _values(spark, [0, 5, 1435, 2359, 2400, None], "int", hhmm_to_minutes)
    assert got == [0, 5, 875, 1439, 0, None]


def test_clock_minutes_accepts_out_of_range_values(spark):
    assert _values(spark, [1275, 2500, -5], "int", hhmm_to_minutes) == [795, 60, -5]


def test_blank_means_null_or_spaces_only(spark):
    assert _values(spark, [None, "", "  ", "\t", "x"], "string", is_blank) == [True, True, True, False, False]
    assert _values(spark, [0, None], "int", is_blank) == [False, True]


def test_whole_numbers_are_not_turned_into_text_to_find_blanks(spark):
    df = spark.createDataFrame([(1, "x")], "n int, t string")
    plans = [df.select(is_blank(c).alias("r"))._jdf.queryExecution().optimizedPlan().toString() for c in df.columns]
    assert ["trim(" in plan for plan in plans] == [False, True]


def test_flight_date_null_part_gives_null(spark):
    df = spark.createDataFrame([(None, 2, 3), (2015, 1, 31)], "y int, m int, d int")
    got = [r[0] for r in df.select(flight_date("y", "m", "d")).collect()]
    assert got == [None, dt.date(2015, 1, 31)]


def test_flight_date_impossible_date_fails(spark):
    df = spark.createDataFrame([(2015, 2, 30)], "y int, m int, d int")
    with pytest.raises(Exception):
        df.select(flight_date("y", "m", "d")).collect()


def test_overlap_is_never_negative(spark):
    df = spark.createDataFrame([(-11, 183), (100, 200), (1500, 1600)], "s int, e int")
    got = [r[0] for r in df.select(overlap("s", "e", 0, 1440)).collect()]
    assert got == [183, 100, 0]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 29, 4, 12, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2025, 3, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
