"""Profiling reports on the delivered extract, checked against direct counts."""

import os

from pyspark.sql import functions as F

from apron.operators import profiling
from apron.operators.prepare import fill_tail
from apron.schema import FLIGHT_KEY


def _history(spark, data_dir, sf="odd"):
    return spark.read.parquet(os.path.join(data_dir, sf, "flight_history.parquet"))


def test_approx_key_profile_within_five_percent(spark, data_dir):
    df = _history(spark, data_dir)
    approx = {r.FLIGHT_DATE: (r.ROWS, r.APPROX_DISTINCT_KEYS) for r in profiling.approx_daily_key_profile(df).collect()}
    keyed = df.select(F.make_date("YEAR", "MONTH", "DAY").alias("d"), *(fill_tail().alias(c) if c == "TAIL_NUMBER" else F.col(c) for c in FLIGHT_KEY))
    exact = {r.d: (r.rows, r.keys) for r in keyed.groupBy("d").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(*FLIGHT_KEY).alias("keys")).collect()}
    assert approx.keys() == exact.keys()
    for day, (rows, keys) in exact.items():
        assert approx[day][0] == rows
        assert abs(approx[day][1] - keys) <= 0.05 * keys


def test_rows_per_day_sum_to_table(spark, data_dir):
    df = _history(spark, data_dir)
    assert profiling.rows_per_day(df).agg(F.sum("ROW_COUNT")).first()[0] == df.count()


def test_duplicate_kinds_add_up(spark, data_dir):
    df = _history(spark, data_dir)
    row = profiling.duplicate_kind_counts(profiling.duplicate_key_rows(df)).first()
    assert row.EXACT_KEYS + row.CONFLICTING_KEYS == row.DUPLICATE_KEYS
    assert row.DUPLICATE_ROWS == profiling.duplicate_key_rows(df).count()


def test_status_breakdown_all_scope_sums_to_table(spark, data_dir):
    df = _history(spark, data_dir)
    report = profiling.status_breakdown(df)
    assert report.where("SCOPE = 'ALL'").agg(F.sum("ROW_COUNT")).first()[0] == df.count()


def test_duplicate_sample_is_bounded_and_repeatable(spark, data_dir):
    dup = profiling.duplicate_key_rows(_history(spark, data_dir))
    first = [tuple(r) for r in profiling.duplicate_rows_sample(dup, 50).collect()]
    again = [tuple(r) for r in profiling.duplicate_rows_sample(dup.repartition(7), 50).collect()]
    assert len(first) == min(50, dup.count())
    assert first == again


def test_runs_do_not_depend_on_session_zone(spark, data_dir):
    from apron import jobs

    small = os.path.join(data_dir, "sf0.001")
    utc = sorted(tuple(r) for r in jobs.feed_key_check(spark, small).collect())
    utc_land = jobs.feed_bronze_land(spark, small).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(tuple(r) for r in jobs.feed_key_check(spark, small).collect()) == utc
        assert jobs.feed_bronze_land(spark, small).count() == utc_land
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
