"""Every job with an independent SQL formulation returns the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables, registered as views under
their table names; rows are compared as sorted, normalised tuples.
"""

import datetime as dt
import math
import os
import uuid

import duckdb
import pytest

from apron import jobs
from apron.defaults import HISTORY_LOAD_TIME, delivered_name
from apron.operators import feeds_sql, intervals_sql, mastering_sql, profiling_sql, quality
from apron.plans import daily, daily_sql, refresh
from apron.plans.layout import Layout

TABLES = ("flight_history", "flight_feeds", "carriers", "airports")

PAIRS = {
    "gold_ground_time": intervals_sql.GROUND_TIME_SQL,
    "flight_intervals": intervals_sql.FLIGHT_INTERVALS_SQL,
    "interval_day_pieces": intervals_sql.INTERVAL_DAY_PIECES_SQL,
    "airline_day_minutes": intervals_sql.AIRLINE_DAY_MINUTES_SQL,
    "aircraft_night_minutes": intervals_sql.AIRCRAFT_NIGHT_MINUTES_SQL,
    "aircraft_day_ground_time": intervals_sql.AIRCRAFT_DAY_GROUND_TIME_SQL,
    "ground_time_anomaly_counts": intervals_sql.GROUND_TIME_ANOMALY_COUNTS_SQL,
    "overlapping_aircraft_days": intervals_sql.OVERLAPPING_AIRCRAFT_DAYS_SQL,
    "multi_airline_aircraft_days": intervals_sql.MULTI_AIRLINE_AIRCRAFT_DAYS_SQL,
    "orphan_night_minutes": intervals_sql.ORPHAN_NIGHT_MINUTES_SQL,
    "clipped_flight_minutes": intervals_sql.CLIPPED_FLIGHT_MINUTES_SQL,
    "unknown_tail_operated_flights": intervals_sql.UNKNOWN_TAIL_OPERATED_FLIGHTS_SQL,
    "clock_minutes": mastering_sql.CLOCK_MINUTES_SQL,
    "prepared_flights": mastering_sql.PREPARED_FLIGHTS_SQL,
    "key_gate_report": mastering_sql.KEY_GATE_SQL,
    "silver_date_bounds": mastering_sql.SILVER_DATE_BOUNDS_SQL,
    "silver_bronze_reconciliation": mastering_sql.SILVER_BRONZE_RECONCILIATION_SQL,
    "required_columns_check": mastering_sql.REQUIRED_COLUMNS_CHECK_SQL,
    "bronze_flights_load": mastering_sql.BRONZE_FLIGHTS_SQL,
    "bronze_carriers_load": mastering_sql.BRONZE_CARRIERS_SQL,
    "bronze_airports_load": mastering_sql.BRONZE_AIRPORTS_SQL,
    "silver_flights_master": mastering_sql.SILVER_ROWS_SQL,
    "silver_flights_rejects": mastering_sql.REJECTED_ROWS_SQL,
    "dedup_ranked_flights": mastering_sql.DEDUP_RANKED_FLIGHTS_SQL,
    "rows_per_day": profiling_sql.ROWS_PER_DAY_SQL,
    "daily_volume_summary": profiling_sql.DAILY_VOLUME_SUMMARY_SQL,
    "status_breakdown": profiling_sql.STATUS_BREAKDOWN_SQL,
    "missing_times_by_status": profiling_sql.MISSING_TIMES_BY_STATUS_SQL,
    "blank_counts_by_column": profiling_sql.BLANK_COUNTS_BY_COLUMN_SQL,
    "duplicate_business_keys": profiling_sql.DUPLICATE_BUSINESS_KEYS_SQL,
    "duplicate_key_rows": profiling_sql.DUPLICATE_KEY_ROWS_SQL,
    "duplicate_rows_sample": profiling_sql.DUPLICATE_ROWS_SAMPLE_SQL,
    "duplicate_kind_counts": profiling_sql.DUPLICATE_KIND_COUNTS_SQL,
    "source_profile_summary": profiling_sql.SOURCE_PROFILE_SUMMARY_SQL,
    "layer_row_counts": profiling_sql.LAYER_ROW_COUNTS_SQL,
    "unknown_code_counts": profiling_sql.UNKNOWN_CODE_COUNTS_SQL,
    "feed_calendar_check": feeds_sql.FEED_CALENDAR_CHECK_SQL,
    "feed_volume_check": feeds_sql.FEED_VOLUME_CHECK_SQL,
    "feed_key_check": feeds_sql.FEED_KEY_CHECK_SQL,
    "feed_out_of_window_rows": feeds_sql.FEED_OUT_OF_WINDOW_ROWS_SQL,
    "feed_duplicate_quarantine": feeds_sql.FEED_DUPLICATE_QUARANTINE_SQL,
    "missed_run_days": feeds_sql.MISSED_RUN_DAYS_SQL,
    "feed_missing_keys": feeds_sql.FEED_MISSING_KEYS_SQL,
    "correction_change_check": feeds_sql.CORRECTION_CHANGE_CHECK_SQL,
    "merge_growth_check": feeds_sql.MERGE_GROWTH_CHECK_SQL,
    "feed_correction_rows": feeds_sql.FEED_CORRECTION_ROWS_SQL,
    "feed_bronze_land": feeds_sql.FIRST_RUN_LANDED_ROWS_SQL,
    "feed_landing_stream": feeds_sql.FEED_LANDED_ROWS_SQL,
    "keyed_upsert": daily_sql.KEYED_UPSERT_SQL,
    "daily_feed_merge": daily_sql.FIRST_RUN_MERGED_SILVER_SQL,
    "daily_update_run": daily_sql.FIRST_RUN_SILVER_SQL,
    "gold_window_refresh": daily_sql.FIRST_RUN_GOLD_SQL,
}


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_sql(spark, sf_dir, duck, name):
    got = getattr(jobs, name)(spark, sf_dir).collect()
    assert _sorted(got) == _sorted(duck.sql(PAIRS[name]).fetchall())


@pytest.fixture(scope="module")
def replayed(spark, sf_dir):
    layout = Layout(f"{spark.conf.get('spark.checkpoint.dir')}/tests/sql-replay-{uuid.uuid4().hex}")
    history = refresh.Delivery(f"{sf_dir}/flight_history.parquet", source=delivered_name("flight_history"))
    feeds = spark.read.parquet(f"{sf_dir}/flight_feeds.parquet")
    daily.replay_daily_updates(spark, layout, history, feeds, HISTORY_LOAD_TIME)
    return layout


def test_replayed_silver_equals_sql(spark, duck, replayed):
    got = refresh.read_silver(spark, replayed).collect()
    assert _sorted(got) == _sorted(duck.sql(daily_sql.REPLAYED_SILVER_SQL).fetchall())


def test_replayed_gold_equals_sql(spark, duck, replayed):
    got = refresh.read_gold(spark, replayed).collect()
    assert _sorted(got) == _sorted(duck.sql(daily_sql.REPLAYED_GOLD_SQL).fetchall())


def test_run_log_equals_sql(spark, duck, replayed):
    got = daily.read_run_log(spark, replayed).select(*daily.RUN_LOG_COLUMNS).collect()
    assert _sorted(got) == _sorted(duck.sql(daily_sql.RUN_LOG_ENTRIES_SQL).fetchall())


def test_replayed_key_check_and_variants_equal_sql(spark, duck, replayed):
    silver = refresh.read_silver(spark, replayed)
    assert _sorted(quality.key_gate_report(silver).collect()) == _sorted(
        duck.sql(daily_sql.MERGED_KEY_CHECK_SQL).fetchall()
    )
    assert _sorted(quality.stale_key_variants(silver).collect()) == _sorted(
        duck.sql(daily_sql.STALE_KEY_VARIANTS_SQL).fetchall()
    )
