"""Entry points: one function per report or job, taking ``(spark, source_dir)``.

``source_dir`` is the folder where the delivered tables land as Parquet:
``flight_history.parquet`` (the historical extract), ``flight_feeds.parquet``
(every daily feed file as landed), ``carriers.parquet`` and
``airports.parquet``. Each function returns a DataFrame.

Jobs that write (the Bronze/Silver/Gold loads, the daily update and its
replay) build their tables in a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what reads back from it, so their
results are the tables as written. Reports run directly on the delivered
tables and write nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.defaults import HISTORY_LOAD_TIME, MAX_GROWTH, SAMPLE_ROWS, delivered_name
from apron.operators import fleet, intervals, profiling, quality, revisions
from apron.operators.mastering import deduplicate, rejects, upsert
from apron.operators.prepare import clock_minutes as clock_minutes_of
from apron.operators.prepare import prepare_flights as prepare
from apron.plans import daily, refresh
from apron.plans.layout import Layout, fresh_layout
from apron.schema import (
    CORRECTION_WINDOW_DAYS,
    FEED_WINDOW_DAYS,
    FLIGHT_DATE,
    FLIGHT_KEY,
    RUN_DATE,
    SOURCE,
    VOLUME_HIGH_FACTOR,
    VOLUME_LOW_FACTOR,
)
from apron.sources.feeds import land_feed_rows, run_dates
from apron.sources.files import read_delivered, read_table


def _path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _delivery(source_dir: str, table: str) -> refresh.Delivery:
    return refresh.Delivery(_path(source_dir, table), source=delivered_name(table))


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_delivered(spark, _path(source_dir, "flight_history"))


def _feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_delivered(spark, _path(source_dir, "flight_feeds"))


def _bronze_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.bronze_rows(spark, _delivery(source_dir, "flight_history"), HISTORY_LOAD_TIME)


def _silver(spark: SparkSession, source_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Silver rows computed on the fly (no write, no gate), of all dates or only of ``dates``.

    Only the survivors are needed, so the rank-1 window limit applies and
    each task sends at most one row per key to the shuffle. A key holds its
    date, so other dates are left out before the ranking.
    """
    flights = prepare(_bronze_history(spark, source_dir))
    if dates is not None:
        flights = flights.where(F.col(FLIGHT_DATE).isin(dates))
    return deduplicate(flights)


def _silver_bounds(spark: SparkSession, source_dir: str):
    """Silver's date bounds from the raw dates: mastering keeps every date."""
    return intervals.date_bounds(prepare(_history(spark, source_dir)))


def _run_date(spark: SparkSession, source_dir: str, run_date: dt.date | None) -> dt.date:
    """``run_date``, or else the earliest run date with a feed."""
    return run_date or run_dates(_feeds(spark, source_dir)).agg(F.min(RUN_DATE)).first()[0]


def _prepared_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared feed rows of every run; ``RUN_DATE`` stays the last landed column."""
    return prepare(land_feed_rows(_feeds(spark, source_dir)))


def _feed_and_target(spark: SparkSession, source_dir: str, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """One run's feed, prepared and deduplicated like Silver, and Silver's rows of the feed's dates."""
    landed = prepare(land_feed_rows(_feeds(spark, source_dir), run_date).drop(RUN_DATE))
    # One value per flight date of the feed.
    dates = [row[0] for row in landed.select(FLIGHT_DATE).distinct().collect()]
    return deduplicate(landed), _silver(spark, source_dir, dates)


def _band(spark: SparkSession, source_dir: str) -> tuple[float, float]:
    """The default volume band; Silver has one row per distinct key."""
    keys = prepare(_history(spark, source_dir)).select(FLIGHT_DATE, *FLIGHT_KEY).distinct()
    return quality.volume_band(keys, VOLUME_LOW_FACTOR, VOLUME_HIGH_FACTOR)


# ---------------------------------------------------------------- Bronze, Silver, Gold


def bronze_flights_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the historical extract in Bronze after the required-column check."""
    layout = fresh_layout(spark, "bronze_flights")
    refresh.land_bronze(
        spark, _delivery(source_dir, "flight_history"), layout.bronze_flights, HISTORY_LOAD_TIME,
        refresh.REQUIRED_FLIGHT_COLUMNS,
    )
    return read_table(spark, layout.bronze_flights)


def bronze_carriers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the carriers list in Bronze."""
    layout = fresh_layout(spark, "bronze_carriers")
    refresh.land_bronze(spark, _delivery(source_dir, "carriers"), layout.bronze_carriers, HISTORY_LOAD_TIME)
    return read_table(spark, layout.bronze_carriers)


def bronze_airports_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the airports list in Bronze."""
    layout = fresh_layout(spark, "bronze_airports")
    refresh.land_bronze(spark, _delivery(source_dir, "airports"), layout.bronze_airports, HISTORY_LOAD_TIME)
    return read_table(spark, layout.bronze_airports)


def csv_delivery_load(
    spark: SparkSession, delivery_dir: str, load_time: dt.datetime = HISTORY_LOAD_TIME
) -> DataFrame:
    """Land ``flight_history.csv``, ``carriers.csv`` and ``airports.csv`` of a folder in Bronze; the flights as written.

    The three are checked before any of them replaces what Bronze holds.
    """
    layout = fresh_layout(spark, "csv_delivery")
    names = ("flight_history", "carriers", "airports")
    deliveries = [refresh.Delivery(f"{delivery_dir.rstrip('/')}/{name}.csv", "csv") for name in names]
    counts = refresh.land_deliveries(spark, layout, *deliveries, load_time)
    logging.getLogger(__name__).info("landed rows: %s", counts)
    return read_table(spark, layout.bronze_flights)


def _loaded(spark: SparkSession, source_dir: str, name: str, gold: bool = False) -> Layout:
    """A fresh layout with Bronze flights and Silver (and Gold) built."""
    layout = fresh_layout(spark, name)
    refresh.land_bronze(
        spark, _delivery(source_dir, "flight_history"), layout.bronze_flights, HISTORY_LOAD_TIME,
        refresh.REQUIRED_FLIGHT_COLUMNS,
    )
    refresh.load_silver(spark, layout)
    if gold:
        refresh.build_gold(spark, layout)
    return layout


def silver_flights_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master Bronze flights into Silver behind the key gate; Silver as written."""
    return refresh.read_silver(spark, _loaded(spark, source_dir, "silver"))


def silver_flights_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that lost deduplication, as written by the Silver load."""
    return read_table(spark, _loaded(spark, source_dir, "silver_rejects").rejects)


def gold_ground_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold ground time per date and airline, as written after a Silver load."""
    return refresh.read_gold(spark, _loaded(spark, source_dir, "gold", gold=True))


def gold_ground_time_by_carrier_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold with each carrier's name; codes that the carriers list lacks stay and are flagged."""
    carriers = read_delivered(spark, _path(source_dir, "carriers"))
    return intervals.with_carrier_names(gold_ground_time(spark, source_dir), carriers)


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Bronze (flights, carriers, airports), Silver and Gold; return Gold."""
    layout = fresh_layout(spark, "full_refresh")
    refresh.full_refresh(
        spark,
        layout,
        _delivery(source_dir, "flight_history"),
        _delivery(source_dir, "carriers"),
        _delivery(source_dir, "airports"),
        HISTORY_LOAD_TIME,
    )
    return refresh.read_gold(spark, layout)


def gold_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported Gold CSV, read back with its header."""
    layout = _loaded(spark, source_dir, "gold_csv", gold=True)
    return spark.read.csv(layout.gold_csv, header=True, schema=refresh.GOLD_DDL)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every layer of one full refresh."""
    return refresh.layer_row_counts(spark, _loaded(spark, source_dir, "layers", gold=True))


def silver_bronze_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flight date: Bronze rows against Silver plus rejected rows."""
    layout = _loaded(spark, source_dir, "reconcile")
    return refresh.reconcile_layers(spark, layout)


# ---------------------------------------------------------------- preparation and mastering


def clock_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business key and the three clocks in minutes, per raw row."""
    return clock_minutes_of(_history(spark, source_dir))


def prepared_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with flight date, filled tail and clock minutes."""
    return prepare(_history(spark, source_dir))


def required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns the historical extract lacks (no rows: it passes)."""
    return quality.required_columns_report(spark, _history(spark, source_dir))


def dedup_ranked_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every prepared Bronze row with its rank inside its business key."""
    staging = fresh_layout(spark, "ranked").staging("flights")
    return refresh.master_flights(spark, _bronze_history(spark, source_dir), staging)


def key_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Silver key gate as a one-row report."""
    return quality.key_gate_report(_silver(spark, source_dir))


def silver_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last flight date of Silver."""
    # Mastering keeps every date, so the raw rows have the same bounds.
    return intervals.silver_date_bounds(prepare(_history(spark, source_dir)))


def blank_counts_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank values per business-key column of the raw extract."""
    return quality.blank_counts(_history(spark, source_dir), FLIGHT_KEY)


# ---------------------------------------------------------------- profiling


def rows_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per flight date, repeats and cancelled flights counted."""
    return profiling.rows_per_day(_history(spark, source_dir))


def daily_volume_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last date and the least, mean and greatest rows per date."""
    return profiling.daily_volume_summary(profiling.rows_per_day(_history(spark, source_dir)))


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (CANCELLED, DIVERTED), for all rows and for rows with a blank tail."""
    return profiling.status_breakdown(_history(spark, source_dir))


def missing_times_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per status pair: rows lacking a departure time, arrival time or elapsed time."""
    return profiling.missing_times_by_status(_history(spark, source_dir))


def duplicate_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys (NULL tail read as 'UNKNOWN') held by two or more raw rows."""
    return profiling.duplicate_business_keys(_history(spark, source_dir))


def duplicate_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row behind a repeated business key, without lineage."""
    return profiling.duplicate_key_rows(_history(spark, source_dir))


def duplicate_rows_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 50 duplicate rows in key-then-column order: a repeatable review sample."""
    return profiling.duplicate_rows_sample(profiling.duplicate_key_rows(_history(spark, source_dir)), SAMPLE_ROWS)


def duplicate_kind_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies against conflicting records among repeated business keys."""
    return profiling.duplicate_kind_counts(profiling.duplicate_key_rows(_history(spark, source_dir)))


def unknown_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier and airport codes in the extract that the lookup lists lack."""
    return profiling.unknown_code_counts(
        _history(spark, source_dir),
        read_delivered(spark, _path(source_dir, "carriers")),
        read_delivered(spark, _path(source_dir, "airports")),
    )


def approx_daily_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date: exact rows and an estimate (within 5%) of distinct business keys."""
    return profiling.approx_daily_key_profile(_history(spark, source_dir))


def source_profile_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of the extract: daily volume, blank tails, duplicate keys and rows."""
    return profiling.source_profile_summary(_history(spark, source_dir))


# ---------------------------------------------------------------- intervals and ground time


def flight_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every operated flight as [START, END) minutes on its own date's clock."""
    return intervals.flight_intervals(_silver(spark, source_dir))


def interval_day_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each operated flight cut at midnight into the minutes flown on each charged date."""
    return intervals.interval_day_pieces(intervals.flight_intervals(_silver(spark, source_dir)))


def airline_day_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes each aircraft flew for each airline on each date within Silver's bounds."""
    return intervals.airline_day_minutes(_silver(spark, source_dir), _silver_bounds(spark, source_dir))


def aircraft_night_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes each aircraft flew in the 23:00-07:00 night starting on each date."""
    return intervals.aircraft_night_minutes(_silver(spark, source_dir))


def aircraft_day_ground_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ground time of every aircraft-day, overall and at night, with its credited airline."""
    return intervals.aircraft_day_ground_time(_silver(spark, source_dir), _silver_bounds(spark, source_dir))


def ground_time_anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of shared, tied, over-24-hour, night-overflow and orphan aircraft-days."""
    return intervals.ground_time_anomaly_counts(_silver(spark, source_dir), _silver_bounds(spark, source_dir))


def overlapping_aircraft_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft-days whose recorded flights add up to more than 24 hours."""
    return intervals.overlapping_aircraft_days(_silver(spark, source_dir), _silver_bounds(spark, source_dir))


def multi_airline_aircraft_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft-days flown for two or more airlines, with the airline credited."""
    return intervals.multi_airline_aircraft_days(_silver(spark, source_dir), _silver_bounds(spark, source_dir))


def orphan_night_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Night flying dropped because the aircraft has no aircraft-day on that date."""
    return intervals.orphan_night_minutes(_silver(spark, source_dir), _silver_bounds(spark, source_dir))


def clipped_flight_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights reaching outside the three charged days, with the minutes never counted."""
    return intervals.clipped_flight_minutes(intervals.flight_intervals(_silver(spark, source_dir)))


def unknown_tail_operated_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operated flights filed under the filled tail 'UNKNOWN' (one lumped aircraft)."""
    return intervals.unknown_tail_flights(intervals.flight_intervals(_silver(spark, source_dir)))


def ground_time_double_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported against real ground time per aircraft-day, overlapping flights and tail spellings united."""
    return fleet.ground_time_double_count_audit(_silver(spark, source_dir), _silver_bounds(spark, source_dir))


def aircraft_idle_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of days for which an aircraft has no ground-time row although it flew before and after."""
    return fleet.aircraft_idle_gaps(aircraft_day_ground_time(spark, source_dir))


def overnight_ground_time_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the fleet stands after each day's last flight, and its ground time there that night."""
    airports = read_delivered(spark, _path(source_dir, "airports"))
    return fleet.overnight_ground_time_by_airport(_silver(spark, source_dir), airports, _silver_bounds(spark, source_dir))


def aircraft_ground_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stay of each aircraft on the ground: where, from when, and how long."""
    return fleet.aircraft_ground_stays(_silver(spark, source_dir))


def late_aircraft_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delays that an aircraft carries from flight to flight, led back to the flight before the first late one."""
    return fleet.late_aircraft_chains(_silver(spark, source_dir))


def airline_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, cancellations, late arrivals, delay causes and mean ground time per airline and month."""
    carriers = read_delivered(spark, _path(source_dir, "carriers"))
    return fleet.airline_monthly_report(_silver(spark, source_dir), carriers, _silver_bounds(spark, source_dir))


# ---------------------------------------------------------------- daily feed checks


def feed_calendar_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: does the feed cover exactly the ten dates before the run?"""
    return quality.feed_calendar_report(_prepared_runs(spark, source_dir), FEED_WINDOW_DAYS)


def feed_volume_check(
    spark: SparkSession, source_dir: str, band: tuple[float, float] | None = None
) -> DataFrame:
    """Per run and flight date: deduplicated rows (distinct keys) against the volume band."""
    low, high = band or _band(spark, source_dir)
    keys = _prepared_runs(spark, source_dir).select(RUN_DATE, FLIGHT_DATE, *FLIGHT_KEY).distinct()
    return quality.feed_volume_report(keys, low, high)


def feed_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: rows, duplicate keys, kept keys and blank-key rows."""
    return quality.feed_key_report(_prepared_runs(spark, source_dir))


def feed_duplicate_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows losing deduplication inside their own run."""
    staging = fresh_layout(spark, "quarantine").staging("feeds")
    landed = land_feed_rows(_feeds(spark, source_dir))
    quarantined = rejects(refresh.master_flights(spark, landed, staging, scope=(RUN_DATE,)))
    return quarantined.select(*[c for c in quarantined.columns if c != RUN_DATE], RUN_DATE)


def feed_out_of_window_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated feed rows dated outside their run's ten-day window."""
    inside = F.col(FLIGHT_DATE).between(
        F.date_sub(F.col(RUN_DATE), FEED_WINDOW_DAYS), F.date_sub(F.col(RUN_DATE), 1)
    )
    # A key holds its date, so the rows inside can go before the ranking.
    outside = deduplicate(_prepared_runs(spark, source_dir).where(~inside), scope=(RUN_DATE,))
    return outside.select(RUN_DATE, *FLIGHT_KEY, FLIGHT_DATE, SOURCE)


def missed_run_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates between the first and last run on which no feed landed."""
    return quality.missed_run_days(run_dates(_feeds(spark, source_dir)))


def correction_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights that successive feeds still change, add or drop, by their age in days."""
    return revisions.correction_age_profile(deduplicate(_prepared_runs(spark, source_dir), scope=(RUN_DATE,)))


# ---------------------------------------------------------------- one run against the historical Silver


def feed_missing_keys(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Target flights on a run's dates that its feed no longer holds (default: the first run)."""
    feed, target = _feed_and_target(spark, source_dir, _run_date(spark, source_dir, run_date))
    return quality.missing_feed_keys(target, feed)


def feed_correction_rows(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Silver rows a run corrects, with the changed columns (default: the first run)."""
    feed, target = _feed_and_target(spark, source_dir, _run_date(spark, source_dir, run_date))
    return quality.correction_rows(target, feed)


def correction_change_check(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Does a run (default: the first) change some, but not all, rows of the correction window?"""
    run_date = _run_date(spark, source_dir, run_date)
    window = [run_date - dt.timedelta(days=k) for k in range(1, CORRECTION_WINDOW_DAYS + 1)]
    feed = deduplicate(prepare(land_feed_rows(_feeds(spark, source_dir), run_date).drop(RUN_DATE)))
    return quality.correction_change_report(
        _silver(spark, source_dir, window), feed, run_date, CORRECTION_WINDOW_DAYS
    )


def merge_growth_check(
    spark: SparkSession, source_dir: str, run_date: dt.date | None = None, max_growth: float = MAX_GROWTH
) -> DataFrame:
    """Rows per feed date before and after merging a run (default: the first)."""
    feed, target = _feed_and_target(spark, source_dir, _run_date(spark, source_dir, run_date))
    return quality.merge_growth_report(target, upsert(target, feed), feed, max_growth)


def keyed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed feed row upserted into the historical Silver, latest arrival winning."""
    landed = land_feed_rows(_feeds(spark, source_dir)).drop(RUN_DATE)
    return upsert(_silver(spark, source_dir), deduplicate(prepare(landed)))


# ---------------------------------------------------------------- daily update jobs


def feed_bronze_land(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Land a run's feed files in Bronze and read them back (default: the first run)."""
    layout = fresh_layout(spark, "feed_land")
    return daily.land_feed(spark, layout, _feeds(spark, source_dir), _run_date(spark, source_dir, run_date))


def _with_history(spark: SparkSession, source_dir: str, name: str) -> Layout:
    layout = fresh_layout(spark, name)
    daily.initial_load(spark, layout, _delivery(source_dir, "flight_history"), HISTORY_LOAD_TIME)
    return layout


def daily_feed_merge(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Merge a run's feed (default: the first) into the historical Silver; Silver as written."""
    layout = _with_history(spark, source_dir, "feed_merge")
    daily.merge_feed(spark, layout, _feeds(spark, source_dir), _run_date(spark, source_dir, run_date))
    return refresh.read_silver(spark, layout)


def gold_window_refresh(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Gold after merging a run (default: the first), refreshed only around the feed's dates."""
    layout = _with_history(spark, source_dir, "gold_refresh")
    old_bounds = daily.silver_bounds(spark, layout)
    record = daily.merge_feed(spark, layout, _feeds(spark, source_dir), _run_date(spark, source_dir, run_date))
    if record.feed_dates:
        daily.refresh_gold_window(
            spark, layout, record.first_day, record.last_day, old_bounds, daily.silver_bounds(spark, layout)
        )
    return refresh.read_gold(spark, layout)


def daily_update_run(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """A run's full daily update (default: the first run); Silver as it stands afterwards."""
    layout = _with_history(spark, source_dir, "daily_run")
    daily.daily_update_run(spark, layout, _feeds(spark, source_dir), _run_date(spark, source_dir, run_date))
    return refresh.read_silver(spark, layout)


def _replayed(spark: SparkSession, source_dir: str, name: str, missed: tuple[dt.date, ...] = ()) -> Layout:
    layout = fresh_layout(spark, name)
    daily.replay_daily_updates(
        spark, layout, _delivery(source_dir, "flight_history"), _feeds(spark, source_dir), HISTORY_LOAD_TIME, missed=missed
    )
    return layout


def daily_update_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver after every landed run has been applied in date order."""
    return refresh.read_silver(spark, _replayed(spark, source_dir, "replay"))


def missed_run_replay(spark: SparkSession, source_dir: str, missed_date: dt.date | None = None) -> DataFrame:
    """Silver after a run (default: the first) was missed and merged only after all others."""
    missed_date = _run_date(spark, source_dir, missed_date)
    layout = _replayed(spark, source_dir, "missed_run", (missed_date,))
    daily.daily_update_run(spark, layout, _feeds(spark, source_dir), missed_date, late=True)
    return refresh.read_silver(spark, layout)


def silver_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each flight that Silver held during the replay, and when it was current."""
    return daily.version_history(spark, _replayed(spark, source_dir, "versions"))


def gold_revision_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ground-time figures that each run of the replay added, changed or removed."""
    return daily.read_gold_revisions(spark, _replayed(spark, source_dir, "revisions"))


def correction_coverage_by_date(
    spark: SparkSession,
    source_dir: str,
    correction_days: int = CORRECTION_WINDOW_DAYS,
    feed_days: int = FEED_WINDOW_DAYS,
) -> DataFrame:
    """Per flight date: are its corrections complete, still to come, or lost to missed and failed runs?"""
    layout = _replayed(spark, source_dir, "coverage")
    silver, log = refresh.read_silver(spark, layout), daily.read_run_log(spark, layout)
    return revisions.correction_coverage(silver, log, HISTORY_LOAD_TIME.date(), correction_days, feed_days)


def run_log_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run log the replay keeps."""
    layout = _replayed(spark, source_dir, "run_log")
    return daily.read_run_log(spark, layout).select(*daily.RUN_LOG_COLUMNS)


def feed_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run of the replay: landed, kept, rejected and merged rows and every check's result."""
    log = run_log_entries(spark, source_dir)
    return quality.run_summary(log, quality.feed_key_report(_prepared_runs(spark, source_dir)))


def merged_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key gate over the replayed Silver."""
    return quality.key_gate_report(refresh.read_silver(spark, _replayed(spark, source_dir, "merged_keys")))


def replayed_gold_ground_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold as refreshed run by run during the replay."""
    return refresh.read_gold(spark, _replayed(spark, source_dir, "replayed_gold"))


def stale_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights standing in the replayed Silver under more than one tail."""
    silver = refresh.read_silver(spark, _replayed(spark, source_dir, "stale_keys"))
    return quality.stale_key_variants(silver)


# ---------------------------------------------------------------- streaming


def feed_landing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed feed file appended to Bronze by the landing stream, exactly once."""
    from apron.streaming import feeds as streaming

    layout = fresh_layout(spark, "landing_stream")
    return streaming.feed_landing_stream(spark, source_dir, layout, "flight_feeds.parquet")


def feed_merge_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver kept current by the merge stream once every feed file is processed."""
    from apron.streaming import feeds as streaming

    layout = fresh_layout(spark, "merge_stream")
    return streaming.feed_merge_stream(
        spark,
        source_dir,
        layout,
        _delivery(source_dir, "flight_history"),
        HISTORY_LOAD_TIME,
        file_pattern="flight_feeds.parquet",
    )
