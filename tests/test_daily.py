"""Bronze-to-Gold jobs and the daily update on the delivered tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from apron.operators import quality
from apron.operators.intervals import ground_time
from apron.operators.mastering import deduplicate
from apron.operators.prepare import prepare_flights
from apron.plans import daily, refresh
from apron.plans.layout import Layout
from apron.schema import FLIGHT_KEY, LINEAGE, REQUIRED_FLIGHT_COLUMNS, RUN_DATE
from apron.sources.feeds import land_feed_rows, run_dates, with_run_date
from apron.streaming import feeds as streaming

LOAD_TIME = dt.datetime(2025, 3, 28, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _layout(spark, name):
    root = spark.conf.get("spark.checkpoint.dir")
    return Layout(f"{root}/tests/{name}-{uuid.uuid4().hex}")


def _history(small):
    return refresh.Delivery(f"{small}/flight_history.parquet")


def _feeds(spark, small):
    return spark.read.parquet(f"{small}/flight_feeds.parquet")


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple(str(v) for v in t))


@pytest.fixture(scope="module")
def replayed(spark, small):
    layout = _layout(spark, "replay")
    records = daily.replay_daily_updates(spark, layout, _history(small), _feeds(spark, small), LOAD_TIME)
    return layout, records


def test_full_refresh_reconciles(spark, small):
    layout = _layout(spark, "refresh")
    counts = refresh.full_refresh(
        spark,
        layout,
        _history(small),
        refresh.Delivery(f"{small}/carriers.parquet"),
        refresh.Delivery(f"{small}/airports.parquet"),
        LOAD_TIME,
    )
    assert counts["SILVER"] + counts["REJECTED"] == counts["BRONZE"]
    assert all(r.BALANCED for r in refresh.reconcile_layers(spark, layout).collect())
    csv = spark.read.text(layout.gold_csv).collect()
    assert csv[0].value == "FLIGHT_DATE,AIRLINE,AVAILABILITY,NIGHT_AVAILABILITY"
    lines = [tuple(line.value.split(",")[:2]) for line in csv[1:]]
    assert lines == sorted(lines) and len(lines) == counts["GOLD"]
    assert len([f for f in os.listdir(layout.gold_csv) if f.endswith(".csv")]) == 1
    # Running again replaces every layer with the same rows.
    again = refresh.full_refresh(
        spark,
        layout,
        _history(small),
        refresh.Delivery(f"{small}/carriers.parquet"),
        refresh.Delivery(f"{small}/airports.parquet"),
        LOAD_TIME,
    )
    assert again == counts


def test_silver_gate_failure_writes_nothing(spark, scratch_dir, small):
    # A made-up delivery whose only flight has an all-space tail number.
    bad = spark.read.parquet(f"{small}/flight_history.parquet").limit(1).withColumn("TAIL_NUMBER", F.lit("  "))
    bad.write.parquet(f"{scratch_dir}/bad.parquet")
    layout = _layout(spark, "gate")
    refresh.land_bronze(spark, refresh.Delivery(f"{scratch_dir}/bad.parquet"), layout.bronze_flights, LOAD_TIME)
    with pytest.raises(quality.CheckFailed):
        refresh.load_silver(spark, layout)
    assert not os.path.exists(layout.silver)
    assert not os.path.exists(layout.rejects)
    assert not [f for _, _, files in os.walk(os.path.dirname(layout.staging("any"))) for f in files]


def test_missing_column_fails_before_landing(spark, scratch_dir, small):
    src = spark.read.parquet(f"{small}/flight_history.parquet").drop("ELAPSED_TIME", "CANCELLED")
    src.write.parquet(f"{scratch_dir}/narrow.parquet")
    layout = _layout(spark, "narrow")
    with pytest.raises(quality.CheckFailed, match=r"\['CANCELLED', 'ELAPSED_TIME'\]"):
        refresh.land_bronze(
            spark, refresh.Delivery(f"{scratch_dir}/narrow.parquet"), layout.bronze_flights, LOAD_TIME,
            REQUIRED_FLIGHT_COLUMNS,
        )
    assert not os.path.exists(layout.bronze_flights)


def _expected_replay(spark, small, passing):
    """Silver after the replay, stated directly: the latest version of every key."""
    history = refresh.bronze_rows(spark, _history(small), LOAD_TIME)
    base = deduplicate(prepare_flights(history)).withColumn("_order", F.lit(dt.date(1900, 1, 1)))
    landed = land_feed_rows(_feeds(spark, small)).where(F.col(RUN_DATE).isin(*passing))
    runs = deduplicate(prepare_flights(landed), scope=(RUN_DATE,))
    runs = runs.withColumnRenamed(RUN_DATE, "_order")
    both = base.unionByName(runs.select(*base.columns))
    latest = Window.partitionBy(*FLIGHT_KEY).orderBy(F.col("_order").desc())
    return both.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", "_order")


def test_replay_keeps_latest_version_of_each_key(spark, small, replayed):
    layout, records = replayed
    passing = [r.run_date for r in records if r.status == "SUCCEEDED"]
    assert passing and len(passing) < len(records)
    expected = _expected_replay(spark, small, passing)
    got = refresh.read_silver(spark, layout)
    assert _rows(got) == _rows(expected.select(*got.columns))
    report = quality.key_gate_report(got).first()
    assert report.PASSED


def test_replay_log_has_one_row_per_run(spark, replayed):
    layout, records = replayed
    log = daily.read_run_log(spark, layout).collect()
    assert sorted(r.RUN_DATE for r in log) == sorted(r.run_date for r in records)
    for r in log:
        assert (r.STATUS == "SUCCEEDED") == (r.FAILED_CHECKS == [])
        assert r.MERGED_ROWS == 0 or r.STATUS == "SUCCEEDED"


def test_run_merged_late_leads_to_the_same_tables(spark, small, replayed):
    layout, records = _layout(spark, "missed"), replayed[1]
    missed = next(r.run_date for r in records if r.status == "SUCCEEDED")
    feeds = _feeds(spark, small)
    daily.replay_daily_updates(spark, layout, _history(small), feeds, LOAD_TIME, missed=[missed])
    assert _rows(refresh.read_silver(spark, layout)) != _rows(refresh.read_silver(spark, replayed[0]))
    assert daily.daily_update_run(spark, layout, feeds, missed, late=True).status == "SUCCEEDED"
    for read in (refresh.read_silver, refresh.read_gold):
        assert _rows(read(spark, layout)) == _rows(read(spark, replayed[0]))
    log = [_rows(daily.read_run_log(spark, x)) for x in (layout, replayed[0])]
    assert log[0] == log[1]


def test_versions_reproduce_silver_of_any_day(spark, small, replayed):
    layout, records = replayed
    versions = daily.version_history(spark, layout)
    silver = refresh.read_silver(spark, layout).drop(*LINEAGE)
    assert _rows(versions.where("VALID_TO IS NULL").select(silver.columns)) == _rows(silver)
    first = min(r.run_date for r in records)
    then = versions.where((F.col("VALID_FROM") < F.lit(first)) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") >= F.lit(first))))
    initial = deduplicate(prepare_flights(refresh.bronze_rows(spark, _history(small), LOAD_TIME)))
    assert _rows(then.select(silver.columns)) == _rows(initial.select(silver.columns))


def test_versions_move_rows_once(spark, replayed):
    plan = daily.version_history(spark, replayed[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_revisions_lead_from_the_first_gold_to_the_last(spark, small, replayed):
    layout, records = replayed
    initial = deduplicate(prepare_flights(refresh.bronze_rows(spark, _history(small), LOAD_TIME)))
    gold = {(r.FLIGHT_DATE, r.AIRLINE): (r.AVAILABILITY, r.NIGHT_AVAILABILITY) for r in ground_time(initial).collect()}
    revisions = daily.read_gold_revisions(spark, layout).orderBy(RUN_DATE).collect()
    assert {r.RUN_DATE for r in revisions} <= {r.run_date for r in records if r.status == "SUCCEEDED"}
    for r in revisions:
        key, old = (r.FLIGHT_DATE, r.AIRLINE), (r.OLD_AVAILABILITY, r.OLD_NIGHT_AVAILABILITY)
        assert gold.get(key, (None, None)) == old and (r.CHANGE == "ADDED") == (key not in gold)
        gold[key] = (r.NEW_AVAILABILITY, r.NEW_NIGHT_AVAILABILITY)
        if r.CHANGE == "REMOVED":
            del gold[key]
    assert gold == {(r.FLIGHT_DATE, r.AIRLINE): (r.AVAILABILITY, r.NIGHT_AVAILABILITY) for r in refresh.read_gold(spark, layout).collect()}


def test_streams_read_a_feed_table_of_part_files(spark, small, scratch_dir, replayed):
    feeds = _feeds(spark, small)
    feeds.repartition(3).write.parquet(f"{scratch_dir}/flight_feeds.parquet")
    landed = streaming.feed_landing_stream(spark, scratch_dir, _layout(spark, "parts-landing"), "flight_feeds.parquet")
    assert _rows(landed) == _rows(land_feed_rows(feeds).drop(RUN_DATE))
    layout = _layout(spark, "parts-merge")
    silver = streaming.feed_merge_stream(spark, scratch_dir, layout, _history(small), LOAD_TIME, file_pattern="flight_feeds.parquet")
    assert _rows(silver) == _rows(refresh.read_silver(spark, replayed[0]))


def test_replayed_gold_equals_full_rebuild(spark, replayed):
    layout, _ = replayed
    rebuilt = ground_time(refresh.read_silver(spark, layout))
    assert _rows(refresh.read_gold(spark, layout)) == _rows(rebuilt.select(*refresh.GOLD_COLUMNS))


def test_replay_again_changes_nothing(spark, small, replayed):
    layout, _ = replayed
    before = _rows(refresh.read_silver(spark, layout))
    again = daily.replay_daily_updates(spark, layout, _history(small), _feeds(spark, small), LOAD_TIME)
    assert again == []
    assert _rows(refresh.read_silver(spark, layout)) == before


def test_stopped_replay_resumes_to_same_state(spark, small, replayed):
    full_layout, records = replayed
    layout = _layout(spark, "resume")
    feeds = _feeds(spark, small)
    daily.initial_load(spark, layout, _history(small), LOAD_TIME)
    band = quality.volume_band(spark.read.parquet(layout.silver), 0.5, 1.25)
    first = records[0].run_date
    daily.daily_update_run(spark, layout, feeds, first, band)
    # The same run again after a stop: same Silver, Gold and one log row.
    daily.daily_update_run(spark, layout, feeds, first, band)
    assert daily.read_run_log(spark, layout).count() == 1
    daily.replay_daily_updates(spark, layout, _history(small), feeds, LOAD_TIME)
    assert _rows(refresh.read_silver(spark, layout), LINEAGE) == _rows(
        refresh.read_silver(spark, full_layout), LINEAGE
    )
    assert _rows(refresh.read_gold(spark, layout)) == _rows(refresh.read_gold(spark, full_layout))


def test_blank_feed_key_leaves_target_unchanged(spark, small, replayed):
    _, records = replayed
    blank_runs = [r.run_date for r in records if "KEY" in r.failed_checks]
    assert blank_runs
    layout = _layout(spark, "blank")
    daily.initial_load(spark, layout, _history(small), LOAD_TIME)
    before = _rows(refresh.read_silver(spark, layout))
    with pytest.raises(quality.CheckFailed):
        daily.merge_feed(spark, layout, _feeds(spark, small), blank_runs[0])
    assert _rows(refresh.read_silver(spark, layout)) == before


def test_window_refresh_equals_rebuild(spark, small, replayed):
    _, records = replayed
    layout = _layout(spark, "window")
    daily.initial_load(spark, layout, _history(small), LOAD_TIME)
    old = daily.silver_bounds(spark, layout)
    record = daily.merge_feed(spark, layout, _feeds(spark, small), records[0].run_date)
    daily.refresh_gold_window(spark, layout, record.first_day, record.last_day, old, daily.silver_bounds(spark, layout))
    rebuilt = ground_time(refresh.read_silver(spark, layout))
    assert _rows(refresh.read_gold(spark, layout)) == _rows(rebuilt.select(*refresh.GOLD_COLUMNS))
    # Merging the same feed again changes nothing.
    before = _rows(refresh.read_silver(spark, layout))
    daily.merge_feed(spark, layout, _feeds(spark, small), records[0].run_date)
    assert _rows(refresh.read_silver(spark, layout)) == before


def test_merge_stream_equals_replay(spark, small, replayed):
    from apron.streaming import feed_merge_stream

    full_layout, _ = replayed
    layout = _layout(spark, "stream")
    got = feed_merge_stream(spark, small, layout, _history(small), LOAD_TIME, file_pattern="flight_feeds.parquet")
    assert _rows(got) == _rows(refresh.read_silver(spark, full_layout))


def test_landing_stream_lands_every_row_once(spark, small):
    from apron.streaming import feed_landing_stream

    layout = _layout(spark, "landing")
    landed = feed_landing_stream(spark, small, layout, "flight_feeds.parquet")
    expected = land_feed_rows(_feeds(spark, small)).drop(RUN_DATE)
    assert _rows(landed) == _rows(expected.select(*landed.columns))
    # A restart finds nothing new to land.
    again = feed_landing_stream(spark, small, layout, "flight_feeds.parquet")
    assert again.count() == expected.count()


def test_stop_while_silver_is_published_loses_nothing(spark, small, monkeypatch):
    run_date = min(r[RUN_DATE] for r in run_dates(_feeds(spark, small)).collect())
    feeds = _feeds(spark, small)
    clean, stopped = _layout(spark, "clean"), _layout(spark, "stopped")
    for layout in (clean, stopped):
        daily.initial_load(spark, layout, _history(small), LOAD_TIME)
    daily.daily_update_run(spark, clean, feeds, run_date)

    def stop(spark, layout, staging):
        # The state a stop leaves: one date is gone and not yet written again.
        lost = (run_date - dt.timedelta(days=3)).isoformat()
        os.rename(f"{layout.silver}/FLIGHT_DATE={lost}", f"{layout.root}/lost")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(daily, "publish_merge", stop)
        daily.daily_update_run(spark, stopped, feeds, run_date)
    assert daily.read_run_log(spark, stopped).count() == 0

    daily.daily_update_run(spark, stopped, feeds, run_date)
    assert _rows(refresh.read_silver(spark, stopped)) == _rows(refresh.read_silver(spark, clean))
    assert _rows(refresh.read_gold(spark, stopped)) == _rows(refresh.read_gold(spark, clean))
    assert _rows(daily.read_run_log(spark, stopped)) == _rows(daily.read_run_log(spark, clean))


def test_late_file_of_a_run_is_merged(spark, small, scratch_dir):
    days = sorted(r[RUN_DATE] for r in run_dates(_feeds(spark, small)).collect())[:2]
    feeds = with_run_date(_feeds(spark, small)).where(F.col(RUN_DATE).isin(*days))
    late = (F.col(RUN_DATE) == F.lit(days[0])) & (F.col("DAY") % 2 == 0)
    feeds = feeds.withColumn("FEED_FILE", F.when(late, F.lit("late.parquet")).otherwise(F.col("FEED_FILE")))
    layouts = _layout(spark, "split"), _layout(spark, "whole")
    parts = [feeds.where(~late), feeds.where(late)]
    for at, part in enumerate(parts):
        part.drop(RUN_DATE).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        if at == 0:
            streaming.feed_merge_stream(spark, f"{scratch_dir}/landing", layouts[0], _history(small), LOAD_TIME)
    split, whole = (
        streaming.feed_merge_stream(spark, f"{scratch_dir}/landing", layout, _history(small), LOAD_TIME) for layout in layouts
    )
    assert _rows(split) == _rows(whole)
    logs = [_rows(daily.read_run_log(spark, layout)) for layout in layouts]
    assert logs[0] == logs[1] and all("SUCCEEDED" in row for row in logs[0])


def test_csv_delivery_lands_like_parquet(spark, small, scratch_dir):
    # The extract re-delivered as CSV with a header: inferred types give the same rows.
    source = spark.read.parquet(f"{small}/flight_history.parquet")
    source.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/flights_csv")
    layout = _layout(spark, "csv")
    rows = refresh.land_bronze(
        spark,
        refresh.Delivery(f"{scratch_dir}/flights_csv", "csv", source="flights.csv"),
        layout.bronze_flights,
        LOAD_TIME,
        REQUIRED_FLIGHT_COLUMNS,
    )
    assert rows == source.count()
    landed = spark.read.parquet(layout.bronze_flights)
    assert _rows(landed.drop(*LINEAGE)) == _rows(source.select(*[c for c in landed.columns if c not in LINEAGE]))
    assert {r.SOURCE for r in landed.select("SOURCE").distinct().collect()} == {"flights.csv"}


def test_missing_delivery_fails(spark, scratch_dir):
    layout = _layout(spark, "missing")
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        refresh.land_bronze(spark, refresh.Delivery(f"{scratch_dir}/nothing.csv", "csv"), layout.bronze_flights, LOAD_TIME)


def test_clean_extract_writes_empty_rejects(spark, small, scratch_dir):
    # A duplicate-free copy of the extract, made by keeping one row per key.
    from apron.operators.prepare import fill_tail

    raw = spark.read.parquet(f"{small}/flight_history.parquet")
    keyed = raw.withColumn("_tail", fill_tail())
    key = [c if c != "TAIL_NUMBER" else "_tail" for c in FLIGHT_KEY]
    keyed.dropDuplicates(key).drop("_tail").write.parquet(f"{scratch_dir}/clean.parquet")
    layout = _layout(spark, "clean-extract")
    refresh.land_bronze(spark, refresh.Delivery(f"{scratch_dir}/clean.parquet"), layout.bronze_flights, LOAD_TIME)
    counts = refresh.load_silver(spark, layout)
    assert counts["REJECTED"] == 0
    assert spark.read.parquet(layout.rejects).count() == 0


def test_run_without_feed_fails_calendar_and_changes_nothing(spark, small):
    layout = _layout(spark, "no-feed")
    daily.initial_load(spark, layout, _history(small), LOAD_TIME)
    before = _rows(refresh.read_silver(spark, layout))
    feeds = _feeds(spark, small)
    missed = [r.MISSED_DATE for r in quality.missed_run_days(daily.run_dates(feeds)).collect()]
    assert missed
    record = daily.daily_update_run(spark, layout, feeds, missed[0])
    assert record.failed_checks == ["CALENDAR"] and record.feed_rows == 0
    assert _rows(refresh.read_silver(spark, layout)) == before
    assert daily.read_run_log(spark, layout).count() == 1


def test_rerun_of_an_older_run_keeps_later_gold_dates(spark, small):
    layout = _layout(spark, "older")
    feeds = _feeds(spark, small)
    daily.initial_load(spark, layout, _history(small), LOAD_TIME)
    band = quality.volume_band(spark.read.parquet(layout.silver), 0.1, 3.0)
    for day in (29, 30, 29):
        daily.daily_update_run(spark, layout, feeds, dt.date(2025, 3, day), band)
    assert _rows(refresh.read_gold(spark, layout)) == _rows(ground_time(refresh.read_silver(spark, layout)))


def test_landing_a_withdrawn_feed_leaves_no_rows(spark, small):
    layout = _layout(spark, "withdrawn")
    feeds = _feeds(spark, small)
    run_date = dt.date(2025, 3, 29)
    assert daily.land_feed(spark, layout, feeds, run_date).count() > 0
    assert daily.land_feed(spark, layout, feeds.where("false"), run_date).count() == 0


def test_layer_counts_of_an_extract_without_operated_flights(spark, scratch_dir, small):
    history = spark.read.parquet(f"{small}/flight_history.parquet").where("ELAPSED_TIME is null")
    history.write.parquet(f"{scratch_dir}/flight_history.parquet")
    layout = _layout(spark, "cancelled")
    refresh.land_bronze(spark, _history(scratch_dir), layout.bronze_flights, LOAD_TIME)
    refresh.load_silver(spark, layout)
    refresh.build_gold(spark, layout)
    counts = {r.LAYER: r.ROWS for r in refresh.layer_row_counts(spark, layout).collect()}
    assert counts["SILVER"] > 0 and counts["USED"] == counts["GOLD"] == 0
