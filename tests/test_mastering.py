"""Preparation, deduplication, upsert and quality checks on hand-sized rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apron.operators import quality
from apron.operators.mastering import (
    add_dedup_rank,
    deduplicate,
    number_rows,
    rank_numbered,
    rejects,
    rows_with_keys,
    survivors,
    unmatched_keys,
    upsert,
)
from apron.operators.prepare import prepare_flights
from apron.plans import refresh

DDL = (
    "YEAR int, MONTH int, DAY int, AIRLINE string, FLIGHT_NUMBER int, TAIL_NUMBER string, "
    "SCHEDULED_DEPARTURE int, ORIGIN_AIRPORT string, CANCELLED int, DEPARTURE_TIME int, "
    "DEPARTURE_DELAY int, ELAPSED_TIME int, ARRIVAL_TIME int, INGESTED_AT timestamp, SOURCE string"
)
OLD = dt.datetime(2025, 1, 1, 6, 0)
NEW = dt.datetime(2025, 1, 2, 6, 0)


def row(tail="N1", origin="ATL", cancelled=0, ingested=OLD, delay=0, flight=1, day=5):
    return (2015, 1, day, "AA", flight, tail, 800, origin, cancelled, 800, delay, 60, 900, ingested, "f")


def frame(spark, rows):
    return prepare_flights(spark.createDataFrame(rows, DDL))


def test_prepare_fills_only_null_tails(spark):
    got = [r.TAIL_NUMBER for r in frame(spark, [row(None), row(" "), row("N1")]).collect()]
    assert got == ["UNKNOWN", " ", "N1"]


def test_newer_ingestion_wins_even_if_cancelled(spark):
    df = frame(spark, [row(cancelled=0, ingested=OLD), row(cancelled=1, ingested=NEW)])
    assert deduplicate(df).first().CANCELLED == 1


def test_operated_wins_at_same_ingestion(spark):
    df = frame(spark, [row(cancelled=1), row(cancelled=0)])
    assert deduplicate(df).first().CANCELLED == 0


def test_origin_order_puts_nulls_first(spark):
    df = frame(spark, [row(origin="BOS"), row(origin=None), row(origin="ATL")])
    ranked = add_dedup_rank(df).orderBy("ROW_RANK").collect()
    assert [r.ORIGIN_AIRPORT for r in ranked] == [None, "ATL", "BOS"]
    assert [r.ROW_RANK for r in ranked] == [1, 2, 3]


def test_remaining_columns_break_ties(spark):
    df = frame(spark, [row(delay=9), row(delay=3), row(delay=3)])
    ranked = add_dedup_rank(df)
    assert survivors(ranked).first().DEPARTURE_DELAY == 3
    lost = rejects(ranked).orderBy("ROW_RANK").collect()
    assert [(r.DEPARTURE_DELAY, r.ROW_RANK, r.REJECT_REASON) for r in lost] == [
        (3, 2, "DUPLICATE_BUSINESS_KEY"),
        (9, 3, "DUPLICATE_BUSINESS_KEY"),
    ]


def test_upsert_feed_always_wins(spark):
    target = frame(spark, [row(flight=1), row(flight=2, delay=0)])
    feed = frame(spark, [row(flight=2, delay=30, ingested=OLD - dt.timedelta(days=9)), row(flight=3)])
    got = {(r.FLIGHT_NUMBER, r.DEPARTURE_DELAY) for r in upsert(target, feed).collect()}
    assert got == {(1, 0), (2, 30), (3, 0)}
    twice = upsert(upsert(target, feed), feed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, upsert(target, feed).collect()))
    assert upsert(target, feed).columns == target.columns


def test_upsert_unknown_tail_matches_filled_null(spark):
    target = frame(spark, [row(tail=None)])
    assert upsert(target, frame(spark, [row(tail=None, delay=7)])).count() == 1
    assert upsert(target, frame(spark, [row(tail="N1", delay=7)])).count() == 2


def test_upsert_refuses_other_columns(spark):
    target = frame(spark, [row()])
    feed = target.withColumn("EXTRA", F.lit(1))
    with pytest.raises(Exception):
        upsert(target, feed).collect()


def test_required_columns_named_in_order(spark):
    df = spark.createDataFrame([(1,)], "year int")
    with pytest.raises(quality.CheckFailed, match=r"\['YEAR', 'DAY'\]"):
        quality.require_columns(df, ["YEAR", "DAY"])
    report = quality.required_columns_report(spark, df, ["YEAR", "year", "DAY"]).collect()
    assert [(r.COLUMN_NAME, r.POSITION) for r in report] == [("YEAR", 1), ("DAY", 3)]


def test_blank_counts_on_empty_table_are_zero(spark):
    df = spark.createDataFrame([], "A string, B int")
    got = {r.COLUMN_NAME: r.BLANK_COUNT for r in quality.blank_counts(df, ["A", "B"]).collect()}
    assert got == {"A": 0, "B": 0}


def test_repeated_keys_are_counted_as_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    report = quality.key_gate_report(df, ["k"]).first()
    assert (report.ROWS, report.BLANK_KEY_ROWS, report.REPEATED_KEYS, report.PASSED) == (6, 2, 2, False)


def test_key_gate_passes_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    report = quality.key_gate_report(df, ["k"]).first()
    assert (report.ROWS, report.BLANK_KEY_ROWS, report.REPEATED_KEYS, report.PASSED) == (0, 0, 0, True)


def test_key_gate_compares_whole_keys_only_where_hashes_repeat(spark, monkeypatch):
    compared = []
    report = quality.key_gate_report
    monkeypatch.setattr(quality, "key_gate_report", lambda df, key: compared.append(key) or report(df, key))
    unique = frame(spark, [row(flight=i) for i in range(20)])
    assert quality.enforce_key_gate(unique) == {"ROWS": 20, "BLANK_KEY_ROWS": 0, "REPEATED_KEYS": 0, "PASSED": True}
    assert not compared
    with pytest.raises(quality.CheckFailed, match="1 rows with a blank key column, 2 repeated keys"):
        quality.enforce_key_gate(frame(spark, [row(), row(), row("N2"), row("N2"), row("N2"), row(" ")]))
    assert compared


def test_missed_run_days(spark):
    runs = spark.createDataFrame(
        [(dt.date(2025, 3, 29),), (dt.date(2025, 4, 1),), (dt.date(2025, 4, 3),)], "RUN_DATE date"
    )
    got = sorted(r[0] for r in quality.missed_run_days(runs).collect())
    assert got == [dt.date(2025, 3, 30), dt.date(2025, 3, 31), dt.date(2025, 4, 2)]


def _numbered(spark, df, folder):
    number_rows(df).write.parquet(folder)
    return rank_numbered(spark.read.parquet(folder))


def test_ranks_of_sorted_rows_equal_the_window(spark, scratch_dir):
    rows = [row(flight=1, delay=i % 97, origin=None if i % 13 == 0 else f"O{i % 7}") for i in range(600)]
    rows += [row(flight=2, delay=i) for i in range(3)] + [row(flight=3), row(flight=None), row(flight=None, delay=1)]
    df = frame(spark, rows).repartition(5)

    def ranked(frame_):
        return sorted(map(str, frame_.select("FLIGHT_NUMBER", "ROW_RANK", "DEPARTURE_DELAY", "ORIGIN_AIRPORT").collect()))

    assert ranked(_numbered(spark, df, f"{scratch_dir}/rows")) == ranked(add_dedup_rank(df))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_one_key_with_many_rows_is_ranked_without_gaps(spark, scratch_dir, reuse):
    one = frame(spark, [row()]).drop("DEPARTURE_DELAY")
    df = one.crossJoin(spark.range(300_000, numPartitions=6).select(F.col("id").cast("int").alias("DEPARTURE_DELAY")))
    before = spark.conf.get("spark.sql.exchange.reuse"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = _numbered(spark, df, f"{scratch_dir}/rows")
        assert ranked.where(F.col("ROW_RANK") == F.col("DEPARTURE_DELAY") + 1).count() == 300_000
        assert spark.read.parquet(f"{scratch_dir}/rows").select(F.shiftright("_ROW", 33)).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


@pytest.mark.parametrize("most", [refresh.MAX_BROADCAST_KEYS, 0])
def test_only_rows_of_repeated_keys_are_sorted(spark, scratch_dir, monkeypatch, most):
    monkeypatch.setattr(refresh, "MAX_BROADCAST_KEYS", most)
    rows = [row(flight=i, tail=None if i % 5 == 0 else "N1") for i in range(50)] + [row(flight=i, delay=-i) for i in (5, 6, 6, 7)]
    flights = spark.createDataFrame(rows, DDL)
    ranked = refresh.master_flights(spark, flights, f"{scratch_dir}/ranks")
    expected = add_dedup_rank(prepare_flights(flights))
    assert ranked.columns == expected.columns
    assert sorted(map(str, ranked.collect())) == sorted(map(str, expected.collect()))
    # Flight 6 has three rows and flight 7 two; flight 5 has two different tails.
    assert spark.read.parquet(f"{scratch_dir}/ranks/sorted").count() == (5 if most else 54)


def test_flights_without_repeated_keys_are_ranked_without_staged_rows(spark, scratch_dir):
    ranked = refresh.master_flights(spark, spark.createDataFrame([row(flight=1), row(flight=2)], DDL), f"{scratch_dir}/ranks")
    assert [r.ROW_RANK for r in ranked.collect()] == [1, 1]


def test_rows_that_a_feed_lacks_are_found_by_key_without_moving_rows(spark):
    target = frame(spark, [row(flight=i, delay=i) for i in range(20)] + [row(flight=None)])
    feed = frame(spark, [row(flight=i, delay=-i) for i in range(18)] + [row(flight=None, delay=3)])
    kept = rows_with_keys(target, unmatched_keys(target, feed).localCheckpoint())
    assert sorted(map(str, kept.unionByName(feed).collect())) == sorted(map(str, upsert(target, feed).collect()))
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_tails_are_collected_only_for_flights_with_several_rows(spark):
    silver = frame(spark, [row("N2"), row("N1"), row("N1", flight=2), row("N3", flight=3), row("N3", flight=3)])
    variants = quality.stale_key_variants(silver)
    assert sorted((r.FLIGHT_NUMBER, r.TAILS, r.ROWS) for r in variants.collect()) == [(1, ["N1", "N2"], 2), (3, ["N3"], 2)]
    plan = quality.stale_key_variants(silver)._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from its result down, so the filter on the window comes first in the work.
    assert "Window" in plan and plan.index("ObjectHashAggregate") < plan.index("Window")
