"""Feed checks and reports on hand-sized tables, with the expected rows stated directly."""

import datetime as dt

from apron.operators import intervals, quality
from apron.schema import FLIGHT_KEY

RUN = dt.date(2025, 3, 29)
KEY_DDL = "RUN_DATE date, FLIGHT_DATE date, YEAR int, MONTH int, DAY int, AIRLINE string, FLIGHT_NUMBER int, TAIL_NUMBER string, SCHEDULED_DEPARTURE int"


def _flights(spark, rows):
    """Feed rows from (days before the run, flight number, tail)."""
    made = []
    for back, number, tail in rows:
        day = RUN - dt.timedelta(days=back)
        made.append((RUN, day, day.year, day.month, day.day, "AA", number, tail, 900))
    return spark.createDataFrame(made, KEY_DDL)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_calendar_names_missing_and_extra_dates(spark):
    whole = _flights(spark, [(k, 1, "N1") for k in range(1, 11)] * 2)
    first, last = RUN - dt.timedelta(days=10), RUN - dt.timedelta(days=1)
    assert _rows(quality.feed_calendar_report(whole)) == [(RUN, 10, first, last, 0, 0, True)]
    late = _flights(spark, [(k, 1, "N1") for k in (0, 1, 2)])
    assert _rows(quality.feed_calendar_report(late)) == [(RUN, 3, RUN - dt.timedelta(days=2), RUN, 8, 1, False)]


def test_key_report_counts_blank_and_repeated_keys(spark):
    feed = _flights(spark, [(1, 1, "N1"), (1, 1, "N1"), (1, 2, " "), (2, 1, "N1")])
    assert _rows(quality.feed_key_report(feed)) == [(RUN, 4, 1, 3, 1, False)]


def test_volume_band_includes_its_limits(spark):
    feed = _flights(spark, [(1, 1, "N1"), (2, 1, "N1"), (2, 2, "N1"), (3, 1, "N1"), (3, 2, "N1"), (3, 3, "N1")])
    found = {r.FLIGHT_DATE: (r.ROWS, r.IN_BAND) for r in quality.feed_volume_report(feed, 2, 2.5).collect()}
    assert [found[RUN - dt.timedelta(days=k)] for k in (1, 2, 3)] == [(1, False), (2, True), (3, False)]


def test_growth_and_missing_keys_of_a_feed(spark):
    target = _flights(spark, [(1, 1, "N1"), (1, 2, "N2"), (2, 1, "N1"), (9, 1, "N1")]).drop("RUN_DATE").selectExpr("*", "0 AS CANCELLED")
    # The second flight comes back under another tail, which is another key.
    feed = _flights(spark, [(1, 1, "N1"), (1, 2, "N3"), (2, 1, "N1")]).drop("RUN_DATE").selectExpr("*", "1 AS CANCELLED")
    day = RUN - dt.timedelta(days=1)
    missing = quality.missing_feed_keys(target, feed).collect()
    assert [(r.FLIGHT_NUMBER, r.TAIL_NUMBER, r.FLIGHT_DATE) for r in missing] == [(2, "N2", day)]
    after = target.join(feed, list(FLIGHT_KEY), "left_anti").select(target.columns).unionByName(feed)
    growth = _rows(quality.merge_growth_report(target, after, feed, 0.01))
    assert growth == [(RUN - dt.timedelta(days=2), 1, 1, 0, False), (day, 2, 3, 1, True)]


def test_run_summary_joins_log_and_feed_counts(spark):
    log = spark.createDataFrame(
        [(RUN, "SUCCEEDED", 3, []), (RUN + dt.timedelta(days=1), "FAILED", 0, ["KEY", "VOLUME"])],
        "RUN_DATE date, STATUS string, MERGED_ROWS bigint, FAILED_CHECKS array<string>",
    )
    feed = _flights(spark, [(1, 1, "N1"), (1, 1, "N1"), (1, 2, "N1"), (2, 1, "N1")])
    assert _rows(quality.run_summary(log, quality.feed_key_report(feed))) == [
        (RUN, "SUCCEEDED", 4, 3, 1, 3, True, True, True, True),
        (RUN + dt.timedelta(days=1), "FAILED", 0, 0, 0, 0, True, False, True, False),
    ]


def test_carrier_names_keep_unknown_codes(spark):
    gold = spark.createDataFrame(
        [(RUN, "AA", 5, 1), (RUN, "aa", 6, 2)], "FLIGHT_DATE date, AIRLINE string, AVAILABILITY bigint, NIGHT_AVAILABILITY bigint"
    )
    carriers = spark.createDataFrame([("AA", "Alpha "), ("AA", "Alpha "), ("BB", "Beta")], "IATA_CODE string, AIRLINE string")
    assert _rows(intervals.with_carrier_names(gold, carriers)) == [(RUN, "AA", "Alpha ", True, 5, 1), (RUN, "aa", None, False, 6, 2)]
