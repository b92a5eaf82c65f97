"""Data-quality checks: schema, blanks, key gate and daily-feed checks.

Each check is a report DataFrame, so it can be inspected, stored or joined.
The ``require_*`` / ``enforce_*`` helpers turn a report into a failure before
a job writes anything. Every report is a single aggregation pass; no report
collects rows beyond its own (small, bounded) result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions import is_blank
from apron.operators.mastering import key_hash
from apron.schema import (
    FEED_WINDOW_DAYS,
    FLIGHT_DATE,
    FLIGHT_KEY,
    LINEAGE,
    REQUIRED_FLIGHT_COLUMNS,
    RUN_DATE,
)


class CheckFailed(ValueError):
    """A gate refused its input; nothing has been written by the failing step."""


# ---------------------------------------------------------------- schema


def missing_columns(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    """Required names that are not exactly (case-sensitively) in ``columns``."""
    present = set(columns)
    return [name for name in required if name not in present]


def required_columns_report(
    spark: SparkSession, df: DataFrame, required: Sequence[str] = REQUIRED_FLIGHT_COLUMNS
) -> DataFrame:
    """One row per missing required column: ``COLUMN_NAME``, 1-based ``POSITION``.

    Built from the analysed schema only; no data is read.
    """
    missing = set(missing_columns(df.columns, required))
    rows = [(name, pos) for pos, name in enumerate(required, start=1) if name in missing]
    return spark.createDataFrame(rows, "COLUMN_NAME string, POSITION int")


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_FLIGHT_COLUMNS) -> None:
    """Fail, naming the missing columns in list order, unless all are present."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise CheckFailed(f"Missing required columns: {missing}")


# ---------------------------------------------------------------- blanks and keys


def blank_counts(df: DataFrame, columns: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """``COLUMN_NAME``, ``BLANK_COUNT`` for every listed column, in one pass.

    An empty table gives 0 for every column rather than NULL.
    """
    counts = df.agg(
        *(F.count_if(is_blank(c)).alias(f"_b{i}") for i, c in enumerate(columns))
    )
    stacked = ", ".join(f"'{c}', _b{i}" for i, c in enumerate(columns))
    return counts.selectExpr(
        f"stack({len(columns)}, {stacked}) AS (COLUMN_NAME, BLANK_COUNT)"
    ).select("COLUMN_NAME", F.coalesce("BLANK_COUNT", F.lit(0)).cast("bigint").alias("BLANK_COUNT"))


def any_blank(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is blank."""
    result = F.lit(False)
    for c in columns:
        result = result | is_blank(c)
    return result


def key_gate_report(df: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """``ROWS``, ``BLANK_KEY_ROWS``, ``REPEATED_KEYS``, ``PASSED`` in one row.

    One aggregation by key (partially aggregated before the shuffle, so a hot
    key costs one row per task), then a global sum over the key groups.
    Repeated keys are counted as keys, not as surplus rows; NULLs are equal.
    """
    return _gate_report(df, key, key)


def _gate_report(df: DataFrame, key: Sequence[str], group: Sequence[str | Column]) -> DataFrame:
    per_key = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(any_blank(key)).alias("_blank"),
    )
    report = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("ROWS"),
        F.coalesce(F.sum("_blank"), F.lit(0)).cast("bigint").alias("BLANK_KEY_ROWS"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("REPEATED_KEYS"),
    )
    return report.withColumn(
        "PASSED", (F.col("BLANK_KEY_ROWS") == 0) & (F.col("REPEATED_KEYS") == 0)
    )


def enforce_key_gate(df: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> dict:
    """Fail unless every key is complete and unique; returns the report as a dict.

    Equal keys have equal hashes, so keys are unique when their hashes are. Only where hashes
    repeat are whole keys shuffled and compared.
    """
    report = _gate_report(df, key, [key_hash(key)]).first().asDict()
    if report["REPEATED_KEYS"]:
        report = key_gate_report(df, key).first().asDict()
    if not report["PASSED"]:
        raise CheckFailed(
            f"business key gate failed: {report['BLANK_KEY_ROWS']} rows with a blank "
            f"key column, {report['REPEATED_KEYS']} repeated keys"
        )
    return report


# ---------------------------------------------------------------- daily feed checks


def feed_key_report(prepared_runs: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Per ``RUN_DATE``: rows as landed, repeated keys, kept keys, blank-key rows.

    Input: prepared feed rows (NULL tails filled) with ``RUN_DATE``. An empty
    or all-space tail is blank, not ``'UNKNOWN'``.
    """
    per_key = prepared_runs.groupBy(RUN_DATE, *key).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(any_blank(key).cast("int")).alias("_blank")
    )
    return (
        per_key.groupBy(RUN_DATE)
        .agg(
            F.sum("_rows").cast("bigint").alias("ROWS"),
            F.count_if(F.col("_rows") > 1).cast("bigint").alias("DUPLICATE_KEYS"),
            F.count(F.lit(1)).cast("bigint").alias("KEPT_ROWS"),
            F.sum("_blank").cast("bigint").alias("BLANK_KEY_ROWS"),
        )
        .withColumn("PASSED", F.col("BLANK_KEY_ROWS") == 0)
    )


def _date_range(first: Column, last: Column) -> Column:
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def feed_calendar_report(runs: DataFrame, window_days: int = FEED_WINDOW_DAYS) -> DataFrame:
    """Per ``RUN_DATE``: distinct flight dates against the expected window.

    The window is ``RUN_DATE - window_days`` to ``RUN_DATE - 1``. Repeated rows
    change nothing. Only the distinct (run, date) pairs are shuffled.
    """
    dates = runs.select(RUN_DATE, FLIGHT_DATE).distinct()
    in_window = F.col(FLIGHT_DATE).between(
        F.date_sub(F.col(RUN_DATE), window_days), F.date_sub(F.col(RUN_DATE), 1)
    )
    per_run = dates.groupBy(RUN_DATE).agg(
        F.count(FLIGHT_DATE).cast("bigint").alias("FEED_DAYS"),
        F.min(FLIGHT_DATE).alias("FIRST_DAY"),
        F.max(FLIGHT_DATE).alias("LAST_DAY"),
        F.count_if(in_window).cast("bigint").alias("_inside"),
        F.count_if(F.col(FLIGHT_DATE).isNotNull() & ~in_window).cast("bigint").alias("EXTRA_DAYS"),
    )
    return per_run.select(
        RUN_DATE,
        "FEED_DAYS",
        "FIRST_DAY",
        "LAST_DAY",
        (F.lit(window_days) - F.col("_inside")).cast("bigint").alias("MISSING_DAYS"),
        "EXTRA_DAYS",
        ((F.col("_inside") == window_days) & (F.col("EXTRA_DAYS") == 0)).alias("PASSED"),
    )


def feed_volume_report(dedup_runs: DataFrame, low: float, high: float) -> DataFrame:
    """Per ``RUN_DATE`` and ``FLIGHT_DATE``: deduplicated ``ROWS`` and ``IN_BAND``."""
    return (
        dedup_runs.groupBy(RUN_DATE, FLIGHT_DATE)
        .agg(F.count(F.lit(1)).cast("bigint").alias("ROWS"))
        .withColumn("IN_BAND", F.col("ROWS").between(F.lit(low), F.lit(high)))
    )


def run_summary(run_log: DataFrame, key_report: DataFrame) -> DataFrame:
    """Per logged run: rows landed, kept, rejected and merged, and the result of every check.

    ``key_report`` is that of ``feed_key_report``; a run without rows there has none landed.
    """
    landed, kept = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("ROWS", "KEPT_ROWS"))
    checks = ("SCHEMA", "KEY", "CALENDAR", "VOLUME")
    return run_log.join(key_report.select(RUN_DATE, "ROWS", "KEPT_ROWS"), RUN_DATE, "left").select(
        RUN_DATE,
        "STATUS",
        landed.alias("LANDED_ROWS"),
        kept.alias("KEPT_ROWS"),
        (landed - kept).alias("REJECTED_ROWS"),
        "MERGED_ROWS",
        *((~F.array_contains("FAILED_CHECKS", c)).alias(f"{c}_PASSED") for c in checks),
    )


def volume_band(
    target: DataFrame, low_factor: float, high_factor: float
) -> tuple[float, float]:
    """Band of rows per flight date from the target's mean rows per date."""
    row = target.agg(
        (F.count(F.lit(1)) / F.countDistinct(FLIGHT_DATE)).alias("mean")
    ).first()
    mean = float(row["mean"] or 0.0)
    return low_factor * mean, high_factor * mean


def missed_run_days(run_days: DataFrame) -> DataFrame:
    """``MISSED_DATE``: dates strictly between the first and last run with no run."""
    span = run_days.agg(F.min(RUN_DATE).alias("lo"), F.max(RUN_DATE).alias("hi"))
    calendar = span.select(F.explode(_date_range(F.col("lo"), F.col("hi"))).alias("MISSED_DATE"))
    return calendar.join(
        run_days, calendar["MISSED_DATE"] == run_days[RUN_DATE], "left_anti"
    ).select("MISSED_DATE")


# ---------------------------------------------------------------- merge checks


def _values_differ(left: str, right: str, columns: Sequence[str]) -> list[Column]:
    return [
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
        for c in columns
    ]


def correction_rows(
    target: DataFrame, feed: DataFrame, key: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Target rows the feed replaces with different values, and which columns change.

    Compares every column but the lineage stamp, NULLs equal; rows equal apart
    from lineage are not listed. ``CHANGED_COLUMNS`` follows table order.
    """
    compared = [c for c in target.columns if c not in LINEAGE and c not in key]
    joined = target.alias("t").join(feed.alias("f"), list(key), "inner")
    changed = F.filter(F.array(*_values_differ("t", "f", compared)), lambda x: x.isNotNull())
    return (
        joined.select(*key, F.col(f"t.{FLIGHT_DATE}").alias(FLIGHT_DATE), changed.alias("CHANGED_COLUMNS"))
        .where(F.size("CHANGED_COLUMNS") > 0)
    )


def correction_change_report(
    target: DataFrame,
    feed: DataFrame,
    run_date: dt.date,
    window_days: int,
    key: Sequence[str] = FLIGHT_KEY,
) -> DataFrame:
    """One row: target rows in the correction window, replaced and changed ones.

    Passes when some but not all window rows change.
    """
    lo = run_date - dt.timedelta(days=window_days)
    hi = run_date - dt.timedelta(days=1)
    window_target = target.where(F.col(FLIGHT_DATE).between(F.lit(lo), F.lit(hi)))
    compared = [c for c in target.columns if c not in LINEAGE and c not in key]
    feed_marked = feed.select(
        *key, F.struct(*compared).alias("_feed"), F.lit(True).alias("_in_feed")
    )
    joined = window_target.select(*key, F.struct(*compared).alias("_target")).join(
        feed_marked, list(key), "left"
    )
    report = joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("WINDOW_ROWS"),
        F.count_if(F.col("_in_feed")).cast("bigint").alias("REPLACED_ROWS"),
        F.count_if(
            F.col("_in_feed") & ~F.col("_target").eqNullSafe(F.col("_feed"))
        ).cast("bigint").alias("CHANGED_ROWS"),
    )
    return report.select(
        F.lit(run_date).alias(RUN_DATE),
        "WINDOW_ROWS",
        "REPLACED_ROWS",
        "CHANGED_ROWS",
        ((F.col("CHANGED_ROWS") > 0) & (F.col("CHANGED_ROWS") < F.col("WINDOW_ROWS"))).alias("PASSED"),
    )


def missing_feed_keys(
    target: DataFrame, feed: DataFrame, key: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Target rows on the feed's dates whose key the feed no longer holds."""
    feed_dates = feed.select(FLIGHT_DATE).distinct()
    on_feed_dates = target.join(feed_dates, FLIGHT_DATE, "left_semi")
    return on_feed_dates.join(feed.select(*key), list(key), "left_anti").select(
        *key, FLIGHT_DATE, "CANCELLED"
    )


def merge_growth_report(
    before: DataFrame, after: DataFrame, feed: DataFrame, max_growth: float
) -> DataFrame:
    """Per flight date of the feed already in the target: rows before and after."""
    feed_dates = feed.select(FLIGHT_DATE).distinct()
    counts_before = before.join(feed_dates, FLIGHT_DATE, "left_semi").groupBy(FLIGHT_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("ROWS_BEFORE")
    )
    counts_after = after.join(feed_dates, FLIGHT_DATE, "left_semi").groupBy(FLIGHT_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("ROWS_AFTER")
    )
    return (
        counts_before.join(counts_after, FLIGHT_DATE, "inner")
        .withColumn("GROWTH", F.col("ROWS_AFTER") - F.col("ROWS_BEFORE"))
        .withColumn("FLAGGED", F.col("GROWTH") > F.lit(max_growth) * F.col("ROWS_BEFORE"))
        .select(FLIGHT_DATE, "ROWS_BEFORE", "ROWS_AFTER", "GROWTH", "FLAGGED")
    )


def stale_key_variants(silver: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Flights held by two or more Silver rows that differ only in the tail.

    Rows are first counted per (flight, tail) - partially aggregated, so many
    rows of one flight collapse before the shuffle - and then per flight. Tails are
    collected only for flights with several rows, which are few.
    """
    flight = [c for c in key if c != "TAIL_NUMBER"]
    per_tail = silver.groupBy(*flight, "TAIL_NUMBER").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = per_tail.withColumn("_all", F.sum("_rows").over(Window.partitionBy(*flight))).where("_all > 1")
    return (
        repeated.groupBy(*flight)
        .agg(
            F.sort_array(F.collect_list("TAIL_NUMBER")).alias("TAILS"),
            F.sum("_rows").cast("bigint").alias("ROWS"),
        )
    )
