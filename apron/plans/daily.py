"""Daily incremental update: land, check, merge one run's feed, refresh Gold, log.

A run is every feed file received on one UTC date. Its rows restate the ten
flight dates before the run. The run is landed in Bronze as received, prepared
and deduplicated like Silver (losers quarantined), and checked: required
columns, complete keys, the ten-date calendar and a band of rows per date. A
run that passes is merged into Silver - only the feed's ``FLIGHT_DATE``
partitions are rewritten - and Gold is recomputed for the dates the feed can
affect. Every run, passed or failed, leaves one row in the run log.

Before a merge touches Silver, its complete result and the run's figures are
saved. Whatever starts next finishes a merge that a stop cut short from there, so
a stop at any point leads to the same Silver, Gold and log row; a replay resumes
after the last logged run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.operators.intervals import ground_time
from apron.operators.mastering import deduplicate, rejects, rows_with_keys, survivors, unmatched_keys, upsert, upsert_latest
from apron.operators.prepare import prepare_flights
from apron.operators.quality import CheckFailed, any_blank, missing_columns, volume_band
from apron.operators.revisions import flight_versions, gold_changes
from apron.plans.layout import Layout
from apron.plans.refresh import (
    GOLD_COLUMNS,
    MAX_BROADCAST_KEYS,
    Delivery,
    build_gold,
    land_bronze,
    load_silver,
    master_flights,
    read_gold,
    read_silver,
    written_rows,
)
from apron.plans.storage import drop_staging, path_exists
from apron.schema import (
    FEED_WINDOW_DAYS,
    FLIGHT_DATE,
    FLIGHT_KEY,
    INGESTED_AT,
    LINEAGE,
    REQUIRED_FLIGHT_COLUMNS,
    ROW_RANK,
    RUN_DATE,
    SOURCE,
    VOLUME_HIGH_FACTOR,
    VOLUME_LOW_FACTOR,
)
from apron.sources.feeds import land_feed_rows, run_dates
from apron.sources.files import clear_partition, overwrite_partitions, read_table, write_table

RUN_LOG_DDL = (
    "RUN_DATE date, FEED_FILES array<string>, FIRST_DAY date, LAST_DAY date, "
    "FEED_ROWS bigint, MERGED_ROWS bigint, STATUS string, FAILED_CHECKS array<string>, "
    "VOLUME_LOW double, VOLUME_HIGH double"
)
RUN_LOG_COLUMNS = [
    "RUN_DATE",
    "FEED_FILES",
    "FIRST_DAY",
    "LAST_DAY",
    "FEED_ROWS",
    "MERGED_ROWS",
    "STATUS",
    "FAILED_CHECKS",
]
RUN_LOG_STORED_COLUMNS = [*RUN_LOG_COLUMNS, "VOLUME_LOW", "VOLUME_HIGH"]
#: A merge's log row, Silver's bounds before it, its staging folder, and whether it is still to be finished.
MERGE_DDL = f"{RUN_LOG_DDL}, OLD_FIRST date, OLD_LAST date, STAGED string, OPEN boolean, REVISED boolean"
MERGE_COLUMNS = [*RUN_LOG_STORED_COLUMNS, "OLD_FIRST", "OLD_LAST", "STAGED", "OPEN", "REVISED"]
REVISION_DDL = (
    "RUN_DATE date, FLIGHT_DATE date, AIRLINE string, CHANGE string, OLD_AVAILABILITY bigint, "
    "NEW_AVAILABILITY bigint, OLD_NIGHT_AVAILABILITY bigint, NEW_NIGHT_AVAILABILITY bigint"
)
CHECK_ORDER = ("SCHEMA", "KEY", "CALENDAR", "VOLUME")


@dataclass
class RunRecord:
    """What one daily run did; becomes its run-log row."""

    run_date: dt.date
    feed_files: list[str] = field(default_factory=list)
    first_day: dt.date | None = None
    last_day: dt.date | None = None
    feed_rows: int = 0
    merged_rows: int = 0
    failed_checks: list[str] = field(default_factory=list)
    feed_dates: list[dt.date] = field(default_factory=list)

    @property
    def status(self) -> str:
        return "FAILED" if self.failed_checks else "SUCCEEDED"


# ---------------------------------------------------------------- landing


def replace_partition(rows: DataFrame, path: str, partition_by: str, value: dt.date) -> None:
    """Replace one date's partition of ``path`` by ``rows``, also when there are none."""
    overwrite_partitions(rows, path, partition_by, rebalance=False)
    partition = f"{path}/{partition_by}={value.isoformat()}"
    # A dynamic overwrite without rows leaves the old partition in place.
    if path_exists(rows.sparkSession, partition) and not rows.take(1):
        clear_partition(rows.sparkSession, path, partition_by, value.isoformat(), rows.schema)


def land_feed(spark: SparkSession, layout: Layout, feeds: DataFrame, run_date: dt.date) -> DataFrame:
    """Land the run's feed rows in Bronze (replacing an earlier landing) and read them back.

    Fails before writing when a required column is missing. The rows are
    written under ``RUN_DATE=<run_date>`` of the Bronze feed table.
    """
    rows = land_feed_rows(feeds, run_date)
    missing = missing_columns(rows.columns, REQUIRED_FLIGHT_COLUMNS)
    if missing:
        raise CheckFailed(f"Missing required columns: {missing}")
    replace_partition(rows, layout.bronze_feeds, RUN_DATE, run_date)
    partition = f"{layout.bronze_feeds}/{RUN_DATE}={run_date.isoformat()}"
    if not path_exists(spark, partition):
        return rows.drop(RUN_DATE)
    landed = spark.read.option("basePath", layout.bronze_feeds).parquet(partition)
    return landed.select(*[c for c in rows.columns if c != RUN_DATE])


# ---------------------------------------------------------------- checks


@dataclass
class FeedSummary:
    """Per-date figures of one staged, ranked feed (bounded by its dates)."""

    landed_rows: int
    files: list[str]
    kept_per_date: dict[dt.date | None, int]
    blank_key_rows: int


def summarise_feed(ranked: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> FeedSummary:
    """One aggregation per flight date of the ranked feed, gathered on the driver.

    The result has one row per flight date in the feed, so its size is bounded
    by the calendar, not by the number of rows.
    """
    kept = F.col(ROW_RANK) == 1
    rows = (
        ranked.groupBy(FLIGHT_DATE)
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count_if(kept).alias("kept"),
            F.count_if(kept & any_blank(key)).alias("blank"),
            F.collect_set(SOURCE).alias("files"),
        )
        .collect()
    )
    files = sorted({f for r in rows for f in r["files"]})
    return FeedSummary(
        landed_rows=sum(r["landed"] for r in rows),
        files=files,
        kept_per_date={r[FLIGHT_DATE]: r["kept"] for r in rows},
        blank_key_rows=sum(r["blank"] for r in rows),
    )


def failed_feed_checks(
    summary: FeedSummary,
    run_date: dt.date,
    band: tuple[float, float],
    window_days: int = FEED_WINDOW_DAYS,
) -> list[str]:
    """Names of the failing checks among KEY, CALENDAR and VOLUME, in that order."""
    failed = []
    if summary.blank_key_rows > 0:
        failed.append("KEY")
    expected = {run_date - dt.timedelta(days=k) for k in range(1, window_days + 1)}
    present = {d for d in summary.kept_per_date if d is not None}
    if present != expected:
        failed.append("CALENDAR")
    low, high = band
    if any(not (low <= n <= high) for n in summary.kept_per_date.values()):
        failed.append("VOLUME")
    return failed


# ---------------------------------------------------------------- merge and Gold


def silver_bounds(spark: SparkSession, layout: Layout) -> tuple[dt.date, dt.date] | None:
    """First and last flight date of Silver, from its partition column."""
    row = read_table(spark, layout.silver).agg(F.min(FLIGHT_DATE).alias("lo"), F.max(FLIGHT_DATE).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def stage_merge(
    spark: SparkSession, layout: Layout, kept: DataFrame, feed_dates: Sequence[dt.date], tag: str, late: bool = False
) -> str:
    """Write Silver's future rows of the feed's dates to a staging folder and return it.

    The target slice is read with a literal date list (partition pruning). Keys imply
    the date, so no row outside the slice can match the feed. A feed restates nearly all flights
    of its dates, so the keys that it lacks are few: only keys are shuffled to find them. In a
    ``late`` merge, rows that were ingested after the feed's stay.
    """
    target = read_silver(spark, layout).where(F.col(FLIGHT_DATE).isin(*feed_dates))
    feed = kept.select(*target.columns)
    staging = layout.staging(f"merge-{tag}")
    if late:
        write_table(upsert_latest(target, feed), staging)
        return staging
    lacking = layout.staging(f"lacking-{tag}")
    write_table(unmatched_keys(target, feed), lacking)
    # Whole keys take about four times the room of their hashes.
    if written_rows(spark, lacking) <= MAX_BROADCAST_KEYS // 4:
        merged = rows_with_keys(target, read_table(spark, lacking)).unionByName(feed)
    else:
        merged = upsert(target, feed)
    write_table(merged, staging)
    drop_staging(spark, lacking)
    return staging


def publish_merge(spark: SparkSession, layout: Layout, staging: str) -> None:
    """Replace Silver's partitions by the staged ones; doing it again changes nothing."""
    overwrite_partitions(read_table(spark, staging), layout.silver, FLIGHT_DATE, rebalance=False)


def refresh_gold_window(
    spark: SparkSession,
    layout: Layout,
    first: dt.date,
    last: dt.date,
    old_bounds: tuple[dt.date, dt.date] | None,
    new_bounds: tuple[dt.date, dt.date],
    tag: str = "gold",
    before_publish: Callable[[DataFrame, DataFrame], None] | None = None,
) -> tuple[dt.date, dt.date]:
    """Recompute Gold for the dates a merge of ``[first, last]`` can change.

    Those are one day either side of the feed's dates plus any date that has
    just come inside the Silver bounds. They need Silver one more day either
    side. Gold partitions for those dates are replaced; a recomputed date with
    no rows is emptied. ``before_publish`` gets the old and the new rows of these
    dates before Gold changes. Returns the recomputed range.
    """
    day = dt.timedelta(days=1)
    lo, hi = first - day, last + day
    new_lo, new_hi = new_bounds
    if old_bounds is None:
        lo, hi = min(lo, new_lo), max(hi, new_hi)
    else:
        old_lo, old_hi = old_bounds
        if new_lo < old_lo:
            lo, hi = min(lo, new_lo), max(hi, old_lo - day)
        if new_hi > old_hi:
            lo, hi = min(lo, old_hi + day), max(hi, new_hi)
    silver = read_silver(spark, layout).where(F.col(FLIGHT_DATE).between(F.lit(lo - day), F.lit(hi + day)))
    fresh = ground_time(silver, bounds=new_bounds).where(F.col(FLIGHT_DATE).between(F.lit(lo), F.lit(hi)))
    staging = layout.staging(f"gold-{tag}")
    write_table(fresh.select(*GOLD_COLUMNS), staging)
    staged = read_table(spark, staging)
    old_gold = read_gold(spark, layout).where(F.col(FLIGHT_DATE).between(F.lit(lo), F.lit(hi)))
    if before_publish is not None:
        before_publish(old_gold, staged)
    dates = (
        staged.select(FLIGHT_DATE, F.lit(True).alias("fresh"))
        .unionByName(old_gold.select(FLIGHT_DATE, F.lit(False).alias("fresh")))
        .distinct()
        .collect()
    )
    fresh_dates = {r[FLIGHT_DATE] for r in dates if r["fresh"]}
    old_dates = {r[FLIGHT_DATE] for r in dates if not r["fresh"]}
    if fresh_dates:
        overwrite_partitions(staged, layout.gold, FLIGHT_DATE)
    gold_schema = read_gold(spark, layout).schema
    for emptied in sorted(old_dates - fresh_dates):
        clear_partition(spark, layout.gold, FLIGHT_DATE, emptied.isoformat(), gold_schema)
    drop_staging(spark, staging)
    return lo, hi


# ---------------------------------------------------------------- run log


def read_run_log(spark: SparkSession, layout: Layout) -> DataFrame:
    """The run log, one row per run date (empty before the first run)."""
    if not path_exists(spark, layout.run_log):
        return spark.createDataFrame([], RUN_LOG_DDL)
    return read_table(spark, layout.run_log, RUN_LOG_DDL).select(*RUN_LOG_STORED_COLUMNS)


def _log_row(record: RunRecord, band: tuple[float, float]) -> tuple:
    return (
        record.run_date,
        record.feed_files,
        record.first_day,
        record.last_day,
        record.feed_rows,
        record.merged_rows,
        record.status,
        record.failed_checks,
        float(band[0]),
        float(band[1]),
    )


def write_run_log(spark: SparkSession, layout: Layout, record: RunRecord, band: tuple[float, float]) -> None:
    """Write or replace the log row of ``record.run_date``."""
    row = spark.createDataFrame([_log_row(record, band)], RUN_LOG_DDL)
    overwrite_partitions(row, layout.run_log, RUN_DATE, rebalance=False)


def volume_limits(spark: SparkSession, layout: Layout) -> tuple[float, float]:
    """The band of rows per date: as first logged, or 0.5 and 1.25 times the mean of an unmerged Silver."""
    logged = read_run_log(spark, layout).agg(
        F.min_by("VOLUME_LOW", RUN_DATE).alias("low"), F.min_by("VOLUME_HIGH", RUN_DATE).alias("high")
    ).first()
    if logged["low"] is not None:
        return logged["low"], logged["high"]
    return volume_band(read_table(spark, layout.silver), VOLUME_LOW_FACTOR, VOLUME_HIGH_FACTOR)


# ---------------------------------------------------------------- merges that survive a stop


def _note_merge(spark: SparkSession, layout: Layout, merge: dict) -> None:
    """Write or replace the state of one run's merge."""
    row = spark.createDataFrame([tuple(merge[c] for c in MERGE_COLUMNS)], MERGE_DDL)
    overwrite_partitions(row, layout.merges, RUN_DATE, rebalance=False)


def start_merge(
    spark: SparkSession, layout: Layout, kept: DataFrame, record: RunRecord, band: tuple[float, float], late: bool = False
) -> dict:
    """Save a merge's complete result and figures. From here on it can be finished at any time."""
    old = silver_bounds(spark, layout) or (None, None)
    staging = stage_merge(spark, layout, kept, record.feed_dates, record.run_date.isoformat(), late)
    figures = _log_row(record, band)
    merge = dict(zip(RUN_LOG_STORED_COLUMNS, figures)) | {
        "OLD_FIRST": old[0], "OLD_LAST": old[1], "STAGED": staging.rsplit("/", 1)[1], "OPEN": True, "REVISED": False,
    }
    _note_merge(spark, layout, merge)
    return merge


def finish_merge(spark: SparkSession, layout: Layout, merge: dict) -> None:
    """Publish a saved merge, refresh Gold around it, and log the run and what it changed in Gold."""
    publish_merge(spark, layout, layout.staged(merge["STAGED"]))
    old = (merge["OLD_FIRST"], merge["OLD_LAST"]) if merge["OLD_FIRST"] is not None else None
    new = silver_bounds(spark, layout)
    tag = merge[RUN_DATE].isoformat()

    def log_revisions(before: DataFrame, after: DataFrame) -> None:
        changes = gold_changes(before, after).withColumns({RUN_DATE: F.lit(merge[RUN_DATE]), "MERGE": F.lit(merge["STAGED"])})
        overwrite_partitions(changes, layout.gold_revisions, "MERGE")
        # After a stop from here on, Gold may hold new rows, which would compare as unchanged.
        merge["REVISED"] = True
        _note_merge(spark, layout, merge)

    refresh_gold_window(
        spark, layout, merge["FIRST_DAY"], merge["LAST_DAY"], old, new, tag, None if merge["REVISED"] else log_revisions
    )
    row = spark.createDataFrame([tuple(merge[c] for c in RUN_LOG_STORED_COLUMNS)], RUN_LOG_DDL)
    overwrite_partitions(row, layout.run_log, RUN_DATE, rebalance=False)
    _note_merge(spark, layout, merge | {"OPEN": False})


def finish_stopped_merge(spark: SparkSession, layout: Layout) -> list[dt.date]:
    """Finish the merge that an earlier stop cut short, if any; returns its run date.

    Its staged rows stay in the staging folder: only the run that made them deletes them.
    """
    if not path_exists(spark, layout.merges):
        return []
    merges = read_table(spark, layout.merges, MERGE_DDL).where("OPEN").orderBy(RUN_DATE).collect()
    for merge in merges:
        finish_merge(spark, layout, merge.asDict())
    return [merge[RUN_DATE] for merge in merges]


# ---------------------------------------------------------------- the run


def stage_ranked_feed(spark: SparkSession, layout: Layout, landed: DataFrame, tag: str) -> tuple[DataFrame, str]:
    """Prepare and rank the landed feed once, staged as Parquet for its readers."""
    staging = layout.staging(f"feed-{tag}")
    return master_flights(spark, landed, staging), staging


def quarantine_feed_rejects(layout: Layout, ranked: DataFrame, run_date: dt.date) -> None:
    """Write the run's deduplication losers under its ``RUN_DATE``."""
    replace_partition(rejects(ranked).withColumn(RUN_DATE, F.lit(run_date)), layout.feed_rejects, RUN_DATE, run_date)


def merge_feed(
    spark: SparkSession, layout: Layout, feeds: DataFrame, run_date: dt.date, key: Sequence[str] = FLIGHT_KEY
) -> RunRecord:
    """Land, deduplicate, key-gate and merge one run's feed (no calendar or volume check).

    Fails with ``CheckFailed`` before merging when a kept key is blank; the
    target is then unchanged.
    """
    landed = land_feed(spark, layout, feeds, run_date)
    ranked, staging = stage_ranked_feed(spark, layout, landed, run_date.isoformat())
    summary = summarise_feed(ranked, key)
    if summary.blank_key_rows > 0:
        drop_staging(spark, staging)
        raise CheckFailed(f"feed of {run_date} has {summary.blank_key_rows} rows with a blank key column")
    record = _record(run_date, summary)
    quarantine_feed_rejects(layout, ranked, run_date)
    if record.feed_dates:
        merged = stage_merge(spark, layout, survivors(ranked), record.feed_dates, run_date.isoformat())
        publish_merge(spark, layout, merged)
        drop_staging(spark, merged)
    drop_staging(spark, staging)
    return record


def _record(run_date: dt.date, summary: FeedSummary) -> RunRecord:
    dates = sorted(d for d in summary.kept_per_date if d is not None)
    return RunRecord(
        run_date=run_date,
        feed_files=summary.files,
        first_day=dates[0] if dates else None,
        last_day=dates[-1] if dates else None,
        feed_rows=summary.landed_rows,
        merged_rows=sum(summary.kept_per_date.values()),
        feed_dates=dates,
    )


def daily_update_run(
    spark: SparkSession,
    layout: Layout,
    feeds: DataFrame,
    run_date: dt.date,
    band: tuple[float, float] | None = None,
    window_days: int = FEED_WINDOW_DAYS,
    key: Sequence[str] = FLIGHT_KEY,
    late: bool = False,
) -> RunRecord:
    """One daily run against the Silver and Gold of ``layout``.

    ``band`` defaults to ``volume_limits``. A failing check leaves Silver and
    Gold untouched; the log row is written either way. A merge that an earlier
    stop cut short is finished first. A ``late`` run was missed and comes after newer
    ones: it adds what only its feed held and leaves newer rows alone.
    """
    finish_stopped_merge(spark, layout)
    if band is None:
        band = volume_limits(spark, layout)
    rows = land_feed_rows(feeds, run_date)
    if missing_columns(rows.columns, REQUIRED_FLIGHT_COLUMNS):
        files = sorted(r[SOURCE] for r in rows.select(SOURCE).distinct().collect())
        record = RunRecord(run_date=run_date, feed_files=files, failed_checks=["SCHEMA"])
        write_run_log(spark, layout, record, band)
        return record
    landed = land_feed(spark, layout, feeds, run_date)
    ranked, staging = stage_ranked_feed(spark, layout, landed, run_date.isoformat())
    summary = summarise_feed(ranked, key)
    record = _record(run_date, summary)
    record.failed_checks = failed_feed_checks(summary, run_date, band, window_days)
    if record.failed_checks:
        record.merged_rows = 0
        write_run_log(spark, layout, record, band)
    else:
        quarantine_feed_rejects(layout, ranked, run_date)
        merge = start_merge(spark, layout, survivors(ranked), record, band, late)
        finish_merge(spark, layout, merge)
        drop_staging(spark, layout.staged(merge["STAGED"]))
    drop_staging(spark, staging)
    return record


def initial_load(
    spark: SparkSession, layout: Layout, history: Delivery, load_time: dt.datetime
) -> None:
    """Build Bronze, Silver and Gold from the historical extract unless already built.

    What is built is noted in the layout's state. Merged runs also show that all of it is there.
    """
    if path_exists(spark, layout.run_log):
        return
    if not _is_loaded(spark, layout, "silver"):
        land_bronze(spark, history, layout.bronze_flights, load_time, REQUIRED_FLIGHT_COLUMNS)
        load_silver(spark, layout)
        _note_load(spark, layout, "silver", load_time)
    if not _is_loaded(spark, layout, "gold"):
        build_gold(spark, layout, export=False)
        _note_load(spark, layout, "gold", load_time)


def _is_loaded(spark: SparkSession, layout: Layout, layer: str) -> bool:
    # A stop while the note is written leaves a folder without rows.
    path = layout.load_state(layer)
    return path_exists(spark, path) and bool(read_table(spark, path, "LOAD_TIME timestamp").take(1))


def _note_load(spark: SparkSession, layout: Layout, layer: str, load_time: dt.datetime) -> None:
    write_table(spark.range(1).select(F.lit(load_time).cast("timestamp").alias("LOAD_TIME")), layout.load_state(layer))


def replay_daily_updates(
    spark: SparkSession,
    layout: Layout,
    history: Delivery,
    feeds: DataFrame,
    load_time: dt.datetime,
    band: tuple[float, float] | None = None,
    window_days: int = FEED_WINDOW_DAYS,
    missed: Sequence[dt.date] = (),
) -> list[RunRecord]:
    """Apply every landed run in date order to the historical Silver, but for ``missed`` ones.

    Resumes after the last logged run, so a stopped replay can simply be
    started again; with the log complete it changes nothing. The volume band
    is computed once from the initial Silver and kept in the log, so a resumed
    replay checks with the same band. The run dates (one per day) are the only
    values gathered on the driver.
    """
    initial_load(spark, layout, history, load_time)
    finish_stopped_merge(spark, layout)
    last = read_run_log(spark, layout).agg(F.max(RUN_DATE)).first()[0]
    if band is None:
        band = volume_limits(spark, layout)
    records = []
    for row in run_dates(feeds).orderBy(RUN_DATE).collect():
        run_date = row[RUN_DATE]
        if run_date in missed or (last is not None and run_date <= last):
            continue
        records.append(daily_update_run(spark, layout, feeds, run_date, band, window_days))
    return records


# ---------------------------------------------------------------- what changed


def read_gold_revisions(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every Gold figure that a merge added, changed or removed. A run merged again adds rows again."""
    if not path_exists(spark, layout.gold_revisions):
        return spark.createDataFrame([], REVISION_DDL)
    revisions = read_table(spark, layout.gold_revisions, f"{REVISION_DDL}, MERGE string")
    return revisions.drop("MERGE")


def version_history(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every version of each flight that Silver has held, from Bronze and the run log.

    Bronze keeps the feeds as received, so versions need no storage of their own. Runs that
    failed their checks never reached Silver and are left out. Flights of dates that no merged
    feed holds have one version, their row in Silver. The other rows are moved once, by key.
    """
    merged = [r[RUN_DATE] for r in read_run_log(spark, layout).where("STATUS = 'SUCCEEDED'").select(RUN_DATE).collect()]
    silver = read_silver(spark, layout)
    only = silver.drop(*LINEAGE).columns
    unchanged = silver.select(*only, F.col(INGESTED_AT).alias("VALID_FROM"), F.lit(None).cast("timestamp").alias("VALID_TO"))
    if not merged:
        return unchanged
    feeds = prepare_flights(read_table(spark, layout.bronze_feeds).where(F.col(RUN_DATE).isin(merged)))
    # One value per flight date of the feeds.
    dates = [r[FLIGHT_DATE] for r in feeds.select(FLIGHT_DATE).distinct().collect()]
    initial = prepare_flights(read_table(spark, layout.bronze_flights)).where(F.col(FLIGHT_DATE).isin(dates))
    rows = initial.withColumn(RUN_DATE, F.lit(None).cast("date")).unionByName(feeds).repartition(*FLIGHT_KEY)
    versions = flight_versions(deduplicate(rows, scope=(RUN_DATE,)))
    return versions.unionByName(unchanged.where(~F.col(FLIGHT_DATE).isin(dates)))
