"""Daily feed files as a stream: landing them exactly once, and merging each run.

Feed files arrive in a landing folder. ``feed_landing_stream`` appends every
arriving file to the Bronze feed table through Spark's file sink, whose commit
log makes the append exactly-once across restarts. ``feed_merge_stream``
records each micro-batch of arrivals idempotently (keyed by batch id) and hands
every complete run to the daily update: a run is complete once a file of a
later run date has arrived, or when the stream has drained the folder. The run
log decides what has been merged: a restart resumes after the last logged run, and
a run whose files arrive late is merged again from all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.plans import daily
from apron.plans.layout import Layout
from apron.plans.refresh import Delivery, read_silver
from apron.plans.storage import is_folder, path_exists
from apron.schema import FEED_FILE, RUN_DATE, feed_ddl, flight_ddl
from apron.sources.feeds import land_feed_rows, with_run_date
from apron.sources.files import read_table

BATCH_ID = "BATCH_ID"


def _feed_stream(spark: SparkSession, landing_dir: str, file_pattern: str) -> DataFrame:
    """Feed files landing in ``landing_dir`` as a stream, oldest first.

    The schema is declared, never inferred; ``file_pattern`` selects the feed
    files among whatever else lands in the folder, one per micro-batch. Where it names
    a table that is itself a folder, its part files are the stream. They hold rows of any
    run, so all that have arrived form one micro-batch.
    """
    files = spark.readStream.schema(feed_ddl()).option("latestFirst", False)
    table = f"{landing_dir.rstrip('/')}/{file_pattern}"
    if "*" not in file_pattern and is_folder(spark, table):
        return files.option("pathGlobFilter", "*.parquet").parquet(table)
    return files.option("pathGlobFilter", file_pattern).option("maxFilesPerTrigger", 1).parquet(landing_dir)


def feed_landing_stream(
    spark: SparkSession, landing_dir: str, layout: Layout, file_pattern: str = "*.parquet"
) -> DataFrame:
    """Land every arrived feed file in the streaming Bronze feed table; return it.

    Runs until the landing folder is drained (``availableNow``), so it can be
    scheduled like a batch job; progress lives in the layout's checkpoint
    folder, so a restart neither loses nor repeats a file.
    """
    target = f"{layout.bronze_feeds}_stream"
    query = (
        land_feed_rows(_feed_stream(spark, landing_dir, file_pattern))
        .writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("feed_landing"))
        .partitionBy(RUN_DATE)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return read_table(spark, target, f"{flight_ddl()}, INGESTED_AT timestamp, SOURCE string, {RUN_DATE} date").drop(RUN_DATE)


def _arrivals_path(layout: Layout) -> str:
    return f"{layout.root.rstrip('/')}/state/feed_arrivals"


def _run_pending(spark: SparkSession, layout: Layout, band: tuple[float, float], include_last: bool) -> None:
    """Merge run dates that are due, oldest first; the newest only when complete.

    Due are dates not logged yet or with files their log row lacks, and every date
    after them, so that newer corrections end up on top again. Only names of dates
    and files are gathered.
    """
    if not path_exists(spark, _arrivals_path(layout)):
        return
    arrivals = read_table(spark, _arrivals_path(layout))
    found = arrivals.groupBy(RUN_DATE).agg(F.collect_set(FEED_FILE).alias("files")).collect()
    files = {r[RUN_DATE]: set(r["files"]) for r in found}
    logged = {r[RUN_DATE]: r["FEED_FILES"] for r in daily.read_run_log(spark, layout).collect()}
    dates = sorted(files)
    first = next((d for d in dates if d not in logged or files[d] - set(logged[d])), None)
    due = [d for d in dates if first is not None and d >= first]
    for run_date in due:
        if logged.get(run_date):
            # Without files, its log row shows that the run is due again, also after a stop.
            daily.write_run_log(spark, layout, daily.RunRecord(run_date, failed_checks=["REOPENED"]), band)
    for run_date in due:
        if include_last or run_date < dates[-1]:
            feeds = arrivals.where(F.col(RUN_DATE) == F.lit(run_date)).drop(BATCH_ID, RUN_DATE)
            daily.daily_update_run(spark, layout, feeds, run_date, band)


def feed_merge_stream(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    history: Delivery,
    load_time: dt.datetime,
    band: tuple[float, float] | None = None,
    file_pattern: str = "*.parquet",
) -> DataFrame:
    """Keep Silver current from the stream of feed files; return Silver when drained.

    Starts from the historical Silver (built if absent). The volume band is
    computed once from that initial Silver, or taken from the run log on a
    restart, exactly as the batch replay does, so both reach the same Silver.
    """
    daily.initial_load(spark, layout, history, load_time)
    daily.finish_stopped_merge(spark, layout)
    if band is None:
        band = daily.volume_limits(spark, layout)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        arrivals = with_run_date(batch).withColumn(BATCH_ID, F.lit(batch_id))
        (
            arrivals.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_ID)
            .parquet(_arrivals_path(layout))
        )
        _run_pending(spark, layout, band, include_last=False)

    query = (
        _feed_stream(spark, landing_dir, file_pattern)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", layout.checkpoint("feed_merge"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _run_pending(spark, layout, band, include_last=True)
    return read_silver(spark, layout)
