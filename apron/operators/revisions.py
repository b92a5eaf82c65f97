"""What changed when: versions of flights, restated Gold figures, and how long corrections keep coming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.schema import CORRECTION_WINDOW_DAYS, FEED_WINDOW_DAYS, FLIGHT_DATE, FLIGHT_KEY, INGESTED_AT, LINEAGE, RUN_DATE

GOLD_MEASURES = ("AVAILABILITY", "NIGHT_AVAILABILITY")


def _values(df: DataFrame) -> Column:
    """Everything a flight row says, without its key, lineage and run."""
    return F.struct(*[c for c in df.columns if c not in (*FLIGHT_KEY, *LINEAGE, RUN_DATE)])


def flight_versions(rows: DataFrame) -> DataFrame:
    """One row per version of each flight, with ``VALID_FROM`` and ``VALID_TO`` (NULL for the current one).

    ``rows`` holds at most one row per key and ``RUN_DATE``; the initial load has no run date and
    comes first. A row that says the same as the one before it continues that version. A
    value that returns later is a new version.
    """
    by_run = Window.partitionBy(*FLIGHT_KEY).orderBy(F.col(RUN_DATE).asc_nulls_first())
    marked = rows.withColumn("_values", _values(rows))
    # The first row has no predecessor; its count tells this from a row of NULLs.
    first = F.row_number().over(by_run) == 1
    starts = marked.withColumn("_new", first | ~F.col("_values").eqNullSafe(F.lag("_values").over(by_run))).where("_new")
    columns = [c for c in rows.columns if c not in (*LINEAGE, RUN_DATE)]
    return starts.select(
        *columns, F.col(INGESTED_AT).alias("VALID_FROM"), F.lead(INGESTED_AT).over(by_run).alias("VALID_TO")
    )


def gold_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of Gold that appear, disappear or differ in a measure between two states of it."""
    key = [FLIGHT_DATE, "AIRLINE"]
    before = old.select(*key, *(F.col(c).alias(f"OLD_{c}") for c in GOLD_MEASURES), F.lit(True).alias("_old"))
    after = new.select(*key, *(F.col(c).alias(f"NEW_{c}") for c in GOLD_MEASURES), F.lit(True).alias("_new"))
    same = reduce(Column.__and__, [F.col(f"OLD_{c}").eqNullSafe(F.col(f"NEW_{c}")) for c in GOLD_MEASURES])
    change = F.when(F.col("_old").isNull(), "ADDED").when(F.col("_new").isNull(), "REMOVED").when(~same, "CHANGED")
    measures = [f"{state}_{c}" for c in GOLD_MEASURES for state in ("OLD", "NEW")]
    return before.join(after, key, "full").withColumn("CHANGE", change).where("CHANGE IS NOT NULL").select(*key, "CHANGE", *measures)


def correction_age_profile(feeds: DataFrame) -> DataFrame:
    """Per age of a flight in days: how many flights a feed changes, adds or drops against the feed before it.

    ``feeds`` holds prepared rows of every run, one per ``RUN_DATE`` and key. Two feeds are compared
    on the flight dates that both hold. Neighbouring feeds meet in one window over each key,
    so no feed is joined with another.
    """
    # One row per run and flight date, and one per run: bounded by the calendar.
    dates = feeds.select(RUN_DATE, FLIGHT_DATE).distinct()
    runs = dates.select(RUN_DATE).distinct()
    # The runs are numbered in one small task.
    order = Window.orderBy(RUN_DATE)
    runs = runs.select(RUN_DATE, F.lag(RUN_DATE).over(order).alias("_before"), F.lead(RUN_DATE).over(order).alias("_after"))
    dated = dates.join(runs, RUN_DATE)
    for side in ("_before", "_after"):
        held = dates.select(F.col(RUN_DATE).alias(side), FLIGHT_DATE, F.lit(True).alias(f"{side}_held"))
        dated = dated.join(held, [side, FLIGHT_DATE], "left")
    compared = dated.selectExpr(
        RUN_DATE, FLIGHT_DATE, "if(_before_held, _before, NULL) AS _before", "if(_after_held, _after, NULL) AS _after"
    )
    flights = feeds.select(*FLIGHT_KEY, RUN_DATE, FLIGHT_DATE, _values(feeds).alias("_values")).join(compared, [RUN_DATE, FLIGHT_DATE])
    by_run = Window.partitionBy(*FLIGHT_KEY).orderBy(RUN_DATE)
    in_both = F.lag(RUN_DATE).over(by_run).eqNullSafe(F.col("_before"))
    kept = F.lead(RUN_DATE).over(by_run).eqNullSafe(F.col("_after"))
    seen = flights.select(
        RUN_DATE, FLIGHT_DATE, "_before", "_after",
        in_both.alias("_both"),
        (~F.col("_values").eqNullSafe(F.lag("_values").over(by_run))).alias("_differs"),
        kept.alias("_kept"),
    )
    per_date = seen.groupBy(RUN_DATE, FLIGHT_DATE, "_before", "_after").agg(
        F.count_if("_both").alias("both"),
        F.count_if(F.col("_both") & F.col("_differs")).alias("changed"),
        F.count_if(~F.col("_both")).alias("added"),
        F.count_if(~F.col("_kept")).alias("dropped"),
    )
    # What a feed drops is counted at the age that its flights have in the next feed.
    against_last = per_date.where("_before IS NOT NULL").selectExpr(f"datediff({RUN_DATE}, {FLIGHT_DATE}) AS AGE_DAYS", "both", "changed", "added", "0L AS dropped")
    against_next = per_date.where("_after IS NOT NULL").selectExpr(f"datediff(_after, {FLIGHT_DATE}) AS AGE_DAYS", "0L AS both", "0L AS changed", "0L AS added", "dropped")
    return against_last.unionByName(against_next).groupBy("AGE_DAYS").agg(
        F.sum("both").alias("COMPARED_FLIGHTS"),
        F.sum("changed").alias("CHANGED_FLIGHTS"),
        F.sum("added").alias("ADDED_FLIGHTS"),
        F.sum("dropped").alias("DROPPED_FLIGHTS"),
    )


def correction_coverage(
    silver: DataFrame,
    run_log: DataFrame,
    extract_day,
    correction_days: int = CORRECTION_WINDOW_DAYS,
    feed_days: int = FEED_WINDOW_DAYS,
) -> DataFrame:
    """Per flight date of Silver: ``LAST_MERGED_RUN``, and whether its corrections are ``FINAL``, ``OPEN`` or ``LOST``.

    A date is final once a run merged that is late enough to hold its last corrections, or if the
    initial extract was. It is open while a feed can still bring them, and lost after that.
    """
    dates = silver.select(FLIGHT_DATE).distinct()
    last_run = run_log.agg(F.max(RUN_DATE)).scalar()
    # Each merged run lists the few dates that its feed holds, so dates and runs join on equality.
    merged = run_log.where("STATUS = 'SUCCEEDED'").select(
        RUN_DATE, F.explode(F.sequence(F.date_sub(RUN_DATE, feed_days), F.date_sub(RUN_DATE, 1))).alias(FLIGHT_DATE)
    )
    latest = merged.groupBy(FLIGHT_DATE).agg(F.max(RUN_DATE).alias("LAST_MERGED_RUN"))
    corrected = F.date_add(FLIGHT_DATE, correction_days)
    final = (F.lit(extract_day) >= corrected) | F.coalesce(F.col("LAST_MERGED_RUN") >= corrected, F.lit(False))
    open_ = F.coalesce(last_run < F.date_add(FLIGHT_DATE, feed_days), F.lit(True))
    state = F.when(final, "FINAL").when(open_, "OPEN").otherwise("LOST")
    return dates.join(latest, FLIGHT_DATE, "left").select(FLIGHT_DATE, "LAST_MERGED_RUN", state.alias("STATE"))
