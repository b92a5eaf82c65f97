"""Profiling reports over the raw flight extract.

Volume per day, status mix, missing times and duplicate business keys. Every
report is an aggregation (partially aggregated before its shuffle) or a semi
join against aggregated keys, so hot keys and hot days cost one row per task
before the exchange, and nothing but the small report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.functions import flight_date, is_blank
from apron.operators.prepare import fill_tail
from apron.schema import FLIGHT_DATE, FLIGHT_KEY, LINEAGE

_STATUS = ("CANCELLED", "DIVERTED")


def rows_per_day(df: DataFrame) -> DataFrame:
    """``FLIGHT_DATE``, ``ROW_COUNT`` for every date that has rows."""
    return df.groupBy(flight_date().alias(FLIGHT_DATE)).agg(
        F.count(F.lit(1)).cast("bigint").alias("ROW_COUNT")
    )


def daily_volume_summary(per_day: DataFrame) -> DataFrame:
    """First and last day, and the least, mean and greatest rows per day."""
    return per_day.agg(
        F.min(FLIGHT_DATE).alias("FIRST_DAY"),
        F.max(FLIGHT_DATE).alias("LAST_DAY"),
        F.min("ROW_COUNT").cast("bigint").alias("MIN_ROWS"),
        F.avg("ROW_COUNT").cast("double").alias("AVG_ROWS"),
        F.max("ROW_COUNT").cast("bigint").alias("MAX_ROWS"),
    )


def status_breakdown(df: DataFrame) -> DataFrame:
    """Rows per (CANCELLED, DIVERTED), for all rows and for blank-tail rows.

    One aggregation produces both scopes; a NULL flag forms its own group.
    """
    counts = df.groupBy(*_STATUS).agg(
        F.count(F.lit(1)).cast("bigint").alias("ALL"),
        F.count_if(is_blank("TAIL_NUMBER")).cast("bigint").alias("BLANK_TAIL"),
    )
    stacked = counts.selectExpr(
        *_STATUS, "stack(2, 'ALL', `ALL`, 'BLANK_TAIL', BLANK_TAIL) AS (SCOPE, ROW_COUNT)"
    )
    return stacked.where(F.col("ROW_COUNT") > 0).select("SCOPE", *_STATUS, "ROW_COUNT")


def missing_times_by_status(df: DataFrame) -> DataFrame:
    """Per (CANCELLED, DIVERTED): rows and rows lacking each recorded time."""
    return df.groupBy(*_STATUS).agg(
        F.count(F.lit(1)).cast("bigint").alias("ROW_COUNT"),
        F.count_if(F.col("DEPARTURE_TIME").isNull()).cast("bigint").alias("NULL_DEPARTURE"),
        F.count_if(F.col("ARRIVAL_TIME").isNull()).cast("bigint").alias("NULL_ARRIVAL"),
        F.count_if(F.col("ELAPSED_TIME").isNull()).cast("bigint").alias("NULL_ELAPSED"),
    )


def with_filled_key(df: DataFrame) -> DataFrame:
    """Raw rows with a NULL tail read as ``'UNKNOWN'``, lineage columns dropped."""
    columns = [c for c in df.columns if c not in LINEAGE]
    return df.select(
        *(fill_tail().alias(c) if c == "TAIL_NUMBER" else F.col(c) for c in columns)
    )


def duplicate_business_keys(df: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Keys held by two or more rows, with ``ROW_COUNT``."""
    return (
        with_filled_key(df)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("ROW_COUNT"))
        .where(F.col("ROW_COUNT") > 1)
    )


def duplicate_key_rows(df: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Every raw row whose key repeats, without lineage; repeats stay repeated.

    A semi join against the aggregated repeated keys: adaptive execution can
    split a skewed key on the row side, and the key side is only the keys.
    """
    rows = with_filled_key(df)
    keys = duplicate_business_keys(df, key).select(*key)
    return rows.join(keys, list(key), "left_semi").select(*rows.columns)


def duplicate_rows_sample(dup_rows: DataFrame, n: int = 50, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """First ``n`` duplicate rows by key then every other column, NULLs first.

    Planned as a top-k (each task keeps its own best ``n``), never a full sort.
    """
    order = list(key) + [c for c in dup_rows.columns if c not in key]
    return dup_rows.orderBy(*(F.col(c).asc_nulls_first() for c in order)).limit(n)


def duplicate_kind_counts(dup_rows: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Exact copies against conflicting records among repeated keys.

    Distinct rows are counted by grouping on every column first (copies of
    one row collapse map-side), then per key.
    """
    distinct_rows = dup_rows.groupBy(*dup_rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("DUPLICATE_KEYS"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("DUPLICATE_ROWS"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("DISTINCT_ROWS"),
        F.count_if(F.col("_distinct") == 1).cast("bigint").alias("EXACT_KEYS"),
        F.count_if(F.col("_distinct") > 1).cast("bigint").alias("CONFLICTING_KEYS"),
    )


def approx_daily_key_profile(
    df: DataFrame, key: Sequence[str] = FLIGHT_KEY, rsd: float = 0.01
) -> DataFrame:
    """Per date: exact rows and a HyperLogLog++ estimate of distinct keys.

    ``rsd`` 0.01 keeps every estimate well within 5% of the exact count while
    each task only ships a fixed-size sketch per date.
    """
    key_hash = F.xxhash64(*(fill_tail().alias(c) if c == "TAIL_NUMBER" else F.col(c) for c in key))
    return df.groupBy(flight_date().alias(FLIGHT_DATE)).agg(
        F.count(F.lit(1)).cast("bigint").alias("ROWS"),
        F.approx_count_distinct(key_hash, rsd).cast("double").alias("APPROX_DISTINCT_KEYS"),
    )


def source_profile_summary(df: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """One-row profile: volume per day, blank tails and duplicate business keys.

    Rows and blank tails per date feed the volume figures; the duplicate
    figures are scalar subqueries over the same table. Keys are counted on the
    key columns alone (partially aggregated), and only the rows of repeated
    keys - found by a semi join - are grouped on every column to count the
    distinct ones, so the wide shuffle covers the duplicates, not the table.
    """
    per_day = df.groupBy(flight_date().alias(FLIGHT_DATE)).agg(
        F.count(F.lit(1)).alias("ROW_COUNT"), F.count_if(is_blank("TAIL_NUMBER")).alias("_blank")
    )
    volume = per_day.agg(
        F.coalesce(F.sum("_blank"), F.lit(0)).cast("bigint").alias("BLANK_TAIL_ROWS"),
        F.coalesce(F.sum("ROW_COUNT"), F.lit(0)).cast("bigint").alias("ROWS"),
        F.count(F.lit(1)).cast("bigint").alias("DISTINCT_DAYS"),
        F.min(FLIGHT_DATE).alias("FIRST_DAY"),
        F.max(FLIGHT_DATE).alias("LAST_DAY"),
        F.min("ROW_COUNT").cast("bigint").alias("MIN_ROWS"),
        F.avg("ROW_COUNT").cast("double").alias("AVG_ROWS"),
        F.max("ROW_COUNT").cast("bigint").alias("MAX_ROWS"),
    )
    raw_columns = [c for c in df.columns if c not in LINEAGE]
    filled = [f"_key_{c}" for c in key]
    keyed = df.select(
        *raw_columns,
        *((fill_tail() if c == "TAIL_NUMBER" else F.col(c)).alias(f"_key_{c}") for c in key),
    )
    repeated = (
        keyed.groupBy(*filled).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    )
    key_stats = repeated.agg(
        F.struct(
            F.count(F.lit(1)).cast("bigint").alias("keys"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    ).scalar()
    distinct_rows = (
        keyed.join(repeated.select(*filled), filled, "left_semi")
        .select(*raw_columns)
        .distinct()
        .agg(F.count(F.lit(1)).cast("bigint"))
        .scalar()
    )
    return volume.select(
        "ROWS",
        "DISTINCT_DAYS",
        "FIRST_DAY",
        "LAST_DAY",
        "MIN_ROWS",
        "AVG_ROWS",
        "MAX_ROWS",
        "BLANK_TAIL_ROWS",
        key_stats.getField("keys").alias("DUPLICATE_KEYS"),
        key_stats.getField("rows").alias("DUPLICATE_KEY_ROWS"),
        distinct_rows.alias("DISTINCT_DUPLICATE_ROWS"),
    )


def unknown_code_counts(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes used by flights but missing from the lookup lists.

    One row per (``CODE_KIND``, ``CODE``): ``ROWS`` using it and the first and
    last ``FLIGHT_DATE`` it appears on. The codes are aggregated first
    (partial aggregation before the shuffle), so the anti join against the
    lookups only sees one row per distinct code.
    """
    kinds = ("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    pairs = F.explode(
        F.array(*(F.struct(F.lit(k).alias("CODE_KIND"), F.col(k).cast("string").alias("CODE")) for k in kinds))
    )
    used = (
        flights.select(flight_date().alias(FLIGHT_DATE), pairs.alias("_code"))
        .select(FLIGHT_DATE, "_code.CODE_KIND", "_code.CODE")
        .where(F.col("CODE").isNotNull())
        .groupBy("CODE_KIND", "CODE")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("ROWS"),
            F.min(FLIGHT_DATE).alias("FIRST_DATE"),
            F.max(FLIGHT_DATE).alias("LAST_DATE"),
        )
    )
    known = carriers.select(F.lit("AIRLINE").alias("CODE_KIND"), F.col("IATA_CODE").alias("CODE"))
    for kind in kinds[1:]:
        known = known.unionByName(
            airports.select(F.lit(kind).alias("CODE_KIND"), F.col("IATA_CODE").alias("CODE"))
        )
    return used.join(known, ["CODE_KIND", "CODE"], "left_anti")
