"""Mastering: one row per business key, with the losers quarantined.

Rows sharing a key are ranked by a total, deterministic order: the latest
ingestion first, then operated before cancelled, then the lowest origin, then
every remaining column ascending (NULLs first). Rank 1 is the Silver row; the
others are rejects with their rank and reason. The same ranking deduplicates
each daily feed before it is merged.

The upsert is a key anti-join plus a union: feed rows replace target rows with
the same key, every other target row stays, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.schema import DUPLICATE_REASON, FLIGHT_KEY, INGESTED_AT, REJECT_REASON, ROW_RANK

# Leading columns of the survivor order; the rest of the row breaks ties.
_LEADING_ORDER = (INGESTED_AT, "CANCELLED", "ORIGIN_AIRPORT")
# Number of a sorted row: its slice in the upper bits, its place there in the lower 33.
_ROW = "_ROW"
KEY_HASH = "_KEY_HASH"


def survivor_order(columns: Sequence[str], key: Sequence[str] = FLIGHT_KEY) -> list[Column]:
    """Sort expressions of the survivor order for a table with ``columns``.

    Latest ``INGESTED_AT`` first, then ``CANCELLED`` and ``ORIGIN_AIRPORT``
    ascending, then every other non-key column in table order; NULLs first
    throughout. Rows that tie on all of it are exact copies.
    """
    order = [F.col(INGESTED_AT).desc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in _LEADING_ORDER[1:] if c in columns]
    skip = set(key) | set(_LEADING_ORDER) | {ROW_RANK, REJECT_REASON}
    order += [F.col(c).asc_nulls_first() for c in columns if c not in skip]
    return order


def add_dedup_rank(
    df: DataFrame, key: Sequence[str] = FLIGHT_KEY, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``ROW_RANK``, 1..n within each key in survivor order.

    ``scope`` adds columns in front of the key (``RUN_DATE`` ranks each run's
    feed on its own). NULL key values group together.
    """
    window = Window.partitionBy(*scope, *key).orderBy(*survivor_order(df.columns, key))
    return df.withColumn(ROW_RANK, F.row_number().over(window).cast("int"))


def _null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in columns])


def number_rows(df: DataFrame, key: Sequence[str] = FLIGHT_KEY, scope: Sequence[str] = ()) -> DataFrame:
    """Sort rows by key and survivor order across all tasks and number them in ``_ROW``.

    One key may span several tasks, so no key is too large for one. Write the result
    before using it: only written rows keep their numbers. ``rank_numbered`` ranks them.
    """
    order = [F.col(c).asc_nulls_first() for c in (*scope, *key)] + survivor_order(df.columns, key)
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW, F.monotonically_increasing_id())
    )


def rank_numbered(rows: DataFrame, key: Sequence[str] = FLIGHT_KEY, scope: Sequence[str] = ()) -> DataFrame:
    """``add_dedup_rank`` over written rows of ``number_rows``, without moving ordinary rows.

    A key's rows stand next to each other in each slice (the rows one task sorted). The
    rank is the distance from the key's first row there, plus its rows in earlier
    slices. Only the key columns are aggregated; keys that occur once need no entry.
    """
    group = [*scope, *key]
    in_slice = F.shiftright(_ROW, 33)
    runs = rows.groupBy(*group, in_slice.alias("_slice")).agg(F.min(_ROW).alias("_first"), F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    repeated = (
        runs.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .withColumn("_all", F.sum("_size").over(whole))
        .where("_all > 1")
        .select(*(F.col(c).alias(f"_key_{c}") for c in group), "_slice", "_first", "_before")
    )
    on = _null_safe_on(rows, repeated, group, "_key_") & (in_slice == F.col("_slice"))
    rank = F.coalesce(F.col(_ROW) - F.col("_first") + F.col("_before") + 1, F.lit(1))
    columns = [c for c in rows.columns if c != _ROW]
    return rows.join(repeated, on, "left").select(*columns, rank.cast("int").alias(ROW_RANK))


def key_hash(key: Sequence[str] = FLIGHT_KEY, scope: Sequence[str] = ()) -> Column:
    """64-bit hash of a row's key. Equal keys have equal hashes; a rare other key may share one."""
    return F.xxhash64(*scope, *key)


def repeated_hashes(df: DataFrame, key: Sequence[str] = FLIGHT_KEY, scope: Sequence[str] = ()) -> DataFrame:
    """``KEY_HASH`` of every key that two or more rows hold. Only hashes are shuffled, not rows."""
    return df.groupBy(key_hash(key, scope).alias(KEY_HASH)).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(KEY_HASH)


def deduplicate(
    df: DataFrame, key: Sequence[str] = FLIGHT_KEY, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the first-ranked row of every key; exact copies collapse to one.

    Spark plans the rank-1 filter as a window group limit that also runs
    before the shuffle, so each task sends at most one row per key: a key
    with many rows does not load one task.
    """
    return add_dedup_rank(df, key, scope).where(F.col(ROW_RANK) == 1).drop(ROW_RANK)


def survivors(ranked: DataFrame) -> DataFrame:
    """Rank-1 rows of a ranked table, without the rank."""
    return ranked.where(F.col(ROW_RANK) == 1).drop(ROW_RANK)


def rejects(ranked: DataFrame) -> DataFrame:
    """Rows ranked 2 or more, with ``ROW_RANK`` and ``REJECT_REASON``."""
    return ranked.where(F.col(ROW_RANK) > 1).withColumn(
        REJECT_REASON, F.lit(DUPLICATE_REASON)
    )


def upsert_latest(target: DataFrame, feed: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Like ``upsert``, but a feed row replaces a target row only if it was ingested later.

    So feeds may be merged in any order. One window over each key decides; a key has two rows at most.
    """
    both = target.withColumn("_fed", F.lit(0)).unionByName(feed.withColumn("_fed", F.lit(1)))
    latest = Window.partitionBy(*key).orderBy(F.col(INGESTED_AT).desc_nulls_last(), "_fed")
    return both.withColumn("_place", F.row_number().over(latest)).where("_place = 1").select(*target.columns)


def upsert(target: DataFrame, feed: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Feed rows plus every target row whose key is not in the feed.

    The feed must already be prepared and deduplicated, with exactly the
    target's columns (``unionByName`` fails otherwise). Keys compare exactly:
    a NULL never matches. Columns keep the target's order.
    """
    kept = target.join(feed.select(*key), list(key), "left_anti").select(*target.columns)
    return kept.unionByName(feed)


def unmatched_keys(target: DataFrame, feed: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Keys of the target rows that ``upsert`` keeps."""
    return target.select(*key).join(feed.select(*key), list(key), "left_anti")


def rows_with_keys(df: DataFrame, keys: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Rows whose key is among ``keys``, NULLs equal. Every task gets all of ``keys``, so they must be few."""
    wanted = keys.select(*(F.col(c).alias(f"_key_{c}") for c in key))
    return df.join(F.broadcast(wanted), _null_safe_on(df, wanted, key, "_key_"), "left_semi")
