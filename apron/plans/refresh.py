"""Full refresh: raw files to Bronze, Silver and Gold, in order.

Each step reads only what the step before wrote, checks its input before
writing, and replaces its own output, so running the refresh again with the
same inputs rebuilds the same tables. A failed check stops the run before the
failing step writes; layers already written stay.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.operators.intervals import ground_time
from apron.operators.mastering import KEY_HASH, key_hash, number_rows, rank_numbered, rejects, repeated_hashes, survivors
from apron.operators.prepare import prepare_flights
from apron.operators.quality import enforce_key_gate, require_columns
from apron.plans.layout import Layout
from apron.plans.storage import drop_staging
from apron.schema import FLIGHT_DATE, REQUIRED_FLIGHT_COLUMNS, ROW_RANK
from apron.sources.files import (
    export_csv,
    read_delivered,
    read_table,
    stamp_lineage,
    write_table,
)

GOLD_DDL = "FLIGHT_DATE date, AIRLINE string, AVAILABILITY bigint, NIGHT_AVAILABILITY bigint"
GOLD_COLUMNS = ["FLIGHT_DATE", "AIRLINE", "AVAILABILITY", "NIGHT_AVAILABILITY"]
GOLD_ORDER = ["FLIGHT_DATE", "AIRLINE"]
#: Most keys that are sent to every task; about 100 MB there.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class Delivery:
    """One delivered file: where it is, its format and the path recorded as lineage."""

    path: str
    file_format: str = "parquet"
    source: str | None = None

    @property
    def lineage(self) -> str:
        return self.source if self.source is not None else self.path


def bronze_rows(spark: SparkSession, delivery: Delivery, load_time: dt.datetime) -> DataFrame:
    """The delivered rows as Bronze holds them: unchanged, plus lineage."""
    return stamp_lineage(
        read_delivered(spark, delivery.path, delivery.file_format), load_time, delivery.lineage
    )


def land_bronze(
    spark: SparkSession,
    delivery: Delivery,
    target: str,
    load_time: dt.datetime,
    required: tuple[str, ...] = (),
) -> int:
    """Land one delivered file in Bronze and return its row count.

    ``required`` columns are checked on the schema before anything is written.
    The count is taken from the written Parquet footers, not a second scan
    of the delivered file.
    """
    rows = bronze_rows(spark, delivery, load_time)
    require_columns(rows, required)
    write_table(rows, target)
    return written_rows(spark, target)


def land_deliveries(
    spark: SparkSession,
    layout: Layout,
    flights: Delivery,
    carriers: Delivery,
    airports: Delivery,
    load_time: dt.datetime,
) -> dict[str, int]:
    """Land all three delivered files in Bronze, replacing earlier copies; returns the rows of each.

    A missing file or required flight column fails before anything is written.
    """
    targets = {"FLIGHTS": layout.bronze_flights, "CARRIERS": layout.bronze_carriers, "AIRPORTS": layout.bronze_airports}
    rows = [bronze_rows(spark, delivery, load_time) for delivery in (flights, carriers, airports)]
    require_columns(rows[0], REQUIRED_FLIGHT_COLUMNS)
    for delivered, target in zip(rows, targets.values()):
        write_table(delivered, target)
    return {name: written_rows(spark, target) for name, target in targets.items()}


def written_rows(spark: SparkSession, path: str) -> int:
    """Rows of a table just written; Parquet answers from its file footers."""
    return int(read_table(spark, path).count())


def master_flights(
    spark: SparkSession, flights: DataFrame, staging: str, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Prepared flights ranked within their business key (``ROW_RANK``), with files in ``staging``.

    Most keys occur once. Their rows rank first without being moved. Only rows of
    repeated keys are sorted by key across all tasks, ranked and staged. Where too many keys
    repeat to send their hashes to every task, all rows are sorted. ``flights`` is read again
    by each use of the result, so it must not change before the last one.
    """
    prepared = prepare_flights(flights)
    write_table(repeated_hashes(prepared, scope=scope), f"{staging}/hashes")
    hashes = read_table(spark, f"{staging}/hashes", f"{KEY_HASH} bigint")
    repeated = hashes.count()
    first = prepared.withColumn(ROW_RANK, F.lit(1))
    if repeated == 0:
        return first
    few = repeated <= MAX_BROADCAST_KEYS
    hashed = prepared.withColumn(KEY_HASH, key_hash(scope=scope))
    shared = hashed.join(F.broadcast(hashes), KEY_HASH, "left_semi").drop(KEY_HASH) if few else prepared
    write_table(number_rows(shared, scope=scope), f"{staging}/sorted")
    write_table(rank_numbered(read_table(spark, f"{staging}/sorted"), scope=scope), f"{staging}/ranked")
    ranked = read_table(spark, f"{staging}/ranked")
    if not few:
        return ranked
    alone = hashed.join(F.broadcast(hashes), KEY_HASH, "left_anti").select(*first.columns[:-1], F.lit(1).alias(ROW_RANK))
    return alone.unionByName(ranked)


def load_silver(spark: SparkSession, layout: Layout) -> dict[str, int]:
    """Bronze flights to Silver (one row per key) and rejects (the rest).

    Rows of repeated keys are ranked once and staged in the layout; the key gate, the
    Silver write and the rejects write read them back. All other rows go from Bronze
    to Silver without a shuffle. The gate runs on the staged survivors before either table
    is written. Rejects are written on every run, even when empty, and before
    Silver, whose presence marks the load as done.
    """
    bronze = read_table(spark, layout.bronze_flights)
    require_columns(bronze, REQUIRED_FLIGHT_COLUMNS)
    staging = layout.staging("silver")
    try:
        ranked = master_flights(spark, bronze, staging)
        report = enforce_key_gate(survivors(ranked))
        write_table(rejects(ranked), layout.rejects)
        write_table(survivors(ranked), layout.silver, partition_by=FLIGHT_DATE)
    finally:
        drop_staging(spark, staging)
    return {"SILVER": int(report["ROWS"]), "REJECTED": written_rows(spark, layout.rejects)}


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver with its columns in table order (the date partition last but three)."""
    silver = read_table(spark, layout.silver)
    minutes = ["SCHEDULED_DEPARTURE_MINUTE", "DEPARTURE_MINUTE", "ARRIVAL_MINUTE"]
    head = [c for c in silver.columns if c not in (FLIGHT_DATE, *minutes)]
    return silver.select(*head, FLIGHT_DATE, *minutes)


def read_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    """Gold in its declared column order; an empty Gold folder reads as no rows."""
    return read_table(spark, layout.gold, GOLD_DDL).select(*GOLD_COLUMNS)


def build_gold(spark: SparkSession, layout: Layout, export: bool = True) -> int:
    """Silver to Gold, partitioned by date, plus the ordered CSV export."""
    gold = ground_time(read_silver(spark, layout))
    write_table(
        gold,
        layout.gold,
        partition_by=FLIGHT_DATE,
        rebalance=True,
    )
    if export:
        export_csv(read_gold(spark, layout), layout.gold_csv, GOLD_ORDER)
    return int(read_gold(spark, layout).count())


def full_refresh(
    spark: SparkSession,
    layout: Layout,
    flights: Delivery,
    carriers: Delivery,
    airports: Delivery,
    load_time: dt.datetime,
) -> dict[str, int]:
    """Rebuild every layer from the delivered files; returns rows per layer."""
    counts = {"BRONZE": land_deliveries(spark, layout, flights, carriers, airports, load_time)["FLIGHTS"]}
    counts.update(load_silver(spark, layout))
    counts["GOLD"] = build_gold(spark, layout)
    return counts


def layer_row_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """``LAYER``, ``ROWS`` for Bronze, Silver, rejects, used flights and Gold.

    Counted from the written tables, so it reconciles what is on disk.
    """
    silver = read_table(spark, layout.silver)
    used = silver.where(F.col("DEPARTURE_DELAY").isNotNull() & F.col("ELAPSED_TIME").isNotNull())
    parts = [
        ("BRONZE", read_table(spark, layout.bronze_flights)),
        ("SILVER", silver),
        ("REJECTED", read_table(spark, layout.rejects)),
        ("USED", used),
        ("GOLD", read_gold(spark, layout)),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("ROWS")).select(F.lit(name).alias("LAYER"), "ROWS")
        for name, df in parts
    ]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def reconcile_layers(spark: SparkSession, layout: Layout) -> DataFrame:
    """Per flight date: Bronze rows against Silver plus rejected rows.

    Three per-date aggregations over the written tables, joined on the date
    (one row per date on each side).
    """
    bronze = prepare_flights(read_table(spark, layout.bronze_flights)).groupBy(FLIGHT_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("BRONZE_ROWS")
    )
    silver = read_table(spark, layout.silver).groupBy(FLIGHT_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("SILVER_ROWS")
    )
    rejected = read_table(spark, layout.rejects).groupBy(FLIGHT_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("REJECTED_ROWS")
    )
    joined = bronze.join(silver, FLIGHT_DATE, "left").join(rejected, FLIGHT_DATE, "left")
    return joined.select(
        FLIGHT_DATE,
        "BRONZE_ROWS",
        F.coalesce("SILVER_ROWS", F.lit(0)).cast("bigint").alias("SILVER_ROWS"),
        F.coalesce("REJECTED_ROWS", F.lit(0)).cast("bigint").alias("REJECTED_ROWS"),
    ).withColumn("BALANCED", F.col("SILVER_ROWS") + F.col("REJECTED_ROWS") == F.col("BRONZE_ROWS"))
