"""Physical-plan properties: no Python UDFs, pruned scans, one shuffle to rank."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from apron.operators.intervals import ground_time
from apron.plans import refresh
from apron.plans.layout import Layout

LOAD_TIME = dt.datetime(2025, 3, 28, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def layout(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    root = spark.conf.get("spark.checkpoint.dir")
    layout = Layout(f"{root}/tests/plans-{uuid.uuid4().hex}")
    refresh.land_bronze(spark, refresh.Delivery(f"{small}/flight_history.parquet"), layout.bronze_flights, LOAD_TIME)
    refresh.load_silver(spark, layout)
    return layout


def test_gold_plan_prunes_columns_and_uses_no_python(spark, layout):
    plan = _plan(ground_time(refresh.read_silver(spark, layout)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(DEPARTURE_DELAY)" in plan and "IsNotNull(ELAPSED_TIME)" in plan
    assert "ORIGIN_AIRPORT" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


def test_gold_collects_no_lists_of_airlines(spark, layout):
    assert "collect_list" not in _plan(ground_time(refresh.read_silver(spark, layout)))


def test_merge_target_read_is_partition_pruned(spark, layout):
    dates = [dt.date(2025, 3, 20), dt.date(2025, 3, 21)]
    target = refresh.read_silver(spark, layout).where(F.col("FLIGHT_DATE").isin(*dates))
    plan = target._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "FLIGHT_DATE" in partition_filters and "2025-03-20" in partition_filters


def test_mastering_moves_whole_rows_once(spark, data_dir, scratch_dir):
    small = os.path.join(data_dir, "sf0.001")
    bronze = refresh.bronze_rows(spark, refresh.Delivery(f"{small}/flight_history.parquet"), LOAD_TIME)
    ranked = refresh.master_flights(spark, bronze, f"{scratch_dir}/ranked")
    ranked.collect()
    final = _plan(ranked).split("== Initial Plan ==")[0]
    # The sort before staging moved the rows; ranking exchanges key columns only.
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final
