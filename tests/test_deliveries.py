"""Landing CSV deliveries: types by column name, quoted text, and checks before any write."""

import datetime as dt
import os

import pytest

from apron import jobs
from apron.operators.quality import CheckFailed
from apron.plans import refresh
from apron.plans.layout import Layout
from apron.schema import FLIGHT_COLUMNS

LOAD_TIME = dt.datetime(2025, 3, 28, tzinfo=dt.timezone.utc)
FLIGHT = dict.fromkeys((name for name, _ in FLIGHT_COLUMNS), "") | {
    "YEAR": "2025", "MONTH": "1", "DAY": "5", "AIRLINE": "AA", "FLIGHT_NUMBER": "7", "SCHEDULED_DEPARTURE": "0005", "CANCELLED": "0",
}


def deliver(folder, flights, airports='IATA_CODE,AIRPORT\nATL,x\n'):
    """Write a made-up delivery; flights are dicts of raw fields."""
    header = list(reversed(FLIGHT))
    lines = [header, *([f[c] for c in header if c in f] for f in flights)]
    texts = {"flight_history": "\n".join(",".join(line) for line in lines) + "\n", "carriers": "IATA_CODE,AIRLINE\nAA,Alpha \n", "airports": airports}
    for name, text in texts.items():
        if text is not None:
            with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as file:
                file.write(text)
    return [refresh.Delivery(f"{folder}/{name}.csv", "csv") for name in texts]


def test_types_follow_names_and_text_stays(spark, scratch_dir):
    quoted = '" a ""b"", c\n\r\nd é "'
    deliver(scratch_dir, [FLIGHT | {"TAIL_NUMBER": '""', "ORIGIN_AIRPORT": quoted}, FLIGHT | {"DEPARTURE_DELAY": "-12", "ORIGIN_AIRPORT": " x "}])
    landed = jobs.csv_delivery_load(spark, scratch_dir)
    assert [tuple(x) for x in landed.dtypes[:-2]] == list(FLIGHT_COLUMNS)
    first, second = sorted(landed.collect(), key=lambda r: r.DEPARTURE_DELAY is not None)
    assert (first.SCHEDULED_DEPARTURE, first.TAIL_NUMBER, first.ORIGIN_AIRPORT, first.DEPARTURE_DELAY) == (5, "", ' a "b", c\n\r\nd é ', None)
    assert (second.TAIL_NUMBER, second.ORIGIN_AIRPORT, second.DEPARTURE_DELAY) == (None, " x ", -12)
    assert first.SOURCE == f"{scratch_dir}/flight_history.csv"


def test_airports_keep_line_breaks_and_numbers(spark, scratch_dir):
    text = 'LATITUDE,IATA_CODE,AIRPORT,extra\n-33.5,SYD,"Kingsford\nSmith",1\n"",ATL,"",\n'
    deliveries = deliver(scratch_dir, [FLIGHT], text)
    layout = Layout(f"{scratch_dir}/layers")
    assert refresh.land_deliveries(spark, layout, *deliveries, LOAD_TIME) == {"FLIGHTS": 1, "CARRIERS": 1, "AIRPORTS": 2}
    found = spark.read.parquet(layout.bronze_airports).drop("INGESTED_AT", "SOURCE")
    assert sorted(map(tuple, found.collect())) == [("ATL", "", None, None), ("SYD", "Kingsford\nSmith", -33.5, "1")]
    assert found.columns == ["IATA_CODE", "AIRPORT", "LATITUDE", "extra"]


def test_incomplete_delivery_writes_nothing(spark, scratch_dir):
    layout = Layout(f"{scratch_dir}/layers")
    missing = deliver(scratch_dir, [FLIGHT], None)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.land_deliveries(spark, layout, *missing, LOAD_TIME)
    complete = deliver(scratch_dir, [FLIGHT])
    with open(f"{scratch_dir}/flight_history.csv", "w") as file:
        file.write("YEAR,MONTH\n2025,1\n")
    with pytest.raises(CheckFailed, match="AIRLINE"):
        refresh.land_deliveries(spark, layout, *complete, LOAD_TIME)
    assert not os.path.exists(layout.root)
