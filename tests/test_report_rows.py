"""Reports over a few made-up readings, with the expected rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from airlytics import schema as S
from airlytics.functions.calendar import parse_timestamp
from airlytics.plans import  run_reports


@pytest.fixture
def new_york(spark):
    """A session whose clocks jump from 02:00 to 03:00 on 2024-03-10."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def folder(spark, path, readings):
    """A folder with air_readings (and two stations) made up for the test."""
    names = S.AIR_READINGS.fieldNames()
    rows = [tuple({"pm25": 1.0, "pm10": 1.0, "no2": 1.0, "so2": 1.0, "o3": 1.0, "co": 0.1,
                   "temp": 0.1, "rh": 50.0, "wind": 1.0, "rain": 0.0, "station_id": 1, **r}[n]
                  for n in names) for r in readings]
    spark.createDataFrame(rows, S.AIR_READINGS).write.parquet(f"{path}/air_readings.parquet")
    station = {"station_id": 1, "station_code": "ST0001", "name": "a", "zone": "North",
               "latitude": 0.0, "longitude": 0.0}
    kinds = S.TABLES["stations"]
    spark.createDataFrame([tuple(station.get(n) for n in kinds.fieldNames())],
                          kinds).write.parquet(f"{path}/stations.parquet")
    return str(path)


def reading(number, hour, arrived, **more):
    return {"reading_id": number, "sensor_id": 5, "datetime": datetime(2024, 3, 10, hour),
            "received_at": datetime(2024, 3, 10, arrived, 30), **more}


def test_times_in_a_skipped_hour_keep_their_text(new_york):
    rows = new_york.createDataFrame([("2024-03-10 02:00:00",), ("no time",)], "t string").select(
        parse_timestamp("t", lenient=True).alias("datetime"))
    shown = rows.select(run_reports.sample_columns()["datetime"].alias("d")).collect()
    assert [r.d for r in shown] == ["2024-03-10 02:00:00", None]
