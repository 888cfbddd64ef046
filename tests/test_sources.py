"""Readers: CSV readings round trip with a declared schema, SQL over a view, timestamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.functions.calendar import parse_timestamp
from airlytics.sources.readings_csv import read_readings_csv, sql_over_readings

NAN = float("nan")


def test_readings_csv_round_trip(spark, tmp_path):
    rows = [
        (dt.datetime(2023, 1, 1, 0), 15.0, 30.0, 5.0, 0.4, 2.0, 11.0, -1.0, 80.0, 2.5, 0.0),
        (dt.datetime(2023, 1, 1, 1), None, -999.0, 5.5, 0.41, 2.1, 12.0, 3.25, None, 2.0, 0.1),
        (dt.datetime(2023, 1, 1, 2), 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0),
    ]
    df = spark.createDataFrame(rows, S.UPLOAD_CSV)
    path = str(tmp_path / "readings")
    (df.write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))
    back = read_readings_csv(spark, path)
    assert back.schema == S.UPLOAD_CSV
    assert sorted(back.collect()) == sorted(df.collect())
    first_line = spark.read.text(path).filter(F.col("value").startswith("datetime")).first()[0]
    assert first_line == "datetime,pm25,pm10,no2,co,so2,o3,temp,rh,wind,rain"


def test_sql_over_a_view(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "pm25 double")
    got = sql_over_readings(df, "SELECT avg(pm25) AS a, count(pm25) AS n FROM readings_view",
                            "readings_view").first()
    assert got.a == 2.0 and got.n == 2


def test_timestamp_parsing_strict_and_lenient(spark):
    df = spark.createDataFrame([("2024-02-28 23:00:00",), ("2024-02-30 01:00:00",)], "t string")
    lenient = [r[0] for r in df.select(parse_timestamp("t", lenient=True)).collect()]
    assert lenient == [dt.datetime(2024, 2, 28, 23), None]
    with pytest.raises(Exception):
        df.select(parse_timestamp("t")).collect()
