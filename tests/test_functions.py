"""Column functions on small hand-made rows: index curves, bands, zones, rounding, cleaning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airlytics.functions import aqi as A
from airlytics.functions.rounding import round_half_up
from airlytics.functions.zones import normalize_zone, zone_by_value
from airlytics.operators import cleaning, indexing

NAN = float("nan")


def one_col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


@pytest.mark.parametrize("pollutant, value, batch, web", [
    ("pm25", 12.0, 50.00, 50.00),
    ("pm25", 15.0, 56.41, 56.41),
    ("pm25", 350.4, 400.00, 380.00),
    ("pm25", 926.1, 783.80, 500.00),
    ("pm25", None, 0.0, 500.0),
    ("pm10", 989.9, 928.78, 928.78),
    ("pm10", None, 0.0, None),
    ("o3", 112.2, 207.58, 207.58),
    ("no2", 649.0, 200.00, 205.58),
    ("so2", 304.0, 200.00, 204.09),
    ("co", 15.4, 200.00, 200.00),
    ("pm25", -3.0, -12.5, -12.5),
])
def test_sub_index_curves(spark, pollutant, value, batch, web):
    df = spark.createDataFrame([(value,)], f"{pollutant} double")
    for p in ("pm25", "pm10", "no2", "co", "so2", "o3"):
        if p != pollutant:
            df = df.withColumn(p, F.lit(1.0))
    got_batch = indexing.add_sub_indices(df).select(f"aqi_{pollutant}").first()[0]
    got_web = indexing.add_web_sub_indices(df).select(f"aqi_{pollutant}").first()[0]
    assert round(got_batch, 2) == pytest.approx(batch)
    if web is None:
        assert got_web is None
    else:
        assert round(got_web, 2) == pytest.approx(web)


def test_sub_index_never_decreases(spark):
    values = [i * 0.5 for i in range(-10, 2400)]
    df = one_col(spark, values, "c")
    for p, knots in A.BATCH_KNOTS.items():
        got = [r[0] for r in df.select(A.sub_index("c", knots)).collect()]
        assert all(b >= a - 1e-9 for a, b in zip(got, got[1:])), p


def test_overall_aqi_is_one_of_the_sub_indices(spark):
    df = spark.createDataFrame([(30.0, 80.0, 40.0, 2.0, 10.0, 60.0)],
                               "pm25 double, pm10 double, no2 double, co double, so2 double, "
                               "o3 double")
    row = indexing.index_readings(df).first().asDict()
    subs = [row[c] for c in indexing.SUB_INDEX_COLUMNS]
    assert row["aqi"] == max(subs)
    assert row["aqi_category"] == "Moderate"


def test_categories_at_band_edges(spark):
    df = one_col(spark, [50.0, 50.01, 300.0, 300.01, None, NAN])
    got = [r[0] for r in df.select(A.category("x")).collect()]
    assert got == ["Good", "Moderate", "Very Unhealthy", "Hazardous", "Hazardous", "Hazardous"]


def test_risk_levels_at_band_edges(spark):
    df = one_col(spark, [50.0, 100.0, 150.0, 200.0, 200.01, None])
    got = [r[0] for r in df.select(A.risk_level("x")).collect()]
    assert got == ["MINIMAL", "LOW", "MODERATE", "HIGH", "CRITICAL", "MINIMAL"]


def test_zone_from_value_remainder(spark):
    df = one_col(spark, [15.0, 16.0, 15.5, -999.0, None, NAN, 17.0, 18.0, -1.0])
    got = [r[0] for r in df.select(zone_by_value("x")).collect()]
    assert got == ["Zone_North", "Zone_South", "Zone_Central", "Zone_Central", "Zone_Central",
                   "Zone_Central", "Zone_East", "Zone_West", "Zone_Central"]


def test_zone_text_normalization(spark):
    forms = ["Zone_North", "zone_north", "Zone North", " ZONE_NORTH ", "Zone_North\t",
             "Zone_Nowhere", None, "zone  central"]
    df = one_col(spark, forms, dtype="string")
    got = [r[0] for r in df.select(normalize_zone("x")).collect()]
    assert got == ["Zone_North"] * 5 + [None, None, "Zone_Central"]


def test_half_up_rounding(spark):
    df = one_col(spark, [1.005, 2.675, -2.675, -0.001, NAN, None, 0.125])
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[:4] == [1.01, 2.68, -2.68, 0.0]
    assert math.copysign(1.0, got[3]) == 1.0
    assert math.isnan(got[4])
    assert got[5] is None
    assert got[6] == 0.13


def test_cleaning_fills_then_drops_negatives(spark):
    rows = [(i, 1, 1001, v) for i, v in enumerate([10.0, None, -999.0, -1.0, NAN, -4.0, 30.0])]
    df = spark.createDataFrame(rows, "reading_id long, sensor_id long, station_id long, pm25 double")
    others = {p: F.lit(1.0) for p in ("pm10", "no2", "co", "so2", "o3", "temp", "rh", "wind",
                                      "rain")}
    df = df.withColumns(others).withColumn("datetime", F.lit(None).cast("timestamp_ntz"))
    stations = spark.createDataFrame([(1001, "zone_north ")], "station_id long, zone string")
    clean = cleaning.clean_readings(df, stations).orderBy("reading_id").collect()
    assert [r.reading_id for r in clean] == [0, 1, 2, 3, 4, 6]
    assert [r.pm25 for r in clean] == [10.0, 12.0, 12.0, 12.0, 12.0, 30.0]
    assert {r.zone for r in clean} == {"Zone_North"}


def test_real_minus_one_degree_counts_as_missing(spark):
    df = spark.createDataFrame([(-1.0,), (3.0,), (5.0,)], "temp double")
    got = [r[0] for r in cleaning.impute_mean(cleaning.missing_to_null(df, ["temp"]),
                                              ["temp"]).collect()]
    assert sorted(got) == [3.0, 4.0, 5.0]


def test_all_null_measure_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "rain double")
    got = [r[0] for r in cleaning.impute_mean(df, ["rain"]).collect()]
    assert got == [None, None]
