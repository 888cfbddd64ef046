"""The parallel rewrites give exactly what the simple single-task versions give."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airlytics.operators.bands import score_against_bands
from airlytics.operators.current import current_readings
from airlytics.operators import ranking
from airlytics.operators.series import rolling_mean_whole_series

BASE = dt.datetime(2021, 1, 1)


def series_rows(n, seed):
    rnd = random.Random(seed)
    rows, hour = [], 0
    for i in range(n):
        hour += rnd.choice([0, 0, 1, 1, 2, 30])  # repeated hours and gaps
        value = rnd.choice([None, -999.0, rnd.uniform(0, 300)])
        rows.append((i * 7 % 1009, BASE + dt.timedelta(hours=hour), value))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_whole_series_rolling_matches_single_task_window(spark, seed):
    df = spark.createDataFrame(series_rows(400, seed),
                               "reading_id long, datetime timestamp_ntz, pm25 double")
    df = df.filter(F.col("pm25").isNotNull()).repartition(7)
    got = rolling_mean_whole_series(df, "pm25", 3, out="r").select("reading_id", "r")
    w = Window.orderBy("datetime", "reading_id").rowsBetween(-3, 0)
    want = df.select("reading_id", F.avg("pm25").over(w).alias("r"))
    a = sorted((r[0], round(r[1], 9)) for r in got.collect())
    b = sorted((r[0], round(r[1], 9)) for r in want.collect())
    assert a == b


@pytest.mark.parametrize("spread", [40, 1_000_000])
def test_order_statistics_match_sorting(spark, monkeypatch, spread):
    # Small brackets force several narrowing passes on a few hundred rows.
    monkeypatch.setattr(ranking, "FINAL_ROWS", 5)
    monkeypatch.setattr(ranking, "BUCKETS", 4)
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]) if i % 3 else "a", float(rnd.randint(0, spread)))
            for i in range(600)]
    rows.append(("far", 1e300))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    wanted = [(g, r) for g, vals in groups.items() for r in {1, len(vals), (len(vals) + 1) // 2, 7}
              if r <= len(vals)]
    targets = spark.createDataFrame(wanted, "g string, target_rank long")
    got = {(r.g, r.target_rank): r.value
           for r in ranking.order_statistics(df, ["g"], "v", targets).collect()}
    assert len(got) == len(wanted)
    for g, r in wanted:
        assert got[(g, r)] == sorted(groups[g])[r - 1]


def test_band_scoring_with_gaps_and_overlaps(spark):
    # A breakpoint table with gaps between bands (made up for the test).
    bands = [("pm25", 1, 0.0, 12.0, 0.0, 50.0), ("pm25", 2, 12.1, 35.4, 51.0, 100.0),
             ("pm25", 3, 35.5, 55.4, 101.0, 150.0), ("pm25", 9, 20.0, 20.0, 77.0, 77.0),
             ("pm25", 4, 55.5, 150.4, 151.0, 200.0)]
    bdf = spark.createDataFrame(bands, "pollutant string, band_no int, c_lo double, "
                                       "c_hi double, i_lo double, i_hi double")
    readings = spark.createDataFrame([(1, 15.0), (2, 12.05), (3, 600.0), (4, 20.0), (5, 12.0)],
                                     "reading_id long, pm25 double")
    for col in ("pm10", "no2", "co", "so2", "o3"):
        readings = readings.withColumn(col, F.lit(1.0))
    got = {r.reading_id: r for r in score_against_bands(readings, bdf)
           .filter("pollutant = 'pm25'").collect()}
    assert round(got[1].sub_index, 2) == 57.10 and got[1].band_no == 2
    assert got[2].sub_index == 500.0 and not got[2].matched and got[2].band_no is None
    assert got[3].sub_index == 500.0 and not got[3].matched
    assert got[4].band_no == 2
    assert got[5].sub_index == 50.0 and got[5].matched


def test_band_without_upper_end(spark):
    bdf = spark.createDataFrame([("co", 1, 0.0, float("inf"), 7.0, 7.0)],
                                "pollutant string, band_no int, c_lo double, c_hi double, "
                                "i_lo double, i_hi double")
    readings = spark.createDataFrame([(1, 1.0, 1.0, 1.0, 9e9, 1.0, 1.0)],
                                     "reading_id long, pm25 double, pm10 double, no2 double, "
                                     "co double, so2 double, o3 double")
    rows = {r.pollutant: r for r in score_against_bands(readings, bdf).collect()}
    assert rows["co"].matched and rows["co"].sub_index == 7.0
    assert not rows["pm25"].matched and rows["pm25"].sub_index == 500.0


def test_ranks_in_widely_spread_values(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FINAL_ROWS", 1)
    # Equal-width buckets part off only one value in each pass; the width itself overflows.
    values = sorted([-1.7e308, 1.7e308, *[10.0 ** e for e in range(-40, 300, 10)]])
    rows = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    wanted = spark.createDataFrame([("a", r) for r in (1, 18, len(values))],
                                   "k string, target_rank long")
    got = {r.target_rank: r.value for r in ranking.order_statistics(
        rows, ["k"], "v", wanted).collect()}
    assert got == {1: values[0], 18: values[17], len(values): values[-1]}
