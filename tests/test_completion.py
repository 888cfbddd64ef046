"""Lags by time and values filled from neighbouring stations. All readings are made up or hidden
for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.operators import neighbours
from airlytics.operators.neighbours import estimated_values, fill_from_estimates
from airlytics.operators.time_lags import HOUR_LAGS, hour_lags
from airlytics.plans import completion
from airlytics.plans.pipeline import pipeline
from airlytics.storage import table_location
from support import sf_dir


def test_lags_equal_a_search_across_gaps(spark):
    own = random.Random(3)
    rows = [(s * 1000 + h, s, h, float(own.randrange(100)), float(h), float(s + h))
            for s in range(3) for h in own.sample(range(200), 120)]
    indexed = spark.createDataFrame(
        rows, "reading_id long, sensor_id long, hour int, pm25 double, pm10 double, aqi double"
    ).withColumn("datetime", F.expr("timestamp_ntz'2024-03-30 00:00:00' + make_interval(0,0,0,0,hour)"))
    at = {(r[1], r[2]): dict(pm25=r[3], pm10=r[4], aqi=r[5]) for r in rows}
    means = {k: sum(v[k] for v in at.values()) / len(at) for k in ("pm25", "pm10", "aqi")}
    got = {r.reading_id: r for r in hour_lags(indexed.drop("hour")).collect()}
    assert len(got) == len(rows)
    for reading, sensor, hour, *_ in rows:
        gaps = 0
        for name, (source, back) in HOUR_LAGS.items():
            found = next((at[sensor, hour - h] for h in range(back, back + 3)
                          if (sensor, hour - h) in at), None)
            gaps += found is None
            assert abs(got[reading][name] - (found or means)[source]) < 1e-9
        recent = [at[sensor, hour - h]["pm25"] for h in (1, 2, 3) if (sensor, hour - h) in at]
        want = sum(recent) / len(recent) if recent else means["pm25"]
        assert abs(got[reading].pm25_rolling_avg - want) < 1e-9
        assert got[reading].gaps == gaps + (not recent)


def test_hidden_values_are_closer_than_the_overall_mean(spark):
    p = pipeline(spark, sf_dir("sf0.01"))
    usable = p.current.filter("pm25 >= 0 and not isnan(pm25)")
    hidden = usable.filter(F.pmod(F.xxhash64("reading_id"), F.lit(50)) == 0)
    rest = usable.withColumn("pm25", F.when(F.pmod(F.xxhash64("reading_id"), F.lit(50)) != 0, F.col("pm25")))
    found = estimated_values(rest, p.stations).filter("measure = 'pm25'")
    mean = rest.agg(F.avg("pm25")).first()[0]
    errors = hidden.join(found, ["sensor_id", "datetime"]).agg(
        F.avg(F.abs(F.col("pm25") - F.col("value"))).alias("own"),
        F.avg(F.abs(F.col("pm25") - F.lit(mean))).alias("mean"), F.count("*").alias("rows")).first()
    assert errors.rows > 100 and errors.own < 0.9 * errors.mean


def test_filled_readings_differ_only_where_values_were_missing(spark):
    base = sf_dir("odd")
    estimates = completion.neighbour_filled_readings(spark, base)
    p = pipeline(spark, base)
    filled = spark.read.parquet(table_location(spark, "neighbour_filled_readings", base))
    assert filled.columns == p.current.columns and filled.count() == p.current.count()
    changed = filled.join(p.current.select("sensor_id", "datetime", F.col("no2").alias("old")),
                          ["sensor_id", "datetime"]).filter("no2 is distinct from old")
    wanted = estimates.filter("measure = 'no2'").select("sensor_id", "datetime", "value")
    assert changed.select("sensor_id", "datetime", "no2").exceptAll(wanted).isEmpty()
    assert changed.count() == wanted.count() > 0
    assert fill_from_estimates(p.current, estimates.limit(0)).exceptAll(p.current).isEmpty()


def test_nearest_stations_are_found_without_comparing_all(monkeypatch):
    own = np.random.default_rng(5)
    # Towns of very different density on both sides of the 180th meridian, and sites with many stations.
    count, town = 3000, own.integers(0, 6, 3000)
    latitude = own.uniform(-60, 60, 6)[town] + own.normal(0, 1, count) * 0.5 ** town
    longitude = (np.array([179, -179, 178, -178, 20, 21])[town] + own.normal(0, 1, count) * 0.5 ** town + 180) % 360 - 180
    latitude[:600], longitude[:600] = latitude[0], longitude[0]
    value = np.where(own.random(count) < 0.1, np.nan, own.uniform(0, 50, count))
    table = pa.table({
        "station_id": own.permutation(count), "datetime": pa.array([0] * count, pa.timestamp("us")),
        "latitude": latitude, "longitude": longitude, "missing": np.isnan(value).astype(np.int64),
        **{m: pa.array(value, from_pandas=True) for m in S.MEASURES}})
    places, station = (np.radians(latitude), np.radians(longitude)), table["station_id"].to_numpy()
    distance, compared = neighbours.distance_km, []
    monkeypatch.setattr(neighbours, "distance_km", lambda *a: compared.append(len(a[3])) or distance(*a))
    found = pa.Table.from_batches(neighbours.nearby_values(table, 5)).to_pylist()
    assert sorted(f["station_id"] for f in found) == sorted(station[np.isnan(value)])
    assert sum(compared) < 0.1 * len(found) * count
    reported, row = np.flatnonzero(~np.isnan(value)), {s: i for i, s in enumerate(station)}
    for f in found:
        km = distance(*places, row[f["station_id"]], reported)
        near = np.lexsort((station[reported], km))[:5]
        weight = 1 / (1 + km[near])
        assert abs(f["nearby"] - (weight * value[reported[near]]).sum() / weight.sum()) < 1e-9
        assert (f["neighbours"], f["measure"]) == (5, S.MEASURES[0]) and abs(f["nearest_km"] - km[near[0]]) < 1e-9
