"""Laws that hold whatever the data: knots, paging, partitioning and empty input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airlytics.functions import aqi as A
from airlytics.operators import cleaning, current, indexing
from airlytics.plans import air_reports, run_reports
from airlytics.sources import tables
from support import sf_dir


@pytest.mark.parametrize("profile", ["batch", "web"])
def test_curves_pass_through_every_knot(spark, profile):
    knots = A.BATCH_KNOTS if profile == "batch" else A.WEB_KNOTS
    for pollutant, points in knots.items():
        df = spark.createDataFrame([(float(c),) for c, _ in points], "c double")
        got = [r[0] for r in df.select(A.sub_index("c", points)).collect()]
        assert got == pytest.approx([float(i) for _, i in points]), pollutant


def test_pages_add_up_to_the_filtered_total(spark):
    base = sf_dir("sf0.01")
    first = run_reports.predictions_page(spark, base, zone="all", category="moderate", page=1,
                                         per_page=250).collect()
    total, pages = first[0].total, first[0].pages
    assert pages == max(1, math.ceil(total / 250))
    seen = [r.reading_id for r in first]
    for page in range(2, pages + 2):
        seen += [r.reading_id for r in run_reports.predictions_page(
            spark, base, zone="all", category="moderate", page=page, per_page=250).collect()]
    assert len(seen) == len(set(seen)) == total
    assert seen == sorted(seen)
    with pytest.raises(ValueError):
        run_reports.predictions_page(spark, base, page=0)


def test_repartitioning_changes_no_result(spark):
    base = sf_dir("odd")
    raw = tables.air_readings(spark, base)
    stations = tables.stations(spark, base)

    def indexed(df):
        clean = cleaning.clean_readings(current.current_readings(df), stations)
        return indexing.index_readings(clean).select(*indexing.INDEXED_COLUMNS)

    a = indexed(raw)
    b = indexed(raw.repartition(17, "station_id"))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_empty_input_gives_empty_results(spark):
    base = sf_dir("odd")
    empty = tables.air_readings(spark, base).limit(0)
    stations = tables.stations(spark, base)
    clean = cleaning.clean_readings(current.current_readings(empty), stations)
    assert clean.count() == 0
    ix = indexing.index_readings(clean)
    names = {"avg": "a", "max": "b", "min": "c", "std": "d", "count": "n"}
    assert air_reports.zone_statistics(ix, "aqi", ["zone"], names).count() == 0
    filled = cleaning.impute_mean(empty, ["pm25"])
    assert filled.count() == 0
    assert empty.select(cleaning.mean_of(empty, "pm25")).count() == 0


def test_single_row_zone_has_null_spread(spark):
    df = spark.createDataFrame([("Zone_North", 42.0)], "zone string, aqi double")
    names = {"avg": "a", "max": "b", "min": "c", "std": "d", "count": "n"}
    row = air_reports.zone_statistics(df, "aqi", ["zone"], names).first()
    assert row.d is None and row.n == 1 and row.risk_level == "MINIMAL"
