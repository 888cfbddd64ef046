"""Pollutant sub-indices, the overall AQI and its category, as narrow projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.functions import aqi as A

SUB_INDEX_ORDER: tuple[str, ...] = ("pm25", "pm10", "o3", "no2", "so2", "co")
SUB_INDEX_COLUMNS: tuple[str, ...] = tuple(f"aqi_{p}" for p in SUB_INDEX_ORDER)


def add_sub_indices(df: DataFrame, knots=A.BATCH_KNOTS) -> DataFrame:
    """aqi_<pollutant> per pollutant; a missing value scores 0."""
    return df.withColumns({f"aqi_{p}": A.sub_index(p, knots[p]) for p in SUB_INDEX_ORDER})


def add_web_sub_indices(df: DataFrame) -> DataFrame:
    """The dashboard's curves: PM2.5 scores 500 above its last knot or when missing; the
    other pollutants keep NULL for a missing value."""
    cols = {}
    for p in SUB_INDEX_ORDER:
        if p == "pm25":
            cols["aqi_pm25"] = A.sub_index(p, A.WEB_KNOTS[p], missing=A.WEB_PM25_CEILING,
                                           above=A.WEB_PM25_CEILING)
        else:
            cols[f"aqi_{p}"] = A.sub_index(p, A.WEB_KNOTS[p], missing=None)
    return df.withColumns(cols)


def add_overall(df: DataFrame) -> DataFrame:
    """aqi is the largest sub-index (NULLs skipped) and aqi_category its band."""
    with_aqi = df.withColumn("aqi", F.greatest(*[F.col(c) for c in SUB_INDEX_COLUMNS]))
    return with_aqi.withColumn("aqi_category", A.category("aqi"))


def index_readings(clean: DataFrame) -> DataFrame:
    """Clean readings plus the six sub-indices, aqi and aqi_category."""
    return add_overall(add_sub_indices(clean))


INDEXED_COLUMNS: tuple[str, ...] = (
    "reading_id", "sensor_id", "station_id", "zone", "datetime", *S.MEASURES,
    *SUB_INDEX_COLUMNS, "aqi", "aqi_category")
INDEXED_COLUMNS_NO_SUBS: tuple[str, ...] = tuple(
    c for c in INDEXED_COLUMNS if c not in SUB_INDEX_COLUMNS and c != "station_id")


def dominant_pollutant(df: DataFrame) -> DataFrame:
    """Name of the first pollutant (in index order) whose sub-index equals aqi."""
    expr = None
    for p in A.DOMINANCE_ORDER:
        cond = F.col(f"aqi_{p}") == F.col("aqi")
        expr = F.when(cond, p) if expr is None else expr.when(cond, p)
    return df.withColumn("dominant_pollutant", expr)
