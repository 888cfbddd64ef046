"""Model features: calendar, cyclical hour, per-sensor lags, rolling means, interactions.

A series is one sensor's readings ordered by datetime. Offsets count rows, not hours, so a
lag may reach across a gap in transmission. Because a sensor has at most one current reading
per hour, one sensor's window partition is bounded by the hours in the data's time span,
whatever the size of the table; all lags and the rolling mean share one window spec, so
Spark plans a single shuffle and sort for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.functions.calendar import BATCH_PI, EXACT_PI, calendar_columns, cyclical_hour
from airlytics.operators.cleaning import fill_with_means

LAG_COLUMNS: tuple[str, ...] = ("pm25_lag1", "pm25_lag3", "pm10_lag1", "aqi_lag1",
                                "pm25_rolling_avg")
# Source column whose mean fills each lag or rolling column in the batch feature table.
LAG_SOURCES: dict[str, str] = {
    "pm25_lag1": "pm25",
    "pm25_lag3": "pm25",
    "pm10_lag1": "pm10",
    "aqi_lag1": "aqi",
    "pm25_rolling_avg": "pm25",
}

# How many earlier rows of its series a reading's features depend on.
ROWS_BACK = 3

# The numeric model features in model order.
NUMERIC_FEATURES: tuple[str, ...] = (
    *S.MEASURES, "hour", "day_of_week", "month", "hour_sin", "hour_cos",
    *LAG_COLUMNS, "temp_humidity_interaction", "wind_pm25_interaction")
# The dashboard's model leaves out rain.
WEB_NUMERIC_FEATURES: tuple[str, ...] = tuple(f for f in NUMERIC_FEATURES if f != "rain")

FEATURE_TABLE_COLUMNS: tuple[str, ...] = (
    "reading_id", "sensor_id", "zone", "datetime", *S.MEASURES, "aqi", "aqi_category",
    "hour", "day_of_week", "month", "year", "hour_sin", "hour_cos", *LAG_COLUMNS,
    "temp_humidity_interaction", "wind_pm25_interaction")

WEB_FEATURE_COLUMNS: tuple[str, ...] = (
    "reading_id", "sensor_id", "datetime", "hour", "day_of_week", "month", "hour_sin",
    "hour_cos", *LAG_COLUMNS, "temp_humidity_interaction", "wind_pm25_interaction")


def sensor_series() -> Window:
    return Window.partitionBy("sensor_id").orderBy("datetime")


def interactions(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "temp_humidity_interaction": F.col("temp") * F.col("rh") / F.lit(100.0),
        "wind_pm25_interaction": F.col("wind") * F.col("pm25"),
    })


def lag_features(df: DataFrame, rolling_frame: tuple[int, int]) -> DataFrame:
    w = sensor_series()
    lo, hi = rolling_frame
    return df.withColumns({
        "pm25_lag1": F.lag("pm25", 1).over(w),
        "pm25_lag3": F.lag("pm25", 3).over(w),
        "pm10_lag1": F.lag("pm10", 1).over(w),
        "aqi_lag1": F.lag("aqi", 1).over(w),
        "pm25_rolling_avg": F.avg("pm25").over(w.rowsBetween(lo, hi)),
    })


def time_features(indexed: DataFrame) -> DataFrame:
    """All input columns plus the batch model's features: rolling mean over the three previous
    rows (current excluded) and pi as 3.14159; lags that reach before a series are NULL."""
    with_cal = indexed.withColumns(calendar_columns("datetime"))
    with_cyc = with_cal.withColumns(cyclical_hour("hour", BATCH_PI))
    return interactions(lag_features(with_cyc, (-ROWS_BACK, -1)))


def feature_table(indexed: DataFrame) -> DataFrame:
    """The batch model input, with lag gaps filled with whole-table means of their source columns."""
    filled = fill_with_means(time_features(indexed), indexed, LAG_COLUMNS, LAG_SOURCES)
    return filled.select(*FEATURE_TABLE_COLUMNS)


def web_time_features(web_indexed: DataFrame) -> DataFrame:
    """All input columns plus the dashboard's features: inclusive three-row rolling mean,
    exact pi, and lag gaps filled with 0."""
    with_cal = web_indexed.withColumns(calendar_columns("datetime", with_year=False))
    with_cyc = with_cal.withColumns(cyclical_hour("hour", EXACT_PI))
    with_lags = interactions(lag_features(with_cyc, (-2, 0)))
    return with_lags.fillna(0.0, subset=list(LAG_COLUMNS))


def web_lag_features(web_indexed: DataFrame) -> DataFrame:
    return web_time_features(web_indexed).select(*WEB_FEATURE_COLUMNS)
