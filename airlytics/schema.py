"""Declared schemas of the input tables and the column groups the jobs work on."""

from __future__ import annotations

from pyspark.sql import types as T

# The six pollutants, then the four weather measures.
POLLUTANTS: tuple[str, ...] = ("pm25", "pm10", "no2", "co", "so2", "o3")
WEATHER: tuple[str, ...] = ("temp", "rh", "wind", "rain")
MEASURES: tuple[str, ...] = POLLUTANTS + WEATHER

# Codes that sensors send instead of a value.
MISSING_CODES: tuple[float, ...] = (-999.0, -1.0)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


AIR_READINGS = _fields(
    ("reading_id", T.LongType()),
    ("sensor_id", T.LongType()),
    ("station_id", T.LongType()),
    ("datetime", T.TimestampNTZType()),
    *[(m, T.DoubleType()) for m in MEASURES],
    ("received_at", T.TimestampNTZType()),
)

STATIONS = _fields(
    ("station_id", T.LongType()),
    ("station_code", T.StringType()),
    ("name", T.StringType()),
    ("zone", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation_m", T.DoubleType()),
    ("opened_on", T.DateType()),
    ("closed_on", T.DateType()),
)

SENSORS = _fields(
    ("sensor_id", T.LongType()),
    ("station_id", T.LongType()),
    ("serial_no", T.StringType()),
    ("model", T.StringType()),
    ("firmware", T.StringType()),
    ("installed_at", T.TimestampNTZType()),
    ("removed_at", T.TimestampNTZType()),
)

CSV_UPLOADS = _fields(
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
    ("landed_at", T.TimestampNTZType()),
)

INDEX_BANDS = _fields(
    ("pollutant", T.StringType()),
    ("band_no", T.IntegerType()),
    ("c_lo", T.DoubleType()),
    ("c_hi", T.DoubleType()),
    ("i_lo", T.DoubleType()),
    ("i_hi", T.DoubleType()),
)

AQI_PREDICTIONS = _fields(
    ("run_id", T.LongType()),
    ("reading_id", T.LongType()),
    ("predicted_aqi", T.DoubleType()),
    ("scored_at", T.TimestampNTZType()),
)

# A station's uploaded daily CSV file: header then one line per hour.
UPLOAD_CSV = _fields(
    ("datetime", T.TimestampNTZType()),
    *[(m, T.DoubleType()) for m in MEASURES],
)

TABLES: dict[str, T.StructType] = {
    "air_readings": AIR_READINGS,
    "stations": STATIONS,
    "sensors": SENSORS,
    "csv_uploads": CSV_UPLOADS,
    "backfill_uploads": CSV_UPLOADS,
    "index_bands": INDEX_BANDS,
    "aqi_predictions": AQI_PREDICTIONS,
}
