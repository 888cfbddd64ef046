"""SQL text of the derived readings tables, for checking the Spark jobs in DuckDB.

Each constant is a list of common table expressions over views named after the input
tables (air_readings, stations, aqi_predictions, ...). A check prefixes a query with
`WITH` and the stages it needs, then compares its result with the Spark job's.
"""

from __future__ import annotations

from airlytics import schema as S
from airlytics.functions import aqi as A
from airlytics.functions.zones import sql_normalize_zone

_MEASURES = ", ".join(S.MEASURES)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) OR {c} IN (-999, -1) THEN NULL ELSE {c} END AS {c}"


CURRENT_READINGS = """
current_readings AS (
  SELECT reading_id, sensor_id, station_id, datetime, {m}, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, datetime
                                 ORDER BY received_at DESC, reading_id DESC) AS rn_
    FROM air_readings) WHERE rn_ = 1)""".format(m=_MEASURES)

CLEAN_READINGS = CURRENT_READINGS + """,
nulled_readings AS (
  SELECT reading_id, sensor_id, station_id, datetime, {nulled} FROM current_readings),
measure_means AS (SELECT {means} FROM nulled_readings),
filled_readings AS (
  SELECT reading_id, sensor_id, station_id, datetime, {filled}
  FROM nulled_readings CROSS JOIN measure_means),
station_zones AS (SELECT station_id, {zone} AS zone FROM stations),
clean_readings AS (
  SELECT f.reading_id, f.sensor_id, f.station_id, z.zone, f.datetime, {fm}
  FROM filled_readings f LEFT JOIN station_zones z ON f.station_id = z.station_id
  WHERE {valid})""".format(
    nulled=", ".join(_nulled(c) for c in S.MEASURES),
    means=", ".join(f"avg({c}) AS mean_{c}" for c in S.MEASURES),
    filled=", ".join(f"coalesce({c}, mean_{c}) AS {c}" for c in S.MEASURES),
    zone=sql_normalize_zone("zone"),
    fm=", ".join(f"f.{c}" for c in S.MEASURES),
    valid=" AND ".join(f"f.{c} >= 0" for c in S.POLLUTANTS),
)

_SUBS = ", ".join(f"{A.sql_sub_index(p, A.BATCH_KNOTS[p])} AS aqi_{p}"
                  for p in ("pm25", "pm10", "o3", "no2", "so2", "co"))

INDEXED_READINGS = CLEAN_READINGS + """,
sub_indexed AS (SELECT *, {subs} FROM clean_readings),
with_aqi AS (
  SELECT *, greatest(aqi_pm25, aqi_pm10, aqi_o3, aqi_no2, aqi_so2, aqi_co) AS aqi
  FROM sub_indexed),
indexed_readings AS (SELECT *, {cat} AS aqi_category FROM with_aqi)""".format(
    subs=_SUBS, cat=A.sql_category("aqi"))

SCORED_ROWS = INDEXED_READINGS + """,
distinct_predictions AS (SELECT DISTINCT run_id, reading_id, predicted_aqi, scored_at
                         FROM aqi_predictions),
scored_rows AS (
  SELECT p.run_id, i.*, p.predicted_aqi AS prediction
  FROM distinct_predictions p JOIN indexed_readings i ON p.reading_id = i.reading_id)"""


def with_stages(stages: str, query: str) -> str:
    return "WITH " + stages.strip() + "\n" + query
