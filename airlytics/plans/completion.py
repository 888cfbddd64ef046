"""Jobs that deal with gaps in the readings: lags by time, and values from neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics import schema as S
from airlytics.operators.neighbours import estimated_values, fill_from_estimates
from airlytics.operators.time_lags import HOUR_LAGS, ROLLING_HOURS, TOLERANCE_HOURS, hour_lags
from airlytics.plans import sql_stages as Q
from airlytics.plans.pipeline import pipeline
from airlytics.storage import table_location, write_table


def hour_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Lags and the rolling mean of every indexed reading by hours instead of rows."""
    return hour_lags(pipeline(spark, base).indexed)


def _sql_hour_lag_features() -> str:
    backs = sorted({back for _, back in HOUR_LAGS.values()})
    joins = "\n".join(
        f"ASOF LEFT JOIN indexed_readings b{h} ON b{h}.sensor_id = i.sensor_id "
        f"AND b{h}.datetime <= i.datetime - INTERVAL {h} HOUR" for h in backs)

    def recent(back: int) -> str:
        return f"b{back}.datetime >= i.datetime - INTERVAL {back + TOLERANCE_HOURS} HOUR"

    columns = ", ".join(
        f"CASE WHEN {recent(back)} THEN b{back}.{source} ELSE m.{source} END AS {name}"
        for name, (source, back) in HOUR_LAGS.items())
    gaps = " + ".join(f"CASE WHEN {recent(back)} THEN 0 ELSE 1 END" for _, back in HOUR_LAGS.values())
    return Q.with_stages(Q.INDEXED_READINGS + f""",
means AS (SELECT avg(pm25) AS pm25, avg(pm10) AS pm10, avg(aqi) AS aqi FROM indexed_readings),
rolling AS (
  SELECT i.reading_id, avg(p.pm25) AS pm25 FROM indexed_readings i JOIN indexed_readings p
    ON p.sensor_id = i.sensor_id AND p.datetime < i.datetime
   AND p.datetime >= i.datetime - INTERVAL {ROLLING_HOURS} HOUR GROUP BY i.reading_id)""", f"""
SELECT i.reading_id, i.sensor_id, i.datetime, {columns},
       coalesce(r.pm25, m.pm25) AS pm25_rolling_avg,
       CAST({gaps} + CASE WHEN r.reading_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS gaps
FROM indexed_readings i CROSS JOIN means m LEFT JOIN rolling r ON r.reading_id = i.reading_id
{joins}""")


HOUR_LAG_FEATURES_SQL = _sql_hour_lag_features()


def neighbour_filled_readings(spark: SparkSession, base: str) -> DataFrame:
    """An estimate for each missing measure from the nearest stations and the station's usual
    level. Stores the estimates, and the current readings with them filled in."""
    p = pipeline(spark, base)
    estimates = write_table(estimated_values(p.current, p.stations),
                            table_location(spark, "estimated_values", base))
    write_table(fill_from_estimates(p.current, estimates),
                table_location(spark, "neighbour_filled_readings", base))
    return estimates


NEIGHBOUR_FILLED_READINGS_SQL = Q.with_stages(Q.CURRENT_READINGS + """,
long AS (
  {long}),
hourly AS (
  SELECT station_id, datetime, measure, avg(value) AS value FROM long
  WHERE value IS NOT NULL GROUP BY ALL),
own AS (SELECT station_id, measure, avg(value) AS usual FROM long GROUP BY ALL),
everywhere AS (SELECT measure, avg(value) AS usual FROM long GROUP BY ALL),
pairs AS (
  SELECT a.station_id, b.station_id AS other,
         2 * 6371 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(a.longitude - b.longitude) / 2) ** 2))) AS km
  FROM stations a CROSS JOIN stations b),
gaps AS (SELECT DISTINCT station_id, datetime, measure FROM long WHERE value IS NULL),
near AS (
  SELECT g.*, h.value, p.km FROM gaps g JOIN pairs p USING (station_id)
  JOIN hourly h ON h.station_id = p.other AND h.datetime = g.datetime AND h.measure = g.measure
  QUALIFY row_number() OVER (PARTITION BY g.station_id, g.datetime, g.measure
                             ORDER BY p.km, p.other) <= 5),
nearby AS (
  SELECT station_id, datetime, measure, sum(value / (1 + km)) / sum(1 / (1 + km)) AS nearby,
         count(*) AS neighbours, min(km) AS nearest_km FROM near GROUP BY ALL)""".format(
    long="\n  UNION ALL ".join(
        f"SELECT sensor_id, datetime, station_id, '{m}' AS measure, CASE WHEN isnan({m}) OR {m} IN "
        f"(-999, -1){f' OR {m} < 0' if m in S.POLLUTANTS else ''} THEN NULL ELSE {m} END AS value "
        "FROM current_readings WHERE station_id IN (SELECT station_id FROM stations)"
        for m in S.MEASURES)), """
SELECT l.sensor_id, l.datetime, l.measure,
       coalesce((coalesce(o.usual, e.usual) + n.nearby) / 2, o.usual, e.usual) AS value,
       coalesce(o.usual, e.usual) AS usual, n.nearby,
       CAST(coalesce(n.neighbours, 0) AS INTEGER) AS neighbours, n.nearest_km
FROM long l LEFT JOIN nearby n USING (station_id, datetime, measure)
LEFT JOIN own o USING (station_id, measure) LEFT JOIN everywhere e USING (measure)
WHERE l.value IS NULL""")
