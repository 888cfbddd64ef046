"""Air quality over the periods it is judged by: averaged days per station, trends over years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.functions import aqi as A
from airlytics.operators.cleaning import station_zones
from airlytics.operators.indexing import SUB_INDEX_ORDER, dominant_pollutant
from airlytics.plans import sql_stages as Q
from airlytics.plans.pipeline import pipeline
from airlytics.storage import cut_lineage

# The averaging period of each pollutant's breakpoints.
AVERAGED = {"pm25": "pm25_24h", "pm10": "pm10_24h", "o3": "o3_8h", "co": "co_8h",
            "no2": "no2_1h", "so2": "so2_1h"}
DAY_HOURS = 18
EIGHT_HOURS = 6


def _highest_eight_hours(hours: Column, pollutant: str) -> Column:
    """The highest mean over eight consecutive hours of a day, if they hold enough values.

    `hours` is the day's array of (hour, values), 24 entries at most."""
    def mean(start: Column) -> Column:
        held = F.transform(F.filter(hours, lambda h: h["hour"].between(start, start + 7)
                                    & h[pollutant].isNotNull()), lambda h: h[pollutant])
        total = F.aggregate(held, F.lit(0.0), lambda a, b: a + b)
        return F.when(F.size(held) >= EIGHT_HOURS, total / F.size(held))

    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(16)), mean))


def station_averaged_daily_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Each station's AQI per day from 24-hour, 8-hour and 1-hour averages of its sensors.

    Missing values are left out, not filled; a day's mean needs 18 hourly values, an eight-hour
    mean six. Days on which no pollutant has enough values are left out.
    """
    source = pipeline(spark, base)
    known = source.current_of("station_id", "datetime", *S.POLLUTANTS).join(
        source.stations.select("station_id"), "station_id", "left_semi")
    hourly = known.groupBy("station_id", "datetime").agg(*[
        F.avg(F.when(~F.isnan(p) & (F.col(p) >= 0), F.col(p))).alias(p) for p in S.POLLUTANTS])
    days = hourly.groupBy("station_id", F.to_date("datetime").alias("date")).agg(
        *[F.when(F.count(p) >= DAY_HOURS, F.avg(p)).alias(AVERAGED[p]) for p in ("pm25", "pm10")],
        *[F.max(p).alias(AVERAGED[p]) for p in ("no2", "so2")],
        F.sort_array(F.collect_list(F.struct(F.hour("datetime").alias("hour"), "o3", "co")))
        .alias("hours"))
    averaged = days.withColumns({
        AVERAGED[p]: _highest_eight_hours(F.col("hours"), p) for p in ("o3", "co")})
    scored = averaged.withColumns({
        f"aqi_{p}": A.sub_index(AVERAGED[p], A.BATCH_KNOTS[p], missing=None)
        for p in SUB_INDEX_ORDER})
    overall = scored.withColumn("aqi", F.greatest(*[f"aqi_{p}" for p in SUB_INDEX_ORDER]))
    return dominant_pollutant(overall.filter("aqi is not null")).select(
        "station_id", "date", *AVERAGED.values(), "aqi", A.category("aqi").alias("aqi_category"),
        "dominant_pollutant")


STATION_AVERAGED_DAILY_AQI_SQL = Q.with_stages(Q.CURRENT_READINGS + """,
station_hours AS (
  SELECT station_id, datetime, CAST(datetime AS DATE) AS date, hour(datetime) AS hour, {hourly}
  FROM current_readings WHERE station_id IN (SELECT station_id FROM stations)
  GROUP BY station_id, datetime),
eight_hours AS (
  SELECT station_id, date, CASE WHEN count(o3) >= 6 THEN avg(o3) END AS o3,
         CASE WHEN count(co) >= 6 THEN avg(co) END AS co
  FROM station_hours JOIN range(17) starts(first) ON hour BETWEEN first AND first + 7
  GROUP BY station_id, date, first),
averaged AS (
  SELECT * FROM (
    SELECT station_id, date, CASE WHEN count(pm25) >= 18 THEN avg(pm25) END AS pm25_24h,
           CASE WHEN count(pm10) >= 18 THEN avg(pm10) END AS pm10_24h,
           max(no2) AS no2_1h, max(so2) AS so2_1h
    FROM station_hours GROUP BY station_id, date)
  JOIN (SELECT station_id, date, max(o3) AS o3_8h, max(co) AS co_8h
        FROM eight_hours GROUP BY station_id, date) USING (station_id, date)),
scored AS (SELECT *, {scores} FROM averaged),
overall AS (SELECT *, greatest(aqi_pm25, aqi_pm10, aqi_o3, aqi_no2, aqi_so2, aqi_co) AS aqi
            FROM scored)""".format(
    hourly=", ".join(f"avg(CASE WHEN NOT isnan({p}) AND {p} >= 0 THEN {p} END) AS {p}"
                     for p in S.POLLUTANTS),
    scores=", ".join(f"{A.sql_sub_index(AVERAGED[p], A.BATCH_KNOTS[p], missing='NULL')} AS aqi_{p}"
                     for p in SUB_INDEX_ORDER)), """
SELECT station_id, date, pm25_24h, pm10_24h, o3_8h, co_8h, no2_1h, so2_1h, aqi,
       {category} AS aqi_category,
       CASE aqi WHEN aqi_pm25 THEN 'pm25' WHEN aqi_pm10 THEN 'pm10' WHEN aqi_o3 THEN 'o3'
                WHEN aqi_no2 THEN 'no2' WHEN aqi_so2 THEN 'so2' ELSE 'co' END AS dominant_pollutant
FROM overall WHERE aqi IS NOT NULL""".format(category=A.sql_category("aqi")))


def zone_pollutant_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each pollutant's yearly change per zone, free of seasons and robust to extreme months.

    Monthly means are compared with those of the same calendar month in other years only; the
    trend is the median of these slopes, NULL where no month occurs in two years.
    """
    by_month = (pipeline(spark, base).clean.filter("zone is not null")
                .groupBy("zone", F.year("datetime").alias("year"), F.month("datetime").alias("month"))
                .agg(*[F.avg(p).alias(p) for p in S.POLLUTANTS]))
    # From here on there is one row per zone, pollutant and month, whatever the table's size.
    monthly = cut_lineage(by_month.unpivot(["zone", "year", "month"], list(S.POLLUTANTS),
                                           "pollutant", "mean"))
    later = monthly.withColumnsRenamed({"year": "later_year", "mean": "later_mean"})
    slopes = (monthly.join(later, ["zone", "pollutant", "month"]).filter("later_year > year")
              .groupBy("zone", "pollutant").agg(
                  F.count("*").alias("pairs"),
                  F.median((F.col("later_mean") - F.col("mean"))
                           / (F.col("later_year") - F.col("year"))).alias("trend_per_year")))
    levels = monthly.groupBy("zone", "pollutant").agg(
        F.count("*").alias("months"), F.avg("mean").alias("mean_level"))
    return levels.join(slopes, ["zone", "pollutant"], "left").select(
        "zone", "pollutant", "months", F.coalesce("pairs", F.lit(0)).alias("pairs"), "mean_level",
        "trend_per_year")


ZONE_POLLUTANT_TREND_SQL = Q.with_stages(Q.CLEAN_READINGS + """,
monthly AS ({means}),
slopes AS (
  SELECT a.zone, a.pollutant, (b.mean - a.mean) / (b.year - a.year) AS slope
  FROM monthly a JOIN monthly b
    ON a.zone = b.zone AND a.pollutant = b.pollutant AND a.month = b.month AND a.year < b.year)
""".format(means=" UNION ALL ".join(
    f"SELECT zone, '{p}' AS pollutant, year(datetime) AS year, month(datetime) AS month, "
    f"avg({p}) AS mean FROM clean_readings WHERE zone IS NOT NULL GROUP BY ALL"
    for p in S.POLLUTANTS)), """
SELECT zone, pollutant, count(*) AS months,
       (SELECT count(*) FROM slopes s WHERE s.zone = m.zone AND s.pollutant = m.pollutant) AS pairs,
       avg(mean) AS mean_level,
       (SELECT median(slope) FROM slopes s WHERE s.zone = m.zone AND s.pollutant = m.pollutant)
         AS trend_per_year
FROM monthly m GROUP BY zone, pollutant""")
