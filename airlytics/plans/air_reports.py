"""Reports over the indexed readings: zones, categories, stations, seasons and episodes.

Grouped reports aggregate with partial (map-side) aggregation, so a hot group such as the
largest station only costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlytics.functions import aqi as A
from airlytics.functions.calendar import season, sql_season
from airlytics.functions.rounding import round_half_up, sql_round_half_up
from airlytics.operators.features import sensor_series
from airlytics.operators.indexing import dominant_pollutant
from airlytics.plans import sql_stages as Q
from airlytics.plans.pipeline import pipeline


def zone_statistics(df: DataFrame, value: str, keys: list[str], names: dict[str, str]) -> DataFrame:
    """Mean, max, min, sample sd (2 dp) and row count of `value` per group, with risk level."""
    stats = df.groupBy(*keys).agg(
        round_half_up(F.avg(value), 2).alias(names["avg"]),
        round_half_up(F.max(value), 2).alias(names["max"]),
        round_half_up(F.min(value), 2).alias(names["min"]),
        round_half_up(F.stddev_samp(value), 2).alias(names["std"]),
        F.count(F.lit(1)).alias(names["count"]))
    return stats.withColumn("risk_level", A.risk_level(names["avg"]))


def zone_risk(indexed: DataFrame) -> DataFrame:
    """Per zone: AQI mean, max, min and sd (2 dp), row count and risk level, worst first."""
    names = {"avg": "avg_aqi", "max": "max_aqi", "min": "min_aqi", "std": "std_aqi",
             "count": "num_records"}
    stats = zone_statistics(indexed, "aqi", ["zone"], names)
    return stats.orderBy(F.desc("avg_aqi"), F.asc_nulls_last("zone"))


def zone_aqi_risk(spark: SparkSession, base: str) -> DataFrame:
    """Which zones have the worst air: `zone_risk` over the indexed readings."""
    return zone_risk(pipeline(spark, base).indexed)


ZONE_AQI_RISK_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT zone, avg_aqi, max_aqi, min_aqi, std_aqi, num_records, {risk} AS risk_level FROM (
  SELECT zone, {a} AS avg_aqi, {mx} AS max_aqi, {mn} AS min_aqi, {sd} AS std_aqi,
         count(*) AS num_records
  FROM indexed_readings GROUP BY zone)
ORDER BY avg_aqi DESC, zone NULLS LAST""".format(
    a=sql_round_half_up("avg(aqi)", 2), mx=sql_round_half_up("max(aqi)", 2),
    mn=sql_round_half_up("min(aqi)", 2), sd=sql_round_half_up("stddev_samp(aqi)", 2),
    risk=A.sql_risk_level("avg_aqi")))


def category_counts(indexed: DataFrame) -> DataFrame:
    return indexed.groupBy("aqi_category").agg(F.count(F.lit(1)).alias("count"))


def category_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Indexed readings per AQI category with their share of all, largest first."""
    counts = category_counts(pipeline(spark, base).indexed)
    # At most six rows remain after the aggregate, so a window over all of them is cheap.
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("percentage", F.col("count") * F.lit(100.0) / total)
            .orderBy(F.desc("count"), F.asc("aqi_category")))


CATEGORY_DISTRIBUTION_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT aqi_category, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM indexed_readings GROUP BY aqi_category ORDER BY count DESC, aqi_category""")


def advisory_table(spark: SparkSession) -> DataFrame:
    """The six categories with their published index range and health advice."""
    return spark.createDataFrame(
        list(A.CATEGORY_ADVISORY),
        "aqi_category string, aqi_low int, aqi_high int, health_implications string")


def aqi_category_advisory(spark: SparkSession, base: str) -> DataFrame:
    """Every category's range and advice with its number of indexed readings (0 if none).

    Readings are matched by label, never by range, since the integer ranges leave gaps."""
    counts = category_counts(pipeline(spark, base).indexed)
    advisory = advisory_table(spark)
    joined = advisory.join(F.broadcast(counts), on="aqi_category", how="left")
    return joined.select("aqi_category", "aqi_low", "aqi_high", "health_implications",
                         F.coalesce("count", F.lit(0)).cast("bigint").alias("readings"))


def _advisory_values() -> str:
    return ", ".join(f"('{c}', {lo}, {hi}, '{t}')" for c, lo, hi, t in A.CATEGORY_ADVISORY)


AQI_CATEGORY_ADVISORY_SQL = Q.with_stages(Q.INDEXED_READINGS + f""",
advisory(aqi_category, aqi_low, aqi_high, health_implications) AS (VALUES {_advisory_values()})""",
                                          """
SELECT a.aqi_category, CAST(a.aqi_low AS INTEGER) AS aqi_low,
       CAST(a.aqi_high AS INTEGER) AS aqi_high, a.health_implications,
       (SELECT count(*) FROM indexed_readings i WHERE i.aqi_category = a.aqi_category) AS readings
FROM advisory a""")


def dominant_pollutant_share(spark: SparkSession, base: str) -> DataFrame:
    """Per zone, how often each pollutant sets the overall AQI, and its share of the zone."""
    counts = (dominant_pollutant(pipeline(spark, base).indexed)
              .groupBy("zone", "dominant_pollutant").agg(F.count(F.lit(1)).alias("readings")))
    # The window runs over the aggregated (zone, pollutant) rows: six per zone at most.
    zone_total = F.sum("readings").over(Window.partitionBy("zone"))
    return counts.withColumn("share", F.col("readings") / zone_total)


DOMINANT_POLLUTANT_SHARE_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT zone, dominant_pollutant, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share
FROM (SELECT zone, CASE WHEN aqi_pm25 = aqi THEN 'pm25' WHEN aqi_pm10 = aqi THEN 'pm10'
                        WHEN aqi_o3 = aqi THEN 'o3' WHEN aqi_no2 = aqi THEN 'no2'
                        WHEN aqi_so2 = aqi THEN 'so2' WHEN aqi_co = aqi THEN 'co' END
                   AS dominant_pollutant FROM indexed_readings)
GROUP BY zone, dominant_pollutant""")


def category_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Per zone, counts of category changes (same-category pairs included) between each
    sensor's consecutive readings; the zone is the later reading's."""
    ix = pipeline(spark, base).indexed.select("sensor_id", "datetime", "zone", "aqi_category")
    pairs = (ix.withColumn("from_category", F.lag("aqi_category").over(sensor_series()))
             .filter(F.col("from_category").isNotNull()))
    return (pairs.groupBy("zone", "from_category",
                          F.col("aqi_category").alias("to_category"))
            .agg(F.count(F.lit(1)).alias("transitions")))


CATEGORY_TRANSITIONS_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT zone, from_category, to_category, count(*) AS transitions FROM (
  SELECT zone, lag(aqi_category) OVER (PARTITION BY sensor_id ORDER BY datetime) AS from_category,
         aqi_category AS to_category FROM indexed_readings)
WHERE from_category IS NOT NULL GROUP BY zone, from_category, to_category""")

UNHEALTHY_LEVEL = 150.0


def unhealthy_episodes(spark: SparkSession, base: str, level: float = UNHEALTHY_LEVEL) -> DataFrame:
    """Each sensor's maximal runs of consecutive whole hours with AQI above `level`.

    A run breaks at a reading at or below the level or at a missing hour. Runs are numbered
    with a running count of run starts over the sensor's series (gaps and islands), then
    aggregated; all windows share one partitioning by sensor.
    """
    ix = pipeline(spark, base).indexed.select("sensor_id", "datetime", "zone", "aqi")
    w = sensor_series()
    high = F.col("aqi") > F.lit(float(level))
    prev_high = F.lag(high).over(w)
    prev_dt = F.lag("datetime").over(w)
    continues = F.coalesce(prev_high, F.lit(False)) & (
        prev_dt == F.col("datetime") - F.expr("INTERVAL 1 HOUR"))
    starts = ix.withColumn("_high", high).withColumn(
        "_start", (high & ~continues).cast("int"))
    numbered = starts.withColumn(
        "_episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.filter("_high")
    return (runs.groupBy("sensor_id", "_episode")
            .agg(F.min("datetime").alias("start_hour"), F.max("datetime").alias("end_hour"),
                 F.min_by("zone", "datetime").alias("zone"),
                 F.count(F.lit(1)).alias("hours"), F.max("aqi").alias("peak_aqi"),
                 F.avg("aqi").alias("mean_aqi"))
            .select("sensor_id", "start_hour", "end_hour", "zone", "hours", "peak_aqi",
                    "mean_aqi"))


UNHEALTHY_EPISODES_SQL = Q.with_stages(Q.INDEXED_READINGS + """,
flagged AS (
  SELECT sensor_id, datetime, zone, aqi, aqi > 150 AS high,
         coalesce(lag(aqi > 150) OVER w, false)
           AND lag(datetime) OVER w = datetime - INTERVAL 1 HOUR AS cont
  FROM indexed_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY datetime)),
numbered AS (
  SELECT *, sum(CASE WHEN high AND NOT cont THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS ep
  FROM flagged)""", """
SELECT sensor_id, min(datetime) AS start_hour, max(datetime) AS end_hour,
       arg_min_null(zone, datetime) AS zone, count(*) AS hours, max(aqi) AS peak_aqi,
       avg(aqi) AS mean_aqi
FROM numbered WHERE high GROUP BY sensor_id, ep""")


def zone_daily_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Per zone and calendar day: readings, mean and worst AQI, the worst hour's category
    and the number of readings above the unhealthy level."""
    ix = pipeline(spark, base).indexed
    daily = ix.groupBy("zone", F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.count_if(F.col("aqi") > F.lit(UNHEALTHY_LEVEL)).alias("unhealthy_readings"))
    return daily.select("zone", "date", "readings", "mean_aqi", "max_aqi",
                        A.category("max_aqi").alias("worst_category"), "unhealthy_readings")


ZONE_DAILY_AQI_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT zone, date, readings, mean_aqi, max_aqi, {cat} AS worst_category, unhealthy_readings
FROM (SELECT zone, CAST(datetime AS DATE) AS date, count(*) AS readings, avg(aqi) AS mean_aqi,
             max(aqi) AS max_aqi, count(*) FILTER (WHERE aqi > 150) AS unhealthy_readings
      FROM indexed_readings GROUP BY 1, 2)""".format(cat=A.sql_category("max_aqi")))


def zone_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean AQI and PM2.5 by zone and hour of day."""
    ix = pipeline(spark, base).indexed
    return ix.groupBy("zone", F.hour("datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("mean_aqi"),
        F.avg("pm25").alias("mean_pm25"))


ZONE_HOUR_PROFILE_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT zone, hour(datetime) AS hour, count(*) AS readings, avg(aqi) AS mean_aqi,
       avg(pm25) AS mean_pm25
FROM indexed_readings GROUP BY 1, 2""")


def zone_season_rollup(spark: SparkSession, base: str) -> DataFrame:
    """AQI by zone and season, by zone, and overall, in one rollup aggregate."""
    ix = pipeline(spark, base).indexed.withColumn("season", season("datetime"))
    rolled = ix.rollup("zone", "season").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("readings"),
        F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("max_aqi"))
    level = (F.when(F.col("_gid") == 0, "zone_season").when(F.col("_gid") == 1, "zone")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "zone", "season", "readings", "mean_aqi",
                         "max_aqi")


ZONE_SEASON_ROLLUP_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT CASE grouping(zone, season) WHEN 0 THEN 'zone_season' WHEN 1 THEN 'zone' ELSE 'all' END
         AS level, zone, season, count(*) AS readings, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM (SELECT *, {season} AS season FROM indexed_readings)
GROUP BY ROLLUP (zone, season)""".format(season=sql_season("datetime")))


def station_worst_hours(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each station's `k` readings with the highest AQI (then earliest, then smallest id).

    Spark plans `row_number() <= k` as a group limit applied before the shuffle as well as
    after it, so even the busiest station sends only k rows per task across the network.
    """
    ix = pipeline(spark, base).indexed.filter(F.col("station_id").isNotNull())
    w = Window.partitionBy("station_id").orderBy(F.desc("aqi"), F.asc("datetime"),
                                                 F.asc("reading_id"))
    ranked = ix.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("station_id", "rank", "reading_id", "sensor_id", "datetime", "aqi",
                         "aqi_category")


STATION_WORST_HOURS_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT station_id, CAST(rank AS INTEGER) AS rank, reading_id, sensor_id, datetime, aqi,
       aqi_category FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id
                               ORDER BY aqi DESC, datetime, reading_id) AS rank
  FROM indexed_readings WHERE station_id IS NOT NULL)
WHERE rank <= 3""")


def station_monthly_exceedance(spark: SparkSession, base: str) -> DataFrame:
    """Per station and month: readings, readings above the unhealthy level, their share and
    the maximum AQI."""
    ix = pipeline(spark, base).indexed.filter(F.col("station_id").isNotNull())
    monthly = ix.groupBy("station_id", F.trunc(F.to_date("datetime"), "month").alias("month"))
    return monthly.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("aqi") > F.lit(UNHEALTHY_LEVEL)).alias("exceedances"),
        F.max("aqi").alias("max_aqi")).select(
        "station_id", "month", "readings", "exceedances",
        (F.col("exceedances") / F.col("readings")).alias("share"), "max_aqi")


STATION_MONTHLY_EXCEEDANCE_SQL = Q.with_stages(Q.INDEXED_READINGS, """
SELECT station_id, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS readings,
       count(*) FILTER (WHERE aqi > 150) AS exceedances,
       count(*) FILTER (WHERE aqi > 150) / count(*) AS share, max(aqi) AS max_aqi
FROM indexed_readings WHERE station_id IS NOT NULL GROUP BY 1, 2""")
