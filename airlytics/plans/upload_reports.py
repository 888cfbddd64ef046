"""Air quality from the stations' CSV uploads, alone and beside the sensor stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.operators import cleaning, indexing
from airlytics.operators import uploads as U
from airlytics.plans import sql_stages as Q
from airlytics.plans.air_reports import zone_risk
from airlytics.plans.pipeline import pipeline
from airlytics.plans.uploads import classified_sql, ingest_csv_uploads
from airlytics.sources import tables
from airlytics.storage import table_location, write_table

UPLOAD_INDEX_COLUMNS: tuple[str, ...] = (
    "station_id", "datetime", "zone", *S.MEASURES, *indexing.SUB_INDEX_COLUMNS, "aqi",
    "aqi_category")
HOUR = ["station_id", "datetime"]


def csv_air_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """The batch analysis for stations that only upload files: clean and index the uploaded
    readings, store them with a risk report per zone, and return them.

    Missing values are filled from the uploads alone. Bad lines are quarantined on the way.
    """
    clean = cleaning.clean_readings(ingest_csv_uploads(spark, base), tables.stations(spark, base),
                                    ("station_id", "datetime", "zone", *S.MEASURES))
    indexed = write_table(indexing.index_readings(clean).select(*UPLOAD_INDEX_COLUMNS),
                          table_location(spark, "upload_indexed", base))
    write_table(zone_risk(indexed), table_location(spark, "upload_zone_risk", base))
    return indexed


CSV_AIR_QUALITY_SQL = Q.with_stages(
    classified_sql() + ",\n" + Q.INDEXED_READINGS.replace(Q.CURRENT_READINGS, """
current_readings AS (
  SELECT NULL AS reading_id, NULL AS sensor_id, * FROM ranked WHERE rn = 1)""").strip(),
    f"SELECT {', '.join(UPLOAD_INDEX_COLUMNS)} FROM indexed_readings")


def hours_of_both(uploaded: DataFrame, streamed: DataFrame) -> DataFrame:
    """Per station and hour of either side: whether each side has it (`in_upload`, `in_stream`)
    and its values (`upload_pm25`, `stream_pm25`, ...), those of the stream being means over the
    station's sensors. Both sides are already spread by station and hour, so the join moves no
    row again."""
    left = cleaning.missing_to_null(uploaded).select(
        *HOUR, F.lit(True).alias("in_upload"), *[F.col(m).alias(f"upload_{m}") for m in S.MEASURES])
    right = cleaning.missing_to_null(streamed).groupBy(*HOUR).agg(
        F.lit(True).alias("in_stream"), *[F.avg(m).alias(f"stream_{m}") for m in S.MEASURES])
    return left.join(right, HOUR, "full").fillna(False, ["in_upload", "in_stream"])


def compare_measures(hours: DataFrame) -> DataFrame:
    """Per station and measure: hours that one side or both have, and how far the values of
    hours with both differ."""
    def compared(m: str):
        upload, stream = F.col(f"upload_{m}"), F.col(f"stream_{m}")
        gap = F.abs(upload - stream)
        return F.struct(
            F.lit(m).alias("measure"), F.count(gap).alias("compared_hours"),
            F.avg(F.when(gap.isNotNull(), upload)).alias("upload_mean"),
            F.avg(F.when(gap.isNotNull(), stream)).alias("stream_mean"),
            F.avg(gap).alias("mean_abs_difference"), F.max(gap).alias("max_abs_difference"))

    counts = {"upload_only_hours": F.col("in_upload") & ~F.col("in_stream"),
              "stream_only_hours": F.col("in_stream") & ~F.col("in_upload"),
              "both_hours": F.col("in_upload") & F.col("in_stream")}
    per_station = hours.groupBy("station_id").agg(
        *[F.count_if(c).alias(name) for name, c in counts.items()],
        F.array(*map(compared, S.MEASURES)).alias("_measures"))
    spread = per_station.select("station_id", *counts, F.explode("_measures").alias("_m"))
    return spread.select("station_id", "_m.measure", *counts, "_m.compared_hours", "_m.upload_mean",
                         "_m.stream_mean", "_m.mean_abs_difference", "_m.max_abs_difference")


def upload_stream_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Do the uploaded files and the sensor stream tell the same story? Per station and measure,
    the hours only one of them has and the differences where both have a value.

    The comparison of every single hour is stored too, to look up where they part.
    """
    stations = tables.stations(spark, base)
    lines = tables.csv_uploads(spark, base).unionByName(tables.backfill_uploads(spark, base))
    uploaded = U.typed_readings(U.classify_lines(lines, stations))
    streamed = (pipeline(spark, base).current_of("station_id", "datetime", *S.MEASURES)
                .join(stations.select("station_id"), "station_id", "left_semi"))
    hours = write_table(hours_of_both(uploaded, streamed),
                        table_location(spark, "upload_stream_hours", base))
    return compare_measures(hours)


UPLOAD_STREAM_RECONCILIATION_SQL = Q.with_stages(
    classified_sql("(FROM csv_uploads UNION ALL FROM backfill_uploads)") + ","
    + Q.CURRENT_READINGS + """,
u AS (SELECT station_id, datetime, unnest([{names}]) AS measure, unnest([{values}]) AS v
      FROM ranked WHERE rn = 1),
s AS (SELECT station_id, datetime, unnest([{names}]) AS measure, unnest([{values}]) AS v
      FROM current_readings WHERE station_id IN (SELECT station_id FROM stations)),
uv AS (SELECT station_id, datetime, measure, true AS here,
              CASE WHEN NOT isnan(v) AND v NOT IN (-999, -1) THEN v END AS v FROM u),
sv AS (SELECT station_id, datetime, measure, true AS here,
              avg(v) FILTER (WHERE NOT isnan(v) AND v NOT IN (-999, -1)) AS v
       FROM s GROUP BY ALL)""".format(names=", ".join(f"'{m}'" for m in S.MEASURES),
                                     values=", ".join(S.MEASURES)), """
SELECT station_id, measure, count(*) FILTER (WHERE sv.here IS NULL) AS upload_only_hours,
       count(*) FILTER (WHERE uv.here IS NULL) AS stream_only_hours,
       count(*) FILTER (WHERE uv.here AND sv.here) AS both_hours,
       count(uv.v - sv.v) AS compared_hours,
       avg(uv.v) FILTER (WHERE sv.v IS NOT NULL) AS upload_mean,
       avg(sv.v) FILTER (WHERE uv.v IS NOT NULL) AS stream_mean,
       avg(abs(uv.v - sv.v)) AS mean_abs_difference, max(abs(uv.v - sv.v)) AS max_abs_difference
FROM uv FULL JOIN sv USING (station_id, datetime, measure)
GROUP BY station_id, measure""")
