"""Reports over scored rows: each model run's predictions next to the actual AQI.

Scored rows pair a run's prediction with the indexed reading it scored (see
`operators.scoring`). Every report here works per run_id, so several runs are evaluated in
one pass; per-run top-k and page queries rely on Spark's group limit, which trims each
task's rows before the shuffle, so a large run never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlytics.functions import aqi as A
from airlytics.functions.rounding import round_half_up, sql_round_half_up
from airlytics.plans import sql_stages as Q
from airlytics.plans.air_reports import zone_statistics
from airlytics.plans.pipeline import pipeline
from airlytics.storage import table_location

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
EXPORT_COLUMNS = ("run_id", "reading_id", "datetime", "zone", "pm25", "pm10", "no2", "co",
                  "so2", "o3", "temp", "rh", "wind", "aqi", "prediction", "aqi_category")


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return pipeline(spark, base).scored


def _error() -> Column:
    return F.col("aqi") - F.col("prediction")


def export_rows(scored: DataFrame) -> DataFrame:
    return scored.select(*[round_half_up("prediction", 2).alias("prediction")
                           if c == "prediction" else F.col(c) for c in EXPORT_COLUMNS])


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV with a header row and read it back with the same declared schema."""
    opts = {"header": "true", "timestampNTZFormat": TIMESTAMP_TEXT}
    df.write.mode("overwrite").options(**opts).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**opts).csv(path)


def predictions_export(spark: SparkSession, base: str) -> DataFrame:
    """Every scored row with its reading, actual AQI, category and the prediction (2 dp),
    written as CSV with a header; the written file is read back and returned."""
    rows = export_rows(_scored(spark, base))
    return write_csv(rows, table_location(spark, "predictions_export", base))


PREDICTIONS_EXPORT_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, reading_id, datetime, zone, pm25, pm10, no2, co, so2, o3, temp, rh, wind, aqi,
       {p} AS prediction, aqi_category FROM scored_rows""".format(
    p=sql_round_half_up("prediction", 2)))


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per run: test rows, RMSE, MAE, R-squared (NULL for constant actuals) and the
    dashboard's accuracy percent (100 * R-squared, 2 dp)."""
    return metrics_of(_scored(spark, base))


def metrics_of(scored: DataFrame) -> DataFrame:
    err = _error()
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_records"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("aqi") * F.count(F.lit(1))).alias("_sst"))
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") != 0, F.col("_sst")))
    return per_run.select("run_id", "test_records", "rmse", "mae", r2.alias("r2"),
                          round_half_up(F.lit(100.0) * r2, 2).alias("accuracy_percent"))


REGRESSION_METRICS_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, test_records, rmse, mae, r2, {acc} AS accuracy_percent FROM (
  SELECT run_id, count(*) AS test_records, sqrt(avg((aqi - prediction) ^ 2)) AS rmse,
         avg(abs(aqi - prediction)) AS mae,
         1 - sum((aqi - prediction) ^ 2) / nullif(var_pop(aqi) * count(*), 0) AS r2
  FROM scored_rows GROUP BY run_id)""".format(acc=sql_round_half_up("100 * r2", 2)))


def residual_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: count and statistics of the error (aqi - prediction) and its absolute value."""
    return residuals_of(_scored(spark, base))


def residuals_of(scored: DataFrame) -> DataFrame:
    err = _error()
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("count"), F.avg(err).alias("mean_error"),
        F.stddev_samp(err).alias("stddev_error"), F.min(err).alias("min_error"),
        F.max(err).alias("max_error"), F.avg(F.abs(err)).alias("mean_abs_error"),
        F.max(F.abs(err)).alias("max_abs_error"))


RESIDUAL_SUMMARY_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, count(*) AS count, avg(aqi - prediction) AS mean_error,
       stddev_samp(aqi - prediction) AS stddev_error, min(aqi - prediction) AS min_error,
       max(aqi - prediction) AS max_error, avg(abs(aqi - prediction)) AS mean_abs_error,
       max(abs(aqi - prediction)) AS max_abs_error
FROM scored_rows GROUP BY run_id""")

HISTOGRAM_BINS = 50
# Bands of a histogram bin by the absolute value of its left edge.
SMALL_EDGE = 5.0
MEDIUM_EDGE = 15.0


def residual_histogram(spark: SparkSession, base: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per run, an equal-width histogram of errors from the smallest to the largest, every
    bin present (empty ones with count 0); the maximum falls in the last bin."""
    scored = _scored(spark, base).select("run_id", _error().alias("err"))
    bounds = scored.groupBy("run_id").agg(F.min("err").alias("lo"), F.max("err").alias("hi"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per run: broadcasting the bounds back to the scored rows is bounded.
    near = F.floor((F.col("err") - F.col("lo")) / F.col("width"))

    def edge(number: Column) -> Column:
        return F.col("lo") + number.cast("double") * F.col("width")

    # The division may be off by one at an edge, so the bin follows from the edges reported.
    exact = near + F.when(F.col("err") < edge(near), 0).when(F.col("err") >= edge(near + 1), 2).otherwise(1)
    b = (F.when(F.col("width") == 0, F.lit(1))
         .otherwise(F.least(exact, F.lit(bins))).cast("int"))
    counts = (scored.join(F.broadcast(bounds), "run_id").withColumn("bin", b)
              .groupBy("run_id", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    left = F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("width")
    right = F.col("lo") + F.col("bin").cast("double") * F.col("width")
    band = (F.when(F.abs(F.col("left_edge")) < SMALL_EDGE, "small")
            .when(F.abs(F.col("left_edge")) < MEDIUM_EDGE, "medium").otherwise("large"))
    return (grid.join(counts, ["run_id", "bin"], "left")
            .select("run_id", "bin", left.alias("left_edge"), right.alias("right_edge"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .withColumn("band", band))


RESIDUAL_HISTOGRAM_SQL = Q.with_stages(Q.SCORED_ROWS + """,
errs AS (SELECT run_id, aqi - prediction AS err FROM scored_rows),
bounds AS (SELECT run_id, min(err) AS lo, max(err) AS hi, (max(err) - min(err)) / 50.0 AS width
           FROM errs GROUP BY run_id),
binned AS (
  SELECT e.run_id, CASE WHEN b.width = 0 THEN 1
                        ELSE (SELECT max(n) FROM range(1, 51) t(n)
                              WHERE b.lo + (n - 1) * b.width <= e.err) END AS bin
  FROM errs e JOIN bounds b USING (run_id)),
counts AS (SELECT run_id, bin, count(*) AS n FROM binned GROUP BY run_id, bin),
grid AS (SELECT b.*, CAST(g.bin AS INTEGER) AS bin FROM bounds b, range(1, 51) g(bin))""", """
SELECT g.run_id, g.bin, g.lo + (g.bin - 1) * g.width AS left_edge, g.lo + g.bin * g.width AS right_edge,
       coalesce(c.n, 0) AS count,
       CASE WHEN abs(g.lo + (g.bin - 1) * g.width) < 5 THEN 'small'
            WHEN abs(g.lo + (g.bin - 1) * g.width) < 15 THEN 'medium' ELSE 'large' END AS band
FROM grid g LEFT JOIN counts c ON c.run_id = g.run_id AND c.bin = g.bin""")


def calibration_line(spark: SparkSession, base: str) -> DataFrame:
    """Per run: least-squares line prediction = intercept + slope * aqi and the Pearson
    correlation; NULL where the actual (or, for correlation, either side) is constant."""
    agg = _scored(spark, base).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("count"), F.covar_samp("aqi", "prediction").alias("_cov"),
        F.var_samp("aqi").alias("_vx"), F.var_samp("prediction").alias("_vy"),
        F.avg("aqi").alias("_mx"), F.avg("prediction").alias("_my"))
    slope = F.try_divide(F.col("_cov"), F.when(F.col("_vx") > 0, F.col("_vx")))
    corr = F.try_divide(F.col("_cov"), F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                                              F.sqrt(F.col("_vx") * F.col("_vy"))))
    return agg.select("run_id", "count", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      corr.alias("correlation"))


CALIBRATION_LINE_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, count, slope, my - slope * mx AS intercept, correlation FROM (
  SELECT run_id, count(*) AS count, avg(aqi) AS mx, avg(prediction) AS my,
         CASE WHEN var_samp(aqi) > 0 THEN covar_samp(aqi, prediction) / var_samp(aqi) END AS slope,
         CASE WHEN var_samp(aqi) > 0 AND var_samp(prediction) > 0
              THEN covar_samp(aqi, prediction) / sqrt(var_samp(aqi) * var_samp(prediction)) END
           AS correlation
  FROM scored_rows GROUP BY run_id)""")


def error_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Per run and actual category: mean absolute error (2 dp) and rows, smallest first."""
    return errors_by_category_of(_scored(spark, base))


def errors_by_category_of(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("run_id", "aqi_category")
            .agg(round_half_up(F.avg(F.abs(_error())), 2).alias("mean_abs_error"),
                 F.count(F.lit(1)).alias("count"))
            .orderBy("run_id", "mean_abs_error", "aqi_category"))


ERROR_BY_CATEGORY_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, aqi_category, {m} AS mean_abs_error, count(*) AS count
FROM scored_rows GROUP BY run_id, aqi_category
ORDER BY run_id, mean_abs_error, aqi_category""".format(
    m=sql_round_half_up("avg(abs(aqi - prediction))", 2)))

ZONE_RISK_NAMES = {"avg": "avg_predicted_aqi", "max": "max_predicted_aqi",
                   "min": "min_predicted_aqi", "std": "std_predicted_aqi",
                   "count": "num_records"}


def zone_risk_rows(scored: DataFrame) -> DataFrame:
    stats = zone_statistics(scored, "prediction", ["run_id", "zone"], ZONE_RISK_NAMES)
    return stats.orderBy("run_id", F.desc("avg_predicted_aqi"), F.asc_nulls_last("zone"))


def zone_risk_export(spark: SparkSession, base: str) -> DataFrame:
    """Per run and zone: predicted-AQI statistics (2 dp), rows and risk level, written as
    CSV with a header; the written file is read back and returned."""
    rows = zone_risk_rows(_scored(spark, base))
    written = write_csv(rows, table_location(spark, "zone_risk_export", base))
    return written.orderBy("run_id", F.desc("avg_predicted_aqi"), F.asc_nulls_last("zone"))


def _zone_risk_sql() -> str:
    return """
zone_risk AS (
  SELECT run_id, zone, avg_predicted_aqi, max_predicted_aqi, min_predicted_aqi,
         std_predicted_aqi, num_records, {risk} AS risk_level FROM (
    SELECT run_id, zone, {a} AS avg_predicted_aqi, {mx} AS max_predicted_aqi,
           {mn} AS min_predicted_aqi, {sd} AS std_predicted_aqi, count(*) AS num_records
    FROM scored_rows GROUP BY run_id, zone))""".format(
        a=sql_round_half_up("avg(prediction)", 2), mx=sql_round_half_up("max(prediction)", 2),
        mn=sql_round_half_up("min(prediction)", 2),
        sd=sql_round_half_up("stddev_samp(prediction)", 2),
        risk=A.sql_risk_level("avg_predicted_aqi"))


ZONE_RISK_EXPORT_SQL = Q.with_stages(Q.SCORED_ROWS + "," + _zone_risk_sql(), """
SELECT * FROM zone_risk ORDER BY run_id, avg_predicted_aqi DESC, zone NULLS LAST""")


def high_risk_zones(spark: SparkSession, base: str, threshold: float = 150.0,
                    fallback: int = 5) -> DataFrame:
    """Per run, the zones whose rounded mean prediction is above `threshold`; a run with
    none gets its `fallback` worst zones instead (ties to the smaller zone, NULL last)."""
    zones = zone_risk_rows(_scored(spark, base))
    # The windows run over the per-zone rows: a handful per run.
    run = Window.partitionBy("run_id")
    order = Window.partitionBy("run_id").orderBy(F.desc("avg_predicted_aqi"),
                                                 F.asc_nulls_last("zone"))
    above = F.col("avg_predicted_aqi") > F.lit(float(threshold))
    marked = (zones.withColumn("_any", F.max(above.cast("int")).over(run))
              .withColumn("_rank", F.row_number().over(order)))
    keep = ((F.col("_any") == 1) & above) | ((F.col("_any") == 0) & (F.col("_rank") <= fallback))
    return (marked.filter(keep).drop("_any", "_rank")
            .orderBy("run_id", F.desc("avg_predicted_aqi"), F.asc_nulls_last("zone")))


HIGH_RISK_ZONES_SQL = Q.with_stages(Q.SCORED_ROWS + "," + _zone_risk_sql(), """
SELECT run_id, zone, avg_predicted_aqi, max_predicted_aqi, min_predicted_aqi, std_predicted_aqi,
       num_records, risk_level FROM (
  SELECT *, max(CASE WHEN avg_predicted_aqi > 150 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id) AS any_,
         row_number() OVER (PARTITION BY run_id ORDER BY avg_predicted_aqi DESC, zone NULLS LAST) AS rk
  FROM zone_risk)
WHERE (any_ = 1 AND avg_predicted_aqi > 150) OR (any_ = 0 AND rk <= 5)
ORDER BY run_id, avg_predicted_aqi DESC, zone NULLS LAST""")


def hourly_means(scored: DataFrame) -> DataFrame:
    return scored.groupBy("run_id", F.hour("datetime").alias("hour")).agg(
        F.avg("prediction").alias("_avg"), F.max("prediction").alias("_max"),
        F.count(F.lit(1)).alias("count"))


def hourly_risk(spark: SparkSession, base: str) -> DataFrame:
    """Per run and hour of day: mean and maximum prediction (2 dp) and rows."""
    return hourly_risk_of(_scored(spark, base))


def hourly_risk_of(scored: DataFrame) -> DataFrame:
    h = hourly_means(scored)
    return h.select("run_id", "hour", round_half_up("_avg", 2).alias("avg_predicted_aqi"),
                    round_half_up("_max", 2).alias("max_aqi"), "count").orderBy("run_id", "hour")


HOURLY_RISK_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, hour(datetime) AS hour, {a} AS avg_predicted_aqi, {m} AS max_aqi, count(*) AS count
FROM scored_rows GROUP BY 1, 2 ORDER BY 1, 2""".format(
    a=sql_round_half_up("avg(prediction)", 2), m=sql_round_half_up("max(prediction)", 2)))


def peak_hours(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per run, the `k` hours of day with the highest mean prediction (2 dp), earlier hour
    first on ties; rank 1 is the worst hour."""
    h = hourly_means(_scored(spark, base)).select(
        "run_id", "hour", round_half_up("_avg", 2).alias("avg_aqi"))
    w = Window.partitionBy("run_id").orderBy(F.desc("avg_aqi"), F.asc("hour"))
    ranked = h.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("run_id", "rank", "hour", "avg_aqi")


PEAK_HOURS_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, CAST(rank AS INTEGER) AS rank, hour, avg_aqi FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY avg_aqi DESC, hour) AS rank FROM (
    SELECT run_id, hour(datetime) AS hour, {a} AS avg_aqi FROM scored_rows GROUP BY 1, 2))
WHERE rank <= 5""".format(a=sql_round_half_up("avg(prediction)", 2)))


def hourly_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the hours of day with the highest and lowest mean prediction (unrounded),
    the earliest hour winning ties."""
    h = hourly_means(_scored(spark, base))
    return h.groupBy("run_id").agg(
        F.max_by("hour", F.struct(F.col("_avg"), -F.col("hour"))).alias("worst_hour"),
        F.max("_avg").alias("worst_avg"),
        F.min_by("hour", F.struct(F.col("_avg"), F.col("hour"))).alias("best_hour"),
        F.min("_avg").alias("best_avg"))


HOURLY_EXTREMES_SQL = Q.with_stages(Q.SCORED_ROWS + """,
hourly AS (SELECT run_id, hour(datetime) AS hour, avg(prediction) AS a FROM scored_rows GROUP BY 1, 2)""",
                                    """
SELECT run_id,
       CAST(arg_max(hour, (a, -hour)) AS INTEGER) AS worst_hour, max(a) AS worst_avg,
       CAST(arg_min(hour, (a, hour)) AS INTEGER) AS best_hour, min(a) AS best_avg
FROM hourly GROUP BY run_id""")


def sample_columns() -> dict[str, Column]:
    """The dashboard's row form of a scored row, by output name."""
    cols = {"datetime": F.col("datetime").cast("string"), "zone": F.col("zone")}
    for c in ("pm25", "pm10", "no2", "co", "so2", "o3"):
        cols[c] = round_half_up(c, 2 if c == "co" else 1)
    cols["actual_aqi"] = round_half_up("aqi", 2)
    cols["predicted_aqi"] = round_half_up("prediction", 2)
    cols["error"] = round_half_up(F.abs(_error()), 2)
    cols["aqi_category"] = F.col("aqi_category")
    return cols


def prediction_sample(spark: SparkSession, base: str, n: int = 500) -> DataFrame:
    """Per run, the dashboard table of the `n` scored rows with the smallest reading_id."""
    return sample_of(_scored(spark, base), n)


def sample_of(scored: DataFrame, n: int = 500) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("reading_id")
    first = scored.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return first.select("run_id", "reading_id",
                        *[c.alias(name) for name, c in sample_columns().items()])


def _sample_sql_columns() -> str:
    r = sql_round_half_up
    return (f"strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime, zone, "
            f"{r('pm25', 1)} AS pm25, {r('pm10', 1)} AS pm10, {r('no2', 1)} AS no2, "
            f"{r('co', 2)} AS co, {r('so2', 1)} AS so2, {r('o3', 1)} AS o3, "
            f"{r('aqi', 2)} AS actual_aqi, {r('prediction', 2)} AS predicted_aqi, "
            f"{r('abs(aqi - prediction)', 2)} AS error, aqi_category")


PREDICTION_SAMPLE_SQL = Q.with_stages(Q.SCORED_ROWS, f"""
SELECT run_id, reading_id, {_sample_sql_columns()} FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY reading_id) AS rn FROM scored_rows)
WHERE rn <= 500""")


def _readable(c: Column) -> Column:
    return F.translate(F.lower(c), "_", " ")


def predictions_page(spark: SparkSession, base: str, run_id: int = 501, zone: str = "central",
                     category: str = "unhealthy", page: int = 2,
                     per_page: int = 20) -> DataFrame:
    """One page of a run's scored rows filtered by zone text and category slug.

    Zone matches when the lower-cased zone, underscores read as spaces, contains the
    parameter read the same way; the category slug maps to its label (other text is used
    as given). 'all' disables a filter. Every row carries the match total, the page count
    max(1, ceil(total / per_page)) and the page number.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be at least 1")
    rows = _scored(spark, base).filter(F.col("run_id") == F.lit(run_id))
    if zone.lower() != "all":
        wanted = zone.lower().replace("_", " ")
        rows = rows.filter(F.col("zone").isNotNull() & _readable(F.col("zone")).contains(wanted))
    if category.lower() != "all":
        label = A.CATEGORY_SLUGS.get(category.lower(), category)
        rows = rows.filter(F.col("aqi_category") == F.lit(label))
    total = rows.select(F.count(F.lit(1))).scalar()
    pages = F.greatest(F.lit(1), F.ceil(total / F.lit(per_page))).cast("bigint")
    form = sample_columns()
    shown = ("datetime", "zone", "actual_aqi", "predicted_aqi", "error", "aqi_category")
    paged = (rows.orderBy("reading_id").offset((page - 1) * per_page).limit(per_page)
             .select("reading_id", *[form[name].alias(name) for name in shown]))
    return paged.select("reading_id", "datetime", "zone", "actual_aqi", "predicted_aqi",
                        "error", "aqi_category", total.alias("total"), pages.alias("pages"),
                        F.lit(page).cast("int").alias("page"))


PREDICTIONS_PAGE_SQL = Q.with_stages(Q.SCORED_ROWS + """,
matches AS (
  SELECT * FROM scored_rows
  WHERE run_id = 501 AND zone IS NOT NULL
    AND contains(replace(lower(zone), '_', ' '), 'central') AND aqi_category = 'Unhealthy'),
tot AS (SELECT count(*) AS total, CAST(greatest(1, ceil(count(*) / 20.0)) AS BIGINT) AS pages
        FROM matches)""", f"""
SELECT reading_id, datetime, zone, actual_aqi, predicted_aqi, error, aqi_category, total, pages,
       CAST(2 AS INTEGER) AS page FROM (
  SELECT reading_id, {_sample_sql_columns()} FROM matches ORDER BY reading_id LIMIT 20 OFFSET 20)
CROSS JOIN tot""")

FEATURES_COUNT = 22


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the dashboard headline: raw, clean and test rows, feature and zone counts,
    mean prediction (2 dp) and its category."""
    p = pipeline(spark, base)
    totals = p.raw.select(F.count(F.lit(1))).scalar()
    clean = p.indexed.select(F.count(F.lit(1))).scalar()
    per_run = p.scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_records"),
        F.count_distinct("zone").alias("zones_count"),
        round_half_up(F.avg("prediction"), 2).alias("avg_aqi"))
    return (per_run
            .select("run_id", totals.alias("total_records"), clean.alias("clean_records"),
                    "test_records",
                    F.lit(FEATURES_COUNT).cast("int").alias("features_count"), "zones_count",
                    "avg_aqi", A.category("avg_aqi").alias("avg_category")))


RUN_SUMMARY_SQL = Q.with_stages(Q.SCORED_ROWS, """
SELECT run_id, (SELECT count(*) FROM air_readings) AS total_records,
       (SELECT count(*) FROM indexed_readings) AS clean_records, test_records,
       CAST(22 AS INTEGER) AS features_count, zones_count, avg_aqi, {cat} AS avg_category FROM (
  SELECT run_id, count(*) AS test_records, count(DISTINCT zone) AS zones_count,
         {a} AS avg_aqi FROM scored_rows GROUP BY run_id)""".format(
    a=sql_round_half_up("avg(prediction)", 2), cat=A.sql_category("avg_aqi")))
