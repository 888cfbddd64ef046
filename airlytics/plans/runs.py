"""End-to-end runs: the batch job, the dashboard's variant, and the dashboard result bundle.

Each run stores every stage it produces under one run folder in the shared location and
reads the next stage from the stored table, so a lost executor costs at most the stage it
was working on, and every stage's output stays available for inspection. Each run returns
one row per stored output: its name, row count and location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.functions import aqi as A
from airlytics.functions.rounding import round_half_up
from airlytics.functions.zones import zone_by_value
from airlytics.operators import cleaning, features, indexing
from airlytics.operators import model as M
from airlytics.operators.scoring import scored_rows
from airlytics.plans import air_reports, modeling, raw_profile, run_reports
from airlytics.plans.pipeline import pipeline
from airlytics.plans.readings_jobs import web_indexed
from airlytics.storage import stored_once, table_location, write_table

# run_id given to the predictions a run makes with its own freshly fitted model.
OWN_RUN_ID = 0


class RunOutputs:
    """Stores a run's outputs under one folder and records what was written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.written: list[tuple[str, int, str]] = []

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        stored = write_table(df, self.path(name))
        self.written.append((name, stored.count(), self.path(name)))
        return stored

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        stored = run_reports.write_csv(df, self.path(name))
        self.written.append((name, stored.count(), self.path(name)))
        return stored

    def note(self, name: str, rows: int, location: str) -> None:
        self.written.append((name, rows, location))

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(self.written,
                                          "output string, rows bigint, location string")


def _fit_and_score(train: DataFrame, test: DataFrame, numeric: tuple[str, ...],
                   settings: M.ForestSettings):
    model = M.fit_forest(train, numeric, settings)
    return model, model.transform(test)


def batch_air_quality_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch job: profile the delivered readings, clean and index them, build the
    feature table, split it, fit the forest, evaluate it, forecast the 24-hour scenario and
    export the predictions and the zone risk report."""
    out = RunOutputs(spark, table_location(spark, "batch_run", base))
    p = pipeline(spark, base)
    out.parquet("missing_value_profile", raw_profile.missing_value_profile(spark, base))
    out.parquet("measure_range_profile", raw_profile.measure_range_profile(spark, base))

    clean = out.parquet("clean_readings", p.clean)
    out.parquet("cleaning_audit", cleaning.cleaning_counts(p.current, clean))
    indexed = out.parquet("indexed_readings",
                          indexing.index_readings(clean).select(*indexing.INDEXED_COLUMNS))
    out.parquet("category_distribution", indexed.groupBy("aqi_category").agg(
        F.count(F.lit(1)).alias("count")))
    feats = out.parquet("feature_table", features.feature_table(indexed))

    rows = modeling.split_rows(feats)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model, predicted = _fit_and_score(train, test, features.NUMERIC_FEATURES, M.ForestSettings())
    model_path = out.path("forest_model")
    model.write().overwrite().save(model_path)
    out.note("forest_model", len(model.stages), model_path)

    scored = out.parquet("test_predictions", predicted.select(
        F.lit(OWN_RUN_ID).cast("bigint").alias("run_id"), *indexing.INDEXED_COLUMNS_NO_SUBS,
        "prediction"))
    out.parquet("regression_metrics", run_reports.metrics_of(scored))
    out.parquet("residual_summary", run_reports.residuals_of(scored))
    out.parquet("error_by_category", run_reports.errors_by_category_of(scored))
    out.parquet("feature_importance",
                modeling.importance_rows(spark, model, features.NUMERIC_FEATURES))
    forecast = model.transform(modeling.scenario_frame(feats)).select(
        "hour", "zone", round_half_up("prediction", 1).alias("predicted_aqi"),
        A.category("prediction").alias("predicted_category"))
    out.parquet("forecast_24h", forecast)
    out.csv("predictions_export", run_reports.export_rows(scored))
    out.csv("zone_risk_export", run_reports.zone_risk_rows(scored))
    out.parquet("hourly_risk", run_reports.hourly_risk_of(scored))
    return out.summary()


def web_analysis_run(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's variant end to end: its own cleaning and curves, 21 features, the
    value-based zones and a default forest, producing the dashboard result bundle."""
    out = RunOutputs(spark, table_location(spark, "web_run", base))
    p = pipeline(spark, base)
    current = p.current.withColumn("zone", zone_by_value("pm25"))
    indexed = out.parquet("web_indexed_readings", web_indexed(current, keep=("zone",)))
    rows = modeling.split_rows(features.web_time_features(indexed))
    rows = out.parquet("web_feature_table", rows)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model, predicted = _fit_and_score(train, test, features.WEB_NUMERIC_FEATURES, M.WEB_FOREST)
    scored = out.parquet("test_predictions", predicted.select(
        F.lit(OWN_RUN_ID).cast("bigint").alias("run_id"), "reading_id", "datetime", "zone",
        "pm25", "pm10", "no2", "co", "so2", "o3", "aqi", "aqi_category", "prediction"))
    _bundle(out, spark, base, scored, raw_total=p.raw, clean=indexed,
            importances=modeling.importance_rows(spark, model,
                                                 features.WEB_NUMERIC_FEATURES))
    return out.summary()


def _bundle(out: RunOutputs, spark: SparkSession, base: str, scored: DataFrame,
            raw_total: DataFrame, clean: DataFrame, importances: DataFrame | None) -> None:
    """The dashboard results of one set of scored rows."""
    metrics = run_reports.metrics_of(scored).select(
        "run_id", round_half_up("rmse", 2).alias("rmse"), round_half_up("mae", 2).alias("mae"),
        round_half_up("r2", 4).alias("r2"), "accuracy_percent")
    out.parquet("metrics", metrics)
    out.parquet("zones", air_reports.zone_statistics(
        scored, "prediction", ["run_id", "zone"],
        {"avg": "avg_aqi", "max": "max_aqi", "min": "min_aqi", "std": "std_aqi",
         "count": "count"}))
    out.parquet("hourly_pattern", scored.groupBy("run_id", F.hour("datetime").alias("hour"))
                .agg(round_half_up(F.avg("prediction"), 2).alias("avg_aqi")))
    out.parquet("category_distribution", scored.groupBy("run_id", "aqi_category").agg(
        F.count(F.lit(1)).alias("count")))
    summary = (scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_records"), F.count_distinct("zone").alias("zones_count"),
        round_half_up(F.avg("prediction"), 2).alias("avg_aqi"))
        .withColumn("total_records", raw_total.select(F.count(F.lit(1))).scalar())
        .withColumn("clean_records", clean.select(F.count(F.lit(1))).scalar())
        .withColumn("avg_category", A.category("avg_aqi")))
    out.parquet("data_summary", summary)
    out.parquet("pollutant_stats", raw_profile.pollutant_stats_web(spark, base))
    out.parquet("predictions_sample", run_reports.sample_of(scored))
    if importances is not None:
        out.parquet("feature_importance", importances)


DASHBOARD_RUN = 501


def dashboard_results_bundle(spark: SparkSession, base: str, run_id: int = DASHBOARD_RUN,
                             with_importances: bool = True) -> DataFrame:
    """Refresh every dashboard result of one stored model run at once. The run's scored rows
    are materialized once and every result is computed from them; importances come from the
    stored forest of this input."""
    out = RunOutputs(spark, table_location(spark, f"dashboard_{run_id}", base))
    p = pipeline(spark, base)
    run_preds = p.predictions.filter(F.col("run_id") == F.lit(run_id))
    scored = stored_once(scored_rows(run_preds, p.indexed))
    importances = None
    if with_importances:
        importances = modeling.importance_rows(spark, modeling.fitted_forest(p),
                                               features.NUMERIC_FEATURES)
    _bundle(out, spark, base, scored, raw_total=p.raw, clean=p.indexed, importances=importances)
    return out.summary()
