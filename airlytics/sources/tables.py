"""Readers for the input tables, always with a declared schema.

Each table is one Parquet dataset `<base>/<name>.parquet` (a file or a folder of files).
Declaring the schema skips inference and keeps column types fixed when a file's physical
types drift; only the columns a query uses are read, because Spark prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airlytics import schema as S


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(S.TABLES[name]).parquet(table_path(base, name))


def air_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "air_readings")


def stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stations")


def sensors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensors")


def csv_uploads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "csv_uploads")


def backfill_uploads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "backfill_uploads")


def index_bands(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "index_bands")


def aqi_predictions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "aqi_predictions")
