"""Reading hourly readings from CSV files and querying them with SQL.

A readings CSV has a header `datetime,pm25,pm10,no2,co,so2,o3,temp,rh,wind,rain` and one
line per hour. It is read with a declared schema: inference would cost an extra pass over
the files, and a measure whose sample happens to hold only whole numbers would be typed as
an integer and truncate later means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airlytics import schema as S

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_readings_csv(spark: SparkSession, path: str, schema: T.StructType | None = S.UPLOAD_CSV,
                      timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Readings from CSV files with a header. Unparsable fields become NULL rather than
    failing the job; pass `schema=None` to infer the types instead (one extra scan)."""
    reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
              .option("timestampNTZFormat", timestamp_format))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def sql_over_readings(df: DataFrame, sql: str, view: str = "air_quality") -> DataFrame:
    """Register `df` as a temporary view named `view` and run `sql` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
