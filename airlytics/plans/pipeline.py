"""The chain of derived readings tables that most jobs start from.

    air_readings -> current readings -> clean readings -> indexed readings -> feature table
    aqi_predictions + indexed readings -> scored rows

`ReadingsPipeline` builds each stage lazily as a DataFrame over the input folder, so a job
that needs only the indexed readings plans only those steps, and Catalyst prunes every
column the job does not use all the way down to the Parquet scan.

Current readings are the one stage every later stage reads more than once (the whole-table
means and the rows they fill are two passes), and producing them costs a full scan and a
shuffle of the delivered table. They are therefore materialized once per pipeline: read
from a stored current-readings table when the caller has one (kept up to date by
`merge_readings_upsert` or the upsert stream), otherwise stored as Parquet in the shared
folder, which also cuts the lineage a lost executor would have to recompute.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.operators import cleaning, current, features, indexing, scoring
from airlytics.sources import tables
from airlytics.storage import stored_once


# Java runs larger methods without compiling them, which takes several times as long for each row.
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
MOST_COMPILED_BYTES = "8000"


def keep_methods_compiled(spark: SparkSession) -> None:
    """Have Spark split the code of long column expressions, such as the AQI curves, into methods
    small enough for Java to compile. A limit that the session already has is kept."""
    if spark.conf.get(METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(METHOD_LIMIT_CONF, MOST_COMPILED_BYTES)


class ReadingsPipeline:
    def __init__(self, spark: SparkSession, base: str, current_table: str | None = None):
        keep_methods_compiled(spark)
        self.spark = spark
        self.base = base
        self.current_table = current_table

    @cached_property
    def raw(self) -> DataFrame:
        return tables.air_readings(self.spark, self.base)

    @cached_property
    def stations(self) -> DataFrame:
        return tables.stations(self.spark, self.base)

    @cached_property
    def predictions(self) -> DataFrame:
        return tables.aqi_predictions(self.spark, self.base)

    @cached_property
    def current(self) -> DataFrame:
        if self.current_table is not None:
            return self.spark.read.parquet(self.current_table).select(*current.READING_COLUMNS)
        return stored_once(current.current_readings(self.raw))

    def current_of(self, *columns: str) -> DataFrame:
        """These columns of the current readings, for jobs that read them once: nothing is
        stored, and the scan and shuffle carry no other column."""
        if self.current_table is not None:
            return self.current.select(*columns)
        return current.current_readings(self.raw, columns)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_readings(self.current, self.stations)

    @cached_property
    def indexed(self) -> DataFrame:
        return indexing.index_readings(self.clean).select(*indexing.INDEXED_COLUMNS)

    @cached_property
    def features(self) -> DataFrame:
        return features.feature_table(self.indexed)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.scored_rows(self.predictions, self.indexed)


def pipeline(spark: SparkSession, base: str, current_table: str | None = None
             ) -> ReadingsPipeline:
    return ReadingsPipeline(spark, base, current_table)


def first_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first `n` rows in a total order; planned as a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
