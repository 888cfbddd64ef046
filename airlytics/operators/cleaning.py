"""Cleaning of current readings: missing codes, mean filling, validity and zones.

Batch cleaning runs in three steps over all ten measures:

1. NULL, NaN and the missing codes -999 and -1 become NULL (a real -1 degree reading too,
   since the code cannot be told apart from it).
2. Each measure's NULLs become its mean over the whole table after step 1; a measure with
   no value at all stays NULL.
3. Rows with a negative pollutant are removed; weather is not checked.

The means are scalar subqueries: Spark merges them into one aggregate pass, runs it once,
and uses the results as values in the fill, so filling costs one extra scan, no join and
no shuffle of the readings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.functions.zones import normalize_zone


def is_missing(c: Column, codes: Iterable[float] = S.MISSING_CODES) -> Column:
    return c.isNull() | F.isnan(c) | c.isin(*[float(x) for x in codes])


def missing_to_null(df: DataFrame, cols: Iterable[str] = S.MEASURES,
                    codes: Iterable[float] = S.MISSING_CODES) -> DataFrame:
    """NULL, NaN and missing codes become NULL in `cols`."""
    codes = tuple(codes)
    return df.withColumns({
        c: F.when(is_missing(F.col(c), codes), F.lit(None).cast("double")).otherwise(F.col(c))
        for c in cols})


def nan_to_null(df: DataFrame, cols: Iterable[str] = S.MEASURES) -> DataFrame:
    return df.withColumns({
        c: F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))
        for c in cols})


def mean_of(df: DataFrame, col: str) -> Column:
    """The mean of `col` over all of `df`, as a value (a scalar subquery run once)."""
    return df.select(F.avg(col)).scalar()


def fill_with_means(df: DataFrame, source: DataFrame, cols: Iterable[str],
                    targets: dict[str, str] | None = None) -> DataFrame:
    """Fill NULLs of each column with the mean over `source` of the column it maps to in
    `targets` (default: its own)."""
    cols = list(cols)
    targets = targets or {c: c for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c), mean_of(source, targets[c])) for c in cols})


def impute_mean(df: DataFrame, cols: Iterable[str] = S.MEASURES,
                source: DataFrame | None = None) -> DataFrame:
    """Replace NULLs by the whole-table mean of each column, taken over `source` (default:
    `df` itself), e.g. the training rows only."""
    return fill_with_means(df, source if source is not None else df, cols)


def valid_pollutants(cols: Iterable[str] = S.POLLUTANTS) -> Column:
    cond = None
    for c in cols:
        term = F.col(c) >= 0
        cond = term if cond is None else cond & term
    return cond


def station_zones(stations: DataFrame) -> DataFrame:
    """station_id with its canonical zone label (NULL when none of the five)."""
    return stations.select("station_id", normalize_zone("zone").alias("zone"))


def attach_zone(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join the station's canonical zone; unknown or NULL stations get a NULL zone.

    The station dimension is small, so Spark's size estimate makes this a broadcast join;
    were it ever large, the planner falls back to a shuffle join on its own.
    """
    return df.join(station_zones(stations), on="station_id", how="left")


CLEAN_COLUMNS: tuple[str, ...] = (
    "reading_id", "sensor_id", "station_id", "zone", "datetime", *S.MEASURES)


def clean_readings(current: DataFrame, stations: DataFrame,
                   columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Batch cleaning of current readings (steps 1-3 above) with the station zone."""
    nulled = missing_to_null(current)
    filled = impute_mean(nulled)
    kept = filled.filter(valid_pollutants())
    return attach_zone(kept, stations).select(*columns)


def cleaning_counts(current: DataFrame, clean: DataFrame) -> DataFrame:
    """rows_before, rows_after and rows_removed of the validity filter."""
    after = clean.select(F.count(F.lit(1))).scalar()
    return (current.agg(F.count(F.lit(1)).alias("rows_before"))
            .withColumn("rows_after", after)
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))
