"""Moving windows along one network-wide time series, computed in parallel.

A window with no partition key runs in a single task in Spark. Here the series (ordered by
datetime, then reading_id) is cut into hour buckets instead. Every reading is on the hour
and a sensor reports once per hour, so a bucket holds at most one row per sensor. Each
bucket also receives a copy of the `preceding` rows that come before it in the series,
taken from the last rows of earlier buckets; the window then runs per bucket and the copies
are dropped. The result equals the single-task window exactly, including across hours with
no readings.

Only the bucket tails (at most `preceding` rows per hour of the time span) pass through a
window without partition key, and their number is bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean_whole_series(df: DataFrame, value: str, preceding: int,
                              order: tuple[str, str] = ("datetime", "reading_id"),
                              out: str = "rolling_mean") -> DataFrame:
    """Mean of `value` over each row and the `preceding` rows before it in `order`."""
    return rolling_whole_series(df, value, preceding, F.avg, order, out)


def rolling_whole_series(df: DataFrame, value: str, preceding: int, agg,
                         order: tuple[str, str], out: str) -> DataFrame:
    bucket_col, tie_col = order
    rows = df.withColumn("_bucket", F.col(bucket_col)).withColumn("_carried", F.lit(False))
    cols = rows.columns

    # The last `preceding` rows of every bucket.
    rank_desc = Window.partitionBy("_bucket").orderBy(F.col(bucket_col).desc(),
                                                      F.col(tie_col).desc())
    tails = (rows.withColumn("_rk", F.row_number().over(rank_desc))
             .filter(F.col("_rk") <= preceding).drop("_rk"))

    # For each bucket, the `preceding` tail rows that precede its first tail row globally.
    series = Window.orderBy("_bucket", F.col(bucket_col), F.col(tie_col))
    first_in_bucket = Window.partitionBy("_bucket").orderBy(F.col(bucket_col), F.col(tie_col))
    carry = (tails
             .withColumn("_before", F.collect_list(F.struct(*[F.col(c) for c in cols]))
                         .over(series.rowsBetween(-preceding, -1)))
             .withColumn("_pos", F.row_number().over(first_in_bucket))
             .filter(F.col("_pos") == 1)
             .select(F.col("_bucket").alias("_target"), F.explode("_before").alias("_row"))
             .select(*[F.col(f"_row.{c}").alias(c) for c in cols if c != "_bucket"],
                     F.col("_target").alias("_bucket"))
             .withColumn("_carried", F.lit(True))
             .select(*cols))

    frame = (Window.partitionBy("_bucket").orderBy(F.col(bucket_col), F.col(tie_col))
             .rowsBetween(-preceding, 0))
    result = rows.unionByName(carry).withColumn(out, agg(F.col(value)).over(frame))
    return result.filter(~F.col("_carried")).drop("_bucket", "_carried")
