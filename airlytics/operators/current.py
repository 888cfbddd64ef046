"""Current readings: one row per sensor and hour, the latest delivery winning.

Sensors resend readings: exact repeats of a delivery, and later corrections under a new
reading_id. The current version of a sensor-hour is the delivery with the latest
received_at, ties going to the larger reading_id. Exact repeats share both, so they
collapse into one row.

The winner is picked with one grouped `max` over a struct whose first fields are the
ordering keys. Spark computes it as a partial aggregate before the shuffle, so repeated
deliveries of a sensor-hour are merged on the map side and only one row per key and
partition crosses the network. The result does not depend on row order or partitioning,
and merging any split of the input batch by batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics import schema as S

KEY = ("sensor_id", "datetime")
READING_COLUMNS: tuple[str, ...] = tuple(f.name for f in S.AIR_READINGS.fields)


def survivor_per_key(df: DataFrame, key: tuple[str, ...], order: tuple[str, ...],
                     largest: bool = True) -> DataFrame:
    """Keep, per `key`, the row that is largest (or smallest) in the `order` columns,
    compared in turn. All other columns are carried along; rows equal in `key` and `order`
    must be equal."""
    cols = df.columns
    rest = [c for c in cols if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = (F.max(packed) if largest else F.min(packed)).alias("_best")
    return (df.groupBy(*key).agg(best)
            .select(*[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in cols]))


def current_readings(raw: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """One row per (sensor_id, datetime): the delivery with the latest received_at, then
    the larger reading_id. The `columns` asked for are copied unchanged; only they and the
    ones that decide are read and shuffled."""
    order = ("received_at", "reading_id")
    needed = [c for c in READING_COLUMNS if c in {*KEY, *order, *columns}]
    return survivor_per_key(raw.select(*needed), KEY, order).select(*columns)
