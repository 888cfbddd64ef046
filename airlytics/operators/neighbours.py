"""Missing measures estimated from the nearest stations that reported them in the same hour.

Readings are gathered by hour, with one row for each station that reported. A missing value looks
for the nearest stations in a grid over the places of its hour: first in small cells, then in larger
ones while too few stations lie close enough. So its search takes about as long in a large network
as in a small one. An hour's stations are together in one task, many hours at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.operators.cleaning import is_missing

NEIGHBOURS = 5
EARTH_RADIUS_KM = 6371.0
KEY = ["sensor_id", "datetime"]
# About as many station-hours are searched together, and so many distances are held at once.
ROWS_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 21
# The smallest cells are this power of two smaller than the network.
MOST_HALVINGS = 14

FOUND = ("station_id long, datetime timestamp_ntz, measure string, nearby double, neighbours int, "
         "nearest_km double")


def distance_km(latitude: np.ndarray, longitude: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances between the rows `a` and `b` of places in radians, in kilometres."""
    h = (np.sin((latitude[a] - latitude[b]) / 2) ** 2 + np.cos(latitude[a]) * np.cos(latitude[b])
         * np.sin((longitude[a] - longitude[b]) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def measured(current: DataFrame) -> DataFrame:
    """The readings with NULL for missing or impossible values."""
    def value(name: str) -> Column:
        column = F.col(name)
        bad = is_missing(column) | (column < 0 if name in S.POLLUTANTS else F.lit(False))
        return F.when(~bad, column).alias(name)

    return current.select(*KEY, "station_id", *map(value, S.MEASURES))


def whole_hours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by hour in tables of ROWS_AT_ONCE or a few more; no hour is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if len(batch) and sum(map(len, held)) >= ROWS_AT_ONCE:
            table = pa.Table.from_batches(held)
            hours = table["datetime"].cast(pa.int64()).to_numpy()
            if ended := int(hours.searchsorted(hours[-1])):
                yield table.slice(0, ended)
                held = table.slice(ended).to_batches()
    if any(map(len, held)):
        yield pa.Table.from_batches(held)


def first_of_each_place(reported: np.ndarray, place: np.ndarray, count: int) -> np.ndarray:
    """Marks the first `count` rows of each place that are `reported`; `place` is where it starts."""
    before = reported.cumsum() - reported
    return reported & (before - before[place] < count)


class Stations(NamedTuple):
    """One row for each station and hour; places in radians."""
    number: np.ndarray
    latitude: np.ndarray
    longitude: np.ndarray


def closest(stations: Stations, asked: np.ndarray, first: np.ndarray, last: np.ndarray, candidates: np.ndarray,
            count: int) -> tuple[np.ndarray, ...]:
    """The nearest `count` of each asked row's candidates, which lie in several ranges from `first` to
    `last`: the asked row's place in `asked`, the candidate and the distance. Of equally distant
    stations, that with the smaller number comes first."""
    found = []
    lengths = last - first
    parts = lengths.sum(1).cumsum() // PAIRS_AT_ONCE
    for part in np.unique(parts):
        rows = np.flatnonzero(parts == part)
        length = lengths[rows].ravel()
        start = first[rows].ravel() - length.cumsum() + length
        other = candidates[np.arange(length.sum()) + start.repeat(length)]
        row = rows.repeat(lengths[rows].sum(1))
        km = distance_km(stations.latitude, stations.longitude, asked[row], other)
        order = np.lexsort((stations.number[other], km, row))
        row, other, km = row[order], other[order], km[order]
        kept = np.arange(len(row)) - row.searchsorted(row) < count
        found.append((row[kept], other[kept], km[kept]))
    return tuple(map(np.concatenate, zip(*found)))


def nearby_values(table: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
    """Means over the nearest stations, for each measure that a station's sensors miss in an hour."""
    def numbers(name: str) -> np.ndarray:
        return table[name].to_numpy()

    # Stations of one place lie together, by their numbers.
    hour = table["datetime"].cast(pa.int64()).to_numpy()
    table = table.take(np.lexsort((numbers("station_id"), numbers("latitude"), numbers("longitude"), hour)))
    hour = np.unique(table["datetime"].cast(pa.int64()).to_numpy(), return_inverse=True)[1]
    stations = Stations(numbers("station_id"), np.radians(numbers("latitude")), np.radians(numbers("longitude")))
    _, latitude, longitude = stations
    starts = np.ones(len(table), bool)
    starts[1:] = np.any([np.diff(c) != 0 for c in (hour, latitude, longitude)], axis=0)
    place = np.flatnonzero(starts)[starts.cumsum() - 1]
    # As points on a globe of radius 1, places have no edge where longitudes start anew.
    points = np.stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])
    points -= points.min(1, keepdims=True)
    width = points.max() or 1.0

    values = [numbers(name) for name in S.MEASURES]
    reported = [first_of_each_place(table[name].is_valid().to_numpy(), place, count) for name in S.MEASURES]
    wanted = [np.flatnonzero(numbers("missing") >> m & 1) for m in range(len(S.MEASURES))]
    # At first there are about a thousand cells for each station, since towns are denser than the rest.
    halvings = min(MOST_HALVINGS, int(np.log2(np.bincount(hour).max()) / 2) + 5)
    for halving in range(halvings, -1, -1):
        cell, side = width / 2 ** halving, 2 ** halving + 3
        x, y, z = (points / cell).astype(np.int64) + 1
        key = ((hour * side + x) * side + y) * side + z
        by_key = key.argsort(kind="stable")
        columns = np.array([(a * side + b) * side for a, b in product((-1, 0, 1), repeat=2)])
        # All stations within this distance are in the cells around; the largest cells leave none out.
        reach = 2 * EARTH_RADIUS_KM * np.arcsin(min(cell / 2, 1)) * (1 - 1e-9)
        for m, asked in enumerate(wanted):
            if not len(asked):
                continue
            candidates = by_key[reported[m][by_key]]
            keys, around = key[candidates], key[asked][:, None] + columns
            row, other, km = closest(stations, asked, keys.searchsorted(around - 1),
                                     keys.searchsorted(around + 1, "right"), candidates, count)
            size = np.bincount(row, minlength=len(asked))
            end = size.cumsum()
            done = size == count
            done[done] = km[end[done] - 1] < reach
            done |= halving == 0
            wanted[m] = asked[~done]
            weight = 1 / (1 + km)
            total, weights = (np.bincount(row, w, len(asked))[done] for w in (weight * values[m][other], weight))
            size, start, none = size[done], (end - size)[done], size[done] == 0
            nearest = np.append(km, 0.0)[start]
            yield pa.RecordBatch.from_arrays([
                *[table[name].take(asked[done]).combine_chunks() for name in ("station_id", "datetime")],
                pa.array([S.MEASURES[m]] * len(size), pa.string()),
                pa.array(total / np.where(none, 1, weights), mask=none), pa.array(size.astype(np.int32)),
                pa.array(nearest, mask=none)],
                ["station_id", "datetime", "measure", "nearby", "neighbours", "nearest_km"])


def estimated_values(current: DataFrame, stations: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """An estimate for each missing measure of readings from known stations.

    `usual` is the station's mean of the measure (or all stations' mean if it has none), `nearby`
    the mean over the nearest `count` stations with a value in that hour, its own among them,
    weighted by 1 / (1 + km). `value` is halfway between them, or `usual` alone if no station
    has a value.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_hours(batches):
            yield from nearby_values(table, count)

    def by_measure(*columns: tuple[str, Callable[[str], Column]]) -> Column:
        return F.array(*[F.struct(F.lit(m).alias("measure"), *[of(m).alias(name) for name, of in columns])
                         for m in S.MEASURES])

    rows = measured(current).join(stations.select("station_id", "latitude", "longitude"), "station_id")
    missing = sum((F.when(F.col(m).isNull(), 1 << i).otherwise(0) for i, m in enumerate(S.MEASURES)), F.lit(0))
    hourly = rows.filter(F.col("datetime").isNotNull()).groupBy(
        "station_id", "datetime", "latitude", "longitude").agg(
        *[F.avg(m).alias(m) for m in S.MEASURES], F.bit_or(missing).alias("missing"))
    found = hourly.repartition("datetime").sortWithinPartitions("datetime").mapInArrow(search, FOUND)

    sums = rows.groupBy("station_id").agg(F.inline(by_measure(("total", F.sum), ("rows", F.count)))).filter("rows > 0")
    usual = sums.select("station_id", "measure", (F.col("total") / F.col("rows")).alias("own_usual"))
    overall = sums.groupBy("measure").agg((F.sum("total") / F.sum("rows")).alias("all_usual"))
    gaps = rows.select(*KEY, "station_id", F.inline(F.filter(
        by_measure(("value", F.col)), lambda r: r.value.isNull()))).drop("value")
    return (gaps.join(found, ["station_id", "datetime", "measure"])
            .join(usual, ["station_id", "measure"], "left").join(overall, "measure", "left")
            .withColumn("usual", F.coalesce("own_usual", "all_usual"))
            .withColumn("value", F.coalesce((F.col("usual") + F.col("nearby")) / 2, "usual"))
            .select(*KEY, "measure", "value", "usual", "nearby", "neighbours", "nearest_km"))


def fill_from_estimates(current: DataFrame, estimates: DataFrame) -> DataFrame:
    """The readings with their estimated measures put in; all others stay as they are."""
    of_reading = estimates.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(
        F.struct("measure", "value"))).alias("estimated"))
    known = F.map_contains_key
    filled = {m: F.when(known("estimated", m), F.col("estimated")[m]).otherwise(F.col(m))
              for m in S.MEASURES}
    return current.join(of_reading, KEY, "left").withColumns(filled).select(*current.columns)
