"""Lags by time: a sensor's values so many hours back, also where its series has gaps.

A lag that counts rows passes an old value off as recent when hours are missing. Here the value
k hours back is that of the latest reading at or before that moment, if it isn't older than a
tolerance. That is an as-of join of the series with itself. As both sides are one sensor's
readings in order of time, it needs no join: a window frame that reaches from the oldest
acceptable moment to the newest holds the candidates, and the last one in it is the answer. All
lags share one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.operators.cleaning import fill_with_means

TOLERANCE_HOURS = 2
ROLLING_HOURS = 3
# Each lag's source column and how many hours it reaches back.
HOUR_LAGS: dict[str, tuple[str, int]] = {
    "pm25_lag1": ("pm25", 1),
    "pm25_lag3": ("pm25", 3),
    "pm25_lag24": ("pm25", 24),
    "pm10_lag1": ("pm10", 1),
    "aqi_lag1": ("aqi", 1),
    "aqi_lag24": ("aqi", 24),
}
LAGGED = ("pm25", "pm10", "aqi")


def over_hours(function: str, oldest: int, newest: int, excluded: str = "00") -> Column:
    """An aggregate over the sensor's readings from `oldest` to `newest` hours before each reading;
    `excluded` adds a fraction of a second to the latter."""
    def back(hours: int, seconds: str) -> str:
        return f"INTERVAL '{hours // 24} {hours % 24}:00:{seconds}' DAY TO SECOND PRECEDING"

    return F.expr(f"{function} OVER (PARTITION BY sensor_id ORDER BY datetime "
                  f"RANGE BETWEEN {back(oldest, '00')} AND {back(newest, excluded)})")


def as_of(hours: int, tolerance: int = TOLERANCE_HOURS) -> Column:
    """The lagged values `hours` back, as a struct; NULL if no reading is recent enough."""
    return over_hours(f"last(struct({', '.join(LAGGED)}))", hours + tolerance, hours)


def hour_lags(indexed: DataFrame) -> DataFrame:
    """Each indexed reading's lags and rolling mean by hours, and in how many of them (`gaps`) no
    reading was recent enough; those hold the mean over all readings."""
    hours = sorted({back for _, back in HOUR_LAGS.values()})
    found = indexed.select("reading_id", "sensor_id", "datetime", *LAGGED).withColumns({
        **{f"back_{h}": as_of(h) for h in hours},
        "recent": over_hours("count(1)", ROLLING_HOURS, 0, "00.000001"),
        "pm25_rolling_avg": over_hours("avg(pm25)", ROLLING_HOURS, 0, "00.000001"),
    })
    missing = [F.col(f"back_{back}").isNull() for _, back in HOUR_LAGS.values()]
    missing.append(F.col("recent") == 0)
    gaps = sum((m.cast("int") for m in missing[1:]), missing[0].cast("int"))
    rows = found.select(
        "reading_id", "sensor_id", "datetime",
        *[F.col(f"back_{back}.{source}").alias(name) for name, (source, back) in HOUR_LAGS.items()],
        "pm25_rolling_avg", gaps.alias("gaps"))
    sources = {name: source for name, (source, _) in HOUR_LAGS.items()} | {"pm25_rolling_avg": "pm25"}
    return fill_with_means(rows, indexed, sources, sources)
