"""Calendar features of an hourly timestamp: hour, weekday, month, season and cyclical hour."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of pi used by the batch feature table, kept for identical features.
BATCH_PI = 3.14159
# Full double precision pi, used by the dashboard's features.
EXACT_PI = math.pi

# Seasons by month number.
SEASONS: tuple[tuple[tuple[int, ...], str], ...] = (
    ((12, 1, 2), "Winter"),
    ((3, 4, 5), "Spring"),
    ((6, 7, 8), "Summer"),
    ((9, 10, 11), "Autumn"),
)


def season(ts: Column | str) -> Column:
    m = F.month(F.col(ts) if isinstance(ts, str) else ts)
    expr = None
    for months, label in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def sql_season(ts: str) -> str:
    whens = " ".join(
        f"WHEN month({ts}) IN ({', '.join(str(m) for m in months)}) THEN '{label}'"
        for months, label in SEASONS)
    return f"(CASE {whens} END)"


def parse_timestamp(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss",
                    lenient: bool = False) -> Column:
    """Wall-clock timestamp (no time zone) from text in `fmt`. Strict parsing fails the job
    on bad text; lenient parsing gives NULL instead."""
    t = F.col(text) if isinstance(text, str) else text
    if lenient:
        # Read as UTC, so that no zone's missing or doubled hour gets in the way.
        instant = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(f"{fmt} xx"))
        return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
            secs=F.unix_seconds(instant))
    return F.to_timestamp_ntz(t, F.lit(fmt))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one wall-clock time to another, whatever the session's time zone."""
    a, b = (F.col(t) if isinstance(t, str) else t for t in (start, end))
    return (b - a).cast("interval second").cast("bigint")


def calendar_columns(ts: Column | str, *, with_year: bool = True) -> dict[str, Column]:
    """hour 0-23, day_of_week with Sunday as 1, month and (optionally) year."""
    t = F.col(ts) if isinstance(ts, str) else ts
    cols = {
        "hour": F.hour(t),
        "day_of_week": F.dayofweek(t),
        "month": F.month(t),
    }
    if with_year:
        cols["year"] = F.year(t)
    return cols


def cyclical_hour(hour: Column | str, pi: float) -> dict[str, Column]:
    h = F.col(hour) if isinstance(hour, str) else hour
    angle = F.lit(2.0) * F.lit(pi) * h.cast("double") / F.lit(24.0)
    return {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}
