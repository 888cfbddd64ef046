"""Rounding that behaves the same in Spark and in SQL engines that round in binary.

Reports round their figures half up. A double such as 1.005 is stored a hair below its
decimal text, so engines that round the binary value give 1.0 while Spark gives 1.01.
Nudging the value away from zero by 1e-9 before rounding makes both agree on every
figure whose decimal text ends in a 5; adding 0.0 turns a -0.0 result into 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUDGE = 1e-9


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round half away from zero to `digits` places; NULL and NaN pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c + F.signum(c) * F.lit(NUDGE), digits) + F.lit(0.0)


def sql_round_half_up(expr: str, digits: int) -> str:
    """The same rounding as SQL text, for checking queries in another engine."""
    return f"(round(({expr}) + sign({expr}) * {NUDGE}, {digits}) + 0.0)"
