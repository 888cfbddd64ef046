"""Zone labels: normalizing the stations' free-text zones and the dashboard's value-based zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five canonical zone labels.
ZONES: tuple[str, ...] = ("Zone_North", "Zone_South", "Zone_East", "Zone_West", "Zone_Central")

# Labels the dashboard derives from the remainder of PM2.5 divided by five: 0 to 3, then
# everything else.
VALUE_ZONES: tuple[tuple[float, str], ...] = (
    (0.0, "Zone_North"),
    (1.0, "Zone_South"),
    (2.0, "Zone_East"),
    (3.0, "Zone_West"),
)
OTHER_VALUE_ZONE = "Zone_Central"


def normalize_zone(col: Column | str) -> Column:
    """Canonical zone label of free text, or NULL when it names none of the five zones.

    White space around the text is ignored, case is ignored and a space inside reads as an
    underscore, so " ZONE_NORTH ", "Zone North" and "zone_north" all give Zone_North.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.regexp_replace(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), r"\s+", "_")
    expr = None
    for label in ZONES:
        cond = key == F.lit(label.lower())
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def sql_normalize_zone(col: str) -> str:
    key = f"regexp_replace(lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), '\\s+', '_', 'g')"
    whens = " ".join(f"WHEN {key} = '{z.lower()}' THEN '{z}'" for z in ZONES)
    return f"(CASE {whens} END)"


def zone_by_value(col: Column | str) -> Column:
    """Dashboard zone from `value % 5` on the raw double, with the sign of the value.

    Fractional values, NULL, NaN and the missing codes all fall to Zone_Central.
    """
    c = F.col(col) if isinstance(col, str) else col
    r = c % F.lit(5.0)
    expr = None
    for rem, label in VALUE_ZONES:
        cond = r == F.lit(rem)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_VALUE_ZONE)
