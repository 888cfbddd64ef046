"""Air Quality Index curves, categories and risk levels as Spark column expressions.

A sub-index interpolates linearly between consecutive knots (concentration, index) on
C_lo < C <= C_hi. The first segment also covers concentrations at or below zero and the
last one extends upward without a cap, so each curve is continuous and unrounded. Each
curve becomes one CASE expression, so indexing stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Knots (concentration, index) of the standard sub-index curves, per pollutant.
BATCH_KNOTS: dict[str, tuple[tuple[float, float], ...]] = {
    "pm25": ((0, 0), (12, 50), (35.4, 100), (55.4, 150), (150.4, 200), (250.4, 300),
             (350.4, 400), (500.4, 500)),
    "pm10": ((0, 0), (54, 50), (154, 100), (254, 150), (354, 200), (424, 300), (604, 500)),
    "o3": ((0, 0), (54, 50), (70, 100), (85, 150), (105, 200), (200, 300)),
    "no2": ((0, 0), (53, 50), (100, 100), (360, 150), (649, 200)),
    "so2": ((0, 0), (35, 50), (75, 100), (185, 150), (304, 200)),
    "co": ((0, 0), (4.4, 50), (9.4, 100), (12.4, 150), (15.4, 200)),
}

# Knots of the dashboard's variant: PM2.5 lacks the 350.4 knot and NO2, SO2 and CO end one
# knot earlier, their last segment continuing upward.
WEB_KNOTS: dict[str, tuple[tuple[float, float], ...]] = {
    "pm25": ((0, 0), (12, 50), (35.4, 100), (55.4, 150), (150.4, 200), (250.4, 300),
             (500.4, 500)),
    "pm10": ((0, 0), (54, 50), (154, 100), (254, 150), (354, 200), (424, 300), (604, 500)),
    "o3": ((0, 0), (54, 50), (70, 100), (85, 150), (105, 200), (200, 300)),
    "no2": ((0, 0), (53, 50), (100, 100), (360, 150)),
    "so2": ((0, 0), (35, 50), (75, 100), (185, 150)),
    "co": ((0, 0), (4.4, 50), (9.4, 100), (12.4, 150)),
}

# Index value of the dashboard's PM2.5 curve above its last knot or for a missing value.
WEB_PM25_CEILING = 500.0

# Category labels and their upper index bounds, best to worst; above the last bound the
# category is Hazardous.
CATEGORY_BANDS: tuple[tuple[float, str], ...] = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
)
WORST_CATEGORY = "Hazardous"
CATEGORIES: tuple[str, ...] = tuple(label for _, label in CATEGORY_BANDS) + (WORST_CATEGORY,)

# Published index range and health advice of each category.
CATEGORY_ADVISORY: tuple[tuple[str, int, int, str], ...] = (
    ("Good", 0, 50, "Air quality is satisfactory"),
    ("Moderate", 51, 100, "Acceptable; moderate health concern for sensitive people"),
    ("Unhealthy for Sensitive Groups", 101, 150, "Sensitive groups may experience health effects"),
    ("Unhealthy", 151, 200, "Everyone may begin to experience health effects"),
    ("Very Unhealthy", 201, 300, "Health alert; everyone may experience serious effects"),
    ("Hazardous", 301, 500, "Emergency conditions; entire population affected"),
)

# Risk levels of a zone's rounded mean index: strictly above each bound, worst first.
RISK_BANDS: tuple[tuple[float, str], ...] = (
    (200, "CRITICAL"),
    (150, "HIGH"),
    (100, "MODERATE"),
    (50, "LOW"),
)
LOWEST_RISK = "MINIMAL"

# Dashboard slugs of the categories, best to worst.
CATEGORY_SLUGS: dict[str, str] = {
    "good": "Good",
    "moderate": "Moderate",
    "sensitive": "Unhealthy for Sensitive Groups",
    "unhealthy": "Unhealthy",
    "very-unhealthy": "Very Unhealthy",
    "hazardous": "Hazardous",
}

# Order in which pollutants are tried when naming the one that sets the overall index.
DOMINANCE_ORDER: tuple[str, ...] = ("pm25", "pm10", "o3", "no2", "so2", "co")


@dataclass(frozen=True)
class Segment:
    c_lo: float
    c_hi: float
    i_lo: float
    i_hi: float

    @property
    def slope(self) -> float:
        return (self.i_hi - self.i_lo) / (self.c_hi - self.c_lo)


def segments(knots: tuple[tuple[float, float], ...]) -> list[Segment]:
    return [Segment(float(c0), float(c1), float(i0), float(i1))
            for (c0, i0), (c1, i1) in zip(knots, knots[1:])]


def interpolate(c: Column, seg: Segment) -> Column:
    return F.lit(seg.i_lo) + F.lit(seg.slope) * (c - F.lit(seg.c_lo))


def sub_index(col: Column | str, knots: tuple[tuple[float, float], ...], *,
              missing: Column | float | None = 0.0,
              above: float | None = None) -> Column:
    """Piecewise-linear sub-index of a concentration column.

    `missing` is the value for NULL or NaN input (None keeps NULL); `above`, when given,
    replaces the upward extension of the last segment with a constant.
    """
    c = F.col(col) if isinstance(col, str) else col
    segs = segments(knots)
    missing_value = F.lit(missing).cast("double") if not isinstance(missing, Column) else missing
    expr = F.when(c.isNull() | F.isnan(c), missing_value)
    for seg in segs[:-1]:
        expr = expr.when(c <= F.lit(seg.c_hi), interpolate(c, seg))
    last = segs[-1]
    if above is None:
        return expr.otherwise(interpolate(c, last))
    return expr.when(c <= F.lit(last.c_hi), interpolate(c, last)).otherwise(F.lit(float(above)))


def category(col: Column | str) -> Column:
    """AQI category label; NULL and NaN fall through to the worst category."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for bound, label in CATEGORY_BANDS:
        cond = c <= F.lit(float(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(WORST_CATEGORY)


def risk_level(col: Column | str) -> Column:
    """Risk level of a (rounded) mean index; NULL gives the lowest level."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for bound, label in RISK_BANDS:
        cond = c > F.lit(float(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LOWEST_RISK)


# SQL text of the same curves, for checking the Spark jobs against another engine.

def sql_sub_index(col: str, knots: tuple[tuple[float, float], ...], *, missing: str = "0.0",
                  above: float | None = None, nan_check: bool = True) -> str:
    segs = segments(knots)
    nan = f" OR isnan({col})" if nan_check else ""
    parts = [f"WHEN {col} IS NULL{nan} THEN {missing}"]

    def interp(s: Segment) -> str:
        return f"{s.i_lo!r} + {s.slope!r} * ({col} - {s.c_lo!r})"

    for s in segs[:-1]:
        parts.append(f"WHEN {col} <= {s.c_hi!r} THEN {interp(s)}")
    last = segs[-1]
    if above is None:
        parts.append(f"ELSE {interp(last)}")
    else:
        parts.append(f"WHEN {col} <= {last.c_hi!r} THEN {interp(last)} ELSE {float(above)!r}")
    return "(CASE " + " ".join(parts) + " END)"


def sql_category(col: str) -> str:
    whens = " ".join(f"WHEN {col} <= {float(b)!r} THEN '{label}'" for b, label in CATEGORY_BANDS)
    return f"(CASE {whens} ELSE '{WORST_CATEGORY}' END)"


def sql_risk_level(col: str) -> str:
    whens = " ".join(f"WHEN {col} > {float(b)!r} THEN '{label}'" for b, label in RISK_BANDS)
    return f"(CASE {whens} ELSE '{LOWEST_RISK}' END)"
