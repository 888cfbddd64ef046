"""Scoring concentrations against a caller-supplied breakpoint table.

Each band of a pollutant covers c_lo <= C <= c_hi (both ends closed) and maps it linearly
onto i_lo..i_hi. When bands overlap, the smallest band_no wins; a value no band covers
(a gap, or beyond the table) scores 500 and is flagged as unmatched.

The readings are neither shuffled nor joined: the bands are gathered into one value, a sorted
array for each pollutant, and the first covering band is found with array functions inside each
row. The plan is the same for any breakpoint table, open-ended bands included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics import schema as S

UNMATCHED_INDEX = 500.0


def readings_long(readings: DataFrame, pollutants=S.POLLUTANTS) -> DataFrame:
    """One row per reading and pollutant: (reading_id, pollutant, concentration)."""
    return readings.unpivot("reading_id", list(pollutants), "pollutant", "concentration")


def _band_index(band) -> F.Column:
    width = band["c_hi"] - band["c_lo"]
    return F.when(width == 0, band["i_lo"]).otherwise(
        band["i_lo"] + (band["i_hi"] - band["i_lo"]) / width * (F.col("concentration")
                                                                - band["c_lo"]))


def _finish(with_band: DataFrame) -> DataFrame:
    band = F.col("_band")
    return with_band.select(
        "reading_id", "pollutant", "concentration",
        band["band_no"].alias("band_no"),
        F.when(band.isNull(), F.lit(UNMATCHED_INDEX)).otherwise(_band_index(band))
        .alias("sub_index"),
        band.isNotNull().alias("matched"))


def score_against_bands(readings: DataFrame, band_table: DataFrame) -> DataFrame:
    """(reading_id, pollutant, concentration, band_no, sub_index, matched) per reading and
    pollutant."""
    per_pollutant = (band_table.filter(F.col("pollutant").isin(*S.POLLUTANTS)).groupBy("pollutant")
                     .agg(F.array_sort(F.collect_set(
                         F.struct("band_no", "c_lo", "c_hi", "i_lo", "i_hi"))).alias("bands")))
    by_pollutant = per_pollutant.agg(F.map_from_entries(F.collect_list(
        F.struct("pollutant", "bands")))).scalar()
    long = readings_long(readings).withColumn("_bands", F.try_element_at(by_pollutant,
                                                                         F.col("pollutant")))
    covering = F.filter("_bands",
                        lambda b: (b["c_lo"] <= F.col("concentration"))
                        & (F.col("concentration") <= b["c_hi"]))
    return _finish(long.withColumn("_band", F.get(covering, 0)))
