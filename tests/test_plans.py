"""Plan shape: no Python UDFs, no single-task windows over readings, pruned scans, and the
per-group limit applied before the shuffle."""

from __future__ import annotations

import re

import pytest

from airlytics.plans import air_reports
from support import sf_dir

BASE = sf_dir("sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_station_limits_before_shuffle(spark):
    text = plan(air_reports.station_worst_hours(spark, BASE))
    assert "WindowGroupLimit" in text
