"""Model jobs obey their laws: splits, encodings, scaling, forest accuracy and forecast."""

from __future__ import annotations

import numpy as np
import pytest

from airlytics.functions.aqi import category
from airlytics.operators.features import NUMERIC_FEATURES
from airlytics.plans.pipeline import pipeline
from support import sf_dir

BASE = sf_dir("sf0.01")


def test_long_expressions_are_split_into_methods_that_java_compiles(spark):
    pipeline(spark, BASE)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_current_readings_are_stored_as_parquet(spark):
    current = pipeline(spark, BASE).current
    assert current.inputFiles() and all(f.endswith(".parquet") for f in current.inputFiles())
    assert current.count() == current.select("sensor_id", "datetime").distinct().count()
