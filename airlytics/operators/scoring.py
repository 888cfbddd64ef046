"""Scored rows: model predictions joined to the indexed readings they scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scored_rows(predictions: DataFrame, indexed: DataFrame) -> DataFrame:
    """One row per (run_id, reading_id) whose reading is still an indexed reading.

    Repeated prediction rows are copies. They are collapsed on the narrow, all-numeric
    prediction rows first, where a hash aggregate combines them on the map side, and the
    join to indexed readings (unique per reading_id) then yields each pair once.
    Predictions of superseded or removed readings find no partner and drop out.
    """
    preds = (predictions.select("run_id", "reading_id", F.col("predicted_aqi").alias("prediction"))
             .dropDuplicates(["run_id", "reading_id"]))
    return preds.join(indexed, on="reading_id", how="inner")
