"""Streaming ingestion of uploaded CSV lines as files land.

Landed upload lines (file_name, line_no, line, landed_at) arrive as Parquet files, each
holding whole uploads. Every micro-batch is classified by the same rules as the batch job;
good lines are upserted into the typed readings table, where the earliest-landed delivery
of a station and hour wins, and bad lines are upserted into the quarantine table keyed by
file and line. A resent file landing later therefore adds nothing, a batch replayed after a
restart changes nothing, and the checkpoint keeps any file from being read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlytics import schema as S
from airlytics.operators import uploads as U
from airlytics.operators.upsert import KeyedStore

STORED_UPLOAD_COLUMNS = (*U.UPLOAD_COLUMNS, "landed_at")


class UploadReadingsStore(KeyedStore):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("station_id", "datetime"),
                         ("landed_at", "file_name", "line_no"), STORED_UPLOAD_COLUMNS,
                         "datetime", largest=False)

    def result(self) -> DataFrame:
        return self.read().select(*U.UPLOAD_COLUMNS)


class QuarantineStore(KeyedStore):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("file_name", "line_no"), ("landed_at",),
                         (*U.QUARANTINE_COLUMNS, "landed_at"), "landed_at", largest=False)


def start_upload_ingest(spark: SparkSession, source: str, stations: DataFrame, folder: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    readings = UploadReadingsStore(spark, f"{folder}/readings")
    quarantined = QuarantineStore(spark, f"{folder}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = U.classify_lines(batch, stations).persist()
        try:
            good = classified.filter(F.col("status") == "good")
            readings.upsert(good.select(*STORED_UPLOAD_COLUMNS))
            bad = classified.filter(F.col("status") == "bad")
            quarantined.upsert(bad.select(*U.QUARANTINE_COLUMNS, "landed_at"))
        finally:
            classified.unpersist()

    reader = spark.readStream.schema(S.CSV_UPLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
