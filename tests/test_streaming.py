"""Streams stopped and restarted between landings end with the tables a batch job computes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airlytics.operators import uploads as U
from airlytics.operators.current import current_readings
from airlytics.sources import tables
from airlytics.streaming import uploads as SU
from support import sf_dir


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def land(df, path, files):
    df.repartition(files).write.mode("append").parquet(path)


def test_upload_stream_keeps_first_delivery(spark, tmp_path):
    base = sf_dir("sf0.01")
    lines = tables.csv_uploads(spark, base)
    stations = tables.stations(spark, base)
    # A resent copy of one file landing later, with changed values (made up for the test).
    one = lines.select("file_name").distinct().orderBy("file_name").first()[0]
    resend = (lines.filter(F.col("file_name") == one)
              .withColumn("file_name", F.regexp_replace("file_name", r"\.csv$", "_resend.csv"))
              .withColumn("line", F.regexp_replace("line", ",0\\.0$", ",9.9"))
              .withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 3 DAYS")))
    source, folder, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    land(lines, source, 3)
    SU.start_upload_ingest(spark, source, stations, folder, ckpt, 1).awaitTermination()
    land(resend, source, 1)
    SU.start_upload_ingest(spark, source, stations, folder, ckpt, 1).awaitTermination()
    got = SU.UploadReadingsStore(spark, folder + "/readings").result()
    want = U.typed_readings(U.classify_lines(lines.unionByName(resend), stations))
    same_rows(got, want)
    assert got.filter(F.col("file_name").contains("_resend")).count() == 0
