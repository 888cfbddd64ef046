"""Where jobs keep the tables they write.

Stored tables live under the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
which every executor can reach; a machine-local temporary folder would not survive the loss
of the machine. `airlytics.warehouse.dir` overrides the location.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "airlytics.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, read from the session.

    The configured `spark.checkpoint.dir` is used as given (Spark itself checkpoints into a
    fresh subfolder per application), so stored tables and stream progress are found again
    by the next application after a stop. It also makes sure `DataFrame.checkpoint` has a
    folder to write to.
    """
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        if not ckpt:
            raise RuntimeError("No shared checkpoint folder: set spark.checkpoint.dir on the session")
        spark.sparkContext.setCheckpointDir(ckpt)
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return os.path.join(ckpt.rstrip("/"), "airlytics")


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """Location of the stored table `name` built from the input folder `source`.

    The folder name carries a digest of the source so that tables built from different
    inputs never overwrite each other.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), f"{name}-{digest}")


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                rows_per_file: int = 0) -> DataFrame:
    """Overwrite a stored Parquet table at `path` and return a DataFrame reading it back.

    Tables whose single rows take megabytes need a limit of `rows_per_file`: Parquet writes and
    Spark reads many rows at a time, whatever their size, but never those of two files together.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder so that lost executors do not force
    a recomputation from the start of a long lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame) -> DataFrame:
    """Like `cut_lineage`, for large tables of many columns: kept as Parquet, which takes a
    fraction of a checkpoint's space, and of which later steps read only the columns they use."""
    return write_table(df, os.path.join(shared_dir(df.sparkSession), f"rows-{uuid.uuid4().hex}"))


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds `path`, whichever store that is, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _hadoop(spark, path)
    return files.exists(place)


def newest_state(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    """Number and content of the newest state file in `folder`; (0, {}) before the first."""
    files, place = _hadoop(spark, folder)
    if not files.exists(place):
        return 0, {}
    names = [f.getPath().getName() for f in files.listStatus(place)]
    newest = max((n for n in names if n.endswith(".json")), default=None)
    if newest is None:
        return 0, {}
    text = spark.read.text(f"{folder}/{newest}", wholetext=True).first()[0]
    return int(newest.removesuffix(".json")), json.loads(text)


def write_state(spark: SparkSession, folder: str, number: int, state: dict[str, str]) -> str:
    """Write state file `number` in full under another name, then rename it into place, so that
    readers see all of it or none."""
    path = f"{folder}/{number:012d}.json"
    files, place = _hadoop(spark, path)
    _, unfinished = _hadoop(spark, f"{path}.part")
    out = files.create(unfinished, True)
    out.writeBytes(json.dumps(state))
    out.close()
    if not files.rename(unfinished, place):
        raise OSError(f"Another writer has already written {path}")
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder; only for those that the caller wrote itself in this run."""
    files, place = _hadoop(spark, path)
    files.delete(place, True)
