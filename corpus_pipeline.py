"""Builds a training corpus from raw documents: filtered, de-duplicated, decontaminated, encoded.

Each stage takes the documents that the one before it kept and returns those it keeps, with the
same columns; the last one returns them encoded. `run` stores every stage's result as Parquet in
the session's shared folder and reads it again, so a stopped run loses one stage's work at most
and no stage depends on the lineage of another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics import storage
from airlytics.llm import bpe, decontamination, line_dedup, near_dedup, quality
from airlytics.llm.texts import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labels in `base`."""
    return quality.good_documents(docs, table(spark, base, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left blank by it go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | (F.trim("text") != "")
    return cleaned.filter(left).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.first_of_each_class(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark in `base`."""
    return decontamination.uncontaminated(docs, table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packed token ids and their number, and the text decoded from them for inspection."""
    vocabulary = bpe.default_vocabulary()
    encoded = bpe.encode_texts(docs, vocabulary).drop("text", "n_chars")
    return bpe.decode_ids(encoded, vocabulary).withColumn(
        "n_tokens", F.floor(F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the `documents` table in folder `base`."""
    folder = f"{storage.shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = storage.write_table(stage(spark, docs, base), f"{folder}/stage-{number}")
    return docs
