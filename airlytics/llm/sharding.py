"""Reproducible global shuffle of a table into shards, computable from row numbers alone.

Rows are numbered 0 .. n-1 over the whole table. A keyed Feistel permutation of that range
gives each row its place in the shuffled order; the place determines the shard (`place mod
shards`) and the slot within it (`place div shards`). So shard sizes differ by one row at
most, slots have no gaps, no random numbers are stored, and a reader that knows n, the number
of shards and the seed finds the row number behind any shard and slot (`row_at`) and back.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlytics.llm.texts import free_name, table

BUCKETS = 4096
ROUNDS = 6
WALKS = 24
SHARDS = 16
SEED = 20_240_607


def number_rows(df: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Add `row_number`, 0 to n-1 over the whole table, and `row_count`, which is n.

    Rows are ordered by a hash of all their values, then by `key` and the values themselves, so
    the numbers depend on the table's content and not on how its files are split. Each hash
    bucket is numbered on its own, after the rows of the buckets before it; only the bucket sizes
    (at most `buckets` rows) pass through one task. Rows that share a key, or have none, spread
    over all buckets. Whole rows that repeat are interchangeable. An empty table gives no rows.
    Columns that already have the new names are replaced.
    """
    own = free_name(df)
    df = df.drop("row_number", "row_count")
    values = [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind]
    mixed = F.xxhash64(F.lit(SEED), *values)
    bucket = F.pmod(mixed, F.lit(buckets)).cast("int")
    sizes = df.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("rows"))
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    starts = sizes.select(
        F.col("bucket").alias(f"{own}bucket"),
        F.coalesce(F.sum("rows").over(upto), F.lit(0)).alias(f"{own}start"),
        F.sum("rows").over(whole).alias("row_count"))
    within = Window.partitionBy(f"{own}bucket").orderBy(mixed, key, *values)
    numbered = (df.withColumn(f"{own}bucket", bucket)
                .withColumn(f"{own}number", F.row_number().over(within) - 1))
    return (numbered.join(F.broadcast(starts), f"{own}bucket")
            .withColumn("row_number", F.col(f"{own}start") + F.col(f"{own}number"))
            .drop(f"{own}bucket", f"{own}start", f"{own}number"))


def _div(value: Column, by: Column | int) -> Column:
    """Whole-number quotient of non-negative longs, exact at any size."""
    return ((value - value % by) / by).cast("long")


def _sides(count: Column) -> tuple[Column, Column]:
    """Height and width of the smallest near-square grid that holds `count` cells."""
    height = F.greatest(F.ceil(F.sqrt(count.cast("double"))), F.lit(1)).cast("long")
    return height, _div(count + height - 1, height)


def _pass(cell: Column, height: Column, width: Column, seed: int, inverse: bool) -> Column:
    """One Feistel pass over the grid: each round shifts one coordinate by a keyed hash of the
    other, which can be taken back round by round."""
    state = F.struct(_div(cell, width).alias("a"), (cell % width).cast("long").alias("b"))

    def step(s: Column, i: Column) -> Column:
        by_b = F.xxhash64(F.lit(seed), i, s["b"]) % height
        by_a = F.xxhash64(F.lit(seed), i, s["a"]) % width
        sign = -1 if inverse else 1
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(s["a"] + sign * by_b, height)).otherwise(s["a"]).alias("a"),
            F.when(even, s["b"]).otherwise(F.pmod(s["b"] + sign * by_a, width)).alias("b"))

    order = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    rounds = F.array(*[F.lit(i) for i in order])
    return F.aggregate(rounds, state, step, lambda s: s["a"] * width + s["b"])


def permuted(number: Column, count: Column, seed: int = SEED, inverse: bool = False) -> Column:
    """The place of row `number` in a keyed shuffle of 0 .. count-1, or the way back.

    The Feistel network permutes a grid that is slightly larger than the range (by less than
    its height), so a result outside the range is permuted again until it falls inside. Fewer
    than one row in sqrt(count) needs a second pass; should WALKS passes ever not suffice, the
    query fails instead of returning a wrong place.
    """
    height, width = _sides(count)
    start = _pass(number, height, width, seed, inverse)
    settled = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALKS)), start,
        lambda at, _: F.when(at < count, at).otherwise(_pass(at, height, width, seed, inverse)))
    return F.when(settled < count, settled).otherwise(
        F.raise_error(F.lit("cycle walking did not settle; use another seed")).cast("long"))


def row_at(shard: Column, slot: Column, count: Column, shards: int = SHARDS,
           seed: int = SEED) -> Column:
    """The row number stored in `slot` of `shard`: the inverse of `assign_shards`."""
    return permuted(slot * shards + shard, count, seed, inverse=True)


def assign_shards(df: DataFrame, key: str, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add `row_number`, `row_count`, `shard` (0 to shards-1) and `slot` (gapless from 0).

    Columns of these names are replaced, all others stay. Every row gets a slot of its own, also
    one that repeats or holds NULLs. An empty table gives an empty table.
    """
    numbered = number_rows(df, key)
    place = free_name(numbered)
    return (numbered.withColumn(place, permuted(F.col("row_number"), F.col("row_count"), seed))
            .withColumn("shard", (F.col(place) % shards).cast("int"))
            .withColumn("slot", _div(F.col(place), shards))
            .drop(place))


def shuffle_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document in a global shuffle over 16 shards of equal row count.

    `size` is the UTF-8 size of the text plus one separator; a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(documents, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number", "row_count")
