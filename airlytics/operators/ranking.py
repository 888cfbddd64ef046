"""Exact order statistics within groups (the value at a given rank), at any group size.

Spark's exact `percentile` keeps a group's values in one buffer and a ranking window sorts a
whole group in one task, so both break when one group (a season, the busiest station) holds
a large share of the rows. Here each requested rank is found by narrowing a bracket:

1. one aggregate gives every group its size and value range;
2. each pass counts the rows inside every open bracket per bucket (`BUCKETS` equal-width
   buckets between the bracket's ends, keeping each bucket's actual min and max) and keeps
   the bucket holding the wanted rank; the per-bucket counts form a small table, and the
   running total over one target's buckets is a window over at most `BUCKETS` rows;
3. once a bracket holds at most `FINAL_ROWS` rows (or a single value) those rows are ranked
   by a window partitioned by target, and the wanted row is picked.

Each pass scans the value column once and joins the open brackets (one row per group and wanted
rank, which the planner broadcasts while they are few) before a partial aggregate.
A NULL group key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlytics.storage import cut_lineage

BUCKETS = 1024
FINAL_ROWS = 1_000_000


def _match(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> Column:
    """Null-safe equality of `cols` in `left` with the `prefix`-renamed columns of `right`."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"{prefix}{c}"])
    return cond


def _renamed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") if c in cols else F.col(c)
                       for c in df.columns])


def order_statistics(df: DataFrame, keys: list[str], value: str,
                     targets: DataFrame, materialized: bool = False) -> DataFrame:
    """Values at the requested ranks.

    `targets` holds the group keys and `target_rank` (1-based, ascending, among the group's
    non-NULL values). Returns keys, target_rank and `value` for every target whose rank
    lies within its group. `materialized` says `df` is already stored (a checkpoint or a
    table) and cheap to scan again.
    """
    rows = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    if not materialized:
        rows = cut_lineage(rows)
    ranges = _renamed(rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")),
        keys, "_r_")
    state = targets.join(ranges, _match(targets, ranges, keys, "_r_"), "inner")
    state = cut_lineage(
        state.filter((F.col("target_rank") >= 1) & (F.col("target_rank") <= F.col("_n")))
        .select(*keys, "target_rank", "_lo", "_hi", F.lit(0).cast("bigint").alias("_below"),
                F.col("_n").alias("_inside")))

    # Every pass parts a bracket's largest value from its smallest, so brackets always shrink.
    is_open = (F.col("_inside") > FINAL_ROWS) & (F.col("_lo") < F.col("_hi"))
    while True:
        if state.filter(is_open).isEmpty():
            break
        narrowed = _narrow(rows, state.filter(is_open), keys)
        state = cut_lineage(state.filter(~is_open).unionByName(narrowed))
    return _pick(rows, state, keys)


BRACKET = ("_lo", "_hi", "_below")


def _tag_brackets(rows: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Rows inside each distinct bracket, tagged with it. Targets sharing a bracket share
    its rows, so each row is read once per bracket, not once per target."""
    b = _renamed(state.select(*keys, *BRACKET).distinct(), keys, "_b_")
    joined = rows.join(b, _match(rows, b, keys, "_b_"), "inner")
    return (joined.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .drop(*[f"_b_{k}" for k in keys]))


def _per_target(per_bracket: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-bracket rows back to the targets of each bracket (a small table)."""
    t = _renamed(state.select(*keys, "target_rank", *BRACKET), [*keys, *BRACKET], "_t_")
    cond = _match(per_bracket, t, [*keys, *BRACKET], "_t_")
    return per_bracket.join(t, cond, "inner")


def _narrow(rows: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    inside = _tag_brackets(rows, brackets, keys)
    width = F.col("_hi") - F.col("_lo")
    # The ends have buckets of their own even where the width overflows.
    share = F.nanvl(((F.col("_v") - F.col("_lo")) / width).cast("double"), F.lit(0.0))
    bucket = (F.when(F.col("_v") == F.col("_lo"), 0).when(F.col("_v") == F.col("_hi"), BUCKETS)
              .otherwise(F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1)))).cast("int")
    hist = inside.groupBy(*keys, *BRACKET, bucket.alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
    per_bracket = Window.partitionBy(*keys, *BRACKET).orderBy("_bucket")
    cum = hist.withColumn("_upto", F.sum("_cnt").over(
        per_bracket.rowsBetween(Window.unboundedPreceding, 0)))
    cum = _per_target(cum, brackets, keys)
    wanted = F.col("target_rank") - F.col("_below")
    chosen = cum.filter((F.col("_upto") - F.col("_cnt") < wanted) & (wanted <= F.col("_upto")))
    return chosen.select(*keys, "target_rank", F.col("_bmin").alias("_lo"),
                         F.col("_bmax").alias("_hi"),
                         (F.col("_below") + F.col("_upto") - F.col("_cnt")).alias("_below"),
                         F.col("_cnt").alias("_inside"))


def _pick(rows: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    single = state.filter(F.col("_lo") == F.col("_hi")).select(
        *keys, "target_rank", F.col("_lo").alias("value"))
    ranged = state.filter(F.col("_lo") < F.col("_hi"))
    inside = _tag_brackets(rows, ranged, keys)
    # Each window partition is one bracket: at most FINAL_ROWS rows.
    per_bracket = Window.partitionBy(*keys, *BRACKET).orderBy("_v")
    ranked = inside.withColumn("_pos", F.row_number().over(per_bracket))
    picked = (_per_target(ranked, ranged, keys)
              .filter(F.col("_pos") == F.col("target_rank") - F.col("_below"))
              .select(*keys, "target_rank", F.col("_v").alias("value")))
    return single.unionByName(picked)
