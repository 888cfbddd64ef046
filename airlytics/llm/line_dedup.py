"""Removal of passages that repeat across documents, found by winnowing over line hashes.

A window slides over each document's lines; it always spans just enough consecutive lines to
hold `min_words` words. The smallest line hash in a window is its fingerprint. Two documents
that share a run of at least `min_words` words share a whole window of it, and so a
fingerprint: no repeated run escapes. A fingerprint chosen at one place of the corpus only ends
the search for all windows around it, which are most. The others meet by fingerprint; where the
lines around it agree over the whole window, towards either side, all copies but the first are
deleted.

A repeated run longer than one window is covered by its windows: those that begin at its lines
cover it up to its last `min_words` words, those that end at its lines cover the rest. So each
maximal run is deleted to its very edges, while no pair of documents is ever formed: a window
is compared with the first place it occurs at only, however many copies there are.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from airlytics.llm.texts import free_name, table
from airlytics.storage import cut_lineage

MIN_WORDS = 50
DOCUMENT = ["doc_id", "_text_key"]


def _lines(docs: DataFrame) -> DataFrame:
    """One narrow row for each line that has words: its hash, and the words up to its end."""
    lines = (docs.select("doc_id", F.xxhash64("text").alias("_text_key"),
                         F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select(*DOCUMENT, "line", F.xxhash64(F.trim("content")).alias("hash"),
                     F.size(F.split(F.trim("content"), r"\s+")).alias("words"),
                     (F.length(F.trim("content")) > 0).alias("filled"))
             .filter("filled").drop("filled"))
    once = (lines.repartition(*DOCUMENT).groupBy(*DOCUMENT, "line")
            .agg(F.max("hash").alias("hash"), F.max("words").alias("words")))
    upto = Window.partitionBy(*DOCUMENT).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    return once.withColumn("after", F.sum("words").over(upto))


def windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Windows of consecutive lines that just reach `min_words` words, from and up to each line.

    Returns the document, the window's first and last line, its fingerprint (the smallest line
    hash in it), the line `chosen` for it (the first with that hash) and a hash of all its lines.
    """
    lines = _lines(docs).withColumn("before", F.col("after") - F.col("words"))
    place = Window.partitionBy(*DOCUMENT)
    onward = place.orderBy("before").rangeBetween(0, min_words - 1)
    back = place.orderBy("after").rangeBetween(1 - min_words, 0)

    def window(span: WindowSpec, first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"),
                        F.min(F.struct("hash", "line")).over(span).alias("smallest"),
                        F.xxhash64(F.collect_list("hash").over(span)).alias("run"),
                        F.sum("words").over(span).alias("held"))

    lines = lines.select(
        *DOCUMENT, window(onward, F.col("line"), F.max("line").over(onward)).alias("onward"),
        window(back, F.min("line").over(back), F.col("line")).alias("back"))
    return (lines.select(*DOCUMENT, F.explode(F.array("onward", "back")).alias("w"))
            .filter(F.col("w.held") >= min_words)
            .select(*DOCUMENT, "w.first", "w.last", F.col("w.smallest.hash").alias("fingerprint"),
                    F.col("w.smallest.line").alias("chosen"), "w.run"))


def repeated_windows(found: DataFrame) -> DataFrame:
    """The windows whose fingerprint was chosen at more than one place; no other can repeat."""
    chosen = F.struct(*DOCUMENT, "chosen")
    repeated = found.groupBy("fingerprint").agg(
        F.min(chosen).alias("low"), F.max(chosen).alias("high")).filter("low < high")
    return found.join(repeated.select("fingerprint"), "fingerprint", "left_semi").drop("chosen")


def kept_ranges(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each document that holds a later copy of a passage, the ranges of lines that stay.

    `kept` lists (start, length) of the lines between deleted runs, `rest` is the first line
    after the last of them. The first occurrence of a run stays: the one in the smallest
    doc_id, and there the topmost.
    """
    found = cut_lineage(repeated_windows(cut_lineage(windows(docs, min_words)))).withColumn(
        "place", F.struct(*DOCUMENT, "first", "last"))
    origin = (found.groupBy("fingerprint", "run")
              .agg(F.min("place").alias("origin"), F.max("place").alias("latest"))
              .filter(F.col("latest") > F.col("origin")).drop("latest"))
    # Within a document, a window that overlaps the first occurrence is still part of it.
    overlaps = (F.struct(*DOCUMENT) == F.struct("origin.doc_id", "origin._text_key")) & (
        F.col("first") <= F.col("origin.last"))
    later = found.join(origin, ["fingerprint", "run"]).filter(
        (F.col("place") > F.col("origin")) & ~overlaps)
    runs = later.groupBy(*DOCUMENT).agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))

    def add(done: Column, run: Column) -> Column:
        gap = F.struct(done["rest"].alias("start"), (run["first"] - done["rest"]).alias("length"))
        return F.struct(
            F.when(run["first"] > done["rest"], F.concat(done["kept"], F.array(gap)))
            .otherwise(done["kept"]).alias("kept"),
            F.greatest(done["rest"], run["last"] + 1).alias("rest"))

    nothing = F.expr("struct(cast(array() as array<struct<start:int,length:int>>) as kept, 0 as rest)")
    return runs.select(*DOCUMENT, F.aggregate("runs", nothing, add).alias("r")).select(
        *DOCUMENT, "r.*")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of every run of lines with at least `min_words` words.

    Needs `doc_id` and `text`; all columns are kept, `text` without the deleted lines, and
    `lines_removed` (int) is added. Lines are compared without surrounding spaces; blank lines
    neither match nor interrupt a run. NULL and empty texts stay as they are. Documents with the
    same doc_id are ordered by a hash of their texts; rows that repeat whole count as one
    document and get the same result. An empty table gives an empty table.
    """
    own = free_name(docs)
    key, lines, stay = f"{own}key", f"{own}lines", f"{own}stay"
    kept = kept_ranges(docs, min_words).select(F.struct("*").alias(own))
    # The text travels as its lines, so they are split once and not for each range.
    whole = (docs.withColumn(key, F.xxhash64("text"))
             .withColumn(lines, F.split("text", "\n")).drop("text"))
    joined = whole.join(kept, F.col("doc_id").eqNullSafe(F.col(f"{own}.doc_id"))
                        & (F.col(key) == F.col(f"{own}._text_key")), "left")
    total = F.size(lines)
    left = F.concat(
        F.flatten(F.transform(f"{own}.kept", lambda k: F.slice(lines, k["start"] + 1, k["length"]))),
        F.slice(lines, F.col(f"{own}.rest") + 1, total))
    return (joined.withColumn(stay, F.when(F.col(own).isNull(), F.col(lines)).otherwise(left))
            .withColumn("text", F.array_join(stay, "\n"))
            .withColumn("lines_removed", F.coalesce(total - F.size(stay), F.lit(0)))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"],
                    "lines_removed"))


def dedup_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)
