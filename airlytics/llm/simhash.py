"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's shingles.
Two fingerprints that differ in at most four bits have at least four of their eight bytes in
common, at the same places. Any four places contain one of twenty chosen triples, so the index
lists fingerprints by the bytes at each triple, and linked ones meet in a list at least once.
Within a list the common bytes of each pair are counted. Pairs that reach four are compared in
full. Links are followed as they are found, so whatever is reached already is not compared again,
and a list returns one row for each fingerprint at most, however many pairs are linked. Long
lists are cut into blocks, and every two blocks are one task's work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.near_dedup import connected
from airlytics.llm.texts import chunks, table
from airlytics.storage import cut_lineage

SHINGLE = 4
SEED = 42
MOST_BITS = 4
FEWEST_BYTES = 8 - MOST_BITS
BLOCK_ROWS = 4_096
COUNTED_AT_ONCE = 65_536
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def byte_triples() -> list[tuple[int, ...]]:
    """Triples of byte places of which every four places contain one.

    Of four places, three or two lie in one group. The triples within a group, and those with two
    places in a group and one in the next, cover all cases.
    """
    inside = [t for group in GROUPS for t in combinations(group, 3)]
    across = [(*pair, other) for i, group in enumerate(GROUPS) for pair in combinations(group, 2)
              for other in GROUPS[(i + 1) % len(GROUPS)]]
    return inside + across


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's shingles of four words, with repeats; 0 without words.

    Words lie between ASCII white space, with A to Z in lower case. A text of fewer than four
    words is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - SHINGLE + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, count, COUNTED_AT_ONCE):
        spans = zip(starts[at:at + COUNTED_AT_ONCE], ends[at:at + COUNTED_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > count, bitorder="little").view("<u8")[0])


def _fingerprinted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        prints = np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "print"])


def linked_members(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of a list that others link to, directly or through others, with the first
    member that they reach."""
    left = np.unique(prints)
    found, firsts = [], []
    while len(left) > 1:
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            differing = left ^ waiting.pop()
            common = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = common >= FEWEST_BYTES
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= MOST_BITS
            if near.any():
                reached = left[near]
                left = left[~near]
                waiting.extend(reached)
                found.append(reached)
                firsts.append(np.full(len(reached), first))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *firsts])


def _linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each list of the rows, which come sorted by list."""
    listed, held = None, []

    def links(groups: list[np.ndarray]) -> pa.RecordBatch:
        parts = list(map(linked_members, groups)) or [(np.empty(0, np.int64),) * 2]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in zip(*parts)], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, prints = (batch[c].to_numpy() for c in ("list", "print"))
        pieces = np.split(prints, np.flatnonzero(np.diff(keys)) + 1)
        if keys[0] == listed:
            held.append(pieces.pop(0))
        done = []
        if pieces:
            done = [np.concatenate(held), *pieces[:-1]] if held else pieces[:-1]
            listed, held = keys[-1], [pieces[-1]]
        yield links(done)
    if held:
        yield links([np.concatenate(held)])


def _block_pairs(size: Column) -> Column:
    """The pairs of blocks that a fingerprint belongs to, in a list of so many."""
    blocks = F.ceil(size / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("print"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != own)
    return F.when(blocks == 1, F.array(F.struct(own.alias("low"), own.alias("high")))).otherwise(
        F.transform(others, lambda other: F.struct(
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (`print`, distinct) within reach of each other."""
    masks = [sum(255 << 8 * place for place in triple) for triple in byte_triples()]
    signed = [mask - (mask >> 63 << 64) for mask in masks]
    lists = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask).cast("long")))
                      for i, mask in enumerate(signed)])
    listed = prints.select("print", F.explode(lists).alias("list"))
    sizes = listed.groupBy("list").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = listed.join(sizes, "list").select(
        "print", "list", F.explode(_block_pairs(F.col("size"))).alias("blocks")).select(
        "print", F.xxhash64("list", "blocks.low", "blocks.high").alias("list"))
    return blocks.repartition("list").sortWithinPartitions("list").mapInArrow(
        _linked, "a long, b long").distinct()


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """For each document (`doc_id`, `text`) its fingerprint and the component it belongs to.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    reachable over links between fingerprints that differ in at most four bits. Equal texts and
    repeated rows are always linked. Texts that are NULL, empty or without words have fingerprint
    zero, linked like any other. A document without doc_id gets its component but names none;
    where no member has a doc_id, component_id is NULL. An empty table gives an empty table.
    """
    marked = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _fingerprinted, "doc_id long, print long"))
    firsts = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected(linked_fingerprints(firsts.select("print"))).withColumnRenamed("node", "print")
    placed = cut_lineage(firsts.join(roots, "print", "left").withColumn(
        "root", F.coalesce("root", "print")))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = placed.join(named, "root").select("print", "component_id")
    return marked.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def link_documents(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint and component of every document."""
    return fingerprint_components(table(spark, base, "documents"))
