"""Near-duplicate documents by DartMinHash signatures, banded joins and an exact check.

A text is a weighted set of word shingles: a shingle's weight is how often it occurs. Each unit
of weight throws darts at random times that depend on the shingle and the unit alone, each dart
at one coordinate of the signature. A coordinate keeps its earliest dart. Two texts agree in a
coordinate with a probability equal to their weighted Jaccard similarity. Only the earliest
darts matter, so a text of n words needs n plus a fixed number of them for all coordinates
together, not n for each coordinate.

Texts that agree in a whole band of coordinates are candidates, whose shingles are compared
exactly, all texts of a band's bucket in one task's memory. Links are followed as they are found:
what is reached already isn't compared again, and a bucket returns one row for each of its texts
at most, however many pairs are similar. A few bands come first and unite most copies; of the
others, only buckets with texts of different classes are left to compare. Large buckets are cut
into blocks, and every two blocks are one task's work. Copies with the same words are one text
throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.texts import chunks, free_name, mixed, ragged, table, word_hashes
from airlytics.storage import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS
DARTS = COORDINATES * (math.log(COORDINATES) + 2)
FIRST_BANDS = 3
BLOCK_SHINGLES = 1_000_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_cells(texts: Iterable[str | None], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each occurrence of each shingle of the texts, and where each text ends.

    The second occurrence of a shingle in a text gets another hash than the first, and so on, so
    common cells count common weight. A text of fewer than `size` words is one shingle.
    """
    words, ends = word_hashes(texts)
    counts = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), counts)
    place = np.arange(len(words)) - (ends - counts)[text]
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    cells = np.zeros(len(words), np.uint64)
    for i in range(size):
        inside = place + i < counts[text]
        cells = mixed(cells * GOLDEN + np.where(inside, padded[i:i + len(words)], np.uint64(i)))
    whole = (place + size <= counts[text]) | (place == 0)
    cells, text = cells[whole], text[whole]
    order = np.lexsort((cells, text))
    cells, text = cells[order], text[order]
    starts = np.ones(len(cells), bool)
    starts[1:] = (cells[1:] != cells[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(starts)
    again = np.arange(len(cells)) - np.repeat(first, np.diff(first, append=len(cells)))
    return mixed(cells + again.astype(np.uint64) * GOLDEN), np.cumsum(np.bincount(text, minlength=len(ends)))


def signatures(cells: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The DartMinHash signature of each text, a row of COORDINATES numbers; 0 without cells."""
    none = np.iinfo(np.uint64).max
    counts = np.diff(ends, prepend=0)
    earliest = np.full(len(ends) * COORDINATES, none)
    limit = DARTS / np.maximum(counts, 1)
    text = np.repeat(np.arange(len(ends)), counts)

    def thrown(state: np.ndarray, at: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Each cell's next dart: a new state, and a random time after the last one."""
        state = mixed(state + GOLDEN)
        return state, at - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0 ** 53)

    state, at = thrown(cells, 0.0)
    parked = []
    while True:
        due = at <= limit[text]
        parked.append((state[~due], at[~due], text[~due]))
        state, at, text = state[due], at[due], text[due]
        if len(state):
            dart = mixed(state ^ GOLDEN)
            slot = text * COORDINATES + (dart >> np.uint64(32)).astype(np.int64) % COORDINATES
            time = at.astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(earliest, slot, time << np.uint64(32) | dart & np.uint64(0xFFFFFFFF))
            state, at = thrown(state, at)
            continue
        # Texts with a coordinate that no dart has hit go on for twice the time.
        missed = (earliest.reshape(-1, COORDINATES) == none).any(axis=1) & (counts > 0)
        if not missed.any():
            break
        limit[missed] *= 2
        state, at, text = (np.concatenate(c) for c in zip(*parked))
        parked = []
        state, at, text = state[missed[text]], at[missed[text]], text[missed[text]]
    found = earliest.reshape(-1, COORDINATES) & np.uint64(0xFFFFFFFF)
    found[counts == 0] = 0
    return found


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    rows = signature.reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        keys = mixed(keys * GOLDEN + rows[:, :, i])
    return keys.view(np.int64)


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        cells, ends = shingle_cells(batch["text"].to_pylist())
        starts = np.concatenate([[0], ends[:-1]])
        nodes = np.array([xxhash.xxh3_64_intdigest(cells[a:b].tobytes())
                          for a, b in zip(starts, ends)], np.uint64).view(np.int64)
        keys = band_keys(signatures(cells, ends))
        # Half of each hash is enough to count common shingles within two texts.
        halves = (cells & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(nodes, mask=starts == ends),
             ragged(keys.ravel(), np.arange(1, len(ends) + 1) * BANDS, pa.int64()),
             pa.array(ends - starts), pa.array([halves[a:b].tobytes() for a, b in zip(starts, ends)])],
            ["doc_id", "text_hash", "node", "bands", "size", "cells"])


def similar_texts(roots: np.ndarray, texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """Places of texts that are similar enough, so many that all that are in reach get connected.

    `roots` names the class that each text is known to belong to; `texts` are their cells.
    """
    sizes = np.array(list(map(len, texts)))
    shingles, codes = np.unique(np.concatenate(texts), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(shingles), bool)
    left = np.arange(len(texts))
    links = []

    def without(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts left and those taken out, and the codes of the former with their starts."""
        gone = np.isin(roots[left], classes)
        rest = left[~gone]
        return (rest, left[gone], np.concatenate([codes[:0], *[own[i] for i in rest]]),
                np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]).astype(np.int64))

    while len(left):
        left, taken, rest_codes, starts = without(roots[left[:1]])
        waiting = taken.tolist()
        while waiting and len(left):
            text = waiting.pop()
            marked[own[text]] = True
            common = np.add.reduceat(marked[rest_codes], starts, dtype=np.int64)
            marked[own[text]] = False
            near = left[common >= SIMILARITY * (sizes[left] + sizes[text] - common)]
            if len(near):
                links += [(text, other) for other in near.tolist()]
                left, taken, rest_codes, starts = without(roots[near])
                waiting += taken.tolist()
    return links


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of the rows, which come sorted by bucket."""
    def links(bucket: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(bucket)
        roots, nodes = rows["root"].to_numpy(), rows["node"].to_numpy()
        found = np.empty((0, 2), np.int64)
        if (roots != roots[0]).any():
            texts = [np.frombuffer(c, np.uint32) for c in rows["cells"].to_pylist()]
            found = np.array(similar_texts(roots, texts), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(nodes[found[:, i]]) for i in (0, 1)], ["a", "b"])

    bucket, held = None, []
    for batch in batches:
        keys = batch["bucket"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if keys[start] != bucket and held:
                yield links(held)
                held = []
            bucket = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield links(held)


# Documents go by doc_id and a hash of the text, since ids may repeat or be missing.
def _first() -> Column:
    """The document with the smallest doc_id; one without doc_id only if there is no other."""
    return F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first")


def _is_document(key: str) -> Column:
    """Whether a document is the one that struct `key` names."""
    return F.col("doc_id").eqNullSafe(F.col(f"{key}.doc_id")) & (
        F.xxhash64("text") == F.col(f"{key}.text_hash"))


def _block_pairs(total: Column) -> Column:
    """The pairs of blocks that a text belongs to, in a bucket with `total` shingles."""
    blocks = F.ceil(total / BLOCK_SHINGLES)
    own = F.pmod(F.xxhash64("node"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != own)
    return F.when(blocks == 1, F.array(F.struct(own.alias("low"), own.alias("high")))).otherwise(
        F.transform(others, lambda other: F.struct(
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))))


def similar_classes(sketches: DataFrame) -> DataFrame:
    """`node` and `root` of each text with a link of 0.8 similarity or more to another one.

    Texts are named by `node`, a hash of their shingles. Any two texts that share a bucket are
    compared, unless they are known to be of one class.
    """
    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("size").alias("size"))
    banded = nodes.select("node", "size", F.posexplode("bands").alias("place", "band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("texts")).filter("texts > 1")
    # Most texts are alone in all their buckets and go no further.
    shared = cut_lineage(banded.join(crowded, "band", "left_semi"))
    texts = cut_lineage(sketches.select("node", "cells").join(
        shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("cells").alias("cells")))
    roots = shared.select("node", F.col("node").alias("root")).limit(0)
    for bands in (F.col("place") < FIRST_BANDS, F.col("place") >= FIRST_BANDS):
        placed = shared.filter(bands).join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node"))
        mixed_buckets = placed.groupBy("band").agg(
            F.sum("size").alias("total"), F.min("root").alias("low"), F.max("root").alias("high")
        ).filter("low != high").select("band", "total")
        members = placed.join(mixed_buckets, "band").select(
            "node", "root", "band", F.explode(_block_pairs(F.col("total"))).alias("blocks")).select(
            "node", "root", F.xxhash64("band", "blocks.low", "blocks.high").alias("bucket"))
        links = cut_lineage(members.join(texts, "node").repartition("bucket").sortWithinPartitions(
            "bucket").mapInArrow(_compared, "a long, b long").distinct())
        roots = connected(links.union(roots))
    return roots


def connected(pairs: DataFrame) -> DataFrame:
    """The connected components of links (a, b): `node` and `root`, the smallest node in reach.

    Every step takes the smallest root among a node's neighbours, then that root's own root, so
    chains shorten fast. Steps end when nothing changes.
    """
    links = cut_lineage(pairs.union(pairs.select("b", "a")).toDF("node", "other").distinct())
    roots = cut_lineage(links.groupBy("node").agg(
        F.least("node", F.min("other")).alias("root")))
    while True:
        offers = links.join(roots.toDF("other", "offer"), "other").groupBy("node").agg(
            F.min("offer").alias("offer"))
        nearer = roots.join(offers, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "offer").alias("via"))
        stepped = cut_lineage(nearer.join(roots.toDF("via", "beyond"), "via").select(
            "node", "old", F.least("via", "beyond").alias("root")))
        roots = stepped.select("node", "root")
        if stepped.filter("old != root").isEmpty():
            return roots


def _placed(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and node of each document, and the `first` document of its class.

    Without words, node and first are NULL.
    """
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _sketched, "doc_id long, text_hash long, node long, bands array<long>, size long, "
        "cells binary"))
    roots = similar_classes(sketches)
    firsts = sketches.filter("node is not null").groupBy("node").agg(_first())
    placed = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = placed.groupBy("root").agg(F.min("first").alias("class_first"))
    classes = placed.join(named, "root").select("node", F.col("class_first").alias("first"))
    return sketches.select("doc_id", "text_hash", "node").join(classes, "node", "left")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """For each document (`doc_id`, `text`) the class of near-duplicates it belongs to.

    Returns doc_id, class_id (the smallest doc_id of the class) and text_key, which is equal for
    texts with the same words. Classes join documents whose shingles of five words (lower case,
    without signs) have a weighted Jaccard similarity of 0.8 or more, directly or through others.
    A NULL text, or one without words, is a class of its own. Repeated rows fall into one class.
    A document without doc_id gets its class, but names one only if no other member can. An empty
    table gives an empty table. Two different texts share a text_key by chance once in some
    10**9 documents.
    """
    return _placed(docs).select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
        .alias("class_id"), F.col("node").alias("text_key"))


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest doc_id.

    Of rows that repeat doc_id and text, one stays.
    """
    spare = F.col("node").isNotNull() & ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                          & (F.col("text_hash") == F.col("first.text_hash")))
    key = free_name(docs)
    marked = cut_lineage(_placed(docs).groupBy("doc_id", "text_hash").agg(
        F.max(spare).alias("spare"), F.count("*").alias("rows")).filter("spare or rows > 1")
        .select(F.struct("doc_id", "text_hash").alias(key), "spare"))
    kept = docs.join(marked.select(key), _is_document(key), "left_anti")
    repeated = marked.filter("not spare").select(key)
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated, _is_document(key)).dropDuplicates([key])
    return kept.union(again.select(*[F.col(f"`{c}`") for c in docs.columns]))


def group_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return duplicate_classes(table(spark, base, "documents"))
