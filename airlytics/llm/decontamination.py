"""Passages of benchmark items in training documents, also with some words exchanged.

An overlap is a stretch in which document and item run side by side and every window of WINDOW
words differs in at most SUBSTITUTIONS of them. Spaced seeds find it: a mask hashes some words of
a window and ignores the others, so an exchanged word under a gap does no harm. The three masks
below together hit every window with two exchanged words, wherever these are. Items shorter than
a window have seeds of their own: all words of an item that must match whole, else each half,
since one exchanged word leaves the other half as it is.

Documents are read once. A bitmap of fixed size holds the benchmark's seed hashes; only regions
around seeds in the bitmap, a tiny part of the corpus, go on to the joins: by seed hash, then to
the item's words to verify the words around each hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.texts import chunks, free_name, mixed, table, word_hashes
from airlytics.storage import cut_lineage

WINDOW = 12
SUBSTITUTIONS = 2
# Positions of a window that each mask hashes; it ignores the rest.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 5, 6, 7), (0, 1, 2, 5, 8, 9))
# Fewer equal words than this are no sign that a document was copied from the benchmark.
MIN_WORDS = 8
FILTER_BITS = 24
PROBES = 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def allowed(size: int) -> int:
    """How many words of a window of this size may differ."""
    return size * SUBSTITUTIONS // WINDOW


def short_seed(size: int) -> int:
    """Words in a row that a seed takes from an item of `size` words, fewer than a window has."""
    return size // (1 + allowed(size))


def seeds(words: np.ndarray, ends: np.ndarray,
          masks: Iterable[tuple[int, ...]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places at which it fits into a text and the hashes it takes there."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    for mask in masks:
        number = sum(1 << i for i in mask)
        places = max(0, len(words) - mask[-1])
        hashes = np.full(places, number, np.uint64)
        for i in mask:
            hashes = mixed(hashes * FACTOR + words[i:i + places])
        fits = np.flatnonzero(text[:places] == text[mask[-1]:mask[-1] + places])
        yield fits, hashes[fits]


def _probes(hashes: np.ndarray) -> list[np.ndarray]:
    keep = np.uint64((1 << FILTER_BITS) - 1)
    return [(hashes >> np.uint64(FILTER_BITS * i)) & keep for i in range(PROBES)]


def _benchmark_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words, ends = word_hashes(batch["text"].to_pylist())
        starts = np.concatenate([[0], ends[:-1]])
        sizes = ends - starts
        short = {short_seed(size) for size in set(sizes.tolist()) if 0 < size < WINDOW}
        masks = [*MASKS, *(tuple(range(size)) for size in sorted(short))]
        for mask, (at, hashes) in zip(masks, seeds(words, ends, masks)):
            item = np.searchsorted(ends, at, side="right")
            size, place = sizes[item], at - starts[item]
            halves = 1 + allowed(size)
            own = size >= WINDOW if mask in MASKS else (size < WINDOW) & (
                size // halves == len(mask)) & ((place == 0) | (place == size - len(mask)))
            at, hashes, item = at[own], hashes[own], item[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch["item"].take(pa.array(item)),
                 pa.array((at - starts[item]).astype(np.int32)),
                 pa.array(np.full(len(at), 0 if mask in MASKS else len(mask), np.int32)),
                 *[pa.array(p.astype(np.int64)) for p in _probes(hashes)]],
                ["seed", "item", "item_at", "short", *[f"probe_{i}" for i in range(PROBES)]])


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = [word_hashes([t])[0].view(np.int64) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["item"], batch["item_id"], pa.array(words, pa.list_(pa.int64()))],
            ["item", "item_id", "item_words"])


def _bitmap(seed_table: DataFrame) -> np.ndarray:
    """The seeds' probes as a bitmap of 2**FILTER_BITS bits, whatever the benchmark's size."""
    probes = seed_table.select(F.explode(F.array(*[f"probe_{i}" for i in range(PROBES)])).alias("p"))
    cells = probes.groupBy((F.col("p") / 32).cast("int").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 32 as int))")).alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    found = cells.toArrow()
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return bitmap


def _regions(bitmap: Broadcast, masks: list[tuple[int, ...]]):
    """Function that cuts out the words around seeds that may be the benchmark's."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in chunks(batches):
            words, ends = word_hashes(batch["text"].to_pylist())
            places, hashes = [], []
            for at, seed in seeds(words, ends, masks):
                hit = np.ones(len(at), bool)
                for p in _probes(seed):
                    hit &= bits[p >> np.uint64(5)] >> (p & np.uint64(31)).astype(np.uint32) & 1 == 1
                places.append(at[hit])
                hashes.append(seed[hit])
            place, seed = np.concatenate(places), np.concatenate(hashes).view(np.int64)
            if not len(place):
                continue
            order = np.argsort(place, kind="stable")
            place, seed = place[order], seed[order]
            text = np.searchsorted(ends, place, side="right")
            fresh = np.append(True, (np.diff(place) > 2 * WINDOW) | (np.diff(text) > 0))
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], len(place)) - 1
            rows = []
            for a, b in zip(first, last):
                i = text[a]
                start = ends[i - 1] if i else 0
                low, high = max(start, place[a] - WINDOW), min(ends[i], place[b] + 2 * WINDOW)
                rows.append((batch["doc_id"][int(i)].as_py(), batch["text_hash"][int(i)].as_py(), low - start,
                             words[low:high].view(np.int64), seed[a:b + 1],
                             (place[a:b + 1] - low).astype(np.int32)))
            doc, text_hash, start, around, seeds_in, at_in = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(text_hash, pa.int64()), pa.array(start, pa.int64()),
                 pa.array(around, pa.list_(pa.int64())), pa.array(seeds_in, pa.list_(pa.int64())),
                 pa.array(at_in, pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "start", "words", "seeds", "places"])
    return cut


def overlaps(document: np.ndarray, item: np.ndarray, shift: int) -> list[tuple[int, int, int]]:
    """Overlaps of an item whose word i lies beside the document's word i + shift.

    Returns (first word in the item, words, equal words) for each. An item shorter than WINDOW is
    one window in which one word in six may differ.
    """
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    size = min(WINDOW, len(item))
    if not 0 < size <= high - low:
        return []
    equal = document[low + shift:high + shift] == item[low:high]
    upto = np.append(0, np.cumsum(equal))
    starts = np.flatnonzero(upto[size:] - upto[:-size] >= size - allowed(size))
    if not len(starts):
        return []
    parts = np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1)
    found = []
    for part in parts:
        held = np.flatnonzero(equal[part[0]:part[-1] + size]) + part[0]
        found.append((int(low + held[0]), int(held[-1] - held[0] + 1), len(held)))
    return found


def _verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_hash", "item_id", "item", "doc_word", "item_word", "n_words", "n_equal"]
    for batch in batches:
        rows = []
        for i, (*ids, start, shift) in enumerate(zip(*[
                batch[c].to_pylist() for c in (*names[:4], "start", "shift")])):
            words, other = (batch[c][i].values.to_numpy() for c in ("words", "item_words"))
            for at, length, same in overlaps(words, other, shift):
                rows.append((*ids, start + shift + at, at, length, same))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def _identified_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`benchmark_overlaps` with `text_hash` and `item`, which tell documents and items apart even
    if their ids repeat or are missing."""
    named = benchmark.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    item_seeds = named.select("item", "text").mapInArrow(
        _benchmark_seeds, "seed long, item long, item_at int, short int, "
        + ", ".join(f"probe_{i} long" for i in range(PROBES)))
    # At most WINDOW numbers: how many words the seeds of short items take.
    short = sorted(r.short for r in item_seeds.filter("short > 0").select("short").distinct().collect())
    masks = [*MASKS, *(tuple(range(size)) for size in short)]
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(item_seeds))
    regions = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _regions(bitmap, masks), "doc_id long, text_hash long, start long, words array<long>, "
        "seeds array<long>, places array<int>").withColumn("region", F.monotonically_increasing_id()))
    hits = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "region", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    lined_up = hits.join(item_seeds, "seed").select(
        "region", "item", (F.col("place") - F.col("item_at")).alias("shift")).distinct()
    items = named.mapInArrow(_words, "item long, item_id long, item_words array<long>")
    beside = lined_up.join(regions.drop("seeds", "places"), "region").join(items, "item")
    return beside.mapInArrow(_verified, "doc_id long, text_hash long, item_id long, item long, "
                             "doc_word long, item_word long, n_words long, n_equal long").distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every overlap between documents (`doc_id`, `text`) and items (`item_id`, `text`).

    Returns doc_id, item_id, the first word of the overlap in each (from 0), its length in words
    and how many of them are equal. Words are compared in lower case and without signs. Documents
    without overlap give no rows, nor do NULL and empty texts. Of items with fewer than twelve
    words, all must be there; one may differ from six words on. Rows that repeat give the same
    overlap once. With an empty side the result is empty.
    """
    return _identified_overlaps(docs, benchmark).drop("text_hash", "item")


def uncontaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without an overlap of `min_words` words or more with the benchmark.

    Columns stay as they are. Shorter items, such as single words, occur in any text and remove
    nothing. Documents with NULL or empty texts stay, and so does every row that repeats a clean
    one. With an empty benchmark all documents stay.
    """
    key = free_name(docs)
    found = _identified_overlaps(docs, benchmark.select("item_id", "text")).filter(
        F.col("n_words") >= min_words).select(F.struct("doc_id", "text_hash").alias(key)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(f"{key}.doc_id"))
                     & (F.xxhash64("text") == F.col(f"{key}.text_hash")), "left_anti")


def document_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Every passage of a benchmark item in a document, with its place in both."""
    return benchmark_overlaps(table(spark, base, "documents"), table(spark, base, "benchmark"))
