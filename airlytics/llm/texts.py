"""Helpers shared by the text operators: table access, bounded text chunks and word hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"\w+")
CHUNK_BYTES = 2_000_000
MEMO_ENTRIES = 150_000


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame) -> str:
    """A name longer than those of all columns, so that it clashes with none, nor does any name
    that begins with it."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Memo(dict):
    """Remembers results of `make` for up to `entries` keys, then starts afresh."""

    def __init__(self, make: Callable, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.make, self.entries = make, entries

    def __missing__(self, key: str):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.make(key)
        return value


_hashes = Memo(xxhash.xxh3_64_intdigest)


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in a row, and where each text ends in it."""
    parts, ends, total = [], [], 0
    for text in texts:
        words = WORD.findall(text.lower()) if text else []
        total += len(words)
        ends.append(total)
        parts.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)))
    hashes = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return hashes, np.array(ends, np.int64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ragged(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column whose lists lie one after the other in `values`."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
