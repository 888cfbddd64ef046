"""Aligns the tokens of two tokenizers over the same texts, and counts which tokens correspond.

Both tokenizers cut a text's bytes into pieces. Where a piece of each ends at the same byte, the
texts can be cut for both. For each tokenizer a dictionary leads from the byte at which a token
ends to the token's place. The keys that both hold, in order, slice both token lists into groups
that cover the same bytes. Within a group every two tokens that share a byte are linked.

How often two token ids are linked is counted over all documents. For that, texts are worked on
in chunks of bounded size, and each chunk asks once for the counts of all pairs in it. So what
Spark shuffles are the different pairs of each chunk, not every link.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlytics.llm.bpe import byte_letters
from airlytics.llm.texts import Memo, chunks, table
from airlytics.storage import shared_dir, write_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder's pattern runs out of stack on a million white-space characters in a row.
BLANK_RUN = 10_000
LONG_BLANK = re.compile(r"\s{%d}" % BLANK_RUN)
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
KNOWN_GROUPS = 200_000
REMEMBERED_TOKENS = 32
# A chunk takes some MB, so that a file of many would not fit in a task's memory.
CHUNKS_PER_FILE = 8

Ids = list[int]


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and with a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        bytes_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocab = json.loads(vocabulary)["model"]["vocab"]
        special = {t["content"] for t in json.loads(vocabulary)["added_tokens"]}
        ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in vocab.items()
                 if token not in special}
        self.fast = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.patient = tokenizers.Tokenizer.from_str(vocabulary)
        self.patient.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = {i: token for token, i in ranks.items()}
        self.a_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side)), np.int64)
                                      for side in (self.a_bytes, self.b_bytes))
        self.pairs = Memo(lambda link: f"{link >> 32}|{link & 0xFFFFFFFF}", KNOWN_GROUPS)
        self.wide = Memo(lambda group: self.expanded(*group), KNOWN_GROUPS)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes.fromhex(BYTE_PIECE.fullmatch(piece)[1])
        return piece.replace("▁", " ").encode()

    def forget(self) -> None:
        """Free the memory of remembered groups; an idle worker process would keep it."""
        self.pairs.clear()
        self.wide.clear()

    def encode(self, text: str | None) -> tuple[Ids, Ids]:
        """Ids of both tokenizers, which cover a space and the text; none if either loses bytes.

        The byte-level one can't, as each byte has a token.
        """
        if not text:
            return [], []
        spaced = " " + text
        if len(text) > BLANK_RUN and LONG_BLANK.search(text):
            a = self.patient.encode(spaced, add_special_tokens=False).ids
        else:
            a = self.fast.encode_ordinary(spaced)
        b = self.pieces.encode(text, num_threads=1)
        if b"".join(map(self.b_bytes.__getitem__, b)) != spaced.encode():
            return [], []
        return a, b

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where groups end in either list of tokens: after those that end at the same byte."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Ends are bytes of the text, so a dictionary from them to places can be a plain array.
        a_places, b_places = np.zeros((2, a_ends[-1] + 1), np.int64)
        a_places[a_ends] = np.arange(1, len(a) + 1)
        b_places[b_ends] = np.arange(1, len(b) + 1)
        common = np.flatnonzero((a_places > 0) & (b_places > 0))
        return a_places[common], b_places[common]

    def groups(self, text: str | None) -> list[tuple[Ids, Ids]]:
        """The groups of tokens of a text."""
        a, b = self.encode(text)
        if not a:
            return []
        a_cuts, b_cuts = (c.tolist() for c in self.cuts(np.array(a), np.array(b)))
        return [(a[i:j], b[k:m]) for i, j, k, m in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]

    def expanded(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, list[int]]:
        """A group as text, and its links, each a number that holds both ids."""
        i = k = 0
        a_end, b_end = len(self.a_bytes[a[0]]), len(self.b_bytes[b[0]])
        links = [a[0] << 32 | b[0]]
        while a_end != b_end:
            if a_end < b_end:
                i += 1
                a_end += len(self.a_bytes[a[i]])
            else:
                k += 1
                b_end += len(self.b_bytes[b[k]])
            links.append(a[i] << 32 | b[k])
        return f"{','.join(map(str, a))}|{','.join(map(str, b))}", links

    def align(self, a: Ids, b: Ids) -> tuple[list[str], np.ndarray]:
        """All groups as text, and the links of all groups."""
        if not a:
            return [], np.empty(0, np.int64)
        a_ids, b_ids = np.array(a), np.array(b)
        a_cuts, b_cuts = self.cuts(a_ids, b_ids)
        # Most groups are one token of each, which is their only link.
        links = a_ids[a_cuts - 1] << 32 | b_ids[b_cuts - 1]
        a_starts, b_starts = (np.concatenate([[0], c[:-1]]) for c in (a_cuts, b_cuts))
        single = (a_cuts - a_starts == 1) & (b_cuts - b_starts == 1)
        shown = list(map(self.pairs.__getitem__, links.tolist()))
        wide = np.flatnonzero(~single)
        more = []
        for at, i, j, k, m in zip(*(x[wide].tolist() for x in (
                np.arange(len(links)), a_starts, a_cuts, b_starts, b_cuts))):
            group = tuple(a[i:j]), tuple(b[k:m])
            short = j - i + m - k <= REMEMBERED_TOKENS
            shown[at], linked = self.wide[group] if short else self.expanded(*group)
            more += linked
        return shown, np.concatenate([links[single], np.array(more, np.int64)])


_loaded: dict[tuple[str, bytes], Aligner] = {}


def _worker_aligner(files: Broadcast) -> Aligner:
    if files.value not in _loaded:
        _loaded.clear()
        _loaded[files.value] = Aligner(*files.value)
    return _loaded[files.value]


def _broadcast(spark: SparkSession, vocabulary: str | None, model: str | None) -> Broadcast:
    """The content of both files, a few MB, which only the driver program must be able to read."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY),
              encoding="utf-8") as words, open(
            model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as pieces:
        return spark.sparkContext.broadcast((words.read(), pieces.read()))


def aligned_tokens(docs: DataFrame, vocabulary: str | None = None,
                   model: str | None = None) -> DataFrame:
    """For each document (`doc_id`, `text`) the groups of tokens that cover the same bytes.

    Returns doc_id and groups, an array of (a, b), the ids of either tokenizer in order.
    `vocabulary` is a byte-level vocabulary of the `tokenizers` library whose ids are in order of
    merging, `model` one of sentencepiece; both default to files in the folder TOKENIZER_DIR.
    Texts that are NULL, empty, or changed by a tokenizer have no groups.
    """
    files = _broadcast(docs.sparkSession, vocabulary, model)
    ids = pa.list_(pa.int32())
    kind = pa.list_(pa.struct([("a", ids), ("b", ids)]))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(files)
        for batch in chunks(batches):
            groups = [[{"a": a, "b": b} for a, b in aligner.groups(text)]
                      for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(groups, kind)],
                                             ["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(
        align, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


DOCUMENT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string")
CHUNK = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
         "n_links array<long>, groups_sha256 array<string>, pairs array<long>, "
         "held array<long>, link_ends array<long>, links array<int>, times array<int>")


def _aligned_chunk(aligner: Aligner, batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for all documents of a batch: their figures, the different pairs in them with the
    number of documents that hold each, and for each document its pairs and how often they come."""
    rows, linked, times = [], [], []
    for text in batch["text"].to_pylist():
        a, b = aligner.encode(text)
        groups, links = aligner.align(a, b)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), len(links), digest))
        pairs, often = np.unique(links, return_counts=True)
        linked.append(pairs)
        times.append(often)
    pairs, places, held = np.unique(np.concatenate(linked), return_inverse=True, return_counts=True)
    columns = [batch["doc_id"].to_pylist(), *map(list, zip(*rows)), pairs, held,
               np.cumsum([len(p) for p in linked]), places.astype(np.int32),
               np.concatenate(times).astype(np.int32)]
    kinds = [pa.int64()] * 5 + [pa.string()] + [pa.int64()] * 3 + [pa.int32()] * 2
    return pa.RecordBatch.from_arrays(
        [pa.array([c], pa.list_(kind)) for c, kind in zip(columns, kinds)],
        [field.split()[0] for field in CHUNK.split(", ")])


def _with_counts(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """A row for each document of a chunk, given the corpus-wide counts of the chunk's pairs."""
    row = {name: chunk[name].combine_chunks().flatten() for name in chunk.column_names
           if name != "chunk"}
    count_of = np.zeros(len(row["pairs"]), np.int64)
    best = np.zeros(len(row["pairs"]), bool)
    places = counts["place"].to_numpy()
    count_of[places] = counts["count"].to_numpy()
    best[places] = counts["best"].to_numpy()
    links, times = row["links"].to_numpy(), row["times"].to_numpy().astype(np.int64)
    ends = np.concatenate([[0], row["link_ends"].to_numpy()])

    def added(amounts: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(amounts)])[ends]))

    return pa.table({**{name: row[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                     "n_best": added(times * best[links]),
                     "count_sum": added(times * count_of[links]),
                     "groups_sha256": row["groups_sha256"]})


def alignment_figures(docs: DataFrame, vocabulary: str | None = None,
                      model: str | None = None) -> DataFrame:
    """How well two tokenizers agree on each document (`doc_id`, `text`), judged by the corpus.

    Returns doc_id, n_a and n_b (tokens of either), n_groups, n_links (pairs of tokens that share
    a byte), n_best (links whose pair of ids is the commonest for its A id, ties included),
    count_sum (the sum over links of the number of documents that hold such a link) and
    groups_sha256 (a digest of all groups in order, empty without tokens). `vocabulary` and
    `model` are as for `aligned_tokens`. Texts that are NULL, empty, or changed by a tokenizer
    have no tokens. Repeated rows count as often as they come, and an empty table gives an empty
    table. The aligned chunks are stored in the session's shared folder.
    """
    spark = docs.sparkSession
    files = _broadcast(spark, vocabulary, model)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(files)
        for batch in chunks(batches):
            yield _aligned_chunk(aligner, batch)
        aligner.forget()

    aligned = docs.select("doc_id", "text").mapInArrow(align, CHUNK).withColumn(
        "chunk", F.monotonically_increasing_id())
    stored = write_table(aligned, f"{shared_dir(spark).rstrip('/')}/alignment-{uuid.uuid4().hex}",
                         rows_per_file=CHUNKS_PER_FILE)
    asked = stored.select(F.col("chunk").alias("asking"), F.posexplode(F.arrays_zip(
        "pairs", "held")).alias("place", "pair")).select("asking", "place", "pair.pairs", "pair.held")
    of_one = Window.partitionBy(F.shiftright("pairs", 32))
    counts = asked.groupBy("pairs").agg(F.sum("held").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(of_one))
    answers = asked.join(counts, "pairs").select("asking", "place", "count", "best")
    return stored.groupBy("chunk").cogroup(answers.groupBy("asking")).applyInArrow(
        _with_counts, DOCUMENT)


def align_documents(spark: SparkSession, base: str) -> DataFrame:
    """How well the two stored tokenizers agree on every document."""
    return alignment_figures(table(spark, base, "documents"))
