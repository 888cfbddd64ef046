"""Byte-pair encoding and decoding of whole texts with a stored vocabulary.

Reads vocabularies in the JSON format of the `tokenizers` library whose words end in a marker
(`end_of_word_suffix`), are lower-cased and split by a pattern, and yields the same ids.

Each word is merged with a segment tree over the ranks of its adjacent pairs. The tree's root
is the lowest rank, leftmost among equals; a merge changes three leaves, and with them one path
each to the root. So a word of n symbols takes O(n log n) steps, also when it has 100,000
letters. Words recur, so each task remembers the ids of those it met.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.texts import Memo, chunks, table

VOCABULARY = "word_bpe_49k.json"
NO_PAIR = 1 << 62
KNOWN_WORDS = 400_000
KNOWN_CHUNKS = 700_000
SPACE = regex.compile(r"\s+")
# Letters below this one are the same in all versions of Unicode's tables.
LATIN_END = "\u0250"
SEPARATOR = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if it is printable, else the next
    free one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary; cheap to build in a worker process."""

    def __init__(self, spec: dict):
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        library = tokenizers.Tokenizer.from_str(json.dumps(spec))
        self.normalize = library.normalizer.normalize_str
        # Byte-level letters stand for the bytes of the library's pieces.
        self.pieces = library.pre_tokenizer.pre_tokenize_str
        self.byte_of = {letter: byte for byte, letter in enumerate(letters)}
        names = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.specials = regex.compile(f"({names})") if names else None
        self.words = Memo(lambda word: np.array(self.merged(word), "<u4").tobytes(), KNOWN_WORDS)
        self.chunks = Memo(self.packed, KNOWN_CHUNKS)

    def merged(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.final[data[-1]]
        n = len(ids)
        if n == 1:
            return ids
        merges = self.merges
        width = 1 << (n - 2).bit_length() if n > 2 else 1
        # A node holds rank * n + position, so the smaller one is the lower rank or leftmost.
        tree = [NO_PAIR] * (2 * width)
        for i in range(n - 1):
            if pair := merges.get((ids[i], ids[i + 1])):
                tree[width + i] = pair[0] * n + i
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (lowest := tree[1]) != NO_PAIR:
            i = lowest % n
            gone = after[i]
            ids[i] = merges[ids[i], ids[gone]][1]
            ids[gone] = -1
            follow = after[i] = after[gone]
            changed = [(gone, NO_PAIR)]
            if follow < n:
                before[follow] = i
                pair = merges.get((ids[i], ids[follow]))
                changed.append((i, pair[0] * n + i if pair else NO_PAIR))
            else:
                changed.append((i, NO_PAIR))
            if (lead := before[i]) >= 0:
                pair = merges.get((ids[lead], ids[i]))
                changed.append((lead, pair[0] * n + lead if pair else NO_PAIR))
            for leaf, value in changed:
                node = width + leaf
                if leaf == n - 1 or tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    low = value if value < other else other
                    if tree[node] == low:
                        break
                    tree[node] = value = low
        return [i for i in ids if i >= 0]

    def packed(self, chunk: str) -> bytes:
        """The packed ids of a run of letters and signs without white space."""
        if chunk and max(chunk) < LATIN_END:
            plain = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).lower()
            return b"".join(map(self.words.__getitem__, self.split(plain)))
        # Python's Unicode tables may be newer than the library's, which decide here.
        pieces = [bytes(map(self.byte_of.__getitem__, piece)).decode()
                  for piece, _ in self.pieces(self.normalize(chunk))]
        return b"".join(map(self.words.__getitem__, pieces))

    def forget(self) -> None:
        """Free the memory of remembered words; an idle worker process would keep it."""
        self.words.clear()
        self.chunks.clear()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian 32-bit integers; none for NULL."""
        if not text:
            return b""
        parts = []
        for piece in self.specials.split(text) if self.specials and "<" in text else [text]:
            if piece in self.special:
                parts.append(np.array([self.special[piece]], "<u4").tobytes())
            else:
                # str.split() would also part words at these four control characters.
                chunks = SPACE.split(piece) if SEPARATOR.search(piece) else piece.split()
                parts.extend(map(self.chunks.__getitem__, chunks))
        return b"".join(parts)

    def decode(self, ids: bytes | None) -> str:
        """The tokens of packed ids, parted by spaces, as the vocabulary names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_loaded: dict[str, WordBpe] = {}


def _worker_bpe(spec: Broadcast) -> WordBpe:
    text = spec.value
    if text not in _loaded:
        _loaded.clear()
        _loaded[text] = WordBpe(json.loads(text))
    return _loaded[text]


def _mapped(df: DataFrame, vocabulary: str, source: str, target: str, kind: str,
            method: Callable) -> DataFrame:
    """Replace or add column `target` by `method` of a WordBpe over column `source`."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())
    arrow = {"binary": pa.large_binary(), "string": pa.large_string()}[kind]
    names = [c for c in df.columns if c != target]
    schema = df.select(*[F.col(f"`{c}`") for c in names],
                       F.lit(None).cast(kind).alias(target)).schema

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker_bpe(spec)
        for batch in chunks(batches, source):
            values = [method(bpe, v) for v in batch[source].to_pylist()]
            arrays = [batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(values, arrow).cast(
                pa.binary() if kind == "binary" else pa.string())], [*names, target])
        bpe.forget()

    return df.mapInArrow(convert, schema)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add binary column `ids`: each whole text's token ids as little-endian 32-bit integers.

    `vocabulary` is a JSON file that the driver program can read; its content, a few MB, is
    sent to the workers. No special tokens are added, but those that a text spells out get
    their ids. NULL and empty texts have no ids. Other columns stay; one that is already
    called like `ids` is replaced. An empty table gives an empty table.
    """
    return _mapped(df, vocabulary, text, ids, "binary", WordBpe.encode)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column `text` with the tokens behind the packed `ids`, special ones included.

    NULL and empty ids give an empty text; an id outside the vocabulary fails the query.
    """
    return _mapped(df, vocabulary, ids, text, "string", WordBpe.decode)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, per document."""
    vocabulary = vocabulary or default_vocabulary()
    encoded = encode_texts(table(spark, base, "documents").select("doc_id", "text"), vocabulary)
    decoded = decode_ids(encoded.drop("text"), vocabulary)
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
