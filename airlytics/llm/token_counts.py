"""Token counts under a unigram vocabulary, without producing the tokens.

A unigram tokenizer splits a word into the pieces with the highest sum of scores. An
Aho-Corasick automaton lists every vocabulary piece that ends at each letter in one pass over
the word; a Viterbi table carries the best score and the number of pieces up to that letter.

Ties and unknown letters follow the `Unigram` model of the `tokenizers` library: among equal
scores the longest last piece wins; a letter that is no piece itself costs 10 more than the
least likely piece; neighbouring unknown letters are one token, or one token a byte if the
vocabulary has byte pieces.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.texts import Memo, chunks, table

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
Pieces = list[tuple[str, float]]


def pieces_by_rank(model_file: str) -> Pieces:
    """The pieces of a sentencepiece model with log-probabilities after Zipf's law.

    Such a model may only rank its pieces; a piece's frequency then follows from its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.get_piece_size())
             if not (model.is_unknown(i) or model.is_control(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(usual))))
    return [(model.id_to_piece(i), -math.log(rank + 1) - total)
            for rank, i in enumerate(sorted(usual, key=lambda i: (model.is_byte(i), i)))]


class PieceCounter:
    """Counts the tokens of texts under one vocabulary; `pieces` holds (piece, score)."""

    def __init__(self, pieces: Pieces):
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known = {piece for piece, _ in pieces}
        self.bytes = all(f"<0x{b:02X}>" in self.known for b in range(256))
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.words = Memo(self.count_word)

    def count_word(self, word: str) -> int:
        word = WORD_START + word
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            ending[end].append(match)
        score, count, strange = [0.0], [0], [False]
        for end, letter in enumerate(word):
            best, start, piece = -math.inf, end, True
            for length, value in ending[end]:
                value += score[end + 1 - length]
                if value > best or value == best and end + 1 - length < start:
                    best, start = value, end + 1 - length
            if letter not in self.known and score[end] + self.unknown > best:
                best, start, piece = score[end] + self.unknown, end, False
            if piece:
                more = 1
            elif self.bytes:
                more = len(letter.encode())
            else:
                more = 0 if strange[end] else 1
            score.append(best)
            count.append(count[start] + more)
            strange.append(not piece)
        return count[-1]

    def count(self, text: str | None) -> int:
        return sum(map(self.words.__getitem__, text.split())) if text else 0


_loaded: dict[int, PieceCounter] = {}


def _worker_counter(pieces: Broadcast) -> PieceCounter:
    key = hash(tuple(pieces.value))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceCounter(pieces.value)
    return _loaded[key]


def count_tokens(df: DataFrame, pieces: Pieces, text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """Add long column `into`: the number of unigram tokens of each whole text.

    Words are parted at white space and begin with a word-start mark. NULL and empty texts have
    0 tokens. Other columns stay; one that is already called like `into` is replaced. The
    vocabulary, a few MB, is sent to the workers. An empty table gives an empty table.
    """
    sent = df.sparkSession.sparkContext.broadcast(pieces)
    names = [c for c in df.columns if c != into]
    schema = df.select(*[F.col(f"`{c}`") for c in names], F.lit(0).cast("long").alias(into)).schema

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(sent)
        for batch in chunks(batches, text):
            counts = pa.array(map(counter.count, batch[text].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], counts], [*names, into])
        counter.words.clear()

    return df.mapInArrow(count, schema)


def count_document_tokens(spark: SparkSession, base: str,
                          vocabulary: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document, to plan training budgets."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = table(spark, base, "documents").select("doc_id", "text")
    return count_tokens(documents, pieces_by_rank(vocabulary)).select("doc_id", "n_tokens")
