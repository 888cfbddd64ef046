"""Document quality from a linear-chain conditional random field over lines.

The field labels each line good or bad from what its letters look like, what its neighbours look
like, and its neighbours' labels. A document's score is the mean probability of "good" over its
lines, weighted by their length.

Labels exist for whole documents only, so in training every line carries its document's label;
the chain then learns how strongly neighbouring lines agree. The model has some 60 weights. It is
fitted on a bounded sample of labelled documents (`sample` documents of at most
`sample_letters` letters, those with the smallest hashes of their ids); scoring covers every line of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.texts import chunks, table

SAMPLE = 5_000
SAMPLE_LETTERS = 20_000
STEPS = 300
RATE = 0.1
RIDGE = 1e-4
THRESHOLD = 0.7
NEWLINE = 10


def _letter_classes() -> np.ndarray:
    """For each byte value, a 0/1 row over the classes of letters that lines are described by."""
    groups = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t",
              b".,;:'\"()-", b"!?", b"|<>{}[]\\/=_", b"#$%&*+@^~`", bytes(range(128, 256))]
    classes = np.zeros((256, len(groups)), np.int32)
    for i, group in enumerate(groups):
        classes[list(group), i] = 1
    return classes


CLASSES = _letter_classes()
# Random values whose sum over a word tells words apart; white space adds nothing.
WORD_SUMS = np.random.default_rng(7).integers(1, 2**62, 256, np.int64)
WORD_SUMS[:33] = 0
OWN = CLASSES.shape[1] + 5
FEATURES = 3 * OWN + 1


class Lines(NamedTuple):
    """Lines of several texts one after the other: features, lengths, and lines per text."""
    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def _repeats(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each line, the share of its words that repeat the word before."""
    inside = data > 32
    words = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(words):
        return np.zeros(len(ends))
    sums = np.add.reduceat(WORD_SUMS[data], words)
    line = np.searchsorted(ends, words)
    again = np.append(False, sums[1:] == sums[:-1])
    return np.bincount(line, again, len(ends)) / np.maximum(np.bincount(line, minlength=len(ends)), 1)


def describe(texts: Iterable[str | None]) -> Lines:
    """Features of every line of the texts; a text always has at least one line."""
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(ends, text_ends - 1, side="right"), prepend=0)
    lengths = ends - starts
    seen = np.stack([np.add.reduceat(CLASSES[:, i][data], starts) for i in range(CLASSES.shape[1])],
                    axis=1)
    own = np.empty((len(ends), OWN))
    own[:, :CLASSES.shape[1]] = seen / np.maximum(lengths, 1)[:, None]
    own[:, -5] = _repeats(data, ends)
    last = data[np.maximum(ends - 1, 0)]
    own[:, -4] = np.log1p(lengths) / 8
    own[:, -3] = lengths == 0
    own[:, -2] = np.isin(last, np.frombuffer(b".?!:", np.uint8)) & (lengths > 0)
    own[:, -1] = (lengths > 0) & (lengths < 30)
    # Neighbours' features are zero beyond either end of a text.
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    first = np.cumsum(counts) - counts
    before[first] = 0
    after[np.cumsum(counts) - 1] = 0
    return Lines(np.hstack([own, before, after, np.ones((len(own), 1))]), lengths, counts)


class Model(NamedTuple):
    """Weights for "good" against "bad", and how much more likely equal neighbour labels are."""
    weights: np.ndarray
    same: float


def _logs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


def marginals(model: Model, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it has the next line's label.

    Forward and backward messages are log-odds of good; line t of all texts is treated at once.
    """
    odds = lines.features @ model.weights
    order = np.argsort(-lines.counts, kind="stable")
    first = (np.cumsum(lines.counts) - lines.counts)[order]
    counts = lines.counts[order]
    longest = int(counts[0])
    open_texts = np.searchsorted(-counts, -np.arange(1, longest + 1), side="right")
    forward, backward = np.zeros_like(odds), np.zeros_like(odds)

    def passed(message: np.ndarray) -> np.ndarray:
        """Log-odds that a neighbour with these log-odds sends across the link."""
        return _logs(message + model.same, 0) - _logs(message, model.same)

    for t in range(1, longest):
        at = first[:open_texts[t]] + t
        forward[at] = passed(forward[at - 1] + odds[at - 1])
    for t in range(longest - 2, -1, -1):
        at = first[:open_texts[t + 1]] + t
        backward[at] = passed(backward[at + 1] + odds[at + 1])
    good = 1 / (1 + np.exp(-np.clip(forward + odds + backward, -500, 500)))
    # Agreement of a line with the next one, from both sides' evidence.
    agree = np.zeros_like(odds)
    linked = np.ones(len(odds), bool)
    linked[np.cumsum(lines.counts) - 1] = False
    i = np.flatnonzero(linked)
    left, right = forward[i] + odds[i], backward[i + 1] + odds[i + 1]
    equal, unequal = _logs(left + right, 0) + model.same, _logs(left, right)
    agree[i] = 1 / (1 + np.exp(np.clip(unequal - equal, -500, 500)))
    return good, agree


def _constant(good: bool) -> Model:
    """A model that gives every text the same score."""
    weights = np.zeros(FEATURES)
    weights[-1] = 20 if good else -20
    return Model(weights, 0.0)


def fit(lines: Lines, labels: np.ndarray, steps: int = STEPS) -> Model:
    """Weights that make the documents' labels likely on all their lines (Adam, ridge penalty).

    Lines count by their length within the document, and documents of either label as a whole
    count alike. If all labels are equal, so are all scores: that label's.
    """
    if labels.min() == labels.max():
        return _constant(good=bool(labels[0]))
    truth = np.repeat(labels, lines.counts).astype(float)
    text = np.repeat(np.arange(len(labels)), lines.counts)
    share = (lines.lengths + 1) / np.bincount(text, lines.lengths + 1)[text]
    balance = np.where(truth == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weight = share * balance / len(labels)
    linked = np.ones(len(text), bool)
    linked[np.cumsum(lines.counts) - 1] = False
    state = np.zeros(FEATURES + 1)
    speed, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        good, agree = marginals(Model(state[:-1], state[-1]), lines)
        slope = np.append(lines.features.T @ ((truth - good) * weight),
                          ((1 - agree) * weight)[linked].sum()) - RIDGE * state
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        state += RATE * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return Model(state[:-1], float(state[-1]))


def scores(model: Model, texts: Iterable[str | None]) -> np.ndarray:
    """Length-weighted mean probability of good lines for each text."""
    lines = describe(texts)
    good, _ = marginals(model, lines)
    text = np.repeat(np.arange(len(lines.counts)), lines.counts)
    weight = lines.lengths + 1
    return np.clip(np.bincount(text, good * weight) / np.bincount(text, weight), 0, 1)


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                  sample_letters: int = SAMPLE_LETTERS) -> Model:
    """Fit the model on up to `sample` documents that `labels` (`doc_id`, `quality`) marks 0 or 1.

    The sample is gathered in one task; only the weights reach the driver program. Without any
    labelled document nothing speaks against a text, and all score 1.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality").orderBy(order, "doc_id", "quality").limit(sample)
    texts = docs.filter(F.length("text") <= sample_letters).select("doc_id", "text")

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [b for b in batches if b.num_rows]:
            sampled = pa.Table.from_batches(rows)
            model = fit(describe(sampled["text"].to_pylist()), sampled["quality"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": pa.array(
                [[*model.weights, model.same]], pa.list_(pa.float64()))})

    fitted = (chosen.join(texts, "doc_id").repartition(1)
              .sortWithinPartitions(order, "doc_id", "text", "quality")
              .select("text", F.col("quality").cast("long").alias("quality"))
              .mapInArrow(train, "weights array<double>").first())
    if fitted is None:
        return _constant(good=True)
    return Model(np.array(fitted.weights[:-1]), fitted.weights[-1])


def score_texts(df: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add double column `into`, 0 (bad) to 1 (good), from the whole text alone.

    NULL and empty texts are scored as one empty line. Other columns stay; one that is already
    called like `into` is replaced. An empty table gives an empty table.
    """
    names = [c for c in df.columns if c != into]
    schema = df.select(*[F.col(f"`{c}`") for c in names], F.lit(0.0).alias(into)).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            found = pa.array(scores(model, batch[text].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], found], [*names, into])

    return df.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training to measure accuracy: one in four, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model accepts; columns stay as they are."""
    model = fit_on_sample(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_texts(docs, model, into="_score").filter(
        F.col("_score") >= THRESHOLD).drop("_score")


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    labels = table(spark, base, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_texts(documents, fit_on_sample(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
