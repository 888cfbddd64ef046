"""Token alignment against plain versions that use the libraries as they are.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from airlytics.llm import alignment
from airlytics.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_VOCABULARY))
BYTES.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_MODEL))
DOCS = "doc_id long, text string, chunk string, pairs string"


def plain_tokens(text):
    """(id, start, end) of each token of either tokenizer."""
    if not text:
        return [], []
    letters = {c: b for b, c in enumerate(byte_letters())}
    a = [(i, bytes(letters[c] for c in BYTES.id_to_token(i)))
         for i in BYTES.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in PIECES.encode(text):
        hexed = re.fullmatch("<0x(..)>", PIECES.id_to_piece(i))
        b.append((i, bytes.fromhex(hexed[1]) if hexed else
                  PIECES.id_to_piece(i).replace("▁", " ").encode()))
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    spans = []
    for side in (a, b):
        at, found = 0, []
        for i, token in side:
            found.append((i, at, at + len(token)))
            at += len(token)
        spans.append(found)
    return spans


def plain_figures(texts):
    tokens = [plain_tokens(t) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in tokens]
    counts = Counter(pair for doc in links for pair in set(doc))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = {}
    for d, ((a, b), doc) in enumerate(zip(tokens, links)):
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end)
                                   for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows[d] = (len(a), len(b), len(groups), len(doc),
                   sum(counts[p] == best[p[0]] for p in doc), sum(counts[p] for p in doc), digest)
    return rows


def made_up_texts():
    own = random.Random(9)
    letters = "abcdeé ßñ中😀'\n\t0123.,<|>▁ ́​"
    common = [w for t in ("the water in the river", "Wasser über Straßen", "el agua corre") for w in t.split()]
    texts = [None, "", " ", "  x", "a<|endoftext|>b", "<s></s><0x41>", "has ▁ in it", "x" * 3000, "\0",
             "a\r\nb", "ﬁ ligature", "é"]
    texts += ["".join(own.choices(letters, k=own.randrange(1, 60))) for _ in range(60)]
    texts += [" ".join(own.choices(common, k=30)) for _ in range(40)]
    return texts


def test_figures_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(7)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_figures(docs).collect()}
    want = plain_figures(texts)
    assert got == want
    assert want[1] == (0, 0, 0, 0, 0, 0, "") and want[5][0] > 0


def test_groups_cover_the_text_for_both(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    for row in alignment.aligned_tokens(docs).collect():
        a, b = plain_tokens(texts[row.doc_id])
        assert [i for g in row.groups for i in g.a] == [t[0] for t in a]
        assert [i for g in row.groups for i in g.b] == [t[0] for t in b]


def test_long_blank_runs_and_empty_tables(spark):
    long = "a" + " " * 1_500_000 + "b"
    docs = spark.createDataFrame([(None, long, "", ""), (1, "b", "", ""), (1, "b", "", "")], DOCS)
    got = alignment.alignment_figures(docs).collect()
    assert sorted((str(r.doc_id), r.n_a > 1) for r in got) == [("1", False), ("1", False), ("None", True)]
    assert alignment.alignment_figures(docs.filter("doc_id = 7")).count() == 0


def test_stored_files_hold_few_chunks(spark):
    """A task reads a file's rows together, and each is a whole chunk of texts."""
    # A batch of one document makes each of them a chunk.
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "1")
    try:
        docs = spark.createDataFrame([(i, "the water", "", "") for i in range(40)], DOCS).coalesce(1)
        figures = alignment.alignment_figures(docs)
        files = [f for f in figures.inputFiles() if "/alignment-" in f]
        assert figures.count() == 40
        assert max(spark.read.parquet(f).count() for f in files) <= alignment.CHUNKS_PER_FILE
    finally:
        spark.conf.set(batch, before)
