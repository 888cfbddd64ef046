"""Shards, tokens, archives, secrets and vector search on small inputs made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import time
import zlib
from urllib.parse import quote

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from airlytics.llm import bpe, secret_scan, sharding, token_counts, top_k, warc
from support import DATA_DIR

VOCABULARY = bpe.default_vocabulary()
PIECES = token_counts.pieces_by_rank(os.path.join(os.environ["TOKENIZER_DIR"],
                                                  token_counts.VOCABULARY))
ASSIGNED = st.text(st.characters(max_codepoint=0x1000, exclude_categories=["Cn", "Cs"]), max_size=40)
SECRET = "password = Abcdefghijkl12345"  # made up


@pytest.mark.parametrize("count", [1, 2, 3, 7, 100, 1009])
def test_permutation_is_whole_and_can_be_taken_back(spark, count):
    n = F.lit(count).cast("long")
    rows = spark.range(count).select("id", sharding.permuted(F.col("id"), n).alias("to")).select(
        "id", "to", sharding.permuted(F.col("to"), n, inverse=True).alias("back")).collect()
    assert sorted(r.to for r in rows) == list(range(count))
    assert all(r.id == r.back for r in rows)


def test_shards_are_even_gapless_and_reproducible(spark):
    ids = [*range(500), 3, 3, None, None]
    df = spark.createDataFrame([(i, "t") for i in ids], "doc_id long, shard string").drop("shard")
    rows = sharding.assign_shards(df, "doc_id").collect()
    again = sharding.assign_shards(df.repartition(7), "doc_id").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    at = spark.createDataFrame(rows).select("row_number", sharding.row_at(
        F.col("shard"), F.col("slot"), F.col("row_count")).alias("found")).collect()
    assert all(r.row_number == r.found for r in at)
    assert sharding.assign_shards(df.limit(0), "doc_id").count() == 0


def test_shuffled_documents_have_their_size(spark):
    result = sharding.shuffle_documents(spark, os.path.join(DATA_DIR, "odd"))
    assert dict(result.dtypes)["size"] == "bigint" and "bytes" not in result.columns


def test_rows_without_a_key_spread_over_buckets(spark):
    df = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").alias("size"))
    numbered = sharding.number_rows(df, "doc_id", buckets=8)
    assert sorted(r.row_number for r in numbered.collect()) == list(range(2000))
    # Consecutive numbers lie in one bucket each; one bucket for all would order rows by size alone.
    assert numbered.filter("row_number = size").count() < 100


with open(VOCABULARY, encoding="utf-8") as file:
    ENCODER = bpe.WordBpe(json.load(file))
LIBRARY = Tokenizer.from_file(VOCABULARY)


@settings(max_examples=400, deadline=None)
@given(ASSIGNED)
def test_ids_and_decoded_text_equal_the_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    packed = ENCODER.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert ENCODER.decode(packed) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_encoding_odd_texts(spark):
    texts = [None, "", "<|endoftext|>Hi<|startoftext|>", "a" * 20_000, "ΑΣ it's\x1cx"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                               "doc_id int, text string, ids string")
    rows = bpe.decode_ids(bpe.encode_texts(df, VOCABULARY), VOCABULARY).collect()
    for r in rows:
        ids = LIBRARY.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == LIBRARY.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(df.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("pieces, with_bytes", [
    (PIECES, True), ([p for p in PIECES if not p[0].startswith("<0x")], False),
    ([(p, -float(len(p) % 3)) for p, _ in PIECES[:3000] if not p.startswith("<0x")], False)])
def test_counts_equal_the_unigram_library(pieces, with_bytes):
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, with_bytes))
    library.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    counter = token_counts.PieceCounter(pieces)
    for text in ("", "the tokenizer counts", "日本語 テキスト ✈✈ ✈a✈", "x" * 3000, "naïve Ünder"):
        assert counter.count(text) == len(library.encode(text).ids)


def test_counting_odd_rows(spark):
    df = spark.createDataFrame([(None,), ("",), (" \n",), ("word",)], "text string")
    counts = [r.n_tokens for r in token_counts.count_tokens(df, PIECES).collect()]
    assert counts[:3] == [0, 0, 0] and counts[3] >= 1


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c d\r\n", None), (4, "u", ""),
             (5, "é", "ünï\r\n\r\ncode" * 9), (6, "", "big" * 500_000), (7, "u", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, str(tmp_path / "warc"), frame_bytes=100)
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        last = max(p for p, _, h in pages if (h or "") == (html or ""))
        assert got[page].record_type == ("response" if page == last else "revisit")
        assert got[page].refers_to == (None if page == last else last)
        assert got[page].payload_bytes == len(data)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[page].payload == (data if page == last else None)
    one = warc.read_records(index.filter("page_id = 5")).collect()
    assert [r.page_id for r in one] == [5]
    assert warc.read_records(warc.write_archives(df.limit(0), str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("hidden", [
    quote(SECRET, safe=""), quote(quote(SECRET, safe=""), safe=""),
    base64.b64encode(SECRET.encode()).decode(),
    base64.b64encode(gzip.compress(SECRET.encode())).decode(),
    "".join(f"\\u{ord(c):04x}" for c in SECRET),
    base64.b64encode(quote(SECRET).encode()).decode()])
def test_secrets_under_encodings_map_back(hidden):
    text = f"é see {hidden} there"
    opened, found = secret_scan.scan(text)
    assert ("assign" not in {k for k, _, _ in opened}) and len(found) == 1
    kind, start, end = found[0]
    assert kind == "assign" and hidden.startswith(text[start:end][:8]) and end <= 6 + len(hidden)


# Encoded texts around the made-up secret.
LONG = f"{'some words before it ' * 3}{SECRET} and {'some words after it ' * 4}"


@pytest.mark.parametrize("hidden", [
    base64.encodebytes(LONG.encode()).decode(),
    base64.encodebytes(LONG.encode()).decode().replace("\n", "\r\n  "),
    base64.encodebytes(gzip.compress((LONG + str(list(range(200)))).encode())).decode(),
    "https://x.io/cb/" + base64.b64encode(SECRET.encode()).decode(),
    "https://x.io/a_b/" + base64.b64encode(gzip.compress(SECRET.encode())).decode()])
def test_secrets_in_wrapped_base64_and_after_paths(hidden):
    _, found = secret_scan.scan(f"see {hidden}\nthere")
    assert [kind for kind, _, _ in found] == ["assign"]


def test_spans_go_past_line_ends():
    for width in (30, 41, 76):
        code = base64.b64encode(LONG.encode()).decode()
        text = "\n".join(code[i:i + width] for i in range(0, len(code), width))
        (_, start, end), = secret_scan.scan(text)[1]
        ahead = len(text[:start].replace("\n", "")) // 4 * 3
        behind = -(-len(text[:end].replace("\n", "")) // 4) * 3
        at = LONG.index(SECRET)
        assert at - 3 < ahead <= at and at + len(SECRET) <= behind < at + len(SECRET) + 3


@pytest.mark.parametrize("data", [
    *[f"a{c}b {SECRET}".encode() for c in "\u00a0\u200b\ufeff\u3000\u00ad\f\x1b"],
    SECRET.encode("utf-16"), SECRET.encode("utf-16-le"), SECRET.encode("utf-16-be"),
    b"\xff\x00\x9c " + SECRET.encode(), bytes(range(128, 256)) + SECRET.encode()])
def test_layers_with_odd_characters_are_searched(data):
    _, found = secret_scan.scan(f"see {base64.b64encode(data).decode()} there")
    assert [kind for kind, _, _ in found] == ["assign"]


def test_parts_that_inflate_beyond_one_piece_are_searched():
    packer = zlib.compressobj()
    packed = b"".join(packer.compress(b"a " * 500_000) for _ in range(60))
    packed += packer.compress(SECRET.encode()) + packer.flush()
    hidden = base64.b64encode(packed).decode()
    assert secret_scan.scan(f"see {hidden} there")[1] == [("assign", 4, 4 + len(hidden))]


@pytest.mark.parametrize("width", [10**7, 76])
@pytest.mark.parametrize("first", [b"", b"x", b"x\x9c"])
def test_long_base64_of_other_data_takes_seconds(width, first):
    code = base64.b64encode(first + np.random.default_rng(6).bytes(1_500_000)).decode()
    text = "\n".join(code[i:i + width] for i in range(0, len(code), width))
    begun = time.monotonic()
    secret_scan.scan(text)
    assert time.monotonic() - begun < 30


def test_layers_below_other_data_are_unwrapped():
    inner = bytes(range(128, 256)) * 2 + b" " + base64.b64encode(SECRET.encode())
    found = secret_scan.scan(f"see {base64.b64encode(inner).decode()} there")[1]
    assert [kind for kind, _, _ in found] == ["assign"]


def test_open_secrets_stand_and_cycles_end():
    key = "AKIA" + "Q" * 16  # made up
    text = f"TOKEN: '{'a1' * 8}' {key} token=short %25 100%"
    opened, found = secret_scan.scan(text)
    assert secret_scan.listed(opened) == "assign:0:24,hex:8:24,access:26:46"
    assert found == [] and secret_scan.scan(None) == ([], [])


def test_best_matches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (700, 6))
    vectors[100:400] = vectors[100]  # a large group of equal vectors, so many scores tie
    vectors[20] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k.top_k(df.filter("vec_id % 20 = 0"), df, 5).collect()
    for query in range(0, 700, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert found == [(k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert top_k.top_k(df.limit(0), df).count() == 0


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]),
            (4, [float("inf"), 1.0]), (5, [-0.01, 0.99])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = df.filter(top_k.usable(F.col("embedding"))).select(
        "vec_id", top_k.quantized(F.col("embedding")).alias("v")).collect()
    assert [(r.vec_id, r.v) for r in kept] == [(0, [64, 128]), (5, [-1, 63])]


@pytest.mark.parametrize("job, columns", [
    (sharding.shuffle_documents, 9), (bpe.encode_documents, 4),
    (token_counts.count_document_tokens, 2), (secret_scan.scan_documents, 6)])
def test_jobs_return_every_document(spark, job, columns):
    base = os.path.join(DATA_DIR, "odd")
    result = job(spark, base)
    assert len(result.columns) == columns
    assert len(result.collect()) == spark.read.parquet(f"{base}/documents.parquet").count()


def test_document_secrets_equal_the_scanner(spark):
    base = os.path.join(DATA_DIR, "odd")
    texts = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in texts:
        opened, hidden = secret_scan.scan(text)
        kinds = [k for k, _, _ in opened]
        want.append((doc_id, *[kinds.count(k) for k in secret_scan.KINDS],
                     hashlib.sha256(secret_scan.listed(opened).encode()).hexdigest(),
                     secret_scan.listed(opened + hidden)))
    got = [tuple(r) for r in secret_scan.scan_documents(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[1] for w in want)
