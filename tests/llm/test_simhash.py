"""Fingerprints and their components against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from airlytics.llm import simhash

DOCS = "doc_id long, text string, print string, list string"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[int]:
    """The position of the first fingerprint in reach of each."""
    firsts = list(range(len(prints)))

    def first(i: int) -> int:
        while firsts[i] != i:
            i = firsts[i]
        return i

    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            a, b = sorted((first(a), first(b)))
            firsts[b] = a
    return [first(i) for i in range(len(prints))]


def near_prints(own: random.Random, families: int, members: int) -> list[int]:
    """Families in which each member differs in 0 to 7 bits from an earlier one."""
    prints = []
    for _ in range(families):
        family = [own.getrandbits(64)]
        while len(family) < members:
            flipped = sum(1 << b for b in own.sample(range(64), own.randrange(8)))
            family.append(own.choice(family) ^ flipped)
        prints += family
    own.shuffle(prints)
    return prints


def test_every_four_places_contain_a_triple():
    triples = simhash.byte_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_components_of_texts_equal_brute_force(spark):
    own = random.Random(2)
    texts = [None, "", " \t\n", "One", "one", "one two three", "ÄB cd", "äB cd", "a\x0bb c\x1fd e f"]
    for _ in range(40):
        words = [f"W{own.randrange(10**6)}" for _ in range(own.choice([3, 4, 5, 60, 400]))]
        for _ in range(5):
            texts.append(own.choice([" ", "\r\n"]).join(words))
            words[own.randrange(len(words))] = "changed"
    prints = [plain_fingerprint(t) for t in texts]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.fingerprint_components(docs).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))}


def test_links_join_all_that_brute_force_joins(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    prints = list(dict.fromkeys(near_prints(random.Random(6), 12, 60) + [0, 2 ** 64 - 1]))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "print long").repartition(6)
    links = simhash.linked_fingerprints(table).collect()
    roots = {r.node: r.root for r in simhash.connected(spark.createDataFrame(links)).collect()}
    want = plain_components(prints)
    groups = {}
    for p, c in zip(signed, want):
        groups.setdefault(roots.get(p, p), set()).add(c)
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want))
    assert all((a, b) != (b, a) for a, b in links)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000))
    monkeypatch.setattr(simhash, "COUNTED_AT_ONCE", 700)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_missing_ids_and_an_empty_table(spark):
    rows = [(None, "some words of a text", "", ""), (7, "some words of a text", "", ""),
            (7, "some words of a text", "", ""), (None, "nothing like the others here", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = simhash.fingerprint_components(docs).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == ["(7, 7)", "(7, 7)", "(None, 7)", "(None, None)"]
    assert simhash.fingerprint_components(docs.filter(F.lit(False))).count() == 0
