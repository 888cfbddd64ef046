"""Quality scores, repeated passages, near-duplicates and benchmark overlaps on small corpora.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlytics.llm import decontamination, line_dedup, near_dedup, quality, sharding

DOCS = "doc_id long, text string, place string"
RNG = random.Random(5)


def words(n: int) -> list[str]:
    return [f"w{RNG.randrange(10**6)}" for _ in range(n)]


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def test_repeated_runs_go_to_their_edges(spark):
    long, short, rare = (" ".join(words(n)) for n in (40, 12, 5))
    run = [long, short, rare]
    texts = ["\n".join(["top a", *run, "end a"]),
             "\n".join(["top b", "", *run[:1], " ", *run[1:], "end b"]),
             "\n".join([short, rare, "own words"]),
             "\n".join([*run, "middle", *run])]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(corpus(spark, texts)).collect()}
    assert got[0] == texts[0] and got[2] == texts[2]
    assert got[1] == "top b\n\nend b"
    assert got[3] == "middle"


def test_repeated_runs_match_brute_force(spark):
    lines = [" ".join(words(n)) for n in (3, 9, 20, 30, 51)]
    texts = ["\n".join(RNG.choices(lines, k=RNG.randrange(1, 8))) for _ in range(40)]
    split = [t.split("\n") for t in texts]
    gone = set()
    for d, ls in enumerate(split):
        for a in range(len(ls)):
            for b in range(a + 1, len(ls) + 1):
                if sum(len(x.split()) for x in ls[a:b]) < 50:
                    continue
                if any(split[e][s:s + b - a] == ls[a:b] and (e < d or s + b - a <= a)
                       for e in range(d + 1) for s in range(len(split[e]) - (b - a) + 1)):
                    gone |= {(d, i) for i in range(a, b)}
    want = {d: "\n".join(x for i, x in enumerate(ls) if (d, i) not in gone)
            for d, ls in enumerate(split)}
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(corpus(spark, texts)).collect()}
    assert got == want


def test_signatures_agree_as_often_as_texts_are_similar():
    def shingles(t):
        return Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4))

    gaps = []
    for changes in (0, 2, 5, 10, 20) * 8:
        first = words(300)
        second = list(first)
        for at in RNG.sample(range(300), changes):
            second[at] = "changed"
        a, b = shingles(first), shingles(second)
        true = sum((a & b).values()) / sum((a | b).values())
        s = near_dedup.signatures(*near_dedup.shingle_cells([" ".join(first), " ".join(second)]))
        gaps.append((s[0] == s[1]).mean() - true)
    assert abs(np.mean(gaps)) < 0.03 and max(map(abs, gaps)) < 0.25


def test_classes_join_copies_near_copies_and_chains(spark):
    base = words(200)
    near, next_one = list(base), []
    near[100:103] = words(3)
    next_one = list(near)
    next_one[10:20] = words(10)
    texts = [" ".join(words(150)), " ".join(base), " ".join(near), " ".join(next_one),
             " ".join(base).upper() + "!", "", None, "", "tiny", "tiny", " ".join(words(150))]
    got = {r.doc_id: r.class_id for r in near_dedup.duplicate_classes(corpus(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    kept = near_dedup.first_of_each_class(corpus(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5, 6, 7, 8, 10]


def test_edited_copies_meet_through_their_original(spark):
    own = random.Random(8)
    originals = [[f"o{own.randrange(10**6)}" for _ in range(200)] for _ in range(3)]
    texts = []
    for original in originals:
        texts.append(" ".join(original))
        for copy in range(80):
            # Three words apart from each other: 0.86 like the original, 0.74 like other copies.
            edited = list(original)
            for at in own.sample(range(5, 195, 6), 3):
                edited[at] = f"edit{copy}"
            texts.append(" ".join(edited))
    got = near_dedup.duplicate_classes(corpus(spark, texts)).collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(i, i // 81 * 81) for i in range(len(texts))}


def test_pairs_within_a_family_on_one_template_are_found(spark):
    own = random.Random(4)
    template = [f"t{i}" for i in range(400)]
    texts = []
    for pair in range(60):
        # 0.82 like its partner, 0.7 like all others.
        places = own.sample(range(5, 395, 6), 11)
        for mine in (places[3:7], places[7:]):
            edited = list(template)
            for at in places[:3]:
                edited[at] = f"pair{pair}"
            for at in mine:
                edited[at] = f"own{len(texts)}"
            texts.append(" ".join(edited))
    got = near_dedup.duplicate_classes(corpus(spark, texts)).collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(i, i // 2 * 2) for i in range(len(texts))}


def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2_000)
    own = random.Random(11)
    texts = []
    for family in range(6):
        # Members differ from an earlier one in 0 to 12 of 100 words, so links form long chains.
        members = [[f"f{family}w{i}" for i in range(100)]]
        while len(members) < 50:
            edited = list(own.choice(members))
            for at in own.sample(range(100), own.choice([0, 1, 1, 2, 2, 3, 12])):
                edited[at] = f"x{own.randrange(10**6)}"
            members.append(edited)
        texts += members
    shingles = [{tuple(t[i:i + 5]) for i in range(96)} for t in texts]
    firsts = list(range(len(texts)))

    def first(i):
        while firsts[i] != i:
            i = firsts[i]
        return i

    close = 0
    for b in range(len(texts)):
        for a in range(b):
            common = len(shingles[a] & shingles[b])
            if common >= 0.8 * (192 - common):
                low, high = sorted((first(a), first(b)))
                firsts[high] = low
                close += 1
    docs = corpus(spark, [" ".join(t) for t in texts])
    got = {r.doc_id: r.class_id for r in near_dedup.duplicate_classes(docs).collect()}
    assert close > 300 and got == {i: first(i) for i in range(len(texts))}


def test_one_document_of_each_class_stays_without_unique_ids(spark):
    copied, near, alone, other = (words(100) for _ in range(4))
    near = [*copied[:-1], "changed"]
    texts = [(None, copied), (None, near), (None, alone), (5, other), (5, copied), (5, other),
             (None, alone)]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in texts], DOCS)
    kept = near_dedup.first_of_each_class(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted(
        [("5", " ".join(copied)), ("5", " ".join(other)), ("None", " ".join(alone))])


def test_masks_hit_every_window_with_two_exchanged_words():
    size = decontamination.WINDOW
    for a in range(size):
        for b in range(size):
            assert any(all(at + i not in (a, b) for i in mask)
                       for mask in decontamination.MASKS for at in range(size - mask[-1]))


def test_overlaps_tolerate_exchanged_words(spark):
    item = words(30)
    changed = [w if i % 6 != 5 else "other" for i, w in enumerate(item)]
    texts = [" ".join(words(50) + changed + words(9)), " ".join(words(80)), None, "",
             " ".join(item[:11]), " ".join(words(3) + item[8:21]).upper()]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "few words")],
                                  "item_id long, text string")
    rows = decontamination.benchmark_overlaps(corpus(spark, texts), items).collect()
    found = {r.doc_id: (r.item_id, r.doc_word, r.item_word, r.n_words, r.n_equal) for r in rows}
    assert found == {0: (7, 50, 0, 29, 25), 5: (7, 3, 8, 13, 13)}
    left = decontamination.uncontaminated(corpus(spark, texts), items)
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4]


def test_short_items_are_found_as_by_brute_force(spark):
    own = random.Random(3)
    items = [[f"q{own.randrange(9)}" for _ in range(size)] for size in range(1, 12) for _ in range(4)]
    texts = [[f"q{own.randrange(9)}" for _ in range(own.randrange(1, 30))] for _ in range(60)]
    for item in items:
        # Any one word exchanged, between other words.
        texts += [["start", *item[:i], "other", *item[i + 1:], "end"] for i in range(len(item))]
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
            for at in range(len(text) - len(item) + 1)
            if sum(a != b for a, b in zip(item, text[at:])) <= (len(item) >= 6)}
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                      "item_id long, text string")
    docs = corpus(spark, [" ".join(t) for t in texts])
    got = decontamination.benchmark_overlaps(docs, benchmark).select("doc_id", "item_id")
    assert {tuple(r) for r in got.collect()} == want
    clean = decontamination.uncontaminated(docs, benchmark.filter("item_id < 28"))
    assert clean.count() == len(texts)


def test_windows_of_unrepeated_fingerprints_are_not_matched(spark):
    shared = [" ".join(words(30)) for _ in range(3)]
    texts = ["\n".join([*(" ".join(words(30)) for _ in range(20)), *shared]) for _ in range(5)]
    found = line_dedup.windows(corpus(spark, texts))
    left = line_dedup.repeated_windows(found)
    assert found.count() > 150 and 10 <= left.count() <= 40


def test_only_contaminated_texts_go_without_unique_ids(spark):
    item = " ".join(words(30))
    clean = [" ".join(words(40)) for _ in range(2)]
    docs = spark.createDataFrame([(None, item, "x"), (None, clean[0], "x"), (5, item + " end", "x"),
                                  (5, clean[1], "x")], DOCS)
    items = spark.createDataFrame([(None, item), (None, " ".join(words(20)))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, items).collect()
    assert sorted((str(r.doc_id), r.item_id, r.n_words) for r in found) == [
        ("5", None, 30), ("None", None, 30)]
    assert {r.text for r in decontamination.uncontaminated(docs, items).collect()} == set(clean)


def test_marginals_match_all_labelings():
    lines = quality.describe(["Ab c.\nXX!! 9\n\nlast", "one"])
    weights = np.random.default_rng(3).normal(size=quality.FEATURES)
    good, agree = quality.marginals(quality.Model(weights, 0.7), lines)
    odds = lines.features[:4] @ weights
    total, want, same = 0.0, np.zeros(4), np.zeros(3)
    for code in range(16):
        y = np.array([code >> i & 1 for i in range(4)])
        p = np.exp(odds @ y + 0.7 * (y[1:] == y[:-1]).sum())
        total, want, same = total + p, want + p * y, same + p * (y[1:] == y[:-1])
    assert good[:4] == pytest.approx(want / total) and agree[:3] == pytest.approx(same / total)


def test_quality_is_learnt_and_applies_to_unseen_texts(spark):
    def text(good):
        return "\n".join(" ".join(words(8)).capitalize() + "." if good
                         else " ".join(words(8)).upper() + "!!" for _ in range(RNG.randrange(1, 6)))

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality")
    model = quality.fit_on_sample(docs.drop("quality"), labels.filter("doc_id < 200"))
    scored = quality.score_texts(docs, model).filter("doc_id >= 200").collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in scored]) > 0.95
    odd = quality.score_texts(corpus(spark, [None, "", "é" * 50_000]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


CALLERS = ["node", "hash", "rest", "kept", "_id", "_hash", "_found", "row_count", "first", "item",
           "_text_key", "_lines", "text_hash"]


@pytest.mark.parametrize("step", [
    lambda d, s: sharding.assign_shards(d, "doc_id").select(d.columns),
    lambda d, s: line_dedup.drop_repeated_lines(d).drop("lines_removed"),
    lambda d, s: near_dedup.first_of_each_class(d),
    lambda d, s: decontamination.uncontaminated(d, s.createDataFrame([], "item_id long, text string")),
    lambda d, s: quality.good_documents(d, s.createDataFrame([], "doc_id long, quality int")),
])
def test_filters_take_odd_rows(spark, step):
    many = "\n".join(" ".join(words(20)) for _ in range(3_000))
    rows = [(None, "a b", None), (1, None, "x"), (2, "", "x"), (3, many, "x"), (3, many, "x"),
            (4, " \n\t\n", None), (None, None, None)]
    # Columns of the caller may bear the names that operators use inside.
    docs = spark.createDataFrame(rows, DOCS).select(
        "*", *[F.lit(1).alias(name) for name in CALLERS])
    got = step(docs, spark)
    assert got.columns == docs.columns
    shown = {re.sub(r"\s", "", t or "")[:9] for t in (many, "", "a b")}
    assert {re.sub(r"\s", "", r.text or "")[:9] for r in got.collect()} == shown
    assert step(docs.limit(0), spark).count() == 0
