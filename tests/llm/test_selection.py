"""Sampling like a target, quality scores and vector clusters, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from metricweave.llm import centroid_clustering, importance_resampling, quality_classifier

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n))


def buckets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def brute_ranks(docs, target):
    used, wanted = Counter(), Counter()
    for _, text in docs:
        used.update(buckets(text)[1])
    for text in target:
        wanted.update(buckets(text)[1])
    n, m = sum(used.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((used[b] + 1) * m))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        words, own = buckets(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        chance = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((doc_id, len(words), len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: 25 * len(able) // 100])}
    return sorted((*r, rank.get(r[0], 0)) for r in rows)


@pytest.mark.parametrize("joined", [1 << 20, 40])
def test_sample_ranks_equal_a_plain_count(spark, monkeypatch, joined):
    monkeypatch.setattr(importance_resampling, "JOINED_BYTES", joined)
    rng = random.Random(5)
    texts = [None, "", " .\n", "Été\x00ÀB Ab-ab" * 9, prose(rng, 4000), *(prose(rng, rng.randint(1, 60), "abC é") for _ in range(60))]
    assert len(list(importance_resampling.pieces(texts))) >= len(texts)
    found = [f for group in importance_resampling.features(texts) for f in zip(group[1].tolist(), group[2].tolist(), strict=True)]
    assert Counter(found) == Counter((i, b) for i, t in enumerate(texts) for b in buckets(t)[1])

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as rank", "2 as score")
    target = [prose(rng, 50, "abC"), None]
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_resampling.selection_ranks(docs, bench)
    assert sorted((*r[:5], r[5] or 0) for r in got.collect()) == brute_ranks(list(enumerate(texts)), target)
    drawn = importance_resampling.draw_like(docs, bench)
    assert drawn.columns == docs.columns and drawn.count() == got.where("rank is not null").count() > 5


def test_sample_of_tables_without_rows_or_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    rows = spark.createDataFrame([(None, "a b " * 20), (3, "a b " * 20), (3, "a b " * 20)] * 2, "doc_id long, text string")
    assert importance_resampling.selection_ranks(none, none).count() == 0
    assert sorted(r["rank"] or 0 for r in importance_resampling.selection_ranks(rows, none).collect()) == [0, 0, 0, 0, 0, 1]


def test_quality_is_learnt_from_other_documents(spark):
    rng = random.Random(2)

    def made(good):  # made-up texts: prose against shouted, repeated or symbol-ridden words
        text = prose(rng, rng.randint(30, 300), "abcdefghéü")
        return text if good else rng.choice([text.upper() + "!!", f"{text[:60]}\n" * 9, text.replace(" ", "%% ")])

    rows = [(i, made(i % 3 > 0), int(i % 3 > 0), "x") for i in range(600)]
    docs = spark.createDataFrame([*[(i, t, s) for i, t, _, s in rows], (None, None, None), (601, "", "x"), rows[0][:2] + ("x",)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*[(i, q) for i, _, q, _ in rows], (None, 1), (4, None)], "doc_id long, quality int")
    got = quality_classifier.quality_predictions(docs, labels).collect()
    assert len(got) == 603 and all(0 <= r["score"] <= 1 for r in got)
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 600]
    assert len(unseen) > 80 and np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen]) > 0.95
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r["predicted"] for r in got)
    assert {r["score"] for r in quality_classifier.quality_predictions(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_classifier.quality_predictions(docs.limit(0), labels).count() == 0


def test_trees_in_arrays_fit_a_step_and_an_interaction():
    x = np.random.default_rng(1).normal(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0)).astype(float)
    assert ((quality_classifier.grow_trees(x, y)(x) > 0.5) == y).mean() > 0.97


def brute_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.array([v for _, v in kept], np.int64)
    centroids = x[:k].copy()
    distances = lambda: np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
    for _ in range(rounds):
        of = distances().argmin(1)
        for c in set(of):
            centroids[c] = x[of == c].sum(0) // (of == c).sum()
    far, of = distances().min(1), distances().argmin(1)
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, far[of == c].sum(), far.sum(), digest[c]) for (i, _), c, d in zip(kept, of, far, strict=True))


@pytest.mark.parametrize(("k", "rounds", "spread"), [(5, 12, 1.0), (16, 3, 90_000.0), (1, 2, 1.0), (900, 1, 1.0)])
def test_clusters_equal_plain_rounds(spark, monkeypatch, k, rounds, spread):
    monkeypatch.setattr(centroid_clustering, "BLOCK", 50)
    rng = np.random.default_rng(k)
    near = rng.normal(size=(6, 64))[rng.integers(0, 6, 300)] + rng.normal(size=(300, 64)) * 0.4
    rows = [(i, (v * spread).tolist()) for i, v in enumerate(near)]
    rows += [(300 + i, rows[0][1]) for i in range(100)] + [rows[5], (500, None), (501, []), (502, [1.0] * 63), (503, [None, *[1.0] * 63]), (504, [math.nan] * 64), (505, [math.inf] * 64)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = centroid_clustering.cluster_vectors(vectors, k, rounds)
    assert sorted(map(tuple, got.collect())) == brute_clusters(rows, k, rounds)


def test_only_vectors_whose_gap_expires_are_scanned(monkeypatch):
    rng = np.random.default_rng(4)
    centroids = np.array([[0] * 8, [1000] * 8])
    x = (centroids[rng.integers(0, 2, 500)] + rng.integers(-20, 20, (500, 8))).astype(np.int16)
    block = centroid_clustering.Block.new(x, 2)
    block.move(centroids, np.zeros(2))
    scanned = []
    plain = centroid_clustering.scan
    monkeypatch.setattr(centroid_clustering, "scan", lambda x, c: scanned.append(len(x)) or plain(x, c))
    block.move(centroids + 1, np.full(2, 6.0))
    block.move(centroids + 900, np.full(2, 5200.0))
    assert scanned == [0, 500]


def test_clusters_of_no_vectors_and_of_huge_ones(spark):
    empty = spark.createDataFrame([], "vec_id string, embedding array<float>")
    assert centroid_clustering.cluster_vectors(empty).count() == 0
    huge = spark.createDataFrame([("a", [3e38] * 64), ("b", [-3e38] * 64), (None, [0.0] * 64)], "vec_id string, embedding array<float>")
    assert {r["distance"] for r in centroid_clustering.cluster_vectors(huge).collect()} == {0}
    assert centroid_clustering.cluster_vectors(huge, clusters=1).count() == 3
