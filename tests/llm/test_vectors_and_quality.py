"""Nearest neighbours against brute force, and the quality network on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from geotwin.llm import nearest_neighbours, quality_network


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 24)) * rng.uniform(0.5, 2, (600, 1))
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        assert np.isclose(r.score, x[r.query_id] @ x[r.vec_id], atol=1e-12) and r.vec_id != r.query_id
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    recall = []
    for q, ids in by_query.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        recall.append(len(set(np.argsort(-scores, kind="stable")[:10]) & set(ids)) / 10)
    assert len(by_query) == 30 and np.mean(recall) >= 0.9


def test_one_long_vector_hides_no_neighbours(spark, monkeypatch):
    # Small blocks, so that this table is large enough for buckets.
    monkeypatch.setattr(nearest_neighbours, "PART_VECTORS", 256)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 64))
    x[7] *= 100
    x[1400:] *= 0.01
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 30 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    best = {q: set(np.argsort(-np.where(np.arange(len(x)) == q, -np.inf, x @ x[q]))[:20]) for q in range(0, 1500, 30)}
    assert found.keys() == best.keys() and all(len(ids) == 20 for ids in found.values())
    assert np.mean([len(best[q] & found[q]) / 20 for q in best]) >= 0.9


def test_small_tables_are_searched_whole(spark):
    x = np.random.default_rng(9).normal(size=(30, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(vectors, vectors, k=40).groupBy("query_id").count().collect()
    assert len(found) == 30 and {r["count"] for r in found} == {29}


def test_quality_network_tells_stuttering_text(spark):
    rng = random.Random(6)

    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(60)]
        return " ".join(w if good else " ".join([w] * 6) for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_network.learn_quality(docs.filter("doc_id < 200"))
    held = quality_network.score_quality(docs.filter("doc_id >= 200"), network).collect()
    assert np.mean([(r.quality_score >= 0.5) == bool(r.quality) for r in held]) > 0.95
    odd = quality_network.score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), network).agg(F.countDistinct("quality_score")).first()[0]
    assert odd == 1


def test_quality_is_learned_from_whole_texts(spark):
    """Only the middle of each text tells good from bad; its neighbours in a batch never change its score."""
    rng = random.Random(7)

    def filler(n):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    places = [rng.randrange(20, 700) for _ in range(240)]
    rows = [(i, filler(at) + (" zzz zzz zzz " if i % 2 else " ") + filler(720 - at), i % 2) for i, at in enumerate(places)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_network.learn_quality(docs.filter("doc_id < 160"))
    held = quality_network.score_quality(docs.filter("doc_id >= 160"), network).collect()
    assert np.mean([(r.quality_score >= 0.5) == bool(r.quality) for r in held]) > 0.95
    alone = [quality_network.score_quality(docs.filter(f"doc_id = {r.doc_id}"), network).first().quality_score for r in held[:3]]
    assert np.allclose(alone, [r.quality_score for r in held[:3]], rtol=1e-6)
