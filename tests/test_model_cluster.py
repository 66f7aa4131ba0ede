"""Scoring, EM, sampling and connected components."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from twinseek.operators import cluster as cl
from twinseek.operators import compare as cmp
from twinseek.operators import model as md


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_chain_star_and_strings(spark):
    edges = [(k, k + 1) for k in range(0, 200) if k % 10 != 9] + [(1000, k) for k in range(1001, 1050)]
    edges += [(5000 + k, 5000 + k + 1) for k in range(60)]  # a long chain
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in cl.connected_components(df, "a", "b").collect()}
    assert got == _union_find(edges)
    named = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y")], "a string, b string")
    assert {r["node"]: r["component"] for r in cl.connected_components(named, "a", "b").collect()} == \
        {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_score_monotone_and_bounded(spark):
    comp = cmp.Comparison("k", cmp.exact_levels, 1)
    model = md.MatchModel(0.01, {"k": {1: 0.9, 0: 0.1}}, {"k": {1: 0.05, 0: 0.95}})
    df = spark.createDataFrame([(-1,), (0,), (1,)], "gamma_k int")
    rows = md.score(df, model).orderBy("gamma_k").collect()
    probs = [r["match_probability"] for r in rows]
    assert 0 < probs[1] < probs[0] < probs[2] < 1
    assert math.isclose(rows[0]["match_weight"], math.log2(0.01 / 0.99))


def test_em_converges_on_separable_patterns(spark):
    comps = [cmp.Comparison("a", cmp.exact_levels, 1), cmp.Comparison("b", cmp.exact_levels, 1)]
    patterns = spark.createDataFrame([(1, 1, 90), (0, 0, 900), (1, 0, 5), (0, 1, 5)],
                                     "gamma_a int, gamma_b int, pairs long")
    start = md.MatchModel(0.1, md.starting_m(comps), {"a": {1: 0.05, 0: 0.95}, "b": {1: 0.05, 0: 0.95}})
    result = md.expectation_maximisation(patterns, comps, start)
    assert 1 <= result.iterations <= 25
    assert 0.05 < result.model.prior < 0.2
    assert all(abs(sum(v.values()) - 1) < 1e-6 for v in result.model.m.values())


def test_hash_sample_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    one = {r["k"] for r in md.hash_sample(df.repartition(1), 0.4, "k").collect()}
    many = {r["k"] for r in md.hash_sample(df.repartition(16), 0.4, "k").collect()}
    assert one == many and abs(len(one) - 2000) < 4 * math.sqrt(5000 * 0.24)


def test_random_pairs_uniform_and_distinct(spark):
    df = spark.range(300).select(F.format_string("r%03d", "id").alias("id"))
    pairs = md.random_pairs(df, "id", [], 20000, 300).collect()
    assert all(r["id_l"] < r["id_r"] for r in pairs)
    assert abs(len(pairs) - 20000) < 2000
