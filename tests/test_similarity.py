"""String kernels: published examples, laws, and the Spark UDFs."""

from __future__ import annotations

import tracemalloc

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinseek.functions import similarity
from twinseek.functions.similarity import damerau_levenshtein, jaro, jaro_winkler, jaro_winkler_col, damerau_col

words = st.text(alphabet="abcdeéxyz ", max_size=9)


def test_examples():
    assert round(jaro_winkler("martha", "marhta"), 4) == 0.9611
    assert round(jaro("martha", "marhta"), 4) == 0.9444
    assert jaro_winkler("abcd", "axyz") == 0.5
    assert round(jaro_winkler("dixon", "dicksonx"), 4) == 0.8133
    assert round(jaro("abcvwxyz", "cabvwxyz"), 4) == 0.9375
    assert jaro_winkler("", "a") == 0.0 and jaro_winkler("", "") == 1.0
    assert damerau_levenshtein("ca", "abc") == 2


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(words, words)
def test_laws(a, b):
    assert jaro_winkler(a, b) >= jaro(a, b) - 1e-12
    assert abs(jaro(a, b) - jaro(b, a)) < 1e-12
    d = damerau_levenshtein(a, b)
    assert d == damerau_levenshtein(b, a)
    assert d <= _levenshtein(a, b)
    assert (d == 0) == (a == b)


def test_udfs_skip_nulls(spark):
    df = spark.createDataFrame([("martha", "marhta"), (None, "x"), ("ca", "abc")], "l string, r string")
    rows = df.select(jaro_winkler_col(F.col("l"), F.col("r")).alias("jw"), damerau_col(F.col("l"), F.col("r")).alias("d")).collect()
    assert round(rows[0]["jw"], 4) == 0.9611 and rows[1]["jw"] is None and rows[2]["d"] == 2


def test_edit_distances_keep_no_pairs_between_batches():
    days = pd.Series([f"19{i // 336:02d}-{i // 28 % 12 + 1:02d}-{i % 28 + 1:02d}" for i in range(4000)])
    tracemalloc.start()
    try:
        similarity._pairwise(days, days[::-1], damerau_levenshtein, "Int32")
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()
