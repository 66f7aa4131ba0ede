"""Submitted-record completion, casting and classification on made-up rows."""

from __future__ import annotations

from twinseek.operators import intake as ik

COLS = "intake_id long, name string, first_name string, last_name string, full_name string, amount string"


def test_complete_names(spark):
    # Made-up submitted records, including a one-word name and blanks.
    rows = [(1, "Ann  Lee Smith", None, " ", None, None), (2, "Cher", None, None, None, None),
            (3, None, "Bo", "Ng", None, None), (4, None, None, None, " Al  Di ", None),
            (5, "  ", None, None, "", None)]
    df = spark.createDataFrame(rows, COLS)
    got = {r["intake_id"]: (r["first_name"], r["last_name"], r["full_name"]) for r in ik.complete_names(df).collect()}
    assert got == {1: ("Ann", "Smith", "Ann Smith"), 2: (None, None, "Cher"), 3: ("Bo", "Ng", "Bo Ng"),
                   4: ("Al", "Di", " Al  Di "), 5: (None, None, None)}


def test_amounts(spark):
    values = ["-7", "12.50", "5.", ".5", "1e5", "+3", "abc", "1,200.00", " 12.50", "-", ".", None]
    df = spark.createDataFrame([(i, None, None, None, None, v) for i, v in enumerate(values)], COLS)
    conformed, quarantine = ik.conform(df.selectExpr("*", "cast(null as timestamp) received_at",
                                                     "cast(null as timestamp) submitted_at", "'' email", "'' phone",
                                                     "'' zip", "'' city", "'' state", "'' address", "'' dob"))
    got = [r["amount"] for r in conformed.orderBy("intake_id").collect()]
    assert got == [-7.0, 12.5, 5.0, 0.5] + [None] * 8
    assert quarantine.count() == 7


def test_classify(spark):
    submitted = spark.createDataFrame([(1,), (2,), (3,)], "intake_id long")
    rescored = spark.createDataFrame([(1, "a", 0.99), (1, "b", 0.99), (2, "c", 0.8)],
                                     "intake_id long, unique_id string, adjusted_probability double")
    clusters = spark.createDataFrame([("a", "A")], "unique_id string, cluster_id string")
    got = {r["intake_id"]: (r["result"], r["cluster_id"], r["best_unique_id"]) for r in
           ik.classify(submitted, rescored, clusters, 0.9).collect()}
    assert got == {1: ("duplicate", "A", "a"), 2: ("potential_duplicate", "N/A (lookup failed)", "c"),
                   3: ("unique", "N/A", None)}


def test_top_candidates_exact_with_one_huge_record(spark):
    import random

    random.seed(9)
    # Made-up scores: record 1 has 3000 candidates (many tied), record 2 has three.
    rows = [(1, f"u{i:05d}", float(random.choice([0.1, 0.5, 0.9, random.random()]))) for i in range(3000)]
    rows += [(2, "a", 0.3), (2, "b", 0.3), (2, "c", 0.9)]
    df = spark.createDataFrame(rows, "intake_id long, unique_id string, match_probability double")
    got = ik.top_candidates(df, k=100, salts=8).toPandas()
    for rid in (1, 2):
        want = sorted([r for r in rows if r[0] == rid], key=lambda r: (-r[2], r[1]))[:100]
        mine = got[got.intake_id == rid].sort_values("rank")
        assert list(mine.unique_id) == [r[1] for r in want]
        assert list(mine["rank"]) == list(range(1, len(want) + 1))
