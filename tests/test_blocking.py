"""Blocking: pairs and counts against brute force, including a hot key split into buckets."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from twinseek.operators import blocking as bl
from twinseek.plans import persons as P


def _brute(rows, rules):
    out = {}
    for idx, keys in enumerate(rules):
        groups = {}
        for r in rows:
            key = tuple(r[k] for k in keys)
            if None in key:
                continue
            groups.setdefault(key, []).append(r["id"])
        for ids in groups.values():
            for a, b in itertools.combinations(sorted(set(ids)), 2):
                out.setdefault((a, b), idx)
    return out


def _made_up(n_hot=60):
    # Made-up records: one placeholder e-mail shared by many rows (a hot block), nulls and blanks.
    rows = []
    for i in range(n_hot + 40):
        email = "none@example.invalid" if i < n_hot else f"u{i % 7}@x.test"
        rows.append({"id": f"r{i:03d}", "email": email if i % 11 else None, "zip": f"{i % 3:05d}",
                     "phone": None if i % 5 == 0 else f"555{i % 9}"})
    return rows


def test_pairs_match_brute_force_with_hot_block(spark):
    rows = _made_up()
    df = spark.createDataFrame(rows, "id string, email string, zip string, phone string")
    rules = [bl.Rule("email", ("email",)), bl.Rule("zip_phone", ("zip", "phone"))]
    got = {(r["id_l"], r["id_r"]): r["match_key"] for r in bl.pairs(df, rules, id_col="id", max_block=7).collect()}
    assert got == _brute(rows, [("email",), ("zip", "phone")])


def test_ordinary_blocks_are_shuffled_once(spark):
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        df = spark.createDataFrame(_made_up(), "id string, email string, zip string, phone string")
        pairs = bl.pairs(df, [bl.Rule("email", ("email",))], id_col="id", payload=["phone"])
        pairs.collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    # One of the records, and one that counts the records of each block.
    assert len(shuffles) <= 2, plan


def test_pair_set_independent_of_rule_order(spark):
    rows = _made_up()
    df = spark.createDataFrame(rows, "id string, email string, zip string, phone string")
    a = [bl.Rule("email", ("email",)), bl.Rule("phone", ("phone",))]
    one = {(r["id_l"], r["id_r"]) for r in bl.pairs(df, a, id_col="id").collect()}
    two = {(r["id_l"], r["id_r"]) for r in bl.pairs(df, a[::-1], id_col="id").collect()}
    assert one == two


def test_counts_equal_pairs(spark):
    rows = _made_up()
    df = spark.createDataFrame(rows, "id string, email string, zip string, phone string")
    rules = [bl.Rule("email", ("email",)), bl.Rule("zip_phone", ("zip", "phone"))]
    counts = {r["rule"]: r["comparisons"] for r in bl.rule_pair_counts(df, rules, "id").collect()}
    for rule in rules:
        assert counts[rule.name] == len(_brute(rows, [rule.keys]))


def test_counts_shuffle_hashes_of_keys(spark):
    """Keys that read alike when joined are different blocks, and no key text goes through the shuffle."""
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", "bc"), ("ab", None), ("ab", "c"), ("ab", "c")], "a string, b string")
    counts = bl.rule_pair_counts(df, [bl.Rule("both", ("a", "b")), bl.Rule("a", ("a",))])
    assert {r["rule"]: r["comparisons"] for r in counts.collect()} == {"both": 4, "a": 7}
    assert "_k0" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_of_any_rule_are_counted_by_hashes(spark):
    rows = _made_up()
    df = spark.createDataFrame(rows, "id string, email string, zip string, phone string")
    rules = [bl.Rule("email", ("email",)), bl.Rule("zip_phone", ("zip", "phone"))]
    count = P.union_pair_count(df, rules)
    assert count.collect()[0]["pairs"] == len(_brute(rows, [r.keys for r in rules]))
    assert "_k0" not in count._jdf.queryExecution().optimizedPlan().toString()


def test_group_pairs_and_counts_with_repeated_ids(spark):
    # Made-up rows where one id has two different phone numbers.
    rows = [{"id": 1, "phone": "1"}, {"id": 1, "phone": "2"}, {"id": 2, "phone": "1"}, {"id": 2, "phone": "2"},
            {"id": 3, "phone": "2"}, {"id": 4, "phone": None}, {"id": 3, "phone": "2"}]
    df = spark.createDataFrame(rows, "id long, phone string")
    rules = [bl.Rule("phone", ("phone",))]
    got = {(r["id_l"], r["id_r"]) for r in bl.group_pairs(df, rules, "id").collect()}
    assert got == {(1, 2), (1, 3), (2, 3)}
    assert bl.group_pair_counts(df, rules, "id").collect()[0]["comparisons"] == 3


def test_person_candidate_pairs(spark, small):
    pairs = P.candidate_pairs(spark, small).collect()
    keys = [(r["unique_id_l"], r["unique_id_r"]) for r in pairs]
    assert len(keys) == len(set(keys))
    assert all(a < b for a, b in keys)
    recs = {r["unique_id"]: r for r in P.keyed_persons(spark, small).collect()}
    expected = _brute([dict(r.asDict(), id=r["unique_id"]) for r in recs.values()], [r.keys for r in P.FIXED_RULES])
    assert {(r["unique_id_l"], r["unique_id_r"]): r["match_key"] for r in pairs} == expected


def test_rule_selection_rules(spark):
    counts = spark.createDataFrame([(f"r{i}", c) for i, c in enumerate([0, 50, 150, 200, 300, 400, 500, 600, 700, 800])],
                                   "rule string, comparisons long")
    rows = {r["rule"]: (r["reason"], r["kept"]) for r in bl.select_rules(counts, 1000).collect()}
    assert rows["r0"] == ("zero_comparisons", False) and rows["r1"] == ("too_few_comparisons", False)
    kept = sorted(k for k, v in rows.items() if v[1])
    assert kept == ["r3", "r4", "r5", "r6", "r7"]


def test_random_tables_against_brute_force(spark):
    random.seed(17)
    rules_keys = [("a",), ("b", "c"), ("c",)]
    rules = [bl.Rule(f"r{i}", keys) for i, keys in enumerate(rules_keys)]
    for trial in range(4):
        # Made-up tables: few distinct values (so blocks collide), nulls and blank strings.
        rows = [{"id": f"x{i:03d}", "a": random.choice(["p", "q", None, ""]), "b": random.choice(["1", "2", None]),
                 "c": random.choice(["u", "v", "w", None])} for i in range(random.randint(2, 60))]
        df = spark.createDataFrame(rows, "id string, a string, b string, c string")
        got = {(r["id_l"], r["id_r"]): r["match_key"] for r in bl.pairs(df, rules, id_col="id", max_block=5).collect()}
        assert got == _brute(rows, rules_keys)
        flipped = {(r["id_l"], r["id_r"]) for r in bl.pairs(df, rules[::-1], id_col="id", max_block=5).collect()}
        assert flipped == set(got)


RULES = [bl.Rule("email", ("email",)), bl.Rule("zip_phone", ("zip", "phone"))]


def test_links_between_two_tables_with_a_hot_key_on_both_sides(spark):
    rows = _made_up()
    df = spark.createDataFrame(rows, "id string, email string, zip string, phone string")
    left, right = df.where("id < 'r050'").withColumnRenamed("id", "a"), df.where("id >= 'r050'").withColumnRenamed("id", "b")
    want = {pair: rule for pair, rule in _brute(rows, [r.keys for r in RULES]).items() if pair[0] < "r050" <= pair[1]}
    got = bl.link_pairs(left, right, RULES, "a", "b", [], max_block=6).collect()
    assert len(got) == len(want) and {(r["a"], r["b"]): r["match_key"] for r in got} == want


def test_new_records_find_their_pairs_in_a_stored_index(spark, capsys):
    rows = _made_up()
    df = spark.createDataFrame(rows, "id string, email string, zip string, phone string")
    # The first two parts are stored one after the other; a hot key stands in all three.
    first, second, new = (df.where(F.pmod(F.crc32("id"), F.lit(3)) == k) for k in range(3))
    bl.write_index(first, RULES, "id", [], "made_up_index", max_block=6)
    bl.write_index(second, RULES, "id", [], "made_up_index", max_block=6)
    fresh = {r["id"] for r in new.collect()}
    want = {pair: rule for pair, rule in _brute(rows, [r.keys for r in RULES]).items() if len(fresh & set(pair)) == 1}
    for max_block in (6, 1000):  # a hot key among the new records, or none
        got = bl.index_pairs(new, "made_up_index", RULES, "id", [], max_block=max_block).collect()
        assert len(got) == len(want) and {(r["id_l"], r["id_r"]): r["match_key"] for r in got} == want
    # Tables too large to broadcast are joined without a shuffle of the index.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bl.index_pairs(new, "made_up_index", RULES, "id", []).explain()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in capsys.readouterr().out
    spark.sql("DROP TABLE made_up_index")


def test_pairs_of_ids_with_several_values_are_counted_once(spark):
    draw = random.Random(5)
    # Made-up listings: ids with up to five categories and one category that most share; the last ids have many.
    rows = [(i, draw.choice(["hot", "hot", "a", "b", "c", "d", None])) for i in range(200) for _ in range(draw.randint(1, 5))]
    rows += [(i, f"c{k}") for i in (300, 301, 302) for k in range(12)] + [(303, "c1"), (303, "c2"), (300, "hot")]
    want = len(_brute([{"id": i, "category": c} for i, c in rows], [("category",)]))
    df = spark.createDataFrame(rows, "id long, category string")
    for max_keys in (8, 2):
        counted = bl.group_pair_counts(df, [bl.Rule("category", ("category",))], "id", max_keys)
        assert counted.first()["comparisons"] == want


def test_coverage_of_published_clusters_equals_brute_force(spark, small):
    published = {r["unique_id"]: r["cluster_id"] for r in spark.read.parquet(f"{small}/cluster_map.parquet").collect()}
    rows = [r.asDict() | {"id": r["unique_id"], "cluster": published[r["unique_id"]]}
            for r in P.keyed_persons(spark, small).collect() if r["unique_id"] in published]
    within = [("cluster", *rule.keys) for rule in P.FIXED_RULES]
    want = {rule.name: len(_brute(rows, [keys])) for rule, keys in zip(P.FIXED_RULES, within, strict=True)} | {"any": len(_brute(rows, within))}
    got = P.blocking_coverage(spark, small).collect()
    assert {r["rule"]: r["covered_pairs"] for r in got} == want and {r["prior_pairs"] for r in got} == {len(_brute(rows, [("cluster",)]))}
