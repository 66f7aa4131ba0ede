"""Keeping published clusters current: merged records, extended maps, measures and typed readings."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import Counter
from datetime import date, datetime
from itertools import combinations

from pyspark.sql import functions as F

from twinseek.functions.similarity import jaro_winkler
from twinseek.operators import model as md
from twinseek.plans import persons, upkeep
from twinseek.sources.tables import PERSON_COLUMNS, read_table


def test_golden_records_equal_a_plain_merge(spark, small):
    rows = {r["unique_id"]: r for r in read_table(spark, small, "persons").collect()}
    published = {r["unique_id"]: r["cluster_id"] for r in read_table(spark, small, "cluster_map").collect()}
    clusters: dict[str, list] = {}
    for key, row in rows.items():
        clusters.setdefault(published.get(key, "singleton_" + key), []).append(row)

    def filled(value):
        return value is not None and (not isinstance(value, str) or value.strip() != "")

    got = {r["cluster_id"]: r for r in upkeep.golden_records(spark, small).collect()}
    assert got.keys() == clusters.keys()
    place = {"address", "zip", "city", "state", "lat", "lon"}
    for cluster_id, members in clusters.items():
        members.sort(key=lambda r: r["unique_id"])
        members.sort(key=lambda r: r["created_at"] or datetime.min, reverse=True)
        home = next((r for r in members if filled(r["address"])), members[0])
        want = {c: home[c] if c in place else next((r[c] for r in members if filled(r[c])), None) for c in PERSON_COLUMNS}
        assert got[cluster_id].asDict() == {"cluster_id": cluster_id, "records": len(members)} | want


def test_refreshing_twice_changes_nothing(spark):
    published = spark.createDataFrame([("a", "c1", datetime(2024, 1, 1))], "unique_id string, cluster_id string, assigned_at timestamp")
    # Verdicts made up for the test.
    verdicts = spark.createDataFrame([(1, "duplicate", "a"), (2, "duplicate", "b"), (3, "duplicate", "b"), (4, "unique", None),
                                      (5, "potential_duplicate", "a")], "intake_id long, result string, best_unique_id string")
    once = upkeep.refresh_map(published, verdicts)
    want = {("a", "c1"), ("intake_1", "c1"), ("b", "singleton_b"), ("intake_2", "singleton_b"), ("intake_3", "singleton_b"),
            ("intake_4", "singleton_intake_4")}
    for refreshed in (once, upkeep.refresh_map(once, verdicts)):
        rows = [(r["unique_id"], r["cluster_id"]) for r in refreshed.collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_new_records_join_and_merge_published_clusters(spark):
    records = spark.createDataFrame([(x,) for x in "abcdefgh"], "unique_id string")
    published = spark.createDataFrame([("a", "k2"), ("b", "k2"), ("c", "k1"), ("d", "k3"), ("gone", "k0")], "unique_id string, cluster_id string")
    links = spark.createDataFrame([("a", "e"), ("c", "e"), ("c", "d"), ("f", "g")], "unique_id_l string, unique_id_r string")
    got = {tuple(r) for r in upkeep.extend_clusters(records, links, published).collect()}
    assert got == {("a", "k1", "k2"), ("b", "k1", "k2"), ("c", "k1", "k1"), ("d", "k3", "k3"), ("e", "k1", None),
                   ("f", "f", None), ("g", "f", None), ("h", "singleton_h", None)}


def test_incremental_run_equals_scoring_all_pairs(spark, small):
    records, published = persons.person_columns(spark, small), upkeep._published(spark, small)
    links = persons.scored_pairs(spark, small).where(F.col("match_probability") >= md.threshold_for(records.count()))
    want = sorted(map(str, upkeep.extend_clusters(records, links, published).collect()))
    assert sorted(map(str, upkeep.incremental_dedupe_persons(spark, small).collect())) == want
    # With an index kept between runs, the second run only reads it.
    for _ in range(2):
        assert sorted(map(str, upkeep.incremental_dedupe_persons(spark, small, "kept_index").collect())) == want
    assert spark.table("kept_index").groupBy("_rule", "_id").count().where("count > 1").isEmpty()
    assert [t.name for t in spark.catalog.listTables() if "index" in t.name] == ["kept_index"]
    spark.sql("DROP TABLE kept_index")


def test_precision_and_recall_equal_pair_sets(spark, small):
    got = {r["threshold"]: r for r in upkeep.persons_pair_precision(spark, small).collect()}
    scored = persons.score_pairs(spark, small).collect()
    known = {r["unique_id"] for r in read_table(spark, small, "persons").select("unique_id").collect()}
    person = {r["unique_id"]: r["person_no"] for r in read_table(spark, small, "person_audit").collect()
              if r["person_no"] is not None and r["unique_id"] in known}
    for threshold in upkeep.AUDIT_THRESHOLDS:
        root = {x: x for x in known}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for r in scored:
            if r["match_probability"] >= threshold:
                root[find(r["unique_id_l"])] = find(r["unique_id_r"])
        top = {x: find(x) for x in person}
        same = {p for p in combinations(sorted(person), 2) if top[p[0]] == top[p[1]]}
        true = {p for p in combinations(sorted(person), 2) if person[p[0]] == person[p[1]]}
        row = got[threshold]
        assert (row["cluster_pairs"], row["true_pairs"], row["common_pairs"]) == (len(same), len(true), len(same & true))


def test_rule_recall_counts_every_pair_of_each_cluster_size(spark, small):
    rows = upkeep.rule_recall_by_cluster_size(spark, small).collect()
    known = {r["unique_id"] for r in read_table(spark, small, "persons").select("unique_id").collect()}
    sizes = Counter(Counter(r["cluster_id"] for r in read_table(spark, small, "cluster_map").collect() if r["unique_id"] in known).values())
    rules = {r["rule"] for r in rows}
    assert rules and len(rows) == len(rules) * sum(1 for size in sizes if size > 1)
    for r in rows:
        assert r["clusters"] == sizes[r["cluster_size"]]
        assert r["cluster_pairs"] == r["clusters"] * r["cluster_size"] * (r["cluster_size"] - 1) // 2
        assert 0 <= r["found_pairs"] <= r["cluster_pairs"]


def test_whole_text_levels_equal_plain_jaro_winkler(spark, small):
    rows = {r["unique_id"]: r for r in read_table(spark, small, "persons").collect()}
    got = upkeep.sound_and_text_levels(spark, small).collect()
    assert len(got) == persons.candidate_pairs(spark, small).count()
    for r in got:
        for column in ("full_name", "notes"):
            a, b = rows[r["unique_id_l"]][column], rows[r["unique_id_r"]][column]
            if not (a or "").strip() or not (b or "").strip():
                want = -1
            else:
                close = jaro_winkler(a, b)
                want = 3 if a == b else 2 if close >= 0.95 else 1 if close >= 0.8 else 0
            assert r[f"gamma_{column}"] == want


def test_review_sheet_reads_back_unchanged(spark, small):
    rows = {r["unique_id"]: r for r in read_table(spark, small, "persons").collect()}
    sheet = upkeep.review_sheet_export(spark, small).collect()
    top = md.threshold_for(len(rows))
    assert len(sheet) == persons.score_pairs(spark, small).where(f"match_probability >= 0.75 AND match_probability < {top}").count()
    for r in sheet:
        for c in PERSON_COLUMNS:
            assert (r[c] or None) == (rows[r["unique_id"]][c] or None)
            assert (r[f"{c}_dup1"] or None) == (rows[r["unique_id_dup1"]][c] or None)


def test_text_is_read_as_every_type(spark):
    values = {
        "-7.9": (-7, -7.9, None, None, None), ".5": (0, 0.5, None, None, None), "-.5": (0, -0.5, None, None, None),
        "9007199254740993": (9007199254740993, 9007199254740992.0, None, None, None),
        "99999999999999999999": (None, 1e20, None, None, None), "TRUE": (None, None, True, None, None),
        "03/05/1994": (None, None, None, date(1994, 3, 5), None), "31-12-1999": (None, None, None, date(1999, 12, 31), None),
        "2024-02-30": (None,) * 5, "2024-02-29": (None, None, None, date(2024, 2, 29), datetime(2024, 2, 29)),
        "2024-02-29 10:11": (None, None, None, None, datetime(2024, 2, 29, 10, 11)),
        "1e5": (None,) * 5, "+3": (None,) * 5, " 12.50": (None,) * 5, "12\n": (None,) * 5, "": (None,) * 5,
    }
    got = upkeep.read_as_types(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert {r["value"]: tuple(r)[1:] for r in got} == values


def test_errors_are_the_pairs_on_which_clusters_and_audit_disagree(spark, small):
    scores = {(r["unique_id_l"], r["unique_id_r"]): r["match_probability"] for r in persons.score_pairs(spark, small).collect()}
    cluster = {r["unique_id"]: r["cluster_id"] for r in persons.cluster_report(spark, small).collect()}
    person = {r["unique_id"]: r["person_no"] for r in read_table(spark, small, "person_audit").collect() if r["unique_id"] in cluster}
    threshold, want = md.threshold_for(len(cluster)), {}
    for pair in combinations(sorted(x for x in person if person[x] is not None), 2):
        one_person, one_cluster = person[pair[0]] == person[pair[1]], cluster[pair[0]] == cluster[pair[1]]
        if one_person and not one_cluster:
            want[pair] = "missed_low_score" if pair in scores else "missed_not_compared"
        elif one_cluster and not one_person:
            want[pair] = "wrong_link" if scores.get(pair, 0) >= threshold else "wrong_chain"
    got = upkeep.linkage_errors(spark, small).collect()
    assert len(got) == len(want) > 0 and {(r["unique_id_l"], r["unique_id_r"]): r["error"] for r in got} == want
    assert all(r["match_probability"] == scores.get((r["unique_id_l"], r["unique_id_r"])) for r in got)


def test_each_kind_of_linkage_error(spark):
    records = spark.createDataFrame([("a", "k", 1), ("b", "k", 2), ("c", "k", 1), ("d", "l", 1), ("e", "m", 2)], "unique_id string, cluster_id string, person_no long")
    scored = spark.createDataFrame([("a", "b", 0.99), ("b", "c", 0.5), ("a", "d", 0.2)], "unique_id_l string, unique_id_r string, match_probability double")
    got = {(r["unique_id_l"], r["unique_id_r"]): r["error"] for r in upkeep.disagreements(records, scored, 0.9).collect()}
    assert got == {("a", "b"): "wrong_link", ("b", "c"): "wrong_chain", ("a", "d"): "missed_low_score", ("c", "d"): "missed_not_compared",
                   ("b", "e"): "missed_not_compared"}


def test_ids_are_kept_in_the_order_of_shared_records(spark):
    draw = random.Random(9)
    shares = {(f"o{draw.randint(0, 25)}", f"n{draw.randint(0, 25)}"): draw.randint(1, 4) for _ in range(120)}
    olds, news, want = set(), set(), set()
    for (old, new), _ in sorted(shares.items(), key=lambda item: (-item[1], item[0])):
        if old not in olds and new not in news:
            olds.add(old)
            news.add(new)
            want.add((old, new))
    table = spark.createDataFrame([(*pair, n) for pair, n in shares.items()], "old string, new string, records long")
    assert {tuple(r) for r in upkeep.keep_ids(table).collect()} == want
    assert upkeep.keep_ids(table.where("false")).count() == 0


def test_stable_ids_group_the_records_as_the_full_run_does(spark, small):
    cluster = {r["unique_id"]: r["cluster_id"] for r in persons.cluster_report(spark, small).collect()}
    published = {r["unique_id"]: r["cluster_id"] for r in read_table(spark, small, "cluster_map").collect()}
    rows = upkeep.stable_cluster_ids(spark, small).collect()
    assert len(rows) == len(cluster) == len({r["unique_id"] for r in rows})
    assert len({(r["cluster_id"], cluster[r["unique_id"]]) for r in rows}) == len({r["cluster_id"] for r in rows}) == len(set(cluster.values()))
    assert all(r["cluster_id"] == r["kept_id"] or r["kept_id"] is None and r["cluster_id"] not in published.values() for r in rows)


def test_word_weighted_levels_equal_a_plain_computation(spark, small):
    def words(text):
        plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c)).lower()
        return set(re.findall(r"[^\W_]+", plain))

    rows = {r["unique_id"]: r for r in read_table(spark, small, "persons").collect()}
    names = {k: words(r["full_name"]) or words(f"{r['first_name'] or ''} {r['last_name'] or ''}") for k, r in rows.items()}
    sides = {"name": names, "notes": {k: words(r["notes"]) for k, r in rows.items()}}
    got = upkeep.word_weighted_levels(spark, small).collect()
    assert len(got) == persons.candidate_pairs(spark, small).count()
    for column, sets in sides.items():
        holding, filled = Counter(w for s in sets.values() for w in s), sum(bool(s) for s in sets.values())

        def toward(a, b):
            rarity = {w: math.log(1 + filled / holding[w]) for w in a}
            return sum(r * max(jaro_winkler(w, other) for other in b) for w, r in rarity.items()) / sum(rarity.values())

        for r in got:
            a, b = sets[r["unique_id_l"]], sets[r["unique_id_r"]]
            if not a or not b:
                assert r[f"{column}_similarity"] is None and r[f"gamma_{column}_words"] == -1
                continue
            want = (toward(a, b) + toward(b, a)) / 2
            assert abs(r[f"{column}_similarity"] - want) < 1e-6
            assert r[f"gamma_{column}_words"] == (3 if a == b else 2 if want >= 0.95 else 1 if want >= 0.8 else 0)


def test_json_records_are_read_field_by_field(spark):
    schema = spark.createDataFrame([], "id long, share double, name string, seen timestamp_ntz, born date, active boolean, `odd 'name` string").schema
    # Submissions made up for the test.
    texts = ['{"id": "12.9", "share": "-0.5", "name": " A ", "seen": "2024-02-29 10:11", "born": "31-12-1999", "active": "TRUE", "odd \'name": "x", "more": "y"}',
             '{"id": "twelve", "share": "NaN", "name": "", "seen": "never"}', '{"id": 7, "name": null}', "{}", "no object", None]
    records, unreadable = upkeep.read_json_records(spark.createDataFrame([(t,) for t in texts], "object string"), "object", schema)
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in schema]
    assert [tuple(r) for r in records.collect()] == [
        (12, -0.5, " A ", datetime(2024, 2, 29, 10, 11), date(1999, 12, 31), True, "x"), (None, None, "", None, None, None, None),
        (7, *[None] * 6), *[(None,) * 7] * 3]
    assert {tuple(r) for r in unreadable.collect()} == {("id", "twelve", texts[1]), ("share", "NaN", texts[1]), ("seen", "never", texts[1]), (None, "no object", "no object")}
