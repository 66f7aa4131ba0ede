"""Jobs over the small test tables: laws of the contracts and the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest
from twinseek.plans import intake as I
from twinseek.plans import persons as P
from twinseek.plans import profiles as R
from twinseek.streaming import intake as S

TABLES = ["persons", "accounts", "intake", "person_contacts", "cluster_map", "link_model"]


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _same(spark_df, duck_df, key):
    a = spark_df.toPandas().sort_values(key).reset_index(drop=True)
    b = duck_df[list(a.columns)].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]):
            assert ((a[c] - b[c]).abs().fillna(0) < 1e-9).all(), c
        else:
            assert a[c].astype(object).where(a[c].notna(), None).tolist() == \
                b[c].astype(object).where(b[c].notna(), None).tolist(), c


@pytest.mark.parametrize("job,sql,key", [
    (P.normalise_contacts, P.NORMALISE_CONTACTS_SQL, ["unique_id"]),
    (P.split_full_name, P.SPLIT_FULL_NAME_SQL, ["unique_id"]),
    (P.normalise_names, P.NORMALISE_NAMES_SQL, ["unique_id"]),
    (P.normalise_addresses, P.NORMALISE_ADDRESSES_SQL, ["unique_id"]),
    (P.id_keys, P.ID_KEYS_SQL, ["unique_id"]),
    (P.geo_keys, P.GEO_KEYS_SQL, ["unique_id"]),
    (P.match_weights, P.MATCH_WEIGHTS_SQL, ["comparison", "level"]),
    (I.complete_intake_names, I.COMPLETE_INTAKE_NAMES_SQL, ["intake_id"]),
])
def test_reference_sql(spark, small, job, sql, key):
    _same(job(spark, small), _duck(small, sql), key)


def test_report_partitions_records(spark, small):
    report = P.cluster_report(spark, small).toPandas()
    n = P.keyed_persons(spark, small).count()
    assert len(report) == n and report.unique_id.is_unique
    comps = P.cluster_components(spark, small).toPandas()
    assert set(comps.cluster_id) <= set(comps.unique_id)
    sizes = P.cluster_size_profile(spark, small).toPandas()
    assert sizes.records.sum() == n


def test_scores_and_levels(spark, small):
    scored = P.score_pairs(spark, small).toPandas()
    assert len(scored) == P.candidate_pairs(spark, small).count()
    assert ((scored.match_probability > 0) & (scored.match_probability <= 1)).all()
    patterns = P.gamma_pattern_counts(spark, small).toPandas()
    assert patterns.pairs.sum() == len(scored)
    lam = P.prior_lambda(spark, small).collect()[0]
    n = lam["records"]
    assert lam["candidate_pairs"] == len(scored)
    assert math.isclose(lam["lambda"], min(1, len(scored) / 0.95 / (n * (n - 1) / 2)))


def test_profiles(spark, small):
    prof = R.column_profile(spark, small).toPandas()
    approx = R.approx_column_profile(spark, small).toPandas()
    merged = prof.merge(approx, on=["table_name", "column_name"])
    assert ((merged.distinct_ratio_x - merged.distinct_ratio_y).abs() <= 0.06 * merged.distinct_ratio_x + 1e-9).all()
    raw = pd.read_parquet(os.path.join(small, "persons.parquet"))
    email = prof[(prof.table_name == "persons") & (prof.column_name == "email")].iloc[0]
    assert math.isclose(email.non_null_share, raw.email.notna().mean())
    assert math.isclose(email.distinct_ratio, (raw.email.nunique() + raw.email.isna().any()) / len(raw))


def test_intake_batch_and_stream_agree(spark, small):
    batch = I.check_intake_batch(spark, small).toPandas().sort_values("intake_id").reset_index(drop=True)
    stream = S.check_intake_stream(spark, small).toPandas().sort_values("intake_id").reset_index(drop=True)
    assert batch.intake_id.is_unique
    pd.testing.assert_frame_equal(batch[stream.columns], stream, check_dtype=False)


def test_stream_restart_neither_loses_nor_repeats(spark, small, tmp_path):
    sink = str(tmp_path / "dedup")
    S.redelivery_dedup(spark, small, sink)
    S.redelivery_dedup(spark, small, sink)
    out = spark.read.parquet(f"{sink}/data").toPandas()
    raw = pd.read_parquet(os.path.join(small, "intake.parquet"))
    assert len(out) == raw.intake_id.nunique() and out.intake_id.is_unique


def test_phonetic_pairs_law(spark, small):
    pairs = {(r["unique_id_l"], r["unique_id_r"]) for r in P.phonetic_blocking_pairs(spark, small).collect()}
    assert all(a < b for a, b in pairs)
    names = P.normalise_names(spark, small).toPandas().set_index("unique_id")
    zips = P.normalise_contacts(spark, small).toPandas().set_index("unique_id")["zip_norm"]
    codes = P.phonetic_name_keys(spark, small).toPandas().set_index("unique_id")
    frame = names.join(zips).join(codes)
    frame = frame[frame.zip_norm.notna() & frame.last_name_norm.notna() & frame.last_name_metaphone.notna()]
    for _, group in frame.reset_index().groupby(["zip_norm", "last_name_norm"]):
        ids = sorted(group.unique_id)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                assert (a, b) in pairs
