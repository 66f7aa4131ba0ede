"""Jobs checking submitted records (intake) against the stored person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.operators import blocking as bl
from twinseek.operators import compare as cmp
from twinseek.operators import enhance as en
from twinseek.operators import intake as ik
from twinseek.operators import model as md
from twinseek.plans.persons import FIXED_RULES, keyed_persons, person_columns, stored_model
from twinseek.session import output_dir
from twinseek.sources import sinks
from twinseek.sources.tables import intake, read_table

TOP_K = 2000


def complete_intake_names(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and full name of submitted records, filled from the name fields they carry."""
    return ik.complete_names(intake(spark, folder)).select("intake_id", "first_name", "last_name", "full_name")


def conform_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted records cast to the stored schema; unreadable values set aside in a quarantine table."""
    conformed, quarantine = ik.conform(intake(spark, folder))
    quarantine.write.mode("overwrite").parquet(output_dir(spark, "intake_quarantine"))
    return conformed


def keyed_intake(submitted: DataFrame) -> DataFrame:
    """Conformed submitted records with the same match keys as stored records."""
    conformed, _ = ik.conform(submitted)
    return en.match_keys(conformed).select("intake_id", *en.MATCH_KEYS)


def scored_candidates(stored: DataFrame, submitted_keys: DataFrame, model: md.MatchModel) -> DataFrame:
    """Stored records agreeing with a submitted record on a fixed rule, scored (stored left, submitted right)."""
    pairs = bl.link_pairs(stored, submitted_keys, FIXED_RULES, "unique_id", "intake_id", en.MATCH_KEYS)
    comps = [cmp.COMPARISONS_BY_COLUMN[c] for c in model.comparisons]
    return md.score(cmp.add_gammas(pairs, comps), model)


def candidates_with_keys(spark: SparkSession, folder: str, submitted: DataFrame | None = None,
                         stored: DataFrame | None = None, model: md.MatchModel | None = None) -> DataFrame:
    """Top candidates of submitted records with both sides' keys (stored keys and model reusable across batches)."""
    submitted = submitted if submitted is not None else intake(spark, folder)
    stored = stored if stored is not None else keyed_persons(spark, folder)
    model = model or stored_model(spark, folder)
    return ik.top_candidates(scored_candidates(stored, keyed_intake(submitted), model), TOP_K)


def intake_candidates_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most probable stored records per submitted record."""
    top = candidates_with_keys(spark, folder)
    return top.select("intake_id", "unique_id", F.col("rank").cast("int"), "match_weight", "match_probability")


def fuzzy_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Kept candidates re-scored by name and address similarity, close ones boosted."""
    rescored = ik.fuzzy_rescore(candidates_with_keys(spark, folder))
    return rescored.select("intake_id", "unique_id", "match_probability", "fuzzy_score", "adjusted_probability")


def check_batch(spark: SparkSession, folder: str, submitted: DataFrame, n_records: int,
                stored: DataFrame | None = None, model: md.MatchModel | None = None,
                clusters: DataFrame | None = None) -> DataFrame:
    """Classification of a batch of submitted records (shared by the batch and stream jobs)."""
    rescored = ik.fuzzy_rescore(candidates_with_keys(spark, folder, submitted, stored, model))
    if clusters is None:
        clusters = read_table(spark, folder, "cluster_map").select("unique_id", "cluster_id")
    return ik.classify(submitted, rescored, clusters, md.threshold_for(n_records))


def check_intake_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate, potential duplicate or unique for every submitted record, with its cluster; stored as a table."""
    submitted = intake(spark, folder)
    _, quarantine = ik.conform(submitted)
    quarantine.write.mode("overwrite").parquet(output_dir(spark, "intake_quarantine"))
    n = person_columns(spark, folder).count()
    result = check_batch(spark, folder, submitted, n)
    return sinks.write_parquet(result, output_dir(spark, "intake_check"))


# ---------------------------------------------------------------- the same results stated in DuckDB SQL, used by the tests

# Missing first, last and full names of submitted records filled from the name fields they carry.
COMPLETE_INTAKE_NAMES_SQL = r"""
WITH i AS (SELECT DISTINCT intake_id, name, first_name, last_name, full_name FROM intake),
m AS (SELECT *,
    (name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '') AS name_missing,
    (first_name IS NULL OR regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') AS fn_missing,
    (last_name IS NULL OR regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') AS ln_missing,
    (full_name IS NULL OR regexp_replace(full_name, '^\s+|\s+$', '', 'g') = '') AS full_missing
  FROM i),
b AS (SELECT *, CASE WHEN NOT name_missing THEN regexp_replace(name, '^\s+|\s+$', '', 'g')
                     WHEN NOT full_missing THEN regexp_replace(full_name, '^\s+|\s+$', '', 'g') END AS base FROM m),
w AS (SELECT *, list_filter(string_split(base, ' '), lambda x: x <> '') AS words FROM b),
f AS (SELECT intake_id, name, full_name, full_missing, name_missing,
        CASE WHEN NOT fn_missing THEN first_name WHEN len(words) >= 2 THEN words[1] END AS fn,
        CASE WHEN NOT ln_missing THEN last_name WHEN len(words) >= 2 THEN words[-1] END AS ln FROM w)
SELECT intake_id, fn AS first_name, ln AS last_name,
  CASE WHEN NOT full_missing THEN full_name WHEN fn IS NOT NULL AND ln IS NOT NULL THEN fn || ' ' || ln
       WHEN NOT name_missing THEN name END AS full_name
FROM f
"""
