"""Jobs over the person records: keys, pairs, levels, scores, clusters and reports.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame; jobs with side outputs write them below the session's
shared output folder (see ``twinseek.session.output_dir``).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.functions import text as tx
from twinseek.functions.similarity import jaro_col, jaro_winkler_col
from twinseek.operators import blocking as bl
from twinseek.operators import cluster as cl
from twinseek.operators import compare as cmp
from twinseek.operators import enhance as en
from twinseek.operators import model as md
from twinseek.session import output_dir
from twinseek.plans.rules import rules_for
from twinseek.sources import sinks
from twinseek.sources.tables import PERSON_COLUMNS, persons, read_table

# The fixed blocking rules for person pairs, in tag order.
FIXED_RULES = [
    bl.Rule("email_zip", ("email_norm", "zip_norm")),
    bl.Rule("exact_phone", ("phone_digits",)),
    bl.Rule("zip_lastname", ("zip_norm", "last_name_norm")),
    bl.Rule("name_dob", ("first_name_norm", "last_name_norm", "date_norm")),
]


# ---------------------------------------------------------------- keys

def person_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct person records narrowed to ``columns`` (unique_id first), deduplicated after the projection."""
    return read_table(spark, folder, "persons").select("unique_id", *columns).distinct()


def split_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """First and last part of persons.full_name, text kept as it is."""
    return en.split_full_name(person_columns(spark, folder, "full_name")).select("unique_id", "first_name_derived", "last_name_derived")


def normalise_names(spark: SparkSession, folder: str) -> DataFrame:
    """Accent-free lower-case first and last name keys, filled from full_name."""
    return en.with_name_keys(person_columns(spark, folder, "first_name", "last_name", "full_name")).select("unique_id", "first_name_norm", "last_name_norm")


def phonetic_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Double Metaphone codes (primary and alternate) of the name keys."""
    df = en.with_phonetic_keys(en.with_name_keys(person_columns(spark, folder, "first_name", "last_name", "full_name")))
    return df.select("unique_id", "first_name_metaphone", "first_name_metaphone_alt", "last_name_metaphone",
                     "last_name_metaphone_alt")


def normalise_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail, phone digits, last seven digits and zip keys."""
    return en.with_contact_keys(person_columns(spark, folder, "email", "phone", "zip")).select("unique_id", "email_norm", "phone_digits",
                                                               "phone_last7", "zip_norm")


def normalise_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address, street name, city and state keys."""
    return en.with_address_keys(person_columns(spark, folder, "address", "city", "state")).select("unique_id", "address_norm", "address_street",
                                                               "city_norm", "state_norm")


def normalise_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Birth dates in eight layouts read into yyyy-MM-dd text."""
    return en.with_date_key(person_columns(spark, folder, "dob")).select("unique_id", "dob", "date_norm")


def geo_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates as text at six and at two decimals."""
    return en.with_geo_keys(person_columns(spark, folder, "lat", "lon")).select("unique_id", "geo_lat_norm", "geo_lon_norm",
                                                           "geo_lat_rounded", "geo_lon_rounded")


def id_keys(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 and modulo-1000 keys of customer_id."""
    return en.with_id_keys(person_columns(spark, folder, "customer_id")).select("unique_id", "customer_id", "customer_id_hash",
                                                          "customer_id_mod_1000")


def text_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First letter of the first-name key and SHA-256 of the notes."""
    return en.with_text_keys(en.with_name_keys(person_columns(spark, folder, "first_name", "last_name", "full_name", "notes"))).select("unique_id", "first_name_first_char",
                                                                              "notes_hash")


def enhance_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The enhanced person table, written as Parquet and returned as read back."""
    enhanced = en.enhance_persons(persons(spark, folder))
    return sinks.write_parquet(enhanced, output_dir(spark, "enhanced_persons"))


# ---------------------------------------------------------------- pairs and levels

def keyed_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Person records with the keys of the fixed rules and the match model."""
    # Deduplicate the raw columns first: the shuffle spreads the records over all tasks before the key work.
    raw = person_columns(spark, folder, "first_name", "last_name", "full_name", "email", "phone", "zip", "dob",
                         "city", "address", "state")
    return en.match_keys(raw).select("unique_id", *en.MATCH_KEYS)


def pairs_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-rule candidate pairs carrying both sides' match keys."""
    return bl.pairs(keyed_persons(spark, folder), FIXED_RULES, payload=en.MATCH_KEYS)


def phonetic_blocking_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs in the same zip whose last names share a Double Metaphone code (primary or alternate)."""
    recs = en.with_phonetic_keys(en.with_name_keys(person_columns(spark, folder, "first_name", "last_name",
                                                                  "full_name", "zip")))
    recs = recs.withColumn("zip_norm", tx.zip_norm(F.col("zip")))
    codes = F.array_distinct(F.filter(F.array("last_name_metaphone", "last_name_metaphone_alt"), lambda c: c.isNotNull()))
    rows = recs.select("unique_id", "zip_norm", F.explode(codes).alias("last_name_code"))
    pairs = bl.group_pairs(rows, [bl.Rule("zip_code", ("zip_norm", "last_name_code"))], "unique_id")
    return pairs.select("unique_id_l", "unique_id_r")


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs agreeing on any fixed rule, once, tagged with the first rule."""
    return pairs_with_keys(spark, folder).select("unique_id_l", "unique_id_r", F.col("match_key").cast("int"))


def _levels(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    comps = [cmp.COMPARISONS_BY_COLUMN[c] for c in columns]
    g = cmp.add_gammas(pairs_with_keys(spark, folder), comps)
    return g.select("unique_id_l", "unique_id_r", *[c.gamma for c in comps])


def name_similarity_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Jaro-Winkler levels of first name, last name, address and city."""
    return _levels(spark, folder, ["first_name_norm", "last_name_norm", "address_norm", "city_norm"])


def phone_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Edit-distance levels of phone digits."""
    return _levels(spark, folder, ["phone_digits"])


def email_levels(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail levels: equal, equal user part, close whole, close user part."""
    return _levels(spark, folder, ["email_norm"])


def postcode_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Zip levels: equal, equal first three characters."""
    return _levels(spark, folder, ["zip_norm"])


def birth_date_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Birth-date levels: equal, one edit, within a month, a year, ten years."""
    return _levels(spark, folder, ["date_norm"])


def comparison_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All nine levels of the match model per candidate pair."""
    return _levels(spark, folder, [c.column for c in cmp.PERSON_COMPARISONS])


def _distinct_value_pairs(spark: SparkSession, folder: str, column: str) -> DataFrame:
    p = pairs_with_keys(spark, folder)
    return (p.select(F.col(f"{column}_l").alias("value_l"), F.col(f"{column}_r").alias("value_r"))
            .where(F.col("value_l").isNotNull() & F.col("value_r").isNotNull()).distinct())


def jaro_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Jaro similarity of distinct last-name value pairs met in candidate pairs."""
    v = _distinct_value_pairs(spark, folder, "last_name_norm")
    return v.withColumn("jaro", jaro_col(F.col("value_l"), F.col("value_r")))


def jaro_winkler_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Jaro-Winkler similarity of distinct first-name value pairs met in candidate pairs."""
    v = _distinct_value_pairs(spark, folder, "first_name_norm")
    return v.withColumn("jaro_winkler", jaro_winkler_col(F.col("value_l"), F.col("value_r")))


def damerau_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Damerau-Levenshtein distance of distinct birth-date text pairs met in candidate pairs."""
    v = _distinct_value_pairs(spark, folder, "date_norm")
    return v.withColumn("distance", cmp.damerau_distance(F.col("value_l"), F.col("value_r")))


def gamma_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs per distinct vector of the nine levels."""
    return md.pattern_counts(comparison_vectors(spark, folder), cmp.PERSON_COMPARISONS)


# ---------------------------------------------------------------- model and scores

def stored_model(spark: SparkSession, folder: str) -> md.MatchModel:
    return md.model_from_frame(read_table(spark, folder, "link_model"))


def match_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Bayes factor and log2 weight of every level of the stored model."""
    return md.match_weights(read_table(spark, folder, "link_model"))


def scored_pairs(spark: SparkSession, folder: str, model: md.MatchModel | None = None) -> DataFrame:
    """Fixed-rule candidate pairs with levels, weight and probability."""
    model = model or stored_model(spark, folder)
    comps = [cmp.COMPARISONS_BY_COLUMN[c] for c in model.comparisons]
    g = cmp.add_gammas(pairs_with_keys(spark, folder), comps)
    return md.score(g, model)


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate pair scored with the stored model, no cut-off."""
    return scored_pairs(spark, folder).select("unique_id_l", "unique_id_r", F.col("match_key").cast("int"),
                                              "match_weight", "match_probability")


def export_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Scored pairs written as CSV with a header; returns the rows as read back."""
    scored = score_pairs(spark, folder)
    path = sinks.write_csv(scored, output_dir(spark, "scored_pairs"), ["unique_id_l", "unique_id_r"])
    return sinks.read_csv(spark, path, "unique_id_l string, unique_id_r string, match_key int, "
                                       "match_weight double, match_probability double")


def union_pair_count(records: DataFrame, rules: list[bl.Rule]) -> DataFrame:
    """Pairs agreeing on at least one rule, counted by inclusion-exclusion over rule-key groupings.

    A pair agrees on every rule of a set S exactly when it shares all keys of
    S, so |∪ rules| = Σ over non-empty S of (-1)^(|S|+1) · pairs sharing the
    union of S's keys. All 2^r - 1 groupings are counted in one pass: each
    record is exploded into one row per grouping, then one group-by gives
    every block size. No pair is built.
    """
    groupings, signs = [], {}
    for size in range(1, len(rules) + 1):
        for subset in combinations(rules, size):
            keys = tuple(sorted({k for r in subset for k in r.keys}))
            signs[len(groupings)] = 1 if size % 2 == 1 else -1
            groupings.append(bl.Rule("+".join(r.name for r in subset), keys))
    sizes = bl.block_counts(records, groupings)
    sign = F.element_at(F.array(*[F.lit(signs[i]) for i in range(len(groupings))]), F.col("_rule") + 1)
    term = sign * F.col("records") * (F.col("records") - 1) / 2
    return sizes.agg(F.coalesce(F.sum(term), F.lit(0)).cast("long").alias("pairs"))


def prior_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Prior match probability from the fixed-rule pair count at 95 % recall."""
    recs = keyed_persons(spark, folder)
    n = recs.count()
    p = union_pair_count(recs, FIXED_RULES).collect()[0]["pairs"] or 0
    lam = md.prior_from_pairs(n, p)
    return spark.createDataFrame([(n, p, lam)], "records long, candidate_pairs long, lambda double")


# ---------------------------------------------------------------- clusters

def linked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs at or above the size-dependent threshold: (unique_id_l, unique_id_r, match_probability)."""
    n = person_columns(spark, folder).count()
    return scored_pairs(spark, folder).where(F.col("match_probability") >= md.threshold_for(n)) \
        .select("unique_id_l", "unique_id_r", "match_probability")


def cluster_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of pairs at or above the size-dependent threshold."""
    comps = cl.connected_components(linked_pairs(spark, folder), "unique_id_l", "unique_id_r")
    return comps.select(F.col("node").alias("unique_id"), F.col("component").alias("cluster_id"))


def _report(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    comps = cl.connected_components(linked_pairs(spark, folder), "unique_id_l", "unique_id_r")
    return cl.report(persons(spark, folder), comps, PERSON_COLUMNS), person_columns(spark, folder).count()


REPORT_ORDER = ["partition_group", "cluster_id", "unique_id"]


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its cluster, stored as Parquet and as one sorted CSV."""
    rep, n = _report(spark, folder)
    stored = sinks.write_parquet(rep, output_dir(spark, "cluster_report"))
    if stored.count() != n:
        raise RuntimeError("cluster report rows differ from the number of records")
    sinks.write_csv(stored, output_dir(spark, "cluster_report_csv"), REPORT_ORDER, single=True)
    return stored.orderBy(*REPORT_ORDER)


def cluster_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters and records per cluster size."""
    rep, _ = _report(spark, folder)
    return cl.size_profile(rep)


# ---------------------------------------------------------------- blocking diagnostics

# Matching keys that rule_ready_persons derives.
PERSON_KEYS = {
    "customer_id", "customer_id_mod_1000", "customer_id_hash", "email_norm", "phone_digits", "phone_last7", "zip_norm",
    "date_norm", "address_norm", "address_street", "geo_lat_norm", "geo_lon_norm", "geo_lat_rounded", "geo_lon_rounded",
    "url_domain", "url_subdomain", "first_name_norm", "last_name_norm", "first_name_metaphone", "last_name_metaphone",
    "city_norm", "first_name_first_char", "source", "created_at", "created_year_month",
}


def candidate_rules() -> list[bl.Rule]:
    """The candidate blocking rules for person records, in their fixed order."""
    return rules_for(PERSON_KEYS, id="customer_id", category="source", time="created_at", month="created_year_month")


def rule_ready_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Enhanced person records plus the year-month key of created_at."""
    enhanced = en.enhance_persons(persons(spark, folder))
    return enhanced.withColumn("created_year_month", F.date_format(F.col("created_at"), "yyyy-MM"))


# Keys computed from a source column are reported by that column's name.
KEY_SOURCES = {"created_year_month": "created_at"}


def candidate_blocking_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rules with their smallest key fill share and validity."""
    shares = bl.key_shares(rule_ready_persons(spark, folder), candidate_rules())
    shown = F.transform("keys", lambda k: F.coalesce(F.element_at(F.create_map(
        *[F.lit(x) for pair in KEY_SOURCES.items() for x in pair]), k), k))
    return shares.withColumn("keys", shown)


def _rule_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Person records with nothing but the keys of the candidate rules, cached for several counts."""
    return rule_ready_persons(spark, folder).select("unique_id", *sorted({k for r in candidate_rules() for k in r.keys})).cache()


def _valid_rules(spark: SparkSession, records: DataFrame) -> list[bl.Rule]:
    shares = bl.key_shares(records, candidate_rules()).where("valid").select("rule").collect()
    valid = {r["rule"] for r in shares}
    return [r for r in candidate_rules() if r.name in valid]


def _materialised(df: DataFrame, cached: DataFrame) -> DataFrame:
    """A small result (one row per rule) computed now, so the cached input can be released."""
    rows = df.collect()
    cached.unpersist()
    return df.sparkSession.createDataFrame(rows, df.schema)


def rule_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs each valid candidate rule would produce, counted without building pairs."""
    records = _rule_keys(spark, folder)
    return _materialised(bl.rule_pair_counts(records, _valid_rules(spark, records)), records)


def rule_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Reason and keep flag for every counted rule."""
    records = _rule_keys(spark, folder)
    counts = bl.rule_pair_counts(records, _valid_rules(spark, records))
    n = records.count()
    return _materialised(bl.select_rules(counts, n), records)


SKEW_RULES = [
    bl.Rule("exact_email", ("email_norm",)),
    bl.Rule("exact_zip", ("zip_norm",)),
    bl.Rule("exact_phone", ("phone_digits",)),
] + FIXED_RULES[:1] + FIXED_RULES[2:]


def block_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest blocks of the main blocking keys."""
    return bl.block_skew(keyed_persons(spark, folder), SKEW_RULES, top=20)


def blocking_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the previously published same-cluster pairs that each fixed rule finds.

    Pairs are counted, not built: every record goes once into the blocks of its
    cluster alone and with the keys of each set of rules. Inclusion-exclusion
    over the sets gives the pairs that any rule finds.
    """
    published = read_table(spark, folder, "cluster_map").select("unique_id", F.col("cluster_id").alias("_published"))
    groupings = [bl.Rule("", ("_published",))]
    sets = [subset for size in range(1, len(FIXED_RULES) + 1) for subset in combinations(FIXED_RULES, size)]
    groupings += [bl.Rule("", ("_published", *sorted({k for r in subset for k in r.keys}))) for subset in sets]
    counts = bl.rule_pair_counts(keyed_persons(spark, folder).join(published, "unique_id"),
                                 [bl.Rule(str(i), g.keys) for i, g in enumerate(groupings)]).collect()
    pairs = {int(r["rule"]): r["comparisons"] for r in counts}
    covered = {subset[0].name: pairs[i] for i, subset in enumerate(sets, 1) if len(subset) == 1}
    covered["any"] = sum((-1) ** (len(subset) + 1) * pairs[i] for i, subset in enumerate(sets, 1))
    return spark.createDataFrame([(rule, pairs[0], n, n / pairs[0] if pairs[0] else None) for rule, n in covered.items()],
                                 "rule string, prior_pairs long, covered_pairs long, share double")


# ---------------------------------------------------------------- the same results stated in DuckDB SQL, used by the tests

# Contact keys of every distinct person record.
NORMALISE_CONTACTS_SQL = r"""
WITH p AS (SELECT DISTINCT unique_id, email, phone, zip FROM persons),
k AS (
  SELECT unique_id,
    nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email_norm,
    nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
    nullif(regexp_replace(upper(zip), '\s', '', 'g'), '') AS zip_norm
  FROM p)
SELECT unique_id, email_norm, phone_digits, right(phone_digits, 7) AS phone_last7, zip_norm FROM k
"""

# SHA-256 and modulo keys of customer_id.
ID_KEYS_SQL = r"""
SELECT DISTINCT unique_id, customer_id,
  CASE WHEN customer_id IS NOT NULL THEN sha256(CAST(customer_id AS VARCHAR)) END AS customer_id_hash,
  CAST(((customer_id % 1000) + 1000) % 1000 AS INTEGER) AS customer_id_mod_1000
FROM persons
"""

# Coordinates as text with thousands separators at six and two decimals.
GEO_KEYS_SQL = r"""
SELECT DISTINCT unique_id,
  regexp_replace(format('{:,.6f}', lat), '^-(0\.0+)$', '\1') AS geo_lat_norm,
  regexp_replace(format('{:,.6f}', lon), '^-(0\.0+)$', '\1') AS geo_lon_norm,
  regexp_replace(format('{:,.2f}', lat), '^-(0\.0+)$', '\1') AS geo_lat_rounded,
  regexp_replace(format('{:,.2f}', lon), '^-(0\.0+)$', '\1') AS geo_lon_rounded
FROM persons
"""

# Bayes factor and log2 weight of every stored model level.
MATCH_WEIGHTS_SQL = r"""
SELECT comparison, level, label, m / u AS bayes_factor, log2(m / u) AS match_weight FROM link_model
"""

# First and last part of the trimmed full name.
SPLIT_FULL_NAME_SQL = r"""
WITH p AS (SELECT DISTINCT unique_id, full_name FROM persons),
t AS (SELECT unique_id, nullif(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '') AS f FROM p)
SELECT unique_id,
  CASE WHEN f IS NOT NULL THEN split_part(f, ' ', 1) END AS first_name_derived,
  CASE WHEN strpos(f, ' ') > 0
       THEN nullif(regexp_replace(substr(f, strpos(f, ' ') + 1), '^\s+|\s+$', '', 'g'), '') END AS last_name_derived
FROM t
"""

# Accent-free lower-case name keys, each falling back to its part of the full name.
NORMALISE_NAMES_SQL = r"""
WITH p AS (SELECT DISTINCT unique_id, first_name, last_name, full_name FROM persons),
t AS (SELECT *, nullif(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '') AS f FROM p),
parts AS (SELECT *, CASE WHEN f IS NOT NULL THEN split_part(f, ' ', 1) END AS fp,
                    CASE WHEN strpos(f, ' ') > 0 THEN substr(f, strpos(f, ' ') + 1) END AS lp FROM t)
SELECT unique_id,
  coalesce(nullif(lower(regexp_replace(strip_accents(first_name), '^\s+|\s+$', '', 'g')), ''),
           nullif(lower(regexp_replace(strip_accents(fp), '^\s+|\s+$', '', 'g')), '')) AS first_name_norm,
  coalesce(nullif(lower(regexp_replace(strip_accents(last_name), '^\s+|\s+$', '', 'g')), ''),
           nullif(lower(regexp_replace(strip_accents(lp), '^\s+|\s+$', '', 'g')), '')) AS last_name_norm
FROM parts
"""

# Address, street name, city and state keys.
NORMALISE_ADDRESSES_SQL = r"""
WITH p AS (SELECT DISTINCT unique_id, address, city, state FROM persons),
a AS (SELECT unique_id, city, state,
        nullif(lower(regexp_replace(regexp_replace(address, '[,.;#]', '', 'g'), '^\s+|\s+$', '', 'g')), '') AS address_norm
      FROM p)
SELECT unique_id, address_norm,
  CASE WHEN regexp_matches(address_norm, '^[0-9]+\s+([a-z\s]+)(st|ave|rd|blvd|ln|dr|ct|cir|pl|way)')
       THEN nullif(regexp_replace(regexp_extract(address_norm, '^[0-9]+\s+([a-z\s]+)(st|ave|rd|blvd|ln|dr|ct|cir|pl|way)', 1),
                                  '^\s+|\s+$', '', 'g'), '') END AS address_street,
  nullif(lower(regexp_replace(strip_accents(city), '^\s+|\s+$', '', 'g')), '') AS city_norm,
  nullif(lower(regexp_replace(strip_accents(state), '^\s+|\s+$', '', 'g')), '') AS state_norm
FROM a
"""
