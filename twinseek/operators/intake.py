"""Checking submitted records against stored, clustered records.

A batch of submitted records (one row, a day's file or a micro-batch of a
stream) is completed, cast to the stored schema, given the same keys as the
stored records, joined to them on the blocking rules, scored with the match
model, cut to the best candidates per record, re-scored by name and
address similarity and classified. Every step is a DataFrame operation, so
the same code serves one record and millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinseek.functions import text as tx
from twinseek.functions.similarity import jaro_winkler_col


def _missing(c: Column) -> Column:
    return c.isNull() | (tx.trim_ws(c) == F.lit(""))


def complete_names(df: DataFrame) -> DataFrame:
    """Fill missing first, last and full name from whichever name fields are present.

    A field is missing when null or blank. The base text is the trimmed
    ``name``, else the trimmed ``full_name``; with at least two words its
    first word fills a missing first name and its last word a missing last
    name. A missing full name becomes "first last" when both are present,
    else ``name`` as stored. Present values are kept exactly as submitted.
    """
    name, full = F.col("name"), F.col("full_name")
    base = F.when(~_missing(name), tx.trim_ws(name)).when(~_missing(full), tx.trim_ws(full))
    words = F.filter(F.split(base, " "), lambda w: w != F.lit(""))
    two = F.coalesce(F.size(words) >= 2, F.lit(False))
    first = F.when(~_missing(F.col("first_name")), F.col("first_name")).when(two, F.element_at(words, 1))
    last = F.when(~_missing(F.col("last_name")), F.col("last_name")).when(two, F.element_at(words, -1))
    filled = df.withColumn("first_name", first).withColumn("last_name", last)
    fn, ln = F.col("first_name"), F.col("last_name")
    full_new = (F.when(~_missing(full), full)
                .when(fn.isNotNull() & ln.isNotNull(), F.concat(fn, F.lit(" "), ln))
                .when(~_missing(name), name))
    return filled.withColumn("full_name", full_new)


# An amount is read when it is an optional minus, digits and an optional fraction.
AMOUNT_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def read_amount(c: Column) -> Column:
    """The number written in ``c``, or null when it is not a plain decimal number."""
    digits_only = F.regexp_replace(c, r"[.\-]", "")
    ok = c.rlike(AMOUNT_PATTERN) & digits_only.rlike(r"^[0-9]+\z")
    return F.when(ok, c.try_cast("double"))


CONFORMED_COLUMNS = ["intake_id", "received_at", "submitted_at", "first_name", "last_name", "full_name", "email",
                     "phone", "zip", "city", "state", "address", "dob", "amount"]


def conform(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast submitted text to the stored schema; return (conformed rows, quarantine).

    The quarantine lists intake_id, column and raw value of every non-null
    value that could not be read and became null.
    """
    completed = complete_names(df)
    conformed = completed.withColumn("amount_raw", F.col("amount")).withColumn("amount", read_amount(F.col("amount")))
    quarantine = (conformed.where(F.col("amount_raw").isNotNull() & F.col("amount").isNull())
                  .select("intake_id", F.lit("amount").alias("column"), F.col("amount_raw").alias("raw_value")))
    return conformed.select(*CONFORMED_COLUMNS), quarantine


def top_candidates(scored: DataFrame, k: int = 2000, key: str = "intake_id", id_col: str = "unique_id",
                   salts: int = 16) -> DataFrame:
    """The ``k`` most probable candidates per submitted record, ties by smaller id; rank 1 is the best.

    Two rounds keep a record with millions of candidates out of one task:
    first the top k within each of ``salts`` sub-groups (candidates hashed on
    their id), then the top k among the at most salts * k survivors. The
    best k overall are always among the best k of their own sub-group, so the
    result is exact.
    """
    order = [F.col("match_probability").desc(), F.col(id_col)]
    salted = scored.withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)))
    first = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_salt"))
    w = Window.partitionBy(key).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# Name and place keys of the fuzzy re-score, with their weights.
FUZZY_WEIGHTS = [("first_name_norm", 2.0), ("last_name_norm", 2.0), ("address_norm", 1.0), ("city_norm", 1.0),
                 ("state_norm", 1.0)]


def fuzzy_rescore(candidates: DataFrame, boost_from: float = 85.0) -> DataFrame:
    """Weighted mean of 100 x Jaro-Winkler over name and place keys, and the boosted probability.

    Null values compare as empty strings. Above ``boost_from`` the
    probability rises by (score - 85) / 15 x 0.1, capped at 1.
    """
    total = sum(w for _, w in FUZZY_WEIGHTS)
    parts = [F.lit(w) * jaro_winkler_col(F.coalesce(F.col(f"{c}_l"), F.lit("")), F.coalesce(F.col(f"{c}_r"), F.lit("")))
             for c, w in FUZZY_WEIGHTS]
    score = F.lit(100.0) * sum(parts[1:], parts[0]) / F.lit(total)
    p = F.col("match_probability")
    out = candidates.withColumn("fuzzy_score", score)
    return out.withColumn("adjusted_probability",
                          F.when(F.col("fuzzy_score") > boost_from,
                                 F.least(F.lit(1.0), p + (F.col("fuzzy_score") - boost_from) / 15.0 * 0.1)).otherwise(p))


def classify(submitted: DataFrame, rescored: DataFrame, clusters: DataFrame, threshold: float,
             potential: float = 0.75) -> DataFrame:
    """One row per submitted record: result, cluster_id, match_probability, best_unique_id.

    Best = highest adjusted probability, ties by smaller id. Records without
    candidates are unique with probability 0. The cluster is looked up in the
    published cluster map ('N/A (lookup failed)' when absent).
    """
    w = Window.partitionBy("intake_id").orderBy(F.col("adjusted_probability").desc(), F.col("unique_id"))
    best = (rescored.withColumn("_b", F.row_number().over(w)).where(F.col("_b") == 1)
            .select("intake_id", F.col("unique_id").alias("best_unique_id"),
                    F.col("adjusted_probability").alias("_a")))
    joined = submitted.select("intake_id").join(best, "intake_id", "left")
    a = F.coalesce(F.col("_a"), F.lit(0.0))
    result = F.when(a >= threshold, "duplicate").when(a >= potential, "potential_duplicate").otherwise("unique")
    cmap = clusters.select(F.col("unique_id").alias("best_unique_id"), F.col("cluster_id").alias("_cluster"))
    with_c = joined.join(cmap, "best_unique_id", "left")
    cluster = (F.when(result == "unique", F.lit("N/A"))
               .otherwise(F.coalesce(F.col("_cluster"), F.lit("N/A (lookup failed)"))))
    return with_c.select("intake_id", result.alias("result"), cluster.alias("cluster_id"),
                         a.alias("match_probability"), "best_unique_id")
