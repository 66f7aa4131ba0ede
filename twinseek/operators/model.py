"""Fellegi-Sunter match model: parameters, scoring and training.

A model is a small table ``(comparison, level, m, u)`` plus the row
``('prior', 1, λ, 1 - λ)``. Its size is fixed by the comparisons and their
levels, not by the data, so scoring turns it into literal ``CASE``
expressions (constant-folded, no join with the parameters) and EM iterates
on the table of distinct agreement patterns, whose size is bounded by the
product of the level counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.operators.compare import Comparison

FLOOR = 1e-6
# A model table larger than this is not a model but data; refuse to collect it.
MAX_MODEL_ROWS = 10_000


@dataclass
class MatchModel:
    """Prior λ and per-comparison level probabilities m, u (and labels when known)."""

    prior: float
    m: dict[str, dict[int, float]]
    u: dict[str, dict[int, float]]
    labels: dict[tuple[str, int], str] = field(default_factory=dict)
    prior_u: float | None = None

    @property
    def prior_weight(self) -> float:
        """log2 of the prior odds: m/u of the prior row (u = 1 - λ unless stored otherwise)."""
        u = self.prior_u if self.prior_u is not None else 1 - self.prior
        return math.log2(self.prior / u) if u > 0 else 60.0

    @property
    def comparisons(self) -> list[str]:
        return list(self.m)

    def to_frame(self, spark: SparkSession, with_labels: bool = False) -> DataFrame:
        prior_u = self.prior_u if self.prior_u is not None else 1 - self.prior
        rows = [("prior", 1, self.labels.get(("prior", 1), "match prior"), float(self.prior), float(prior_u))]
        for c in self.m:
            for k in sorted(self.m[c], reverse=True):
                rows.append((c, int(k), self.labels.get((c, k), ""), float(self.m[c][k]), float(self.u[c][k])))
        df = spark.createDataFrame(rows, "comparison string, level int, label string, m double, u double")
        return df if with_labels else df.drop("label")


def model_from_frame(df: DataFrame) -> MatchModel:
    """Read a model table (comparison, level, m, u[, label]) into a MatchModel."""
    cols = ["comparison", "level", "m", "u"] + (["label"] if "label" in df.columns else [])
    rows = df.select(*cols).limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError("model table is too large to be a match model")
    prior, prior_u, m, u, labels = None, None, {}, {}, {}
    for r in rows:
        if "label" in cols:
            labels[(r["comparison"], int(r["level"]))] = r["label"]
        if r["comparison"] == "prior":
            prior, prior_u = float(r["m"]), float(r["u"])
            continue
        m.setdefault(r["comparison"], {})[int(r["level"])] = float(r["m"])
        u.setdefault(r["comparison"], {})[int(r["level"])] = float(r["u"])
    if prior is None:
        raise ValueError("model table has no prior row")
    return MatchModel(prior, m, u, labels, prior_u)


def _log2_ratio(m: float, u: float) -> float:
    return math.log2(max(m, FLOOR) / max(u, FLOOR))


def weight_expr(model: MatchModel, gamma: str = "gamma_{}") -> Column:
    """match_weight = log2(λ/(1-λ)) + Σ log2(m/u) of each comparison's level; level -1 adds 0."""
    total = F.lit(model.prior_weight)
    for c, levels in model.m.items():
        g = F.col(gamma.format(c))
        expr = None
        for k, mk in levels.items():
            w = F.lit(_log2_ratio(mk, model.u[c][k]))
            expr = F.when(g == k, w) if expr is None else expr.when(g == k, w)
        total = total + expr.otherwise(F.lit(0.0))
    return total


def probability(weight: Column) -> Column:
    """2^w / (1 + 2^w), written to stay finite for large weights."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(2.0), -weight))


def score(pairs_with_gammas: DataFrame, model: MatchModel) -> DataFrame:
    """Add match_weight and match_probability."""
    w = weight_expr(model)
    return pairs_with_gammas.withColumn("match_weight", w).withColumn("match_probability", probability(F.col("match_weight")))


def match_weights(model_df: DataFrame) -> DataFrame:
    """Bayes factor m/u and its log2 for every model row."""
    bf = F.col("m") / F.col("u")
    return model_df.select("comparison", "level", "label", bf.alias("bayes_factor"),
                           F.log2(bf).alias("match_weight"))


def hash_sample(df: DataFrame, fraction: float, key: str, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its key.

    The decision depends only on the key and the seed, so the sample is the
    same under any partitioning or row order.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(u < F.lit(fraction))


def threshold_for(n: int) -> float:
    """Link threshold by number of records: 0.85 below 1000, 0.9 below 5000, else 0.99."""
    if n < 1000:
        return 0.85
    if n < 5000:
        return 0.9
    return 0.99


def prior_from_pairs(n_records: int, n_pairs: int, recall: float = 0.95) -> float | None:
    """λ = min(1, pairs / recall / (N(N-1)/2)); None below two records."""
    if n_records < 2:
        return None
    return min(1.0, n_pairs / recall / (n_records * (n_records - 1) / 2))


def random_pairs(records: DataFrame, id_col: str, payload: list[str], max_pairs: int, n_records: int,
                 seed: int = 7) -> DataFrame:
    """At most ``max_pairs``, and close to as many, uniform random unordered pairs of distinct records.

    Each record sends c = ceil(max_pairs / N) copies to the left side and c
    to the right side, each copy to a pseudo-random slot among N*c slots;
    joining the sides on the slot pairs independent uniform records. No
    cross join and no dense row index: one shuffle of 2*c*N small rows.
    Pairs of a record with itself are dropped; the order inside a pair is
    random, so it is normalised to id_l < id_r.
    """
    copies = max(1, math.ceil(max_pairs / max(n_records, 1)))
    # A slot yields one pair on average; so many slots stay below the limit by ten standard deviations.
    used_slots = max(1, int(max_pairs - 10 * math.sqrt(max_pairs)))
    slots = max(1, n_records * copies)

    def side(tag: int, suffix: str) -> DataFrame:
        exploded = records.select(F.col(id_col).alias("_id"), *payload,
                                  F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy"))
        slot = F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("_id"), F.col("_copy")), F.lit(slots))
        return exploded.select(slot.alias("_slot"), F.col("_id").alias(f"_id{suffix}"),
                               *[F.col(c).alias(f"{c}{suffix}") for c in payload]).where(F.col("_slot") < used_slots)

    joined = side(1, "_l").join(side(2, "_r"), "_slot").where(F.col("_id_l") != F.col("_id_r"))
    swap = F.col("_id_l") > F.col("_id_r")
    cols = [F.when(swap, F.col("_id_r")).otherwise(F.col("_id_l")).alias(f"{id_col}_l"),
            F.when(swap, F.col("_id_l")).otherwise(F.col("_id_r")).alias(f"{id_col}_r")]
    for c in payload:
        cols.append(F.when(swap, F.col(f"{c}_r")).otherwise(F.col(f"{c}_l")).alias(f"{c}_l"))
        cols.append(F.when(swap, F.col(f"{c}_l")).otherwise(F.col(f"{c}_r")).alias(f"{c}_r"))
    return joined.select(*cols)


def level_shares(gammas: DataFrame, comparisons: list[Comparison]) -> DataFrame:
    """Per comparison and level >= 0: share among pairs with a level, and that pair count.

    One aggregate over the pairs (stack the gammas, group by comparison and
    level); the per-comparison totals are a window over that small result,
    so the pairs are evaluated once.
    """
    from pyspark.sql import Window

    stacked = gammas.select(F.explode(F.array(*[
        F.struct(F.lit(c.column).alias("comparison"), F.col(c.gamma).alias("level")) for c in comparisons
    ])).alias("g")).select("g.*").where(F.col("level") >= 0)
    counts = stacked.groupBy("comparison", "level").agg(F.count(F.lit(1)).alias("k"))
    n = F.sum("k").over(Window.partitionBy("comparison"))
    return counts.select("comparison", "level", (F.col("k") / n).alias("share"), n.cast("long").alias("n"))


def pattern_counts(gammas: DataFrame, comparisons: list[Comparison]) -> DataFrame:
    """Pairs per distinct vector of levels (map-side combined group-by)."""
    return gammas.groupBy(*[c.gamma for c in comparisons]).agg(F.count(F.lit(1)).alias("pairs"))


def max_patterns(comparisons: list[Comparison]) -> int:
    """Upper bound of distinct level vectors: product of (levels + null level)."""
    return int(np.prod([c.top_level + 2 for c in comparisons]))


@dataclass
class EMResult:
    model: MatchModel
    iterations: int


def expectation_maximisation(patterns: DataFrame, comparisons: list[Comparison], start: MatchModel,
                             fixed: set[str] | None = None, max_iter: int = 25, tol: float = 1e-3) -> EMResult:
    """EM for m and λ with u fixed, over the pattern-count table.

    The pattern table has at most ``max_patterns(comparisons)`` rows whatever
    the data size (a product of level counts), so the iterations run on the
    driver over that bounded table; the pairs themselves never leave Spark.
    """
    bound = max_patterns(comparisons)
    rows = patterns.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError("pattern table exceeds the bound implied by the comparison levels")
    fixed = fixed or set()
    names = [c.column for c in comparisons]
    if not rows:
        return EMResult(start, 0)
    G = np.array([[r[f"gamma_{c}"] for c in names] for r in rows], dtype=np.int64)
    n = np.array([r["pairs"] for r in rows], dtype=np.float64)
    m = {c: dict(start.m[c]) for c in names}
    u = {c: dict(start.u[c]) for c in names}
    lam = start.prior
    iterations = 0
    for iterations in range(1, max_iter + 1):
        w = np.full(len(n), math.log2(lam / (1 - lam)) if lam < 1 else 60.0)
        for j, c in enumerate(names):
            for k in m[c]:
                w = w + np.where(G[:, j] == k, _log2_ratio(m[c][k], u[c][k]), 0.0)
        p = 1.0 / (1.0 + np.power(2.0, -w))
        change = 0.0
        new_m = {}
        for j, c in enumerate(names):
            new_m[c] = dict(m[c])
            if c in fixed:
                continue
            present = G[:, j] >= 0
            denom = float(np.sum(n * p * present))
            if denom <= 0:
                continue
            for k in m[c]:
                val = max(float(np.sum(n * p * (G[:, j] == k))) / denom, FLOOR)
                change = max(change, abs(val - m[c][k]))
                new_m[c][k] = val
        m = new_m
        lam = float(np.sum(n * p) / np.sum(n))
        lam = min(max(lam, FLOOR), 1 - FLOOR)
        if change < tol:
            break
    return EMResult(MatchModel(lam, m, u, dict(start.labels)), iterations)


def starting_m(comparisons: list[Comparison], strongest: float = 0.95) -> dict[str, dict[int, float]]:
    """Prior m: the strongest level gets ``strongest``, the other levels share the rest equally."""
    out = {}
    for c in comparisons:
        rest = (1 - strongest) / c.top_level if c.top_level > 0 else 0.0
        out[c.column] = {k: (strongest if k == c.top_level else rest) for k in range(c.top_level, -1, -1)}
    return out
