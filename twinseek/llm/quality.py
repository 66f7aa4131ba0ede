"""Text quality from graded ratings: an ordinal cumulative-link model on hashed text.

All grades share one weight per hashed character trigram; ordered thresholds
part the grades: P(grade > k) = sigmoid(w x - threshold_k). Scores are the
expected grade and the probability of the top grade, for selecting documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.session import checkpoint_dir, ship_package

# Hashed trigrams are counted in so many buckets.
BUCKETS = 1 << 12

# Labelled rows that the model is fitted on at most, drawn by a hash of their id; every text is scored.
TRAINING_ROWS = 20_000

# Full-batch Adam steps, their size, and the weight decay.
STEPS, STEP, DECAY = 40, 0.4, 1e-5

# Frequencies of trigrams are small; scaled so, weights stay near 1.
SCALE = 20.0

# Bytes of a text that are hashed at a time.
PART = 1 << 20


def trigram_buckets(text: bytes) -> np.ndarray:
    """Bucket of every three neighbouring bytes, white space at both ends included."""
    data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _frequencies(text: bytes) -> np.ndarray:
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), PART):
        counts += np.bincount(trigram_buckets(text[at:at + PART]), minlength=BUCKETS)
    return counts * (SCALE / max(1.0, counts.sum()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class QualityModel:
    """Shared weights and ordered thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[float]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with expected_grade and top_probability; every row stays, null texts count as empty."""
        ship_package(docs.sparkSession)
        weights, thresholds, grades = self.weights, self.thresholds, self.grades

        def scores(texts: pa.Array) -> pa.Array:
            value = np.array([_frequencies((t.as_py() or "").encode(errors="replace")) @ weights for t in texts])
            above = _sigmoid(value[:, None] - thresholds)
            expected = grades[0] + above @ np.diff(grades)
            return pa.StructArray.from_arrays([pa.array(expected), pa.array(above[:, -1])], ["expected", "top"])

        scored = docs.withColumn("__quality", F.arrow_udf(scores, "struct<expected:double,top:double>")(text_col))
        return scored.withColumns({"expected_grade": F.col("__quality.expected"),
                                   "top_probability": F.col("__quality.top")}).drop("__quality")


def train_quality(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  grade_col: str = "grade", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on the rated documents, at most about ``rows`` of them; needs two grades or more.

    Null grades and ids are left out, and of repeated ratings the lowest
    counts. Each step sums the gradient over Spark's partitions; only the sums
    (one number per bucket) reach the driver.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    rated = ratings.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")) \
        .agg(F.min(grade_col).cast("double").alias("grade"))
    share = min(1.0, rows / max(1, rated.count()))
    rated = rated.where(F.abs(F.xxhash64("id") % 1_000_000) < 1_000_000 * share)
    found = {row["grade"]: row["count"] for row in rated.groupBy("grade").count().collect()}
    grades = sorted(found)
    if len(grades) < 2:
        raise ValueError("ratings need two different grades at least")

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([_frequencies((t.as_py() or "").encode(errors="replace")).astype(np.float16).tobytes() for t in texts],
                        pa.binary())

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(rated), "id") \
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "id").select("grade", F.arrow_udf(features, "binary")("text").alias("x")).checkpoint()
    total = max(1, sample.count())
    shares = np.cumsum([found[g] for g in grades])[:-1] / sum(found.values())
    parameters = np.concatenate([np.zeros(BUCKETS), np.log(shares / (1 - shares))])
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, thresholds = parameters[:BUCKETS], np.sort(parameters[BUCKETS:])

        def gradient(batches):
            own = np.zeros(BUCKETS + len(thresholds))
            for batch in batches:
                x = np.stack([np.frombuffer(v.as_py(), np.float16) for v in batch["x"]]).astype(np.float32)
                rank = np.searchsorted(grades, batch["grade"].to_numpy())
                above = _sigmoid((x @ weights)[:, None] - thresholds)
                # d/dv of -log(P(grade > rank - 1) - P(grade > rank)) for each threshold's v = w x - threshold
                upper = np.c_[np.ones(len(x)), above][np.arange(len(x)), rank]
                lower = np.c_[above, np.zeros(len(x))][np.arange(len(x)), rank]
                slope = above * (1 - above) / np.maximum(1e-9, upper - lower)[:, None]
                k = np.arange(len(thresholds))
                slope *= (k == rank[:, None]).astype(float) - (k == rank[:, None] - 1)
                own[:BUCKETS] += slope.sum(1) @ x
                own[BUCKETS:] -= slope.sum(0)
            yield pa.RecordBatch.from_pydict({"g": pa.array([own.tobytes()], pa.binary())})

        parts = sample.mapInArrow(gradient, "g binary").collect()
        slope = np.sum([np.frombuffer(p["g"]) for p in parts], 0) / total + DECAY * parameters
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        parameters = parameters - STEP * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    return QualityModel(parameters[:BUCKETS], np.sort(parameters[BUCKETS:]), grades)


def select_by_quality(docs: DataFrame, ratings: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Per document: expected grade, probability of the top grade, and whether that suffices for selection."""
    return train_quality(docs, ratings).score(docs.select("doc_id", "text")).select(
        "doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= least_probability).alias("kept"))
