"""Toxicity scores: boosted trees over dense text features, calibrated.

The features describe how a text insults: densities of abusive words from a
fixed lexicon and from one learnt from labelled texts (for languages and slang
that the fixed one lacks), how many stand near a second-person pronoun,
capitals, punctuation, and disguised spellings. The labelled sample is split:
one part teaches the lexicon, one grows the trees, and an isotonic regression
on the rest turns their output into probabilities.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import checkpoint_dir, ship_package
from twinseek.sources.tables import read_table

# Abusive words by kind and language, in lower case.
INSULTS = """
    idiot idiots moron morons stupid dumb loser losers clown clowns imbecile jerk bastard bitch asshole fool cretin
    dummkopf blödmann arschloch trottel depp vollidiot hurensohn schwachkopf versager
    idiota estúpido estúpida imbécil gilipollas cabrón pendejo tonto perdedor payaso
    idiote imbécile connard connasse abruti débile salaud crétin bouffon
""".split()
CONTEMPT = """
    trash scum garbage worthless pathetic disgusting filth vermin crap shit
    abschaum dreck müll wertlos erbärmlich widerlich scheiße
    basura escoria inútil patético asqueroso mierda
    ordure racaille minable pathétique dégoûtant merde
""".split()
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine ihr euch tú te ti tu tus vosotros usted toi ton ta vous votre
""".split()

# Characters often put in place of letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

# Words on either side of an abusive word that are searched for a second-person pronoun.
NEAR = 4

# The learnt lexicon: stems of so many letters, in so many toxic texts at least, whose share of toxic texts is e times
# that of others or more, and at most so many stems.
STEM = 5
STEM_TEXTS = 4
STEM_WEIGHT = 1.0
STEMS = 5_000

# Texts are read in parts of so many characters, which bounds the memory for their words.
PART = 1 << 20

FEATURES = ["stem_count", "stem_density", "insult_count", "insult_density", "contempt_count", "contempt_density", "near_second_person", "disguised_count",
            "disguised_density", "capitals", "exclamations", "other_punctuation", "length"]

# Labelled rows that a model is trained on at most, drawn by a hash of their id; the score itself covers every text.
TRAINING_ROWS = 40_000

# Shares of the labelled sample, in percent: for the lexicon, for the trees; the rest is for calibration.
LEXICON_SHARE, TREES_SHARE = 40, 40

# Probability from which a text counts as toxic.
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<!\w)[^\W\d_]++[013457@$!]++[^\W\d_]++")
_ABUSIVE, _CONTEMPT, _YOU = frozenset(INSULTS + CONTEMPT), frozenset(CONTEMPT), frozenset(SECOND_PERSON)
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUNCTUATION = b"\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_features(text: str, stems: dict[str, float]) -> list[float]:
    """The features of one text, in the order of FEATURES; all 0 for an empty one."""
    n_words = insults = contempt = near = disguised = stem_count = 0
    stem_weight = 0.0
    for at in range(0, len(text), PART):
        lower = text[at:at + PART].lower()
        words = _WORD.findall(lower)
        n_words += len(words)
        weights = [stems[stem] for word in words if (stem := word[:STEM]) in stems]
        stem_count += len(weights)
        stem_weight += sum(weights)
        if not _ABUSIVE.isdisjoint(words):
            for i, word in enumerate(words):
                if word in _ABUSIVE:
                    insults += word not in _CONTEMPT
                    contempt += word in _CONTEMPT
                    near += not _YOU.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1])
        disguised += sum(word.translate(DISGUISES) in _ABUSIVE for word in _DISGUISED.findall(lower))
    raw = text.encode(errors="replace")
    per_word, per_byte = 1 / max(1, n_words), 1 / max(1, len(raw))

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) * per_byte

    return [float(stem_count), stem_weight * per_word, float(insults), insults * per_word, float(contempt),
            contempt * per_word, near / max(1, insults + contempt), float(disguised), disguised * per_word,
            share(_CAPITALS), share(b"!"), share(_PUNCTUATION), math.log1p(len(raw))]


def add_features(docs: DataFrame, stems: dict[str, float], text_col: str, out_col: str) -> DataFrame:
    def feature_rows(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py() or "", stems) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn(out_col, array_to_vector(F.arrow_udf(feature_rows, "array<double>")(text_col)))


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word stems typical of toxic texts in ``sample`` (text, label), with the logarithm of how much more frequent they are."""
    total = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)).alias("toxic"), F.count("label").alias("all")).first()
    stems = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)), lambda w: F.substring(w, 1, STEM))
    weight = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1)) \
        - F.log((F.col("all") - F.col("toxic") + 0.5) / (total["all"] - total["toxic"] + 1))
    found = sample.select("label", F.explode(F.array_distinct(stems)).alias("stem")).groupBy("stem") \
        .agg(F.sum("label").alias("toxic"), F.count("label").alias("all")).withColumn("weight", weight) \
        .where((F.col("toxic") >= STEM_TEXTS) & (F.col("weight") >= STEM_WEIGHT))
    return {row["stem"]: row["weight"] for row in found.orderBy(F.desc("weight"), "stem").limit(STEMS).collect()}


@dataclass
class ToxicityModel:
    """A learnt lexicon, boosted trees and the isotonic curve that calibrates them.

    Without trees every score is the base rate.
    """

    stems: dict[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
        """``docs`` with the probability of being toxic in ``score_col``.

        Null texts count as empty and get a score too; rows and other columns stay.
        """
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.base_rate))
        ship_package(docs.sparkSession)
        kept = [c for c in docs.columns if c != score_col]
        # The text is read out of the row, so that rows waiting for their features hold it once.
        row = docs.select(F.struct(*kept).alias("row"))
        scored = self.curve.transform(self.trees.transform(add_features(row, self.stems, f"row.`{text_col}`", "features"))
                                      .withColumn("raw", vector_to_array("probability")[1]))
        # The curve has steps; a thousandth of the trees' own output keeps the order within a step.
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.999 * F.col("calibrated") + 0.001 * F.col("raw")))
        return scored.select("row.*", score.alias(score_col))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on the labelled documents, at most about ``rows`` of them.

    Unlabelled ids and null labels are left out; of repeated labels the
    highest counts. If only one label occurs, every score is the base rate.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    labelled = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")) \
        .agg(F.max(label_col).cast("double").alias("label")).withColumn("draw", F.abs(F.xxhash64("id") % 1_000_000))
    total = labelled.count()
    labelled = labelled.where(F.col("draw") < 1_000_000 * min(1.0, rows / max(1, total)))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(labelled), "id")
    sample = sample.withColumn("part", F.abs(F.xxhash64(F.lit("part"), "id") % 100)).checkpoint()
    counts = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0)).alias("rate")).first()
    stems = learn_stems(sample.where(F.col("part") < LEXICON_SHARE))
    rest = add_features(sample.where(F.col("part") >= LEXICON_SHARE), stems, "text", "features") \
        .select("part", "features", "label").checkpoint()
    growing = rest.where(F.col("part") < LEXICON_SHARE + TREES_SHARE)
    rest = rest.where(F.col("part") >= LEXICON_SHARE + TREES_SHARE)
    if min(part.select("label").distinct().count() for part in (growing, rest)) < 2:
        return ToxicityModel({}, None, None, counts["rate"])
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, maxBins=32, seed=1) \
        .fit(growing)
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated") \
        .fit(trees.transform(rest).select("label", vector_to_array("probability")[1].alias("raw")))
    return ToxicityModel(stems, trees, curve, counts["rate"])


def held_out(id_col: str = "doc_id"):
    """A third of all documents, by checksum of the id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic and the verdict, with the third that was held out marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return model.score(docs, score_col="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
