"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder), where docs is what its predecessor kept
and folder holds the other tables (labels, benchmark), and returns a DataFrame.
``run`` applies all stages to the documents of a folder, writing the result of
each one to the shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from twinseek.session import output_dir
from twinseek.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose calibrated toxicity is below the threshold."""
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    return model.score(docs, score_col="__toxicity").where(F.col("__toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    marked = decontamination.mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and other secrets masked in their texts."""
    masked = secrets.mask_secrets(docs, secrets.train_character_model(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their packed token ids and token counts."""
    return bpe.add_token_ids(docs, bpe.load_vocabulary(spark)) \
        .withColumn("n_tokens", F.expr("octet_length(token_ids) div 4").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the tokenized documents that are left."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = output_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
