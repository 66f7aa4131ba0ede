"""Profiling jobs over persons and accounts: fill rates, distinct ratios, value patterns, roles."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.operators import profile as pf
from twinseek.session import output_dir
from twinseek.sources.tables import read_table

PROFILED_TABLES = ["persons", "accounts"]


def _both(spark: SparkSession, folder: str, fn) -> DataFrame:
    parts = [fn(read_table(spark, folder, t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rate and distinct-value ratio of every column of persons and accounts."""
    return _both(spark, folder, pf.column_profile)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counts of every column, for wide or very large tables."""
    return _both(spark, folder, pf.approx_column_profile)


def column_profile_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fill rate and distinct values of every persons column as the table grows month by month.

    Each month's own profile is stored, and the history is made of those.
    ``store`` names the folder that keeps them from one run to the next: then
    only rows of the last stored month, of later ones and without a month are
    read. Without it every month is profiled.
    """
    path, rows = store or output_dir(spark, "month_profiles"), read_table(spark, folder, "persons")
    try:
        last = spark.read.schema(pf.PROFILE_PARTS).parquet(path).agg(F.max("part")).first()[0]
    except AnalysisException:  # nothing stored yet
        last = None
    if last is not None:
        rows = rows.where(F.col("created_at").isNull() | (F.col("created_at") >= F.lit(f"{last}-01").cast("timestamp_ntz")))
    pf.profile_parts(rows, F.date_format("created_at", "yyyy-MM")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    return pf.running_profile(spark.read.schema(pf.PROFILE_PARTS).parquet(path)).withColumnRenamed("part", "month")


def value_pattern_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows of every text column matching each date, timestamp, phone, address and URL pattern."""
    return _both(spark, folder, pf.value_pattern_shares)


def column_kind_by_values(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every column judged from its values alone."""
    return _both(spark, folder, pf.column_kinds)


def bounded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """About 10,000 rows of persons, chosen by a content hash."""
    return pf.bounded_sample(read_table(spark, folder, "persons"), 10_000)


def infer_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of each column of persons and accounts with the evidence that decided it."""
    return _both(spark, folder, pf.roles_frame)
