"""Writing results: Parquet, CSV, managed tables and model files.

All writes go through Spark writers, so they land on whatever shared file
system the cluster uses and are written by the executors in parallel.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("twinseek")

MODEL_SCHEMA = "comparison string, level int, label string, m double, u double"


# Quotes inside texts are doubled and outer spaces stay, as spreadsheets and databases expect.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from the files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def header_names(columns: list[str]) -> list[str]:
    """Column names for a header line: the last part of qualified names; a repeated name gets _dup1, _dup2 and so on."""
    out: list[str] = []
    for name in (c.split(".")[-1] for c in columns):
        new, copy = name, 0
        while new in out:
            copy += 1
            new = f"{name}_dup{copy}"
        out.append(new)
    return out


def write_csv(df: DataFrame, path: str, sort_cols: list[str] | None = None, single: bool = False) -> str:
    """Write CSV with a header line of ``header_names``, ordered by ``sort_cols`` (names of the header).

    By default the rows are range-partitioned on the sort columns and sorted
    within each partition, so part files are written in parallel and read in
    file-name order give the global order. ``single=True`` produces one file
    (one writer task) for consumers that need exactly one.
    """
    df = df.toDF(*header_names(df.columns))
    writer_df = df
    if sort_cols:
        if single:
            writer_df = df.orderBy(*sort_cols).coalesce(1)
        else:
            writer_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    elif single:
        writer_df = df.coalesce(1)
    writer_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def publish_if_absent(df: DataFrame, table: str) -> bool:
    """Create managed table ``table`` from ``df`` unless a table of that name exists.

    Returns True when the table was created; an existing table is left
    unchanged and a warning is logged. The rows are first written under a name
    of their own and get the final one in a single step, so a write that dies
    halfway is never seen as the table and doesn't stand in the way of the next.

    A folder of that name that belongs to no table is left alone; the table
    then keeps its files in another folder, and dropping it leaves them there.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        log.warning("table %s exists; it is left unchanged", table)
        return False
    staged = f"{table}_{uuid.uuid4().hex}"
    df.write.saveAsTable(staged)
    try:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
        return True
    except PySparkException as err:
        if spark.catalog.tableExists(table):
            log.warning("table %s was created meanwhile; it is left unchanged", table)
            return False
        if err.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{staged}_files"
        log.warning("a folder without a table has the name of %s; the table is kept in %s", table, folder)
        spark.table(staged).write.mode("ignore").option("path", folder).saveAsTable(table)
        return True
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staged}")


def save_model(model_df: DataFrame, path: str) -> str:
    """Write a model table as one JSON-lines file, rows in (comparison, level) order.

    The model is a fixed-size table, so one writer task is enough; doubles
    are written in Java's round-trip form and read back bit for bit.
    """
    cols = ["comparison", "level", "label", "m", "u"]
    present = [c for c in cols if c in model_df.columns]
    model_df.select(*present).orderBy("comparison", "level").coalesce(1).write.mode("overwrite").json(path)
    return path


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a model written by ``save_model`` with its declared schema."""
    return spark.read.schema(MODEL_SCHEMA).json(path)
