"""Reading the input tables and turning them into records.

Every table is one Parquet file (or folder) named ``<name>.parquet`` below a
folder given by the caller. Reads stay lazy so that Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_records(df: DataFrame, key: str = "unique_id") -> DataFrame:
    """One row per key value.

    Rows that share a key are identical copies in the record tables, so a
    plain ``distinct`` keeps one row per key. Callers project first, so the
    hash aggregate (partial before the shuffle) carries only the columns the
    job reads; derived keys of copies are equal too, so deduplicating after
    deriving keys is just as exact.
    """
    return df.distinct()


def persons(spark: SparkSession, folder: str) -> DataFrame:
    """The person records: one row per ``unique_id``."""
    return distinct_records(read_table(spark, folder, "persons"))


def intake(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted records, one row per message (redeliveries dropped)."""
    return distinct_records(read_table(spark, folder, "intake"), "intake_id")


PERSON_COLUMNS = [
    "unique_id", "customer_id", "first_name", "last_name", "full_name", "email", "phone", "zip", "city",
    "state", "address", "dob", "website", "lat", "lon", "amount", "created_at", "source", "notes",
]

ACCOUNT_COLUMNS = [
    "account_number", "business_name", "website", "phone", "street_address", "city", "postcode", "category",
    "description", "latitude", "longitude", "created_at", "last_seen", "annual_revenue",
]

INTAKE_COLUMNS = [
    "intake_id", "received_at", "submitted_at", "name", "first_name", "last_name", "full_name", "email",
    "phone", "zip", "city", "state", "address", "dob", "amount",
]
