"""Derived matching keys: the enhanced table that blocking and scoring read.

Every key is a projection of one record, so the whole enhancement is one
narrow stage after the scan (no shuffle). Only the phonetic codes leave the
JVM, through one Arrow UDF per name column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinseek.functions import text as tx
from twinseek.functions.phonetic import metaphone


def name_parts(full_name: Column) -> tuple[Column, Column]:
    """(first, last) parts of a full name split at its first space."""
    return tx.first_word(full_name), tx.after_first_word(full_name)


def split_full_name(df: DataFrame, full_name: str = "full_name") -> DataFrame:
    """Add first_name_derived / last_name_derived from the full name, text kept as it is."""
    first, last = name_parts(F.col(full_name))
    return df.withColumn("first_name_derived", first).withColumn("last_name_derived", last)


def name_keys(first: Column, last: Column, full: Column) -> tuple[Column, Column]:
    """Normalised first and last name, each falling back to its part of the full name."""
    f_part, l_part = name_parts(full)
    return (F.coalesce(tx.norm_text(first), tx.norm_text(f_part)),
            F.coalesce(tx.norm_text(last), tx.norm_text(l_part)))


def with_name_keys(df: DataFrame) -> DataFrame:
    first, last = name_keys(F.col("first_name"), F.col("last_name"), F.col("full_name"))
    return df.withColumn("first_name_norm", first).withColumn("last_name_norm", last)


def with_phonetic_keys(df: DataFrame) -> DataFrame:
    """Primary and alternate Double Metaphone codes of the normalised names."""
    out = df
    for side in ("first", "last"):
        codes = metaphone(F.col(f"{side}_name_norm"))
        out = (out.withColumn(f"_{side}_codes", codes)
               .withColumn(f"{side}_name_metaphone", F.col(f"_{side}_codes.primary"))
               .withColumn(f"{side}_name_metaphone_alt", F.col(f"_{side}_codes.alternate"))
               .drop(f"_{side}_codes"))
    return out


def with_contact_keys(df: DataFrame) -> DataFrame:
    phone = tx.digits(F.col("phone"))
    return (df.withColumn("email_norm", tx.email_norm(F.col("email")))
            .withColumn("phone_digits", phone)
            .withColumn("phone_last7", tx.last_chars(phone, 7))
            .withColumn("zip_norm", tx.zip_norm(F.col("zip"))))


def with_address_keys(df: DataFrame) -> DataFrame:
    addr = tx.address_norm(F.col("address"))
    return (df.withColumn("address_norm", addr)
            .withColumn("address_street", tx.address_street(addr))
            .withColumn("city_norm", tx.norm_text(F.col("city")))
            .withColumn("state_norm", tx.norm_text(F.col("state"))))


def with_date_key(df: DataFrame) -> DataFrame:
    return df.withColumn("date_norm", tx.date_norm(F.col("dob")))


def with_url_keys(df: DataFrame, column: str = "website") -> DataFrame:
    return (df.withColumn("url_domain", tx.url_domain(F.col(column)))
            .withColumn("url_subdomain", tx.url_subdomain(F.col(column))))


def with_geo_keys(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    return (df.withColumn("geo_lat_norm", tx.fixed_decimals(F.col(lat), 6))
            .withColumn("geo_lon_norm", tx.fixed_decimals(F.col(lon), 6))
            .withColumn("geo_lat_rounded", tx.fixed_decimals(F.col(lat), 2))
            .withColumn("geo_lon_rounded", tx.fixed_decimals(F.col(lon), 2)))


def with_id_keys(df: DataFrame, column: str = "customer_id") -> DataFrame:
    c = F.col(column)
    return (df.withColumn(f"{column}_hash", F.when(c.isNotNull(), tx.sha256_text(c)))
            .withColumn(f"{column}_mod_1000", F.pmod(c, F.lit(1000)).cast("int")))


def with_text_keys(df: DataFrame) -> DataFrame:
    return (df.withColumn("first_name_first_char", F.substring(F.col("first_name_norm"), 1, 1))
            .withColumn("notes_hash", F.when(F.col("notes").isNotNull(), F.sha2(F.col("notes"), 256))))


ENHANCED_KEYS = [
    "first_name_norm", "last_name_norm", "first_name_metaphone", "first_name_metaphone_alt",
    "last_name_metaphone", "last_name_metaphone_alt", "email_norm", "phone_digits", "phone_last7", "zip_norm",
    "address_norm", "address_street", "city_norm", "state_norm", "date_norm", "url_domain", "url_subdomain",
    "geo_lat_norm", "geo_lon_norm", "geo_lat_rounded", "geo_lon_rounded", "customer_id_hash",
    "customer_id_mod_1000", "first_name_first_char",
]

# Keys that cost no Python: everything but the phonetic codes.
MATCH_KEYS = ["first_name_norm", "last_name_norm", "email_norm", "phone_digits", "zip_norm", "date_norm",
              "city_norm", "address_norm", "state_norm"]


def match_keys(df: DataFrame) -> DataFrame:
    """The keys the blocking rules and comparisons of the match model read (all JVM-side)."""
    first, last = name_keys(F.col("first_name"), F.col("last_name"), F.col("full_name"))
    return (df.withColumn("first_name_norm", first).withColumn("last_name_norm", last)
            .withColumn("email_norm", tx.email_norm(F.col("email")))
            .withColumn("phone_digits", tx.digits(F.col("phone")))
            .withColumn("zip_norm", tx.zip_norm(F.col("zip")))
            .withColumn("date_norm", tx.date_norm(F.col("dob")))
            .withColumn("city_norm", tx.norm_text(F.col("city")))
            .withColumn("address_norm", tx.address_norm(F.col("address")))
            .withColumn("state_norm", tx.norm_text(F.col("state"))))


def enhance_persons(records: DataFrame) -> DataFrame:
    """All person columns plus every derived matching key."""
    base = records.columns
    out = with_name_keys(records)
    out = with_phonetic_keys(out)
    out = with_contact_keys(out)
    out = with_address_keys(out)
    out = with_date_key(out)
    out = with_url_keys(out)
    out = with_geo_keys(out)
    out = with_id_keys(out)
    out = out.withColumn("first_name_first_char", F.substring(F.col("first_name_norm"), 1, 1))
    return out.select(*base, *ENHANCED_KEYS)
