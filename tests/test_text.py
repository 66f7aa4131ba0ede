"""Key normalisation on small made-up values, including odd ones."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from twinseek.functions import text as tx


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_birth_dates(spark):
    values = ["1994-03-05", "05/03/1994", "03-05-1994", "05-03-94", "1994/03/05", "03/05/94", "19940305",
              "05031994", " 25/12/1994 ", "31/02/1990", "00/00/0000", "unknown", "", None, "05-03-27", "29-02-96"]
    got = _one(spark, values, tx.date_norm)
    assert got == ["1994-03-05"] * 8 + ["1994-12-25", None, None, None, None, None, "1927-03-05", "1996-02-29"]


def test_timestamps(spark):
    values = ["2020-01-02 03:04:05", "2020-01-02 03:04", "02/01/2020 03:04:05", "01-02-2020 03:04:05",
              "20200102 030405", "2020-01-02T03:04:05", "never", "2020-01-02 24:00:00"]
    got = _one(spark, values, tx.timestamp_norm)
    assert got == ["2020-01-02 03:04:05", "2020-01-02 03:04:00"] + ["2020-01-02 03:04:05"] * 4 + [None, None]


def test_norm_text_composed_and_decomposed(spark):
    composed = "Zoë Müller"
    decomposed = unicodedata.normalize("NFD", composed)
    got = _one(spark, [composed, decomposed, "  ÉCOLE\t", "Øre ß", "   ", None], tx.norm_text)
    assert got == ["zoe muller", "zoe muller", "ecole", "øre ß", None, None]


def test_contacts(spark):
    assert _one(spark, ["(555) 123-4567", "+1 555.123.4567", "n/a", None], tx.digits) == \
        ["5551234567", "15551234567", None, None]
    assert _one(spark, [" 12345-6789", "ab 1 2", "  "], tx.zip_norm) == ["12345-6789", "AB12", None]
    assert _one(spark, ["  Info@Example.COM ", ""], tx.email_norm) == ["info@example.com", None]


def test_address_street(spark):
    df = spark.createDataFrame([("12 Main St.",), ("7 elm drive",), ("Main St",), ("9 Oak Way, Apt 3",)], "v string")
    got = [r[0] for r in df.select(tx.address_street(tx.address_norm(F.col("v")))).collect()]
    assert got == ["main", "elm", None, "oak"]


def test_fixed_decimals(spark):
    df = spark.createDataFrame([(-0.001,), (1234.5675,), (None,), (0.0,)], "x double")
    got = [tuple(r) for r in df.select(tx.fixed_decimals(F.col("x"), 2), tx.fixed_decimals(F.col("x"), 6)).collect()]
    assert got == [("0.00", "-0.001000"), ("1,234.57", "1,234.567500"), (None, None), ("0.00", "0.000000")]


def test_url_keys(spark):
    values = ["HTTPS://www.Shop.Example.com/a?b", "http://x.y", "www.nothing.com", None]
    assert _one(spark, values, tx.url_domain) == ["shop.example.com", "x.y", None, None]
    assert _one(spark, values, tx.url_subdomain) == ["shop.example", "x.y", None, None]


def test_white_space_is_trimmed_at_both_ends_only(spark):
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    assert _one(spark, [f"{s}{s}a{s}b{s}" for s in spaces], tx.trim_ws) == [f"a{s}b" for s in spaces]
    assert _one(spark, [f"{s}1{s}b{s}" for s in spaces], tx.zip_norm) == ["1B"] * len(spaces)


def test_a_key_is_worked_out_once(spark):
    keys = spark.createDataFrame([("Zoë",)], "v string").select(tx.norm_text(F.col("v")).alias("key"))
    assert keys._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 1
