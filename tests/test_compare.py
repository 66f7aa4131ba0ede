"""Comparison levels against a plain-Python computation on made-up pairs, odd values included."""

from __future__ import annotations

import datetime
import random

from twinseek.functions.similarity import damerau_levenshtein, jaro_winkler
from twinseek.operators import compare as cmp


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _jw_levels(high, low):
    def f(a, b):
        if a == b:
            return 3
        j = jaro_winkler(a, b)
        return 2 if j >= high else 1 if j >= low else 0
    return f


def _email(a, b):
    if a == b:
        return 4
    ua, ub = a.split("@")[0], b.split("@")[0]
    if ua == ub:
        return 3
    if jaro_winkler(a, b) >= 0.88:
        return 2
    return 1 if jaro_winkler(ua, ub) >= 0.88 else 0


def _phone(a, b):
    if a == b:
        return 3
    d = _lev(a, b)
    return 2 if d <= 2 else 1 if d <= 4 else 0


def _zip(a, b):
    if a == b:
        return 2
    return 1 if len(a) >= 3 and len(b) >= 3 and a[:3] == b[:3] else 0


def _dob(a, b):
    if a == b:
        return 5
    if damerau_levenshtein(a, b) <= 1:
        return 4
    d = abs((datetime.date.fromisoformat(a) - datetime.date.fromisoformat(b)).days)
    return 3 if d <= 31 else 2 if d <= 365 else 1 if d <= 3653 else 0


def test_levels_equal_python(spark):
    random.seed(21)
    # Made-up values: names with accents and one-letter names, e-mails with and without @, phones, zips, dates.
    names = ["anna", "anne", "ana", "hannah", "jose", "josé", "martha", "marhta", "a", "zoë", "o'neil", "oneil", ""]
    emails = ["a.b@x.test", "a.b@y.test", "ab@x.test", "none@example.invalid", "noat", "a.c@x.test", "x@x"]
    phones = ["5551234567", "5551234576", "555123", "15551234567", "9", "0000000000"]
    zips = ["12345", "12345-6789", "12399", "12", "ABC12"]
    dates = ["1990-01-02", "1990-01-20", "1990-02-01", "1991-01-02", "1999-12-31", "1990-10-02", "2001-01-02"]
    rows = []
    for _ in range(400):
        def pick(values):
            return None if random.random() < 0.1 else random.choice(values)
        rows.append((pick(names), pick(names), pick(emails), pick(emails), pick(phones), pick(phones),
                     pick(zips), pick(zips), pick(dates), pick(dates)))
    df = spark.createDataFrame(rows, "n_l string, n_r string, e_l string, e_r string, p_l string, p_r string, "
                                     "z_l string, z_r string, d_l string, d_r string")
    comps = [cmp.Comparison("n", cmp.jaro_winkler_levels(0.9, 0.7), 3), cmp.Comparison("e", cmp.email_levels, 4),
             cmp.Comparison("p", cmp.levenshtein_levels(2, 4), 3), cmp.Comparison("z", cmp.postcode_levels, 2),
             cmp.Comparison("d", cmp.birth_date_levels, 5)]
    got = cmp.add_gammas(df, comps).collect()
    fns = {"n": _jw_levels(0.9, 0.7), "e": _email, "p": _phone, "z": _zip, "d": _dob}
    for r in got:
        for c, f in fns.items():
            a, b = r[f"{c}_l"], r[f"{c}_r"]
            want = -1 if a is None or b is None else f(a, b)
            assert r[f"gamma_{c}"] == want, (c, a, b)
