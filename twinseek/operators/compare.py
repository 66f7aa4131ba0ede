"""Comparisons: agreement levels of a pair of records, one integer per compared key.

Level -1 means a value is missing on either side; 0 means no agreement;
higher levels mean closer values. Everything but Jaro-Winkler (and the full
Damerau distance) is a built-in expression. The Jaro-Winkler UDF is only fed
value pairs that are present, differ, and whose JVM-side upper bound can
still reach the lowest threshold of the level scale; every other pair gets
its level without leaving the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinseek.functions.similarity import damerau_col, jaro_winkler_col


@dataclass(frozen=True)
class Comparison:
    """A compared key and the function giving its level from (left, right) columns."""

    column: str
    levels: Callable[[Column, Column], Column]
    top_level: int

    @property
    def gamma(self) -> str:
        return f"gamma_{self.column}"


def _guard(l: Column, r: Column, body: Column) -> Column:
    return F.when(l.isNull() | r.isNull(), F.lit(-1)).otherwise(body).cast("int")


def jaro_winkler_upper_bound(l: Column, r: Column) -> Column:
    """An upper bound of Jaro-Winkler computed in the JVM without Python.

    Every matching character of one string occurs in the other, so the
    matches m are at most the characters of ``l`` found in ``r`` (``l`` minus
    ``translate(l, r, '')``), and likewise the other way. Transpositions only
    lower the score and the prefix bonus is bounded by the common prefix (at
    most 4): jw <= J + p * 0.1 * (1 - J) with J = (m/|l| + m/|r| + 1) / 3.
    The expression has no conditionals, so Spark evaluates each repeated
    part once (common subexpression elimination).
    """
    ll, lr = F.length(l), F.length(r)
    m = F.least(ll - F.length(F.call_function("translate", l, r, F.lit(""))),
                lr - F.length(F.call_function("translate", r, l, F.lit(""))))
    j = (F.coalesce(F.try_divide(m, ll), F.lit(0.0)) + F.coalesce(F.try_divide(m, lr), F.lit(0.0)) + F.lit(1.0)) / 3.0
    prefix = F.lit(0)
    for k in range(1, 5):
        prefix = prefix + ((F.least(ll, lr) >= k) & (F.substring(l, 1, k) == F.substring(r, 1, k))).cast("int")
    boosted = F.greatest(F.signum(j - F.lit(0.7)), F.lit(0.0))
    return j + boosted * prefix * 0.1 * (F.lit(1.0) - j)


def _jw_needed(l: Column, r: Column, low: float | None = None) -> Column:
    """Jaro-Winkler of differing values, or null where it cannot change the level.

    Equal values never reach the kernel; with ``low`` given, neither do
    pairs whose JVM-side upper bound is already below ``low`` (level 0).
    """
    need = l != r
    if low is not None:
        need = need & (jaro_winkler_upper_bound(l, r) >= F.lit(low - 1e-12))
    return jaro_winkler_col(F.when(need, l), F.when(need, r))


def jaro_winkler_levels(high: float, low: float) -> Callable[[Column, Column], Column]:
    """3 equal, 2 jw >= high, 1 jw >= low, 0 otherwise."""
    def levels(l: Column, r: Column) -> Column:
        jw = _jw_needed(l, r, low)
        return _guard(l, r, F.when(l == r, 3).when(jw >= high, 2).when(jw >= low, 1).otherwise(0))
    return levels


def levenshtein_levels(near: int = 2, far: int = 4) -> Callable[[Column, Column], Column]:
    """3 equal, 2 edit distance <= near, 1 <= far, 0 otherwise (bounded built-in Levenshtein)."""
    def levels(l: Column, r: Column) -> Column:
        d = F.levenshtein(l, r, far)
        return _guard(l, r, F.when(l == r, 3).when((d >= 0) & (d <= near), 2).when(d >= 0, 1).otherwise(0))
    return levels


def email_user(c: Column) -> Column:
    """Text before the first @ (all of it without one)."""
    return F.substring_index(c, "@", 1)


def email_levels(l: Column, r: Column) -> Column:
    """4 equal, 3 equal user part, 2 jw of whole >= 0.88, 1 jw of user parts >= 0.88, 0 otherwise."""
    lu, ru = email_user(l), email_user(r)
    jw_whole = _jw_needed(l, r, 0.88)
    jw_user = _jw_needed(F.when((l != r) & (lu != ru), lu), F.when((l != r) & (lu != ru), ru), 0.88)
    return _guard(l, r, F.when(l == r, 4).when(lu == ru, 3).when(jw_whole >= 0.88, 2)
                  .when(jw_user >= 0.88, 1).otherwise(0))


def postcode_levels(l: Column, r: Column) -> Column:
    """2 equal, 1 same first three characters (both at least three long), 0 otherwise."""
    prefix_ok = (F.length(l) >= 3) & (F.length(r) >= 3) & (F.substring(l, 1, 3) == F.substring(r, 1, 3))
    return _guard(l, r, F.when(l == r, 2).when(prefix_ok, 1).otherwise(0))


def within_one_edit(l: Column, r: Column) -> Column:
    """Damerau-Levenshtein distance <= 1, without leaving the JVM.

    One insertion, deletion or substitution is a bounded Levenshtein test;
    one adjacent transposition means equal length and exactly two differing
    positions, next to each other, holding swapped characters.
    """
    lev_ok = F.levenshtein(l, r, 1) >= 0
    diffs = F.filter(F.sequence(F.lit(1), F.greatest(F.length(l), F.lit(1))),
                     lambda i: F.substring(l, i, 1) != F.substring(r, i, 1))
    d0, d1 = F.element_at(diffs, 1), F.element_at(diffs, 2)
    swapped = ((F.length(l) == F.length(r)) & (F.size(diffs) == 2) & (d1 == d0 + 1)
               & (F.substring(l, d0, 1) == F.substring(r, d1, 1)) & (F.substring(l, d1, 1) == F.substring(r, d0, 1)))
    return lev_ok | F.coalesce(swapped, F.lit(False))


def birth_date_levels(l: Column, r: Column) -> Column:
    """5 equal, 4 one edit (with transpositions), 3 within 31 days, 2 within 365, 1 within 3653, 0 otherwise."""
    days = F.abs(F.datediff(F.try_to_date(l, "yyyy-MM-dd"), F.try_to_date(r, "yyyy-MM-dd")))
    return _guard(l, r, F.when(l == r, 5).when(within_one_edit(l, r), 4).when(days <= 31, 3)
                  .when(days <= 365, 2).when(days <= 3653, 1).otherwise(0))


def exact_levels(l: Column, r: Column) -> Column:
    """1 equal, 0 otherwise."""
    return _guard(l, r, F.when(l == r, 1).otherwise(0))


# The comparisons of the person match model, in model order.
PERSON_COMPARISONS = [
    Comparison("first_name_norm", jaro_winkler_levels(0.9, 0.7), 3),
    Comparison("last_name_norm", jaro_winkler_levels(0.9, 0.7), 3),
    Comparison("email_norm", email_levels, 4),
    Comparison("phone_digits", levenshtein_levels(2, 4), 3),
    Comparison("zip_norm", postcode_levels, 2),
    Comparison("date_norm", birth_date_levels, 5),
    Comparison("city_norm", jaro_winkler_levels(0.95, 0.8), 3),
    Comparison("address_norm", jaro_winkler_levels(0.9, 0.7), 3),
    Comparison("state_norm", exact_levels, 1),
]

COMPARISONS_BY_COLUMN = {c.column: c for c in PERSON_COMPARISONS}


def add_gammas(pairs: DataFrame, comparisons: list[Comparison], left: str = "{}_l", right: str = "{}_r") -> DataFrame:
    """Add ``gamma_<column>`` for each comparison from the pair's ``<column>_l`` / ``<column>_r``."""
    return pairs.withColumns({c.gamma: c.levels(F.col(left.format(c.column)), F.col(right.format(c.column)))
                              for c in comparisons})


def damerau_distance(l: Column, r: Column) -> Column:
    """Full unrestricted Damerau-Levenshtein distance (Python kernel)."""
    return damerau_col(l, r)
