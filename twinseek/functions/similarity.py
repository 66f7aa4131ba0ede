"""String similarity kernels and their Arrow UDFs.

Spark has Levenshtein built in; Jaro, Jaro-Winkler and the unrestricted
Damerau-Levenshtein distance are not, so they run as pandas UDFs over Arrow
batches. Each batch scores every distinct value pair once (names repeat
heavily across candidate pairs): Jaro-Winkler with a numpy kernel over the
whole batch, Jaro pair by pair with a worker-wide cache, Damerau-Levenshtein
pair by pair with nothing kept between batches.

Callers pass null for pairs that need no score (equal values, missing
values), which the UDFs skip without running the kernel.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinseek.session import ship_package


@lru_cache(maxsize=500_000)
def jaro(s: str, t: str) -> float:
    """Jaro similarity (Jaro 1989) over Unicode characters.

    Matching window floor(max length / 2) - 1; transpositions are half the
    matched characters out of order, rounded down.
    """
    if s == t:
        return 1.0
    ls, lt = len(s), len(t)
    if ls == 0 or lt == 0:
        return 0.0
    window = max(0, max(ls, lt) // 2 - 1)
    t_used = [False] * lt
    s_match = []
    for i, ch in enumerate(s):
        lo, hi = max(0, i - window), min(lt, i + window + 1)
        for j in range(lo, hi):
            if not t_used[j] and t[j] == ch:
                t_used[j] = True
                s_match.append(ch)
                break
    m = len(s_match)
    if m == 0:
        return 0.0
    t_match = [t[j] for j in range(lt) if t_used[j]]
    half = sum(1 for a, b in zip(s_match, t_match) if a != b) / 2
    return (m / ls + m / lt + (m - half) / m) / 3.0


def jaro_winkler(s: str, t: str, prefix_scale: float = 0.1, max_prefix: int = 4, boost_above: float = 0.7) -> float:
    """Jaro-Winkler similarity (Winkler 1990): prefix bonus only when Jaro exceeds ``boost_above``."""
    j = jaro(s, t)
    if j <= boost_above:
        return j
    prefix = 0
    for a, b in zip(s[:max_prefix], t[:max_prefix]):
        if a != b:
            break
        prefix += 1
    return j + prefix * prefix_scale * (1.0 - j)


def damerau_levenshtein(a: str, b: str) -> int:
    """Unrestricted Damerau-Levenshtein distance (Lowrance-Wagner): edits after a transposition allowed."""
    la, lb = len(a), len(b)
    big = la + lb
    d = [[0] * (lb + 2) for _ in range(la + 2)]
    d[0][0] = big
    for i in range(la + 1):
        d[i + 1][0] = big
        d[i + 1][1] = i
    for j in range(lb + 1):
        d[0][j + 1] = big
        d[1][j + 1] = j
    last_row: dict[str, int] = {}
    for i in range(1, la + 1):
        last_col = 0
        for j in range(1, lb + 1):
            i1 = last_row.get(b[j - 1], 0)
            j1 = last_col
            cost = 1
            if a[i - 1] == b[j - 1]:
                cost = 0
                last_col = j
            d[i + 1][j + 1] = min(d[i][j] + cost, d[i + 1][j] + 1, d[i][j + 1] + 1,
                                  d[i1][j1] + (i - i1 - 1) + 1 + (j - j1 - 1))
        last_row[a[i - 1]] = i
    return d[la + 1][lb + 1]


# Strings longer than this go to the scalar kernel; the positions of shorter ones fit the bits of a number.
BATCH_MAX_LEN = 64
# Pairs that are scored at a time.
BATCH_PAIRS = 1 << 14

_BELOW = np.array([(1 << k) - 1 for k in range(BATCH_MAX_LEN + 1)], np.uint64)


def _codes(strings: list[str], lengths: np.ndarray, filler: int) -> np.ndarray:
    """Code points by position (rows) and string (columns); ``filler`` stands behind the end."""
    out = np.full((max(int(lengths.max(initial=0)), 1), len(strings)), filler, np.uint32)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[place, np.repeat(np.arange(len(strings)), lengths)] = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return out


def _lowest(bits: np.ndarray) -> np.ndarray:
    return bits & (~bits + np.uint64(1))


def _jw_chunk(a: list[str], b: list[str], la: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """Jaro-Winkler of aligned string lists, vectorised over the pairs (same rules as ``jaro_winkler``)."""
    A, B = _codes(a, la, 0xFFFFFFFF), _codes(b, lb, 0xFFFFFFFE)
    window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    widest = int(window.max(initial=0))
    # The matched positions of either side, as bits.
    matched_a, matched_b = np.zeros(len(a), np.uint64), np.zeros(len(a), np.uint64)
    for i in range(len(A)):
        free = np.zeros(len(a), np.uint64)
        for j in range(max(0, i - widest), min(len(B), i + widest + 1)):
            free |= (A[i] == B[j]).astype(np.uint64) << np.uint64(j)
        free &= _BELOW[np.minimum(i + window + 1, BATCH_MAX_LEN)] & ~_BELOW[np.maximum(i - window, 0)] & ~matched_b
        matched_b |= _lowest(free)
        matched_a |= (free != 0).astype(np.uint64) << np.uint64(i)
    m = np.bitwise_count(matched_b).astype(np.int64)
    # Matched characters in order on both sides, compared one by one.
    unequal, pairs = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(int(m.max(initial=0))):
        low_a, low_b = _lowest(matched_a), _lowest(matched_b)
        at_a, at_b = (np.minimum(np.bitwise_count(low - np.uint64(1)), len(side) - 1) for low, side in ((low_a, A), (low_b, B)))
        unequal += (k < m) & (A[at_a, pairs] != B[at_b, pairs])
        matched_a ^= low_a
        matched_b ^= low_b
    half = unequal / 2
    jaro = np.where(m > 0, (m / np.maximum(la, 1) + m / np.maximum(lb, 1) + (m - half) / np.maximum(m, 1)) / 3.0, 0.0)
    k = min(4, len(A), len(B))
    prefix = np.cumprod(A[:k] == B[:k], axis=0).sum(axis=0)
    jw = np.where(jaro > 0.7, jaro + prefix * 0.1 * (1.0 - jaro), jaro)
    return np.where((la == 0) & (lb == 0), 1.0, jw)


def jaro_winkler_many(a: list[str], b: list[str]) -> np.ndarray:
    """Jaro-Winkler of many pairs: short strings in vectorised chunks, long ones by the scalar kernel."""
    out = np.zeros(len(a), dtype=np.float64)
    la, lb = (np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b))
    longest = np.maximum(la, lb)
    for k in np.flatnonzero(longest > BATCH_MAX_LEN):
        out[k] = jaro_winkler(a[k], b[k])
    # Pairs of like length share a chunk, so that little of it is filler.
    order = np.argsort(longest, kind="stable")[:np.count_nonzero(longest <= BATCH_MAX_LEN)]
    for at in range(0, len(order), BATCH_PAIRS):
        chunk = order[at:at + BATCH_PAIRS]
        out[chunk] = _jw_chunk([a[k] for k in chunk], [b[k] for k in chunk], la[chunk], lb[chunk])
    return out


def _pairwise(left: pd.Series, right: pd.Series, fn, dtype: str) -> pd.Series:
    out = [None] * len(left)
    seen: dict[tuple[str, str], object] = {}
    for idx, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        if a is None or b is None:
            continue
        key = (a, b)
        val = seen.get(key)
        if val is None:
            val = fn(a, b)
            seen[key] = val
        out[idx] = val
    return pd.Series(out, index=left.index, dtype=dtype)


@F.pandas_udf(T.DoubleType())
def _jaro_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    return _pairwise(left, right, jaro, "float64")


@F.pandas_udf(T.DoubleType())
def _jaro_winkler_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    present = (left.notna() & right.notna()).to_numpy()
    out = np.full(len(left), np.nan)
    if present.any():
        pairs = pd.DataFrame({"a": left[present].to_numpy(), "b": right[present].to_numpy()})
        uniq = pairs.drop_duplicates()
        scores = jaro_winkler_many(uniq["a"].tolist(), uniq["b"].tolist())
        scored = uniq.assign(s=scores)
        out[present] = pairs.merge(scored, on=["a", "b"], how="left")["s"].to_numpy()
    return pd.Series(out, index=left.index, dtype="float64")


@F.pandas_udf(T.IntegerType())
def _damerau_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    return _pairwise(left, right, damerau_levenshtein, "Int32")


def jaro_col(left: Column, right: Column) -> Column:
    """Jaro similarity of two string columns (null when either is null)."""
    ship_package()
    return _jaro_udf(left, right)


def jaro_winkler_col(left: Column, right: Column) -> Column:
    """Jaro-Winkler similarity of two string columns (null when either is null)."""
    ship_package()
    return _jaro_winkler_udf(left, right)


def damerau_col(left: Column, right: Column) -> Column:
    """Unrestricted Damerau-Levenshtein distance of two string columns."""
    ship_package()
    return _damerau_udf(left, right)
