"""Column expressions that turn raw values into comparable keys.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

import unicodedata
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it (ASCII space and controls,
# the separator controls 0x1C-0x1F, NEL, no-break space and the Unicode
# space separators), as a Java regex class.
WS = r"[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# The same characters as a text, for functions that take a list of them.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _accent_map() -> tuple[str, str]:
    """Map every code point with a one-letter canonical decomposition to that letter.

    Derived at import time from the Unicode database: NFD of the character
    with its combining marks dropped. Characters whose decomposition keeps
    more than one letter (Hangul syllables) are left as they are.
    """
    src, dst = [], []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_map()


def blank_to_null(c: Column) -> Column:
    """Null for the empty string; the value is worked out once."""
    return F.nullif(c, F.lit(""))


def trim_ws(c: Column) -> Column:
    """Strip white space (including Unicode spaces) at both ends."""
    return F.btrim(c, F.lit(WS_CHARS))


def fold_accents(c: Column) -> Column:
    """Canonical decomposition with the combining marks removed.

    Composed letters are mapped to their base letter by ``translate``;
    combining marks (decomposed spellings) are then deleted. Letters without
    a canonical decomposition (ø, ß, ł, ...) pass unchanged.
    """
    return F.regexp_replace(F.translate(c, _ACCENT_SRC, _ACCENT_DST), r"\p{M}+", "")


def norm_text(c: Column) -> Column:
    """Accent-free, trimmed, lower-cased text; null when empty."""
    return blank_to_null(F.lower(trim_ws(fold_accents(c))))


def first_word(c: Column) -> Column:
    """Text of trim(c) before its first space; null when blank."""
    t = blank_to_null(trim_ws(c))
    return F.when(t.isNotNull(), F.substring_index(t, " ", 1))


def after_first_word(c: Column) -> Column:
    """Text of trim(c) after its first space, trimmed; null when none or empty."""
    t = blank_to_null(trim_ws(c))
    pos = F.instr(t, " ")
    return F.when(pos > 0, blank_to_null(trim_ws(t.substr(pos + 1, F.lit(1 << 30)))))


def email_norm(c: Column) -> Column:
    """E-mail trimmed and lower-cased (accents kept); null when empty."""
    return blank_to_null(F.lower(trim_ws(c)))


def digits(c: Column) -> Column:
    """The ASCII digits of a value, in order; null when there are none."""
    return blank_to_null(F.regexp_replace(c, "[^0-9]", ""))


def last_chars(c: Column, n: int) -> Column:
    """The last ``n`` characters (all of a shorter value)."""
    return F.when(F.length(c) > n, F.substring(c, -n, n)).otherwise(c)


def zip_norm(c: Column) -> Column:
    """Zip upper-cased with all white space removed; null when empty."""
    return blank_to_null(F.translate(F.upper(c), WS_CHARS, ""))


def postcode_prefix(c: Column, n: int = 3) -> Column:
    """First ``n`` characters of a normalised zip, null when shorter."""
    return F.when(F.length(c) >= n, F.substring(c, 1, n))


def address_norm(c: Column) -> Column:
    """Address without , . ; #, trimmed, lower-cased; null when empty."""
    return blank_to_null(F.lower(trim_ws(F.translate(c, ",.;#", ""))))


# Street suffixes that end the street name in a normalised address.
STREET_SUFFIXES = ["st", "ave", "rd", "blvd", "ln", "dr", "ct", "cir", "pl", "way"]
STREET_PATTERN = r"^[0-9]+\s+([a-z\s]+)(" + "|".join(STREET_SUFFIXES) + ")"


def address_street(norm: Column) -> Column:
    """Street name between house number and suffix of a normalised address."""
    grp = F.regexp_extract(norm, STREET_PATTERN, 1)
    return F.when(norm.rlike(STREET_PATTERN), blank_to_null(trim_ws(grp)))


def url_domain(c: Column) -> Column:
    """Host after the scheme, one leading ``www.`` removed, up to the first slash."""
    pattern = r"https?://(?:www\.)?([^/]+)"
    v = F.lower(c)
    return F.when(v.rlike(pattern), F.regexp_extract(v, pattern, 1))


def url_subdomain(c: Column) -> Column:
    """First two dot-separated labels of the URL host."""
    pattern = r"https?://(?:www\.)?([a-z0-9-]+\.[a-z0-9-]+)"
    v = F.lower(c)
    return F.when(v.rlike(pattern), F.regexp_extract(v, pattern, 1))


def fixed_decimals(c: Column, places: int) -> Column:
    """Number with thousands separators and exactly ``places`` decimals.

    Rounds the exact double half-to-even; a value that rounds to zero has no
    minus sign.
    """
    text = F.format_number(c, places)
    return F.when(c.isNotNull(), F.regexp_replace(text, r"^-(0\.0+)$", "$1"))


def sha256_text(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(c.cast("string"), 256)


# Birth-date layouts, tried in this order; the first that reads the whole
# text as a real calendar date wins.
DATE_LAYOUTS = ["yyyy-MM-dd", "dd/MM/yyyy", "MM-dd-yyyy", "dd-MM-yy", "yyyy/MM/dd", "MM/dd/yy", "yyyyMMdd", "ddMMyyyy"]

# Timestamp layouts, tried in this order.
TIMESTAMP_LAYOUTS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "dd/MM/yyyy HH:mm:ss", "MM-dd-yyyy HH:mm:ss",
                     "yyyyMMdd HHmmss", "yyyy-MM-dd'T'HH:mm:ss"]

# Two-digit years up to this one are read as 20yy, later ones as 19yy.
TWO_DIGIT_YEAR_PIVOT = 2026


def _layout_regex(layout: str) -> tuple[str, list[str]]:
    """Regex with one group per letter run, and the letter of each group."""
    out, fields, i = [], [], 0
    body = layout.replace("'T'", "T")
    while i < len(body):
        ch = body[i]
        if ch in "yMdHms":
            j = i
            while j < len(body) and body[j] == ch:
                j += 1
            out.append(f"([0-9]{{{j - i}}})")
            fields.append(ch * (j - i))
            i = j
        else:
            out.append("\\" + ch if ch in ".^$*+?()[]{}|\\/" else ch)
            i += 1
    return "^" + "".join(out) + "$", fields


def _read_layout(v: Column, layout: str, with_time: bool) -> Column:
    """The value as a date (or timestamp) when it reads in ``layout`` exactly, else null.

    A regex first demands exactly as many digits as the layout's letter runs
    and the literal separators; the strict built-in parser then rejects
    impossible dates and times. A two-digit year above the pivot moves back
    a century (leap days survive: both years are then leap years or not).
    """
    regex, fields = _layout_regex(layout)
    parsed = F.try_to_timestamp(v, F.lit(layout)) if with_time else F.try_to_date(v, layout)
    if "yy" in fields:
        year = F.year(parsed)
        shifted = F.add_months(parsed, -1200) if not with_time else parsed - F.expr("INTERVAL 100 YEARS")
        parsed = F.when(year > TWO_DIGIT_YEAR_PIVOT, shifted).otherwise(parsed)
    return F.when(v.rlike(regex), parsed)


def parse_date(c: Column, layouts: list[str] | None = None) -> Column:
    """The trimmed value read with the first layout that gives a real date; null when none does."""
    v = trim_ws(c)
    return F.coalesce(*[_read_layout(v, lay, False) for lay in (layouts or DATE_LAYOUTS)])


def date_norm(c: Column, layouts: list[str] | None = None) -> Column:
    """Date text ``yyyy-MM-dd`` from the first layout that reads the trimmed value."""
    d = parse_date(c, layouts)
    return F.when(F.year(d) >= 1, F.date_format(d, "yyyy-MM-dd"))


def parse_timestamp(c: Column, layouts: list[str] | None = None) -> Column:
    """The trimmed value read with the first layout that gives a real date and time."""
    v = trim_ws(c)
    ts = F.coalesce(*[_read_layout(v, lay, True) for lay in (layouts or TIMESTAMP_LAYOUTS)])
    return F.when(F.year(ts) >= 1, ts)


def timestamp_norm(c: Column, layouts: list[str] | None = None) -> Column:
    """Timestamp text ``yyyy-MM-dd HH:mm:ss`` from the first layout that reads the trimmed value."""
    return F.date_format(parse_timestamp(c, layouts), "yyyy-MM-dd HH:mm:ss")


def layout_matches(c: Column, layout: str) -> Column:
    """Whether the untrimmed value reads in one date or timestamp layout."""
    with_time = any(ch in layout for ch in "Hms")
    parsed = _read_layout(c, layout, with_time)
    return parsed.isNotNull() & (F.year(parsed) >= 1)
