"""Finding and masking secrets in texts: fixed patterns plus a character model.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. A pair of first-order Markov chains over characters adds what no
pattern names: one chain is trained on the values that the patterns found
(random strings), the other on ordinary words and long identifiers of the same
corpus, and a string counts as a secret when it is likelier under the first by a clear
log-likelihood ratio. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.sources.tables import read_table

# Patterns by kind; the group given holds the secret value, of the least length given.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]

# Strings that the character model judges: long runs without spaces, as keys and identifiers are.
STRING = r"[A-Za-z0-9][A-Za-z0-9+/_=-]{15,}"

# What long ordinary names look like: words joined by - or _, perhaps numbered.
IDENTIFIER = r"^[A-Za-z]+([_-][A-Za-z]+)*[0-9]{0,4}$"

# Codes of the characters told apart (ASCII, letters in lower case), and how many of them strings hold.
CODES = 128
SYMBOLS = 41

# Ordinary words, what separates them, and what joins them in identifiers and paths. Words are shorter than the strings judged.
WORD = r"^\p{L}{2,15}$"
GAP = r"[^\p{L}0-9+/_=-]+"
JOINTS = "-_/"

# Shares of the random chain and of the ordinary chain that are a uniform draw of symbols, and the latter's prior weight.
UNIFORM = 0.5
UNIFORM_NAMES = 0.02
PRIOR = 0.5

# Log-likelihood ratio (natural) from which a string counts as random, in all and per pair of characters.
LEAST_RATIO = 12.0
LEAST_MEAN_RATIO = 0.25

MASK = "[SECRET]"


def _located(text: str, pattern: str, kind: str, group: int = 0, least: int = 0) -> str:
    """SQL for the matches of a pattern as structs (start, order, end, kind, value), in code points, end exclusive.

    The pieces between the matches give their positions.
    """
    quoted = "r'" + pattern.replace("'", "\\x27") + "'"
    found = f"regexp_extract_all({text}, {quoted}, 0)"
    value = found if not group else f"regexp_extract_all({text}, {quoted}, {group})"
    at = (f"aggregate(zip_with(slice(split({text}, {quoted}, -1), 1, size({found})), {found}, "
          "(gap, hit) -> struct(char_length(gap) AS gap, char_length(hit) AS hit)), "
          "struct(0 AS at, cast(array() AS array<struct<start:int,end:int>>) AS spans), "
          "(a, x) -> struct(a.at + x.gap + x.hit AS at, "
          "concat(a.spans, array(struct(a.at + x.gap AS start, a.at + x.gap + x.hit AS end))) AS spans), a -> a.spans)")
    spans = (f"filter(zip_with({at}, {value}, (s, v) -> struct(s.start AS start, {KINDS.index(kind)} AS rank, s.end AS end, "
             f"'{kind}' AS kind, v AS value)), s -> char_length(s.value) >= {least})")
    none = "cast(array() AS array<struct<start:int,rank:int,end:int,kind:string,value:string>>)"
    return f"CASE WHEN {text} RLIKE {quoted} THEN {spans} ELSE {none} END"


def find_patterns(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with the spans of all patterns in ``out_col``, by start; none for null or empty texts."""
    text = f"coalesce(`{text_col}`, '')"
    found = ", ".join(_located(text, p, k, g, n) for k, (p, g, n) in PATTERNS.items())
    return docs.withColumn(out_col, F.expr(f"array_sort(concat({found}))"))


def _outside(strings: str, spans: str) -> str:
    return f"filter({strings}, s -> NOT exists({spans}, b -> b.start < s.end AND s.start < b.end))"


def _pairs(string: Column) -> Column:
    """Every two neighbouring characters of a string, as one number."""
    codes = F.transform(F.split(F.lower(string), ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))
    rest = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, rest), F.slice(codes, 2, rest), lambda a, b: a * CODES + b)


def train_character_model(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Log-likelihood ratio of every pair of characters: random strings against ordinary words and identifiers.

    Labels come from the corpus, all of it: values that the patterns find are
    random strings, other long strings made of words are identifiers. These are
    rare, so words count as well, as if they stood in an identifier. Only counts
    per pair of characters reach Spark's driver, at most 2 x 128 x 128 rows.
    Without words to compare with, no string stands out.
    """
    text = f"coalesce(`{text_col}`, '')"
    found = find_patterns(docs.select(text_col), text_col, "base")
    names = f"filter({_outside(_located(text, STRING, 'random'), 'base')}, s -> s.value RLIKE r'{IDENTIFIER}')"
    labelled = found.select(F.explode(F.expr(
        "concat(transform(base, b -> struct(true AS random, b.value AS value)), "
        f"transform({names}, s -> struct(false AS random, s.value AS value)))")))
    words = docs.select(F.explode(F.split(F.lower(text_col), GAP)).alias("word")).where("char_length(word) BETWEEN 2 AND 15") \
        .groupBy("word").count().where(F.col("word").rlike(WORD))
    joined = F.explode(F.array(*[F.concat(F.lit(j), "word", F.lit(j)) for j in JOINTS]))
    counts = labelled.select("col.random", F.explode(_pairs(F.col("col.value"))).alias("pair"), F.lit(1).cast("long").alias("count")) \
        .union(words.select("count", joined.alias("word")).select(F.lit(False), F.explode(_pairs(F.col("word"))), "count")) \
        .groupBy("random", "pair").agg(F.sum("count").alias("n")).collect()
    seen = {True: [0] * CODES ** 2, False: [0] * CODES ** 2}
    for row in counts:
        seen[row["random"]][row["pair"]] = row["n"]
    if not any(seen[False]):
        return [0.0] * CODES ** 2
    ratio = []
    for first in range(0, CODES ** 2, CODES):
        random, names = seen[True][first:first + CODES], seen[False][first:first + CODES]
        n_random, n_names = max(1, sum(random)), sum(names) + PRIOR * SYMBOLS
        row = [math.log((1 - UNIFORM) * r / n_random + UNIFORM / SYMBOLS)
               - math.log((1 - UNIFORM_NAMES) * (n + PRIOR) / n_names + UNIFORM_NAMES / SYMBOLS)
               for r, n in zip(random, names, strict=True)]
        # Anything may follow a joint, such as the numbers of a date.
        ratio += [min(x, 0.0) for x in row] if chr(first // CODES) in JOINTS else row
    return ratio


def find_secrets(docs: DataFrame, model: list[float], text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with all secrets in ``out_col``: structs (start, rank, end, kind, value) by start, then kind.

    Positions count code points, ends are exclusive. Spans of kind ``random``
    come from the character model and never overlap those of the patterns,
    which all stay. Null and empty texts have none. One row out per row in.
    """
    text = f"coalesce(`{text_col}`, '')"
    weights = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    base = find_patterns(docs, text_col, out_col).withColumn(
        "__long_strings", F.expr(_outside(_located(text, STRING, "random"), f"`{out_col}`")))
    likelier = F.filter("__long_strings", lambda s: F.exists(
        F.array(F.aggregate(_pairs(s["value"]), F.lit(0.0), lambda total, pair: total + F.get(weights, pair))),
        lambda total: (total >= LEAST_RATIO) & (total >= LEAST_MEAN_RATIO * F.char_length(s["value"]))))
    return base.withColumn(out_col, F.array_sort(F.concat(out_col, likelier))).drop("__long_strings")


def mask_secrets(docs: DataFrame, model: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts replaced by a mark; rows and columns stay as they are."""
    found = find_secrets(docs, model, text_col, "__secrets")
    masked = F.expr(
        f"aggregate(__secrets, struct(0 AS at, '' AS text), (a, s) -> struct(greatest(a.at, s.end) AS at, "
        f"CASE WHEN s.start < a.at THEN a.text ELSE concat(a.text, substring(`{text_col}`, a.at + 1, s.start - a.at), "
        f"'{MASK}') END AS text), a -> concat(a.text, substring(`{text_col}`, a.at + 1)))")
    return found.withColumn(text_col, F.when(F.size("__secrets") > 0, masked).otherwise(F.col(text_col))) \
        .select(*docs.columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, a digest of their spans, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_character_model(docs))
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.expr(text.format("filter(secrets, s -> s.kind <> 'random')")), 256).alias("base_sha256"),
        F.expr(text.format("secrets")).alias("spans"))
