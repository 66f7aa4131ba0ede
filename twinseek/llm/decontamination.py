"""Finding benchmark passages in training documents by winnowed fingerprints.

A text's fingerprints are hashes of word k-grams, of which only the smallest
in each sliding window is kept. Two texts that share a long enough run of
words share a whole window, hence its smallest hash, so no shared passage is
missed although few hashes are stored. Documents that share a fingerprint with
the benchmark are then compared word by word, and the hits extended to
everything that a benchmark window covers. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import checkpoint_dir
from twinseek.sources.tables import read_table

# Everything in ASCII that is neither a digit nor a letter parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words of a passage that counts as taken from the benchmark, and of a fingerprint's k-gram.
PASSAGE = 13
GRAM = 5

# A document is contaminated when at least one of so many words is hit.
ONE_WORD_IN = 20

# Most rows of a table of keys that is sent to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _grams(tokens: str, n: int, of: str) -> str:
    """SQL for an expression over every run ``g`` of n words."""
    return (f"CASE WHEN size({tokens}) >= {n} THEN transform(sequence(1, size({tokens}) - {n - 1}), "
            f"i -> {of.format(g=f'slice({tokens}, i, {n})')}) END")


def fingerprints(tokens: str, passage: int) -> Column:
    """Winnowed hashes of an array of words: equal runs of ``passage`` words share at least one."""
    gram = min(GRAM, passage)
    hashes = _grams(tokens, gram, f"xxhash64({passage}, {{g}})")
    if passage == gram:
        return F.array_distinct(F.expr(hashes))
    span = passage - gram + 1
    return F.array_distinct(F.expr(
        f"CASE WHEN size({tokens}) >= {passage} THEN transform(array({hashes}), h -> transform("
        f"sequence(1, size(h) - {span - 1}), i -> array_min(slice(h, i, {span}))))[0] END"))


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """What each document text shares with the benchmark, one row per different text that shares anything.

    A window is a run of 13 words of an item; a shorter item is one window of
    its own, and one without words has none. Returns ``text_key`` (see
    ``text_key``), ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (ids of the items with occurring windows, as sorted strings).
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("w")) \
        .where(F.size("w") > 0).withColumn("n", F.least(F.size("w"), F.lit(PASSAGE)))
    lengths = sorted(row["n"] for row in items.select("n").distinct().collect())  # 13 values at most
    texts = docs.select(text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    hits = None
    for n in lengths:
        own = items.where(F.col("n") == n)
        prints = _small(own.select(F.explode(fingerprints("w", n)).alias("print")).distinct().checkpoint())
        keys = _small(texts.select("text_key", words(F.col("text")).alias("w"))
                      .select("text_key", F.explode(fingerprints("w", n)).alias("print"))
                      .join(prints, "print", "left_semi").select("text_key").distinct().checkpoint())
        windows = own.select("item", F.explode(F.expr(_grams("w", n, "array_join({g}, ' ')"))).alias("window"))
        windows = _small(windows.groupBy("window").agg(F.collect_set("item").alias("items")).checkpoint())
        found = texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]) \
            .select("text_key", words(F.col("text")).alias("w")) \
            .select("text_key", F.posexplode(F.expr(_grams("w", n, "array_join({g}, ' ')"))).alias("at", "window")) \
            .join(windows, "window").select("text_key", "at", F.lit(n).alias("n"), "items")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return texts.where("false").select("text_key", F.lit(0).alias("n_hit"), F.array(F.lit("")).alias("items"))
    covered = ("aggregate(array_sort(collect_list(struct(at, n))), struct(0 AS end, 0 AS hit), (a, x) -> "
               "struct(greatest(a.end, x.at + x.n) AS end, "
               "a.hit + greatest(0, x.at + x.n - greatest(a.end, x.at)) AS hit), a -> a.hit)")
    return hits.groupBy("text_key").agg(F.expr(covered).alias("n_hit"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def text_key(text_col: str = "text") -> Column:
    """128 bits that stand for a text, as a struct of two hashes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, n_hit, items and contaminated; every row stays.

    A document is contaminated when it has hit words and they are at least a
    twentieth of its words. Null and empty texts have no words and are clean.
    Repeated rows get equal results.
    """
    found = find_contamination(docs, benchmark, text_col).checkpoint()
    marked = docs.withColumns({"__key": text_key(text_col), "n_words": F.size(words(F.col(text_col))).cast("long")}) \
        .join(_small(found.withColumnRenamed("text_key", "__key")), "__key", "left").drop("__key")
    return marked.withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
        "items": F.coalesce("items", F.expr("cast(array() AS array<string>)")),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words hit by benchmark passages, the items they come from, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
