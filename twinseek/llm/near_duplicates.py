"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A document's sketch holds, per bucket, the smallest hash of its shingles under
the bucket's own permutation, compressed to the number of leading zeros and a
few mantissa bits. Runs of registers (bands) serve as join keys. To avoid all
pairs within a group of copies, the work goes in three steps:

1. Documents with equal shingle sets form one class and go on as one.
2. Every class is compared with one leading class of the bands it is in, and
   confirmed links join classes to components. Per band value, classes are then
   compared with two further leaders, as far as these lie in other components.
3. Classes that share a band value but lie in different components are joined.
   They get a finer sketch, one mantissa bit of many more registers, and the
   estimates inside the join condition let only plausible pairs out.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.shingles import distinct_runs, mix
from twinseek.operators.cluster import connected_components
from twinseek.session import checkpoint_dir, output_dir, ship_package
from twinseek.sources.sinks import write_parquet
from twinseek.sources.tables import read_table

# Words of a shingle, and the similarity in percent from which documents are linked.
SHINGLE = 5
SIMILARITY = 75

# 32 bands of 5 registers: a pair at the threshold shares a band with probability 0.9998.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS

# A register keeps 5 bits of leading zeros and so many bits of mantissa. With a bit to spare each, the registers of a
# band fill a 64-bit word, which also serves as the band's join key.
MANTISSA = 6
LANE = 5 + MANTISSA + 1

# Chance that registers of different minima agree (from the densities of the minima of sets of like size).
COLLISION = 0.17 / 2 ** MANTISSA

# Registers of the finer sketch, which keeps one bit of each.
FINE = 2048

_PERMUTATION = np.random.default_rng(7).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_FINE_PERMUTATION = np.random.default_rng(9).integers(0, 1 << 63, FINE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Products of hashes and permutations that are held at a time.
PART = 1 << 20


def _compress(minima: np.ndarray) -> np.ndarray:
    """Leading zeros (31 at most) and mantissa of 64-bit minima as one small number."""
    high = (minima >> np.uint64(32)).astype(np.int64)
    zeros = np.where(high > 0, 32 - np.frexp(high.astype(np.float64))[1], 31)
    mantissa = (minima << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    return zeros.astype(np.uint64) << np.uint64(MANTISSA) | mantissa


SKETCH = "struct<n:bigint, key:struct<a:bigint,b:bigint>, bands:array<bigint>>"


def sketch(texts: pa.Array) -> pa.Array:
    """Shingle count, a 128-bit key of the shingle set, the compressed registers of each band of each text."""
    counts, keys, bands = [], [], []
    for sets, bounds in distinct_runs(texts, SHINGLE):
        n = np.diff(bounds)
        at = bounds[:-1][n > 0]
        own = np.zeros((len(n), REGISTERS), np.uint64)
        key = np.zeros((len(n), 2), np.uint64)
        if len(at):
            own[n > 0] = np.stack([_compress(np.minimum.reduceat(sets * p, at)) for p in _PERMUTATION], 1)
            key[n > 0] = np.stack([np.add.reduceat(mix(sets + np.uint64(salt)), at) for salt in (1, 2)], 1)
        lanes = own.reshape(len(n), BANDS, ROWS) << np.arange(0, ROWS * LANE, LANE, dtype=np.uint64)
        counts.append(n)
        keys.append(key)
        bands.append(np.bitwise_or.reduce(lanes, 2))

    def joined(parts: list, width: int) -> np.ndarray:
        return np.concatenate([np.zeros((0, width), np.uint64), *parts]).view(np.int64)

    key, bands = joined(keys, 2), joined(bands, BANDS)
    key = pa.StructArray.from_arrays([pa.array(key[:, 0].copy()), pa.array(key[:, 1].copy())], ["a", "b"])
    bands = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), bands.ravel())
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), key, bands], ["n", "key", "bands"])


def shingle_set(texts: pa.Array) -> pa.Array:
    """The sorted shingle hashes of each text, packed."""
    return pa.array([sets[a:b].tobytes() for sets, bounds in distinct_runs(texts, SHINGLE)
                     for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())


def fine_bits(sets: pa.Array) -> pa.Array:
    """The finer sketch of each packed shingle set."""
    out = []
    for packed in sets:
        own = np.frombuffer(packed.as_py(), np.uint64)
        minima = np.full(FINE, ~np.uint64(0))
        for at in range(0, len(own), PART):
            part = own[at:at + PART]
            step = max(1, PART // len(part))
            for k in range(0, FINE, step):
                least = (part * _FINE_PERMUTATION[k:k + step, None]).min(1)
                minima[k:k + step] = np.minimum(minima[k:k + step], least)
        out.append(np.packbits((minima >> np.uint64(20) & np.uint64(1)).astype(np.uint8)).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two packed shingle sets reach the similarity."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * both >= SIMILARITY * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


def alike_sizes(a: str, b: str) -> Column:
    """Whether two sets are close enough in size to reach the similarity."""
    return F.expr(f"100 * least({a}.n, {b}.n) >= {SIMILARITY} * greatest({a}.n, {b}.n)")


def plausible(a: str, b: str) -> Column:
    """Whether the estimated similarity of two sketches is within four standard errors of the threshold or above.

    Unequal registers are counted a band at a time, and the count is corrected
    for registers that agree by chance.
    """
    threshold = SIMILARITY / 100
    least = threshold - 4 * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    most_unequal = int(REGISTERS * (1 - COLLISION) * (1 - least))
    ones = sum(1 << i * LANE for i in range(ROWS))
    top = 1 << LANE - 1
    unequal = " + ".join(f"bit_count(((get({a}.bands, {i}) ^ get({b}.bands, {i})) + {ones * (top - 1)}) & {ones * top})"
                         for i in range(BANDS))
    return alike_sizes(a, b) & F.expr(f"{unequal} <= {most_unequal}")


def finely_plausible(a: str, b: str) -> Column:
    """Like ``plausible``, for the finer sketches: bits of different minima differ in half of all cases."""
    differ = (1 - SIMILARITY / 100) / 2
    most = int(FINE * differ + 4 * (FINE * differ * (1 - differ)) ** 0.5)
    return F.expr(" + ".join(f"bit_count(get({a}, {i}) ^ get({b}, {i}))" for i in range(FINE // 64)) + f" <= {most}")


def first_shared(a: str, b: str) -> Column:
    """The first band in which two classes agree."""
    return F.expr("CASE " + " ".join(f"WHEN get({a}, {i}) = get({b}, {i}) THEN {i}" for i in range(BANDS)) + " END")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return pairs.join(sets.toDF("src", "src_set"), "src").join(sets.toDF("dst", "dst_set"), "dst") \
        .where(F.arrow_udf(similar, "boolean")("src_set", "dst_set")).select("src", "dst").checkpoint()


def _apart(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """Pairs (src, dst) of nodes in different components; a node without one is its own."""
    for end in ("src", "dst"):
        pairs = pairs.join(component.toDF(end, f"{end}_component"), end, "left")
    return pairs.where(F.coalesce("src_component", "src") != F.coalesce("dst_component", "dst")).select("src", "dst")


def _components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, hash, n, component, first) of every row: the hash of its text, its component and the first (id, hash) in that.

    Classes go by the key of their shingle set, so rows that repeat an id with
    another text are told apart. Texts without words have no component.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    sketches = texts.select("id", "hash", F.arrow_udf(sketch, SKETCH)("text").alias("s")).select("id", "hash", "s.*").checkpoint()
    classes = sketches.where("n > 0 AND id IS NOT NULL").groupBy("key") \
        .agg(F.min(F.struct("id", "hash")).alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands")) \
        .withColumn("node", F.col("key.a")).checkpoint()

    # Band values that several classes share, with the sketches of their classes.
    keyed = classes.select("node", F.posexplode("bands").alias("at", "value")) \
        .select("node", "at", F.xxhash64("at", "value").alias("band"))
    # Leaders differ from band to band, so that a large group is compared with many of its members.
    order = F.xxhash64("band", "node")
    # One more leader is chosen alike in all bands, so that most bands of a group name the same.
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min_by("node", order).alias("first"), F.max_by("node", order).alias("last"),
                                       F.min_by("node", F.xxhash64("node")).alias("main")).where("size > 1")
    members = keyed.join(shared, "band").select("band", "at", "node", "first", "last", "main")
    # Leaders repeat, which written tables compress and checkpoints don't.
    members = write_parquet(members, output_dir(docs.sparkSession, "band_members"))
    nodes = members.select("node").distinct().checkpoint()
    sketched = classes.join(nodes, "node", "left_semi").select("node", F.struct("n", "bands").alias("s")).checkpoint()
    firsts = classes.join(nodes, "node", "left_semi").select("first.*", "node")
    sets = texts.join(firsts, ["id", "hash"]).groupBy("node").agg(F.max("text").alias("text")).select("node", F.arrow_udf(shingle_set, "binary")("text").alias("set")).checkpoint()

    def followed(pairs: DataFrame) -> DataFrame:
        return pairs.where("node <> leader").select(F.least("node", "leader").alias("src"), F.greatest("node", "leader").alias("dst")).distinct()

    def linked(pairs: DataFrame) -> DataFrame:
        return _confirmed(pairs.join(sketched.toDF("src", "a"), "src").join(sketched.toDF("dst", "b"), "dst")
                          .where(plausible("a", "b")).select("src", "dst"), sets)

    named = members.groupBy("node", "main").agg(F.count(F.lit(1)).alias("bands")).where("node <> main")
    links = linked(followed(named.groupBy("node").agg(F.max_by("main", F.struct("bands", "main")).alias("leader"))))
    component = connected_components(links, "src", "dst").checkpoint()
    links = links.union(linked(_apart(followed(members.select("node", F.explode(F.array("first", "last")).alias("leader"))), component)))

    # What the leaders left apart: pairs of different components, out of the band values that still hold several.
    component = connected_components(links, "src", "dst").checkpoint()
    apart = members.select("band", "at", "node").join(component, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    mixed = apart.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = write_parquet(apart.join(mixed.select("band"), "band", "left_semi"), output_dir(docs.sparkSession, "bands_apart"))
    fine = sets.join(apart.select("node").distinct(), "node", "left_semi") \
        .select("node", F.expr("octet_length(set) div 8").cast("int").alias("n"), F.arrow_udf(fine_bits, "array<bigint>")("set").alias("fine"))
    # Half of each band's bits are enough to tell the first band that two classes share.
    fine = fine.join(sketched.select("node", F.transform("s.bands", lambda band: F.hash(band)).alias("bands")), "node")
    a, b = (apart.select("band", "at", "node", "component").join(fine, "node").alias(side) for side in "ab")
    left = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.component") != F.col("b.component")) & alike_sizes("a", "b") & finely_plausible("a.fine", "b.fine")
                  & (F.col("a.at") == first_shared("a.bands", "b.bands"))).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))
    component = connected_components(links.union(_confirmed(left, sets)), "src", "dst")

    classes = classes.select("key", "node", "first").join(component, "node", "left") \
        .select("key", "first", F.coalesce("component", "node").alias("component")).checkpoint()
    firsts = classes.groupBy("component").agg(F.min("first").alias("first"))
    classes = classes.select("key", "component").join(firsts, "component")
    return sketches.select("id", "hash", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(classes, "key", "left").drop("key")


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Documents are linked when 100 x shared shingles >= 75 x shingles of both;
    ``component_id`` is the smallest id reachable over links. Texts of fewer
    than five words are one shingle; those without words, null ones included,
    are linked with nothing. Rows without an id take part in no link of their
    own. Repeated rows get equal results; rows that repeat an id with another
    text are linked by their own text.
    """
    return _components(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, its component of near duplicates, and whether it is the one to keep."""
    return link_near_duplicates(read_table(spark, folder, "documents")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so a text that is like no other stays
    also when its id stands on further rows. Of equal rows one stays. Rows
    without an id stay, as do texts without words.
    """
    found = _components(docs, id_col, text_col).select("id", "hash", "first").checkpoint()
    dropped = found.where("id <> first.id OR hash <> first.hash").select(F.col("id").alias(id_col), F.col("hash").alias("__hash")).distinct()
    kept = docs.withColumn("__hash", F.xxhash64(text_col)).join(dropped, [id_col, "__hash"], "left_anti").select(*docs.columns)
    repeated = found.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select(F.col("id").alias(id_col)).checkpoint()
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti") \
        .unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]))
