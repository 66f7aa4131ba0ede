"""Near-duplicate embeddings by binary codes of random rotations.

Vectors are rotated at random and only the signs are kept, with a correction
factor per vector that makes the inner product estimated from the signs
unbiased. Runs of code bits are the keys by which vectors meet; within a cell
the estimate and its confidence bound decide which pairs are computed exactly.
Large cells are split into blocks that are compared pairwise, and each
comparison returns sums and a spanning forest per vector, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.operators.cluster import connected_components
from twinseek.session import checkpoint_dir, ship_package
from twinseek.sources.tables import read_table

SIMILARITY = 0.93

# 48 keys of 16 code bits: two vectors at the threshold share a key with probability 0.998.
KEYS, BITS = 48, 16
WIDTH = KEYS * BITS

# Standard errors of the estimate within which a pair is computed exactly.
CONFIDENCE = 4.0

# Most vectors of a block, and about how many rows one group of small cells holds.
BLOCK = 1024
GROUP = 4096


def rotation(dimensions: int) -> np.ndarray:
    """Random rotations of the space, stacked to WIDTH rows of unit length."""
    draw = np.random.default_rng(dimensions)
    turns = [np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-WIDTH // dimensions))]
    return np.concatenate(turns)[:WIDTH]


def code_keys(vectors: pa.Array) -> pa.Array:
    """The code of each vector as KEYS numbers of BITS bits."""
    out = []
    for v in vectors:
        v = np.array(v.as_py(), np.float64)
        signs = (rotation_of(len(v)) @ v > 0).reshape(KEYS, BITS)
        out.append((signs @ (1 << np.arange(BITS))).astype(np.int32))
    return pa.array(out, pa.list_(pa.int32()))


_ROTATIONS: dict[int, np.ndarray] = {}


def rotation_of(dimensions: int) -> np.ndarray:
    if dimensions not in _ROTATIONS:
        _ROTATIONS[dimensions] = rotation(dimensions)
    return _ROTATIONS[dimensions]


def _linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) reach the similarity."""
    turned_a, turned_b = a @ rotation_of(a.shape[1]).T, b @ rotation_of(b.shape[1]).T
    signs = np.where(turned_a > 0, 1.0, -1.0)
    factor = (signs * turned_a).sum(1, keepdims=True)
    estimate = signs @ turned_b.T / factor
    quality = factor * np.sqrt(a.shape[1]) / WIDTH  # cosine of the angle between a vector and its code
    error = CONFIDENCE * np.sqrt(np.maximum(0.0, 1 - quality ** 2)) / quality / np.sqrt(WIDTH - 1)
    rows, columns = np.nonzero(estimate >= SIMILARITY - error)
    linked = np.zeros(estimate.shape, bool)
    linked[rows, columns] = np.einsum("ij,ij->i", a[rows], b[columns]) >= SIMILARITY
    return linked


def _forest(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component, in a symmetric table of links."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first[None, :], len(linked)).min(1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def compare_cells(rows: pa.Table) -> pa.Table:
    """Links within every cell of a group: per vector, how many vectors it links to and one member of its component.

    A pair that shares several keys counts at the first one only.
    """
    cell = np.stack([rows[c].to_numpy() for c in ("band", "key", "label")], 1)
    order = np.lexsort(cell.T)
    cuts = np.flatnonzero(np.r_[True, (np.diff(cell[order], axis=0) != 0).any(1), True])
    node, side, weight = (rows[c].to_numpy() for c in ("node", "side", "weight"))
    lists, codes = rows["vector"].combine_chunks(), np.stack(rows["keys"].to_numpy())
    nodes, counts, roots = [], [], []
    for at, end in zip(cuts[:-1], cuts[1:], strict=True):
        own = order[at:end]
        vectors = np.array(lists.take(pa.array(own)).to_pylist(), np.float64)
        band = int(cell[own[0], 0])
        linked = _linked(vectors, vectors)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if side[own].any():  # two blocks: pairs within one block are compared elsewhere
            linked &= side[own][:, None] != side[own][None, :]
        i, j = np.nonzero(linked)
        if not len(i):
            continue
        new = ~(codes[own[i], :band] == codes[own[j], :band]).any(1)
        links = np.bincount(i[new], weight[own[j[new]]], len(own)).astype(np.int64)
        some = linked.any(1)
        nodes.append(node[own][some])
        counts.append(links[some])
        roots.append(node[own][_forest(linked)][some])
    none = [np.zeros(0, np.int64)]
    return pa.table({"node": np.concatenate(none + nodes), "links": np.concatenate(none + counts),
                     "root": np.concatenate(none + roots)})


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id) of every vector.

    Vectors of equal labels are linked from a cosine of 0.93. Those without a
    label, and null, zero or non-finite vectors, are linked with nothing.
    ``component_id`` is the smallest id reachable over links. Equal vectors
    are compared once and count with their number.
    """
    checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.when(usable, numbers).alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("length", length).withColumn(
        "vector", F.when((F.col("length") > 0) & F.col("label").isNotNull() & F.col("id").isNotNull(),
                         F.transform("vector", lambda x: x / F.col("length")))).drop("length").checkpoint()
    classes = rows.where("vector IS NOT NULL").groupBy("label", "vector") \
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("weight")) \
        .withColumn("keys", F.arrow_udf(code_keys, "array<int>")("vector")).checkpoint()
    keyed = classes.select("node", "label", F.size("vector").alias("dimensions"), F.posexplode("keys").alias("band", "key"))
    cell = ["label", "dimensions", "band", "key"]
    cells = keyed.groupBy(*cell).agg(F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = keyed.join(cells, cell).withColumn("blocks", blocks) \
        .withColumn("block", F.pmod(F.hash("node"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = max(1, (cells.agg(F.sum("size")).first()[0] or 0) // GROUP)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    found = members.select(
        "node", "label", "band", "key", (F.col("block") > F.col("other")).cast("int").alias("side"), "dimensions",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(*cell), F.lit(groups)))
        .otherwise(F.xxhash64(*cell, low, high)).alias("group")) \
        .join(classes.select("node", "vector", "keys", "weight"), "node").groupBy("group", "dimensions") \
        .applyInArrow(compare_cells, "node long, links long, root long").checkpoint()
    component = connected_components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.select("label", "vector", "node", "weight").join(links, "node", "left").join(component, "node", "left")
    found = classes.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                           F.coalesce("component", "node").alias("component_id"))
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others it nearly equals, its component, and whether it is the one to keep."""
    return link_embeddings(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
