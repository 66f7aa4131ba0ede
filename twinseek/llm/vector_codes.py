"""Compression of vectors to one byte per part, with codebooks fitted in exact integer arithmetic.

Components become integers, vectors are cut into equal parts, and every part
is replaced by the number of the nearest entry in the codebook of its
position. The codebooks come from Lloyd's iterations over all vectors.

Distances are exact: integers are broken into limbs so small that float64
matrix products of them stay below 2^53, and the products are put together
again in 64-bit integers. Codes therefore never depend on how the rows are
dealt, on the batch size or on the matrix library.

Only sums per codebook entry and the codebooks themselves, both of a fixed
size, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import output_dir, ship_package
from twinseek.sources.sinks import write_parquet
from twinseek.sources.tables import read_table

# Integer steps per unit of a component, parts of a vector, entries of a codebook, and iterations of the fit.
SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Keys over which the rows of one label are spread when its total is joined to them.
SPREAD = 64


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Signed integers as float64 limbs of so many bits, lowest first; the last limb carries the sign."""
    out = []
    while np.abs(numbers).max(initial=0) > 1 << bits:
        out.append((numbers & (1 << bits) - 1).astype(np.float64))
        numbers = numbers >> bits
    return [*out, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two int64 matrices, as int64."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, low in enumerate(limbs(a, bits)):
        for j, high in enumerate(limbs(b, bits)):
            total += (low @ high.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The first entry at the smallest squared distance of each part."""
    return ((entries * entries).sum(1) - 2 * exact_products(parts, entries)).argmin(1)


def to_integers(vectors: pa.Array, books: np.ndarray) -> np.ndarray:
    """Vectors as integers: (rows, parts, components of a part)."""
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    # Beyond this, squared distances of whole vectors could leave 64 bits.
    if np.abs(steps).max(initial=0) >= 2 ** ((62 - books[:, 0].size.bit_length()) // 2):
        raise OverflowError("a vector has components too large for 64-bit distances")
    return steps.astype(np.int64).reshape(len(vectors), len(books), books.shape[2])


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _entry_sums(vectors: DataFrame, books: np.ndarray) -> list:
    """Per part position and used entry: number and componentwise sum of the parts nearest to it."""
    count, width = books.shape[1:]
    columns = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), count, 1 + width), np.int64)
        for batch in batches:
            numbers = to_integers(batch.column(0), books)
            for part, entries in enumerate(books):
                own = np.column_stack([np.ones(len(numbers), np.int64), numbers[:, part]])
                np.add.at(sums[part], nearest(numbers[:, part], entries), own)
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, *sums[part, entry].T)], columns)

    return vectors.mapInArrow(add_up, ", ".join(f"{c} long" for c in columns)) \
        .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns[2:]]).collect()


def fit_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as integers (part, entry, component), fitted on all vectors.

    They start as the parts of the vectors with the smallest ids; with fewer
    vectors than ``entries`` the codebooks are as short. An entry that no part
    is nearest to stays as it is. Without any vector the result is empty.
    """
    ship_package(vectors.sparkSession)
    numbers = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    first = [row["vector"] for row in numbers.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components do not fall into {parts} equal parts")
    first = [v for v in first if len(v) == size]
    books = to_integers(pa.array(first, pa.list_(pa.float64())), np.zeros((parts, 1, size // parts), np.int64)).swapaxes(0, 1).copy()
    numbers = numbers.where(F.size("vector") == size).select("vector")
    for _ in range(rounds):
        updated = books.copy()
        for part, entry, n, *sums in _entry_sums(numbers, books):
            updated[part, entry] = np.array(sums) // n
        books = updated
    return books


def compress(vectors: DataFrame, books: np.ndarray, vector_col: str) -> DataFrame:
    """``vectors`` with ``code`` (binary, one byte per part) and ``error``, the squared distance in integer steps.

    Vectors that are null or empty, hold null or non-finite components, or
    differ in length from the codebooks are left out. Columns named ``code``
    or ``error`` are replaced.
    """
    ship_package(vectors.sparkSession)

    @F.arrow_udf("struct<code:binary, error:bigint>")
    def nearest_entries(rows: pa.Array) -> pa.Array:
        numbers = to_integers(rows, books)
        codes = np.stack([nearest(numbers[:, part], entries) for part, entries in enumerate(books)], 1)
        error = ((numbers - books[np.arange(len(books)), codes]) ** 2).sum((1, 2))
        codes = [row.tobytes() for row in codes.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(error, pa.int64())], ["code", "error"])

    kept = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == books[:, :1].size))
    rows = kept.select(F.struct(*[F.col(c) for c in vectors.columns if c not in ("code", "error")]).alias("row"),
                       nearest_entries(F.col(vector_col).cast("array<double>")).alias("found"))
    return rows.select("row.*", "found.*")


def restore(code: Column, books: np.ndarray) -> Column:
    """The vectors that codes stand for, each component in the middle of its integer step."""

    @F.arrow_udf("array<double>")
    def look_up(codes: pa.Array) -> pa.Array:
        rows = [None if c.as_py() is None else books[np.arange(len(books)), np.frombuffer(c.as_py(), np.uint8)].ravel() for c in codes]
        return pa.array([None if r is None else (r + 0.5) / SCALE for r in rows], pa.list_(pa.float64()))

    return look_up(code)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, the error summed over its label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = write_parquet(compress(vectors, books, "embedding").drop("embedding"), output_dir(spark, "vector_codes"))
    # Written totals have a known size: few labels are broadcast, many are joined over keys that spread a large label.
    totals = write_parquet(coded.groupBy("label").agg(F.sum("error").alias("label_error"))
                           .select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread")), output_dir(spark, "label_errors"))
    own, total = coded.withColumn("spread", F.pmod(F.hash("vec_id"), F.lit(SPREAD))).alias("own"), totals.alias("total")
    return own.join(total, F.col("own.label").eqNullSafe(F.col("total.label")) & (F.col("own.spread") == F.col("total.spread"))) \
        .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
