"""Removing passages that an earlier document already holds, to the byte.

A byte goes when it lies in a 50-byte string that also starts in a document
with a smaller id. Every such string is filed under the smallest hash of the
20-byte grams in it, so equal strings are filed alike wherever they start.
Files that only one document has are dropped first, as short hashes.
Neighbouring strings in one file form a range, and ranges whose whole text
repeats are settled as one. Where ranges agree only in part, their strings are
filed again under longer grams, and what is left then one by one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinseek.llm.shingles import mix
from twinseek.session import ship_package
from twinseek.sources.tables import read_table

LENGTH = 50

# Strings are filed under ever longer grams; those of the last length are whole strings.
GRAMS = (20, 38, LENGTH)

# The bits of a hash that tell whether a file may be shared.
SHORT = -1 << 24

# Strings that are worked on at a time.
PART = 1 << 17

_BASE = 0xD6E8FEB86659FD93
PACKED = "struct<n_bytes:bigint,packed:binary>"
RANGES = "array<struct<filed:bigint,whole:bigint,at_n:bigint>>"
_BYTE = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(PART + LENGTH, base & (1 << 64) - 1, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _inside(size: int, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in the spans that start at ``first`` and are ``n`` long."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate((first + n)[order])
    apart = np.ones(len(first) + 1, bool)
    apart[1:-1] = first[1:] > reach[:-1]
    change = np.zeros(size + 1, np.int8)
    change[first[apart[:-1]]] = 1
    change[reach[apart[1:]]] = -1
    return np.cumsum(change[:size], dtype=np.int8).view(bool)


def ranges(data: np.ndarray, wanted: np.ndarray, gram: int) -> np.ndarray:
    """Rows (hash filed under, hash of the range's text, first string, number of strings).

    ``wanted`` marks the bytes where a string starts that is to be filed.
    """
    found = [np.zeros((0, 4), np.int64)]
    for at in range(0, len(data) - LENGTH + 1, PART):
        own = data[at:at + PART + LENGTH - 1]
        asked = wanted[at:at + len(own) - LENGTH + 1]
        if not asked.any():
            continue
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(_BYTE[own] * _UP[:len(own)], out=sums[1:])
        low = mix((sums[gram:] - sums[:-gram]) * _DOWN[:len(own) - gram + 1])
        span, grams = 1, LENGTH - gram + 1
        while span * 2 <= grams:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:len(low) - (grams - span)], low[grams - span:])
        edge = np.ones(len(low) + 1, bool)
        edge[1:-1] = (low[1:] != low[:-1]) | (asked[1:] != asked[:-1])
        first, last = np.flatnonzero(edge[:-1] & asked), np.flatnonzero(edge[1:] & asked) + 1
        whole = mix((sums[last + LENGTH - 1] - sums[first]) * _DOWN[first] + (last - first).astype(np.uint64))
        # Ranges are told apart by their whole text as well, so a short hash files them; strings have only this one.
        filed = low[first].view(np.int64) & (SHORT if gram < LENGTH else -1)
        found.append(np.stack([filed, whole.view(np.int64), first + at, last - first], 1))
    return np.concatenate(found)


def pack(texts: pa.Array) -> pa.Array:
    """Each text compressed, with its number of bytes; null counts as empty.

    All steps read the texts from one shuffle, which they fill to a large part.
    """
    codec = pa.Codec("zstd", compression_level=1)
    raw = [text.as_buffer() or b"" for text in texts.cast(pa.large_binary())]
    return pa.StructArray.from_arrays([pa.array([len(text) for text in raw], pa.int64()),
                                       pa.array([codec.compress(text, asbytes=True) for text in raw], pa.binary())], ["n_bytes", "packed"])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all packed texts, and where each begins and the last ends."""
    codec, sizes = pa.Codec("zstd"), texts.field("n_bytes").to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.empty(offsets[-1], np.uint8)
    for packed, size, at in zip(texts.field("packed"), sizes.tolist(), offsets[:-1].tolist(), strict=True):
        if size:
            data[at:at + size] = np.frombuffer(codec.decompress(packed.as_buffer(), size), np.uint8)
    return data, offsets


def _owners(lists: pa.Array) -> np.ndarray:
    """The number of the list that each element is in."""
    return lists.value_parent_indices().to_numpy()


def _spans(offsets: np.ndarray, keys: pa.Array, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Starts among all bytes, and lengths, of the spans that belong to the text they are listed with."""
    owner, flat = _owners(spans), spans.flatten()
    own = flat.field("key").to_numpy() == keys.to_numpy()[owner]
    at_n = flat.field("at_n").to_numpy()
    return (offsets[owner] + (at_n >> 32))[own], (at_n & 0xFFFFFFFF)[own]


def _lists(offsets: np.ndarray, at: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Array:
    """Rows in order of their place ``at`` among all bytes, as one list of structs for each text."""
    flat = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, offsets), pa.int32()), flat)


def _all_ranges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    return ranges(data, _inside(len(data), offsets[long], np.diff(offsets)[long] - LENGTH + 1), GRAMS[0])


def _range_lists(offsets: np.ndarray, rows: np.ndarray) -> pa.Array:
    filed, whole, at, n = np.ascontiguousarray(rows.T)
    place = at - offsets[np.searchsorted(offsets, at, "right") - 1]
    # Place and number in one column take half the room in a shuffle.
    return _lists(offsets, at, {"filed": filed, "whole": whole, "at_n": place << 32 | n})


def _files(texts: pa.Array) -> pa.Array:
    """Short hashes that each text's strings are filed under."""
    data, offsets = _bytes(texts)
    rows = _all_ranges(data, offsets)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 2], offsets), pa.int32()), pa.array(rows[:, 0]))


def _shared_ranges(texts: pa.Array, files: pa.Array) -> pa.Array:
    """The ranges of each text that are filed under one of its given short hashes."""
    data, offsets = _bytes(texts)
    rows = _all_ranges(data, offsets)
    # The bits that short hashes leave free tell the texts of a batch apart.
    owner = np.searchsorted(offsets, rows[:, 2], "right") - 1
    return _range_lists(offsets, rows[np.isin(rows[:, 0] | owner, files.flatten().to_numpy() | _owners(files))])


def _finer_ranges(gram: int):
    """A function that files the strings of the given spans under grams of this length."""
    def rows(texts: pa.Array, keys: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = _bytes(texts)
        return _range_lists(offsets, ranges(data, _inside(len(data), *_spans(offsets, keys, spans)), gram))
    return rows


def _cut(texts: pa.Array, keys: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside all strings that start in its spans, and the maximal removed runs."""
    data, offsets = _bytes(texts)
    first, n = _spans(offsets, keys, spans)
    gone = _inside(len(data), first, n + LENGTH - 1)
    # Runs end with their text, even when the next one starts with another.
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gone[1:] != gone[:-1]
    edge[offsets] = True
    start, end = np.flatnonzero(edge[:-1] & gone), np.flatnonzero(edge[1:] & gone) + 1
    begin = offsets[np.searchsorted(offsets, start, "right") - 1]
    left = offsets - np.r_[0, np.cumsum(end - start)][np.searchsorted(start, offsets)]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
    return pa.StructArray.from_arrays([kept.cast(pa.binary()), _lists(offsets, start, {"start": start - begin, "end": end - begin})],
                                      ["kept", "removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, kept, removed): the bytes that stay of every text, and the removed runs.

    Strings are judged on the input, and none crosses documents. Null texts
    count as empty; texts under 50 bytes and rows without an id stay whole.
    Rows that repeat an id are told apart by their text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.hash(text_col).alias("key"))
    known = docs.where("id IS NOT NULL")
    # Only ids that repeat with other texts need a key.
    several = known.groupBy("id").agg((F.min("key") < F.max("key")).alias("several")).where("several")
    key = F.when(F.col("several"), F.col("key")).otherwise(0).alias("key")
    # All steps join the texts by id and read the same columns, so Spark shuffles them once.
    packed = F.arrow_udf(pack, PACKED)("text").alias("text")
    texts = known.select("id", packed, "key").join(several, "id", "left").select("id", "text", key)
    span = F.struct("at_n", "key").alias("span")

    # A copy of an earlier text goes whole, and finds nothing that the earlier one does not.
    sizes = known.select("id", "key", F.xxhash64("text").alias("content"), (F.octet_length("text") - LENGTH + 1).cast("long").alias("at_n")) \
        .where("at_n > 0").join(several, "id", "left").select("id", key, "content", "at_n")
    copies = sizes.join(sizes.groupBy("content").agg(F.min("id").alias("first")), "content").where("first < id").select("id", "key", "at_n")
    originals = texts.join(copies.groupBy("id").agg(F.collect_set("key").alias("copies")), "id", "left") \
        .where("copies IS NULL OR NOT array_contains(copies, key)")
    files = originals.select("id", F.explode(F.arrow_udf(_files, "array<bigint>")("text")).alias("file")).repartition("file")
    shared = files.groupBy("file").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("file")
    wanted = files.join(shared.hint("shuffle_hash"), "file").groupBy("id").agg(F.collect_list("file").alias("wanted"))

    spans = [copies.select("id", span)]
    found = F.arrow_udf(_shared_ranges, RANGES)("text", "wanted")
    for gram in GRAMS:
        rows = texts.join(wanted, "id").select("id", "key", F.explode(found).alias("r")).select("id", "key", "r.*").repartition("filed")
        filed = Window.partitionBy("filed")
        alike = Window.partitionBy("filed", "whole") if gram < LENGTH else filed
        judged = rows.withColumn("first", F.min("id").over(alike))
        spans.append(judged.where("first < id").select("id", span))
        if gram < LENGTH:
            # First holders of a range's text: their strings may still start in other ranges of earlier documents.
            mixed = (F.min("whole").over(filed) < F.max("whole").over(filed)) & (F.min("id").over(filed) < F.max("id").over(filed))
            wanted = judged.withColumn("mixed", mixed).where("mixed AND first = id").groupBy("id").agg(F.collect_list(span).alias("wanted"))
            found = F.arrow_udf(_finer_ranges(GRAMS[GRAMS.index(gram) + 1]), RANGES)("text", "key", "wanted")

    cut = F.arrow_udf(_cut, "struct<kept:binary,removed:array<struct<start:bigint,end:bigint>>>")
    removed = reduce(DataFrame.union, spans).groupBy("id").agg(F.collect_list("span").alias("spans"))
    none = F.array().cast("array<struct<at_n:bigint,key:int>>")
    return texts.join(removed, "id", "left").union(docs.where("id IS NULL").select("id", packed, "key", none.alias("spans"))) \
        .withColumn("cut", cut("text", "key", F.coalesce("spans", none))) \
        .select(F.col("id").alias(id_col), "text.n_bytes", "cut.*")


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many of them and in how many runs repeat earlier documents, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
