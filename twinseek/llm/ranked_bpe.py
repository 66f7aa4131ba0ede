"""Byte-level BPE with a vocabulary of ranked byte strings, long texts encoded in parallel.

A split pattern cuts every text into pieces, and each piece is encoded by
itself: the neighbours whose joined bytes have the lowest rank merge first.

Long texts are cut into overlapping chunks, which tasks split into pieces
independently of each other. A chunk may start inside a piece, so its first
pieces can be wrong; but a piece depends only on the text from its start on,
and once two neighbouring chunks have a piece border in common, all later
borders agree. There the chunks are stitched, and every task encodes the
pieces between two stitches. Texts without a common border in some overlap
(a single piece longer than that) are encoded as a whole.

Token ids travel packed, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinseek.session import output_dir, ship_package
from twinseek.sources.sinks import write_parquet
from twinseek.sources.tables import read_table

# Pieces of the published vocabularies: contractions, letters, numbers, other characters, white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Characters of a chunk, and of the text after it that it shares with the next one. Shorter texts take well under a
# tenth of a second each, so that dealing them to several tasks would cost more than it gains.
CHUNK = 1 << 16
OVERLAP = 256

# Characters after a piece border that decide about it: the longest contraction.
DECIDING = 3

# Groups into which the copies of one long text are dealt; each group encodes it once.
SPREAD = 16

# Pieces remembered per Python worker; a full memory is emptied, which costs time but no result.
REMEMBERED = 1 << 19


class Ranks(dict):
    """Packed token ids by piece, computed on first use."""

    def __init__(self, definition: bytes, pattern: str):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines()) if token}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.numbers = {rank: str(rank) for rank in self.token_bytes}
        self.pattern = regex.compile(pattern)

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self.merge(piece.encode())).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= 64:
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece, in time O(n log n) however long it is."""
        rank_of = self.ranks.get
        if (whole := rank_of(piece)) is not None:
            return [whole]
        size = len(piece)
        # ends[i] is the end of the symbol that starts at byte i; 0 once it has become part of the one before.
        ends, starts_before = [*range(1, size + 1), 0], [*range(-1, size)]
        queue = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not middle or middle == size or ends[middle] != end:
                continue  # one of the two symbols has changed since
            ends[start], ends[middle] = end, 0
            if end < size:
                starts_before[end] = start
                if (rank := rank_of(piece[start:ends[end]])) is not None:
                    heappush(queue, (rank, start, ends[end]))
            if (before := starts_before[start]) >= 0 and (rank := rank_of(piece[before:end])) is not None:
                heappush(queue, (rank, before, end))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at:ends[at]]])
            at = ends[at]
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pattern.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, memoryview(packed).cast("I")))

    def borders(self, text: str, first: int, last: int) -> list[int]:
        """Ends of pieces from ``first`` to ``last``, as found from the start of ``text``."""
        out = [0] if first == 0 else []
        for piece in self.pattern.finditer(text):
            if piece.end() > last:
                break
            if piece.end() >= first:
                out.append(piece.end())
        return out


@lru_cache(maxsize=2)
def _ranks(definition: bytes, pattern: str) -> Ranks:
    return Ranks(definition, pattern)


def load_ranks(spark: SparkSession, path: str | None = None):
    """Read a file of ranked tokens on the driver and broadcast it (about 1 MB, of a size fixed by the file).

    ``path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode(text: Column, ranks, pattern: str) -> Column:
    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        encode = _ranks(ranks.value, pattern).encode
        return pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

    return encode_texts(text)


def decode(token_ids: Column, ranks, pattern: str = PIECES) -> Column:
    """The bytes of packed token ids; null stays null."""

    @F.arrow_udf("binary")
    def decode_ids(rows: pa.Array) -> pa.Array:
        to_bytes = _ranks(ranks.value, pattern).decode
        return pa.array([None if r.as_py() is None else to_bytes(r.as_py()) for r in rows], pa.binary())

    return decode_ids(token_ids)


def digests(token_ids: Column, ranks, pattern: str = PIECES) -> Column:
    """Number of tokens, and SHA-256 of their ids as decimal numbers with commas between them and of the bytes they stand for.

    One function for all three, so that Spark encodes a text once and hands the ids on within the Python worker. Rows are
    hashed one at a time where they are decoded, and long texts are never held in several forms at once.
    """

    @F.arrow_udf("struct<n:bigint, ids:string, decoded:string>")
    def digest(rows: pa.Array) -> pa.Array:
        own, out = _ranks(ranks.value, pattern), []
        for row in rows:
            packed = row.as_py()
            listed = ",".join(map(own.numbers.__getitem__, memoryview(packed).cast("I")))
            out.append((len(packed) // 4, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(own.decode(packed)).hexdigest()))
        return pa.array(out, pa.struct({"n": pa.int64(), "ids": pa.string(), "decoded": pa.string()}))

    return digest(token_ids)


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(key, number, text) of overlapping chunks of the texts in (key, text), dealt to all tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                starts = range(0, len(text), chunk)
                for at in range(0, len(starts), 64):
                    some = starts[at:at + 64]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * len(some)), pa.array(range(at, at + len(some)), pa.int32()),
                         pa.array([text[start:start + chunk + overlap] for start in some])], ["key", "number", "text"])

    return texts.select("key", "text").mapInArrow(cut, "key string, number int, text string").repartition("key", "number")


def _encode_long(texts: DataFrame, ranks, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """(key, ids) of the texts in (key, text)."""

    @F.arrow_udf("struct<head:array<int>, tail:array<int>>")
    def split(chunks: pa.Array) -> pa.Array:
        borders = _ranks(ranks.value, pattern).borders
        both = []
        for text in chunks:
            text = text.as_py()
            # A text shorter than a full chunk ends with it, so nothing can follow that would decide otherwise.
            sure = len(text) - DECIDING * (len(text) == chunk + overlap)
            both.append({"head": borders(text, 0, min(overlap, sure)), "tail": [b - chunk for b in borders(text, chunk, sure)]})
        return pa.array(both, pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}))

    @F.arrow_udf("binary")
    def encode_between(chunks: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        encode = _ranks(ranks.value, pattern).encode
        return pa.array([encode(text.as_py()[start.as_py():end.as_py()]) for text, start, end in zip(chunks, starts, ends, strict=True)],
                        pa.binary())

    spark = texts.sparkSession
    chunks = write_parquet(_chunks(texts, chunk, overlap).withColumn("borders", split("text")), output_dir(spark, "text_chunks"))
    order = Window.partitionBy("key").orderBy("number")
    start = F.when(F.col("number") == 0, 0).otherwise(F.array_min(F.array_intersect(F.lag("borders.tail").over(order), F.col("borders.head"))))
    stitches = chunks.select("key", "number", start.alias("start")) \
        .select("*", (F.lead("start").over(order) + chunk).alias("end"), F.count_if(F.col("start").isNull()).over(Window.partitionBy("key")).alias("open"))
    stitches = write_parquet(stitches, output_dir(spark, "text_stitches"))
    # The last chunk has no next one and runs to the end of its text.
    parts = chunks.select("key", "number", "text").join(stitches.where("open = 0"), ["key", "number"]) \
        .select("key", "number", encode_between("text", "start", F.coalesce("end", F.lit(chunk + overlap))).alias("ids"))
    whole = chunks.join(stitches.where("open > 0"), ["key", "number"], "left_semi").select("key", "number", F.substring("text", 1, chunk).alias("text")) \
        .groupBy("key").agg(F.expr("listagg(text) WITHIN GROUP (ORDER BY number)").alias("text"))
    return parts.groupBy("key").agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY number)").alias("ids")) \
        .union(whole.select("key", _encode(F.col("text"), ranks, pattern)))


def add_token_ids(docs: DataFrame, ranks, id_col: str = "doc_id", text_col: str = "text", ids_col: str = "token_ids",
                  pattern: str = PIECES, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the packed token ids of its texts in ``ids_col`` (replaced if it exists).

    One row out per row in. Empty and null texts have no tokens (an empty
    binary value). Texts of more than ``chunk`` characters are encoded chunk by
    chunk, each distinct one a few times at most, whatever the number of its
    copies. ``id_col`` only spreads such copies and may repeat or be null.
    """
    text = F.col(text_col)
    kept = [F.col(c) for c in docs.columns if c != ids_col]
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = docs.where(~is_long).select(*kept, _encode(text, ranks, pattern).alias(ids_col))
    key = F.concat_ws("-", F.sha2(text, 256), F.pmod(F.hash(id_col), F.lit(SPREAD)))
    long = docs.where(is_long)
    encoded = _encode_long(long.select(key.alias("key"), text.alias("text")).dropDuplicates(["key"]), ranks, pattern, chunk, overlap)
    return short.union(long.select(F.struct(*kept).alias("row"), key.alias("key")).join(encoded, "key").select("row.*", "ids"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes decoded from them.

    Comparing ``decoded_sha256`` with the digest of the source text proves the
    round trip; ``ids_sha256`` compares tokenizations between systems.
    """
    ranks = load_ranks(spark)
    docs = add_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", digests(F.col("token_ids"), ranks).alias("d")) \
        .select("doc_id", F.col("d.n").alias("n_tokens"), F.col("d.ids").alias("ids_sha256"), F.col("d.decoded").alias("decoded_sha256"))
