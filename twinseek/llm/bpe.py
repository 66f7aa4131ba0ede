"""Byte-pair encoding and decoding with a published byte-level vocabulary.

Texts are split by the byte-level pre-tokenizer's pattern; each piece starts
as single-byte symbols in a doubly linked list, and a priority queue holds the
possible merges by rank. Popped entries whose symbols have changed since are
stale and skipped, so a piece of n bytes costs O(n log n) however long it is.
Decoding concatenates the vocabulary strings.

Token ids travel packed, as little-endian unsigned 32-bit integers in a binary
column: the layout that training jobs read, at a quarter of the cost of an
array column.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import ship_package
from twinseek.sources.tables import read_table

# Pieces that the byte-level pre-tokenizer of the vocabulary cuts a text into.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# A space before white space or the end of a text; any other space starts a piece, so texts may be cut there.
INNER_SPACE = re.compile(r" (?:\s|$)").search

# Encoded strings remembered per Python worker; a full memory is emptied, which costs time but no result.
REMEMBERED = 1 << 19


def _symbol_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, as character -> byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Memory(dict):
    """Packed token ids by string, computed on first use."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, string: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self.compute(string)
        if len(string) <= 64:
            self[string] = packed
        return packed


class Vocabulary:
    """A byte-level BPE vocabulary: merge ranks, token bytes and special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = _symbol_bytes()
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = {i: t.encode() if t in special else bytes(to_byte[c] for c in t) for t, i in vocab.items()}
        self.token_bytes |= {i: t.encode() for t, i in special.items()}
        self.byte_ids = [0] * 256
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        # Two neighbouring symbols are looked up as one integer, left id << 32 | right id.
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged.append((vocab[left], vocab[right], vocab[left + right]))
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") \
            if special else None
        self.find_pieces = regex.compile(PIECES).findall
        self.pieces = _Memory(lambda piece: self.merge(piece.encode()))
        self.words = _Memory(lambda word: self.encode_pieces(" " + word))

    def merge(self, piece: bytes) -> bytes:
        """Packed token ids of one piece.

        The queue holds rank << 32 | position, so equal ranks merge from the left.
        """
        ids = [self.byte_ids[b] for b in piece]
        n, rank_of, merged = len(ids), self.ranks.get, self.merged
        queue = [rank << 32 | i for i in range(n - 1) if (rank := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        if queue:
            heapify(queue)
            before, after = list(range(-1, n - 1)), list(range(1, n + 1))
            ids.append(-1)
            while queue:
                entry = heappop(queue)
                i = entry & 0xFFFFFFFF
                left, right, new = merged[entry >> 32]
                j = after[i]
                if ids[i] != left or ids[j] != right:
                    continue  # stale: one of the two symbols has been merged since
                ids[i], ids[j] = new, -1
                after[i] = k = after[j]
                if k < n:
                    before[k] = i
                    if (rank := rank_of(new << 32 | ids[k])) is not None:
                        heappush(queue, rank << 32 | i)
                if (h := before[i]) >= 0 and (rank := rank_of(ids[h] << 32 | new)) is not None:
                    heappush(queue, rank << 32 | h)
            ids = [i for i in ids if i >= 0]
        return array("I", ids).tobytes()

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.find_pieces(text)))

    def encode_plain(self, text: str) -> bytes:
        """Packed token ids of a text without special tokens, word by word where its spaces allow."""
        if INNER_SPACE(text):
            return self.encode_pieces(text)
        first, *words = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text; special tokens spelled out in it become their ids."""
        if self.split_special is None:
            return self.encode_plain(text)
        return b"".join(self.special.get(part) or self.encode_plain(part) for part in self.split_special.split(text))

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, memoryview(packed).cast("I"))).decode(errors="replace")


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def load_vocabulary(spark: SparkSession, path: str | None = None):
    """Read a vocabulary file on the driver and broadcast it (a few MB, of a size fixed by the file).

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, vocabulary) -> Column:
    """Packed token ids of every text (null counts as empty)."""

    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        to_ids = _vocabulary(vocabulary.value).encode
        return pa.array([to_ids(t.as_py() or "") for t in texts], pa.binary())

    return encode_texts(text)


def decode(token_ids: Column, vocabulary) -> Column:
    """The text of packed token ids; null stays null."""

    @F.arrow_udf("string")
    def decode_ids(rows: pa.Array) -> pa.Array:
        to_text = _vocabulary(vocabulary.value).decode
        return pa.array([None if r.as_py() is None else to_text(r.as_py()) for r in rows], pa.string())

    return decode_ids(token_ids)


def add_token_ids(docs: DataFrame, vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of its texts in ``ids_col`` (replaced if it exists).

    One row out per row in, whatever its other columns hold; an empty or null
    text has no tokens (an empty binary value).
    """
    return docs.withColumn(ids_col, encode(F.col(text_col), vocabulary))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them.

    Comparing ``decoded_sha256`` with the digest of the source text proves the
    round trip; ``ids_sha256`` compares tokenizations between systems.
    """
    vocabulary = load_vocabulary(spark)
    docs = add_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return docs.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"))
