"""Vector codes, ranked search and ranked byte-level BPE against plain versions; all texts and vectors are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from twinseek.llm import ranked_bpe, ranked_search, vector_codes

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# ---------------------------------------------------------------- vector codes

def test_products_of_large_integers_are_exact():
    draw = np.random.default_rng(2)
    a, b = (draw.integers(-2 ** 28, 2 ** 28, (40, 16)) for _ in range(2))
    a[0], b[0] = -2 ** 28, 2 ** 28
    want = [[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a]
    assert vector_codes.exact_products(a, b).tolist() == want


def plain_codebooks(numbers: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cut = numbers.reshape(len(numbers), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()

    def codes() -> np.ndarray:
        return np.stack([((cut[:, None, p] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)

    for _ in range(rounds):
        at = codes()
        for p in range(parts):
            for k in set(at[:, p]):
                own = cut[at[:, p] == k, p]
                books[p, k] = own.sum(0) // len(own)
    at = codes()
    return books, at, sum(((cut[:, p] - books[p, at[:, p]]) ** 2).sum(1) for p in range(parts))


def test_vector_codes(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-3, 4, (300, 8)) * draw.choice([0.25, 900.0], (300, 1))  # many ties, and some large components
    good = [(i, [float(x) for x in v], i % 3 or None, "kept") for i, v in enumerate(vectors)]
    bad = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [None, *[1.0] * 7], 1, "x"), (904, [1.0] * 4, 1, "x")]
    rows = spark.createDataFrame(good + bad, "vec_id long, v array<float>, label int, error string").repartition(5)
    books = vector_codes.fit_codebooks(rows, "vec_id", "v", parts=2, entries=16, rounds=3)
    want, codes, errors = plain_codebooks(np.floor(vectors * 1024).astype(np.int64), 2, 16, 3)
    assert (books == want).all()
    coded = vector_codes.compress(rows, books, "v").withColumn("back", vector_codes.restore(F.col("code"), books)).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in coded] == list(range(300))
    assert [list(r["code"]) for r in coded] == codes.tolist() and [r["error"] for r in coded] == errors.tolist()
    off = np.array([r["back"] for r in coded]) * 1024 - 0.5 - np.floor(vectors * 1024)
    assert ((off ** 2).sum(1) == errors).all()


def test_vector_codes_without_vectors(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, v array<float>")
    books = vector_codes.fit_codebooks(rows, "vec_id", "v")
    assert books.size == 0 and vector_codes.compress(rows, books, "v").count() == 0


# ---------------------------------------------------------------- ranked search

def plain_ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold)))

    counted = [(i, terms(t)) for i, t in docs]
    documents, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * documents // length
            score = sum(times * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
                        for w, times in terms(text).items() if w in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_ranked_search(spark, monkeypatch):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcé1", k=draw.randint(1, 4))) for _ in range(150)]
    docs = [(i, " ".join(draw.choices(vocabulary[:draw.choice([12, 150])], k=draw.randint(1, 60))).title()) for i in range(700)]
    docs += [(i, docs[3][1]) for i in range(700, 760)]  # copies, so that equal scores go by id
    docs += [(760, None), (761, ""), (762, "?!"), (763, " ".join(draw.choices(vocabulary, k=500_000)))]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 12)))) for i in range(25)]
    items += [(30, docs[3][1]), (31, None), (32, ""), (33, "unheard-of")]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    want = plain_ranking(docs, items, 5)
    assert sorted(map(tuple, ranked_search.search_documents(rows, asked, top=5).collect())) == want
    # The same in small shards and with the items in several groups.
    monkeypatch.setattr(ranked_search, "CELLS", 5000)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 600)
    monkeypatch.setattr(ranked_search, "FIRST", 50)
    assert sorted(map(tuple, ranked_search.search_documents(rows, asked, top=5).collect())) == want
    assert ranked_search.search_documents(rows.where("false"), asked).count() == ranked_search.search_documents(rows, asked.where("false")).count() == 0


def test_blocks_are_skipped_only_below_their_bounds():
    draw = np.random.default_rng(6)
    kinds = draw.random((20, 60)) * (draw.random((20, 60)) < 0.2)
    values = np.floor(1000 * np.repeat(kinds, 100, 0) * draw.random((2000, 60)))
    shard = ranked_search.Shard(values)
    rows, bounds, summaries = shard.blocks(7)
    assert sorted(rows) == np.flatnonzero(values[:, 7]).tolist() and np.diff(bounds).max() <= ranked_search.BLOCK
    assert all((values[rows[a:b]].max(0) == s).all() for a, b, s in zip(bounds[:-1], bounds[1:], summaries, strict=True))
    terms, counts = np.array([7, 20, 33]), np.array([1, 2, 1])
    scores = values[:, terms] @ counts
    best = np.lexsort((np.arange(2000), -scores))[:10]
    found, got = shard.search(terms, counts, 1, 10)
    assert found.tolist() == best.tolist() and got.tolist() == scores[best].tolist()


# ---------------------------------------------------------------- tokens

def library() -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("published", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library(spark):
    draw = random.Random(3)
    parts = ["word", " Größe", "  ", "\n\n", " \t", "don't", "'ll", "!!'s", "日本語", "\U0001f44d‍", " 12345", "...", "'", "\r\n ", "<|endoftext|>"]
    mixed = ["".join(draw.choices(parts, k=draw.randint(0, 400))) for _ in range(60)]
    odd = [None, "", " ", "x" * 3000, "a" + " " * 500 + "b", "'" * 700 + "s", " ".join(["word"] * 600_000)]  # the last has 3 MB
    texts = mixed + odd + mixed[:3] * 10
    rows = spark.createDataFrame([(i % 50 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    ranks = ranked_bpe.load_ranks(spark)
    encode = library().encode_ordinary
    # Chunks of a few characters meet every kind of border, and pieces longer than the overlap.
    for docs, chunk, overlap in ((rows.where("length(text) < 10000 OR text IS NULL"), 50, 20), (rows, ranked_bpe.CHUNK, ranked_bpe.OVERLAP)):
        got = ranked_bpe.add_token_ids(docs, ranks, chunk=chunk, overlap=overlap).withColumn("back", ranked_bpe.decode(F.col("token_ids"), ranks)) \
            .withColumn("digests", ranked_bpe.digests(F.col("token_ids"), ranks)).collect()
        assert len(got) == docs.count()
        for row in got:
            ids = encode(row["text"] or "")
            assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["ids"] == "x"
            text = (row["text"] or "").encode()
            assert bytes(row["back"]) == text and tuple(row["digests"]) == (len(ids), *(
                hashlib.sha256(whole).hexdigest() for whole in (",".join(map(str, ids)).encode(), text)))


def test_tokens_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_bpe.add_token_ids(none, ranked_bpe.load_ranks(spark)).count() == 0
