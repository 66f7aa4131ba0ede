"""Ranked lexical search: the best documents for every item of a query table, found exactly.

Scores sum, over the terms of an item, the rarity of the term times a
saturating share of its occurrences in the document, all in integers.

Documents are dealt to shards. In a shard every posting list that a query
needs is cut into blocks of documents that resemble each other, and a block
keeps the largest value that each term has in it. The inner product of a query
with that summary bounds the score of every document in the block, so a block
is skipped only when none of its documents can be among the best. Alike
documents give tight summaries, which is what makes most blocks fall away.

Queries travel to the shards in groups of bounded size; of the documents only
the best per item and shard are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinseek.session import output_dir, ship_package
from twinseek.sources.sinks import write_parquet
from twinseek.sources.tables import read_table

# Documents returned per item.
TOP = 20

# Most documents of a block.
BLOCK = 32

# Cells of a shard's table of documents and query terms, which bounds its memory.
CELLS = 1 << 22

# Bytes of item texts that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 18

# Documents searched first, in one task, for scores that the best documents of each item reach at least.
FIRST = 4096

# Bytes of a text that are split into terms at a time.
PART = 1 << 20

# Terms are runs of ASCII letters, digits and characters beyond ASCII, so on UTF-8 every other byte separates.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text with A to Z in lower case, a part of the text at a time."""
    folded, at = text.translate(FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + PART)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def count_query_terms(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): number of terms of every document, and how often it holds each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()):
                size, found = 0, Counter()
                for words in terms_of(text.as_py() or b""):
                    size += len(words)
                    found.update(filter(vocabulary.__contains__, words))
                sizes.append(size)
                terms.extend(map(vocabulary.__getitem__, found))
                counts.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n long, terms array<int>, counts array<long>")


class Shard:
    """Posting lists over one table of documents (rows) and the values of their terms (columns)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.most = values.max(0)
        # A few random projections are enough to tell which documents are alike.
        draw = np.random.default_rng(5).standard_normal((values.shape[1], 16)).astype(np.float32)
        place = values.astype(np.float32) @ draw
        self.place = place / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a term block by block, where each block starts and ends, and the summaries of the blocks.

        A list of one block has no summary, which would take longer to make than to look at the documents.
        """
        if term not in self.lists:
            rows = np.flatnonzero(self.values[:, term])
            if len(rows) <= BLOCK:
                self.lists[term] = rows, np.array([0, len(rows)]), np.broadcast_to(np.inf, (1, self.values.shape[1]))
                return self.lists[term]
            centres = self.place[rows[::BLOCK]]
            group = (self.place[rows] @ centres.T).argmax(1)
            order = np.argsort(group, kind="stable")
            starts = np.union1d(np.flatnonzero(np.diff(group[order], prepend=-1)), np.arange(0, len(rows), BLOCK))
            rows = rows[order]
            self.lists[term] = rows, np.append(starts, len(rows)), np.maximum.reduceat(self.values[rows], starts)
        return self.lists[term]

    def search(self, terms: np.ndarray, counts: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the best ``top`` documents that score at least ``least``; of equal ones the first rows."""
        reach = self.most[terms] * counts
        rest = reach.sum()
        seen = np.zeros(len(self.values), bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.values.dtype)
        for i in np.argsort(-reach, kind="stable"):
            if rest < least:
                break  # documents without any of the terms done so far cannot score enough
            rest -= reach[i]
            if not reach[i]:
                continue
            members, bounds, summaries = self.blocks(terms[i])
            most = summaries[:, terms] @ counts
            open_blocks, step = np.argsort(-most, kind="stable"), 4
            while len(open_blocks := open_blocks[most[open_blocks] >= least]):
                some, open_blocks = open_blocks[:step], open_blocks[step:]
                step *= 2
                new = np.concatenate([members[bounds[b]:bounds[b + 1]] for b in some])
                new = new[~seen[new]]
                seen[new] = True
                rows = np.append(rows, new)
                scores = np.append(scores, self.values[np.ix_(new, terms)] @ counts)
                best = np.lexsort((rows, -scores))[:top]
                rows, scores = rows[best], scores[best]
                if len(rows) == top:
                    least = max(least, scores[-1])
        return rows[scores >= least], scores[scores >= least]


def _search_shards(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int,
                   least: np.ndarray, top: int) -> DataFrame:
    """(item, id, score): the best documents of every shard for each query, by the query's number."""
    longest = max(int(counts.sum()) for _, counts in queries)
    size = max(1, CELLS // len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))  # equal scores go by id
            for at in range(0, len(batch), size):
                ids, n, terms, counts = batch.slice(at, size).columns
                row = np.repeat(np.arange(len(ids)), pc.list_value_length(terms).to_numpy())
                column, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                norm = 75 + 25 * n.to_numpy() * documents // length
                value = weights[column] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[row]))
                # Sums below 2^53 are exact in doubles, whose matrix products are fast.
                values = np.zeros((len(ids), len(weights)), np.float64 if longest * int(value.max(initial=0)) < 1 << 53 else np.int64)
                values[row, column] = value
                shard = Shard(values)
                found = [shard.search(*query, floor, top) for query, floor in zip(queries, least, strict=True)]
                item = np.repeat(np.arange(len(queries)), [len(rows) for rows, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item), ids.take(pa.array(np.concatenate([rows for rows, _ in found]))),
                     pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64))], ["item", "id", "score"])

    return counted.select("id", "n", "terms", "counts").where("size(terms) > 0") \
        .mapInArrow(search, f"item long, id {counted.schema['id'].dataType.simpleString()}, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_group(docs: DataFrame, id_col: str, text_col: str, texts: list[str | None], top: int) -> DataFrame | None:
    """(item, rank, id, score) for the texts of one group, by their number."""
    queries = [Counter(word for words in terms_of((text or "").encode()) for word in words) for text in texts]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*queries)))}
    if not vocabulary:
        return None
    packed = [(np.array([vocabulary[w] for w in query], np.int64), np.array(list(query.values()), np.int64)) for query in queries]
    counted = write_parquet(count_query_terms(docs, id_col, text_col, vocabulary), output_dir(docs.sparkSession, "query_terms"))
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return None
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))])
    least = np.ones(len(packed), np.int64)
    first = _search_shards(counted.limit(FIRST), packed, weights, documents, length, least, top)
    for item, score in _ranked(first, top).where(F.col("rank") == top).select("item", "score").collect():
        least[item] = score
    return _ranked(_search_shards(counted, packed, weights, documents, length, least, top), top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                     item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item id, rank, document id, score) of the ``top`` best documents with a score above 0 for every row of ``items``.

    Equal scores go by ascending document id, with missing ids last. Null and
    empty texts, of documents or items, have no terms and are never found or
    find nothing. Repeated document rows are ranked one by one; items equal in
    id and text are searched once, and an id with several texts gets a ranking
    for each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // QUERY_BYTES)
    schema = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {schema}, rank int, id {docs.schema[id_col].dataType.simpleString()}, score long")
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        found = _search_group(docs, id_col, text_col, [row["text"] for row in own], top) if own else None
        if found is not None:
            names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(own)], f"item long, item_id {schema}")
            result = result.union(found.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    return result.toDF(item_id_col, "rank", id_col, "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item, to see where a benchmark's subject matter stands in the corpus."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
