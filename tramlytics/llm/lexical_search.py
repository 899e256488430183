"""Find the documents that best match each query's words, over a whole corpus.

A document's score is the sum, over the query's terms, of the term's weight
(rare terms weigh more) times its impact there (higher the more often it
occurs, lower in long documents). Scoring every document exactly for every
query is not needed:

1. One pass counts documents, terms, and the documents that hold each query term.
2. A second pass folds each document's impacts into a sketch: term hashes pick
   one of ``WIDTH`` places, and each place keeps the highest impact. Looking up
   a query's terms there gives a score that the document cannot exceed.
3. Documents are scored exactly in descending order of these bounds, until no
   bound reaches the lowest of the best scores so far.

Each task keeps its best documents per query, and Spark ranks those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramlytics.llm.bytewords import Block, blocks, words

BEST = 10
WIDTH = 1024
MAX_QUERY_BYTES = 4 << 20
BOUNDS_AT_ONCE = 4_000_000
FOUND = "item bigint, item_id bigint, doc_id bigint, score bigint"
# Terms are runs of letters and digits, or of characters outside ASCII.
NO_TERM = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])


@dataclass
class Queries:
    """Distinct terms of some queries, one query after the other."""

    items: list[int | None]
    vocabulary: np.ndarray  # all terms' hashes, ascending
    terms: np.ndarray  # places in the vocabulary
    repeats: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> "Queries":
        found = [words(block, NO_TERM) for block in blocks(pa.array([text for _, text in rows], pa.string()))]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(x.hashes for x in found)])
        owner = np.repeat(np.arange(len(rows)), np.concatenate([np.zeros(0, int), *(np.diff(x.borders) for x in found)]))
        vocabulary, term = np.unique(hashes, return_inverse=True)
        pair, repeats = np.unique(owner * len(vocabulary) + term, return_counts=True)
        owner, term = np.divmod(pair, max(1, len(vocabulary)))
        held, first = np.unique(owner, return_index=True)  # queries without terms find nothing
        return cls([rows[i][0] for i in held], vocabulary, term, repeats, np.append(first, len(term)))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place in the vocabulary of each hash, or -1."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at, -1)


def term_counts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of occurrences of each distinct term, and each text's number of terms."""
    found = words(block, NO_TERM)
    n = np.diff(found.borders)
    order = np.argsort(found.hashes)
    owner = np.repeat(np.arange(len(block)), n)[order]
    by = np.argsort(owner, kind="stable")
    owner, hashes = owner[by], found.hashes[order][by]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)])
    return owner[first], hashes[first], np.diff(np.append(first, len(owner))), n


def corpus_counts(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each query term."""
    size = len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                _, hashes, _, n = term_counts(block)
                at = queries.places(hashes)
                total[:size] += np.bincount(at[at >= 0], minlength=size)
                total[size:] += [np.count_nonzero(n), n.sum()]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(size + 2, dtype=np.int64)
    for place, n in rows.collect():  # one row a query term at most
        total[place] = n
    return int(total[size]), int(total[size + 1]), total[:size]


class Best:
    """The best documents of one query so far: (-score, no doc_id, doc_id), best first."""

    def __init__(self, most: int):
        self.most, self.rows, self.least = most, [], 1

    def add(self, scores: np.ndarray, ids: list[int | None]) -> None:
        new = [(-s, i is None, i or 0) for s, i in zip(scores.tolist(), ids) if s >= self.least]
        if new:
            self.rows = sorted(self.rows + new)[: self.most]
            if len(self.rows) == self.most:
                self.least = -self.rows[-1][0]


def _search_block(block: Block, ids: pa.Array, queries: Queries, weights: np.ndarray, mean: tuple[int, int], best: list[Best]) -> None:
    owner, hashes, times, n = term_counts(block)
    documents, terms = mean
    length = 25 + 75 * n * documents // max(1, terms)
    impact = 1_000_000_000 * times // (1000 * times + 8 * length[owner])
    sketch = np.zeros((WIDTH, len(block)), dtype=np.int64)
    np.maximum.at(sketch, ((hashes % np.uint64(WIDTH)).astype(np.int64), owner), impact)

    size = len(queries.vocabulary)
    at = queries.places(hashes)
    known = at >= 0
    held, impact = owner[known] * size + at[known], impact[known]
    order = np.argsort(held)
    held, impact = np.append(held[order], -1), np.append(impact[order], 0)

    def exact(texts, terms, weight):
        key = texts[:, None] * size + terms
        place = np.searchsorted(held[:-1], key)
        return np.where(held[place] == key, impact[place], 0) @ weight

    places = (queries.vocabulary[queries.terms] % np.uint64(WIDTH)).astype(np.int64)
    borders, q = queries.borders, 0
    while q < len(best):
        to = max(q + 1, int(np.searchsorted(borders, borders[q] + BOUNDS_AT_ONCE // len(block), "right")) - 1)
        to, s = min(to, len(best)), borders[q]
        span = slice(s, borders[to])
        bounds = np.add.reduceat(sketch[places[span]] * weights[span, None], borders[q:to] - s, axis=0)
        least = np.array([x.least for x in best[q:to]])
        for i in np.flatnonzero((bounds >= least[:, None]).any(axis=1)):
            mine = slice(borders[q + i], borders[q + i + 1])
            bound, found = bounds[i], best[q + i]
            texts = np.flatnonzero(bound >= found.least)
            texts = texts[np.argsort(-bound[texts], kind="stable")]
            done, step = 0, found.most
            while done < len(texts) and bound[texts[done]] >= found.least:
                part = texts[done : done + step]
                found.add(exact(part, queries.terms[mine], weights[mine]), ids.take(pa.array(part)).to_pylist())
                done, step = done + step, 2 * step
        q = to


def _search(docs: DataFrame, rows: list[tuple[int | None, str]], most: int) -> DataFrame:
    """The best documents of each task for each query: item, item_id, doc_id, score."""
    queries = Queries.of(rows)
    if not queries.items:
        return docs.sparkSession.createDataFrame([], FOUND)
    documents, terms, holders = corpus_counts(docs, queries)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    weights = weight[queries.terms] * queries.repeats

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in queries.items]
        for batch in batches:
            for block in blocks(batch["text"]):
                _search_block(block, batch["doc_id"].slice(block.first, len(block)), queries, weights, (documents, terms), best)
        out = [(i, queries.items[i], None if none else doc, -score) for i, x in enumerate(best) for score, none, doc in x.rows]
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = BEST) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``most`` best documents of each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Only documents
    with a score above 0 are listed; equal scores are in the order of doc_id,
    null last. Null texts have no terms. Repeated rows of ``docs`` are ranked
    one by one, repeated rows of ``queries`` count once, and different texts
    with one item_id are ranked apart. Large query sets are searched in
    blocks of about ``MAX_QUERY_BYTES`` of text, each over all documents.
    """
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    parts = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MAX_QUERY_BYTES + 1
    found = []
    for part in range(parts):
        chosen = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = sorted((tuple(r) for r in chosen.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        found.append(_search(docs, rows, most).withColumn("part", F.lit(part)))
    order = Window.partitionBy("part", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder`` that best match each of its benchmark texts."""
    docs, queries = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs, queries)
