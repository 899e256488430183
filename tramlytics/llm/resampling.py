"""Draw the documents most like a target text set, by importance resampling.

Texts are compared by hashed word runs: each run of 1 to ``n`` words falls into
one of ``buckets``. A bucket's gain is the log of how much more frequent it is
in the target than in the documents, and a document weighs the sum of its
runs' gains. Adding Gumbel noise to the weights and taking the highest scores
draws without replacement, in proportion to the weights.

Inside tasks the texts of a block are joined with separators, so that one
regex pass finds all words. The separators' places, looked up by binary search,
tell which text a run belongs to and rule out runs across two texts.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.llm.bytewords import blocks
from tramlytics.llm.own_ids import GIVEN, with_own_ids
from tramlytics.plans.ordering import consecutive_index
from tramlytics.sources.store import checkpoint_folder

N_WORDS = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

SEPARATOR = b"\xff"  # occurs in no UTF-8 text
# Words are runs of digits, letters a-z and characters outside ASCII.
_ITEMS = re.compile(rb"\xff|[0-9a-z\x80-\xfe]+")


def hashed_runs(texts: list[bytes], n: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to ``n`` words, and each text's number of words."""
    found = _ITEMS.findall(SEPARATOR.join(texts).lower())
    borders, at = np.empty(len(texts) - 1, dtype=np.int64), -1
    for i in range(len(borders)):
        borders[i] = at = found.index(SEPARATOR, at + 1)
    owners, hashes = [], []
    for k in range(1, n + 1):
        runs = found if k == 1 else map(b" ".join, zip(*(found[i:] for i in range(k))))
        first = np.arange(max(0, len(found) - k + 1))
        owner = np.searchsorted(borders, first)
        whole = owner == np.searchsorted(borders, first + k - 1, "right")
        owners.append(owner[whole])
        hashes.append(np.fromiter(map(crc32, runs), np.int64, len(first))[whole] % buckets)
    return np.concatenate(owners), np.concatenate(hashes), np.diff(borders, prepend=-1, append=len(found)) - 1


def _blocks_of_runs(column: pa.Array, n: int, buckets: int):
    """First row and size of each block of texts, with its ``hashed_runs``."""
    for block in blocks(column):
        data = block.data.tobytes()
        texts = [data[a:b] for a, b in zip(block.borders.tolist(), block.borders[1:].tolist())]
        yield block.first, len(block), hashed_runs(texts, n, buckets)


def bucket_counts(docs: DataFrame, n: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, (_, bucket, _) in _blocks_of_runs(batch["text"], n, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n_runs in rows.collect():  # one row a bucket at most
        total[bucket] = n_runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down, with one run added to every bucket."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    odds = ((t + 1) * s_all / ((s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in odds], dtype=np.int64)


def gumbel(doc_id: int | None, seed: int) -> int:
    """Noise of a document in thousandths, the same in every run (a missing doc_id counts as an empty text)."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _scores(docs: DataFrame, seeds: str, gains: np.ndarray, n: int, seed: int) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, size, (owner, bucket, n_words) in _blocks_of_runs(batch["text"], n, len(gains)):
                weight = np.bincount(owner, gains[bucket], size).astype(np.int64)
                noise = np.array([gumbel(i, seed) for i in batch["seed"].slice(at, size).to_pylist()], dtype=np.int64)
                columns = [n_words, np.bincount(owner, minlength=size), weight, weight + noise]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, size), batch["seed"].slice(at, size), *map(pa.array, columns)],
                    ["doc_id", "seed", "n_words", "n_features", "weight", "score"],
                )

    schema = "doc_id bigint, seed bigint, n_words bigint, n_features bigint, weight bigint, score bigint"
    return docs.select("doc_id", F.col(seeds).alias("seed"), "text").mapInArrow(score, schema)


def importance_ranks(
    docs: DataFrame, target: DataFrame, n=N_WORDS, buckets=BUCKETS, least_words=LEAST_WORDS, percent=PERCENT, seed=SEED
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document.

    ``docs`` has doc_id and text, ``target`` text. Of the documents with
    ``least_words`` words, ``percent`` in a hundred are drawn (rounded down),
    those with the highest scores; equal scores go to the smaller doc_id, null
    last. rank counts them from 1 and is null for all others. Null and empty
    texts have no features and weigh 0; repeated rows are ranked one by one.
    An empty ``target`` still gives a draw, from smoothed counts alone.
    """
    return _ranks(docs, "doc_id", target, n, buckets, least_words, percent, seed).drop("seed")


def _ranks(docs, seeds, target, n, buckets, least_words, percent, seed):
    checkpoint_folder(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, n, buckets), bucket_counts(target, n, buckets))
    scores = _scores(docs, seeds, gains, n, seed).checkpoint()
    able = scores.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("seed"), "doc_id", "n_features"]
    ranked = consecutive_index(able, order, start=1, name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scores.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint")))


def resampled(
    docs: DataFrame, target: DataFrame, n=N_WORDS, buckets=BUCKETS, least_words=LEAST_WORDS, percent=PERCENT, seed=SEED
) -> DataFrame:
    """The documents that ``importance_ranks`` draws, with all their columns."""
    rows = with_own_ids(docs)
    given = GIVEN if rows is not docs else "doc_id"
    ranks = _ranks(rows, given, target, n, buckets, least_words, percent, seed)
    drawn = rows.join(ranks.where("rank is not null").select("doc_id"), "doc_id", "left_semi")
    return drawn.select(*(F.col(given).alias("doc_id") if c == "doc_id" else F.col(f"`{c}`") for c in docs.columns))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Draw from the documents in ``folder`` those most like its benchmark texts."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance_ranks(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
