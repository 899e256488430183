"""Group documents whose word shingle sets are similar, by skipping related sets.

Documents with equal sets count as one set. Every set is listed under its
smallest shingle hashes; sets with no hash in common there are not similar.
Lists are ordered by set size, so only a block of each, the sizes a similar
set can have, is looked at, and sketches rule out most of that block. What is
left falls into small clusters. Inside a cluster whole sets are compared, each
one's answers derived from those of the set before it: only the shingles in
which the two differ are looked up.

A similar pair shares each of the listed hashes with a chance of at least the
similarity. So many are listed (16 at 0.85), or all that an exact index needs
where that is fewer, that a pair at the border stays unlisted with a chance of
1e-13; the sketches that spare comparisons are set for the same chance. That
is as rare as a clash of the 64-bit hashes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.llm.bytewords import blocks, mix, shingles, words
from tramlytics.llm.graph import components
from tramlytics.llm.own_ids import GIVEN, with_own_ids
from tramlytics.llm.url_rules import Bloom
from tramlytics.plans.ordering import running_sum
from tramlytics.sources.store import checkpoint_folder

SKETCH = 64
PART_SHINGLES = 2_000_000
MAX_FILTER_BYTES = 64 << 20


def listed_hashes(percent: int) -> int:
    """Smallest hashes of which a pair at the border shares one but for a chance of about 1e-13."""
    return int(np.ceil(-13 / np.log10(max(1 - percent / 100, 1e-13))))


def least_matches(percent: int) -> int:
    """Equal sketch bytes that a pair at the border has but for a chance of about 1e-13."""
    q, p = 1.0, percent / 100
    while q > 0.02:
        lost = q * np.log(q / p) + (1 - q) * np.log(max(1 - q, 1e-12) / (1 - p)) if q < 1 else 0
        if q < p and SKETCH * lost > 30:
            break
        q -= 1 / SKETCH
    return max(0, int(q * SKETCH))


def document_sets(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id (hash of the set), listed hashes and sketch of each document."""
    most = listed_hashes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                value, borders = shingles(words(block), k)
                sizes = np.diff(borders)
                owner = np.repeat(np.arange(len(block)), sizes)
                total = np.concatenate([[0], np.cumsum(mix(value ^ np.uint64(k)))]).astype(np.uint64)
                need = np.minimum(most, sizes - -(-percent * sizes // 100) + 1) * (sizes > 0)
                listed = np.arange(len(value)) - borders[owner] < need[owner]
                bin_ = (value >> np.uint64(58)).astype(np.int64) + owner * SKETCH
                first = np.flatnonzero(np.diff(bin_, prepend=-1))
                sketch = np.zeros(len(block) * SKETCH, dtype=np.uint8)
                sketch[bin_[first]] = value[first].astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, len(block)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array((total[borders[1:]] - total[borders[:-1]]).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(need)]).astype(np.int32)), pa.array(value[listed].view(np.int64))),
                        pa.array([x.tobytes() for x in sketch.reshape(-1, SKETCH)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "listed", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id bigint, listed array<bigint>, sketch binary"
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut rows that arrive sorted by ``key`` so that no key is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(column, column[-1]))
        if cut or held and held[-1][key][-1].as_py() != column[0]:
            if cut or held:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _clustered(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all sets which may be similar, and few others.

    ``entries`` has token, n, id and sketch; a list is the entries of one
    token. A list gives less pairs than it has entries, however alike they are.
    """
    least = least_matches(percent)

    def run(batches):
        for table in whole_groups(batches, "token"):
            token, n, ids = (table[c].to_numpy() for c in ("token", "n", "id"))
            edges = np.flatnonzero(np.diff(token)) + 1
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(token)]])
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)
            a, b = [], []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                size, sketch, free = n[s:e], sketches[s:e], np.ones(e - s, dtype=bool)
                for seed in range(e - s):
                    waiting = [seed] if free[seed] else []
                    free[seed] = False
                    while waiting:
                        i = waiting.pop()
                        block = slice(np.searchsorted(size, -(-size[i] * percent // 100)), np.searchsorted(size, size[i] * 100 // percent, "right"))
                        rest = block.start + np.flatnonzero(free[block])
                        rest = rest[(sketch[rest] == sketch[i]).sum(axis=1) >= least]
                        free[rest] = False
                        waiting += rest.tolist()
                        a.append(np.full(len(rest), ids[s + i]))
                        b.append(ids[s + rest])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    lists = entries.repartition("token").sortWithinPartitions("token", "n", "id")
    return lists.mapInArrow(run, "a bigint, b bigint").distinct()


def links_between(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links (by position) to connect whatever similar sets connect.

    The sets' overlaps with one set are derived from their overlaps with the
    set before it, by the shingles that only one of the two has.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    value = np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    group, links = np.arange(len(sets)), []
    overlap, last = np.zeros(len(sets), dtype=np.int64), np.zeros(0, dtype=np.uint64)

    def holders(shingles):
        low, high = np.searchsorted(value, shingles), np.searchsorted(value, shingles, "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(owner[at], minlength=len(sets))

    open_ = np.ones(len(sets), dtype=bool)
    # A link shows from both its ends, so the largest group is only looked at from outside.
    while (outside := open_ & (group != np.bincount(group).argmax())).any():
        i = int(outside.argmax())
        own, open_[i] = sets[i], False
        overlap += holders(np.setdiff1d(own, last, assume_unique=True)) - holders(np.setdiff1d(last, own, assume_unique=True))
        last = own
        similar = np.flatnonzero(100 * overlap >= percent * (sizes + sizes[i] - overlap))
        for j in similar[group[similar] != group[i]]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _similar(docs: DataFrame, clusters: DataFrame, k: int, percent: int) -> DataFrame:
    """Links (a, b) inside clusters (id, n, cluster), by whole sets."""
    count = clusters.count()
    # The filter spares texts outside clusters; where it would be too large, every set is made and joined.
    known = Bloom.sized(count, 0.01, 1).filled(clusters.select("id")) if count * 10 // 8 <= MAX_FILTER_BYTES else None

    def sets(batches):
        for batch in batches:
            if known is not None:
                batch = batch.filter(pa.array(known.holds(batch["doc_id"].to_numpy().view(np.uint64))))
            for block in blocks(batch["text"]):
                value, borders = shingles(words(block), k)
                found = [value[a:b].tobytes() for a, b in zip(borders, borders[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)), pa.array(found, pa.binary())], ["id", "shingles"]
                )

    # A large cluster is cut into parts by set size; each pair of parts with sizes in reach is one piece of work.
    placed = running_sum(clusters.withColumn("order", F.struct("n", "id")), "cluster", "order", "n", "upto")
    placed = placed.select("id", "n", "cluster", F.floor(F.col("upto") / PART_SHINGLES).alias("part")).checkpoint()
    parts = placed.groupBy("cluster", "part").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = parts.select("cluster", F.col("part").alias("part2"), F.col("low").alias("low2"))
    work = parts.join(other, "cluster").where(f"part2 >= part and 100 * high >= {percent} * low2")
    work = work.select("cluster", F.xxhash64("cluster", "part", "part2").alias("work"), F.explode(F.array_distinct(F.array("part", "part2"))).alias("part"))
    rows = (
        docs.select("doc_id", "text").mapInArrow(sets, "id bigint, shingles binary")
        .join(placed.join(work, ["cluster", "part"]), "id")
        .select("work", "n", "id", "shingles")
        .repartition("work")
        .sortWithinPartitions("work", "n", "id")
    )

    def compare(batches):
        for table in whole_groups(batches, "work"):
            work, ids = table["work"].to_numpy(), table["id"].to_numpy()
            held = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["shingles"]]
            cuts = [0, *(np.flatnonzero(np.diff(work)) + 1), len(work)]
            found = [(ids[s + i], ids[s + j]) for s, e in zip(cuts, cuts[1:]) for i, j in links_between(held[s:e], percent)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.mapInArrow(compare, "a bigint, b bigint")


def similar_groups(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Sets of distinct ``k``-word shingles link at a Jaccard similarity of
    ``percent`` or more; component_id is the smallest doc_id reachable by
    links. A text with fewer words has its word sequence as one shingle; null
    texts and texts without words are alone. ``docs`` has doc_id and text.
    Every row is reported and linked by itself, also where doc_ids are null or
    repeated; component_id is null where no row in reach has a doc_id.
    """
    rows = with_own_ids(docs.select("doc_id", "text"))
    if GIVEN in rows.columns:
        first = rows.select(F.col("doc_id").alias("component_id"), F.col(GIVEN).alias("_first"))
        found = similar_groups(rows, k, percent).join(rows.select("doc_id", GIVEN), "doc_id").join(first, "component_id")
        return found.select(F.col(GIVEN).alias("doc_id"), "n_shingles", F.col("_first").alias("component_id"))
    checkpoint_folder(docs.sparkSession)
    sets = document_sets(docs, k, percent).checkpoint()
    classes = (
        sets.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.min_by(F.struct("listed", "sketch"), "doc_id").alias("x"))
        .select("set_id", F.col("n_shingles").alias("n"), "id", "x.*")
        .checkpoint()
    )
    entries = classes.select(F.explode("listed").alias("token"), "n", "id", "sketch")
    clusters = components(_clustered(entries, percent)).withColumnRenamed("component_id", "cluster")
    clusters = classes.select("id", "n").join(clusters, "id").checkpoint()
    groups = components(_similar(docs, clusters, k, percent))
    named = classes.select("set_id", F.col("n").alias("n_shingles"), "id").join(groups, "id", "left")
    named = named.select("set_id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return sets.join(named, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``similar_groups`` of the documents in ``folder``."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
