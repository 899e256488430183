"""Link near-duplicate embeddings with navigable small-world graphs per shard.

Equal vectors count as one. The distinct ones of a label are dealt to shards
of bounded size, and each shard gets a hierarchical graph. Every vector then
searches every shard of its label. Some searches of each pair of shards are
audited against all vectors there, and so are searches for slightly changed
copies of the shard's own vectors, as the others may have no link there at all.
The beam is widened until the audit misses nothing, at last to the whole shard.
Candidates count by their exact cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.llm.graph import components
from tramlytics.llm.jaccard_join import whole_groups
from tramlytics.llm.own_ids import GIVEN, with_own_ids
from tramlytics.sources.store import checkpoint_folder

SHARD_ROWS = 8_000
NEIGHBOURS = 12
BUILD_BEAM = 32
AUDITED = 256


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, graph: list[dict[int, list[int]]] | None = None):
        self.vectors = vectors
        self.levels = graph if graph is not None else [{}]
        if graph is None:
            draw = np.random.default_rng(len(vectors)).random(len(vectors))
            for i, level in enumerate((-np.log(np.maximum(draw, 1e-9)) / np.log(NEIGHBOURS)).astype(int).tolist()):
                self._add(i, level)

    def search(self, query: np.ndarray, beam: int, level: int, entries: list[int]) -> list[tuple[float, int]]:
        """The ``beam`` nearest vectors found on one level: (cosine, index), best first."""
        links, seen = self.levels[level], set(entries)
        best = [(float(self.vectors[i] @ query), i) for i in entries]
        open_ = [(-s, i) for s, i in best]
        heapq.heapify(best)
        heapq.heapify(open_)
        while open_:
            s, i = heapq.heappop(open_)
            if len(best) >= beam and -s < best[0][0]:
                break
            new = [x for x in links[i] if x not in seen]
            if new:
                seen.update(new)
                for s, x in zip((self.vectors[new] @ query).tolist(), new):
                    if len(best) < beam or s > best[0][0]:
                        heapq.heappush(open_, (-s, x))
                        (heapq.heappush if len(best) < beam else heapq.heappushpop)(best, (s, x))
        return sorted(best, reverse=True)

    def entry(self, query: np.ndarray, level: int) -> list[int]:
        """Where to enter ``level``, coming down from the top."""
        at = [next(iter(self.levels[-1]))]
        for above in range(len(self.levels) - 1, level, -1):
            at = [self.search(query, 1, above, at)[0][1]]
        return at

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Near vectors that lie in different directions, then the nearest others."""
        ids = [i for _, i in found]
        between = self.vectors[ids] @ self.vectors[ids].T
        kept: list[int] = []
        for n, (s, _) in enumerate(found):
            if len(kept) < most and (not kept or between[n, kept].max() < s):
                kept.append(n)
        rest = [n for n in range(len(ids)) if n not in set(kept)]
        return [ids[n] for n in (kept + rest)[:most]]

    def _add(self, i: int, top: int) -> None:
        query = self.vectors[i]
        if self.levels[0]:
            known = min(top, len(self.levels) - 1)
            at = self.entry(query, known)
            for level in range(known, -1, -1):
                found = self.search(query, BUILD_BEAM, level, at)
                at = [x for _, x in found]
                links, most = self.levels[level], NEIGHBOURS * (2 if level == 0 else 1)
                links[i] = self._spread(found, NEIGHBOURS)
                for x in links[i]:
                    links[x].append(i)
                    if len(links[x]) > 2 * most:
                        sims = self.vectors[links[x]] @ self.vectors[x]
                        links[x] = self._spread(sorted(zip(sims.tolist(), links[x]), reverse=True), most)
        else:
            self.levels[0][i] = []
        while len(self.levels) <= top:
            self.levels.append({i: []})

    def within(self, query: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Indices of the vectors found with a cosine of ``least`` or more."""
        if beam >= len(self.vectors):
            return np.flatnonzero(self.vectors @ query >= least)
        at = self.entry(query, 0)
        found = [i for s, i in self.search(query, beam, 0, at) if s >= least]
        seen, links = set(found), self.levels[0]
        waiting = found[:]
        while waiting:  # what is as near may go on beyond the beam
            new = list({x for i in waiting for x in links[i]} - seen)
            seen.update(new)
            waiting = [x for x, s in zip(new, self.vectors[new] @ query) if s >= least] if new else []
            found += waiting
        return np.array(found, dtype=np.int64)


def changed_copies(vectors: np.ndarray, least: float) -> np.ndarray:
    """Copies of some unit vectors, each turned in a random direction until it hardly links with its original."""
    some = vectors[np.unique(np.linspace(0, len(vectors) - 1, AUDITED).astype(int))]
    aside = np.random.default_rng(len(vectors)).normal(size=some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cosine = least + 0.01 * (1 - least)
    return cosine * some + np.sqrt(1 - cosine**2) * aside


def close_pairs(world: SmallWorld, queries: np.ndarray, least: float) -> np.ndarray:
    """Matrix (query, vector) of cosines of ``least`` or more, at the beam that passes the audit."""
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    truth = queries[audited] @ world.vectors.T >= least
    # Where every query is audited, nothing is left to infer from copies.
    copies = changed_copies(world.vectors, least) if len(audited) < len(queries) else queries[:0]
    near = [np.flatnonzero(x) for x in copies @ world.vectors.T >= least]
    beam = 16
    while True:
        close = np.zeros((len(queries), len(world.vectors)), dtype=bool)
        for n in audited:
            close[n, world.within(queries[n], least, beam)] = True
        missed = (truth & ~close[audited]).any() or any(len(np.setdiff1d(x, world.within(q, least, beam))) for q, x in zip(copies, near))
        if beam >= len(world.vectors) or not missed:
            break
        beam *= 4
    for n in np.setdiff1d(np.arange(len(queries)), audited):
        close[n, world.within(queries[n], least, beam)] = True
    return close


def _unit(column, dims: int) -> np.ndarray:
    vectors = np.frombuffer(column, dtype=np.float64).reshape(-1, dims)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shards(classes: DataFrame) -> DataFrame:
    """One row per shard: its vectors, ids and sizes packed, with its graph."""

    def build(batches):
        for table in whole_groups(batches, "key"):
            keys = table["key"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for s, e in zip(cuts, cuts[1:]):
                part = table.slice(s, e - s).combine_chunks()
                dims = part["dims"][0].as_py()
                vectors = np.array(part["vector"].to_pylist(), dtype=np.float64)
                levels = SmallWorld(_unit(vectors.tobytes(), dims)).levels
                links = [np.array([x for i, to in level.items() for x in (i, len(to), *to)], np.int32).tobytes() for level in levels]
                row = [part["label"][0], dims, part["shard"][0], part["id"].to_numpy().tobytes(), part["copies"].to_numpy().tobytes(), vectors.tobytes(), links]
                yield pa.RecordBatch.from_arrays([pa.array([x.as_py() if isinstance(x, pa.Scalar) else x]) for x in row], names)

    names = ["label", "dims", "shard", "ids", "copies", "vectors", "links"]
    sized = classes.groupBy("label", "dims").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = classes.join(sized, ["label", "dims"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
    dealt = dealt.select(F.xxhash64("label", "dims", "shard").alias("key"), "label", "dims", "shard", "id", "copies", "vector")
    schema = "label string, dims bigint, shard bigint, ids binary, copies binary, vectors binary, links array<binary>"
    return dealt.repartition("key").sortWithinPartitions("key", "id").mapInArrow(build, schema)


def _graph(links: list[bytes]) -> list[dict[int, list[int]]]:
    levels = []
    for packed in links:
        flat, at, level = np.frombuffer(packed, np.int32).tolist(), 0, {}
        while at < len(flat):
            level[flat[at]] = flat[at + 2 : at + 2 + flat[at + 1]]
            at += 2 + flat[at + 1]
        levels.append(level)
    return levels


def _search(pairs: DataFrame, least: float) -> DataFrame:
    """For each vector with links in a pair of shards: their number, and one vector to be in a group with."""

    def run(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                row = {c: batch[c][n].as_py() for c in batch.schema.names}
                world = SmallWorld(_unit(row["vectors"], row["dims"]), _graph(row["links"]))
                queries, same = _unit(row["vectors2"], row["dims"]), row["shard"] == row["shard2"]
                close = close_pairs(world, queries, least)
                ids, ids2 = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ids2"], np.int64)
                copies, copies2 = np.frombuffer(row["copies"], np.int64), np.frombuffer(row["copies2"], np.int64)
                if same:
                    close |= close.T
                    np.fill_diagonal(close, False)
                rows, columns = spanning(close)
                a = [ids2[rows], ids2, *([] if same else [ids])]
                b = [ids[columns], *a[1:]]
                near = close.astype(np.float32)
                counts = [np.zeros(len(rows)), near @ copies, *([] if same else [copies2 @ near])]
                counts = np.rint(np.concatenate(counts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b)), pa.array(counts)], ["a", "b", "n"])

    return pairs.mapInArrow(run, "a bigint, b bigint, n bigint")


def spanning(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links (row, column) of a matrix as connect all that its links connect."""
    group, rows, columns = np.arange(close.shape[1]), [], []
    for row in np.flatnonzero(close.any(axis=1)):
        linked = np.flatnonzero(close[row])
        groups, first = np.unique(group[linked], return_index=True)
        rows += [row] * len(first)
        columns += linked[first].tolist()
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64)


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``.

    ``vectors`` has vec_id, embedding and label. Two rows link when
    their labels are equal and the cosine of their embeddings is ``least`` or
    more. Null labels, null, empty or zero embeddings, embeddings with a null
    or non-finite component, and embeddings of different length link with
    nothing. component_id is the smallest vec_id reachable by links, null only
    where no row in reach has one; rows that have it as their own id are kept.
    Rows without a vec_id, and rows that share one, are linked by themselves.
    """
    numbered = with_own_ids(vectors.select(F.col("vec_id").alias("doc_id"), "embedding", "label"))
    if GIVEN in numbered.columns:
        own = numbered.withColumnRenamed("doc_id", "vec_id")
        first = own.select(F.col("vec_id").alias("component_id"), F.col(GIVEN).alias("first"))
        found = link_vectors(own.drop(GIVEN), least).join(own.select("vec_id", GIVEN), "vec_id").join(first, "component_id")
        kept = F.col(GIVEN).eqNullSafe(F.col("first")).alias("kept")
        return found.select(F.col(GIVEN).alias("vec_id"), "n_links", F.col("first").alias("component_id"), kept)
    checkpoint_folder(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    good = rows.where(usable)
    classes = good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = classes.withColumn("dims", F.size("vector").cast("bigint")).checkpoint()
    shards = _shards(classes).checkpoint()
    other = shards.select("label", "dims", *(F.col(c).alias(c + "2") for c in ("shard", "ids", "copies", "vectors")))
    pairs = shards.join(other.hint("merge"), ["label", "dims"]).where("shard2 <= shard")
    found = _search(pairs.repartition(F.xxhash64("label", "dims", "shard", "shard2")), least).checkpoint()
    groups = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = classes.join(links, "id", "left").join(groups, "id", "left")
    known = known.select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    linked = good.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``link_vectors`` of the embeddings in ``folder``."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
