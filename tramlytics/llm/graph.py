"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.sources.store import checkpoint_folder

LINKS_A_TASK = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in the links (a, b), ascending, and the smallest id that each reaches."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(ids))
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return ids, ids[root]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each id to the smallest that it reaches through them."""
    held = [(x["a"].to_numpy(), x["b"].to_numpy()) for x in batches]
    if held:
        ids, lowest = smallest_reachable(*map(np.concatenate, zip(*held)))
        moved = ids != lowest
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(lowest[moved])], ["a", "b"])


def components(links: DataFrame, links_a_task: int = LINKS_A_TASK) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id``, ``component_id``.

    ``links`` has two bigint columns of ids; nulls and links of an id to
    itself are ignored, repeats do no harm. Tasks of about ``links_a_task``
    links first contract what they hold; links that fit into one task are
    done then. Otherwise each round points the larger neighbours of an id,
    then the smaller ones, at the smallest id around it, until nothing moves.
    The number of links never grows, and a hub with very many links only
    meets aggregation with a map-side part and plain joins. Every round is
    checkpointed to the shared folder.
    """
    checkpoint_folder(links.sparkSession)
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
        .checkpoint()
    )
    tasks = max(1, -(-edges.count() // links_a_task))
    edges = edges.repartition(tasks).mapInArrow(_contracted, "a bigint, b bigint").checkpoint()
    before = None
    while tasks > 1:
        around = edges.union(edges.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = lowest.withColumnRenamed("m", "b").union(moved).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return found.union(found.select("component_id", "component_id").distinct())
