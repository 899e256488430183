"""Judge urls by listed hosts and paths, without joining the pages to the lists.

Each list becomes a cascade of Bloom filters. The first level holds the listed
keys; the next holds the corpus keys that the first lets through by mistake;
the third the listed keys that the second catches by mistake, and so on until
none is left. Over the corpus it was built for, the cascade's answers are
exact. Its size follows the list (a few bits a key and level), not the pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.llm.bytewords import mix
from tramlytics.sources.store import checkpoint_folder

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
MAX_FILTER_BYTES = 64 << 20


@dataclass
class Bloom:
    """A Bloom filter over 64-bit keys; ``salt`` sets its hashes apart from other levels'."""

    bits: int
    hashes: int
    salt: int
    words: np.ndarray = field(repr=False, default=None)

    @classmethod
    def sized(cls, keys: int, false_positives: float, salt: int) -> "Bloom":
        rate = min(0.5, max(false_positives, 1e-12))
        bits = max(64, math.ceil(-max(keys, 1) * math.log(rate) / math.log(2) ** 2))
        return cls(bits, max(1, round(-math.log2(rate))), salt)

    def positions(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(self.hashes):
            yield mix(keys ^ np.uint64((self.salt * 64 + i + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(self.bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for at in self.positions(keys):
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return found

    def filled(self, keys: DataFrame) -> "Bloom":
        """Set the bits of a one-column table of keys; tasks send distinct words of bits only."""

        def run(batches):
            for batch in batches:
                at = np.unique(np.concatenate([[], *self.positions(_unsigned(batch[0]))]).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))],
                    ["word", "bits"],
                )

        self.words = np.zeros((self.bits + 63) // 64, dtype=np.uint64)
        for row in keys.mapInArrow(run, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).collect():
            self.words[row["word"]] = row["bits"] % 2**64
        return self


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


@dataclass
class Cascade:
    """Exact membership of a list, for the keys of the corpus that it was built over."""

    levels: list[Bloom]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(keys), dtype=bool)
        left = np.arange(len(keys))
        for n, level in enumerate(self.levels):
            through = level.holds(keys[left])
            listed[left[~through]] = n % 2 == 1
            left = left[through]
        listed[left] = len(self.levels) % 2 == 1
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade for the keys in ``listed`` over all keys in ``universe`` (one column ``key`` each)."""
    n = listed.count()
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [Bloom.sized(n, math.sqrt(0.5) * n / max(size, n, 1), 0).filled(listed)]
    inside = listed
    outside = _through(universe, levels[0]).distinct().join(listed, "key", "left_anti").checkpoint()
    while wrong := outside.count():
        levels.append(Bloom.sized(wrong, 0.5, len(levels)).filled(outside))
        inside, outside = outside, _through(inside, levels[-1]).checkpoint()
    return Cascade(levels)


def _through(keys: DataFrame, level: Bloom) -> DataFrame:
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(level.holds(_unsigned(batch[0]))))

    return keys.mapInArrow(run, "key bigint")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host and path of each url; both are empty for null or without ``://``."""
    rest = F.coalesce(F.expr(f"substring(`{url}`, nullif(instr(`{url}`, '://'), 0) + 3)"), F.lit(""))
    raw = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def judge_urls(pages: DataFrame, rules: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (column url; clashing columns are replaced).

    ``rules`` has action (block or allow), host and path. A rule fits its host
    and all subdomains where the url's path starts with the rule's. The
    longest rule wins, blocking before allowing the same place; a url that no
    rule fits is allowed. Lists too long for filters of ``max_filter_bytes``
    are joined to the urls instead, with the same result.
    """
    checkpoint_folder(pages.sparkSession)
    rules = rules.select("action", "host", "path", F.concat("host", "path").alias("rule")).dropna().distinct().checkpoint()
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct()
    shapes = [(r["labels"], r["chars"]) for r in shapes.collect()]  # few: host depths by path lengths
    judged = with_host_and_path(pages.drop("rule", "verdict", "_keys"))
    depth = F.size(F.split("host", r"\."))
    places = [
        F.when((depth >= labels) & (F.length("path") >= chars), F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))
        for labels, chars in shapes
    ]
    keys = F.array_compact(F.array(*places)) if places else F.array().cast("array<string>")
    if rules.count() * 8 > max_filter_bytes:  # about five bytes a rule
        return _judge_by_join(judged.withColumn("_keys", keys), rules)

    universe = judged.select(F.explode(keys).alias("k")).select(F.xxhash64("k").alias("key"))
    hashed = rules.select("action", F.xxhash64("rule").alias("key")).distinct()
    block, allow = (build_cascade(hashed.where(F.col("action") == x).select("key"), universe) for x in ("block", "allow"))

    @F.arrow_udf("array<tinyint>")
    def listed(hashes: pa.Array) -> pa.Array:
        flat = _unsigned(hashes.flatten())
        found = np.where(block.holds(flat), 2, allow.holds(flat).astype(np.int8)).astype(np.int8)
        sizes = np.diff(hashes.offsets.to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(found))

    judged = judged.withColumn("_keys", keys)
    hits = F.arrays_zip(F.col("_keys").alias("k"), listed(F.transform("_keys", lambda k: F.xxhash64(k))).alias("f"))
    best = F.array_max(F.transform(F.filter(hits, lambda x: x["f"] > 0), lambda x: F.struct(F.length(x["k"]).alias("n"), x["f"].alias("f"), x["k"].alias("k"))))
    return (
        judged.withColumn("_best", best)
        .withColumns({"rule": F.col("_best.k"), "verdict": F.when(F.col("_best.f") == 2, "block").otherwise("allow")})
        .drop("_keys", "_best")
    )


def _judge_by_join(judged: DataFrame, rules: DataFrame) -> DataFrame:
    places = judged.select("host", "path", "_keys").distinct().select("host", "path", F.explode("_keys").alias("rule"))
    best = (
        places.join(rules.select("rule", "action"), "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), F.col("action") == "block", "rule", "action")).alias("_best"))
    )
    return (
        judged.join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.action", F.lit("allow"))})
        .drop("_keys", "_best")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page in ``folder``, by ``RULES``."""
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules).drop("url")
