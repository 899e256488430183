"""Score texts with a language model that mixes bit predictors.

A text is read as chunks: a word with the space after it, the last one with an
end mark. Every bit of a chunk is predicted by several counters, each picked
by a hash of some of the bytes before it in the chunk. Their votes are added
in the logistic domain, with weights gated by bit position and by how much
each counter has seen; the weights are refined example by example. Chunks do
not depend on each other, so each distinct one is scored once for the corpus.

Counters see every training text. Their tables have a fixed size, so they can
go to all tasks; the chunk table grows with the corpus and is only joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.llm.bytewords import LOWER, SPACE, blocks, hash_spans, mix
from tramlytics.llm.jaccard_join import whole_groups
from tramlytics.sources.store import checkpoint_folder

ORDERS = (1, 2, 3, 4, 8)
TABLE_BITS = 19
STRIPE = 1 << 16
SEEN = 10
FREQUENT = 200_000
CHUNKS_A_TASK = 300_000
END = 255  # never a byte of UTF-8
LONGEST_SHARED = (1 << 16) - 1
_BREAK = SPACE.copy()
_BREAK[END] = True
_EDGES = np.array([1, 2, 3, 5, 9, 17, 65, 257, 4097])


class Chunks:
    """The chunks of a block of texts: where they are, their hashes, and those of their lower-cased words."""

    def __init__(self, block):
        n = int(block.borders[-1])
        data = np.insert(block.data[:n], block.borders[1:], END)
        ends = np.flatnonzero(_BREAK[data]) + 1
        self.starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        self.sizes = ends - self.starts
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.text = np.searchsorted(block.borders[1:] + np.arange(1, len(block) + 1), self.starts, "right")
        self.hashes = hash_spans(self.data, self.starts, self.sizes)
        self.words = np.where(self.sizes > 1, hash_spans(LOWER[self.data], self.starts, self.sizes - 1), 0)


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    total = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(data[places])])


def _chunk_counts(docs: DataFrame) -> DataFrame:
    """Each distinct chunk with its word and its count in training texts (0: only held out)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            trains = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"]):
                found = Chunks(block)
                _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                count = np.bincount(which, trains[block.first + found.text], len(first)).astype(np.int64)
                held.append(
                    pa.table([found.hashes[first].view(np.int64), found.words[first].view(np.int64), count, _strings(found.data, found.starts[first], found.sizes[first])], names)
                )
                size += len(first)
                if size > 600_000:
                    held = [merged(held)]
                    size = held[0].num_rows
                    if size > 300_000:
                        yield from held[0].to_batches(50_000)
                        held, size = [], 0
        if held:
            yield from merged(held).to_batches(50_000)

    def merged(tables):
        table = pa.concat_tables(tables)
        _, first, which = np.unique(table["chunk"].to_numpy(), return_index=True, return_inverse=True)
        count = np.bincount(which, table["n"].to_numpy(), len(first)).astype(np.int64)
        return table.take(pa.array(first)).set_column(2, "n", pa.array(count)).combine_chunks()

    names = ["chunk", "word", "n", "bytes"]
    counts = docs.select("text", "held_out").mapInArrow(run, "chunk bigint, word bigint, n bigint, bytes binary")
    return counts.groupBy("chunk").agg(F.first("word").alias("word"), F.sum("n").alias("n"), F.first("bytes").alias("bytes"))


class Bits:
    """The bits of some chunks in order of their place in a byte, and the counters that speak for them.

    Counters only look at bytes before theirs in the chunk, so chunks that begin
    alike share the bits of that beginning. They are kept once: ``node`` tells
    which kept byte stands for each byte of the chunks, ``owner`` whose it is.
    """

    def __init__(self, column: pa.Array):
        order = pc.sort_indices(column)
        column = column.take(order).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1])
        data = np.frombuffer(b"".join([bytes(8), *column.to_pylist()]), np.uint8)
        starts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(row)) - starts[row]
        kept = self._first_of_a_kind(data[8:], row, at, starts, sizes)

        by_place = np.argsort(np.minimum(at, LONGEST_SHARED).astype(np.uint16), kind="stable")
        last_kept = np.maximum.accumulate(np.where(kept[by_place], np.arange(len(row)), 0))
        node = np.empty(len(row), np.int64)
        node[by_place] = (np.cumsum(kept) - 1)[by_place[last_kept]]
        self.node, self.owner = node, order.to_numpy()[row]

        at = at[kept]
        self.bytes = data[8:][kept].astype(np.uint64)
        before = np.ndarray((len(row),), ">u8", data, strides=(1,))[kept].astype(np.uint64)
        self.contexts = []
        for order in ORDERS:
            used = np.minimum(at, order).astype(np.uint64)
            seen = np.where(used > 0, before & (~np.uint64(0) >> (np.uint64(64) - np.maximum(used, 1) * np.uint64(8))), 0)
            self.contexts.append(mix(seen ^ mix(used + np.uint64(order * 16))))

    @staticmethod
    def _first_of_a_kind(data, row, at, starts, sizes) -> np.ndarray:
        """Which bytes of sorted chunks don't belong to a beginning shared with the chunk before."""
        if not len(row):
            return np.zeros(0, bool)
        previous = np.maximum(row - 1, 0)
        other = starts[previous] + np.minimum(at, sizes[previous] - 1)
        same = (data == data[other]) & (at < sizes[previous]) & (row > 0) & (at < LONGEST_SHARED)
        return at >= np.minimum.reduceat(np.where(same, sizes[row], at), starts)[row]

    def weights(self, count: np.ndarray) -> np.ndarray:
        """How often each kept byte occurs, given how often each chunk does."""
        return np.bincount(self.node, count[self.owner], len(self.bytes))

    def __iter__(self):
        """For each of the eight places: the bits, and each counter's index in its table."""
        node = np.ones(len(self.bytes), np.uint64)
        for place in range(8):
            bit = self.bytes >> np.uint64(7 - place) & np.uint64(1)
            step = node * np.uint64(0x9E3779B97F4A7C15)
            yield place, bit.astype(np.int8), [((c ^ step) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for c in self.contexts]
            node = node << np.uint64(1) | bit


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.Table]:
    """Join small batches, so that more chunks of a part begin alike."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _counters(chunks: DataFrame, tasks: int) -> np.ndarray:
    """Zeros and ones seen by each counter: an array (order, slot, bit). Its size is fixed."""
    slots = 1 << TABLE_BITS

    def count(batches):
        table = np.zeros((len(ORDERS), slots * 2))
        for part in in_parts(batches):
            bits = Bits(part["bytes"].chunk(0))
            weight = bits.weights(part["n"].to_numpy())
            for _, bit, places in bits:
                for i, slot in enumerate(places):
                    np.add.at(table[i], slot * 2 + bit, weight)
        for i, stripe in enumerate(table.reshape(-1, STRIPE)):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([stripe.tobytes()])], ["stripe", "counts"])

    def add(batches):
        for table in whole_groups(batches, "stripe"):
            stripes = table["stripe"].to_numpy()
            for i in np.unique(stripes):
                total = sum(np.frombuffer(table["counts"][int(j)].as_py()) for j in np.flatnonzero(stripes == i))
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([total.tobytes()])], ["stripe", "counts"])

    schema = "stripe bigint, counts binary"
    found = chunks.coalesce(tasks).mapInArrow(count, schema).repartition("stripe").sortWithinPartitions("stripe").mapInArrow(add, schema)
    table = np.zeros((len(ORDERS) * slots * 2 // STRIPE, STRIPE))
    for row in found.collect():  # a fixed number of stripes
        table[row["stripe"]] = np.frombuffer(row["counts"])
    return table.reshape(len(ORDERS), slots, 2)


def speaking(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each counter says: its stretched probability of a one, and its gate."""
    zeros, ones = counters[..., 0], counters[..., 1]
    return np.log((ones + 0.05) / (zeros + 0.05)).astype(np.float32), np.searchsorted(_EDGES, zeros + ones, "right").astype(np.int8)


def speaking_unseen(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each counter would say had it not seen one bit: two entries a counter, by that bit."""
    votes, gates = speaking(np.maximum(counters[:, :, None, :] - np.eye(2), 0))
    return votes.reshape(len(counters), -1), gates.reshape(len(counters), -1)


class Mixer:
    """Logistic mixing of the counters' votes with gated weights."""

    def __init__(self, spoken: tuple[np.ndarray, np.ndarray], weights: np.ndarray | None = None):
        self.votes, self.gates = spoken
        self.weights = np.full((8, len(ORDERS), SEEN), 0.3) if weights is None else weights.copy()

    def heard(self, slots):
        return [v[slot] for v, slot in zip(self.votes, slots)], [g[slot] for g, slot in zip(self.gates, slots)]

    def mixed(self, place, votes, gates):
        return np.clip(sum(self.weights[place, i][g] * v for i, (v, g) in enumerate(zip(votes, gates))), -20, 20)

    def learn(self, column: pa.Array, count: np.ndarray, rate: float) -> None:
        """One step of refinement on some chunks; the mixer holds what ``speaking_unseen`` gives."""
        bits = Bits(column)
        weight = bits.weights(np.minimum(count, 64))
        for place, bit, slots in bits:
            votes, gates = self.heard([slot * 2 + bit for slot in slots])
            error = weight * (bit - 1 / (1 + np.exp(-self.mixed(place, votes, gates))))
            for i, (v, g) in enumerate(zip(votes, gates)):
                slope = np.bincount(g, error * v, SEEN)
                curve = np.bincount(g, weight * v * v, SEEN) * 0.25 + 0.05 * weight.sum()
                self.weights[place, i] += rate * slope / curve

    def score(self, column: pa.Array) -> np.ndarray:
        """log10 probability of each chunk; the mixer holds what ``speaking`` gives."""
        bits = Bits(column)
        total = np.zeros(len(bits.bytes))
        for place, bit, slots in bits:
            total -= np.log1p(np.exp(-self.mixed(place, *self.heard(slots)) * (2 * bit - 1)))
        return np.bincount(bits.owner, total[bits.node], len(column)) / np.log(10)


def _weights(chunks: DataFrame, spoken) -> np.ndarray:
    """Weights refined over all training chunks: each task goes through its own, the results are averaged."""

    def run(batches):
        mixer, seen = Mixer(spoken.value), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                mixer.learn(part["bytes"], part["n"].to_numpy(), max(0.05, 0.5 / (1 + seen / 20_000)))
                seen += part.num_rows
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([mixer.weights.tobytes()])], ["seen", "weights"])

    rows = chunks.where("n > 0").select("bytes", "n").mapInArrow(run, "seen bigint, weights binary").collect()  # one row a task
    if not rows:
        return Mixer(spoken.value).weights
    found = [np.frombuffer(r["weights"]).reshape(8, len(ORDERS), SEEN) for r in rows]
    return np.average(found, axis=0, weights=[r["seen"] for r in rows])


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Log10 probabilities of whole texts under a word count model and the mixing model.

    ``docs`` has doc_id, text (null counts as empty) and ``held_out``; the
    models learn from the rows where that is false. Tokens are the words,
    A-Z lower-cased, and one end a text. Returns doc_id, held_out, n_tokens,
    n_known (tokens that training has), train_tokens, base_score (add-one
    estimate of the tokens), score, and bits_per_byte of the mixing model. Each
    row is scored by itself, also where doc_ids repeat.
    """
    spark = docs.sparkSession
    checkpoint_folder(spark)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = _chunk_counts(docs).checkpoint()
    size, ends = chunks.count(), docs.where("not held_out").count()
    words = chunks.where("word <> 0").groupBy("word").agg(F.sum("n").alias("c"))
    total = words.agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    train, distinct = (total["n"] or 0) + ends, total["v"] + (ends > 0)
    floor = np.log10(train + distinct + 1)

    counters = _counters(chunks.where("n > 0").select("bytes", "n"), -(-size // CHUNKS_A_TASK) or 1)
    weights = _weights(chunks, spark.sparkContext.broadcast(speaking_unseen(counters)))
    spoken = spark.sparkContext.broadcast(speaking(counters))

    def score(batches):
        mixer = Mixer(spoken.value, weights)
        for part in in_parts(batches):
            scores = pa.array(mixer.score(part["bytes"].chunk(0)))
            yield from part.drop_columns("bytes").append_column("score", scores).to_batches(10_000)

    scored = chunks.select("chunk", "word", "n", "bytes").mapInArrow(score, "chunk bigint, word bigint, n bigint, score double")
    known = F.coalesce(F.col("c") > 0, F.lit(False)).cast("bigint")
    base = F.when(F.col("word") != 0, F.log10(F.coalesce("c", F.lit(0)) + 1) - float(floor)).otherwise(0.0)
    table = scored.join(words, "word", "left").select("chunk", "n", known.alias("known"), base.alias("base"), "score").checkpoint()
    top = table.orderBy(F.desc("n"), "chunk").limit(FREQUENT).drop("n").toArrow().sort_by("chunk")
    frequent = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("chunk", "known", "base", "score")])

    def add_up(batches):
        chunk, *values = frequent.value
        for batch in batches:
            for block in blocks(batch["text"]):
                found = Chunks(block)
                key = found.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(chunk, key), max(len(chunk) - 1, 0))
                hit = chunk[at] == key
                n = len(block)
                sums = [np.bincount(found.text[hit], v[at[hit]], n) for v in values]
                rare = np.concatenate([[0], np.cumsum(np.bincount(found.text[~hit], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(block.first, n) for c in (batch["doc_id"], batch["held_out"])),
                        pa.array(np.diff(block.borders)),
                        pa.array(np.bincount(found.text, found.words != 0, n).astype(np.int64) + 1),
                        pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(key[~hit])),
                    ],
                    ["doc_id", "held_out", "n_bytes", "n_tokens", "known", "base", "score", "rare"],
                )

    schema = "doc_id bigint, held_out boolean, n_bytes bigint, n_tokens bigint, known bigint, base double, score double, rare array<bigint>"
    texts = docs.select("doc_id", "text", "held_out").mapInArrow(add_up, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    others = (
        texts.select("_row", F.explode("rare").alias("chunk"))
        .join(table.drop("n"), "chunk")
        .groupBy("_row")
        .agg(F.sum("known").alias("_known"), F.sum("base").alias("_base"), F.sum("score").alias("_score"))
    )
    plus = lambda a: F.col(a) + F.coalesce(F.col("_" + a), F.lit(0))
    end = float(np.log10(ends + 1) - floor)
    return texts.join(others, "_row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (plus("known") + int(ends > 0)).alias("n_known"),
        F.lit(train).cast("bigint").alias("train_tokens"),
        (plus("base") + end).alias("base_score"),
        plus("score").alias("score"),
        (-plus("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``score_texts`` of the documents in ``folder``, one in seven held out by a checksum of doc_id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
