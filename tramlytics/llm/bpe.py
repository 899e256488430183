"""Encode texts to byte-level BPE token ids, and decode them.

The rank file lists one token a line, base64 and rank. A text is split by
``SPLIT``; each piece is merged on its own, lowest rank first and leftmost
first among equals. Merging uses a queue of ranks: one bucket per rank holds
positions in a linked list of tokens, a bitmap of three levels finds the
lowest rank in use, and entries overtaken by other merges are skipped when
they come up.

Short pieces that a process has not met yet are merged together: they form one
list, and each bucket is taken whole, its leftmost position in every piece at
once. A long piece has a queue of its own and takes about n log n steps,
however long.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tramlytics.llm.bytewords import blocks

# The public split pattern of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
KNOWN_PIECES = 1_000_000
KNOWN_IDS = 8_000_000
LONG_PIECE = 64
TEXT_BYTES = 8 << 20


class Ranks:
    """A set of ranks that finds its lowest member by three levels of bitmaps."""

    def __init__(self):
        self.top, self.middle, self.low = 0, {}, {}

    def __bool__(self):
        return self.top > 0

    def add(self, rank: int) -> None:
        word, group = rank >> 6, rank >> 12
        self.low[word] = self.low.get(word, 0) | 1 << (rank & 63)
        self.middle[group] = self.middle.get(group, 0) | 1 << (word & 63)
        self.top |= 1 << group

    def first(self) -> int:
        group = (self.top & -self.top).bit_length() - 1
        bits = self.middle[group]
        word = group << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[word]
        return word << 6 | (bits & -bits).bit_length() - 1

    def remove_first(self) -> None:
        word = self.first() >> 6
        self.low[word] &= self.low[word] - 1
        if not self.low[word]:
            self.middle[word >> 6] &= self.middle[word >> 6] - 1
            if not self.middle[word >> 6]:
                self.top &= self.top - 1


class RankQueue:
    """Positions by merge rank; gives the leftmost position of the lowest rank."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.ranks = Ranks()

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
        else:
            self.buckets[rank] = [position]
            self.ranks.add(rank)

    def pop(self) -> tuple[int, int]:
        rank = self.ranks.first()
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self.ranks.remove_first()
        return rank, position


class BulkQueue:
    """Arrays of positions by merge rank; gives all positions of the lowest rank."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.ranks = Ranks()

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if rank not in self.buckets:
                self.buckets[rank] = []
                self.ranks.add(rank)
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        rank = self.ranks.first()
        self.ranks.remove_first()
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


class Numbers(dict):
    """Numbers new keys in the order in which they are looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


class ByteBPE:
    """Encoder and decoder for one rank table (bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT).findall
        self.forget()
        self.size = max(ranks.values()) + 1  # also the rank of pairs that do not merge
        halves = ((ranks.get(token[:i]), ranks.get(token[i:]), rank) for token, rank in ranks.items() for i in range(1, len(token)))
        pairs = np.array([x for x in halves if x[0] is not None and x[1] is not None], dtype=np.int64).reshape(-1, 3)
        pairs = pairs[np.argsort(pairs[:, 0] * self.size + pairs[:, 1])]
        self.pair_keys, self.pair_ranks = np.append(pairs[:, 0] * self.size + pairs[:, 1], -1), np.append(pairs[:, 2], self.size)
        self.byte_ranks = np.array([ranks.get(bytes([i]), -1) for i in range(256)])

    def forget(self) -> None:
        """Start without known pieces. Those of earlier texts are kept as a number each, and their ids end to end."""
        self.numbers, self.ids, self.borders = Numbers(), np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens merges to."""
        key = left * self.size + right
        at = np.searchsorted(self.pair_keys[:-1], key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], self.size)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many short pieces, none of them empty, end to end, and how many each has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts, n = np.cumsum(sizes) - sizes, int(sizes.sum())
        piece = np.repeat(np.arange(len(pieces)), sizes)
        token = self.byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        opens = np.zeros(n + 1, dtype=bool)
        opens[starts] = opens[n] = True
        after, before, alive = np.arange(1, n + 1), np.arange(-1, n), np.ones(n, dtype=bool)
        pair, queue = np.full(n, self.size), BulkQueue()

        def pair_up(at):
            pair[at] = ranks = self.pair_rank(token[at], token[after[at]])
            queue.push(ranks[ranks < self.size], at[ranks < self.size])

        pair_up(np.flatnonzero(~opens[1:]))
        while queue.ranks:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            leftmost = np.diff(piece[at], prepend=-1) != 0
            if not leftmost.all():
                queue.push(np.full(len(at) - leftmost.sum(), rank), at[~leftmost])
                at = at[leftmost]
            gone = after[at]
            end = after[at] = after[gone]
            token[at], alive[gone] = rank, False
            pair[at] = pair[gone] = self.size
            before[end] = at  # also where another piece opens, which never looks back
            pair_up(np.concatenate([at[~opens[end]], before[at[~opens[at]]]]))
        return token[alive], np.bincount(piece[alive], minlength=len(pieces))

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece, however long."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        n = len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair, queue = [-1] * (n + 1), RankQueue()
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                pair[i] = rank
                queue.push(rank, i)
        while queue.ranks:
            rank, i = queue.pop()
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = pair[i] = -1
            if end < n:
                before[end] = i
                new = ranks.get(piece[i : after[end]])
                if new is not None:
                    pair[i] = new
                    queue.push(new, i)
            left = before[i]
            if left >= 0:
                new = ranks.get(piece[left:end])
                pair[left] = -1
                if new is not None:
                    pair[left] = new
                    queue.push(new, left)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(out)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        known = len(self.numbers)
        found = [np.fromiter(map(self.numbers.__getitem__, self.pieces(text)), np.int64) for text in texts]
        self.learn([piece.encode() for piece in islice(self.numbers, known, None)])
        piece = np.concatenate([np.zeros(0, dtype=np.int64), *found])
        starts, sizes = self.borders[piece], self.borders[piece + 1] - self.borders[piece]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        cuts = np.append(0, ends)[np.cumsum([0, *map(len, found)])]
        if len(self.numbers) > KNOWN_PIECES or len(self.ids) > KNOWN_IDS:
            self.forget()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def learn(self, pieces: list[bytes]) -> None:
        """Add the ids of newly numbered pieces."""
        sizes = np.zeros(len(pieces), dtype=np.int64)
        long = [i for i, piece in enumerate(pieces) if len(piece) > LONG_PIECE]
        merged = {i: self.merge(pieces[i]) for i in long}
        short = np.setdiff1d(np.arange(len(pieces)), long)
        ids, sizes[short] = self.merge_all([pieces[i] for i in short])
        sizes[long] = [len(merged[i]) for i in long]
        places = np.repeat(np.arange(len(pieces)), sizes)
        new = np.zeros(len(places), dtype=np.int32)
        new[~np.isin(places, long)] = ids
        new[np.isin(places, long)] = list(chain.from_iterable(merged.values()))
        self.ids = np.concatenate([self.ids, new])
        self.borders = np.concatenate([self.borders, self.borders[-1] + np.cumsum(sizes)])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_LAST: list[ByteBPE] = []


def shared_codec(ranks: dict[bytes, int]) -> ByteBPE:
    """A codec for ``ranks``, kept for later tasks of this process."""
    if not _LAST or _LAST[0].ranks is not ranks and _LAST[0].ranks != ranks:
        _LAST[:] = [ByteBPE(ranks)]
    return _LAST[0]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _in_tasks(docs: DataFrame, rank_file: str | None, schema: str, describe) -> DataFrame:
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(ranks.value)
        for batch in batches:
            for block in blocks(batch[batch.num_columns - 1], TEXT_BYTES):
                part = batch.slice(block.first, len(block))
                texts = [text or "" for text in part[batch.num_columns - 1].to_pylist()]
                found = [describe(codec, ids) for ids in codec.encode_all(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(x, kind) for x, kind in zip(zip(*found), run.kinds))],
                    [*part.schema.names[:-1], *run.names],
                )
        codec.forget()  # a process that waits for other work holds no pieces

    run.names = [x.split()[0] for x in schema.split(", ")]
    run.kinds = [{"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}[x.split()[1]] for x in schema.split(", ")]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return docs.mapInArrow(run, ", ".join(x for x in (kept, schema) if x))


def encode_texts(docs: DataFrame, text: str = "text", rank_file: str | None = None) -> DataFrame:
    """Replace the column ``text`` by ``token_ids``, the ids of its whole text (null: none).

    Other columns stay as they are, except one already called token_ids,
    which is replaced. ``rank_file`` defaults to the 50k vocabulary in the
    folder that TOKENIZER_DIR names; it is read once and sent to all tasks.
    """
    others = [c for c in docs.columns if c not in (text, "token_ids")]
    return _in_tasks(docs.select(*others, text), rank_file, "token_ids array<int>", lambda codec, ids: (ids,))


def round_trips(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every text and decode the ids: doc_id, n_tokens and digests of both directions."""

    def describe(codec: ByteBPE, ids: np.ndarray):
        written = " ".join(map(str, ids.tolist())).encode()
        return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _in_tasks(docs.select("doc_id", "text"), rank_file, schema, describe)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """``round_trips`` of the documents table in ``folder``."""
    return round_trips(spark.read.parquet(f"{folder}/documents.parquet"))
