"""Words, word hashes and shingles of many texts at once, as numpy arrays.

The text operators run these inside Spark tasks on Arrow batches. A word is a
maximal run of UTF-8 bytes other than space and the ASCII controls 9 to 13,
with A-Z lower-cased. Texts are taken in blocks of a few megabytes, so memory
depends on the block (or on the one longest text), not on the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK_BYTES = 2 << 20
LONG_WORD = 256
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some consecutive texts: their bytes (eight spare ones at the end) and borders."""

    first: int
    data: np.ndarray
    borders: np.ndarray

    def __len__(self):
        return len(self.borders) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column (null counts as empty) into blocks of whole texts."""
    column = pa.array([""] * len(column), pa.large_string()) if pa.types.is_null(column.type) else column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(column))
        piece = np.zeros(int(offsets[to] - offsets[at]) + 8, dtype=np.uint8)
        piece[:-8] = data[offsets[at] : offsets[to]]
        yield Block(at, piece, offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Start, length and hash of each word, and the index of each text's first word."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    borders: np.ndarray


def words(block: Block, spaces: np.ndarray = SPACE) -> Words:
    """The words of a block; ``spaces`` tells which of the 256 (lower-cased) byte values separate them."""
    n = int(block.borders[-1])
    data = LOWER[block.data]
    inside = np.zeros(n + 2, dtype=np.int8)
    inside[1:-1] = ~spaces[data[:n]]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = block.borders[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < n)])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):  # a word that runs up to the end of a text doesn't go on in the next
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    lengths = ends - starts
    return Words(starts, lengths, hash_spans(data, starts, lengths), np.searchsorted(starts, block.borders))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each data[start:start+length], eight bytes a step."""
    eights = np.ndarray((max(0, len(data) - 7),), dtype="<u8", buffer=data, strides=(1,))
    out = lengths.astype(np.uint64)
    rows = np.flatnonzero(lengths <= LONG_WORD)
    at, left = starts[rows], lengths[rows]
    every = len(rows) == len(out)
    while len(rows):
        value = eights[at] & _MASKS[np.minimum(left, 8)]
        if every:
            out = mix((out ^ value) * _M1)
        else:
            out[rows] = mix((out[rows] ^ value) * _M1)
        more = np.flatnonzero(left > 8)
        rows, at, left, every = rows[more], at[more] + 8, left[more] - 8, False
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct k-word shingles of each text, ascending, and their borders.

    A text with fewer than k words (one at least) has its whole word sequence
    as its only shingle; a text without words has none.
    """
    h, borders = found.hashes, found.borders
    counts = np.diff(borders)
    texts = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(h) - k + 1)
    value = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        value = (value ^ h[i : i + n]) * _M1
        value ^= value >> np.uint64(29)
    whole = texts[:n] == texts[k - 1 : k - 1 + n]
    value, owner = mix(value[whole]), texts[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        extra = []
        for i in short:
            x = np.uint64(counts[i])
            for y in h[borders[i] : borders[i + 1]]:
                x = mix((np.array([x]) ^ y) * _M1)[0]
            extra.append(x)
        value, owner = np.concatenate([value, np.array(extra, np.uint64)]), np.concatenate([owner, short])
    order = np.argsort(value)
    order = order[np.argsort(owner[order], kind="stable")]
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(len(counts) + 1))
