"""Remove passages that stand in an earlier document, by sorting suffixes.

A passage of ``length`` bytes counts as repeated if a document with a smaller
id has it too. Sorting every suffix of a corpus would move it many times over,
so each passage is looked up through its anchor: the place in it whose next
``GRAM`` bytes hash lowest. Equal passages have equal anchors.

1. Anchors are counted by document, with a hash of the text around each; most
   occur in one document only and are done. Where a document has the same
   text around an anchor as an earlier one, all of it is repeated.
2. Where the text around an anchor varies, each variant goes once, from its
   earliest document, to ranges of the anchor's leading bytes, whose borders
   come from a sample. Equal anchors never fall into two ranges, so nothing has
   to be compared across their borders.
3. In each range the suffixes are sorted eight bytes at a time, only those
   still equal going on to the next eight (a multikey sort), down to runs
   that agree in ``length`` bytes.
4. The covered bytes of each document are united and cut.

The documents' texts are shuffled once; steps 2 and 4 read the same shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.llm.bytewords import Block, blocks, hash_spans, mix
from tramlytics.llm.jaccard_join import whole_groups
from tramlytics.llm.own_ids import with_given_ids, with_own_ids
from tramlytics.sources.store import checkpoint_folder

LENGTH = 50
GRAM = 26
SPLITTER_ROWS = 2_000
RANGE_BYTES = 64 << 20
_VARIES = np.uint64(1)
_LOW = np.uint64(2**32 - 1)
_TOP = np.uint64(2**63)


def _eights(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes at every position, as one number."""
    return np.ndarray((max(0, len(data) - 7),), dtype=kind, buffer=data, strides=(1,))


def anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor position, hash, and first and last start of the passages it stands for."""
    n, window = len(block.data) - 8, length - GRAM + 1
    none = np.zeros(0, dtype=np.int64)
    if n < length:
        return none, none.astype(np.uint64), none, none
    eight = _eights(block.data, "<u8")
    grams = n - GRAM + 1
    h = np.zeros(grams, dtype=np.uint64)
    for at, factor in ((0, 0x9E3779B97F4A7C15), (8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (GRAM - 8, 0x27D4EB2F165667C5)):
        h = (h ^ eight[at : at + grams]) * np.uint64(factor)
        h ^= h >> np.uint64(31)
    lowest, have = (h & ~_LOW) | np.arange(grams, dtype=np.uint64), 1  # equal hashes: the first place counts
    while have < window:
        step = min(have, window - have)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        have += step
    ends = np.repeat(block.borders[1:], np.diff(block.borders))[: len(lowest)]
    starts = np.flatnonzero(np.arange(len(lowest)) + length <= ends)
    at = (lowest[starts] & _LOW).astype(np.int64)
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    last = np.append(first[1:], len(starts)) - 1 if len(first) else none
    return at[first], mix(h[at[first]]), starts[first], starts[last]


def coded_anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchors`` and a code of each: 28 bits of its hash, then 35 of the text around it, and a free one."""
    at, h, first, last = anchors(block, length)
    around = hash_spans(block.data, first, last - first + length)
    return at, h, first, last, (h >> np.uint64(36) << np.uint64(36)) | (around >> np.uint64(29) << np.uint64(1))


def multikey_sort(eight: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``at``, and a number for each place in it that equal ones share."""
    order, run = np.arange(len(at)), np.zeros(len(at), dtype=np.int64)
    open_ = np.arange(len(at))
    for offset in [*range(0, length - 8, 8), length - 8]:
        if not len(open_):
            break
        key = eight[at[order[open_]] + offset]
        by = np.argsort(key, kind="stable")
        by = by[np.argsort(run[open_][by], kind="stable")]
        order[open_], key = order[open_][by], key[by]
        old = run[open_]
        new = np.flatnonzero((np.diff(old) != 0) | (key[1:] != key[:-1])) + 1
        edges = np.concatenate([[0], new, [len(open_)]])
        run[open_] = np.repeat(open_[edges[:-1]], np.diff(edges))
        open_ = open_[np.repeat(np.diff(edges) > 1, np.diff(edges))]
    return order, run


def _repeated_anchors(docs: DataFrame, length: int, ranges: int) -> DataFrame:
    """doc_id and codes of anchors that other documents have too.

    The free bit is set where a document is the earliest with this text around
    the anchor, and others have other text there; elsewhere an earlier document has the same.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"]):
                at, h, _, _, code = coded_anchors(block, length)
                owner = np.searchsorted(block.borders, at, "right") - 1
                bucket = (h % np.uint64(ranges)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                bucket, owner, code = bucket[order], owner[order], code[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                rows = []
                for s, e in zip(cuts, cuts[1:]):
                    mine, count = np.unique(owner[s:e], return_counts=True)
                    rows.append((int(bucket[s]), ids[block.first + mine].tobytes(), count.astype(np.uint32).tobytes(), code[s:e].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["bucket", "docs", "counts", "codes"])

    def repeated(batches):
        for table in whole_groups(batches, "bucket"):
            buckets = table["bucket"].to_numpy()
            cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
            for s, e in zip(cuts, cuts[1:]):
                part = table.slice(s, e - s)
                docs_, counts, code = (
                    np.frombuffer(b"".join(part[c].to_pylist()), dtype=t) for c, t in (("docs", "<i8"), ("counts", "<u4"), ("codes", "<u8"))
                )
                owner = np.repeat(docs_, counts)
                order = np.argsort(code)
                code = code[order]
                equal = np.diff(code >> np.uint64(36)) == 0
                several = np.append(equal, False) | np.append(False, equal)  # most anchors occur once
                code, owner = code[several], owner[order[several]]
                least, _ = _least(code, owner)
                first, anchor = _least(code >> np.uint64(36), owner)
                last = -_least(code >> np.uint64(36), -owner)[0]
                variants = np.bincount(anchor, np.diff(code, prepend=~code[:1]) != 0)[anchor]
                varies = (owner == least) & (variants > 1)
                keep = (first != last) & (varies | (owner > least))
                code, owner = (code | np.where(varies, _VARIES, np.uint64(0)))[keep], owner[keep]
                order = np.argsort(owner, kind="stable")
                yield from _by_document(owner[order], code[order].view(np.int64), "codes")

    found = docs.select("doc_id", "text").mapInArrow(find, "bucket bigint, docs binary, counts binary, codes binary")
    found = found.repartition("bucket").sortWithinPartitions("bucket")
    return found.mapInArrow(repeated, "doc_id bigint, codes binary")


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending ``keys``, the least value of its group, and the group's number."""
    new = np.diff(keys, prepend=~keys[:1]) != 0
    group = np.cumsum(new) - 1
    return (np.minimum.reduceat(values, np.flatnonzero(new)) if len(keys) else values)[group], group


def _by_document(owner: np.ndarray, values: np.ndarray, name: str) -> Iterator[pa.RecordBatch]:
    """One row per document with its values (rows of numbers) as bytes; ``owner`` is sorted."""
    cuts = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1 if len(owner) else 0))
    ends = np.append(cuts[1:], len(owner))
    for at in range(0, len(cuts), 5000):
        held = [values[s:e].tobytes() for s, e in zip(cuts[at : at + 5000], ends[at : at + 5000])]
        yield pa.RecordBatch.from_arrays([pa.array(owner[cuts[at : at + 5000]]), pa.array(held, pa.binary())], ["doc_id", name])


def _splitters(docs: DataFrame, length: int, ranges: int, total: int) -> np.ndarray:
    """Borders that cut the leading bytes of anchors into about equal ranges."""

    def leading(batches):
        for batch in batches:
            for block in blocks(batch["text"]):
                eight = _eights(block.data, ">u8")[anchors(block, length)[0]][::16].astype(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array((eight ^ _TOP).view(np.int64))], ["x"])  # signed, in the order of the bytes

    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SPLITTER_ROWS / max(1, total))) + 1
    sample = docs.select("doc_id", "text").where(share).mapInArrow(leading, "x bigint")
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    return np.unique(np.array(sample.agg(F.percentile_approx("x", steps)).first()[0] or [0], dtype=np.int64)).view(np.uint64) ^ _TOP


def _passages(texts: DataFrame, length: int, splitters: np.ndarray) -> DataFrame:
    """The text around each anchor whose surroundings vary, packed by range; without data: spans that are repeated whole."""

    def pack(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"]):
                at, _, first, last, code = coded_anchors(block, length)
                owner = np.searchsorted(block.borders, at, "right") - 1
                known = [np.frombuffer(b"".join(batch["codes"][block.first + i].as_py()), dtype=np.uint64) for i in range(len(block))]
                cuts = np.searchsorted(owner, np.arange(len(block) + 1))
                among = lambda x: np.concatenate([np.isin(x[s:e], y) for s, e, y in zip(cuts, cuts[1:], known)] or [np.zeros(0, bool)])
                whole, varies = np.flatnonzero(among(code)), np.flatnonzero(among(code | _VARIES))
                rows = []

                def add(part, owner, first, end, data):
                    start = (first - block.borders[owner]).astype("<u4").tobytes()
                    rows.append((part, ids[block.first + owner].tobytes(), start, (end - first).astype("<u4").tobytes(), data))

                if len(whole):  # surroundings of neighbouring anchors overlap: one span for all of them, in any range
                    mine, start, end = owner[whole], first[whole], last[whole] + length
                    new = np.append(True, (np.diff(mine) != 0) | (start[1:] > end[:-1]))
                    add(int(ids[block.first]) % 1000, mine[new], start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(mine) - 1)], b"")
                part = np.searchsorted(splitters, _eights(block.data, ">u8")[at[varies]].astype(np.uint64), "right")
                for p in np.unique(part):
                    mine = varies[part == p]
                    size = last[mine] - first[mine] + length
                    total = np.cumsum(size)
                    places = np.repeat(first[mine] - total + size, size) + np.arange(total[-1])
                    add(int(p), owner[mine], first[mine], last[mine] + length, block.data[places].tobytes())
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "docs", "starts", "sizes", "data"])

    return texts.mapInArrow(pack, "part bigint, docs binary, starts binary, sizes binary, data binary")


def _covered(passages: DataFrame, length: int) -> DataFrame:
    """doc_id and (start, end) pairs of passages that an earlier document has."""

    def compare(batches):
        for table in whole_groups(batches, "part"):
            parts = table["part"].to_numpy()
            cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
            for s, e in zip(cuts, cuts[1:]):
                piece = table.slice(s, e - s)
                ready = pc.equal(pc.binary_length(piece["data"]), 0)
                done, piece = piece.filter(ready), piece.filter(pc.invert(ready))
                read = lambda c, t: np.frombuffer(b"".join(piece[c].to_pylist()), dtype=t)
                owner, start, size = read("docs", "<i8"), read("starts", "<u4").astype(np.int64), read("sizes", "<u4").astype(np.int64)
                data = np.frombuffer(b"".join([*piece["data"].to_pylist(), bytes(8)]), dtype=np.uint8)
                place = np.cumsum(size) - size
                count = size - length + 1
                record = np.repeat(np.arange(len(owner)), count)
                offset = np.arange(len(record)) - np.repeat(np.cumsum(count) - count, count)
                order, run = multikey_sort(_eights(data, ">u8"), place[record] + offset, length)
                head = np.flatnonzero(np.diff(run, prepend=-1))
                least = np.minimum.reduceat(owner[record[order]], head) if len(head) else np.zeros(0, np.int64)
                found = np.zeros(len(record), dtype=bool)
                found[order] = np.repeat(least, np.diff(np.append(head, len(run)))) < owner[record[order]]
                hit = np.flatnonzero(found)
                first = np.flatnonzero((np.diff(record[hit], prepend=-1) != 0) | (np.diff(hit, prepend=-2) != 1))
                last = np.append(first[1:], len(hit))[: len(first)] - 1
                a, b = hit[first], hit[last] if len(first) else hit[:0]
                ready_start = np.frombuffer(b"".join(done["starts"].to_pylist()), dtype="<u4")
                ready_end = ready_start + np.frombuffer(b"".join(done["sizes"].to_pylist()), dtype="<u4")
                docs_ = np.concatenate([np.frombuffer(b"".join(done["docs"].to_pylist()), dtype="<i8"), owner[record[a]]])
                starts = np.concatenate([ready_start, start[record[a]] + offset[a]])
                ends = np.concatenate([ready_end, start[record[b]] + offset[b] + length])
                spans = np.stack([starts, ends], axis=1).astype(np.uint32)
                order = np.argsort(docs_, kind="stable")
                yield from _by_document(docs_[order], spans[order], "spans")

    return passages.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "doc_id bigint, spans binary")


def repeated_spans(spans: list[bytes] | None) -> np.ndarray:
    """Unite packed (start, end) pairs: disjoint removed runs, ascending."""
    x = np.frombuffer(b"".join(spans or []), dtype="<u4").astype(np.int64).reshape(-1, 2)
    if not len(x):
        return x
    x = x[np.argsort(x[:, 0], kind="stable")]
    reach = np.maximum.accumulate(x[:, 1])
    new = np.concatenate([[True], x[1:, 0] > reach[:-1]])
    return np.stack([x[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(x) - 1)]], axis=1)


def with_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``spans``: packed byte ranges of each text that repeat an earlier document's.

    ``docs`` has doc_id and text (null counts as empty); other columns stay.
    Every row is a document: rows without a doc_id come last, rows with the
    same one come one after the other. ``repeated_spans`` unpacks the ranges.
    """
    rows = with_own_ids(docs)
    if rows is not docs:
        return with_given_ids(with_repeats(rows, length))
    spark = docs.sparkSession
    checkpoint_folder(spark)
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = max(spark.sparkContext.defaultParallelism, size // RANGE_BYTES)
    codes = _repeated_anchors(docs, length, ranges).checkpoint()
    splitters = _splitters(docs, length, 4 * ranges, total)  # comparing takes more memory than counting
    # No doc_id is null here; an inner join says so too, and Spark shares a shuffle only between equal plans.
    texts = docs.drop("spans", "codes").where("doc_id is not null").repartition(ranges, "doc_id")
    known = codes.groupBy("doc_id").agg(F.collect_list("codes").alias("codes"))
    around = texts.join(known, "doc_id").select("doc_id", "text", "codes")
    covered = _covered(_passages(around, length, splitters), length)
    return texts.join(covered.groupBy("doc_id").agg(F.collect_list("spans").alias("spans")), "doc_id", "left")


def removal_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What cutting the repeats leaves of each text: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(batch[c] for c in ("doc_id", "text", "spans"))):
                data, cut = (text.as_py() or "").encode(), repeated_spans(spans.as_py())
                rows.append((doc.as_py(), len(data), int((cut[:, 1] - cut[:, 0]).sum()), len(cut), hashlib.sha256(without(data, cut)).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    marked = with_repeats(docs.select("doc_id", "text"), length)
    return marked.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without(data: bytes, cut: np.ndarray) -> bytes:
    """``data`` without the byte ranges in ``cut``."""
    edges = [0, *cut.ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``removal_digests`` of the documents in ``folder``."""
    return removal_digests(spark.read.parquet(f"{folder}/documents.parquet"))
