"""Find benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers are normalised to word sequences, and every window of
``length`` consecutive words goes into the automaton. Its letters are the
benchmark's words, so a text is scanned once, word by word, and a match ends at
a known word. Word places lead back to places in the original text.

An automaton takes about 100 bytes for every byte of benchmark text. Where it
would exceed ``MAX_TEXT_BYTES`` of text, the items are split over several, and
the documents are scanned once for each.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.sources.store import checkpoint_folder

LENGTH = 10
MAX_TEXT_BYTES = 2 << 20
# Words are runs of digits, letters a-z and characters outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def text_words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


class Windows:
    """The windows of some items, ready to be found in texts."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.letters: dict[bytes, int] = {}  # 0 stands for all words that no item has
        holders: dict[tuple[int, ...], list[str]] = defaultdict(list)
        for item, text in items:
            words = [self.letters.setdefault(w, len(self.letters) + 1) for w in text_words(text)]
            for at in range(max(1, len(words) - length + 1) if words else 0):
                holders[tuple(words[at : at + length])].append(item)
        self.sizes = [len(window) for window in holders]
        self.items = list(holders.values())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for number, window in enumerate(holders):
            self.automaton.add_word(window, number)
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint (first, last + 1) word places inside any window, and the items whose windows occur."""
        if not self.sizes or not words:
            return [], set()
        letters, get = self.letters, self.letters.get
        if letters.keys().isdisjoint(words):
            return [], set()
        found = [(end - self.sizes[number] + 1, end + 1, number) for end, number in self.automaton.iter(tuple([get(w, 0) for w in words]))]
        return united((a, b) for a, b, _ in found), set().union(*(self.items[n] for n in {n for _, _, n in found}))


def united(spans) -> list[tuple[int, int]]:
    """Spans without overlaps, ascending; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _marked(docs: DataFrame, items: list[tuple[str, str]], length: int) -> DataFrame:
    """Add to the columns n_words, hits and items what the windows of ``items`` find in text."""
    found = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(found.value, length)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for text, hits, names in zip(*(part[c] for c in ("text", "_hits", "_items"))):
                    words = text_words(text.as_py())
                    spans, items_ = windows.scan(words)
                    if hits.is_valid:
                        spans = united([*spans, *((x["first"], x["end"]) for x in hits.as_py())])
                        items_ |= set(names.as_py())
                    rows.append((len(words), [{"first": a, "end": b} for a, b in spans], sorted(items_)))
                kinds = {c: part.schema.field(c).type for c in ("_n_words", "_hits", "_items")}
                new = dict(zip(kinds, (pa.array(x, kind) for x, kind in zip(zip(*rows), kinds.values()))))
                yield pa.RecordBatch.from_arrays([new.get(c, part[c]) for c in part.schema.names], part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def with_contamination(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add n_words, hits and items to ``docs``: where its texts repeat benchmark items, and which.

    ``benchmark`` has item_id and text. hits are disjoint ranges of word places
    (first, end; from 0) covered by windows of ``length`` item words; an item
    with fewer words is one window. items are the distinct item_ids, as text in
    the order of their characters. Null texts have no words; an item without
    words matches nothing; rows that share an item_id are one item, as are
    those without one (an empty text in items). Columns of ``docs`` that have
    these names are replaced, all others stay.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // MAX_TEXT_BYTES + 1
    rows = docs.drop("n_words", "hits", "items").withColumns(
        {
            "_n_words": F.lit(None).cast("bigint"),
            "_hits": F.lit(None).cast("array<struct<first:bigint,end:bigint>>"),
            "_items": F.lit(None).cast("array<string>"),
        }
    )
    for part in range(parts):
        if part:  # one automaton at a time in a task
            checkpoint_folder(spark)
            rows = rows.checkpoint()
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        rows = _marked(rows, [tuple(r) for r in chosen.collect()], length)  # bounded by MAX_TEXT_BYTES, or one item
    return rows.withColumnsRenamed({"_n_words": "n_words", "_hits": "hits", "_items": "items"})


def without_passages(text: str | None, hits) -> str | None:
    """``text`` without the words in ``hits`` and what stands between them."""
    if not hits:
        return text
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.lower())]
    kept, at = [], 0
    for first, end in hits:
        kept.append(data[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminated(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with all benchmark passages cut out of their texts; columns stay."""
    marked = with_contamination(docs, benchmark, length)
    cut = F.udf(without_passages, "string", useArrow=True)
    text = F.when(F.size("hits") > 0, cut("text", "hits")).otherwise(F.col("text"))
    return marked.withColumn("text", text).select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document in ``folder`` stands in its benchmark, with a digest of the items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    marked = with_contamination(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["first"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
