"""Operators that hold documents against benchmark texts, next to plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tramlytics.llm import decontamination, lexical_search, resampling

WORDS = ["the", "of", "Tram", "line", "żółć", "ÄB", "a", "depot", "42", "wheel", "x-y", "it's"]
ITEMS = [
    (1, "The wheel of the tram: where is the depot of line 42, and who keeps it?"),
    (2, "Line 42!"),
    (3, None),
    (4, " ... "),
    (5, "of a depot the wheel the line a tram the depot of a wheel żółć"),
    (5, "of a depot the wheel the line a tram the depot of a wheel żółć"),
    (None, "an item without a number has words of its own as well, ten at least"),
    (10, "Line 42!"),
]


def prose(seed, n):
    rng = random.Random(seed)
    return rng.choice([" ", "\n", ", "]).join(rng.choice(WORDS) for _ in range(n))


TEXTS = (
    [(i, prose(i, 5 * i)) for i in range(1, 12)]
    + [(20, None), (21, ""), (22, " .\x00! "), (23, "line\x0042"), (24, "xline 42")]
    + [(30, "Before. " + ITEMS[0][1].upper().replace(" ", "  ") + " After."), (31, prose(1, 30) + " " + ITEMS[4][1][3:50])]
    + [(None, "see line 42 here"), (None, prose(3, 15)), (7, prose(7, 35)), (7, prose(8, 40)), (40, prose(40, 60_000)), (41, "y" * 200_000)]
)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names clash with results, in several partitions."""
    rows = [(i, t, "x", i, "y", 1.5) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, items string, n_words bigint, rank string, score double").repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id bigint, text string, score int")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def expected_contamination():
    windows = {}
    for item, text in ITEMS:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add("" if item is None else str(item))
    for doc, text in TEXTS:
        w, hit, names = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(w[i : i + n])]
        yield doc, len(w), hit, sorted(names)


@pytest.mark.parametrize("limit", [decontamination.MAX_TEXT_BYTES, 60])
def test_contamination_matches_comparing_every_window(docs, items, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_TEXT_BYTES", limit)  # 60 bytes: several automata
    found = decontamination.with_contamination(docs, items)
    got = [
        (r["doc_id"], r["n_words"], {i for x in r["hits"] for i in range(x["first"], x["end"])}, r["items"])
        for r in found.collect()
    ]
    assert sorted(got, key=str) == sorted(expected_contamination(), key=str)
    assert set(found.columns) == {*docs.columns, "hits"}


def test_passages_are_cut_from_the_original_text(spark, docs, items):
    found = decontamination.decontaminated(docs, items)
    assert found.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert texts[30] == "Before. ? After."
    assert texts[20] is None and texts[1] == TEXTS[0][1] and texts[23] == ""
    assert decontamination.with_contamination(docs, items.limit(0)).where("size(hits) > 0").isEmpty()
    assert decontamination.with_contamination(docs.limit(0), items).isEmpty()


@pytest.mark.parametrize("n", [1, 2])
def test_draw_matches_plain_scoring(docs, items, n):
    def runs(text):
        w = split(text)
        return [crc32(" ".join(w[i : i + k]).encode()) % 50 for k in range(1, n + 1) for i in range(len(w) - k + 1)]

    corpus = Counter(x for _, text in TEXTS for x in runs(text))
    target = Counter(x for _, text in ITEMS for x in runs(text))
    s, t = corpus.total() + 50, target.total() + 50
    gain = [math.floor(1000 * math.log((target[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(50)]
    scored = []
    for doc, text in TEXTS:
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x] for x in runs(text))
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc, len(split(text)), len(runs(text)), weight, weight + noise))
    able = sorted((x for x in scored if x[1] >= 20), key=lambda x: (-x[4], x[0] is None, x[0]))
    drawn = able[: 40 * len(able) // 100]
    others = able[len(drawn) :] + [x for x in scored if x[1] < 20]
    expected = [(*x, rank + 1) for rank, x in enumerate(drawn)] + [(*x, None) for x in others]
    options = {"n": n, "buckets": 50, "percent": 40}
    found = resampling.importance_ranks(docs, items, **options)
    assert rows(found, "doc_id", "n_words", "n_features", "weight", "score", "rank") == sorted(expected, key=str)
    taken = resampling.resampled(docs, items, **options)
    assert taken.columns == docs.columns
    assert sorted((r["doc_id"], len(split(r["text"]))) for r in taken.collect()) == sorted(x[:2] for x in drawn)


def test_draw_from_empty_tables(docs, items):
    assert resampling.importance_ranks(docs.limit(0), items).isEmpty()
    assert resampling.importance_ranks(docs, items.limit(0)).count() == len(TEXTS)


@pytest.mark.parametrize("limit", [lexical_search.MAX_QUERY_BYTES, 60])
def test_search_matches_scoring_every_document(docs, items, monkeypatch, limit):
    monkeypatch.setattr(lexical_search, "MAX_QUERY_BYTES", limit)
    held = [(doc, Counter(split(text))) for doc, text in TEXTS]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(w for _, c in held for w in c)
    expected = []
    for item, text in set(ITEMS):
        scores = []
        for doc, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                for w in split(text)
            )
            if score:
                scores.append((-score, doc is None, doc))
        scores = sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:10]
        expected += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(scores)]
    found = lexical_search.ranked_search(docs, items)
    assert rows(found, "item_id", "rank", "doc_id", "score") == sorted(expected, key=str)


def test_search_of_many_equal_documents_lists_the_smallest_ids(spark):
    docs = spark.createDataFrame([(i, "the same tram") for i in range(500, 0, -1)] + [(900, "no match")], "doc_id bigint, text string")
    query = spark.createDataFrame([(1, "same tram same")], "item_id bigint, text string")
    found = lexical_search.ranked_search(docs.repartition(5), query)
    assert [r["doc_id"] for r in found.orderBy("rank").collect()] == list(range(1, 11))
    assert lexical_search.ranked_search(docs, query.limit(0)).isEmpty()
    assert lexical_search.ranked_search(docs.limit(0), query).isEmpty()
