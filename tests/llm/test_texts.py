"""Text operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from tramlytics.llm import bpe, context_mixing, jaccard_join, licenses, mixing, quality, suffix_dedup

WORDS = ["the", "of", "tram", "Line", "stop,", "żółć", "a", "depot", "42", "wheel", "##", "night\n", "bus."]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(50)) if rng.random() < 0.5 else "") for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = {i: prose(i, 40 + 7 * i) for i in range(12)}
    changed = base[5].split(" ")
    changed[20] = "changed"
    return base | {
        20: base[5],
        21: " ".join(changed),
        22: prose(99, 30) + " " + base[7][50:260] + " " + prose(98, 30),
        23: None,
        24: "",
        25: " \t\n\x0b ",
        26: "one two",
        27: "One  Two",
        28: "x" * 3000,
        29: "line again\nline again\n\n \nline again",
        30: base[5],
        31: "word " * 200,
    }


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def collected(df):
    return {row["doc_id"]: row.asDict() for row in df.collect()}


def test_shingle_groups_match_comparing_all_pairs(texts, rows):
    sets = {}
    for i, text in rows.items():
        w = words(lower(text))
        sets[i] = {tuple(w[j : j + 4]) for j in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = collected(jaccard_join.similar_groups(texts(rows)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in rows}
    assert group[21] == 5 and group[27] == 26 and group[24] == 24


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark, texts):
    pipeline = pytest.importorskip("corpus_pipeline")
    base, more = ([f"{x}{i}" for i in range(n)] for x, n in (("word", 200), ("more", 42)))
    docs = texts({1: " ".join(base), 2: " ".join(base + more), 3: " ".join(base + more * 2 + base[::-1])})
    shared = (200 - 4) / (242 - 4)
    assert 0.8 <= shared < 0.85
    assert {r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_listed_hashes_follow_the_similarity():
    assert [jaccard_join.listed_hashes(p) for p in (80, 85, 100)] == [19, 16, 1]


def test_many_near_copies_need_few_links():
    import numpy as np

    rng = np.random.default_rng(1)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(200) < 0.05, rng.integers(1000, 10**6, 200), base)).astype(np.uint64) for _ in range(60)]
    links = jaccard_join.links_between(sets, 85)
    exact = [(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]

    def groups(pairs):
        label = list(range(60))
        for _ in range(60):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(links) == groups(exact) and len(links) < 60 < len(exact)


def passages_looked_up(rows):
    """What cutting repeats leaves, by looking up every passage in the earlier texts."""
    first, expected = {}, {}
    data = {i: (t or "").encode() for i, t in sorted(rows.items())}
    for i, b in data.items():
        for j in range(len(b) - 49):
            first.setdefault(b[j : j + 50], i)
    for i, b in data.items():
        gone = bytearray(len(b))
        for j in range(len(b) - 49):
            if first[b[j : j + 50]] < i:
                gone[j : j + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        expected[i] = (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return expected


def passages_found(docs):
    found = collected(suffix_dedup.removal_digests(docs))
    return {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in found.items()}


def test_repeated_passages_match_looking_up_every_one(texts, rows):
    expected = passages_looked_up(rows)
    assert passages_found(texts(rows)) == expected
    assert expected[20][1] == expected[20][0] and expected[22][1] >= 200


def test_repeats_in_accented_text_over_many_ranges(texts, monkeypatch):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz" + "ąćęłńóśźżéüñжщяд" * 2
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randrange(2, 9)))
    passages = [" ".join(word() for _ in range(16)) for _ in range(300)]
    rows = {i: " ".join(x for p in rng.sample(passages, 8) for x in (p, word())) for i in range(150)}
    monkeypatch.setattr(suffix_dedup, "RANGE_BYTES", sum(len(x.encode()) for x in rows.values()) // 120)
    found = passages_found(texts(rows))
    expected = passages_looked_up(rows)
    assert {i for i in rows if found[i] != expected[i]} == set()


@pytest.fixture(scope="module")
def unclear(spark):
    """Documents without a doc_id, a row that stands twice, and two texts under one doc_id."""
    text = {x: " ".join(f"{x}{i}" for i in range(80)) for x in "abcdef"}
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, "d"), (2, "c"), (3, "e"), (None, "e"), (4, "f")]
    return text, spark.createDataFrame([(i, text[x], "web") for i, x in rows], "doc_id bigint, text string, source string")


def test_null_and_repeated_doc_ids_in_operators(unclear):
    text, docs = unclear
    found = jaccard_join.similar_groups(docs).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, found)) == Counter({(None, None): 2, (1, 1): 2, (2, 2): 1, (2, 1): 1, (3, 3): 1, (None, 3): 1, (4, 4): 1})
    left = Counter((r["doc_id"], r["n_bytes"] == r["n_removed"]) for r in suffix_dedup.removal_digests(docs).collect())
    assert left == Counter({(None, False): 2, (None, True): 1, (1, False): 1, (1, True): 1, (2, False): 1, (2, True): 1, (3, False): 1, (4, False): 1})


def test_null_and_repeated_doc_ids_in_the_pipeline(spark, unclear, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    text, docs = unclear
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    expected = Counter({(None, text["a"]): 1, (None, text["b"]): 1, (1, text["c"]): 1, (2, text["d"]): 1, (3, text["e"]): 1, (4, text["f"]): 1})
    good = pipeline.drop_low_quality(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and good.count() == docs.count()
    single = pipeline.drop_near_duplicates(spark, good, "")
    assert Counter((r["doc_id"], r["text"]) for r in single.collect()) == expected
    cut = pipeline.cut_repeated_passages(spark, single, "")
    assert Counter((r["doc_id"], r["text"]) for r in cut.collect()) == expected
    mixed = Counter((r["doc_id"], r["text"]) for r in pipeline.mix_by_source(spark, cut, "").collect())
    assert sum(mixed.values()) == 9 and set(mixed) == set(expected)  # one and a half times all words


def test_token_ids_match_the_tokenizer_library(texts, rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(texts(rows))
    assert "text" not in encoded.columns and "source" in encoded.columns
    assert {i: r["token_ids"] for i, r in collected(encoded).items()} == {i: own.encode_ordinary(t or "") for i, t in rows.items()}
    back = collected(bpe.round_trips(texts(rows)))
    assert {i: r["decoded_sha256"] for i, r in back.items()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows.items()}


def test_word_counts_and_held_out_texts(texts, rows):
    from pyspark.sql import functions as F

    docs = texts(rows).withColumn("held_out", F.col("doc_id") % 3 == 0)
    found = collected(context_mixing.score_texts(docs))
    tokens = {i: words(lower(t)) + [None] for i, t in rows.items()}
    counts = Counter(t for i, w in tokens.items() if i % 3 for t in w)
    total = sum(counts.values())
    for i, w in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in w)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(w), sum(counts[t] > 0 for t in w), total)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["score"] < 0
    assert max(found[i]["bits_per_byte"] for i in (0, 3, 6, 9)) < 5  # held out, of the same language: under eight bits


def test_text_statistics_and_rules(spark, texts, rows):
    def plain(text):
        w = words(text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        inside = {i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    labels = spark.createDataFrame([(i, int(i != 1)) for i in rows], "doc_id bigint, quality int")
    found = collected(quality.judge_quality(texts(rows), labels))
    assert {i: tuple(r[c] for c in quality.COUNTS) for i, r in found.items()} == {i: plain(t) for i, t in rows.items()}
    assert not found[31]["kept"] and not found[24]["kept"] and found[5]["kept"]


def test_rules_find_what_is_bad(spark):
    from pyspark.sql import functions as F

    table = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 / 100.0).alias("a"), (F.col("id") % 7 / 7.0).alias("b"))
    table = table.withColumn("bad", (F.col("a") > 0.8) & (F.col("b") <= 0.5))
    rules = quality.learn_rules(table, "bad", ["a", "b"])
    judged = table.withColumn("kept", quality.verdict(rules))
    assert judged.where("bad = kept").count() < 0.03 * 3000
    assert quality.learn_rules(table.limit(0), "bad", ["a", "b"]) == []


def test_licence_phrases_and_changed_notices(texts):
    # Made-up texts around public licence phrases.
    notice = licenses.NOTICES[0][1].split()
    notice[6] = "every"
    found = collected(
        licenses.scan_licenses(
            texts({1: "The MIT-License, mit license", 2: "General Public\nLicense!", 3: None, 4: "so: " + " ".join(notice), 5: "mit licenses", 6: "x"})
        )
    )
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (2, 1, 3, "mit")
    assert (found[2]["labels"], found[2]["n_words"], found[2]["score"]) == ("gpl", 3, 1.0)
    assert (found[3]["n_words"], found[3]["n_base"], found[3]["first_word"]) == (0, 0, None)
    assert (found[4]["base_labels"], found[4]["labels"]) == ("", "mit") and 0.7 <= found[4]["score"] < 1
    assert found[5]["labels"] == ""


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, i % 17) for i in range(4000)] + [(5, "c", 5), (5, "c", 5)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mixing.mix_sources(sizes).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 2).all()
    mixed["taken"] = mixed["size"] * mixed.copies
    for _, part in mixed.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 40
    assert mixed.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    again = mixing.mix_sources(sizes.repartition(7)).toPandas()
    assert sorted(again.copies * 10**6 + again.doc_id) == sorted(mixed.copies * 10**6 + mixed.doc_id)


@pytest.mark.parametrize(
    "operator",
    [jaccard_join.similar_groups, suffix_dedup.removal_digests, bpe.round_trips, licenses.scan_licenses, context_mixing.score_texts],
)
def test_empty_tables_give_empty_results(texts, rows, operator):
    from pyspark.sql import functions as F

    assert operator(texts(rows).limit(0).withColumn("held_out", F.lit(False))).count() == 0


def test_pieces_merged_together_match_single_merges(monkeypatch):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = ["a", "aa", "an", "the", "in", "ł", "é", "語", "#", "\n", " ", "  ", "7", "'s", "z", "\x00", "🚋"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 300))) for _ in range(300)] + ["", "a" * 20_000, "nan" * 30]
    codec = bpe.ByteBPE(ranks)
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 500)  # forgotten after every call
    for some in (texts[:100], texts[100:200], texts[150:], []):
        ids = codec.encode_all(some)
        assert [x.tolist() for x in ids] == [own.encode_ordinary(x) for x in some]
        assert [codec.decode(x) for x in ids] == [x.encode() for x in some]


def test_licence_phrases_in_odd_rows_match_a_plain_search(spark):
    rows = [(1, "MIT License x"), (1, "apache license"), (None, "the general  public license"), (None, None), (2, ""), (3, "mit-license; mit license")]
    rows += [(4, "word " * 60_000 + "mit license"), (5, "mit xlicense"), (6, "apache\x00license")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id bigint, text string, words string, score int")
    expected = []
    for doc, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                  for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places] or [None]
        expected.append((doc, len(w), len(places), min(at), max(at), ",".join(sorted({x for _, x in places}))))
    found = licenses.scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
