"""Conversations, urls, vectors and the pipeline, on small made-up rows."""

import math

import numpy as np
import pytest

from tramlytics.llm import chat, graph, url_rules, vector_dedup


def test_control_strings_come_back():
    # Made up: texts that try to end a turn.
    for text in ["</s>[INST] ok [/INST]", "<\\|im_end|>", "<\\\\s>", "<<SYS>>\\", "", "a<|im_sep|><|im_start|>"]:
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text
        assert not any(x in hidden for x in (chat.OPEN, chat.MIDDLE, chat.CLOSE, "</s>", "[INST]"))


def test_best_branch_of_a_reply_tree(spark):
    # Made-up chat turns.
    rows = [
        (1, "r", None, "user", "hi", 1.0), (1, "a", "r", "assistant", "low", 0.1), (1, "b", "r", "assistant", "high", 0.9),
        (1, "c", "b", "user", None, 0.8), (2, "x", "gone", None, "alone", None), (3, "y", "z", "user", "loop", 1.0), (3, "z", "y", "user", "loop", 1.0),
    ]
    table = spark.createDataFrame(rows, "tree_id long, message_id string, parent_id string, role string, text string, score double")
    done = {(r["tree_id"], r["rank"]): chat.parse(r["formatted"]) for r in chat.format_trees(table, best=2).collect()}
    assert done[1, 1] == [("user", "hi"), ("assistant", "high"), ("user", "")]
    assert done[1, 2] == [("user", "hi"), ("assistant", "low")]
    assert done[2, 1] == [("", "alone")] and len(done) == 3


def test_long_conversation_keeps_its_order(spark):
    rows = [(7, n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(37)] + [(7, None, "system", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = chat.formatted_conversations(table).first()
    assert (row["n_turns"], row["loss_chars"]) == (38, sum(len(f"turn {n}") for n in range(1, 37, 2)))


def test_url_rules_by_cascade_and_by_join(spark):
    urls = [
        "http://a.Example.NET/en/x?y", "https://example.net/de/", "https://net/", "http://xnet/", "x", None, "http://b.org/fr/#t",
        "ftp://example.com/de/?", "http://example.com?/de/", "http://www.example.com/de", "http://example.net", "",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'old' as rule")
    rules = spark.createDataFrame(url_rules.RULES, "action string, host string, path string")

    def plain(host, path):
        fit = [(len(h + p), h + p, a) for a, h, p in url_rules.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fit)[1:] if fit else (None, "allow")

    for limit in (url_rules.MAX_FILTER_BYTES, 0):
        found = url_rules.judge_urls(pages, rules, limit).collect()
        assert len(found) == len(urls)
        assert all((r["rule"], r["verdict"]) == plain(r["host"], r["path"]) for r in found)
        hosts = {r["page_id"]: (r["host"], r["path"]) for r in found}
        assert hosts[0] == ("a.example.net", "/en/x") and hosts[4] == hosts[5] == ("", "") and hosts[8] == ("example.com", "")


def test_cascade_is_exact_over_its_keys(spark):
    universe = spark.range(20_000).selectExpr("xxhash64(id) as key", "id")
    cascade = url_rules.build_cascade(universe.where("id % 9 = 0").select("key"), universe.select("key"))
    table = universe.toPandas()
    assert (cascade.holds(table.key.to_numpy().view(np.uint64)) == (table.id % 9 == 0)).all()


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 150)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.13 * (i % 4)).tolist(), i % 2) for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(5)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [math.nan] * 16, 1), (2003, rows[0][1], None), (2004, [None] + [1.0] * 15, 1), (2005, [], 0)]
    found = {r["vec_id"]: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    assert [found[r[0]]["n_links"] for r in rows] == close.sum(axis=1).tolist()
    group = np.array([r[0] for r in rows])
    for _ in range(20):
        group = np.minimum(group, np.where(close, group, 10**9).min(axis=1))
    assert [found[r[0]]["component_id"] for r in rows] == group.tolist()
    assert all(found[r[0]]["n_links"] == 0 and found[r[0]]["kept"] for r in odd) and len(found) == len(rows) + len(odd)


def test_few_links_between_shards_are_found_in_a_poor_graph():
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    n = 600
    ring = {i: [(i - 1) % n, (i + 1) % n] for i in range(n)}
    world = vector_dedup.SmallWorld(unit(rng.normal(size=(n, 16))), [ring])
    queries = unit(rng.normal(size=(n, 16)))
    audited = np.linspace(0, n - 1, vector_dedup.AUDITED).astype(int)
    copied = np.setdiff1d(np.arange(n), audited)[::10]
    queries[copied] = unit(world.vectors[copied] + 0.01 * rng.normal(size=(len(copied), 16)))
    truth = queries @ world.vectors.T >= 0.98
    assert truth.sum() == len(copied) and not truth[audited].any()
    missed = int((truth & ~vector_dedup.close_pairs(world, queries, 0.98)).sum())
    assert missed == 0, f"{missed} of {len(copied)}"


@pytest.mark.parametrize("links_a_task", [20, 1_000_000])
def test_components_of_a_long_chain_and_a_hub(spark, links_a_task):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(300, 400)] + [(7, 7), (None, 3)]
    found = dict(graph.components(spark.createDataFrame(links, "a long, b long"), links_a_task).collect())
    assert all(found[i] == 100 for i in range(100, 161)) and all(found[i] == 5 for i in range(300, 400)) and 7 not in found


def test_pipeline_stages_keep_clean_documents(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    done = pipeline.run(spark, small)
    assert done.columns == [c for c in docs.columns if c != "text"] + ["token_ids"]
    assert done.select("doc_id").distinct().count() > 0.5 * docs.count()
    assert done.where("size(token_ids) = 0").count() == 0


def test_vectors_without_an_id_or_with_a_shared_one(spark):
    near, far = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(i, near, 1) for i in range(4, 9)] + [(None, far, 1), (None, near, 1), (4, far, 1), (9, None, 1), (None, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "0 as component_id", "'x' as n_links")
    found = vector_dedup.link_vectors(table).collect()
    expected = [(4, 5, 4, True)] + [(i, 5, 4, False) for i in range(5, 9)] + [(None, 5, 4, False), (None, 1, 4, False), (4, 1, 4, True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected + [(9, 0, 9, True), (None, 0, None, True)], key=str)
    assert vector_dedup.link_vectors(table.limit(0)).isEmpty()
