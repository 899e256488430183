"""Find licence phrases and notices by diagonal voting.

Every pair of neighbouring words of a text is joined to the places where the
templates have that pair. A match at word i of the text and word j of a
template votes for the diagonal i - j, the place where the template would
start. A template that stands in the text whole gets all its votes on one
diagonal; a changed copy spreads them over neighbouring diagonals, which are
merged before the span is judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramlytics.llm.own_ids import GIVEN, with_given_ids, with_own_ids

PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
# Opening words of public licence notices, found also where some words differ.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "this work is licensed under a creative commons attribution license"),
]
NOTICE_SHARE = 0.7
DRIFT = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAK = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def templates(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Word pairs of all templates: template, label, exact, pairs (their number), place, first, second, gram."""
    rows = []
    for n, (label, text) in enumerate([*phrases, *notices]):
        words = text.split()
        rows += [(n, label, n < len(phrases), len(words) - 1, i, a, b) for i, (a, b) in enumerate(zip(words, words[1:]))]
    schema = "template int, label string, exact boolean, pairs int, place int, first string, second string"
    return spark.createDataFrame(rows, schema).withColumn("gram", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per document (doc_id, text) with what it says about licences.

    Text is lower-cased (A-Z); words are runs of letters, digits and
    characters beyond ASCII; null counts as empty. n_base counts the places of
    whole phrases, first_word and last_word are the smallest and largest word
    at which one starts (null without any). A notice counts where at least
    ``NOTICE_SHARE`` of its word pairs vote for diagonals that lie within
    ``DRIFT`` words of their neighbours. ``score`` is the largest share of a
    template found. Rows without a doc_id, and rows that share one, are judged
    by themselves.
    """
    rows = with_own_ids(docs.select("doc_id", "text"))
    if GIVEN in rows.columns:
        found = scan_licenses(rows.drop(GIVEN), phrases, notices).join(rows.select("doc_id", GIVEN), "doc_id")
        return with_given_ids(found).select("doc_id", *(c for c in found.columns if c not in ("doc_id", GIVEN)))
    spark = docs.sparkSession
    split = F.split(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), _BREAK)
    texts = docs.select("doc_id", F.filter(split, lambda w: w != "").alias("words"))
    pair = lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.get("words", i), F.get("words", i + 1)).alias("gram"),
        F.get("words", i).alias("word"), F.get("words", i + 1).alias("next_word"),
    )
    pairs = F.when(F.size("words") > 1, F.transform(F.sequence(F.lit(0), F.size("words") - 2), pair))
    votes = (
        texts.select("doc_id", F.inline(pairs))
        .join(F.broadcast(templates(spark, phrases, notices)), "gram")  # a fixed list
        .where((F.col("word") == F.col("first")) & (F.col("next_word") == F.col("second")))
        .groupBy("doc_id", "template", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count_distinct("place").alias("votes"))
    )
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    near = ~F.col("exact") & (F.col("diagonal") - F.lag("diagonal").over(order) <= DRIFT)
    spans = (
        votes.withColumn("_start", F.when(near, 0).otherwise(1))
        .withColumn("_span", F.sum("_start").over(order))
        .groupBy("doc_id", "template", "label", "exact", "pairs", "_span")
        .agg(F.min("diagonal").alias("diagonal"), F.sum("votes").alias("votes"))
        .where("not exact or votes = pairs")
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("pairs")))
    )
    sure = F.col("exact") | (F.col("share") >= NOTICE_SHARE)
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = (
        spans.groupBy("doc_id")
        .agg(
            F.count_if("exact").alias("n_base"),
            F.min(F.when(F.col("exact"), F.col("diagonal"))).cast("bigint").alias("first_word"),
            F.max(F.when(F.col("exact"), F.col("diagonal"))).cast("bigint").alias("last_word"),
            joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
            joined(F.when(sure, F.col("label"))).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    counted = texts.select("doc_id", F.size("words").cast("bigint").alias("n_words"))
    return counted.join(found, "doc_id", "left").fillna(none)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """``scan_licenses`` of the documents in ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
