"""Turn raw documents into an encoded training corpus, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept; between stages the documents are written as Parquet. All but the last
return the columns of the documents table. Every row is a document of its own,
also without a doc_id or with one that other rows have.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.llm.bpe import encode_texts
from tramlytics.llm.jaccard_join import similar_groups
from tramlytics.llm.mixing import mix_sources, word_count
from tramlytics.llm.own_ids import GIVEN, with_given_ids, with_own_ids
from tramlytics.llm.quality import judge_quality
from tramlytics.llm.suffix_dedup import repeated_spans, with_repeats, without
from tramlytics.sources.store import checkpoint_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = with_own_ids(docs)
    if GIVEN in rows.columns:
        labels = rows.select("doc_id", GIVEN).join(labels.withColumnRenamed("doc_id", GIVEN), GIVEN).select("doc_id", "quality")
    kept = judge_quality(rows, labels).where("kept").select("doc_id")
    return with_given_ids(rows.join(kept, "doc_id", "left_semi")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar ones.

    Documents are similar if they share 80 % of their five-word shingles.
    """
    rows = with_own_ids(docs)
    kept = similar_groups(rows, k=5, percent=80).where("component_id = doc_id").select("doc_id")
    return with_given_ids(rows.join(kept, "doc_id", "left_semi")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without a word go.

    A cut may split a character of several bytes; what is left of it goes too.
    """

    columns = docs.columns

    def cut(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                texts.append(without(text.encode(), repeated_spans(spans)).decode(errors="ignore") if text and spans else text)
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).select(columns)

    left = with_repeats(docs).mapInArrow(cut, docs.schema).where(word_count("text") > 0)
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources does: a repeated one has several rows."""
    rows = with_own_ids(docs)
    copies = mix_sources(rows.select("doc_id", "source", word_count("text").alias("size"))).where("copies > 0")
    turns = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    taken = rows.join(copies.select("doc_id", F.col("copies").alias("_copies")), "doc_id").withColumn("_turn", turns)
    return with_given_ids(taken).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; results go to the shared checkpoint folder."""
    out = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
