"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order, repeated as
often as allowed. A document's virtual finish time is the number of words its
queue has served up to its end, divided by the source's target. Served in
global order of finish times until the budget is spent, all sources come near
their targets at the same moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramlytics.plans.ordering import running_sum

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13 (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share ``budget`` times all words. No target exceeds ``repeats`` times its
    source's size: filling sources in the order in which they get full, the
    excess of each is shared by the weights of those after it. The windows
    run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    return (
        totals.withColumns({"weight": weight, "cap": F.col("source_size") * float(repeats)})
        .withColumn("budget", F.sum("source_size").over(everything) * budget)
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("cap") / F.col("weight"))).over(everything))
        .select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has doc_id, source (null is a source of its own) and size (not
    null). Adds source_size, target and copies (0 to ``repeats``). Documents
    are taken whole, so a source may miss its target by one document. The
    shuffle is a hash of doc_id: reruns agree. Repeated rows queue one behind
    the other.
    """
    targets = source_targets(sizes, weights, budget, repeats)
    shuffled = sizes.select("doc_id", "source", "size").withColumn("_order", F.struct(F.xxhash64("doc_id", F.lit(7)), "doc_id", "size"))
    served = running_sum(shuffled.withColumn("_source", F.struct("source")), "_source", "_order", "size", "_served").drop("_source")
    same = served["source"].eqNullSafe(targets["source"])
    queue = served.join(F.broadcast(targets), same).drop(targets["source"]).checkpoint()  # one row per source

    def entry(turn):
        finish = (F.col("_served") + turn * F.col("source_size")) / F.nullif(F.col("target"), F.lit(0.0))
        return F.struct(F.coalesce(finish, F.lit(0.0)).alias("finish"), F.col("_order").alias("order"), F.lit(turn).alias("turn"))

    entries = queue.select(F.explode(F.array(*map(entry, range(repeats)))).alias("entry"), "size")
    total = queue.agg(F.sum("size")).first()[0] or 0
    line = running_sum(entries, [], "entry", "size", "_total").where(F.col("_total") <= int(total * budget))
    last = line.agg(F.max("entry").alias("last"))
    taken = sum((F.when(entry(turn) <= F.col("last"), 1).otherwise(0) for turn in range(repeats)), F.lit(0))
    return queue.crossJoin(F.broadcast(last)).withColumn("copies", taken).drop("_order", "_served", "last")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document in ``folder``, by source targets."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
