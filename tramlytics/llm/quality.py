"""Judge documents by a learned, readable list of rules on text statistics.

All statistics come from built-in functions. A decision list is learned from
labelled documents: each rule grows one threshold condition at a time until it
holds hardly any good document, is pruned on rows held back from growing, and
the documents it covers are set aside before the next. The list becomes an
ordered conditional expression, so judging a corpus is one Spark projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.sources.store import checkpoint_folder

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LABELLED_ROWS = 20_000
BINS = 32
MIN_PRECISION = 0.95
MIN_COVER = 5


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules may use (null text counts as empty).

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line) and n_repeat_words (words in three-word windows that
    occur twice or more) are counts. The ratios are bounded by 0 and 1 but
    for mean_word_chars and words_per_line. Columns of these names are
    replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(F.col("_t"), "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    # Each window as one number: a hash above, its position below. Sorted, equal windows are neighbours.
    bits = F.length(F.bin(F.size("_w").cast("bigint")))
    windows = F.when(
        F.size("_w") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("_w") - 3),
            lambda i: F.call_function(
                "shiftleft", F.xxhash64(F.get("_w", i), F.get("_w", i + 1), F.get("_w", i + 2)), F.col("_b")
            ).bitwiseOR(i.cast("bigint")),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    high = lambda x: F.call_function("shiftright", x, F.col("_b"))
    repeated = F.filter(
        "_g",
        lambda x, i: F.coalesce(high(x) == high(F.get("_g", i + 1)), F.lit(False))
        | F.coalesce(high(x) == high(F.get("_g", i - 1)), F.lit(False)),
    )
    at = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_b")) - 1)))
    covered = F.aggregate(
        "_r",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda s, p: F.struct((s["n"] + p + 3 - F.greatest(p, s["end"])).alias("n"), (p + 3).alias("end")),
        lambda s: s["n"],
    )
    ratio = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    return (
        docs.withColumn("_t", body)
        .withColumn("_w", F.filter(F.split("_t", "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
        .withColumn("_b", bits)
        .withColumn("_g", F.sort_array(windows))
        .withColumn("_r", at)
        .withColumns(
            {
                "n_words": F.size("_w").cast("bigint"),
                "word_chars": _length_without(F.col("_t"), SPACES).cast("bigint"),
                "n_symbols": (F.length("_t") - _length_without(F.col("_t"), SYMBOLS)).cast("bigint"),
                "_l": lines,
                "n_repeat_words": covered,
                "_digits": F.length("_t") - _length_without(F.col("_t"), "0123456789"),
                "_capitals": F.length("_t") - _length_without(F.col("_t"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                "_distinct": F.size(F.array_distinct("_w")),
            }
        )
        .withColumns({"n_lines": F.size("_l").cast("bigint"), "n_dup_lines": (F.size("_l") - F.size(F.array_distinct("_l"))).cast("bigint")})
        .withColumns(
            {
                "mean_word_chars": ratio("word_chars", "n_words"),
                "symbol_ratio": ratio("n_symbols", "word_chars"),
                "digit_ratio": ratio("_digits", "word_chars"),
                "capital_ratio": ratio("_capitals", "word_chars"),
                "distinct_ratio": ratio("_distinct", "n_words"),
                "repeat_ratio": ratio("n_repeat_words", "n_words"),
                "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
                "words_per_line": ratio("n_words", "n_lines"),
            }
        )
        .drop("_t", "_w", "_b", "_g", "_r", "_l", "_digits", "_capitals", "_distinct")
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [
    "n_words", "mean_word_chars", "symbol_ratio", "digit_ratio", "capital_ratio",
    "distinct_ratio", "repeat_ratio", "dup_line_ratio", "words_per_line",
]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self):
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


def learn_rules(statistics: DataFrame, bad: str, features=FEATURES, rows: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Conjunctions that pick out rows where ``bad`` is true.

    ``statistics`` has doc_id, the features and ``bad`` (null: unlabelled). At
    most about ``rows`` labelled rows, chosen by a hash of doc_id, are used:
    Spark puts each feature into one of ``BINS`` quantile bins and counts the
    rows of each combination; rules are searched in those counts. Without
    rows of both kinds there are no rules.
    """
    labelled = statistics.where(F.col(bad).isNotNull())
    total = labelled.count()
    if not total:
        return []
    share = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / total))
    labelled = labelled.where(share)
    steps = [i / BINS for i in range(1, BINS)]
    quantiles = labelled.agg(*(F.percentile_approx(f, steps, 1000).alias(f) for f in features)).first()
    cuts = {f: sorted(set(quantiles[f] or [])) for f in features}
    bins = [sum((F.when(F.col(f) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0)).alias(f) for f in features]
    held_back = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(3)) == 0
    found = labelled.select(*bins, F.col(bad).alias("_bad"), held_back.alias("_held")).groupBy(*features, "_bad", "_held").count().collect()
    if not found:
        return []
    table = np.array([[int(x) for x in row] for row in sorted(found)])
    x, is_bad, held, weight = table[:, : len(features)], table[:, -3] == 1, table[:, -2] == 1, table[:, -1]

    def counts(rows):
        return weight[rows & is_bad].sum(), weight[rows & ~is_bad].sum()

    def holds(rule):
        rows = np.ones(len(x), dtype=bool)
        for f, above, cut in rule:
            rows &= (x[:, f] > cut) == above
        return rows

    rules, left = [], np.ones(len(x), dtype=bool)
    while True:
        rule, rows = [], left & ~held
        while len(rule) < 4:
            p, n = counts(rows)
            if not p or not n:
                break
            best = (1e-9, None)
            for f in range(len(features)):
                size = len(cuts[features[f]]) + 1
                below = [np.cumsum(np.bincount(x[rows & kind, f], weight[rows & kind], size)) for kind in (is_bad, ~is_bad)]
                for above in (False, True):
                    ps, ns = ((p - below[0], n - below[1]) if above else below)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        gain = np.where(ps > 0, ps * (np.log2(ps / (ps + ns)) - np.log2(p / (p + n))), 0)
                    cut = int(np.argmax(gain[:-1])) if size > 1 else 0
                    if size > 1 and gain[cut] > best[0]:
                        best = (gain[cut], (f, above, cut))
            if best[1] is None:
                break
            rule.append(best[1])
            rows = left & ~held & holds(rule)

        def worth(rule):
            p, n = counts(left & held & holds(rule))
            return (p - n) / max(p + n, 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        p, n = counts(left & holds(rule))
        if not rule or p < MIN_COVER or p < MIN_PRECISION * (p + n):
            break
        rules.append([Condition(features[f], above, float(cuts[features[f]][cut])) for f, above, cut in rule])
        left &= ~holds(rule)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: false for what the first fitting rule rejects, else true."""
    out = F.when(F.lit(False), True)
    for rule in rules:
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column()
        out = out.when(fits, False)
    return out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Statistics and verdict of every document: doc_id, the counts, base_failed and kept.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0: bad; null:
    not labelled). Documents under 50 words, or with more than half of their
    words in repeated windows, fail without a learned rule.
    """
    checkpoint_folder(docs.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = text_statistics(docs.select("doc_id", "text")).drop("text").withColumn("base_failed", failed).checkpoint()
    known = labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("_bad"))
    rules = learn_rules(statistics.where("not base_failed").join(known, "doc_id"), "_bad", rows=rows)
    return statistics.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``judge_quality`` of the documents and labels in ``folder``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
