"""Loading tables so that every declared rule holds among the stored rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import fold_text
from tramlytics.operators.integrity import REFERENCES, UNIQUE, broken_rules, parent_keys, row_rules
from tramlytics.plans.cleaning import one_per_key
from tramlytics.sources.schemas import key_column


def _without_missing_entries(rows: DataFrame, key: str, column: str, parents: DataFrame) -> DataFrame:
    """Take entries that are no parents out of a list column, keeping the order of the rest."""
    kept = (
        rows.select(key, F.posexplode(column).alias("_at", "_ref"))
        .join(parents, "_ref", "left_semi")
        .groupBy(key)
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_at", "_ref"))), lambda e: e["_ref"]).alias("_kept"))
    )
    entries = F.when(F.col(column).isNotNull(), F.coalesce("_kept", F.array().cast("array<bigint>")))
    return rows.join(kept, key, "left").withColumn(column, entries).drop("_kept")


def judged_rows(table: str, rows: DataFrame, stored) -> DataFrame:
    """Distinct ``rows`` of a table with ``rules``, the sorted names of all rules that each breaks.

    References must name rows of the ``stored`` tables; list entries that do not are
    taken out of their list instead. Of rows that share a unique value, the lowest
    key that breaks no other rule holds it, and only higher keys break the rule.
    """
    key, columns = key_column(table), rows.columns
    rows = one_per_key(rows, key).withColumn("rules", broken_rules(row_rules(table)))
    for child, column, parent, parent_key, role, is_list in REFERENCES:
        if child != table:
            continue
        parents = parent_keys(stored, parent, parent_key, role)
        if is_list:
            rows = _without_missing_entries(rows, key, column, parents)
        else:
            missing = F.col(column).isNotNull() & F.col("_ref").isNull()
            rows = rows.join(parents, F.col(column) == F.col("_ref"), "left").withColumn(
                "rules", F.when(missing, F.array_append("rules", F.lit(f"fk:{column}"))).otherwise(F.col("rules"))
            ).drop("_ref")
    for child, rule, unique, folded in UNIQUE:
        if child != table:
            continue
        value = F.struct(*[(fold_text(c) if folded else F.col(c)).alias(c) for c in unique])
        whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in unique])
        rows = rows.withColumn("_value", F.when(whole, value))
        holders = rows.where("_value is not null and size(rules) = 0").groupBy("_value").agg(F.min(key).alias("_holder"))
        rows = rows.join(holders, "_value", "left").withColumn(
            "rules", F.when(F.col(key) > F.col("_holder"), F.array_append("rules", F.lit(rule))).otherwise(F.col("rules"))
        )
    return rows.select(*columns, F.array_sort("rules").alias("rules"))
