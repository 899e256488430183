"""Copies of rows are removed by tasks whose size does not grow with the input."""

import re

import pytest

from tramlytics import jobs
from tramlytics.operators.stock import batch_demand
from tramlytics.plans import cleaning
from tramlytics.sources.tables import load_tables, read_table


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    rows = spark.range(1000, numPartitions=2).selectExpr("id % 900 AS sale_id", "id % 900 AS other")
    kept = cleaning.one_per_key(rows, "sale_id")
    assert kept.count() == 900
    assert kept.rdd.getNumPartitions() == 11
    assert max(len(part) for part in kept.rdd.glom().collect()) < 200


def test_copies_among_very_many_rows_are_removed_without_holding_them_in_memory(spark, capsys, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1)
    rows = spark.range(1000).selectExpr("nullif(id % 900, 0) AS sale_id", "id % 900 AS other")
    kept = cleaning.one_per_key(rows, "sale_id")
    assert sorted(r.other for r in kept.collect()) == list(range(900))
    assert kept.rdd.getNumPartitions() == 200
    kept.explain()
    assert "HashAggregate" not in capsys.readouterr().out


def test_sales_of_the_quality_report_are_dealt_out_before_copies_are_removed(spark, small, capsys, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1000)
    jobs.batch_quality_report(spark, small).explain()
    assert "hashpartitioning(sale_id" in (plan := capsys.readouterr().out) and "REPARTITION_BY_NUM" in plan


def test_sales_of_a_batch_are_kept_together(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("id % 900 AS sale_id", "id % 900 % 60 AS batch_id")
    kept = cleaning.one_per_key(rows, "sale_id", "batch_id")
    assert kept.count() == 900
    parts = [{r.batch_id for r in part} for part in kept.rdd.glom().collect()]
    assert len(parts) == 11 and sum(map(len, parts)) == 60


def test_demand_is_dealt_out_once_by_batch(spark, small, capsys, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1000)
    tables = load_tables(spark, small)
    batch_demand(tables, cleaning.sales_with_reason(tables, True)).explain()
    assert re.findall(r"hashpartitioning\(batch_id[^)]*\), (\w+)", capsys.readouterr().out) == ["REPARTITION_BY_NUM"]


@pytest.mark.parametrize("name", ["line_revenue_stream", "fines_by_month_stream"])
def test_streams_without_replays_do_not_look_for_copies_again(spark, small, tmp_path, monkeypatch, name):
    table = "ticket_sales" if name == "line_revenue_stream" else "ticket_checks"
    read_table(spark, f"{small}/{table}.parquet", table).write.parquet(f"{tmp_path}/{table}.parquet")

    def fail(*args):
        raise AssertionError("copies are looked for twice")

    monkeypatch.setattr(cleaning, "one_per_key", fail)
    assert getattr(jobs, name)(spark, small, feed_folder=str(tmp_path)).count()
