"""Approximate statistics stay within their stated error; sample, forecast and risk model."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tramlytics import jobs
from tramlytics.operators.estimates import (
    fit_failure_model,
    failure_risk_scores,
    quarterly_cutoffs,
    ticket_demand_forecast,
    vehicle_snapshots,
)
from tramlytics.plans.cleaning import good_sales
from tramlytics.sources.tables import load_tables


def rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + tol) * n and at_most >= (q - tol) * n


def test_repair_time_quantiles_within_rank_error(spark, small):
    got = jobs.repair_time_quantiles_approx(spark, small).collect()
    t = load_tables(spark, small)
    f = t.vehicle_failures.where(F.col("repair_date") >= F.col("report_date")).join(t.vehicles, "vehicle_id")
    days = {}
    for r in f.select("type_id", F.datediff("repair_date", "report_date").alias("d")).collect():
        days.setdefault(r.type_id, []).append(r.d)
    assert {r.type_id for r in got} == set(days)
    for r in got:
        assert r.repaired == len(days[r.type_id])
        assert rank_ok(days[r.type_id], r.p50_days, 0.5)
        assert rank_ok(days[r.type_id], r.p90_days, 0.9)


def test_daily_quantity_quantiles_within_rank_error(spark, small):
    got = jobs.daily_quantity_quantiles_approx(spark, small).collect()
    daily = good_sales(load_tables(spark, small)).groupBy("line_id", "sale_date").agg(F.sum("quantity").alias("q"))
    per_line = {}
    for r in daily.collect():
        per_line.setdefault(r.line_id, []).append(r.q)
    for r in got:
        assert r.days == len(per_line[r.line_id])
        assert rank_ok(per_line[r.line_id], r.p50_quantity, 0.5)
        assert rank_ok(per_line[r.line_id], r.p95_quantity, 0.95)


def test_distinct_lines_estimate_close_to_exact(spark, small):
    got = {r.ticket_id: r for r in jobs.distinct_lines_per_ticket_approx(spark, small).collect()}
    exact = good_sales(load_tables(spark, small)).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("line_id").alias("d")
    )
    for r in exact.collect():
        assert got[r.ticket_id].sales == r.n
        assert abs(got[r.ticket_id].lines_estimate - r.d) <= max(1, round(0.05 * r.d))


def test_sample_is_reproducible_true_and_near_its_fraction(spark, small):
    a = jobs.sales_sample_by_line(spark, small, fraction=0.1, sample_seed=5)
    b = jobs.sales_sample_by_line(spark, small, fraction=0.1, sample_seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    sales = good_sales(load_tables(spark, small)).select("sale_id", "line_id", "ticket_id", "quantity", "sale_date")
    assert a.join(sales, a.columns, "left_anti").count() == 0
    assert a.select("sale_id").distinct().count() == a.count()
    kept = {r.line_id: r["count"] for r in a.groupBy("line_id").count().collect()}
    for r in sales.groupBy("line_id").count().collect():
        n = r["count"]
        assert abs(kept.get(r.line_id, 0) - n * 0.1) <= 4 * math.sqrt(n * 0.1) + 2


def test_forecast_beats_carrying_last_month_on_held_out_months(spark, small):
    tables = load_tables(spark, small)
    months = sorted(r[0] for r in good_sales(tables).select(F.trunc("sale_date", "month")).distinct().collect())
    model_error = naive_error = 0.0
    for held_out in months[-7:-1]:
        forecast = ticket_demand_forecast(tables, as_of=held_out)
        actual = (
            good_sales(tables)
            .where(F.trunc("sale_date", "month") == F.lit(held_out))
            .groupBy("line_id", "ticket_id")
            .agg(F.sum("quantity").alias("actual"))
        )
        both = forecast.join(actual, ["line_id", "ticket_id"], "full").fillna(
            0, ["actual", "forecast_quantity", "last_month_quantity"]
        )
        err = both.agg(
            F.sum(F.abs(F.col("forecast_quantity") - F.col("actual"))).alias("model"),
            F.sum(F.abs(F.col("last_month_quantity") - F.col("actual"))).alias("naive"),
        ).collect()[0]
        model_error += err.model
        naive_error += err.naive
    assert model_error < naive_error


def test_risk_model_ranks_held_out_quarter_better_than_chance(spark, small):
    tables = load_tables(spark, small)
    first, last = tables.vehicle_failures.agg(F.min("report_date"), F.max("report_date")).collect()[0]
    cuts = quarterly_cutoffs(first + dt.timedelta(days=365), last - dt.timedelta(days=90))
    train, test = cuts[:-2], cuts[-1:]
    model = fit_failure_model(vehicle_snapshots(tables, train))
    scored = failure_risk_scores(model, vehicle_snapshots(tables, test)).select("risk_score", "failed").collect()
    pos = [r.risk_score for r in scored if r.failed == 1]
    neg = [r.risk_score for r in scored if r.failed == 0]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.6


def test_risk_scores_every_vehicle_once(spark, small):
    got = jobs.vehicle_failure_risk(spark, small)
    vehicles = load_tables(spark, small).vehicles
    assert got.count() == got.select("vehicle_id").distinct().count()
    assert got.join(vehicles, "vehicle_id", "left_anti").count() == 0
    assert got.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
