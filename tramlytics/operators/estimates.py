"""Approximate statistics, reproducible samples and forecasts.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``), so both
combine partial sketches map-side and never gather a group's values in one
place. The sample keeps each sale by a hash of its id and a seed, so it is
the same whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import month_start, utc_date
from tramlytics.plans.cleaning import GOOD_SALES_SQL, RECEIVED_DATE_SQL, good_sales

# Sketch accuracy: relative rank error about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _quantiles(col, qs):
    return F.percentile_approx(col, list(qs), QUANTILE_ACCURACY)


def repair_time_quantiles_approx(tables) -> DataFrame:
    """Approximate median and 90th percentile of repair days per vehicle type."""
    f = tables.vehicle_failures.where(F.col("repair_date") >= F.col("report_date"))
    f = f.join(tables.vehicles.select("vehicle_id", "type_id"), "vehicle_id")
    days = F.datediff("repair_date", "report_date")
    out = f.groupBy("type_id").agg(F.count(F.lit(1)).alias("repaired"), _quantiles(days, (0.5, 0.9)).alias("_q"))
    return out.select(
        "type_id",
        F.col("repaired").cast("bigint"),
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def distinct_lines_per_ticket_approx(tables) -> DataFrame:
    """Sales and approximate number of distinct lines per ticket product."""
    s = good_sales(tables)
    return s.groupBy("ticket_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.approx_count_distinct("line_id", DISTINCT_RSD).cast("bigint").alias("lines_estimate"),
    )


def daily_quantity_quantiles_approx(tables) -> DataFrame:
    """Days with sales and approximate median / 95th percentile of daily tickets per line."""
    daily = good_sales(tables).groupBy("line_id", "sale_date").agg(F.sum("quantity").alias("_qty"))
    out = daily.groupBy("line_id").agg(F.count(F.lit(1)).alias("days"), _quantiles("_qty", (0.5, 0.95)).alias("_q"))
    return out.select(
        "line_id",
        F.col("days").cast("bigint"),
        F.col("_q")[0].cast("bigint").alias("p50_quantity"),
        F.col("_q")[1].cast("bigint").alias("p95_quantity"),
    )


def sales_sample_by_line(tables, fraction=0.01, sample_seed=17) -> DataFrame:
    """Each valid sale kept independently with probability ``fraction``.

    The draw is a 53-bit uniform value from a 64-bit hash of (seed, sale_id),
    so the same seed and input always give the same rows.
    """
    bits = 2**53
    draw = F.pmod(F.xxhash64(F.lit(int(sample_seed)), F.col("sale_id")), F.lit(bits)) / F.lit(float(bits))
    return good_sales(tables).where(draw < F.lit(float(fraction))).select(
        "sale_id", "line_id", "ticket_id", "quantity", "sale_date"
    )


def monthly_demand(tables) -> DataFrame:
    """Tickets sold per (line_id, ticket_id, month_start) over valid sales."""
    s = good_sales(tables).withColumn("month_start", month_start("sale_date"))
    return s.groupBy("line_id", "ticket_id", "month_start").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def ticket_demand_forecast(tables, as_of=None, window_months=6) -> DataFrame:
    """Forecast next month's tickets sold per line and ticket.

    The forecast month is the one after the last month with sales, or the
    month of ``as_of`` using only earlier months (which is how the model is
    back-tested). The forecast is the mean monthly quantity of the last
    ``window_months`` months, months without sales counting as zero, so a
    pair that stopped selling decays to zero. On held-out months of the
    history this beat both repeating last month and seasonal adjustment,
    whose per-pair noise outweighs any yearly pattern. Every pair that ever
    sold is forecast.

    Output: line_id, ticket_id, forecast_month, last_month_quantity,
    months_with_sales, forecast_quantity.
    """
    demand = monthly_demand(tables)
    if as_of is not None:
        target = dt.date(as_of.year, as_of.month, 1)
        demand = demand.where(F.col("month_start") < F.lit(target))
    else:
        last = demand.agg(F.max("month_start")).collect()[0][0]
        target = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1) if last else dt.date(1970, 1, 1)
    age = F.months_between(F.lit(target), F.col("month_start")).cast("int")
    recent = F.col("_age").between(1, window_months)
    stats = demand.withColumn("_age", age).where("_age >= 1").groupBy("line_id", "ticket_id").agg(
        F.sum(F.when(F.col("_age") == 1, F.col("quantity")).otherwise(0)).alias("last_month_quantity"),
        F.count_if(recent).alias("months_with_sales"),
        (F.sum(F.when(recent, F.col("quantity")).otherwise(0)) / F.lit(float(window_months))).alias("_mean"),
    )
    return stats.select(
        "line_id",
        "ticket_id",
        F.lit(target).alias("forecast_month"),
        F.col("last_month_quantity").cast("bigint"),
        F.col("months_with_sales").cast("int"),
        F.round("_mean", 1).cast("double").alias("forecast_quantity"),
    )


def ticket_demand_forecast_accuracy(tables, first_month=dt.date(2025, 1, 1), last_month=dt.date(2025, 12, 1), window_months=6) -> DataFrame:
    """Back-test of ``ticket_demand_forecast``: forecast and actual sales of each month, line and ticket.

    A month's forecast rests on what was known when it began: sales dated and
    received before. Sales without a receipt time count as actual sales only.
    Every pair sold in the month or earlier has a row.
    """
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    first, last = (m.year * 12 + m.month - 1 for m in (first_month, last_month))
    sold = (
        good_sales(tables)
        .groupBy("line_id", "ticket_id", number("sale_date").alias("dated"), number(utc_date("recorded_at")).alias("received"))
        .agg(F.sum("quantity").alias("quantity"))
        .where(F.col("dated") <= last)
    )
    months = sold.withColumn("held_out", F.explode(F.sequence(F.greatest("dated", F.lit(first)), F.lit(last))))
    age = F.col("held_out") - F.col("dated")
    known = age.between(1, window_months) & (F.col("received") < F.col("held_out"))
    total = lambda which: F.sum(F.when(which, F.col("quantity")).otherwise(0))
    return months.groupBy("line_id", "ticket_id", "held_out").agg(
        total(age == 0).alias("actual"), F.round(total(known) / float(window_months), 1).alias("forecast")
    ).select(
        "line_id", "ticket_id", F.make_date(F.floor(F.col("held_out") / 12).cast("int"), F.col("held_out") % 12 + 1, F.lit(1)).alias("month"), "actual", "forecast"
    )


RISK_HORIZON_DAYS = 90
RISK_FEATURES = [
    "age_years",
    "days_since_inspection",
    "failures_90d",
    "failures_365d",
    "failures_before",
    "days_since_failure",
    "never_failed",
    "is_tram",
    "seats",
    "type_failure_rate",
]


def vehicle_snapshots(tables, cutoffs) -> DataFrame:
    """Features of every vehicle at each cutoff date, from history before it.

    ``cutoffs`` is a list of dates (one per quarter of history). Features: age in years,
    days since the last inspection known at the cutoff (production if none),
    failures reported in the last 90 and 365 days and ever before, days since
    the last failure (capped at ten years), a flag for none, tram flag, seats, and the type's
    failures per vehicle in the last 365 days. ``failed`` is 1 when the
    vehicle has a failure reported in the following 90 days.
    """
    v = tables.vehicles.join(
        tables.vehicle_types.select("type_id", F.upper(F.trim("category")).alias("_cat"), "seats"), "type_id", "left"
    )
    stamps = F.explode(F.array(*[F.lit(c) for c in cutoffs]))
    base = v.withColumn("cutoff", stamps).where(F.col("production_date") < F.col("cutoff"))
    failures = tables.vehicle_failures.select("vehicle_id", "report_date")
    rel = base.select("vehicle_id", "cutoff").join(failures, "vehicle_id")
    ahead = F.datediff("report_date", "cutoff")
    history = rel.groupBy("vehicle_id", "cutoff").agg(
        F.sum(((ahead < 0) & (ahead >= -90)).cast("int")).alias("failures_90d"),
        F.sum(((ahead < 0) & (ahead >= -365)).cast("int")).alias("failures_365d"),
        F.sum((ahead < 0).cast("int")).alias("failures_before"),
        F.max(F.when(ahead < 0, F.col("report_date"))).alias("_last_failure"),
        F.max(((ahead >= 0) & (ahead < RISK_HORIZON_DAYS)).cast("int")).alias("failed"),
    )
    snap = base.join(history, ["vehicle_id", "cutoff"], "left")
    inspected = F.when(F.col("last_inspection_date") < F.col("cutoff"), F.col("last_inspection_date")).otherwise(
        F.col("production_date")
    )
    snap = snap.select(
        "vehicle_id",
        "type_id",
        "cutoff",
        (F.datediff("cutoff", "production_date") / F.lit(365.25)).alias("age_years"),
        F.datediff("cutoff", inspected).cast("double").alias("days_since_inspection"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("failures_90d", "failures_365d", "failures_before")],
        F.least(F.coalesce(F.datediff("cutoff", "_last_failure"), F.lit(3650)), F.lit(3650)).cast("double").alias(
            "days_since_failure"
        ),
        F.col("_last_failure").isNull().cast("double").alias("never_failed"),
        F.coalesce(F.col("_cat") == "T", F.lit(False)).cast("double").alias("is_tram"),
        F.coalesce(F.col("seats"), F.lit(0)).cast("double").alias("seats"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("double").alias("failed"),
    )
    per_type = snap.groupBy("type_id", "cutoff").agg(
        (F.sum("failures_365d") / F.count(F.lit(1))).alias("type_failure_rate")
    )
    return snap.join(per_type, ["type_id", "cutoff"], "left").fillna(0.0, ["type_failure_rate"])


def quarterly_cutoffs(first: dt.date, last: dt.date) -> list:
    """First days of the quarters after ``first`` up to ``last``."""
    out = []
    year, month = first.year, 3 * ((first.month - 1) // 3) + 1
    while dt.date(year, month, 1) <= last:
        if dt.date(year, month, 1) > first:
            out.append(dt.date(year, month, 1))
        year, month = (year + 1, 1) if month == 10 else (year, month + 3)
    return out


def fit_failure_model(train: DataFrame):
    """Logistic regression on the snapshot features (Spark ML, distributed)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="failed", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(train)


def failure_risk_scores(model, snapshots: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(snapshots)
    return scored.withColumn("risk_score", vector_to_array("probability")[1])


def vehicle_failure_risk(tables, as_of=None) -> DataFrame:
    """Each vehicle's probability of a failure report in the next 90 days.

    Training rows are every vehicle at each quarter start whose 90-day window
    ahead lies inside the failure history; the label is whether it failed in
    that window. The model is scored at ``as_of`` (default: the day after the
    last report). Output: vehicle_id, type_id, age_years, failures_365d,
    days_since_failure, risk_score.
    """
    span = tables.vehicle_failures.agg(F.min("report_date"), F.max("report_date")).collect()[0]
    first, last = span[0], span[1]
    score_at = as_of or (last + dt.timedelta(days=1))
    train_cuts = quarterly_cutoffs(first + dt.timedelta(days=365), score_at - dt.timedelta(days=RISK_HORIZON_DAYS))
    train = vehicle_snapshots(tables, train_cuts).checkpoint()
    model = fit_failure_model(train)
    now = vehicle_snapshots(tables, [score_at])
    scored = failure_risk_scores(model, now)
    return scored.select(
        "vehicle_id",
        "type_id",
        F.round("age_years", 2).alias("age_years"),
        F.col("failures_365d").cast("bigint").alias("failures_365d"),
        F.col("days_since_failure").cast("int").alias("days_since_failure"),
        F.col("risk_score").cast("double").alias("risk_score"),
    )


# Reference SQL (DuckDB) for the back-test.
TICKET_DEMAND_FORECAST_ACCURACY_SQL = f"""
WITH {GOOD_SALES_SQL.strip()},
sold AS (
    SELECT line_id, ticket_id, quantity, date_trunc('month', sale_date) AS dated, {RECEIVED_DATE_SQL} AS received
    FROM good_sales
),
months AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT line_id, ticket_id, month,
       CAST(COALESCE(SUM(quantity) FILTER (dated = month), 0) AS BIGINT) AS actual,
       round(COALESCE(SUM(quantity) FILTER (dated < month AND dated >= month - INTERVAL 6 MONTH AND received < month), 0) / 6.0, 1) AS forecast
FROM months JOIN sold ON dated <= month
GROUP BY line_id, ticket_id, month
"""
