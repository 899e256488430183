"""Fleet, failure and maintenance analytics.

A failure is open while repair_date is null. A vehicle's home depot is the
lowest id among its host depots. A mechanic is busy while an open failure
names them. Repair days are counted only for failures repaired on or after
the report date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.functions.columns import full_years
from tramlytics.operators.reports import DEFAULT_AS_OF, VEHICLE_NEXT_INSPECTION_SQL, vehicle_next_inspection
from tramlytics.plans.roles import home_depots, mechanic_depots, mechanic_ids, vehicle_depots


def open_failures(tables) -> DataFrame:
    return tables.vehicle_failures.where(F.col("repair_date").isNull())


def busy_mechanics(tables) -> DataFrame:
    return open_failures(tables).where(F.col("mechanic_id").isNotNull()).select(
        F.col("mechanic_id").alias("employee_id")
    ).distinct()


def free_mechanics_per_depot(tables) -> DataFrame:
    """depot_id, mechanics (distinct working there) and free_mechanics (not busy)."""
    md = mechanic_depots(tables)
    busy = busy_mechanics(tables).withColumn("_busy", F.lit(1))
    return md.join(busy, "employee_id", "left").groupBy("depot_id").agg(
        F.count(F.lit(1)).alias("mechanics"),
        F.sum(F.when(F.col("_busy").isNull(), 1).otherwise(0)).alias("free_mechanics"),
    )


def repair_days(tables) -> DataFrame:
    f = tables.vehicle_failures.where(F.col("repair_date") >= F.col("report_date"))
    return f.withColumn("days", F.datediff("repair_date", "report_date").cast("int"))


def fleet_inspection_due(tables, as_of=None) -> DataFrame:
    """Vehicles whose next inspection is within 90 days of ``as_of`` or overdue."""
    on = F.lit(as_of or DEFAULT_AS_OF).cast("date")
    nxt = vehicle_next_inspection(tables).join(tables.vehicles.select("vehicle_id", "type_id"), "vehicle_id")
    due = nxt.where(F.col("next_inspection_date") <= F.date_add(on, 90))
    return due.select(
        "vehicle_id", "type_id", "next_inspection_date", (F.col("next_inspection_date") < on).alias("overdue")
    )


def depot_repair_backlog(tables) -> DataFrame:
    """Open and unassigned failures, mechanics and free mechanics per depot."""
    of = open_failures(tables).join(home_depots(tables), "vehicle_id").groupBy(
        F.col("home_depot").alias("depot_id")
    ).agg(
        F.count(F.lit(1)).alias("open_failures"),
        F.sum(F.col("mechanic_id").isNull().cast("int")).alias("unassigned"),
    )
    out = tables.depots.select("depot_id").join(of, "depot_id", "left").join(
        free_mechanics_per_depot(tables), "depot_id", "left"
    )
    return out.select(
        "depot_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("open_failures", "unassigned", "mechanics", "free_mechanics")
        ],
    )


def mechanic_workload(tables) -> DataFrame:
    """Failures handled, still open and repair times per mechanic."""
    f = tables.vehicle_failures.where(F.col("mechanic_id").isNotNull())
    days = F.when(F.col("repair_date") >= F.col("report_date"), F.datediff("repair_date", "report_date"))
    per = f.groupBy(F.col("mechanic_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("assigned"),
        F.sum(F.col("repair_date").isNull().cast("int")).alias("open"),
        F.count(days).alias("repaired"),
        F.avg(days).alias("avg_repair_days"),
        F.max(days).alias("max_repair_days"),
    )
    out = mechanic_ids(tables).join(per, "employee_id", "left")
    return out.select(
        "employee_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("assigned", "open", "repaired")],
        F.col("avg_repair_days").cast("double"),
        F.col("max_repair_days").cast("int"),
    )


def repair_time_by_type(tables) -> DataFrame:
    """Repair-time statistics per vehicle type, with the exact lower median."""
    r = repair_days(tables).join(tables.vehicles.select("vehicle_id", "type_id"), "vehicle_id")
    return r.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("repaired"),
        F.avg("days").cast("double").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.expr("percentile_disc(0.5) within group (order by days)").cast("int").alias("median_days"),
    )


def failures_by_type_year(tables) -> DataFrame:
    """Failures, affected vehicles and failures per vehicle by type and year."""
    v = tables.vehicles.select("vehicle_id", "type_id")
    f = tables.vehicle_failures.join(v, "vehicle_id")
    g = f.groupBy("type_id", F.year("report_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("vehicle_id").alias("vehicles_affected")
    )
    fleet = v.groupBy("type_id").agg(F.count(F.lit(1)).alias("fleet"))
    out = g.join(fleet, "type_id")
    return out.select(
        "type_id", "year", "failures", "vehicles_affected", "fleet",
        (F.col("failures") / F.col("fleet")).cast("double").alias("failures_per_vehicle"),
    )


def repeat_failure_vehicles(tables, window_days=90, threshold=3) -> DataFrame:
    """Vehicles with ``threshold`` or more failures within some ``window_days`` period.

    Failures are counted per vehicle and day before the sliding window runs,
    so a vehicle's window partition holds at most one row per day of history
    however often it fails.
    """
    f = tables.vehicle_failures.groupBy(
        "vehicle_id", F.datediff("report_date", F.lit(dt.date(1970, 1, 1))).alias("_day")
    ).agg(F.count(F.lit(1)).alias("_on_day"))
    w = Window.partitionBy("vehicle_id").orderBy("_day").rangeBetween(0, window_days - 1)
    counted = f.withColumn("_n", F.sum("_on_day").over(w))
    per = counted.groupBy("vehicle_id").agg(
        F.max("_n").alias("max_in_90_days"),
        F.max(F.struct(F.col("_n"), (-F.col("_day")).alias("_neg"))).alias("_best"),
        F.sum("_on_day").alias("total_failures"),
    )
    per = per.where(F.col("max_in_90_days") >= threshold)
    return per.select(
        "vehicle_id",
        F.col("max_in_90_days").cast("bigint"),
        F.date_add(F.lit(dt.date(1970, 1, 1)), (-F.col("_best._neg")).cast("int")).alias("first_window_start"),
        F.col("total_failures").cast("bigint"),
    )


def fleet_by_depot(tables) -> DataFrame:
    """Vehicles per depot and category, with those not matching the depot's category."""
    vt = tables.vehicle_types.select("type_id", F.upper(F.trim("category")).alias("category"))
    v = vehicle_depots(tables).join(tables.vehicles.select("vehicle_id", "type_id"), "vehicle_id").join(
        vt, "type_id", "left"
    )
    d = tables.depots.select("depot_id", F.upper(F.trim("category")).alias("_dcat"))
    v = v.join(d, "depot_id", "left")
    mismatch = F.col("category").isNull() | F.col("_dcat").isNull() | (F.col("category") != F.col("_dcat"))
    return v.groupBy("depot_id", "category").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(mismatch.cast("int")).cast("bigint").alias("mismatched")
    )


def unassigned_open_failures(tables) -> DataFrame:
    """Open failures with no mechanic, and the free mechanics at the vehicle's home depot."""
    f = open_failures(tables).where(F.col("mechanic_id").isNull()).select("failure_id", "vehicle_id")
    f = f.join(home_depots(tables), "vehicle_id", "left")
    free = free_mechanics_per_depot(tables).select(F.col("depot_id").alias("home_depot"), "free_mechanics")
    out = f.join(free, "home_depot", "left")
    return out.select(
        "failure_id", "vehicle_id", "home_depot",
        F.coalesce(F.col("free_mechanics"), F.lit(0)).cast("bigint").alias("free_mechanics"),
    )


def vehicle_age_profile(tables, as_of=None) -> DataFrame:
    """Fleet size, average age and old vehicles per type on ``as_of``."""
    on = F.lit(as_of or DEFAULT_AS_OF).cast("date")
    v = tables.vehicles.withColumn("_age", full_years("production_date", on))
    return v.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("_age").cast("double").alias("avg_age"),
        F.min("production_date").alias("oldest_production_date"),
        F.sum((F.col("_age") >= 25).cast("int")).cast("bigint").alias("over_25_years"),
    )


WORD = r"\p{L}+"


def failure_keyword_counts(tables, top=100) -> DataFrame:
    """The ``top`` most frequent words in failure descriptions."""
    f = tables.vehicle_failures.where(F.col("description").isNotNull()).select(
        "failure_id", F.explode(F.regexp_extract_all(F.lower("description"), F.lit(WORD), 0)).alias("word")
    )
    per_failure = f.groupBy("word", "failure_id").agg(F.count(F.lit(1)).alias("_n"))
    words = per_failure.groupBy("word").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("failures")
    )
    return words.orderBy(F.desc("occurrences"), "word").limit(top)


# Reference SQL (DuckDB) stating what repeat_failure_vehicles returns.
REPEAT_FAILURE_VEHICLES_SQL = """
WITH starts AS (SELECT DISTINCT vehicle_id, report_date AS d FROM vehicle_failures),
windows AS (
    SELECT s.vehicle_id, s.d, COUNT(*) AS n
    FROM starts AS s JOIN vehicle_failures AS f
      ON f.vehicle_id = s.vehicle_id AND f.report_date BETWEEN s.d AND s.d + 89
    GROUP BY 1, 2
),
best AS (SELECT vehicle_id, MAX(n) AS m FROM windows GROUP BY 1)
SELECT b.vehicle_id, CAST(b.m AS BIGINT) AS max_in_90_days,
       (SELECT MIN(w.d) FROM windows AS w WHERE w.vehicle_id = b.vehicle_id AND w.n = b.m) AS first_window_start,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM vehicle_failures AS f WHERE f.vehicle_id = b.vehicle_id) AS total_failures
FROM best AS b
WHERE b.m >= 3
"""

FAILURES_BY_TYPE_YEAR_SQL = """
WITH f AS (
    SELECT v.type_id, year(f.report_date) AS y, f.vehicle_id
    FROM vehicle_failures AS f JOIN vehicles AS v ON v.vehicle_id = f.vehicle_id
),
fleet AS (SELECT type_id, COUNT(*) AS n FROM vehicles GROUP BY 1)
SELECT f.type_id, CAST(f.y AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS failures,
       CAST(COUNT(DISTINCT f.vehicle_id) AS BIGINT) AS vehicles_affected, CAST(fleet.n AS BIGINT) AS fleet,
       CAST(COUNT(*) AS DOUBLE) / fleet.n AS failures_per_vehicle
FROM f JOIN fleet ON fleet.type_id = f.type_id
GROUP BY f.type_id, f.y, fleet.n
"""

MECHANIC_WORKLOAD_SQL = """
SELECT e.employee_id,
       CAST(COUNT(f.failure_id) AS BIGINT) AS assigned,
       CAST(COUNT(f.failure_id) FILTER (WHERE f.repair_date IS NULL) AS BIGINT) AS open,
       CAST(COUNT(f.failure_id) FILTER (WHERE f.repair_date >= f.report_date) AS BIGINT) AS repaired,
       CAST(AVG(f.repair_date - f.report_date) FILTER (WHERE f.repair_date >= f.report_date) AS DOUBLE) AS avg_repair_days,
       CAST(MAX(f.repair_date - f.report_date) FILTER (WHERE f.repair_date >= f.report_date) AS INTEGER) AS max_repair_days
FROM employees AS e LEFT JOIN vehicle_failures AS f ON f.mechanic_id = e.employee_id
WHERE e.mechanic_specialization IS NOT NULL
GROUP BY e.employee_id
"""

DEPOT_REPAIR_BACKLOG_SQL = """
WITH homes AS (SELECT vehicle_id, list_min(depot_ids) AS home FROM vehicles),
opened AS (
    SELECT h.home AS depot_id, COUNT(*) AS o, COUNT(*) FILTER (WHERE f.mechanic_id IS NULL) AS u
    FROM vehicle_failures AS f JOIN homes AS h ON h.vehicle_id = f.vehicle_id
    WHERE f.repair_date IS NULL AND h.home IS NOT NULL
    GROUP BY 1
),
works AS (
    SELECT DISTINCT employee_id, depot_id
    FROM (SELECT employee_id, unnest(mechanic_depot_ids) AS depot_id FROM employees
          WHERE mechanic_specialization IS NOT NULL) AS x
    WHERE depot_id IS NOT NULL
),
busy AS (SELECT DISTINCT mechanic_id FROM vehicle_failures WHERE repair_date IS NULL AND mechanic_id IS NOT NULL),
staffed AS (
    SELECT depot_id, COUNT(*) AS m,
           COUNT(*) FILTER (WHERE employee_id NOT IN (SELECT mechanic_id FROM busy)) AS free
    FROM works GROUP BY 1
)
SELECT d.depot_id, CAST(COALESCE(o.o, 0) AS BIGINT) AS open_failures, CAST(COALESCE(o.u, 0) AS BIGINT) AS unassigned,
       CAST(COALESCE(s.m, 0) AS BIGINT) AS mechanics, CAST(COALESCE(s.free, 0) AS BIGINT) AS free_mechanics
FROM depots AS d
LEFT JOIN opened AS o ON o.depot_id = d.depot_id
LEFT JOIN staffed AS s ON s.depot_id = d.depot_id
"""

REPAIR_TIME_BY_TYPE_SQL = """
WITH r AS (
    SELECT v.type_id, f.repair_date - f.report_date AS d
    FROM vehicle_failures AS f JOIN vehicles AS v ON v.vehicle_id = f.vehicle_id
    WHERE f.repair_date >= f.report_date
),
ranked AS (
    SELECT type_id, d, ROW_NUMBER() OVER (PARTITION BY type_id ORDER BY d) AS rn,
           COUNT(*) OVER (PARTITION BY type_id) AS n
    FROM r
)
SELECT type_id, CAST(MAX(n) AS BIGINT) AS repaired, CAST(AVG(d) AS DOUBLE) AS avg_days,
       CAST(MIN(d) AS INTEGER) AS min_days, CAST(MAX(d) AS INTEGER) AS max_days,
       CAST(MIN(d) FILTER (WHERE rn >= n / 2.0) AS INTEGER) AS median_days
FROM ranked GROUP BY type_id
"""

FLEET_BY_DEPOT_SQL = """
WITH hosted AS (
    SELECT DISTINCT vehicle_id, depot_id
    FROM (SELECT vehicle_id, unnest(depot_ids) AS depot_id FROM vehicles) AS x WHERE depot_id IS NOT NULL
),
typed AS (
    SELECT v.vehicle_id, upper(trim(t.category)) AS category
    FROM vehicles AS v LEFT JOIN vehicle_types AS t ON t.type_id = v.type_id
),
depot_cat AS (SELECT depot_id, upper(trim(category)) AS c FROM depots)
SELECT h.depot_id, y.category, CAST(COUNT(*) AS BIGINT) AS vehicles,
       CAST(SUM(CASE WHEN y.category IS NULL OR d.c IS NULL OR y.category <> d.c THEN 1 ELSE 0 END) AS BIGINT)
           AS mismatched
FROM hosted AS h JOIN typed AS y ON y.vehicle_id = h.vehicle_id
LEFT JOIN depot_cat AS d ON d.depot_id = h.depot_id
GROUP BY 1, 2
"""

UNASSIGNED_OPEN_FAILURES_SQL = """
WITH homes AS (SELECT vehicle_id, list_min(depot_ids) AS home FROM vehicles),
works AS (
    SELECT DISTINCT employee_id, depot_id
    FROM (SELECT employee_id, unnest(mechanic_depot_ids) AS depot_id FROM employees
          WHERE mechanic_specialization IS NOT NULL) AS x
    WHERE depot_id IS NOT NULL
),
busy AS (SELECT DISTINCT mechanic_id FROM vehicle_failures WHERE repair_date IS NULL AND mechanic_id IS NOT NULL),
free AS (
    SELECT depot_id, COUNT(*) FILTER (WHERE employee_id NOT IN (SELECT mechanic_id FROM busy)) AS n
    FROM works GROUP BY 1
)
SELECT f.failure_id, f.vehicle_id, h.home AS home_depot, CAST(COALESCE(fr.n, 0) AS BIGINT) AS free_mechanics
FROM vehicle_failures AS f
LEFT JOIN homes AS h ON h.vehicle_id = f.vehicle_id
LEFT JOIN free AS fr ON fr.depot_id = h.home
WHERE f.repair_date IS NULL AND f.mechanic_id IS NULL
"""

FLEET_INSPECTION_DUE_SQL = "WITH due AS (" + VEHICLE_NEXT_INSPECTION_SQL + """)
SELECT d.vehicle_id, v.type_id, d.next_inspection_date, d.next_inspection_date < DATE '2025-12-31' AS overdue
FROM due AS d JOIN vehicles AS v ON v.vehicle_id = d.vehicle_id
WHERE d.next_inspection_date <= DATE '2025-12-31' + 90
"""

VEHICLE_AGE_PROFILE_SQL = """
WITH aged AS (
    SELECT type_id, production_date,
           year(DATE '2025-12-31') - year(production_date) - CASE WHEN month(production_date) > 12
               OR (month(production_date) = 12 AND day(production_date) > 31) THEN 1 ELSE 0 END AS age
    FROM vehicles
)
SELECT type_id, CAST(COUNT(*) AS BIGINT) AS vehicles, CAST(AVG(age) AS DOUBLE) AS avg_age,
       MIN(production_date) AS oldest_production_date, CAST(SUM(CASE WHEN age >= 25 THEN 1 ELSE 0 END) AS BIGINT) AS over_25_years
FROM aged GROUP BY 1
"""

FAILURE_KEYWORD_COUNTS_SQL = """
WITH words AS (
    SELECT failure_id, unnest(regexp_extract_all(lower(description), '\\p{L}+')) AS word
    FROM vehicle_failures WHERE description IS NOT NULL
)
SELECT word, CAST(COUNT(*) AS BIGINT) AS occurrences, CAST(COUNT(DISTINCT failure_id) AS BIGINT) AS failures
FROM words GROUP BY word
ORDER BY occurrences DESC, word
LIMIT 100
"""
