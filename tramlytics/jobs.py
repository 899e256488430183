"""Runnable jobs: one function per query, taking (spark, source folder).

Each job loads the operator's twelve tables from ``<source>/<table>.parquet``
with their declared schemas, runs one operator and returns its result as a
DataFrame. Jobs that change data write their tables to the versioned store
under the shared folder named by the session (see ``sources.store``), in a
namespace derived from the source folder, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.functions.columns import hms_seconds, utc_date
from tramlytics.operators import (
    books,
    closing,
    constrained,
    daily_availability,
    deletes,
    dispatch,
    estimates,
    fines,
    fleet,
    integrity,
    journeys,
    keys,
    lookups,
    network,
    onboarding,
    reports,
    sales,
    staff,
    stock,
    trips,
)
from tramlytics.plans.cleaning import checks_with_reason, distinct_checks, sales_with_reason
from tramlytics.sources.months import MonthlyTables
from tramlytics.sources.schemas import SCHEMAS, TABLE_NAMES, key_column
from tramlytics.sources.store import TableStore, keep
from tramlytics.sources.tables import Tables, load_tables, read_table
from tramlytics.sql.views import report_counts
from tramlytics.streaming import availability
from tramlytics.streaming import batches as stream_batches
from tramlytics.streaming import monitors


def _t(spark, source):
    return load_tables(spark, source)


def _store(spark, source):
    return TableStore.for_source(spark, source)


# Standing reports -----------------------------------------------------------

def broken_vehicles(spark, source):
    return reports.broken_vehicles(_t(spark, source))


def inspector_fines_by_year(spark, source):
    return reports.inspector_fines_by_year(_t(spark, source))


def salary_stats_by_worker_type(spark, source):
    return reports.salary_stats_by_worker_type(_t(spark, source))


def ticket_sales_summary(spark, source):
    return reports.ticket_sales_summary(_t(spark, source))


def line_fines_summary(spark, source):
    return reports.line_fines_summary(_t(spark, source))


def fines_summary_by_month(spark, source):
    return reports.fines_summary_by_month(_t(spark, source))


def vehicle_next_inspection(spark, source):
    return reports.vehicle_next_inspection(_t(spark, source))


def employee_salary_with_bonus(spark, source, as_of=None):
    return reports.employee_salary_with_bonus(_t(spark, source), as_of)


def inspector_bonus(spark, source, as_of=None):
    return reports.inspector_bonus(_t(spark, source), as_of)


def next_inspection_date(spark, source):
    return reports.next_inspection_date(_t(spark, source))


# Lookups --------------------------------------------------------------------

def line_route(spark, source, line_id=1):
    return lookups.line_route(_t(spark, source), line_id)


def direct_lines_between_stops(spark, source, name1=None, name2=None):
    return lookups.direct_lines_between_stops(_t(spark, source), name1, name2)


def timetable_for_stop(spark, source, name=None):
    return lookups.timetable_for_stop(_t(spark, source), name)


def ticket_sales_report(spark, source, **params):
    return lookups.ticket_sales_report(_t(spark, source), **params)


def earliest_arrivals_from_stop(spark, source, name=None, start="08:00:00"):
    return journeys.earliest_arrivals(_t(spark, source), name, start)


# Network --------------------------------------------------------------------

def trips_from_timetable(spark, source):
    return trips.trips_from_timetable(_t(spark, source))


def all_direct_connections(spark, source):
    return network.all_direct_connections(_t(spark, source))


def stop_hub_ranking(spark, source):
    return network.stop_hub_ranking(_t(spark, source))


def line_route_stats(spark, source):
    return network.line_route_stats(_t(spark, source))


def line_interchanges(spark, source):
    return network.line_interchanges(_t(spark, source))


def stop_hourly_departures(spark, source):
    return network.stop_hourly_departures(_t(spark, source))


def line_headways(spark, source):
    return network.line_headways(_t(spark, source))


def service_span_by_line(spark, source):
    return network.service_span_by_line(_t(spark, source))


def line_coverage(spark, source):
    return network.line_coverage(_t(spark, source))


def line_trip_counts(spark, source):
    return network.line_trip_counts(_t(spark, source))


def isolated_stops(spark, source):
    return network.isolated_stops(_t(spark, source))


# Sales ----------------------------------------------------------------------

def line_revenue_by_month(spark, source):
    return sales.line_revenue_by_month(_t(spark, source))


def daily_sales_by_line(spark, source):
    return sales.daily_sales_by_line(_t(spark, source))


def top_lines_by_revenue(spark, source):
    return sales.top_lines_by_revenue(_t(spark, source))


def ticket_stock_position(spark, source):
    return sales.ticket_stock_position(_t(spark, source))


def ticket_type_mix_by_month(spark, source):
    return sales.ticket_type_mix_by_month(_t(spark, source))


def late_sales_report(spark, source):
    return sales.late_sales_report(_t(spark, source))


def duplicate_sales(spark, source):
    return sales.duplicate_sales(_t(spark, source))


def line_performance(spark, source):
    return sales.line_performance(_t(spark, source))


def batch_quality_report(spark, source):
    return sales.batch_quality_report(_t(spark, source))


def monthly_revenue_change(spark, source):
    return sales.monthly_revenue_change(_t(spark, source))


# Fines and pay --------------------------------------------------------------

def fines_by_line_month(spark, source):
    return fines.fines_by_line_month(_t(spark, source))


def inspector_activity_by_month(spark, source):
    return fines.inspector_activity_by_month(_t(spark, source))


def inspector_bonus_history(spark, source):
    return fines.inspector_bonus_history(_t(spark, source))


def payroll_by_month(spark, source):
    return fines.payroll_by_month(_t(spark, source))


def fine_anomaly_days(spark, source):
    return fines.fine_anomaly_days(_t(spark, source))


def inspector_line_coverage(spark, source, as_of=None):
    return fines.inspector_line_coverage(_t(spark, source), as_of)


# Staff ----------------------------------------------------------------------

def staff_role_anomalies(spark, source):
    return staff.staff_role_anomalies(_t(spark, source))


def salary_by_hire_year(spark, source):
    return staff.salary_by_hire_year(_t(spark, source))


def employee_age_profile(spark, source, as_of=None):
    return staff.employee_age_profile(_t(spark, source), as_of)


def depot_staffing(spark, source):
    return staff.depot_staffing(_t(spark, source))


# Fleet ----------------------------------------------------------------------

def fleet_inspection_due(spark, source, as_of=None):
    return fleet.fleet_inspection_due(_t(spark, source), as_of)


def depot_repair_backlog(spark, source):
    return fleet.depot_repair_backlog(_t(spark, source))


def mechanic_workload(spark, source):
    return fleet.mechanic_workload(_t(spark, source))


def repair_time_by_type(spark, source):
    return fleet.repair_time_by_type(_t(spark, source))


def failures_by_type_year(spark, source):
    return fleet.failures_by_type_year(_t(spark, source))


def repeat_failure_vehicles(spark, source):
    return fleet.repeat_failure_vehicles(_t(spark, source))


def fleet_by_depot(spark, source):
    return fleet.fleet_by_depot(_t(spark, source))


def unassigned_open_failures(spark, source):
    return fleet.unassigned_open_failures(_t(spark, source))


def vehicle_age_profile(spark, source, as_of=None):
    return fleet.vehicle_age_profile(_t(spark, source), as_of)


def fleet_availability_by_day(spark, source, first_day=dt.date(2022, 1, 1), last_day=dt.date(2025, 12, 31)):
    return daily_availability.fleet_availability_by_day(_t(spark, source), first_day, last_day)


def failure_keyword_counts(spark, source):
    return fleet.failure_keyword_counts(_t(spark, source))


# Integrity ------------------------------------------------------------------

def check_not_null(spark, source):
    return integrity.check_not_null(_t(spark, source))


def check_primary_keys(spark, source):
    return integrity.check_primary_keys(_t(spark, source))


def check_unique(spark, source):
    return integrity.check_unique(_t(spark, source))


def check_foreign_keys(spark, source):
    return integrity.check_foreign_keys(_t(spark, source))


def check_domains(spark, source):
    return integrity.check_domains(_t(spark, source))


def check_lengths(spark, source):
    return integrity.check_lengths(_t(spark, source))


def integrity_audit(spark, source):
    """Write every rule's violations as the ``violations`` table and return it."""
    out = integrity.integrity_audit(_t(spark, source))
    return _store(spark, source).write("integrity_audit/violations", out)


# Loading, cleaning and publishing ------------------------------------------

def load_raw_tables(spark, source):
    """Write the twelve raw tables as typed tables and report rows read and written."""
    store = _store(spark, source)
    report = []
    for name in TABLE_NAMES:
        df = read_table(spark, f"{source.rstrip('/')}/{name}.parquet", name)
        if name == "timetables":
            df = df.withColumn("departure_seconds", hms_seconds("departure_time"))
        written = store.write(f"typed/{name}", df)
        stats = written.agg(
            F.count(F.lit(1)).alias("n"),
            (F.sum(F.col("departure_seconds").isNull().cast("int")) if name == "timetables" else F.lit(0)).alias("bad"),
        ).collect()[0]
        read_rows = df.count()
        report.append((name, read_rows, stats["n"], int(stats["bad"] or 0)))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, bad_times bigint"
    )


def _clean(spark, source, rows: DataFrame, key, clean_name, quarantine_name):
    # Classified once, then split into the clean and quarantine upserts.
    rows = keep(rows)
    store = _store(spark, source)
    # A row may change sides when a missing parent arrives: its key leaves both tables first.
    store.upsert(clean_name, rows.where(F.col("reason").isNull()), key, replaced=rows)
    store.upsert(quarantine_name, rows.where(F.col("reason").isNotNull()), key, replaced=rows)
    return rows


def clean_ticket_sales(spark, source):
    """Upsert valid sales into ``clean_ticket_sales`` and the rest into quarantine."""
    rows = sales_with_reason(_t(spark, source))
    return _clean(spark, source, rows, "sale_id", "clean/ticket_sales", "quarantine/ticket_sales")


def clean_ticket_checks(spark, source):
    """Upsert valid checks into ``clean_ticket_checks`` and the rest into quarantine."""
    rows = checks_with_reason(_t(spark, source))
    return _clean(spark, source, rows, "check_id", "clean/ticket_checks", "quarantine/ticket_checks")


def refresh_reports(spark, source, as_of=None):
    """Publish the eight standing reports as named tables and count their rows."""
    tables = _t(spark, source)
    store = _store(spark, source)
    counts = []
    for name, build in reports.STANDING_REPORTS.items():
        written = store.write(f"reports/{name}", build(tables, as_of))
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def reports_in_sql(spark, source, as_of=None):
    """Make reports and lookups available in SQL (see ``sql.views``), and list them with their row counts."""
    return report_counts(spark, _t(spark, source), as_of)


def load_constrained_tables(spark, source):
    """Store the rows of the twelve tables that keep every rule; the others are stored apart and returned.

    Tables are loaded parents first, so a rejected row's children are rejected too.
    """
    store, stored, rejected = _store(spark, source), {}, []
    for name in TABLE_NAMES:
        judged = keep(constrained.judged_rows(name, _t(spark, source)[name], Tables(spark, stored)))
        stored[name] = store.write(f"constrained/{name}", judged.where("size(rules) = 0").drop("rules"))
        rejected.append(judged.where("size(rules) > 0").select(
            F.lit(name).alias("table_name"), F.col(key_column(name)).cast("string").alias("row_key"), F.array_join("rules", " ").alias("rules")
        ))
    return store.write("constrained/rejected", reduce(DataFrame.unionAll, rejected))


def closed_months(spark, source, name="closing"):
    """The lasting monthly tables of sales and fare checks called ``name``."""
    return MonthlyTables(spark, f"{_store(spark, source).root}/months/{name}", closing.CLOSED)


def daily_close(spark, source, first_day=dt.date(2025, 12, 25)):
    """Close the feed's days one after another into new monthly tables, with the figures of each month that they touch."""
    return closing.close_days(closed_months(spark, source, f"daily_close_{uuid.uuid4().hex}"), _t(spark, source), first_day)


# Staff changes --------------------------------------------------------------

def _write_bundle(store, prefix, tables, names):
    for name in names:
        store.write(f"{prefix}/{name}", tables[name])


def onboard_employees(spark, source, requests, existing=None):
    """Hire ``requests`` (see ``operators.onboarding``) into the stored employees.

    ``existing`` replaces the source's employees table when given (for
    example an empty one when staffing a new operator). New ids go on above
    the largest one there.
    """
    tables = _t(spark, source)
    current = existing if existing is not None else tables.employees
    highest = current.agg(F.max("employee_id")).first()[0]
    next_id = 0 if highest is None else highest + 1
    employees, outcome = onboarding.onboard_employees(requests, current, next_id)
    store = _store(spark, source)
    store.write("onboard_employees/employees", employees)
    return store.write("onboard_employees/outcome", outcome)


def _staff_change(spark, source, name, op, ids):
    tables = _t(spark, source)
    new, outcome = op(tables, ids)
    store = _store(spark, source)
    outcome = store.write(f"{name}/outcome", outcome)
    _write_bundle(store, name, new, ["employees", "ticket_checks", "vehicle_failures"])
    return outcome


def remove_drivers(spark, source, ids):
    """Remove the drivers among ``ids`` (employee_id) with all their roles."""
    return _staff_change(spark, source, "remove_drivers", deletes.remove_drivers, ids)


def remove_mechanics(spark, source, ids):
    """Remove the mechanics among ``ids`` (employee_id) with all their roles."""
    return _staff_change(spark, source, "remove_mechanics", deletes.remove_mechanics, ids)


def remove_inspectors(spark, source, ids):
    """Remove the inspectors among ``ids`` (employee_id) with all their roles."""
    return _staff_change(spark, source, "remove_inspectors", deletes.remove_inspectors, ids)


def cascade_delete(spark, source, ids):
    """Delete employees ``ids`` and everything that depends on them."""
    tables = _t(spark, source)
    new, outcome = deletes.cascade_delete(tables, ids)
    store = _store(spark, source)
    outcome = store.write("cascade_delete/outcome", outcome)
    store.write("cascade_delete/employees", new.employees)
    return outcome


def set_null_on_delete(spark, source, ids):
    """Blank employees ``ids`` in inspection and failure history."""
    tables = _t(spark, source)
    new, outcome = deletes.set_null_on_delete(tables, ids)
    store = _store(spark, source)
    outcome = store.write("set_null_on_delete/outcome", outcome)
    _write_bundle(store, "set_null_on_delete", new, ["ticket_checks", "vehicle_failures"])
    return outcome


def restrict_delete(spark, source, ids, parent="vehicles"):
    """Rows blocking the deletion of ``ids`` of ``parent``."""
    return deletes.restrict_delete(_t(spark, source), ids, parent)


def assign_ids(spark, source, next_id=0, resume=False):
    """Key the feed's distinct sales and carry the next free key in the store.

    With ``resume`` keys go on from the key that the last load left there.
    """
    carried = _store(spark, source)
    if resume and carried.exists("assign_ids/next_id"):
        next_id = carried.read("assign_ids/next_id").first()["next_id"]
    keyed, next_free = keys.assign_ids(_t(spark, source), next_id)
    store = _store(spark, source)
    out = store.write("assign_ids/keys", keyed)
    store.write("assign_ids/next_id", spark.createDataFrame([(next_free,)], "next_id bigint"))
    return out


def apply_defaults(spark, source):
    return keys.apply_defaults(_t(spark, source))


# Stock ----------------------------------------------------------------------

def _sale_batches(spark, source, name, check, sales, resume):
    tables, store = _t(spark, source), _store(spark, source)
    if sales is not None:
        tables = tables.with_table("ticket_sales", sales)
    earlier = store.read(f"{name}/ticket_sales") if resume and store.exists(f"{name}/tickets") else None
    if earlier is not None:
        tables = tables.with_table("tickets", store.read(f"{name}/tickets"))
    outcome, final_stock, appended = stock.apply_sale_batches(tables, check)
    if earlier is not None:
        appended = earlier.unionByName(appended)
    store.write(f"{name}/ticket_sales", appended, sort_by=["batch_id", "sale_id"])
    store.write(f"{name}/tickets", final_stock)
    return store.write(f"{name}/outcome", outcome, sort_by=["batch_id", "ticket_id"])


def ticket_sale_batches(spark, source, sales=None, resume=False):
    """Apply sale batches to stock checking each batch's total demand per ticket.

    ``sales`` gives new batches in place of the source's feed. With ``resume``
    they meet the stock that the last call left, and join the sales it stored.
    """
    return _sale_batches(spark, source, "ticket_sale_batches", "total", sales, resume)


def ticket_sale_batches_rowcheck(spark, source, sales=None, resume=False):
    """``ticket_sale_batches``, but each sale row alone is tested against stock."""
    return _sale_batches(spark, source, "ticket_sale_batches_rowcheck", "row", sales, resume)


def sales_book(spark, source, name="sales"):
    """The lasting book of sales called ``name`` (see ``operators.books``); new ones start from the source's tickets."""
    return books.SalesBook(spark, f"{_store(spark, source).root}/books/{name}", _t(spark, source))


def staff_book(spark, source, name="staff"):
    """The lasting book of staff called ``name``; new ones start without employees."""
    return books.StaffBook(spark, f"{_store(spark, source).root}/books/{name}")


def successive_sale_uploads(spark, source):
    """Pass the feed to a new sales book year by year, and report the book after each upload.

    A batch belongs to the year (UTC) in which its first row was received.
    """
    book = sales_book(spark, source, f"successive_sale_uploads_{uuid.uuid4().hex}")
    sales = book.tables.ticket_sales
    years = sales.groupBy("batch_id").agg(F.year(utc_date(F.min("recorded_at"))).alias("upload_year"))
    years = keep(years)
    uploads = keep(sales.join(years, "batch_id"))
    positions = []
    for (year,) in sorted(years.select("upload_year").distinct().collect()):
        book.add(uploads.where(F.col("upload_year") == year).drop("upload_year"))
        positions.append(book.position().select(F.lit(year).alias("upload_year"), "*"))
    nothing = book.position().select(F.lit(None).cast("int").alias("upload_year"), "*").limit(0)
    return reduce(DataFrame.unionAll, positions or [nothing])


# Failure reports --------------------------------------------------------------

def failure_dispatch(spark, source, failures=None, resume=False):
    """Append failure batches and give new open failures a free mechanic.

    ``failures`` gives new batches in place of the source's feed. With
    ``resume`` mechanics busy with failures stored by earlier calls stay busy.
    """
    tables, store = _t(spark, source), _store(spark, source)
    if failures is not None:
        tables = tables.with_table("vehicle_failures", failures)
    earlier = busy = None
    if resume and store.exists("failure_dispatch/vehicle_failures"):
        earlier = store.read("failure_dispatch/vehicle_failures")
        busy = earlier.where("mechanic_id is not null and repair_date is null").select(F.col("mechanic_id").alias("employee_id")).distinct()
    outcome, appended = dispatch.dispatch_failures(tables, busy)
    if earlier is not None:
        appended = earlier.unionByName(appended)
    store.write("failure_dispatch/vehicle_failures", appended, sort_by=["batch_id", "failure_id"])
    return store.write("failure_dispatch/outcome", outcome, sort_by=["failure_id"])


def mechanic_dispatch_by_specialization(spark, source):
    """``failure_dispatch``, but mechanics who suit the vehicle go first."""
    outcome, appended = dispatch.dispatch_failures(_t(spark, source), by_specialization=True)
    store = _store(spark, source)
    store.write("mechanic_dispatch_by_specialization/vehicle_failures", appended, sort_by=["batch_id", "failure_id"])
    return store.write("mechanic_dispatch_by_specialization/outcome", outcome, sort_by=["failure_id"])


def failure_append(spark, source):
    """Append failure batches unchanged, rejecting batches with broken references."""
    outcome, appended = dispatch.append_failures(_t(spark, source))
    store = _store(spark, source)
    store.write("failure_append/vehicle_failures", appended, sort_by=["batch_id", "failure_id"])
    return store.write("failure_append/outcome", outcome, sort_by=["failure_id"])


# Streams --------------------------------------------------------------------

def _sale_stream(spark, source, name, check, feed_folder, max_files_per_trigger):
    outcome, sales, final_stock = stream_batches.ticket_sale_stream(
        spark, _t(spark, source), feed_folder or source, max_files_per_trigger, check
    )
    store = _store(spark, source)
    store.write(f"{name}/tickets", final_stock)
    store.write(f"{name}/ticket_sales", sales)
    return store.write(f"{name}/outcome", outcome, sort_by=["batch_id", "ticket_id"])


def ticket_sale_stream(spark, source, feed_folder=None, max_files_per_trigger=None):
    """Sales feed as a stream applied to stock; returns the per-batch verdicts.

    The feed files are ``ticket_sales.parquet*`` in ``feed_folder`` (default:
    the source folder itself).
    """
    return _sale_stream(spark, source, "ticket_sale_stream", "total", feed_folder, max_files_per_trigger)


def ticket_sale_stream_rowcheck(spark, source, feed_folder=None, max_files_per_trigger=None):
    """``ticket_sale_stream``, but each sale row alone is tested against stock."""
    return _sale_stream(spark, source, "ticket_sale_stream_rowcheck", "row", feed_folder, max_files_per_trigger)


def failure_dispatch_stream(spark, source, feed_folder=None, max_files_per_trigger=None):
    """Failure feed as a stream with mechanic dispatch; returns the per-failure outcome."""
    outcome, failures, _ = stream_batches.failure_dispatch_stream(
        spark, _t(spark, source), feed_folder or source, max_files_per_trigger
    )
    store = _store(spark, source)
    store.write("failure_dispatch_stream/vehicle_failures", failures)
    return store.write("failure_dispatch_stream/outcome", outcome, sort_by=["failure_id"])


def line_revenue_stream(spark, source, feed_folder=None, max_files_per_trigger=None):
    return monitors.line_revenue_stream(spark, _t(spark, source), feed_folder or source, max_files_per_trigger)


def fines_by_month_stream(spark, source, feed_folder=None, max_files_per_trigger=None):
    return monitors.fines_by_month_stream(spark, _t(spark, source), feed_folder or source, max_files_per_trigger)


def open_failures_stream(spark, source, feed_folder=None, max_files_per_trigger=None):
    return monitors.open_failures_stream(spark, _t(spark, source), feed_folder or source, max_files_per_trigger)


def vehicle_availability_stream(spark, source, feed_folder=None, max_files_per_trigger=None):
    return availability.vehicle_availability_stream(spark, _t(spark, source), feed_folder or source, max_files_per_trigger)


def sales_feed_monitor_stream(spark, source, feed_folder=None, max_files_per_trigger=None):
    return monitors.sales_feed_monitor_stream(spark, _t(spark, source), feed_folder or source, max_files_per_trigger)


# Estimates, samples and forecasts -------------------------------------------

def repair_time_quantiles_approx(spark, source):
    return estimates.repair_time_quantiles_approx(_t(spark, source))


def distinct_lines_per_ticket_approx(spark, source):
    return estimates.distinct_lines_per_ticket_approx(_t(spark, source))


def daily_quantity_quantiles_approx(spark, source):
    return estimates.daily_quantity_quantiles_approx(_t(spark, source))


def sales_sample_by_line(spark, source, fraction=0.01, sample_seed=17):
    return estimates.sales_sample_by_line(_t(spark, source), fraction, sample_seed)


def ticket_demand_forecast(spark, source, as_of=None):
    return estimates.ticket_demand_forecast(_t(spark, source), as_of)


def ticket_demand_forecast_accuracy(spark, source, first_month=dt.date(2025, 1, 1), last_month=dt.date(2025, 12, 1)):
    return estimates.ticket_demand_forecast_accuracy(_t(spark, source), first_month, last_month)


def vehicle_failure_risk(spark, source, as_of=None):
    return estimates.vehicle_failure_risk(_t(spark, source), as_of)


# Reference SQL (DuckDB) for the loading and publishing jobs.
_VALID_TIME_SQL = (
    "COALESCE(regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') "
    "AND TRY_CAST(split_part(departure_time, ':', 1) AS INTEGER) <= 23, FALSE)"
)

LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(*) AS BIGINT) AS rows_written, "
    + (f"CAST(SUM(CASE WHEN {_VALID_TIME_SQL} THEN 0 ELSE 1 END) AS BIGINT)" if name == "timetables" else "CAST(0 AS BIGINT)")
    + f" AS bad_times FROM {name}"
    for name in TABLE_NAMES
)

REFRESH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql}) AS report"
    for name, sql in (
        ("broken_vehicles", reports.BROKEN_VEHICLES_SQL),
        ("inspector_fines_by_year", reports.INSPECTOR_FINES_BY_YEAR_SQL),
        ("salary_stats_by_worker_type", reports.SALARY_STATS_BY_WORKER_TYPE_SQL),
        ("ticket_sales_summary", reports.TICKET_SALES_SUMMARY_SQL),
        ("line_fines_summary", reports.LINE_FINES_SUMMARY_SQL),
        ("fines_summary_by_month", reports.FINES_SUMMARY_BY_MONTH_SQL),
        ("vehicle_next_inspection", reports.VEHICLE_NEXT_INSPECTION_SQL),
        ("employee_salary_with_bonus", reports.EMPLOYEE_SALARY_WITH_BONUS_SQL),
    )
)

REPORTS_IN_SQL_SQL = f"SELECT report_name AS name, 'report' AS kind, row_count FROM ({REFRESH_REPORTS_SQL}) AS reports" + "".join(
    f"\nUNION ALL\nSELECT '{name}', 'lookup', COUNT(*) FROM ({sql}) AS lookup"
    for name, sql in (
        ("line_route", lookups.LINE_ROUTE_SQL),
        ("direct_lines_between_stops", lookups.DIRECT_LINES_BETWEEN_STOPS_SQL),
        ("timetable_for_stop", lookups.TIMETABLE_FOR_STOP_SQL),
        ("ticket_sales_report", lookups.TICKET_SALES_REPORT_SQL),
    )
)
