"""Reference SQL for the queries whose result plain SQL can state.

Each statement is DuckDB SQL over the raw tables registered as views under
their own names; it lives beside the query's code as a ``*_SQL`` constant.
Tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    from tramlytics.operators import closing, daily_availability, dispatch, estimates, fines, fleet, keys, lookups, network, reports, sales, staff, trips
    from tramlytics import jobs
    from tramlytics.plans import cleaning
    from tramlytics.streaming import availability

    return {
        "broken_vehicles": reports.BROKEN_VEHICLES_SQL,
        "line_fines_summary": reports.LINE_FINES_SUMMARY_SQL,
        "fines_summary_by_month": reports.FINES_SUMMARY_BY_MONTH_SQL,
        "salary_stats_by_worker_type": reports.SALARY_STATS_BY_WORKER_TYPE_SQL,
        "ticket_sales_summary": reports.TICKET_SALES_SUMMARY_SQL,
        "daily_sales_by_line": sales.DAILY_SALES_BY_LINE_SQL,
        "line_revenue_by_month": sales.LINE_REVENUE_BY_MONTH_SQL,
        "duplicate_sales": sales.DUPLICATE_SALES_SQL,
        "fines_by_line_month": fines.FINES_BY_LINE_MONTH_SQL,
        "isolated_stops": network.ISOLATED_STOPS_SQL,
        "inspector_fines_by_year": reports.INSPECTOR_FINES_BY_YEAR_SQL,
        "inspector_bonus": reports.INSPECTOR_BONUS_SQL,
        "employee_salary_with_bonus": reports.EMPLOYEE_SALARY_WITH_BONUS_SQL,
        "ticket_sales_report": lookups.TICKET_SALES_REPORT_SQL,
        "repeat_failure_vehicles": fleet.REPEAT_FAILURE_VEHICLES_SQL,
        "failures_by_type_year": fleet.FAILURES_BY_TYPE_YEAR_SQL,
        "mechanic_workload": fleet.MECHANIC_WORKLOAD_SQL,
        "vehicle_next_inspection": reports.VEHICLE_NEXT_INSPECTION_SQL,
        "line_route_stats": network.LINE_ROUTE_STATS_SQL,
        "late_sales_report": sales.LATE_SALES_REPORT_SQL,
        "ticket_stock_position": sales.TICKET_STOCK_POSITION_SQL,
        "staff_role_anomalies": staff.STAFF_ROLE_ANOMALIES_SQL,
        "salary_by_hire_year": staff.SALARY_BY_HIRE_YEAR_SQL,
        "all_direct_connections": network.ALL_DIRECT_CONNECTIONS_SQL,
        "line_interchanges": network.LINE_INTERCHANGES_SQL,
        "stop_hub_ranking": network.STOP_HUB_RANKING_SQL,
        "top_lines_by_revenue": sales.TOP_LINES_BY_REVENUE_SQL,
        "batch_quality_report": sales.BATCH_QUALITY_REPORT_SQL,
        "line_performance": sales.LINE_PERFORMANCE_SQL,
        "depot_repair_backlog": fleet.DEPOT_REPAIR_BACKLOG_SQL,
        "line_route": lookups.LINE_ROUTE_SQL,
        "direct_lines_between_stops": lookups.DIRECT_LINES_BETWEEN_STOPS_SQL,
        "timetable_for_stop": lookups.TIMETABLE_FOR_STOP_SQL,
        "service_span_by_line": network.SERVICE_SPAN_BY_LINE_SQL,
        "line_coverage": network.LINE_COVERAGE_SQL,
        "repair_time_by_type": fleet.REPAIR_TIME_BY_TYPE_SQL,
        "fleet_by_depot": fleet.FLEET_BY_DEPOT_SQL,
        "depot_staffing": staff.DEPOT_STAFFING_SQL,
        "stop_hourly_departures": network.STOP_HOURLY_DEPARTURES_SQL,
        "line_headways": network.LINE_HEADWAYS_SQL,
        "line_trip_counts": network.LINE_TRIP_COUNTS_SQL,
        "ticket_type_mix_by_month": sales.TICKET_TYPE_MIX_BY_MONTH_SQL,
        "monthly_revenue_change": sales.MONTHLY_REVENUE_CHANGE_SQL,
        "inspector_activity_by_month": fines.INSPECTOR_ACTIVITY_BY_MONTH_SQL,
        "unassigned_open_failures": fleet.UNASSIGNED_OPEN_FAILURES_SQL,
        "fleet_inspection_due": fleet.FLEET_INSPECTION_DUE_SQL,
        "clean_ticket_sales": cleaning.CLEAN_TICKET_SALES_SQL,
        "clean_ticket_checks": cleaning.CLEAN_TICKET_CHECKS_SQL,
        "assign_ids": keys.ASSIGN_IDS_SQL,
        "apply_defaults": keys.APPLY_DEFAULTS_SQL,
        "failure_append": dispatch.FAILURE_APPEND_SQL,
        "vehicle_availability_stream": availability.VEHICLE_AVAILABILITY_STREAM_SQL,
        "inspector_bonus_history": fines.INSPECTOR_BONUS_HISTORY_SQL,
        "payroll_by_month": fines.PAYROLL_BY_MONTH_SQL,
        "inspector_line_coverage": fines.INSPECTOR_LINE_COVERAGE_SQL,
        "fine_anomaly_days": fines.FINE_ANOMALY_DAYS_SQL,
        "employee_age_profile": staff.EMPLOYEE_AGE_PROFILE_SQL,
        "vehicle_age_profile": fleet.VEHICLE_AGE_PROFILE_SQL,
        "next_inspection_date": reports.NEXT_INSPECTION_DATE_SQL,
        "failure_keyword_counts": fleet.FAILURE_KEYWORD_COUNTS_SQL,
        "trips_from_timetable": trips.TRIPS_FROM_TIMETABLE_SQL,
        "fleet_availability_by_day": daily_availability.FLEET_AVAILABILITY_BY_DAY_SQL,
        "ticket_demand_forecast_accuracy": estimates.TICKET_DEMAND_FORECAST_ACCURACY_SQL,
        "daily_close": closing.DAILY_CLOSE_SQL,
        "reports_in_sql": jobs.REPORTS_IN_SQL_SQL,
        "load_raw_tables": jobs.LOAD_RAW_TABLES_SQL,
        "refresh_reports": jobs.REFRESH_REPORTS_SQL,
    }
