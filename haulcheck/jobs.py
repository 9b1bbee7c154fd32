"""Entry points: each job as a function of ``(spark, data_dir)`` with default parameters.

``data_dir`` is the folder holding the input tables as ``{name}.parquet``.
Each function returns the job's result as a lazy DataFrame. Jobs that write
tables or files (ingestion, merge, publishing, streaming) write into a new
folder of the session's warehouse (``spark.sql.warehouse.dir``) for each run
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import (activity, activity_feed, as_known, audit, automation_model, booking_history, booking_table, bookings,
                    charges, clock_time, corrections, credit_table, effort, events, forecast, history, ingest, labor,
                    lateness, pro_numbers, publishing, quality, scope)
from .session import new_run_dir, warehouse_dir
from .sources.tables import Tables
from .streaming import bookings as stream_bookings
from .streaming import credited_hours
from .streaming import credits as stream_credits
from .streaming import flags as stream_flags
from .streaming.common import finish, table_glob


def upload_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges.upload_buckets(Tables(spark, data_dir))


def charge_credit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges.charge_credit_flags(Tables(spark, data_dir))


def charge_import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges.charge_import_report(Tables(spark, data_dir))


def upload_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges.upload_window_sensitivity(Tables(spark, data_dir))


def report_period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges.report_period_compare(Tables(spark, data_dir))


def labor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges.labor_rollup(Tables(spark, data_dir))


def load_level_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.load_level_bookings(Tables(spark, data_dir))


def order_level_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.order_level_bookings(Tables(spark, data_dir))


def audit_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.audit_bookings(Tables(spark, data_dir))


def table_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.table_bookings(Tables(spark, data_dir))


def booking_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.booking_milestones(Tables(spark, data_dir))


def resolve_placeholder_bookers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.resolve_placeholder_bookers(Tables(spark, data_dir))


def reconcile_booking_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.reconcile_booking_feeds(Tables(spark, data_dir))


def booking_feed_diff_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.booking_feed_diff_loads(Tables(spark, data_dir))


def booking_feed_automation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.booking_feed_automation_counts(Tables(spark, data_dir))


def multi_load_order_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.multi_load_order_bookings(Tables(spark, data_dir))


def booking_to_driver_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.booking_to_driver_latency(Tables(spark, data_dir))


def bounce_rate_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.bounce_rate_by_rep(Tables(spark, data_dir))


def pro_change_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return pro_numbers.pro_change_evidence(Tables(spark, data_dir))


def pro_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pro_numbers.pro_number_report(Tables(spark, data_dir))


def pro_evidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return pro_numbers.pro_evidence_rate(Tables(spark, data_dir))


def pro_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return pro_numbers.pro_number_reuse(Tables(spark, data_dir))


def column_audit_bad_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return pro_numbers.column_audit_bad_keys(Tables(spark, data_dir))


def conform_branch_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.conform_branch_timezones(Tables(spark, data_dir))


def close_time_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.close_time_adjustment(Tables(spark, data_dir))


def close_side_effect_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.close_side_effect_flags(Tables(spark, data_dir))


def event_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_update_report(Tables(spark, data_dir))


def close_flag_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.close_flag_rate_by_branch(Tables(spark, data_dir))


def close_shift_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.close_shift_distribution(Tables(spark, data_dir))


def close_branch_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.close_branch_ambiguity(Tables(spark, data_dir))


def problem_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.problem_update_summary(Tables(spark, data_dir))


def problem_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.problem_close_quantiles(Tables(spark, data_dir))


def late_problem_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.late_problem_loads(Tables(spark, data_dir))


def event_credits_without_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_credits_without_problem(Tables(spark, data_dir))


def labor_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor.labor_hours_report(Tables(spark, data_dir))


def flagged_credit_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor.flagged_credit_drilldown(Tables(spark, data_dir))


def corrected_labor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor.corrected_labor_summary(Tables(spark, data_dir))


def top_corrected_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor.top_corrected_employees(Tables(spark, data_dir))


def employee_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.employee_work_sessions(Tables(spark, data_dir))


def overcredited_employee_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.overcredited_employee_days(Tables(spark, data_dir))


def automation_share_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.automation_share_by_branch_month(Tables(spark, data_dir))


def weekly_manual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_manual_hours(Tables(spark, data_dir))


def actor_share_of_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.actor_share_of_credits(Tables(spark, data_dir))


def approx_daily_distinct_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_distinct_loads(Tables(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_duration_quantiles(Tables(spark, data_dir))


def credits_out_of_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.credits_out_of_scope(Tables(spark, data_dir))


def credit_minute_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.credit_minute_duplicates(Tables(spark, data_dir))


def load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.load_timeline(Tables(spark, data_dir))


def employee_day_activity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.employee_day_activity_pivot(Tables(spark, data_dir))


def top_customers_manual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_customers_manual_hours(Tables(spark, data_dir))


def repeated_credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeated_credit_rows(Tables(spark, data_dir))


def credits_outside_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.credits_outside_dimension(Tables(spark, data_dir))


def credit_prior_audit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.credit_prior_audit_change(Tables(spark, data_dir))


def conform_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.conform_employee_history(Tables(spark, data_dir))


def employee_branch_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.employee_branch_on_date(Tables(spark, data_dir))


def latest_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.latest_field_values(Tables(spark, data_dir))


def upload_burst_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.upload_burst_actors(Tables(spark, data_dir))


def heavy_actor_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.heavy_actor_sketch(Tables(spark, data_dir))


def refresh_load_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the control list as the next version of the warehouse's ``load_control`` table."""
    return scope.publish_table(scope.refresh_load_list(Tables(spark, data_dir)),
                               f"{warehouse_dir(spark)}/haulcheck/load_control")


def order_load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.order_load_groups(Tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(Tables(spark, data_dir))


def ingest_shipment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_shipment_activity(Tables(spark, data_dir),
                                           new_run_dir(spark, "ingest_shipment_activity"))


def ingest_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_order_audit(Tables(spark, data_dir), new_run_dir(spark, "ingest_order_audit"))


def ingest_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_column_audit(Tables(spark, data_dir), new_run_dir(spark, "ingest_column_audit"))


def ingest_problem_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_problem_log(Tables(spark, data_dir), new_run_dir(spark, "ingest_problem_log"))


def upsert_load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole ``load_books`` table as one batch into a new, empty booking table."""
    return booking_table.upsert_load_books(Tables(spark, data_dir).load_books, new_run_dir(spark, "upsert_load_books"))


def export_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.export_report_files(Tables(spark, data_dir), new_run_dir(spark, "export_report_files"))


def monthly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.backfill_monthly_reports(Tables(spark, data_dir),
                                               new_run_dir(spark, "monthly_report_backfill"))


def stream_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the credit table of ``data_dir`` as the landed files and process them all."""
    out = new_run_dir(spark, "stream_activity_files")
    finish(stream_credits.start_activity_files(spark, table_glob(data_dir, "shipment_activity"), out))
    return stream_credits.read_credit_table(spark, out)


def stream_booking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "stream_booking_feed")
    finish(stream_bookings.start_booking_feed(spark, table_glob(data_dir, "order_audit"), t.load_list,
                                              t.order_list, out))
    return stream_bookings.read_booking_feed(spark, out)


def stream_hourly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_hourly_bookings")
    finish(stream_bookings.start_hourly_bookings(spark, table_glob(data_dir, "order_audit"), out))
    return stream_bookings.read_hourly_bookings(spark, out)


def stream_close_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_close_flags")
    finish(stream_flags.start_close_flags(spark, table_glob(data_dir, "load_problem_log"),
                                          Tables(spark, data_dir), out))
    return stream_flags.read_close_flags(spark, out)


def stream_upload_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_upload_flags")
    finish(stream_flags.start_upload_flags(spark, table_glob(data_dir, "shipment_activity"),
                                           table_glob(data_dir, "order_audit"), out))
    return stream_flags.read_upload_flags(spark, out)


def manual_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.manual_hours_forecast(Tables(spark, data_dir))


def automated_credit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return automation_model.automated_credit_classifier(Tables(spark, data_dir))


def uncredited_manual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.uncredited_manual_changes(Tables(spark, data_dir))


def merge_credit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole credit feed as one batch into a new, empty credit table."""
    return credit_table.merge_credit_feed(Tables(spark, data_dir).credit_feed, new_run_dir(spark, "merge_credit_feed"))


def booking_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all booking versions as one batch into a new, empty history."""
    return booking_history.merge_booking_versions(Tables(spark, data_dir).booking_versions,
                                                  new_run_dir(spark, "booking_state_history"))


def publish_corrected_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next version of the corrected credits in a new folder."""
    return corrections.publish_corrected_credits(Tables(spark, data_dir), new_run_dir(spark, "publish_corrected_credits"))


def correction_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.correction_overlap(Tables(spark, data_dir))


def rebuild_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity table of all loads in a new folder."""
    return activity_feed.refresh_activity_feed(Tables(spark, data_dir), new_run_dir(spark, "rebuild_activity_feed"))


def audit_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.audit_feed_lateness(Tables(spark, data_dir))


def branch_hours_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.branch_hours_anomalies(Tables(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_backtest(Tables(spark, data_dir))


def booking_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.booking_credit_report(Tables(spark, data_dir))


def employee_clock_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_time.employee_clock_hours(Tables(spark, data_dir))


def manual_hours_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_known.manual_hours_completeness(Tables(spark, data_dir))


def booking_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_known.booking_report_restatement(Tables(spark, data_dir))


def stream_credited_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the credit feed of ``data_dir`` as the landed files and process them all."""
    out = new_run_dir(spark, "stream_credited_hours")
    finish(credited_hours.start_credited_hours(spark, table_glob(data_dir, "credit_feed"), out))
    return credited_hours.read_credited_hours(spark, out)


def customer_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.customer_effort(Tables(spark, data_dir))
