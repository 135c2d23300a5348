"""Each job against an independent SQL statement of what it returns, run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from fleetspark import jobs
from fleetspark.operators import (
    conflicts,
    consistency,
    edits,
    history,
    ledger,
    lookups,
    orders,
    pricing,
    quality,
    reports,
    text,
    utilization,
    views,
)
from fleetspark.plans import dashboards
from fleetspark.sources import commands, exports, tables
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "consistent_snapshot": (jobs.consistent_snapshot, consistency.CONSISTENT_SNAPSHOT_SQL),
    "vehicle_utilization": (jobs.vehicle_utilization, utilization.VEHICLE_UTILIZATION_SQL),
    "reconcile_payments": (jobs.reconcile_payments, ledger.RECONCILE_PAYMENTS_SQL),
    "set_vehicle_status": (jobs.set_vehicle_status, edits.SET_VEHICLE_STATUS_SQL),
    "set_vehicle_verification": (jobs.set_vehicle_verification, edits.SET_VEHICLE_VERIFICATION_SQL),
    "set_owner_verification": (jobs.set_owner_verification, edits.SET_OWNER_VERIFICATION_SQL),
    "set_user_status": (jobs.set_user_status, edits.SET_USER_STATUS_SQL),
    "set_rental_status": (jobs.set_rental_status, edits.SET_RENTAL_STATUS_SQL),
    "patch_users": (jobs.patch_users, edits.PATCH_USERS_SQL),
    "apply_payments": (jobs.apply_payments, orders.APPLY_PAYMENTS_SQL),
    "register_users": (jobs.register_users, orders.REGISTER_USERS_SQL),
    "book_rentals": (jobs.book_rentals, orders.BOOK_RENTALS_SQL),
    "replay_order_log": (jobs.replay_order_log, orders.REPLAY_ORDER_LOG_SQL),
    "delete_users": (jobs.delete_users, orders.DELETE_USERS_SQL),
    "extend_rentals": (jobs.extend_rentals, orders.EXTEND_RENTALS_SQL),
    "patch_rentals": (jobs.patch_rentals, edits.PATCH_RENTALS_SQL),
    "booking_conflicts": (jobs.booking_conflicts, conflicts.BOOKING_CONFLICTS_SQL),
    "read_commands": (jobs.read_commands, commands.READ_COMMANDS_SQL),
    "stream_validate_commands": (jobs.stream_validate_commands, commands.READ_COMMANDS_SQL),
    "create_vehicles": (jobs.create_vehicles, orders.CREATE_VEHICLES_SQL),
    "cancel_rentals": (jobs.cancel_rentals, orders.CANCEL_RENTALS_SQL),
    "patch_vehicles": (jobs.patch_vehicles, edits.PATCH_VEHICLES_SQL),
    "return_rentals": (jobs.return_rentals, orders.RETURN_RENTALS_SQL),
    "admin_dashboard_refresh": (jobs.admin_dashboard_refresh, dashboards.ADMIN_DASHBOARD_REFRESH_SQL),
    "load_tables": (jobs.load_tables, tables.LOAD_TABLES_SQL),
    "init_dataset": (jobs.init_dataset, tables.INIT_DATASET_SQL),
    "owner_statements": (jobs.owner_statements, text.OWNER_STATEMENTS_SQL),
    "coverage_items": (jobs.coverage_items, text.COVERAGE_ITEMS_SQL),
    "export_users_csv": (jobs.export_users_csv, exports.EXPORT_USERS_CSV_SQL),
    "export_vehicles_csv": (jobs.export_vehicles_csv, exports.EXPORT_VEHICLES_CSV_SQL),
    "export_rentals_csv": (jobs.export_rentals_csv, exports.EXPORT_RENTALS_CSV_SQL),
    "export_order_details_json": (jobs.export_order_details_json, views.ORDER_DETAILS_SQL),
    "validate_registrations": (jobs.validate_registrations, quality.VALIDATE_REGISTRATIONS_SQL),
    "validate_vehicles": (jobs.validate_vehicles, quality.VALIDATE_VEHICLES_SQL),
    "check_constraints": (jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "overlapping_rentals": (jobs.overlapping_rentals, conflicts.OVERLAPPING_RENTALS_SQL),
    "available_vehicles": (jobs.available_vehicles, lookups.AVAILABLE_VEHICLES_SQL),
    "get_insurances": (jobs.get_insurances, lookups.GET_INSURANCES_SQL),
    "get_users": (jobs.get_users, lookups.GET_USERS_SQL),
    "get_vehicles": (jobs.get_vehicles, lookups.GET_VEHICLES_SQL),
    "search_vehicles": (jobs.search_vehicles, lookups.SEARCH_VEHICLES_SQL),
    "can_return": (jobs.can_return, views.CAN_RETURN_SQL),
    "order_details": (jobs.order_details, views.ORDER_DETAILS_SQL),
    "owner_rentals": (jobs.owner_rentals, views.OWNER_RENTALS_SQL),
    "owner_vehicles": (jobs.owner_vehicles, views.OWNER_VEHICLES_SQL),
    "rental_directory": (jobs.rental_directory, views.RENTAL_DIRECTORY_SQL),
    "rental_vehicles": (jobs.rental_vehicles, views.RENTAL_VEHICLES_SQL),
    "resolve_owners": (jobs.resolve_owners, views.RESOLVE_OWNERS_SQL),
    "resolve_renters": (jobs.resolve_renters, views.RESOLVE_RENTERS_SQL),
    "user_directory": (jobs.user_directory, views.USER_DIRECTORY_SQL),
    "user_rentals": (jobs.user_rentals, views.USER_RENTALS_SQL),
    "vehicle_directory": (jobs.vehicle_directory, views.VEHICLE_DIRECTORY_SQL),
    "current_rentals": (jobs.current_rentals, history.CURRENT_RENTALS_SQL),
    "next_trips": (jobs.next_trips, history.NEXT_TRIPS_SQL),
    "recent_history": (jobs.recent_history, history.RECENT_HISTORY_SQL),
    "rental_actions": (jobs.rental_actions, history.RENTAL_ACTIONS_SQL),
    "rental_countdowns": (jobs.rental_countdowns, history.RENTAL_COUNTDOWNS_SQL),
    "rental_status_labels": (jobs.rental_status_labels, history.RENTAL_STATUS_LABELS_SQL),
    "renter_summary": (jobs.renter_summary, history.RENTER_SUMMARY_SQL),
    "insurance_options": (jobs.insurance_options, reports.INSURANCE_OPTIONS_SQL),
    "insurance_usage_stats": (jobs.insurance_usage_stats, reports.INSURANCE_USAGE_STATS_SQL),
    "list_insurances": (jobs.list_insurances, reports.LIST_INSURANCES_SQL),
    "monthly_revenue": (jobs.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "order_status_stats": (jobs.order_status_stats, reports.ORDER_STATUS_STATS_SQL),
    "owner_monthly_revenue": (jobs.owner_monthly_revenue, reports.OWNER_MONTHLY_REVENUE_SQL),
    "owner_rating_stats": (jobs.owner_rating_stats, reports.OWNER_RATING_STATS_SQL),
    "owner_rental_counts": (jobs.owner_rental_counts, reports.OWNER_RENTAL_COUNTS_SQL),
    "payment_method_stats": (jobs.payment_method_stats, reports.PAYMENT_METHOD_STATS_SQL),
    "platform_stats": (jobs.platform_stats, reports.PLATFORM_STATS_SQL),
    "rental_duration_stats": (jobs.rental_duration_stats, reports.RENTAL_DURATION_STATS_SQL),
    "rental_payments": (jobs.rental_payments, reports.RENTAL_PAYMENTS_SQL),
    "renter_rating_stats": (jobs.renter_rating_stats, reports.RENTER_RATING_STATS_SQL),
    "top_vehicles": (jobs.top_vehicles, reports.TOP_VEHICLES_SQL),
    "user_type_stats": (jobs.user_type_stats, reports.USER_TYPE_STATS_SQL),
    "vehicle_brand_stats": (jobs.vehicle_brand_stats, reports.VEHICLE_BRAND_STATS_SQL),
    "vehicle_status_stats": (jobs.vehicle_status_stats, reports.VEHICLE_STATUS_STATS_SQL),
    "vehicle_type_stats": (jobs.vehicle_type_stats, reports.VEHICLE_TYPE_STATS_SQL),
    "yearly_revenue": (jobs.yearly_revenue, reports.YEARLY_REVENUE_SQL),
    "insurance_quotes": (jobs.insurance_quotes, pricing.INSURANCE_QUOTES_SQL),
    "price_rentals": (jobs.price_rentals, pricing.PRICE_RENTALS_SQL),
    "quote_rentals": (jobs.quote_rentals, pricing.QUOTE_RENTALS_SQL),
    "description_sentences": (jobs.description_sentences, text.DESCRIPTION_SENTENCES_SQL),
    "order_references": (jobs.order_references, text.ORDER_REFERENCES_SQL),
    "receipts": (jobs.receipts, text.RECEIPTS_SQL),
    "vehicle_titles": (jobs.vehicle_titles, text.VEHICLE_TITLES_SQL),
}


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert_same_rows(got, want)
