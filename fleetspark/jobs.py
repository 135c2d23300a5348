"""Runnable jobs: each takes a SparkSession and a snapshot folder and returns the job's DataFrame with its
default arguments. These are the entry points a scheduler or notebook calls; the operators they wrap
take a ``Dataset`` and explicit arguments, documented on each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.dataset import load_dataset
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
from fleetspark.plans.outputs import materialize, write_table
from fleetspark.plans.snapshots import write_snapshot
from fleetspark.runtime import fresh_folder
from fleetspark.sources import commands, exports, tables
from fleetspark.streaming import intake


def _ds(spark: SparkSession, path: str):
    return load_dataset(spark, path)


def get_users(spark: SparkSession, path: str) -> DataFrame:
    """See ``lookups.get_users``."""
    return lookups.get_users(_ds(spark, path))


def get_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """See ``lookups.get_vehicles``."""
    return lookups.get_vehicles(_ds(spark, path))


def get_insurances(spark: SparkSession, path: str) -> DataFrame:
    """See ``lookups.get_insurances``."""
    return lookups.get_insurances(_ds(spark, path))


def search_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """See ``lookups.search_vehicles``."""
    return lookups.search_vehicles(_ds(spark, path))


def available_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """See ``lookups.available_vehicles``."""
    return lookups.available_vehicles(_ds(spark, path))


def resolve_renters(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.resolve_renters``."""
    return views.resolve_renters(_ds(spark, path))


def resolve_owners(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.resolve_owners``."""
    return views.resolve_owners(_ds(spark, path))


def order_details(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.order_details``."""
    return views.order_details(_ds(spark, path))


def rental_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.rental_vehicles``."""
    return views.rental_vehicles(_ds(spark, path))


def user_rentals(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.user_rentals``."""
    return views.user_rentals(_ds(spark, path))


def can_return(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.can_return``."""
    return views.can_return(_ds(spark, path))


def user_directory(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.user_directory``."""
    return views.user_directory(_ds(spark, path))


def owner_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.owner_vehicles``."""
    return views.owner_vehicles(_ds(spark, path))


def owner_rentals(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.owner_rentals``."""
    return views.owner_rentals(_ds(spark, path))


def vehicle_directory(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.vehicle_directory``."""
    return views.vehicle_directory(_ds(spark, path))


def rental_directory(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.rental_directory``."""
    return views.rental_directory(_ds(spark, path))


def rental_details(spark: SparkSession, path: str) -> DataFrame:
    """See ``views.rental_details``."""
    return views.rental_details(_ds(spark, path))


def current_rentals(spark: SparkSession, path: str) -> DataFrame:
    """See ``history.current_rentals``."""
    return history.current_rentals(_ds(spark, path))


def recent_history(spark: SparkSession, path: str) -> DataFrame:
    """See ``history.recent_history``."""
    return history.recent_history(_ds(spark, path))


def next_trips(spark: SparkSession, path: str) -> DataFrame:
    """See ``history.next_trips``."""
    return history.next_trips(_ds(spark, path))


def renter_summary(spark: SparkSession, path: str) -> DataFrame:
    """See ``history.renter_summary``."""
    return history.renter_summary(_ds(spark, path))


def rental_actions(spark: SparkSession, path: str) -> DataFrame:
    """See ``history.rental_actions``."""
    return history.rental_actions(_ds(spark, path))


def rental_status_labels(spark: SparkSession, path: str) -> DataFrame:
    """See ``history.rental_status_labels``."""
    return history.rental_status_labels(_ds(spark, path))


def rental_countdowns(spark: SparkSession, path: str) -> DataFrame:
    """See ``history.rental_countdowns``."""
    return history.rental_countdowns(_ds(spark, path))


def platform_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.platform_stats``."""
    return reports.platform_stats(_ds(spark, path))


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.monthly_revenue``."""
    return reports.monthly_revenue(_ds(spark, path))


def yearly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.yearly_revenue``."""
    return reports.yearly_revenue(_ds(spark, path))


def owner_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.owner_monthly_revenue``."""
    return reports.owner_monthly_revenue(_ds(spark, path))


def order_status_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.order_status_stats``."""
    return reports.order_status_stats(_ds(spark, path))


def vehicle_type_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.vehicle_type_stats``."""
    return reports.vehicle_type_stats(_ds(spark, path))


def user_type_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.user_type_stats``."""
    return reports.user_type_stats(_ds(spark, path))


def vehicle_status_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.vehicle_status_stats``."""
    return reports.vehicle_status_stats(_ds(spark, path))


def rental_duration_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.rental_duration_stats``."""
    return reports.rental_duration_stats(_ds(spark, path))


def owner_rating_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.owner_rating_stats``."""
    return reports.owner_rating_stats(_ds(spark, path))


def renter_rating_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.renter_rating_stats``."""
    return reports.renter_rating_stats(_ds(spark, path))


def payment_method_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.payment_method_stats``."""
    return reports.payment_method_stats(_ds(spark, path))


def insurance_usage_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.insurance_usage_stats``."""
    return reports.insurance_usage_stats(_ds(spark, path))


def owner_rental_counts(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.owner_rental_counts``."""
    return reports.owner_rental_counts(_ds(spark, path))


def top_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.top_vehicles``."""
    return reports.top_vehicles(_ds(spark, path))


def vehicle_brand_stats(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.vehicle_brand_stats``."""
    return reports.vehicle_brand_stats(_ds(spark, path))


def list_insurances(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.list_insurances``."""
    return reports.list_insurances(_ds(spark, path))


def rental_payments(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.rental_payments``."""
    return reports.rental_payments(_ds(spark, path))


def insurance_options(spark: SparkSession, path: str) -> DataFrame:
    """See ``reports.insurance_options``."""
    return reports.insurance_options(_ds(spark, path))


def price_rentals(spark: SparkSession, path: str) -> DataFrame:
    """See ``pricing.price_rentals``."""
    return pricing.price_rentals(_ds(spark, path))


def quote_rentals(spark: SparkSession, path: str) -> DataFrame:
    """See ``pricing.quote_rentals``."""
    return pricing.quote_rentals(_ds(spark, path))


def insurance_quotes(spark: SparkSession, path: str) -> DataFrame:
    """See ``pricing.insurance_quotes``."""
    return pricing.insurance_quotes(_ds(spark, path))


def vehicle_titles(spark: SparkSession, path: str) -> DataFrame:
    """See ``text.vehicle_titles``."""
    return text.vehicle_titles(_ds(spark, path))


def coverage_items(spark: SparkSession, path: str) -> DataFrame:
    """See ``text.coverage_items``."""
    return text.coverage_items(_ds(spark, path))


def description_sentences(spark: SparkSession, path: str) -> DataFrame:
    """See ``text.description_sentences``."""
    return text.description_sentences(_ds(spark, path))


def receipts(spark: SparkSession, path: str) -> DataFrame:
    """See ``text.receipts``."""
    return text.receipts(_ds(spark, path))


def order_references(spark: SparkSession, path: str) -> DataFrame:
    """See ``text.order_references``."""
    return text.order_references(_ds(spark, path))


def owner_statements(spark: SparkSession, path: str) -> DataFrame:
    """See ``text.owner_statements``."""
    return text.owner_statements(_ds(spark, path))


# Request log, validation, conflicts and data quality.

def read_commands(spark: SparkSession, path: str) -> DataFrame:
    """Parse the request log; quarantined requests are also written to their own table."""
    parsed = materialize(commands.read_commands(_ds(spark, path).command_log), "commands")
    _, quarantined = commands.split_commands(parsed)
    write_table(quarantined, fresh_folder(spark, "quarantine"))
    return parsed


def validate_registrations(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_registrations(commands.read_commands(_ds(spark, path).command_log))


def validate_vehicles(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_vehicles(commands.read_commands(_ds(spark, path).command_log))


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Build the violation report, write it, and return it as written."""
    return materialize(quality.check_constraints(_ds(spark, path)), "constraint-report")


def consistent_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Take out every row that breaks a rule of the schema and all rows that depend on it; removed rows go to a
    quarantine in full, the others to a new snapshot. Returns the keys of the removed rows."""
    kept, removed = consistency.consistent_snapshot(_ds(spark, path))
    report = materialize(consistency.removed_keys(removed), "removed-rows")
    write_snapshot(kept, fresh_folder(spark, "consistent-snapshot"))
    return report


def snapshot_changes(spark: SparkSession, path: str) -> DataFrame:
    """What replaying the order log and then deleting the accounts asked for changes in a snapshot."""
    before = _ds(spark, path)
    parsed = materialize(commands.read_commands(before.command_log), "changes-commands")
    after, _ = orders.replay_order_log(before, parsed)
    after, _ = orders.delete_users(after, parsed)
    return consistency.changed_keys(spark, consistency.snapshot_changes(before, after))


def vehicle_utilization(spark: SparkSession, path: str) -> DataFrame:
    return utilization.vehicle_utilization(_ds(spark, path))


def reconcile_payments(spark: SparkSession, path: str) -> DataFrame:
    return ledger.reconcile_payments(_ds(spark, path))


def overlapping_rentals(spark: SparkSession, path: str) -> DataFrame:
    return conflicts.overlapping_rentals(_ds(spark, path))


def booking_conflicts(spark: SparkSession, path: str) -> DataFrame:
    ds = _ds(spark, path)
    return conflicts.booking_conflicts(ds, materialize(commands.read_commands(ds.command_log), "commands"))


# Bulk application of the request log. Each job parses the log, applies one kind of request, writes the
# outcomes and a new snapshot folder (manifest last), and returns the outcomes as written.

def _apply(spark: SparkSession, path: str, op, label: str, changed: set[str]) -> DataFrame:
    ds = _ds(spark, path)
    parsed = materialize(commands.read_commands(ds.command_log), label + "-commands")
    new, outcomes = op(ds, parsed)
    written = materialize(outcomes, label + "-outcomes")
    write_snapshot(new, fresh_folder(spark, label + "-snapshot"), changed)
    return written


def register_users(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.register_users, "register", {"users", "renters", "owners"})


def create_vehicles(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.create_vehicles, "create-vehicles", {"vehicles"})


def delete_users(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.delete_users, "delete-users",
                  {"users", "renters", "owners", "vehicles", "rentals"})


def book_rentals(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.book_rentals, "book", {"rentals", "vehicles"})


def apply_payments(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.apply_payments, "pay", {"rentals", "payments"})


def return_rentals(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.return_rentals, "return", {"rentals", "vehicles"})


def cancel_rentals(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.cancel_rentals, "cancel", {"rentals", "vehicles"})


def extend_rentals(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.extend_rentals, "extend", {"rentals", "payments"})


def replay_order_log(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, orders.replay_order_log, "replay", {"rentals", "vehicles", "payments"})


def patch_vehicles(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.patch_vehicles, "patch-vehicles", {"vehicles"})


def set_vehicle_status(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.set_vehicle_status, "vehicle-status", {"vehicles"})


def set_vehicle_verification(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.set_vehicle_verification, "vehicle-verification", {"vehicles"})


def set_owner_verification(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.set_owner_verification, "owner-verification", {"owners"})


def set_user_status(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.set_user_status, "user-status", {"users"})


def patch_users(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.patch_users, "passwords", {"users"})


def patch_rentals(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.patch_rentals, "patch-rentals", {"rentals"})


def set_rental_status(spark: SparkSession, path: str) -> DataFrame:
    return _apply(spark, path, edits.set_rental_status, "rental-status", {"rentals", "vehicles"})


# Sources, sinks and snapshot folders.

def load_tables(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of every table; values that do not cast are written to a report table."""
    counts, bad = tables.load_tables(spark, path, "parquet")
    write_table(bad, fresh_folder(spark, "cast-failures"))
    return counts


def init_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load the tables into a new snapshot folder under the checkpoint root."""
    return tables.init_dataset(_ds(spark, path), fresh_folder(spark, "dataset"))


def _export_csv(spark: SparkSession, path: str, export, columns) -> DataFrame:
    out = fresh_folder(spark, "export")
    export(_ds(spark, path), out)
    return exports.read_csv_text(spark, out, columns)


def export_users_csv(spark: SparkSession, path: str) -> DataFrame:
    return _export_csv(spark, path, exports.export_users_csv, exports.USER_EXPORT_COLUMNS)


def export_vehicles_csv(spark: SparkSession, path: str) -> DataFrame:
    return _export_csv(spark, path, exports.export_vehicles_csv, exports.VEHICLE_EXPORT_COLUMNS)


def export_rentals_csv(spark: SparkSession, path: str) -> DataFrame:
    from fleetspark import schema as sch

    return _export_csv(spark, path, exports.export_rentals_csv, sch.RENTALS.names)


def export_order_details_json(spark: SparkSession, path: str) -> DataFrame:
    """Write the order-details view as JSON lines and return it read back with its own schema."""
    view = views.order_details(_ds(spark, path))
    out = exports.export_json(view, fresh_folder(spark, "order-details-json"))
    return exports.read_json(spark, out, view.schema)


# Dashboards and streaming intake.

def admin_dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.refresh_admin_reports(_ds(spark, path), fresh_folder(spark, "admin-reports"))


def renter_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.renter_dashboard(_ds(spark, path))


def owner_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.owner_dashboard(_ds(spark, path))


def stream_validate_commands(spark: SparkSession, path: str) -> DataFrame:
    """Stream the request log folder through intake until all of it is processed, then return both
    outputs."""
    out = fresh_folder(spark, "intake")
    stream = intake.command_stream(spark, path, file_pattern="command_log*.parquet", max_files_per_trigger=1)
    for q in intake.start_intake(stream, f"{out}/valid", f"{out}/quarantine", f"{out}/checkpoints"):
        q.awaitTermination()
    return intake.read_intake(spark, f"{out}/valid", f"{out}/quarantine")
