"""Write-then-read round trips of the sources and sinks, and streaming intake across batches."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pyarrow.parquet as pq

from fleetspark import schema
from fleetspark.dataset import load_dataset
from fleetspark.operators import orders, views
from fleetspark.plans.snapshots import read_manifest, read_snapshot, write_snapshot
from fleetspark.sources import exports, tables
from fleetspark.sources.commands import read_commands


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_formats_round_trip(spark, odd):
    ds = load_dataset(spark, odd)
    parquet_counts, _ = tables.load_tables(spark, odd, "parquet")
    for fmt in ("csv", "json"):
        root = _scratch() + "/tables"
        tables.write_tables(ds, root, fmt)
        counts, bad = tables.load_tables(spark, root, fmt)
        assert _sorted(counts) == _sorted(parquet_counts)
        assert bad.count() == 0
        again = load_dataset(spark, root, fmt)
        for name in ("users", "rentals", "payments", "vehicles"):
            assert _sorted(again.table(name)) == _sorted(ds.table(name)), (fmt, name)


def test_csv_cast_failures_are_reported(spark):
    root = _scratch()
    os.makedirs(f"{root}/users.csv")
    with open(f"{root}/users.csv/part.csv", "w") as f:
        f.write("user_id,userType,name,gmail,identityNo,address,password,userStatus,createTime,updateTime\n")
        f.write("1,renter,A,a@x.io,I,addr,p,active,2024-01-01 00:00:00,\\N\n")
        f.write("two,renter,B,b@x.io,I,addr,p,active,not a time,\\N\n")  # made-up faulty row
    for name in schema.ALL_TABLES:
        if name != "users":
            spark.createDataFrame([], schema.ALL_TABLES[name]).write.option("header", True).csv(f"{root}/{name}.csv")
    _, bad = tables.load_tables(spark, root, "csv")
    assert sorted(tuple(r) for r in bad.collect()) == [("users", "createTime", "not a time"),
                                                       ("users", "user_id", "two")]


def test_values_are_read_exactly_or_reported(spark):
    # Made-up payments: padded, with too many decimals, with a time zone.
    rows = [("1", " 5.00", "2024-01-01T10:00:00"), (" 2 ", "12.345", "2024-01-01 10:00:00.5"),
            ("3", "12.340", "2024-01-01T10:00:00+08:00"), ("4.5", "NaN", "2024-01-01")]
    fields = {"payment_id": 0, "paymentAmount": 1, "paymentTime": 2}
    for fmt in ("csv", "json"):
        root = _scratch() + "/tables"
        for name, sch in schema.ALL_TABLES.items():
            text = ", ".join(f"`{f.name}` string" for f in sch.fields)
            data = [tuple(r[fields[f.name]] if f.name in fields else None for f in sch.fields) for r in rows]
            spark.createDataFrame(data if name == "payments" else [], text).write.format(fmt).options(
                header=True, nullValue="\\N", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).save(f"{root}/{name}.{fmt}")
        _, bad = tables.load_tables(spark, root, fmt)
        assert sorted(tuple(r)[1:] for r in bad.collect()) == [
            ("paymentAmount", "12.345"), ("paymentAmount", "NaN"), ("paymentTime", "2024-01-01T10:00:00+08:00"), ("payment_id", "4.5")]
        read = load_dataset(spark, root, fmt).payments.where("payment_id <= 2").orderBy("payment_id")
        assert [(r[0], str(r[1]), r[2]) for r in read.select("payment_id", "paymentAmount", "paymentTime").collect()] == [
            (1, "5.00", dt.datetime(2024, 1, 1, 10)), (2, "12.35", dt.datetime(2024, 1, 1, 10, 0, 0, 500000))]


def test_users_csv_reads_back_with_python_csv(spark, odd):
    ds = load_dataset(spark, odd)
    out = exports.export_users_csv(ds, _scratch() + "/users")
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    raw = open(os.path.join(out, files[0]), "rb").read()
    assert b"\r\n" in raw
    rows = list(csv.reader(io.StringIO(raw.decode("utf-8"), newline="")))
    assert rows[0] == exports.USER_EXPORT_COLUMNS
    want = [[("" if u[c] is None else str(u[c])) for c in exports.USER_EXPORT_COLUMNS]
            for u in sorted(pq.read_table(os.path.join(odd, "users.parquet")).to_pylist(), key=lambda u: u["user_id"])]
    assert rows[1:] == want


def test_order_details_json_round_trip(spark, odd):
    ds = load_dataset(spark, odd)
    view = views.order_details(ds)
    out = exports.export_json(view, _scratch() + "/details")
    assert _sorted(exports.read_json(spark, out, view.schema)) == _sorted(view)
    line = open(os.path.join(out, [f for f in os.listdir(out) if f.endswith(".json")][0]), encoding="utf-8").readline()
    assert '"TransactionNumber":' in line


def test_init_dataset_skips_then_replaces(spark, sf001):
    ds = load_dataset(spark, sf001)
    target = _scratch() + "/snapshot"
    first = {r.table_name: (r.row_count, r.written) for r in tables.init_dataset(ds, target).collect()}
    assert all(w for _, w in first.values())
    version = read_manifest(spark, target)["version"]
    again = {r.table_name: (r.row_count, r.written) for r in tables.init_dataset(ds, target).collect()}
    assert not any(w for _, w in again.values()) and read_manifest(spark, target)["version"] == version
    reset = tables.init_dataset(ds, target, reset=True).collect()
    assert all(r.written for r in reset) and read_manifest(spark, target)["version"] > version
    back = read_snapshot(spark, target)
    assert _sorted(back.rentals) == _sorted(ds.rentals)


def test_appended_rows_are_written_beside_the_old_files(spark, sf001):
    ds = load_dataset(spark, sf001)
    log = read_commands(ds.command_log)
    target = _scratch() + "/appended"
    paid, _ = orders.apply_payments(ds, log)
    write_snapshot(paid, target, {"rentals", "payments"})
    first = read_snapshot(spark, target)
    assert first.locations["payments"][0][0] == f"{sf001}/payments.parquet" and len(first.locations["payments"]) == 2
    assert len(first.locations["rentals"]) == 1 and first.locations["rentals"][0][0].startswith(target)
    assert _sorted(first.payments) == _sorted(paid.payments) and _sorted(first.rentals) == _sorted(paid.rentals)
    added = spark.read.parquet(first.locations["payments"][1][0]).count()
    assert 0 < added == first.payments.count() - ds.payments.count()

    joined, _ = orders.register_users(first, log)
    write_snapshot(joined, target, {"users", "renters", "owners"})
    second = read_snapshot(spark, target)
    for name in ("users", "renters", "owners", "payments"):
        assert len(second.locations[name]) == 2 and _sorted(second.table(name)) == _sorted(joined.table(name))

    # Rows appended after other changes don't hide those.
    changed = ds.replace(users=ds.users.where("user_id > 1")).append(users=ds.users.where("user_id = 2"))
    write_snapshot(changed, target, {"users"})
    assert _sorted(read_snapshot(spark, target).users) == _sorted(changed.users)


def test_unfinished_snapshot_is_not_complete(spark, sf001):
    ds = load_dataset(spark, sf001)
    target = _scratch() + "/partial"
    ds.users.write.parquet(f"{target}/0000-unfinished/users.parquet")  # a stopped run: tables, no manifest
    assert read_manifest(spark, target) is None
    rows = tables.init_dataset(ds, target).collect()
    assert all(r.written for r in rows)


def test_migration_fills_defaults(spark, sf001):
    ds = load_dataset(spark, sf001)
    old = _scratch() + "/old"
    ds.users.drop("userStatus", "createTime", "updateTime").write.parquet(f"{old}/users.parquet")
    ds.owners.drop("verificationStatus").write.parquet(f"{old}/owners.parquet")
    ds.vehicles.write.parquet(f"{old}/vehicles.parquet")
    ds.rentals.drop("pickupLocation", "dropoffLocation").write.parquet(f"{old}/rentals.parquet")
    target = _scratch() + "/migrated"
    report = {(r.table_name, r.column_name): (r.default_value, r.rows_filled)
              for r in tables.migrate_schema(spark, old, target).collect()}
    n_users, n_rentals = ds.users.count(), ds.rentals.count()
    assert report[("users", "userStatus")] == ("active", n_users)
    assert report[("users", "createTime")] == (None, n_users)
    assert report[("vehicles", "verificationStatus")] == ("pending", 0)
    assert report[("rentals", "dropoffLocation")] == (None, n_rentals)
    migrated = spark.read.parquet(f"{target}/users.parquet")
    assert migrated.where("userStatus = 'active'").count() == n_users


def test_csv_export_keeps_text_byte_for_byte(spark):
    from fleetspark.dataset import Dataset

    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    # Made-up users whose text needs quoting, padding and a line break inside a field.
    users = spark.createDataFrame([
        (2, "renter", "  padded ", "a,b@x.io", 'q"x', "line\nbreak", "p", "active", t0, t0),
        (1, None, "", None, "中文", "x\ry", "p", "active", t0, t0),
    ], schema.USERS)
    empty = {n: spark.createDataFrame([], s) for n, s in schema.RELATIONAL_TABLES.items() if n != "users"}
    out = exports.export_users_csv(Dataset(users=users, **empty), _scratch() + "/u")
    raw = open(os.path.join(out, [f for f in os.listdir(out) if f.startswith("part-")][0]), "rb").read()
    assert raw == ("user_id,userType,userStatus,name,gmail,identityNo,address\r\n"
                   "1,,active,,,中文,\"x\ry\"\r\n"
                   "2,renter,active,  padded ,\"a,b@x.io\",\"q\"\"x\",\"line\nbreak\"\r\n").encode("utf-8")
    back = sorted(tuple(r) for r in exports.read_csv_text(spark, out, exports.USER_EXPORT_COLUMNS).collect())
    assert back == [("1", "", "active", "", "", "中文", "x\ry"),
                    ("2", "renter", "active", "  padded ", "a,b@x.io", 'q"x', "line\nbreak")]


def test_csv_export_is_written_and_read_in_ranges(spark, monkeypatch):
    # Made-up users whose texts hold quotes and line breaks, so that ranges of the file begin within fields.
    texts = ["plain", "a\r\nb", '"\r\n"', '\r\n,"",\r\n\r\n', "x\ny", "z\r", None, '""', "c\r\n" * 40, " pad "]
    rows = [(i, texts[i % 10], "active", texts[i // 10 % 10], "g", None, texts[i * 7 % 10]) for i in range(400)]
    users = spark.createDataFrame(rows[::-1], "user_id long, userType string, userStatus string, name string, gmail string, "
                                              "identityNo string, address string").repartition(5)
    copied = []
    join_files = exports.join_files
    monkeypatch.setattr(exports, "join_files", lambda s, head, files, to: (copied.extend(files), join_files(s, head, files, to)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = exports.write_single_csv(users, "user_id", _scratch() + "/users")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(copied) > 1 and [f for f in os.listdir(out) if not f.startswith(".")] == ["part-00000.csv"]
    want = [tuple("" if v is None else str(v) for v in row) for row in rows]
    with open(f"{out}/part-00000.csv", encoding="utf-8", newline="") as f:
        assert [tuple(r) for r in csv.reader(f)] == [tuple(exports.USER_EXPORT_COLUMNS), *want]
    for size in ("997", "4096", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            back = exports.read_csv_text(spark, out, exports.USER_EXPORT_COLUMNS)
            assert sorted(map(tuple, back.collect())) == sorted(want)
            assert size == "128m" or spark.read.text(out).rdd.getNumPartitions() > 4
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
