"""Snapshots, line files, stored CSV layouts and versioned publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from earnings_panel.sources import lines, snapshots
from earnings_panel.sources.ledger import append_ledger, read_ledger
from earnings_panel.sources.parts import BucketedTable, PartedTable
from earnings_panel.sources.snapshots import SnapshotNotFoundError
from earnings_panel.sources.versioned import VersionedTable


MAY, JUNE = dt.date(2027, 5, 31), dt.date(2027, 6, 14)


def test_snapshot_write_replaces_only_its_date(spark, work_dir):
    listed = spark.createDataFrame([(MAY, "KORN"), (MAY, "LUMA"), (JUNE, "KORN")], "snapshot_date date, ticker string")
    assert snapshots.read_snapshots(spark, work_dir, "listed") is None
    snapshots.write_snapshots(listed, work_dir, "listed")
    for _ in range(2):
        snapshots.write_snapshots(spark.createDataFrame([(JUNE, "MIRA")], listed.schema), work_dir, "listed")
    got = sorted(tuple(r) for r in snapshots.read_snapshots(spark, work_dir, "listed").collect())
    assert got == [(MAY, "KORN"), (MAY, "LUMA"), (JUNE, "MIRA")]
    assert sorted(r.ticker for r in snapshots.read_snapshot(spark, work_dir, "listed", "2027-05-31").collect()) == ["KORN", "LUMA"]
    with pytest.raises(SnapshotNotFoundError):
        snapshots.read_snapshot(spark, work_dir, "listed", "2027-06-01")
    # A day stored without rows is empty, not missing.
    snapshots.write_snapshots(listed.limit(0), work_dir, "listed", [MAY])
    assert snapshots.read_snapshot(spark, work_dir, "listed", MAY).count() == 0
    assert snapshots.read_snapshots(spark, work_dir, "listed").count() == 1


def test_bucketed_table_rewrites_only_touched_buckets(spark, work_dir):
    schema = "ticker string, eps double"
    table = BucketedTable(spark, f"{work_dir}/table", "ticker", buckets=5)
    first = spark.createDataFrame([(f"T{k}", float(k)) for k in range(40)], schema)
    table.merge(first, first, lambda old, new: new)
    # The number of buckets stays what it was when the table began.
    again = BucketedTable(spark, f"{work_dir}/table", "ticker", buckets=9)
    change = spark.createDataFrame([("T7", -7.0)], schema)
    again.merge(change, change, lambda old, new: old.where("ticker != 'T7'").unionByName(new))
    assert sorted(again.read().collect()) == sorted([(f"T{k}", float(k) if k != 7 else -7.0) for k in range(40)])
    written = {r["commit"]: r["count"] for r in again.commits().groupBy("commit").count().collect()}
    assert written == {1: 5, 2: 1}


def test_parts_can_be_replaced_while_they_are_read(spark, work_dir):
    table = PartedTable(spark, f"{work_dir}/table", "half")
    table.replace(spark.range(10).selectExpr("id", "int(id % 2) AS half"), [0, 1])
    before = table.read()
    table.replace(before.selectExpr("id + 100 AS id", "half"), [1])
    assert sorted(r.id for r in before.collect()) == list(range(10))
    assert sorted(r.id for r in table.read().collect()) == [0, 2, 4, 6, 8, 101, 103, 105, 107, 109]


def test_line_files_round_trip_and_append(spark, work_dir):
    rows = [("a.txt", 1, "Health Care »"), ("a.txt", 2, ""), ("a.txt", 3, "last\n"), ("b.txt", 1, "x")]
    df = spark.createDataFrame(rows, "file string, line_no int, line string")
    path = f"{work_dir}/lines"
    lines.write_lines(spark.createDataFrame([("a.txt", 1, "replaced")], df.schema), path)
    lines.write_lines(df, path)
    for text in ("second", "third"):
        lines.write_lines(spark.createDataFrame([("a.txt", 1, text)], df.schema), path, mode="append")
    # Appends keep their order even if all files have one time.
    for folder, _, files in os.walk(f"{path}/lines"):
        for name in files:
            os.utime(os.path.join(folder, name), (0, 0))
    got = sorted(tuple(r) for r in lines.read_lines(spark, path).collect())
    assert got == [("a.txt", 1, "Health Care »"), ("a.txt", 2, ""), ("a.txt", 3, "last"), ("a.txt", 4, "second"),
                   ("a.txt", 5, "third"), ("b.txt", 1, "x")]


def test_versioned_publish_keeps_readers_on_whole_versions(spark, work_dir):
    table = VersionedTable(spark, f"{work_dir}/t")
    assert table.read() is None
    table.publish(spark.range(3))
    current = table.read()
    table.publish(current.where("id > 0"))
    assert table.current_version() == 2
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
    assert sorted(r.id for r in table.read(1).collect()) == [0, 1, 2]


def test_ledger_append_only(spark, work_dir):
    outcomes = spark.createDataFrame([(MAY, "KORN", "tic_load", "ERROR", "page 3 is short, row 8 lacks cells")],
                                     "snapshot_date date, ticker string, step string, status string, description string")
    path = f"{work_dir}/ledger"
    for hour in (6, 7):
        append_ledger(outcomes, path, dt.datetime(2027, 5, 31, hour))
    rows = read_ledger(spark, path).collect()
    assert sorted(r.logged_at.hour for r in rows) == [6, 7]
    assert {r.description for r in rows} == {"page 3 is short; row 8 lacks cells"}
