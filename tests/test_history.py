"""Type-2 history rules on small hand-made change logs and snapshot sequences."""

import datetime as dt

from feedloom.operators.history import END, START, history_from_changes, history_from_snapshots

D = {i: dt.date(2024, 1, i) for i in range(1, 10)}
T = dt.datetime(2024, 2, 1, 12, 0)


def changes(spark, rows):
    schema = "k string, v string, action string, load_dts timestamp, _source_file string, snapshot_date date"
    return spark.createDataFrame(rows, schema)


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_change_log_golden(spark):
    rows = [
        ("A", "x", "INSERTED", T, "f1", D[1]),
        ("A", "x", "UPDATED", T, "f2", D[2]),  # no-op update: no new version
        ("A", "y", "UPDATED", T, "f3", D[3]),
        ("A", None, "deleted", T, "f4", D[4]),  # lower-case delete
        ("A", "y", "INSERTED", T, "f6", D[6]),
        ("B", None, "DELETED", T, "f2", D[2]),  # delete of an unknown key
        ("C", None, None, T, "f1", D[1]),  # null action is an upsert
        ("C", "z", None, T, "f3", D[3]),
        (None, "q", None, T, "f1", D[1]),  # null key dropped
        ("E", "p", "DELETED ", T, "f1", D[1]),  # trailing space: not a delete
    ]
    h = history_from_changes(changes(spark, rows), ["k"], "snapshot_date", ["v"])
    assert as_set(h, ["k", "v", START, END]) == {
        ("A", "x", D[1], D[3]),
        ("A", "y", D[3], D[4]),
        ("A", "y", D[6], None),
        ("C", None, D[1], D[3]),
        ("C", "z", D[3], None),
        ("E", "p", D[1], None),
    }


def test_late_change_slots_in(spark):
    rows = [
        ("A", "x", "INSERTED", T, "f1", D[1]),
        ("A", "y", "UPDATED", T, "f3", D[3]),
        ("A", None, "DELETED", T, "f4", D[4]),
        ("A", "y", "INSERTED", T, "f6", D[6]),
        ("A", "w", "UPDATED", T + dt.timedelta(days=30), "late", D[5]),
    ]
    h = history_from_changes(changes(spark, rows), ["k"], "snapshot_date", ["v"])
    assert as_set(h, ["v", START, END]) == {("x", D[1], D[3]), ("y", D[3], D[4]), ("w", D[5], D[6]), ("y", D[6], None)}


def test_same_day_choice(spark):
    later = T + dt.timedelta(hours=1)
    rows = [
        ("A", "old", "UPDATED", T, "f9", D[2]),
        ("A", "new", "UPDATED", later, "f1", D[2]),  # newest load wins over a greater file
        ("B", "a", "UPDATED", T, "f1", D[2]),
        ("B", "b", "UPDATED", T, "f2", D[2]),  # same load time: greatest file wins
        ("C", "a", "UPDATED", T, "f1", D[2]),
        ("C", None, "DELETED", T, "f1", D[2]),  # full tie: delete first
    ]
    h = history_from_changes(changes(spark, rows), ["k"], "snapshot_date", ["v"])
    assert as_set(h, ["k", "v"]) == {("A", "new"), ("B", "b")}


def snapshots(spark, rows):
    schema = "fund_id string, v string, load_dts timestamp, _source_file string, snapshot_date date"
    return spark.createDataFrame(rows, schema)


SNAP_ROWS = [
    ("A", "x", T, "s1", D[1]),
    ("B", "p", T, "s1", D[1]),
    ("A", "x", T, "s2", D[2]),
    ("A", "y", T, "s4", D[4]),
    ("B", "p", T, "s4", D[4]),
    ("B", "q", T - dt.timedelta(hours=1), "s4", D[4]),  # older load of the same key loses
    (None, "n", T, "s5", D[5]),  # only null keys: an empty snapshot
    ("A", "y", T, "s7", D[7]),
]


def test_snapshot_golden(spark):
    h = history_from_snapshots(snapshots(spark, SNAP_ROWS), ["fund_id"], "snapshot_date", ["v"])
    assert as_set(h, ["fund_id", "v", START, END]) == {
        ("A", "x", D[1], D[4]),
        ("A", "y", D[4], D[5]),
        ("A", "y", D[7], None),
        ("B", "p", D[1], D[2]),
        ("B", "p", D[4], D[5]),
    }
