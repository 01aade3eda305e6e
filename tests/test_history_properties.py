"""Random small change logs and snapshot sequences against brute-force Python versions of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedloom.operators.history import END, START, history_from_changes, history_from_snapshots

DAYS = [dt.date(2024, 1, d) for d in range(1, 9)]
T0 = dt.datetime(2024, 2, 1)

change_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["x", "y", None]),
        st.sampled_from(["INSERTED", "UPDATED", "DELETED", "deleted", None]),
        st.integers(0, 2),
        st.sampled_from(["f1", "f2"]),
        st.sampled_from(DAYS + [None]),
    ),
    max_size=14,
)


def brute_changes(rows):
    by_key = {}
    for k, v, action, load, src, day in rows:
        if k is None or day is None:
            continue
        delete = action is not None and action.upper() == "DELETED"
        cand = (load, src, delete, v is not None, v or "")
        cur = by_key.setdefault(k, {}).get(day)
        if cur is None or cand > cur[0]:
            by_key[k][day] = (cand, delete, v)
    out = set()
    for k, per_day in by_key.items():
        kept, prev = [], None
        for day in sorted(per_day):
            _, delete, v = per_day[day]
            if prev is None or delete != prev[0] or (not delete and v != prev[1]):
                kept.append((day, delete, v))
            prev = (delete, v)
        for i, (day, delete, v) in enumerate(kept):
            if not delete:
                out.add((k, v, day, kept[i + 1][0] if i + 1 < len(kept) else None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(change_rows)
def test_changes_match_brute_force(spark, rows):
    data = [(k, v, a, T0 + dt.timedelta(hours=load), src, day) for k, v, a, load, src, day in rows]
    df = spark.createDataFrame(data, "k string, v string, action string, load_dts timestamp, _source_file string, snapshot_date date")
    got = {tuple(r) for r in history_from_changes(df, ["k"], "snapshot_date", ["v"]).select("k", "v", START, END).collect()}
    assert got == brute_changes(data)


snapshot_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y"]), st.integers(0, 1), st.sampled_from(DAYS[:6])),
    max_size=14,
)


def brute_snapshots(rows):
    dates = sorted({day for *_, day in rows})
    state = {}
    for k, v, load, _src, day in rows:
        if k is None:
            continue
        cand = (load, v)
        if (k, day) not in state or cand > state[(k, day)]:
            state[(k, day)] = cand
    out, open_rows = set(), {}
    for i, day in enumerate(dates):
        present = {k: c[1] for (k, d), c in state.items() if d == day}
        for k in list(open_rows):
            if k not in present or present[k] != open_rows[k][0]:
                out.add((k, open_rows[k][0], open_rows[k][1], day))
                del open_rows[k]
        for k, v in present.items():
            if k not in open_rows:
                open_rows[k] = (v, day)
    out |= {(k, v, start, None) for k, (v, start) in open_rows.items()}
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshot_rows)
def test_snapshots_match_brute_force(spark, rows):
    data = [(k, v, T0 + dt.timedelta(hours=load), "s", day) for k, v, load, day in rows]
    df = spark.createDataFrame(data, "fund_id string, v string, load_dts timestamp, _source_file string, snapshot_date date")
    got = {tuple(r) for r in history_from_snapshots(df, ["fund_id"], "snapshot_date", ["v"]).select("fund_id", "v", START, END).collect()}
    assert got == brute_snapshots(data)
