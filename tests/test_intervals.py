"""Overlap detection split over slices equals a brute-force pairwise check, hot key included."""

import datetime as dt
import random

from feedloom.operators.intervals import overlapping_keys

T0 = dt.datetime(2024, 1, 1)


def brute(rows):
    spans = [(k, s, e) for k, s, e in rows if e is None or e > s]
    hits = set()
    for i, (k1, s1, e1) in enumerate(spans):
        for k2, s2, e2 in spans[i + 1 :]:
            if k1 == k2 and s1 < (e2 or dt.datetime.max) and s2 < (e1 or dt.datetime.max):
                hits.add(k1)
    return hits


def test_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):  # one key holds most rows: back-to-back intervals, one overlap placed late
        rows.append(("hot", T0 + dt.timedelta(days=i), T0 + dt.timedelta(days=i + 1)))
    rows.append(("hot", T0 + dt.timedelta(days=350, hours=5), T0 + dt.timedelta(days=350, hours=6)))
    for k in range(60):
        for j in range(rnd.randint(1, 5)):
            s = T0 + dt.timedelta(days=rnd.randint(0, 30))
            e = None if rnd.random() < 0.2 else s + dt.timedelta(days=rnd.randint(-2, 6))
            rows.append((f"k{k}", s, e))
    df = spark.createDataFrame(rows, "Id string, s timestamp, e timestamp")
    got = {r[0] for r in overlapping_keys(df, "Id", "s", "e", slices=13).collect()}
    assert got == brute(rows)
    clean = [r for r in rows if not (r[0] == "hot" and r[2] - r[1] == dt.timedelta(hours=1))]
    df = spark.createDataFrame(clean, "Id string, s timestamp, e timestamp")
    assert "hot" not in {r[0] for r in overlapping_keys(df, "Id", "s", "e", slices=13).collect()}
