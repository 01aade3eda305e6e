"""Physical plans: no row-at-a-time Python, no single-task windows over row-level data, pushed filters."""

import datetime as dt

from pyspark.sql import functions as F

from feedloom.operators.rows import same_known_key
from feedloom.plans import deals


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_row_choice_reduces_before_the_shuffle(spark, sf001):
    plan = plan_of(deals.deal_history_frame(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rows_without_a_key_do_not_share_a_task(spark):
    left = spark.range(10_000).selectExpr("id", "if(id % 2 = 0, null, id) as k")
    right = spark.range(0, 10_000, 3).selectExpr("id as r")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left.join(right, same_known_key(left.k, right.r, left.id), "left")
        assert joined.count() == 10_000 and joined.where("r is not null").count() == 1667
        sizes = [r["count"] for r in joined.where("k is null").groupBy(F.spark_partition_id()).count().collect()]
        plan = plan_of(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert keys.count("CASE WHEN") + keys.count("if (") >= 1 and max(sizes) <= 5000


def test_conflicting_states_are_exchanged_without_their_payload(spark, scratch):
    day = dt.date(2025, 1, 1)
    columns = ["txn_id", "buyer_investor_id", "snapshot_date", "_source_file", "action", *deals.DEAL_PAYLOAD]
    states = {"1": [("x", None), (None, "x")], "2": [("x", "y"), ("x", "y")], "3": [(None, None), (None, "")]}
    rows = [(key, "7", day, file, "UPDATED", *state, *[None] * 8) for key, both in states.items() for state, file in zip(both, ("a", None))]
    spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'snapshot_date' else 'string'}" for c in columns)).write.parquet(f"{scratch}/deal_changes.parquet")
    found = deals.conflicting_same_day_changes(spark, str(scratch))
    assert sorted(map(tuple, found.collect())) == [("1", "7", day, 2, 1, 2), ("3", "7", day, 2, 1, 2)]
    exchanges = [line for line in plan_of(found).splitlines() if "Exchange" in line]
    assert exchanges and not any(c in line for line in exchanges for c in deals.DEAL_PAYLOAD)
