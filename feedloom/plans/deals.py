"""Transaction change feed: type-2 history, current state and feed monitoring.

The bronze change feed holds one row per captured change of a
(transaction, investor) key, dated by ``snapshot_date`` and tagged with an
``action``.  History keeps one row per version with half-open validity dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_date_lenient, utc_day
from feedloom.functions.text import is_delete_action
from feedloom.operators.history import (
    END,
    START,
    as_of,
    choose_change_rows,
    consecutive_versions,
    latest_state,
    versions_from_changes,
)
from feedloom.operators.rows import expect_or_drop
from feedloom.session import job_dir, read_table
from feedloom.sources.stores import read_parquet, write_state

DEAL_KEYS = ["txn_id", "buyer_investor_id"]
DEAL_PAYLOAD = [
    "txn_value_usd_mn",
    "txn_status",
    "stage",
    "sector",
    "target_name",
    "country",
    "announced_date",
    "_1st_close_date",
    "fee_k",
    "notes",
]
SEQUENCE = "snapshot_date"
DEFAULT_AS_OF = dt.date(2025, 6, 30)


def deal_changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "deal_changes")


def key_rules(keys: list[str] = DEAL_KEYS) -> dict:
    """One named not-null rule per key column."""
    return {f"{k}_not_null": F.col(k).isNotNull() for k in keys}


def build_deal_history(changes: DataFrame, keys: list[str] = DEAL_KEYS) -> DataFrame:
    chosen = choose_change_rows(changes, keys, SEQUENCE, DEAL_PAYLOAD)
    return versions_from_changes(chosen, keys, SEQUENCE, DEAL_PAYLOAD)


def deal_history(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 history of the transaction change feed, written to a history table.

    Rows with a null key part or date are dropped (counted per key rule via an
    observation); the same-day choice, no-op suppression and delete handling
    follow ``operators.history``.
    """
    kept, obs = expect_or_drop(deal_changes(spark, tables), key_rules())
    root = job_dir(spark, "deal_history")
    build_deal_history(kept).write.mode("overwrite").parquet(f"{root}/history")
    write_state(spark, f"{root}/key_rules", obs.get)
    return read_parquet(spark, f"{root}/history")


def deal_history_frame(spark: SparkSession, tables: str) -> DataFrame:
    """The history as a plan, without writing it (for reports built on top of it)."""
    return build_deal_history(deal_changes(spark, tables))


def current_state(changes: DataFrame, keys: list[str] = DEAL_KEYS) -> DataFrame:
    """Latest state per key; keys whose latest change is a delete are absent.

    One top-1 window per key: the greatest (date, load time, file, delete
    flag, payload) is exactly the day's chosen row of the latest date.
    """
    state = latest_state(
        changes, keys, SEQUENCE, DEAL_PAYLOAD, is_delete_action(F.col("action")), [F.col("load_dts"), F.col("_source_file")]
    )
    return state.withColumnRenamed(SEQUENCE, "last_changed")


def deal_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per key holding its latest state, written as the current-state table."""
    path = job_dir(spark, "deal_current_state") + "/current"
    current_state(deal_changes(spark, tables)).write.mode("overwrite").parquet(path)
    return read_parquet(spark, path)


def activity_by_quarter(state: DataFrame) -> DataFrame:
    """Per investor and quarter of announcement: transactions, those with a disclosed value, and its sum.

    Dates are read as ``yyyy-MM-dd`` or ``M/d/yyyy``; all others share a null quarter.
    """
    dated = F.col("announced_date").rlike(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\z")
    day = F.when(dated, parse_date_lenient("announced_date"))
    plain = F.regexp_replace(F.regexp_replace("txn_value_usd_mn", ",", ""), r"^\s+|\s+\z", "")
    value = F.when(plain.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), plain.try_cast("double"))
    return state.groupBy("buyer_investor_id", F.trunc(day, "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("deals"), F.count(value).alias("valued_deals"), F.sum(value).alias("total_usd_mn")
    )


def investor_deal_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Each investor's current transactions per quarter of announcement."""
    return activity_by_quarter(current_state(deal_changes(spark, tables)))


def deal_history_as_of(spark: SparkSession, tables: str, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every key's version valid on ``day``."""
    return as_of(deal_history_frame(spark, tables), F.lit(day))


def deal_daily_change_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per date: change rows received, history versions opened and closed."""
    changes = deal_changes(spark, tables)
    history = build_deal_history(changes)
    received = changes.where(F.col(SEQUENCE).isNotNull()).groupBy(F.col(SEQUENCE).alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows_received")
    )
    opened = history.groupBy(F.col(START).alias("snapshot_date")).agg(F.count(F.lit(1)).alias("versions_opened"))
    closed = history.where(F.col(END).isNotNull()).groupBy(F.col(END).alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("versions_closed")
    )
    joined = received.join(opened, "snapshot_date", "full").join(closed, "snapshot_date", "full")
    return joined.select(
        "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_received", "versions_opened", "versions_closed")],
    )


def deal_status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How ``txn_status`` moves between consecutive versions (delete gaps break the chain)."""
    pairs = consecutive_versions(deal_history_frame(spark, tables), DEAL_KEYS, ["txn_status"])
    return pairs.groupBy(F.col("prev_txn_status").alias("from_status"), F.col("txn_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def conflicting_same_day_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that received more than one distinct state on one snapshot date.

    States and files are counted by 64-bit hashes, so that rows are exchanged without their payload.
    """
    rows = deal_changes(spark, tables).where(
        F.col("txn_id").isNotNull() & F.col("buyer_investor_id").isNotNull() & F.col(SEQUENCE).isNotNull()
    )
    # a null leaves a hash as it is, so what is null is hashed too
    state = F.xxhash64(*[x for c in ("action", *DEAL_PAYLOAD) for x in (F.col(c).isNull(), F.col(c))])
    file = F.when(F.col("_source_file").isNotNull(), F.xxhash64("_source_file"))
    hashed = rows.select(*DEAL_KEYS, SEQUENCE, state.alias("state"), file.alias("file"))
    grouped = hashed.groupBy(*DEAL_KEYS, SEQUENCE).agg(
        F.count_distinct("state").alias("states"),
        F.count_distinct("file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where("states > 1")


def top_deals_by_changes(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The ``top`` transactions by change rows (a top-k report over a partial aggregate)."""
    counts = deal_changes(spark, tables).where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("change_rows")
    )
    best = counts.orderBy(F.col("change_rows").desc(), F.col("txn_id").asc()).limit(top)
    w = Window.orderBy(F.col("change_rows").desc(), F.col("txn_id").asc())
    return best.select("txn_id", "change_rows", F.row_number().over(w).alias("rank"))


def late_change_report(spark: SparkSession, tables: str, lag_days: int = 7) -> DataFrame:
    """Files whose rows were loaded more than ``lag_days`` after their snapshot date."""
    rows = deal_changes(spark, tables).where(F.col(SEQUENCE).isNotNull())
    lag = F.datediff(utc_day("load_dts"), F.col(SEQUENCE))
    late = lag > lag_days
    report = rows.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )
    return report.where("late_rows > 0")


def distinct_investors_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Distinct investors per month from a HyperLogLog++ sketch (relative error about ``rsd``)."""
    rows = deal_changes(spark, tables).where(F.col(SEQUENCE).isNotNull() & F.col("buyer_investor_id").isNotNull())
    return rows.groupBy(F.trunc(SEQUENCE, "month").alias("month")).agg(
        F.approx_count_distinct("buyer_investor_id", rsd).cast("double").alias("approx_investors")
    )
