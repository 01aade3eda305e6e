"""The streaming jobs: bronze files, transaction history and current state, failure groups, run outcomes.

Every job takes a streaming source DataFrame and a store folder (outputs,
retained logs and the stream checkpoint), runs with an ``availableNow``
trigger and returns the resulting table.  Query functions wire them to the
given tables read as streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import utc_day
from feedloom.functions.text import is_failure_status
from feedloom.operators.history import drop_null_keys
from feedloom.plans.audit import AUDIT_COLUMNS
from feedloom.plans.deals import DEAL_KEYS, SEQUENCE, build_deal_history, current_state
from feedloom.plans.extraction import OUTCOME_COLUMNS, classify_outcomes
from feedloom.plans.ingest import bronze_table, ingest_files
from feedloom.session import job_dir
from feedloom.sources.buckets import read_buckets, replace_buckets
from feedloom.sources.stores import read_parquet
from feedloom.streaming.runner import append_and_rebuild, bucket_of, read_output, run_available, store_buckets, table_stream

# ---------------------------------------------------------------- bronze files


def ingest_file_stream(files: DataFrame, store: str) -> None:
    """Append each newly arrived landed file to the bronze tables, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_files(batch, f"{store}/bronze", batch_id=f"s{batch_id:08d}")

    run_available(files, handle, f"{store}/checkpoint")


def bronze_file_stream(spark: SparkSession, tables: str, feed: str = "deals_buyout") -> DataFrame:
    store = job_dir(spark, "bronze_stream")
    ingest_file_stream(table_stream(spark, f"{tables}/landed_files.parquet"), store)
    return bronze_table(spark, f"{store}/bronze", feed)


# ---------------------------------------------------------------- transaction history and state

_DEAL_HISTORY_SCHEMA = (
    "txn_id string, buyer_investor_id string, txn_value_usd_mn string, txn_status string, stage string, "
    "sector string, target_name string, country string, announced_date string, _1st_close_date string, "
    "fee_k string, notes string, __START_AT date, __END_AT date"
)
_DEAL_STATE_SCHEMA = _DEAL_HISTORY_SCHEMA.rsplit(", __START_AT", 1)[0] + ", last_changed date"


def _cleaned(batch: DataFrame) -> DataFrame:
    return drop_null_keys(batch, [*DEAL_KEYS, SEQUENCE])


def maintain_deal_history(changes: DataFrame, store: str) -> None:
    """Keep the history current: retain the cleaned log, rebuild the touched key buckets from it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_and_rebuild(_cleaned(batch), batch_id, DEAL_KEYS, f"{store}/log", f"{store}/history", lambda rows: build_deal_history(rows, ["bucket", *DEAL_KEYS]))

    run_available(changes, handle, f"{store}/checkpoint")


def refresh_deal_history(spark: SparkSession, store: str) -> DataFrame:
    """Full refresh: rebuild every key from the retained change log and serve the result in place of the old history."""
    buckets = store_buckets(spark, f"{store}/log", None)
    log = read_parquet(spark, f"{store}/log").drop("bucket", "batch")
    replace_buckets(build_deal_history(log).withColumn("bucket", bucket_of(DEAL_KEYS, buckets)), range(buckets), f"{store}/history")
    return read_output(spark, f"{store}/history", _DEAL_HISTORY_SCHEMA)


def deal_history_stream(spark: SparkSession, tables: str) -> DataFrame:
    store = job_dir(spark, "deal_history_stream")
    maintain_deal_history(table_stream(spark, f"{tables}/deal_changes.parquet"), store)
    return read_output(spark, f"{store}/history", _DEAL_HISTORY_SCHEMA)


def maintain_deal_state(changes: DataFrame, store: str) -> None:
    """Keep one current row per key; a key's bucket is recomputed from its retained changes, so an
    older row never overwrites a newer state and a delete hides the key unless a later upsert exists."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_and_rebuild(_cleaned(batch), batch_id, DEAL_KEYS, f"{store}/log", f"{store}/current", lambda rows: current_state(rows, ["bucket", *DEAL_KEYS]))

    run_available(changes, handle, f"{store}/checkpoint")


def deal_current_state_stream(spark: SparkSession, tables: str) -> DataFrame:
    store = job_dir(spark, "deal_state_stream")
    maintain_deal_state(table_stream(spark, f"{tables}/deal_changes.parquet"), store)
    return read_output(spark, f"{store}/current", _DEAL_STATE_SCHEMA)


# ---------------------------------------------------------------- failure groups

_GROUP_KEYS = ["day", "endpoint_url", "status"]

# Timestamps as UTC text with their microseconds.
_EXACT_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def maintain_failure_counts(audit: DataFrame, store: str) -> None:
    """Per-day failure groups kept current by the streaming state store.

    Failing rows are deduplicated across all batches (no event-time cutoff,
    so late rows for an old day still count) and aggregated per day,
    endpoint and status; each micro-batch merges the updated groups into the
    days they belong to.  Timestamps enter the digest as UTC text.
    """
    # Rows are deduplicated on a SHA-256 digest of all eight columns, so the state store keeps
    # 64 characters per distinct failing row rather than the row (error texts can be long).
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in AUDIT_COLUMNS]), _EXACT_TIMES), 256)
    failing = (
        audit.where(is_failure_status("status"))
        .select(*AUDIT_COLUMNS, digest.alias("__row"))
        .dropDuplicates(["__row"])
        .withColumn("day", utc_day("created_timestamp"))
    )
    groups = failing.groupBy(*_GROUP_KEYS).agg(
        F.max("run_id").alias("run_id"), F.max("created_timestamp").alias("created_timestamp"), F.count(F.lit(1)).alias("rows")
    )
    out = f"{store}/groups"

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        updated = updated.checkpoint(eager=True)
        days = [r["day"] for r in updated.select("day").distinct().collect()]  # calendar days touched
        if not days:
            return
        stored = read_buckets(spark, out, days)
        merged = updated
        if stored is not None:
            kept = stored.join(updated.select(*_GROUP_KEYS), [stored[k].eqNullSafe(updated[k]) for k in _GROUP_KEYS], "left_anti")
            merged = kept.unionByName(updated)
        replace_buckets(merged.withColumn("bucket", F.col("day").cast("string")), days, out)

    query = (
        groups.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def failure_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    store = job_dir(spark, "failure_counts_stream")
    maintain_failure_counts(table_stream(spark, f"{tables}/audit_log.parquet"), store)
    return read_output(
        spark, f"{store}/groups", "day date, endpoint_url string, status string, run_id string, created_timestamp timestamp, rows long"
    ).select("day", "endpoint_url", "status", "run_id", "created_timestamp", "rows")


# ---------------------------------------------------------------- run outcomes


def maintain_outcomes(attempts: DataFrame, store: str) -> None:
    """One outcome per run, revised as its attempt rows arrive (in any order or batch)."""

    def build(rows: DataFrame) -> DataFrame:
        return classify_outcomes(rows).select(*OUTCOME_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_and_rebuild(batch, batch_id, ["run_id"], f"{store}/log", f"{store}/outcomes", build)

    run_available(attempts, handle, f"{store}/checkpoint")


def outcome_stream(spark: SparkSession, tables: str) -> DataFrame:
    store = job_dir(spark, "outcome_stream")
    maintain_outcomes(table_stream(spark, f"{tables}/fetch_attempts.parquet"), store)
    return read_output(
        spark,
        f"{store}/outcomes",
        "run_id string, target_table string, api_domain string, endpoint_url string, status string, "
        "error_message string, watermark_used string, next_watermark_value int, created_timestamp timestamp",
    ).select(*OUTCOME_COLUMNS)
