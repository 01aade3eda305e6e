"""Stored copies of CRM objects: latest-state replicas, and histories with an archive.

Both jobs take a list of objects, so a new object needs a line and no code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.history import END, START, drop_null_keys
from feedloom.operators.rows import greatest_per_group
from feedloom.session import job_dir, read_table
from feedloom.sources.buckets import read_buckets, replace_buckets
from feedloom.sources.stores import has_data, publish_table, published_table
from feedloom.streaming.runner import bucket_of

# Each object's table, and the column that names its records.
NAMES = {"crm_accounts": "Name", "crm_contacts": "LastName", "crm_record_types": "Name"}
ARCHIVE_BEFORE = dt.date(2025, 1, 1)


def latest_records(states: DataFrame) -> DataFrame:
    """The latest captured state of each record, deleted records included.

    The latest modification counts, then a delete, then the latest capture.
    """
    deleted = F.coalesce(F.col("IsDeleted"), F.lit(False)) if "IsDeleted" in states.columns else F.lit(False)
    rank = [F.col("SystemModstamp"), deleted, F.col(START)]
    rest = [c for c in states.columns if c != "Id"]
    return greatest_per_group(drop_null_keys(states, ["Id"]), ["Id"], rank, rest).select(*states.columns)


#: Buckets of a replica; an update writes those again whose records have new states.
BUCKETS = 64


def update_replica(states: DataFrame, store: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the replica at ``store`` up to date with newly captured states, and return it.

    The latest state of deleted records is kept in the store, hidden from the replica, so an older
    state that arrives late does not bring a record back.
    """
    spark = states.sparkSession
    newest = latest_records(states).withColumn("bucket", bucket_of(["Id"], buckets)).checkpoint(eager=True)
    touched = [r["bucket"] for r in newest.select("bucket").distinct().collect()]  # at most one row for each bucket
    known = read_buckets(spark, store, touched)
    if touched or known is None:
        rows = newest.drop("bucket")
        latest = rows if known is None else latest_records(known.unionByName(rows))
        replace_buckets(latest.withColumn("bucket", bucket_of(["Id"], buckets)), touched, store)
    latest = read_buckets(spark, store)
    shown = latest.where("IsDeleted is null or not IsDeleted") if "IsDeleted" in latest.columns else latest
    return shown.drop(START, END)


def latest_replicas(spark: SparkSession, tables: str, names: Mapping[str, str] = NAMES) -> DataFrame:
    """Replicate every listed object, one row per record, and list the records of all replicas."""
    root = job_dir(spark, "crm_replicas")
    listed = [
        update_replica(read_table(spark, tables, table), f"{root}/{table}").select(
            F.lit(table).alias("table_name"), "Id", F.col(name).alias("name"), "LastModifiedDate", "SystemModstamp"
        )
        for table, name in names.items()
    ]
    return reduce(DataFrame.unionByName, listed)


def archive_closed_versions(spark: SparkSession, live_store: str, archive: str, before: dt.date) -> None:
    """Move versions that ended before ``before`` (00:00 UTC) from the live history to the archive.

    They are appended to the archive first; after a stop they stand in both until the next run,
    and ``whole_history`` shows them once.
    """
    live = published_table(spark, live_store)
    midnight = F.timestamp_seconds(F.unix_date(F.lit(before)) * 86400)
    old = F.coalesce(F.col(END) < midnight, F.lit(False))
    if not has_data(spark, archive):
        live.limit(0).write.mode("append").parquet(archive)
    if not live.where(old).isEmpty():
        live.where(old).write.mode("append").parquet(archive)
        publish_table(live.where(~old), live_store)


def whole_history(spark: SparkSession, live_store: str, archive: str, view: str) -> DataFrame:
    """Publish ``view``: archived and live versions, equal rows once, with ``archived`` for where they lie."""
    live = published_table(spark, live_store)
    closed = spark.read.schema(live.schema).parquet(archive).where(F.col(END).isNotNull())
    both = closed.withColumn("archived", F.lit(True)).unionByName(live.withColumn("archived", F.lit(False)))
    both.groupBy(*live.columns).agg(F.max("archived").alias("archived")).createOrReplaceTempView(view)
    return spark.table(view)


def archived_histories(
    spark: SparkSession, tables: str, names: Sequence[str] = tuple(NAMES), before: dt.date = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive the long-closed versions of every listed object and list the versions of all views."""
    root = job_dir(spark, "crm_archive")
    listed = []
    for name in names:
        live, archive = f"{root}/{name}", f"{root}/{name}_archive"
        publish_table(read_table(spark, tables, name), live)
        archive_closed_versions(spark, live, archive, before)
        view = whole_history(spark, live, archive, f"{name}_whole_history")
        listed.append(view.select(F.lit(name).alias("table_name"), "Id", START, END, "archived"))
    return reduce(DataFrame.unionByName, listed)
