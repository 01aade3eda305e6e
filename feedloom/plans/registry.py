"""Feed registry: the control table of vendor routes, their load settings and extraction cursors.

A route is identified by (source_system, endpoint_url, api_name).  Jobs read
the registry as a small DataFrame; updates rewrite it as a whole (it holds one
row per route, a few hundred rows).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from feedloom.functions.dates import utc_day, valid_yyyymmdd_int
from feedloom.functions.text import split_key_list
from feedloom.operators.rows import broadcast_if_small, greatest_per_group
from feedloom.session import job_dir, read_table
from feedloom.sources.stores import publish_table, published_table

ROUTE_KEY = ["source_system", "endpoint_url", "api_name"]
MERGED_COLUMNS = [
    "api_domain",
    "api_version_used",
    "is_incremental",
    "refresh_frequency",
    "primary_key_columns",
    "target_table",
    "is_active",
]
REQUIRED = ["source_system", "api_name", "api_domain", "endpoint_url"]
REGISTRY_SCHEMA = StructType(
    [
        StructField("source_system", StringType(), False),
        StructField("api_name", StringType(), False),
        StructField("api_domain", StringType(), False),
        StructField("endpoint_url", StringType(), False),
        StructField("api_version_used", IntegerType()),
        StructField("is_incremental", BooleanType()),
        StructField("refresh_frequency", StringType()),
        StructField("primary_key_columns", StringType()),
        StructField("last_watermark_value", IntegerType()),
        StructField("target_table", StringType()),
        StructField("is_active", BooleanType()),
    ]
)
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]


def registry(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_registry")


def conform_registry(df: DataFrame) -> DataFrame:
    """Bind by name, cast to the declared types and fail on a null required column."""
    cols = []
    for f in REGISTRY_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"registry column {f.name} must not be null"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


# ---------------------------------------------------------------- selection


def select_active(reg: DataFrame) -> DataFrame:
    """Active routes with the six fields an extraction run needs, by domain and target table."""
    return (
        reg.where(F.col("is_active"))
        .select("endpoint_url", "api_domain", "api_version_used", "is_incremental", "target_table", "last_watermark_value")
        .orderBy("api_domain", "target_table")
    )


def active_feeds(spark: SparkSession, tables: str) -> DataFrame:
    return select_active(registry(spark, tables))


def route(reg: DataFrame, domains: Sequence[str] | None = None) -> DataFrame:
    """Feeds per load stage: ``bronze`` (all active routes of the domains), ``changes`` and ``snapshots``.

    ``domains=None`` means every domain; an empty list selects nothing.
    History stages need a key list and split on ``is_incremental``.
    """
    chosen = reg.where(F.col("is_active"))
    if domains is not None:
        chosen = chosen.where(F.col("api_domain").isin(list(domains))) if domains else chosen.where(F.lit(False))
    has_keys = F.col("primary_key_columns").isNotNull()
    keys = split_key_list("primary_key_columns")
    bronze = chosen.select(F.lit("bronze").alias("mode"), "api_domain", "target_table", F.lit(None).cast("array<string>").alias("key_columns"))
    changes = chosen.where(F.col("is_incremental").eqNullSafe(F.lit(True)) & has_keys).select(
        F.lit("changes").alias("mode"), "api_domain", "target_table", keys.alias("key_columns")
    )
    snaps = chosen.where(F.col("is_incremental").eqNullSafe(F.lit(False)) & has_keys).select(
        F.lit("snapshots").alias("mode"), "api_domain", "target_table", keys.alias("key_columns")
    )
    return bronze.unionByName(changes).unionByName(snaps)


def feed_routing(spark: SparkSession, tables: str, domains: Sequence[str] | None = None) -> DataFrame:
    return route(registry(spark, tables), domains)


# ---------------------------------------------------------------- validation


def validate(reg: DataFrame) -> DataFrame:
    """One row per registry row and rule it breaks."""
    shared = F.count(F.lit(1)).over(Window.partitionBy("source_system", "endpoint_url")) > 1
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    blank_keys = F.col("primary_key_columns").isNull() | F.col("primary_key_columns").rlike(r"^\s*$")
    checks = [
        ("missing_required", missing),
        ("shared_url", shared),
        ("no_key_list", F.coalesce(F.col("is_active"), F.lit(False)) & blank_keys),
        ("bad_cursor", F.col("last_watermark_value").isNotNull() & ~valid_yyyymmdd_int("last_watermark_value")),
        ("no_active_flag", F.col("is_active").isNull()),
    ]
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    flagged = reg.select(*ROUTE_KEY, F.filter(problems, lambda p: p.isNotNull()).alias("__p"))
    return flagged.select(*ROUTE_KEY, F.explode("__p").alias("problem")).select(
        "source_system", "endpoint_url", "api_name", "problem"
    )


def registry_validation(spark: SparkSession, tables: str) -> DataFrame:
    return validate(registry(spark, tables))


# ---------------------------------------------------------------- seed merge


def _distinct_seed(seed: DataFrame) -> DataFrame:
    return seed.select(*REGISTRY_COLUMNS).distinct()


def check_seed(seed: DataFrame) -> None:
    """Fail when two different seed rows share a route key."""
    clashes = _distinct_seed(seed).groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).collect()
    if clashes:
        raise ValueError(f"seed holds conflicting rows for route {tuple(clashes[0][:3])}")


def merge_seed(reg: DataFrame, seed: DataFrame) -> DataFrame:
    """Upsert the seed into the registry: known routes take the seed's configuration, new routes
    are inserted, cursors never change, nothing is deleted.

    A full outer join with presence markers (not ``coalesce``) so a seed null
    overwrites a registry value.
    """
    s = _distinct_seed(seed).select(*ROUTE_KEY, *[F.col(c).alias(f"s_{c}") for c in MERGED_COLUMNS + ["last_watermark_value"]], F.lit(True).alias("__in_seed"))
    r = reg.select(*REGISTRY_COLUMNS, F.lit(True).alias("__in_reg"))
    both = r.join(s, ROUTE_KEY, "full")
    in_seed = F.col("__in_seed").isNotNull()
    in_reg = F.col("__in_reg").isNotNull()
    out = []
    for c in REGISTRY_COLUMNS:
        if c in ROUTE_KEY:
            out.append(F.col(c))
        elif c in MERGED_COLUMNS:
            out.append(F.when(in_seed, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c))
        else:  # the cursor: kept for known routes, taken from the seed for new ones
            out.append(F.when(in_reg, F.col(c)).otherwise(F.col(f"s_{c}")).alias(c))
    return conform_registry(both.select(*out))


def merge_into_store(store: str, seed: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Create the stored registry if absent (from ``initial`` or empty), merge the seed, replace it."""
    spark = seed.sparkSession
    check_seed(seed)
    current = published_table(spark, store, REGISTRY_SCHEMA)
    if current is None:
        current = conform_registry(initial) if initial is not None else spark.createDataFrame([], REGISTRY_SCHEMA)
    return publish_table(merge_seed(current, seed), store)


def registry_seed_merge(spark: SparkSession, tables: str) -> DataFrame:
    store = job_dir(spark, "registry") + "/feed_registry"
    return merge_into_store(store, read_table(spark, tables, "feed_seed"), initial=registry(spark, tables))


def preview_seed_merge(reg: DataFrame, seed: DataFrame) -> DataFrame:
    """Routes the merge would insert, and configuration values of known routes it would change."""
    s = _distinct_seed(seed).select(*ROUTE_KEY, *[F.col(c).alias(f"s_{c}") for c in MERGED_COLUMNS])
    r = reg.select(*ROUTE_KEY, *[F.col(c).alias(f"r_{c}") for c in MERGED_COLUMNS], F.lit(True).alias("__in_reg"))
    joined = s.join(r, ROUTE_KEY, "left")
    inserts = joined.where(F.col("__in_reg").isNull()).select(
        *ROUTE_KEY,
        F.lit("insert").alias("change"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"),
    )
    diffs = F.array(
        *[
            F.when(
                ~F.col(f"r_{c}").eqNullSafe(F.col(f"s_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"r_{c}").cast("string").alias("old_value"),
                    F.col(f"s_{c}").cast("string").alias("new_value"),
                ),
            )
            for c in MERGED_COLUMNS
        ]
    )
    updates = (
        joined.where(F.col("__in_reg").isNotNull())
        .select(*ROUTE_KEY, F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("__d"))
        .select(*ROUTE_KEY, F.lit("update").alias("change"), "__d.column_name", "__d.old_value", "__d.new_value")
    )
    return inserts.unionByName(updates).select("source_system", "endpoint_url", "api_name", "change", "column_name", "old_value", "new_value")


def registry_change_preview(spark: SparkSession, tables: str) -> DataFrame:
    return preview_seed_merge(registry(spark, tables), read_table(spark, tables, "feed_seed"))


# ---------------------------------------------------------------- cursors and staleness


def advance_cursors(reg: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set each route's cursor to the next cursor of its latest successful run, by target table."""
    ok = outcomes.where((F.col("status") == "SUCCESS") & F.col("next_watermark_value").isNotNull())
    latest = greatest_per_group(ok, ["target_table"], [F.col("created_timestamp"), F.col("run_id")], ["next_watermark_value"])
    joined = reg.join(broadcast_if_small(latest.withColumnRenamed("target_table", "__t")), F.col("target_table") == F.col("__t"), "left")
    return joined.select(
        *[
            F.coalesce(F.col("next_watermark_value"), F.col(c)).alias(c) if c == "last_watermark_value" else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )


def staleness(reg: DataFrame, audit: DataFrame, day: dt.date) -> DataFrame:
    """Per active route: the last UTC day with a SUCCESS audit row on or before ``day``, and its age in days."""
    ok = audit.where((F.col("status") == "SUCCESS") & (utc_day("created_timestamp") <= F.lit(day)))
    last = ok.groupBy(F.col("target_table").alias("__t")).agg(F.max(utc_day("created_timestamp")).alias("last_success_day"))
    active = reg.where(F.col("is_active"))
    joined = active.join(last, F.col("target_table") == F.col("__t"), "left")
    return joined.select(
        "target_table",
        "api_domain",
        "last_watermark_value",
        "last_success_day",
        F.datediff(F.lit(day), F.col("last_success_day")).alias("days_stale"),
    )


def feed_staleness(spark: SparkSession, tables: str, day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    return staleness(registry(spark, tables), read_table(spark, tables, "audit_log"), day)
