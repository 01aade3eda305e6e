"""Seed merge laws on the given registry and seed, and on small made-up conflicts."""

import pytest
from pyspark.sql import functions as F

from feedloom.plans import registry
from feedloom.sources.stores import published_table


def as_rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_merge_twice_changes_nothing_and_keeps_cursors(spark, sf001, scratch):
    reg = registry.registry(spark, sf001)
    seed = spark.read.parquet(f"{sf001}/feed_seed.parquet")
    store = f"{scratch}/registry"
    once = as_rows(registry.merge_into_store(store, seed, initial=reg))
    twice = as_rows(registry.merge_into_store(store, seed))
    assert once == twice
    merged = published_table(spark, store)
    before = reg.select(*registry.ROUTE_KEY, F.col("last_watermark_value").alias("old"))
    joined = merged.join(before, registry.ROUTE_KEY)
    assert joined.where(~F.col("old").eqNullSafe(F.col("last_watermark_value"))).count() == 0
    assert merged.count() == merged.select(*registry.ROUTE_KEY).distinct().count()


def test_conflicting_seed_fails_without_writing(spark, sf001, scratch):
    reg = registry.registry(spark, sf001)
    row = reg.limit(1)
    clash = row.unionByName(row.withColumn("refresh_frequency", F.lit("hourly")))
    store = f"{scratch}/registry"
    registry.merge_into_store(store, reg.limit(0), initial=reg)
    before = as_rows(published_table(spark, store))
    with pytest.raises(ValueError):
        registry.merge_into_store(store, clash)
    assert as_rows(published_table(spark, store)) == before


def test_routing_domains(spark, sf001):
    reg = registry.registry(spark, sf001)
    assert registry.route(reg, []).count() == 0
    everything = registry.route(reg, None)
    deals_only = registry.route(reg, ["deals"])
    assert {r[0] for r in deals_only.select("api_domain").distinct().collect()} <= {"deals"}
    assert deals_only.count() == everything.where("api_domain = 'deals'").count() > 0
    keys = {r["target_table"]: r["key_columns"] for r in everything.where("mode = 'changes'").collect()}
    assert all(k and all(part == part.strip() and part for part in k) for k in keys.values())
