"""Overlapping validity intervals per key, with a key's rows split over many tasks.

Among non-empty intervals sorted by (start, end), two intervals of a key
intersect exactly when some neighbouring pair does: if i < j intersect then
``s[i+1] <= s[j] < e[i]`` and ``s[i] <= s[i+1] < e[i+1]``.  So only
neighbours need comparing.  Rows are range-partitioned on (key, start, end)
into fixed slices (a reliable checkpoint), so a key holding a large share of
the rows spans many slices.  Each slice is swept once in order; neighbours
that straddle two slices are compared through a small table holding, per
slice and key, the first start and the last end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from feedloom.session import shared_root, shuffle_partitions

_SWEEP = StructType(
    [
        StructField("kind", StringType()),
        StructField("key", StringType()),
        StructField("slice", LongType()),
        StructField("first_start", TimestampType()),
        StructField("last_end", TimestampType()),
        StructField("last_open", LongType()),
    ]
)


def overlapping_keys(df: DataFrame, key: str, start: str, end: str, slices: int | None = None) -> DataFrame:
    """Keys (as ``key``) with two intersecting non-empty intervals ``[start, end)``; a null end is open."""
    spark = df.sparkSession
    shared_root(spark)
    slices = slices or max(shuffle_partitions(spark), 1)
    spans = df.select(
        F.col(key).cast("string").alias("key"), F.col(start).alias("s"), F.col(end).alias("e")
    ).where(F.col("s").isNotNull() & (F.col("e").isNull() | (F.col("e") > F.col("s"))))
    order: list[Column] = [F.col("key").asc(), F.col("s").asc(), F.col("e").asc_nulls_last()]
    ranged = spans.repartitionByRange(slices, *order).sortWithinPartitions(*order).checkpoint(eager=True)

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        prev_key, prev_end, prev_open = None, None, False
        firsts: dict = {}
        out = []
        for pdf in batches:
            for k, s, e in zip(pdf["key"], pdf["s"], pdf["e"], strict=True):
                open_end = e is None or pd.isna(e)
                if k == prev_key and (prev_open or prev_end > s):
                    out.append(("hit", k, part, None, None, None))
                if k not in firsts:
                    firsts[k] = s
                if k != prev_key and prev_key is not None:
                    out.append(("edge", prev_key, part, firsts[prev_key], None if prev_open else prev_end, int(prev_open)))
                prev_key, prev_end, prev_open = k, (None if open_end else e), open_end
        if prev_key is not None:
            out.append(("edge", prev_key, part, firsts[prev_key], None if prev_open else prev_end, int(prev_open)))
        yield pd.DataFrame(out, columns=[f.name for f in _SWEEP.fields])

    swept = ranged.mapInPandas(sweep, _SWEEP)
    hits = swept.where(F.col("kind") == "hit").select("key")
    edges = swept.where(F.col("kind") == "edge")
    w = Window.partitionBy("key").orderBy("slice")
    straddle = edges.select(
        "key",
        "first_start",
        F.lag("last_end").over(w).alias("__prev_end"),
        F.lag("last_open").over(w).alias("__prev_open"),
    ).where((F.col("__prev_open") == 1) | (F.col("__prev_end") > F.col("first_start")))
    return hits.unionByName(straddle.select("key")).distinct().withColumnRenamed("key", key)
