"""Exact ``NTILE`` without a single-task sort.

``ntile(n)`` over a global or low-cardinality window puts every row of a group
into one task.  Here the rows are range-partitioned on (group, order) into
many sorted slices whose boundaries are fixed by a reliable checkpoint; each
row's position in its group is the rows of that group in earlier slices plus
its offset inside its own slice.  Only a table of (slice, group) counts is
aggregated and joined back, so no task ever holds more than one slice.

With ``N`` rows and ``q, r = divmod(N, n)`` the first ``r`` tiles hold ``q + 1``
rows, exactly as SQL ``NTILE`` assigns them.  The order must be total for the
result to be reproducible; callers append tie-breaking columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import shared_root, shuffle_partitions

# Above this many (slice, group) rows the count table is shuffle-joined, not broadcast.
BROADCAST_LIMIT = 200_000


def tile_of(position: Column, total: Column, n: int) -> Column:
    """1-based tile of 0-based ``position`` among ``total`` rows split into ``n`` tiles."""
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def exact_ntile(
    df: DataFrame,
    n: int,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "tile",
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the ``NTILE(n)`` of each row within ``partition_by`` under ``order``."""
    spark = df.sparkSession
    shared_root(spark)
    slices = slices or max(shuffle_partitions(spark), 1)
    group = [F.col(c).asc_nulls_first() for c in partition_by]
    ranged = (
        df.repartitionByRange(slices, *group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    keyed = ranged.withColumn("__slice", F.shiftright(F.col("__mid"), 33)).withColumn(
        "__idx", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    gnames = [f"__g{i}" for i in range(len(partition_by))]
    counts = keyed.groupBy(F.col("__slice").alias("__s"), *[F.col(c).alias(g) for c, g in zip(partition_by, gnames)]).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__idx").alias("__first")
    )
    before = Window.partitionBy(*gnames).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*gnames)
    offsets = counts.select(
        "__s",
        *gnames,
        "__first",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"),
        F.sum("__cnt").over(whole).alias("__total"),
    )
    if offsets.count() <= BROADCAST_LIMIT:
        offsets = F.broadcast(offsets)
    join_on = [F.col("__slice") == F.col("__s")] + [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(partition_by, gnames)]
    joined = keyed.join(offsets, join_on, "inner")
    position = F.col("__offset") + F.col("__idx") - F.col("__first")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], tile_of(position, F.col("__total"), n).alias(name))
