"""Row choice and comparison: one row per key, null-safe equality, distinct unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, nulls equal to nulls."""
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & a.eqNullSafe(b)
    return cond


def same_known_key(left: Column, right: Column, spread: Column) -> Column:
    """Condition of a left join on a key that many left rows lack.

    Rows without a key match nothing, but a join on the key alone would send them all to one task.
    Here they are dealt out by ``spread``, any left column with many values.
    """
    return (left == right) & (F.when(left.isNull(), F.xxhash64(spread)).otherwise(0) == F.when(right.isNotNull(), 0))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (``row_number() == 1``).

    Catalyst plans this as a per-key top-1 (``WindowGroupLimit`` before the
    shuffle), so only one candidate per key and task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def greatest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    rank_cols: Sequence[Column | str],
    carry: Sequence[str],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group: the greatest ``rank_cols`` tuple (nulls lowest), with ``carry`` columns.

    The carried columns break the remaining ties in the same way (descending,
    nulls lowest), so the choice is total.  It is a top-1 window per group
    (``WindowGroupLimit``).  ``cluster_by`` (a prefix of the keys) hash-
    partitions the rows once on it, so a following window over the same
    columns (the history builders') reuses the shuffle and the sort.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in rank_cols]
    order = [f.desc_nulls_last() for f in fields] + [F.col(f"`{c}`").desc_nulls_last() for c in carry]
    source = df.repartition(*[F.col(f"`{c}`") for c in cluster_by]) if cluster_by else df
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    best = source.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
    return best.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"`{c}`") for c in carry if c not in keys])


# Control tables (dates, months, routes) are broadcast only up to this many rows.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; above ``limit`` it is shuffle-joined."""
    return F.broadcast(df) if df.count() <= limit else df


def distinct_union(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, rows equal in every column (nulls equal) kept once."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def expect_or_drop(df: DataFrame, rules: dict[str, Column], name: str = "expectations") -> tuple[DataFrame, Observation]:
    """Keep the rows passing every named rule; the observation counts, per rule, the rows failing it.

    The counts are gathered while the rows flow through the job (no extra
    pass); read them from the observation after the first action.
    """
    obs = Observation(name)
    passed = {rule: F.coalesce(cond, F.lit(False)) for rule, cond in rules.items()}
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[F.count_if(~c).alias(rule) for rule, c in passed.items()])
    keep = F.lit(True)
    for c in passed.values():
        keep = keep & c
    return observed.where(keep), obs
