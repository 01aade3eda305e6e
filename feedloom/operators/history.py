"""Type-2 history (validity intervals) from change logs and from full snapshots.

Both builders are single declarative plans: no loop over dates or keys.

Change log (``versions_from_changes``): one row per key and sequence value is
chosen by a top-1 window that Spark splits into a map-side partial top-1
before the shuffle on (key, sequence) and a final one after it, so a key
holding a large share of the rows is cut to one row per sequence value inside
each task.  A window per key then sees at most one row per key and sequence
value; it keeps the rows that change something and links each kept row to the
next one.  Deletes end a version and
are dropped afterwards, so a re-insert leaves a gap.

Snapshots (``versions_from_snapshots``): every snapshot date gets an index;
a version starts where the key was absent from the previous snapshot or its
payload changed (gaps and islands), and ends at the snapshot after its last
consecutive appearance.  The date index is tiny (one row per snapshot) and is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import is_delete_action
from feedloom.operators.rows import broadcast_if_small, greatest_per_group, null_safe_equal

START = "__START_AT"
END = "__END_AT"
# Dates are one per snapshot; the index is broadcast below this many rows.
DATE_INDEX_BROADCAST_LIMIT = 1_000_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    return df.where(cond)


def choose_change_rows(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    payload: Sequence[str],
    action: str | None = "action",
    load_time: str = "load_dts",
    source_file: str = "_source_file",
) -> DataFrame:
    """Clean a change log and keep one row per key and sequence value.

    Rows with a null key part or null sequence are dropped.  Among rows of one
    key and sequence the newest ``load_time`` wins, then the greatest
    ``source_file``, then a delete before an upsert, then the greatest payload
    compared column by column as text with nulls lowest.  Output: keys,
    sequence, ``__delete`` and the payload.
    """
    cleaned = drop_null_keys(df, [*keys, sequence])
    delete = is_delete_action(_q(action)) if action and action in df.columns else F.lit(False)
    cleaned = cleaned.withColumn("__delete", delete)
    # Payload columns follow the ranking fields inside the packed struct, so
    # they break the remaining ties without being carried twice.
    rank = [_q(load_time), _q(source_file), F.col("__delete")]
    return greatest_per_group(cleaned, [*keys, sequence], rank, ["__delete", *payload])


def versions_from_changes(chosen: DataFrame, keys: Sequence[str], sequence: str, payload: Sequence[str]) -> DataFrame:
    """History rows (keys, payload, ``__START_AT``, ``__END_AT``) from chosen change rows.

    In sequence order a row is kept when it is the key's first, its delete
    flag differs from the previous row's, or it is an upsert whose payload
    differs (nulls equal).  Each kept row is valid until the next kept row's
    sequence value; deletes are dropped at the end.
    """
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(_q(sequence))
    prev_delete = F.lag("__delete").over(w)
    same_payload = null_safe_equal([_q(p) for p in payload], [F.lag(_q(p)).over(w) for p in payload])
    keep = prev_delete.isNull() | (F.col("__delete") != prev_delete) | (~F.col("__delete") & ~same_payload)
    kept = chosen.withColumn("__keep", keep).where("__keep")
    linked = kept.withColumn(END, F.lead(_q(sequence)).over(w))
    return linked.where(~F.col("__delete")).select(
        *[_q(k) for k in keys], *[_q(p) for p in payload], _q(sequence).alias(START), F.col(END)
    )


def history_from_changes(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    payload: Sequence[str],
    action: str | None = "action",
    load_time: str = "load_dts",
    source_file: str = "_source_file",
) -> DataFrame:
    chosen = choose_change_rows(df, keys, sequence, payload, action, load_time, source_file)
    return versions_from_changes(chosen, keys, sequence, payload)


def latest_state(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    payload: Sequence[str],
    delete: Column | None = None,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Type-1 replica: the latest row per key by ``sequence`` (then ``tie_breakers``, then a
    delete before an upsert, then the greatest payload); keys whose latest row is a delete
    are hidden.  Output: keys, payload and ``sequence``."""
    rows = drop_null_keys(df, [*keys, sequence]).withColumn("__delete", delete if delete is not None else F.lit(False))
    best = greatest_per_group(rows, keys, [_q(sequence), *tie_breakers, F.col("__delete")], ["__delete", *payload, sequence])
    return best.where(~F.col("__delete")).select(*[_q(k) for k in keys], *[_q(p) for p in payload], _q(sequence))


def snapshot_dates(df: DataFrame, version: str) -> DataFrame:
    """Distinct non-null snapshot dates, counted before any key is dropped."""
    return df.select(_q(version).alias("__date")).where("__date IS NOT NULL").distinct()


def date_index(dates: DataFrame, first_index: int = 1) -> DataFrame:
    """Number snapshot dates in order: ``__i`` and the following date ``__next``."""
    w = Window.orderBy("__date")
    return dates.select(
        "__date",
        (F.row_number().over(w) + (first_index - 1)).alias("__i"),
        F.lead("__date").over(w).alias("__next"),
    )


def prepare_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    payload: Sequence[str],
    load_time: str = "load_dts",
    source_file: str = "_source_file",
) -> DataFrame:
    """One row per key and snapshot date: null keys dropped, newest load, then greatest file and payload."""
    rows = drop_null_keys(df, [*keys, version])
    rank = [_q(load_time), _q(source_file)]
    return greatest_per_group(rows, [*keys, version], rank, list(payload)).withColumnRenamed(version, "__date")


def versions_from_snapshots(
    prepared: DataFrame,
    index: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    seed: DataFrame | None = None,
) -> DataFrame:
    """Replay prepared snapshots (``__date`` per row) in date order as type-2 history.

    ``index`` numbers every snapshot date (``date_index``).  ``seed`` holds the
    open rows of an earlier replay (keys, payload, ``__START_AT``) and stands
    for the snapshot at index 0, so a resumed replay continues their versions.
    """
    idx = broadcast_if_small(index, DATE_INDEX_BROADCAST_LIMIT)
    rows = prepared.join(idx.select("__date", "__i"), "__date").select(
        *[_q(k) for k in keys], *[_q(p) for p in payload], "__i", F.col("__date").alias("__start")
    )
    if seed is not None:
        rows = rows.unionByName(
            seed.select(*[_q(k) for k in keys], *[_q(p) for p in payload], F.lit(0).alias("__i"), F.col(START).alias("__start"))
        )
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy("__i")
    prev_i = F.lag("__i").over(w)
    same_payload = null_safe_equal([_q(p) for p in payload], [F.lag(_q(p)).over(w) for p in payload])
    starts = prev_i.isNull() | (prev_i != F.col("__i") - 1) | ~same_payload
    islands = rows.withColumn("__new", starts.cast("int")).withColumn(
        "__grp", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = islands.groupBy(*[_q(k) for k in keys], "__grp").agg(
        F.min_by(F.struct(*[_q(p) for p in payload], F.col("__start")), F.col("__i")).alias("__first"),
        F.max("__i").alias("__last"),
    )
    ends = idx.select(F.col("__i").alias("__last"), F.col("__next").alias(END))
    return versions.join(ends, "__last", "left").select(
        *[_q(k) for k in keys],
        *[F.col(f"__first.`{p}`").alias(p) for p in payload],
        F.col("__first.__start").alias(START),
        F.col(END),
    )


def history_from_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    payload: Sequence[str],
    load_time: str = "load_dts",
    source_file: str = "_source_file",
) -> DataFrame:
    index = date_index(snapshot_dates(df, version))
    prepared = prepare_snapshots(df, keys, version, payload, load_time, source_file)
    return versions_from_snapshots(prepared, index, keys, payload)


def as_of(history: DataFrame, day: Column) -> DataFrame:
    """Rows valid on ``day``: started on or before it and not ended by it."""
    return history.where((F.col(START) <= day) & (F.col(END).isNull() | (F.col(END) > day)))


def consecutive_versions(history: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Pairs of versions of one key where the first ends exactly where the second starts.

    Output: keys, ``__START_AT`` of the second, and ``prev_<c>`` / ``<c>`` for ``columns``.
    """
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(F.col(START))
    with_prev = history.select(
        *[_q(k) for k in keys],
        F.col(START),
        F.lag(END).over(w).alias("__prev_end"),
        *[F.lag(_q(c)).over(w).alias(f"prev_{c}") for c in columns],
        *[_q(c) for c in columns],
    )
    return with_prev.where(F.col("__prev_end") == F.col(START)).drop("__prev_end")
