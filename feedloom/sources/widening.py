"""History tables that accept batches with wider types or new columns.

A batch row replaces the stored row with the same key, or is added.  A batch may add columns (older
rows read null there) or carry a wider type for a column.  Where Parquet can read the stored type
as the wider one (whole numbers to longer whole numbers or doubles, floats to doubles, dates to
local timestamps) the buckets that the batch doesn't touch stay as they are and are read under the
widened schema; otherwise all rows are written once more, cast to the new type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.buckets import read_buckets, replace_buckets
from feedloom.sources.stores import read_state

_WHOLE = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
# (stored, wider) type pairs Parquet reads in place.
_READABLE = {
    ("byte", "short"), ("byte", "integer"), ("byte", "long"), ("byte", "double"),
    ("short", "integer"), ("short", "long"), ("short", "double"),
    ("integer", "long"), ("integer", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
}


def _digits(t: T.DataType) -> tuple[int, int] | None:
    """Digits before and after the point that an exact number type can hold."""
    if isinstance(t, T.DecimalType):
        return t.precision - t.scale, t.scale
    whole = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    return (whole[type(t)], 0) if type(t) in whole else None


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both values fit in.

    Longer whole numbers; decimals with room for all digits of both, or text beyond 38 digits;
    doubles once either is a float; dates into timestamps; else text.
    """
    if a == b:
        return a
    rank = {t: i for i, t in enumerate(_WHOLE)}
    ta, tb = type(a), type(b)
    if ta in rank and tb in rank:
        return a if rank[ta] >= rank[tb] else b
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    digits = [_digits(t) for t in (a, b)]
    if all(digits):
        before, after = (max(x) for x in zip(*digits))
        return T.DecimalType(before + after, after) if before + after <= 38 else T.StringType()
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    temporal = {T.DateType, T.TimestampType, T.TimestampNTZType}
    if ta in temporal and tb in temporal:
        if T.TimestampType in (ta, tb):
            return T.TimestampType()
        return T.TimestampNTZType()
    return T.StringType()


def widen(old: T.StructType, new: T.StructType) -> T.StructType:
    """Columns of ``old`` in order (types widened by ``new``), then columns only ``new`` has."""
    incoming = {f.name: f.dataType for f in new.fields}
    fields = [T.StructField(f.name, wider_type(f.dataType, incoming[f.name]) if f.name in incoming else f.dataType) for f in old.fields]
    known = {f.name for f in old.fields}
    fields += [T.StructField(f.name, f.dataType) for f in new.fields if f.name not in known]
    return T.StructType(fields)


def _as_type(column: Column, old: T.DataType, new: T.DataType) -> Column:
    """A column under a wider type; a date becomes the UTC midnight with which it begins."""
    if isinstance(old, T.DateType) and isinstance(new, T.TimestampType):
        return F.timestamp_seconds(F.unix_date(column).cast("long") * 86_400)
    return column.cast(new)


def _cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[(_as_type(F.col(f"`{f.name}`"), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


#: Buckets of a new table.
BUCKETS = 32


def merge_widening(batch: DataFrame, store: str, keys: Sequence[str], buckets: int = BUCKETS) -> T.StructType:
    """Put the rows of ``batch`` into the table at ``store`` by their ``keys``, widening its schema by name.

    Of rows with equal keys in the batch one counts.  Merging a batch again changes nothing.  Returns the new schema.
    """
    spark, keys = batch.sparkSession, list(keys)
    state = read_state(spark, f"{store}/state")
    old = T.StructType.fromJson(state["schema"]) if state else batch.schema
    buckets = state["buckets"] if state else buckets
    schema = widen(old, batch.schema)
    placed = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")
    rows = _cast_to(batch, schema).dropDuplicates(keys).withColumn("bucket", placed)
    changed = [(f.name, f.dataType.typeName(), schema[f.name].dataType.typeName()) for f in old.fields if f.dataType != schema[f.name].dataType]
    if any(name in keys or (a, b) not in _READABLE for name, a, b in changed):
        touched = range(buckets)
    else:
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]  # at most one row for each bucket
    stored = read_buckets(spark, store, touched)
    if stored is not None:
        same_key = [F.col(f"a.`{k}`").eqNullSafe(F.col(f"b.`{k}`")) for k in keys]
        kept = _cast_to(stored, schema).alias("a").join(rows.select(*keys).alias("b"), same_key, "left_anti")
        rows = rows.unionByName(kept.withColumn("bucket", placed))
    replace_buckets(rows, touched, store, buckets=buckets)
    return schema
