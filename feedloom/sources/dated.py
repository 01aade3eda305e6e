"""Dated snapshot tables: one replaceable slice per ``as_of_date``.

A table is Parquet partitioned by ``as_of_date`` and read with its declared
schema.  Replacing a date stages the new slice (a reliable checkpoint), then
overwrites only that partition directory; other dates are untouched, and an
empty slice leaves the date empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.sources.stores import path_exists

DATE_COLUMN = "as_of_date"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name and cast them to the declared types; absent columns become typed nulls."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty dated table with its declared schema."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.partitionBy(DATE_COLUMN).parquet(path)


def read_dated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def replace_slice(df: DataFrame, path: str, schema: StructType, as_of: dt.date) -> int:
    """Replace the ``as_of`` slice of the table at ``path`` with ``df``; returns the rows written."""
    spark = df.sparkSession
    create_if_absent(spark, path, schema)
    staged = conform(df, schema).where(F.col(DATE_COLUMN) == F.lit(as_of)).drop(DATE_COLUMN).checkpoint(eager=True)
    rows = staged.count()
    staged.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{DATE_COLUMN}={as_of.isoformat()}")
    return rows
