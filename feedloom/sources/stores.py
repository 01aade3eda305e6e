"""Parquet stores written by the jobs: published tables and small state records.

Plain Parquet has no transactions, so a job never changes the files of a table that it
serves.  New contents go to a new folder, and one appended state record then makes them the
table's contents.  A job that stops in between leaves the table as it was, and its next run
starts from there.  Folders that no record names any more stay until someone removes them.
One writer per table is assumed.
"""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet data file (at any depth)."""
    if not path_exists(spark, path):
        return False
    fs, p = _hadoop_path(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        if name.endswith(".parquet") and "/_temporary/" not in name:
            return True
    return False


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, p = _hadoop_path(spark, path)
    return [str(x.getPath().getName()) for x in fs.listStatus(p) if x.isDirectory() and not x.getPath().getName().startswith("_")]


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None, merge: bool = False) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def new_part() -> str:
    """A folder name that no earlier run has used."""
    return "p" + uuid4().hex


def publish_table(df: DataFrame, store: str) -> DataFrame:
    """Make ``df`` the contents of the table at ``store``; ``df`` may read that table."""
    part = new_part()
    df.write.parquet(f"{store}/data/{part}")
    write_state(df.sparkSession, f"{store}/state", {"part": part})
    return df.sparkSession.read.schema(df.schema).parquet(f"{store}/data/{part}")


def published_table(spark: SparkSession, store: str, schema: StructType | None = None) -> DataFrame | None:
    """The table last published at ``store``, if there is one."""
    state = read_state(spark, f"{store}/state")
    return read_parquet(spark, f"{store}/data/{state['part']}", schema) if state else None


def _records(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the state records at ``path``."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    names = [str(x.getPath().getName()) for x in fs.listStatus(p)]
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def write_state(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Append a small state record; the newest one counts.

    A record is a JSON file of its own, which gets its name when it is complete.
    """
    number = max(_records(spark, path), default=0) + 1
    fs, draft = _hadoop_path(spark, f"{path}/draft-{uuid4().hex}")
    stream = fs.create(draft)
    stream.write(json.dumps(record, default=str).encode())
    stream.close()
    _, final = _hadoop_path(spark, f"{path}/{number:012d}.json")
    if not fs.rename(draft, final):
        raise OSError(f"state record {final} can't be written")


def read_state(spark: SparkSession, path: str) -> dict[str, Any] | None:
    numbers = _records(spark, path)
    if not numbers:
        return None
    fs, newest = _hadoop_path(spark, f"{path}/{numbers[-1]:012d}.json")
    stream = fs.open(newest)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def append_part(df: DataFrame, store: str) -> None:
    """Add the rows of ``df`` to the table at ``store``, all or none."""
    spark, part = df.sparkSession, new_part()
    df.write.parquet(f"{store}/data/{part}")
    parts = (read_state(spark, f"{store}/state") or {"parts": []})["parts"]
    write_state(spark, f"{store}/state", {"parts": [*parts, part], "schema": df.schema.jsonValue()})


def appended_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """The rows added by ``append_part``, if there are any."""
    state = read_state(spark, f"{store}/state")
    if state is None:
        return None
    return spark.read.schema(StructType.fromJson(state["schema"])).parquet(*[f"{store}/data/{part}" for part in state["parts"]])
