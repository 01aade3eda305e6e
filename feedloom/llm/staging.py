"""Intermediate results in the folder that the session shares."""

from pyspark.sql import DataFrame

from feedloom.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again."""
    folder = job_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
