"""Remove passages of three or more lines that already stand earlier in the corpus.

Every three consecutive lines form a window, so windows overlap.  A window whose lines
stand earlier as well (a smaller id, or further up in the same text) is a repeat, and the
lines that repeats cover, merged, are removed.  Lines without a word are passed over when
windows are formed; they go only when they lie inside a removed passage.

Defined cases: a null or empty text, or one of fewer than three lines with words, stays as
it is.  Rows that share an id (or have none) are told apart by their texts; equal rows
count as one and share the outcome.  The first of equal passages always stays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table


def _windows(lines: Column) -> Column:
    """First line, last line and 128-bit hash of each three consecutive lines that have a word."""
    worded = F.filter(
        F.transform(lines, lambda line, i: F.struct(i.alias("i"), line.alias("line"))),
        lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"),
    )
    return F.transform(
        F.arrays_zip(
            worded.alias("a"),
            F.slice(worded, 2, F.greatest(F.size(worded), F.lit(1))).alias("b"),
            F.slice(worded, 3, F.greatest(F.size(worded), F.lit(1))).alias("c"),
        ),
        lambda x: F.struct(
            x["a"]["i"].alias("first"),
            x["c"]["i"].alias("last"),
            F.xxhash64(x["a"]["line"], x["b"]["line"], x["c"]["line"]).alias("h1"),
            F.xxhash64(x["c"]["line"], x["a"]["line"], x["b"]["line"], F.lit(1)).alias("h2"),
        ),
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text_col``; all other columns as they were.

    Adds ``n_lines_removed``.  Only window hashes are shuffled to find repeats; a hash that a
    large part of all windows share is first reduced to its earliest place inside each task.
    """
    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")]
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    found = (
        docs.select(*key, F.explode(_windows(lines)).alias("w"))
        .select("id", "version", "w.*")
        .where("last is not null")
    )
    earliest = (
        found.groupBy("h1", "h2")
        .agg(F.min(F.struct("id", "version", "first")).alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    covered = (
        found.join(earliest, ["h1", "h2"])
        .where(~F.struct("id", "version", "first").eqNullSafe(F.col("kept")))
        .groupBy("id", "version")
        .agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("covered"))
        .select(F.col("id").alias("__id"), F.col("version").alias("__version"), "covered")
    )
    joined = docs.join(
        covered, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__version")), "left"
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    text = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *[F.when(F.col("covered").isNull(), F.col(c)).otherwise(text).alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_lines_removed"],
        F.coalesce(F.size(F.array_distinct("covered")), F.lit(0)).alias("n_lines_removed"),
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its text after repeated passages are removed, and how many lines went."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
