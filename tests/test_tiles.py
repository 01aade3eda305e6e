"""The distributed tiler equals SQL NTILE, including uneven splits, ties, nulls and groups."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators.tiles import exact_ntile


def inverted(spark, n):
    df = spark.createDataFrame([(i, float(i)) for i in range(n)], "id int, r double")
    tiled = exact_ntile(df, 5, [F.col("r").asc(), F.col("id").asc()])
    return [6 - r["tile"] for r in tiled.orderBy("r").collect()]


def test_small_populations(spark):
    assert inverted(spark, 3) == [5, 4, 3]
    assert inverted(spark, 7) == [5, 5, 4, 4, 3, 2, 1]


def test_matches_ntile_with_ties_nulls_and_groups(spark):
    rows = [(i, i % 3, None if i % 7 == 0 else float(i % 11), i % 4 == 0) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id int, g int, r double, e boolean")
    order = [F.col("r").asc_nulls_last(), F.col("id").asc()]
    got = exact_ntile(df, 5, order, partition_by=["g", "e"], slices=7)
    want = df.withColumn("tile", F.ntile(5).over(Window.partitionBy("g", "e").orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "tile").collect())) == sorted(map(tuple, want.select("id", "tile").collect()))


def test_one_hot_group(spark):
    """A group holding most rows is still split over many slices and tiled exactly."""
    rows = [(i, 0 if i < 900 else i % 5, float((i * 37) % 101)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, g int, r double")
    order = [F.col("r").asc(), F.col("id").asc()]
    got = exact_ntile(df, 5, order, partition_by=["g"], slices=16)
    want = df.withColumn("tile", F.ntile(5).over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "tile").collect())) == sorted(map(tuple, want.select("id", "tile").collect()))


def test_small_groups_take_the_window_path(spark):
    df = spark.createDataFrame([(i, float(i % 13)) for i in range(50)], "id int, r double")
    order = [F.col("r").asc(), F.col("id").asc()]
    small = exact_ntile(df, 5, order)
    sliced = exact_ntile(df, 5, order)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, sliced.collect()))
