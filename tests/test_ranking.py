"""Row numbering without gathering a group equals a window row_number."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reachcast.operators.ranking import spread_row_number


def test_spread_row_number_matches_window(spark):
    rnd = random.Random(7)
    # Invented rows: one hot group holds most rows, one group key is null.
    rows = [(i, "hot" if i % 4 else rnd.choice(["a", "b", None]), rnd.randint(0, 5), rnd.random())
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, k int, v double").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()]
    got = spread_row_number(df, ["g"], order).select("id", "rank")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_spread_row_number_across_partitions(spark):
    rnd = random.Random(11)
    # Invented rows: a hot group large enough to span every sorted partition.
    rows = [(i, "hot" if i % 5 else rnd.choice(["a", None]), rnd.randint(0, 3), rnd.random())
            for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, g string, k int, v double").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spread = df.orderBy(F.col("g").asc_nulls_last(), *order).select(
            "g", F.spark_partition_id().alias("p"))
        assert spread.filter(F.col("g") == "hot").select("p").distinct().count() > 1
        got = spread_row_number(df, ["g"], order).select("id", "rank")
        want = df.select("id", F.row_number().over(
            Window.partitionBy("g").orderBy(*order)).alias("rank"))
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    finally:
        spark.conf.set(key, before)


def test_sort_report_places_missing_keys(spark):
    from reachcast.operators.ordering import sort_report
    # Invented keys with a missing value in each column.
    df = spark.createDataFrame([("FY23", "B"), (None, "A"), ("FY22", None), ("FY22", "A")],
                               "period string, country string")
    first = [tuple(r) for r in sort_report(df, ["period", "country"]).collect()]
    last = [tuple(r) for r in sort_report(df, ["period", "country"], nulls_first=False).collect()]
    assert first == [(None, "A"), ("FY22", None), ("FY22", "A"), ("FY23", "B")]
    assert last == [("FY22", "A"), ("FY22", None), ("FY23", "B"), (None, "A")]
