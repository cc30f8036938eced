"""What a refresh leaves on the disks while it runs."""

import glob
import re

from pyspark.sql import functions as F

from reachcast import jobs
from reachcast.plans import results as RS
from reachcast.plans.reach import ReachInputs
from reachcast.session import shuffles_removed
from reachcast.sources.tables import read_table

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_files(spark) -> set[str]:
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    folders = env.blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*")}


def test_shuffled_rows_are_removed_with_their_query(spark, scratch):
    before, setting = _shuffle_files(spark), spark.conf.get(SETTING, None)
    with shuffles_removed(spark):
        spark.range(1000).groupBy(F.col("id") % 7).count().write.parquet(f"{scratch}/counts")
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(SETTING, None) == setting


def test_refresh_removes_shuffled_rows(spark, odd_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.A.Refresh, "publish", lambda *_: seen.append(spark.conf.get(SETTING, None)))
    jobs._publish_both(spark, odd_dir, jobs.lasting_refresh(spark, "unused"), jobs.PUBLISH_TIME)
    assert seen == ["true"]


def test_reported_rows_do_not_travel_for_their_ids(spark, odd_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        rows = RS.indicator_results(ReachInputs.read(spark, odd_dir), read_table(spark, odd_dir, "dim_project"),
                                    read_table(spark, odd_dir, "dim_program"), jobs.PUBLISH_TIME)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" in plan and not re.search(r"hashpartitioning\([^)]*_code", plan)
