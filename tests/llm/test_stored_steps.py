"""Tables stored between the steps of a corpus job."""

import time

from pyspark.sql import functions as F

from tagflow.llm.common import RELEASE_SHUFFLES, stage_table


def shuffle_files(spark):
    """Shuffle files on this machine's disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    earlier, setting = shuffle_files(spark), spark.conf.get(RELEASE_SHUFFLES, None)
    table = stage_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    ends = time.time() + 10
    while shuffle_files(spark) - earlier and time.time() < ends:
        time.sleep(0.2)
    assert not shuffle_files(spark) - earlier
    assert spark.conf.get(RELEASE_SHUFFLES, None) == setting
    assert {r.k: r["count"] for r in table.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
