"""The shared folder and spreading of rows."""

from letterpress.operators.partitioning import spread
from letterpress.session import fresh_path, shared_dir


def test_fresh_paths_live_in_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(base + "/x-") and b.startswith(base + "/x-")


def test_rows_are_spread_only_on_request_and_without_a_job(spark):
    summed = spark.range(100, numPartitions=1).groupBy("id").count()
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    assert spread(summed) is summed
    four = spread(summed, 4)
    assert len(tracker.getJobIdsForGroup()) == before
    assert four.rdd.getNumPartitions() == 4
    assert four.count() == 100
