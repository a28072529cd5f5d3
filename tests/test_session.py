"""Settings that jobs rely on."""

from pyspark.sql import functions as F

from savant.session import apply_recommended_conf


def test_tasks_get_a_bounded_share_of_shuffled_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    apply_recommended_conf(session)
    rows = session.range(8_000_000).select(F.xxhash64("id").alias("id")).repartition("id")  # some 70 MB
    assert rows.rdd.getNumPartitions() > 6


def test_a_session_keeps_its_own_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32m")
    apply_recommended_conf(session)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"
