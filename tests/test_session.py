"""What ``prepare`` promises to every job."""

from pyspark.sql import functions as F

from ticketlake.session import prepare


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    """Memory of a scan task depends on its piece of a file, so no piece may be large."""
    spark.range(3_000_000).select(F.rand(1)).coalesce(1).write.parquet(f"{scratch}/rows")  # 24 MB
    prepare(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the table were large for the cluster
    try:
        assert spark.read.parquet(f"{scratch}/rows").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
