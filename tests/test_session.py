"""Session helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

from pyspark.sql import functions as F

from subscriber_analytics.session import checkpoint_dir, reliable_checkpoint


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()


def test_lineage_cut_keeps_rows_and_reads_files(spark):
    df = spark.range(1000).withColumn("sq", F.col("id") * F.col("id"))
    cut = reliable_checkpoint(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    assert "FileScan parquet" in cut._jdf.queryExecution().executedPlan().toString()
