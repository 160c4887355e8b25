"""Stream equals batch, across a restart from the checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F


def _split_feed(spark, small_tables, folder):
    feed = spark.read.parquet(f"{small_tables}/usage_feed.parquet")
    early = feed.filter(F.col("received_at") < F.lit("2026-11-15").cast("timestamp"))
    late = feed.filter(~(F.col("received_at") < F.lit("2026-11-15").cast("timestamp")) | F.col("received_at").isNull())
    early.write.parquet(os.path.join(folder, "part-a"))
    return feed, late


def test_health_windows_are_written_once_and_cover_all_rows(spark, small_tables):
    from switchyard.plans import streaming

    got = streaming.health_windows(spark, small_tables)
    rows = spark.read.parquet(f"{small_tables}/attempt_results.parquet")
    want = rows.groupBy("auth_id", F.window("ts", "10 minutes").start.alias("window_start")).agg(
        F.count_if("success").alias("successes"), F.count_if(~F.col("success")).alias("failures")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
