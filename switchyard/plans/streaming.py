"""Streaming jobs run to completion over the recorded tables.

Each job reads a table as a stream with a checkpoint under the cluster's
shared folder, processes everything available, and returns what a reader of
the output table sees.  Run again on the same checkpoint, it adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.usage import with_requested_at
from switchyard.session import scratch_path
from switchyard.sources.tables import load, stream
from switchyard.streaming import jobs
from switchyard.streaming.sinks import batch_writer, run_to_end


def maintain_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "daily-stats")
    run_to_end(jobs.maintain_daily_stats(stream(spark, tables_dir, "usage_feed"), f"{out}/table", f"{out}/checkpoint"))
    return jobs.read_daily_stats(spark, f"{out}/table")


def running_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "running-usage")
    run_to_end(jobs.running_usage(stream(spark, tables_dir, "usage_feed"), f"{out}/table", f"{out}/checkpoint"))
    return jobs.read_running_usage(spark, f"{out}/table")


def health_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "health-windows")
    query = jobs.health_windows(stream(spark, tables_dir, "attempt_results"), f"{out}/table", f"{out}/checkpoint")
    run_to_end(query)
    still_open = jobs.open_health_windows(load(spark, tables_dir, "attempt_results"), query)
    return jobs.read_health_windows(spark, f"{out}/table").unionByName(still_open)


def follow_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "app-log-follow")
    run_to_end(jobs.follow_app_logs(stream(spark, tables_dir, "app_log_lines"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def first_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "first-outcome")
    q1, q2 = jobs.first_outcome(stream(spark, tables_dir, "usage_feed"), f"{out}/primary", f"{out}/tools", f"{out}/checkpoint")
    run_to_end(q1)
    run_to_end(q2)
    return jobs.read_first_outcome(spark, f"{out}/primary", f"{out}/tools")


def fan_out_usage_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the usage stream to two sinks (a per-model daily count and a raw
    archive) and report how many records each received."""
    out = scratch_path(spark, "fan-out")

    def per_model(batch: DataFrame) -> DataFrame:
        return with_requested_at(batch).groupBy(F.to_date("requested_at").alias("day"), "model").count()

    sinks = {
        "per_model_daily": batch_writer(f"{out}/per_model_daily", per_model),
        "archive": batch_writer(f"{out}/archive", lambda b: b.select("attempt_id", "request_id", "model", "received_at")),
    }
    status = jobs.wait_all(jobs.fan_out(stream(spark, tables_dir, "usage_feed"), sinks, f"{out}/checkpoint"))
    delivered = (
        spark.read.parquet(f"{out}/per_model_daily").agg(F.sum("count").alias("records")).select(F.lit("per_model_daily").alias("sink"), "records")
        .unionByName(spark.read.parquet(f"{out}/archive").agg(F.count(F.lit(1)).alias("records")).select(F.lit("archive").alias("sink"), "records"))
    )
    failures = [f"{k}: {v}" for k, v in status.items() if v]
    return delivered.withColumn("error", F.lit("; ".join(failures) if failures else None).cast("string"))
