"""Loading the gateway's recorded tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.session import tune

TABLES = (
    "usage_feed",
    "feed_lines",
    "api_requests",
    "stream_chunks",
    "attempt_results",
    "failure_events",
    "gateway_accounts",
    "model_catalog",
    "model_states",
    "state_writes",
    "app_log_lines",
    "request_log_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one recorded table; the scan keeps pushdown and column pruning."""
    tune(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a recorded table as a stream of its files, with the table's fixed schema.

    The path is given as a one-name glob so a table stored as a single file or
    as a folder of files is read alike; new files are picked up as they land.
    """
    tune(spark)
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
