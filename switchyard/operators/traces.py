"""One timeline per request over everything that was recorded about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.text import blank
from switchyard.functions.timefmt import parse_rfc3339

# Application logs and log file names carry only the first characters of a request id.
SHORT_ID = 8
LOG_LINE = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?)\] \[([^\]]{8})\] "


def request_traces(requests: DataFrame, usage: DataFrame, chunks: DataFrame, log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Events of every request in order: request, attempts, streams, log lines and log files.

    A log line or file belongs to every request whose id starts with its short
    id.  Rows stored twice count once.  Returns request_id, ``position`` (from 0),
    ts, ``source`` and ``ref``, which names the row that the event comes from.
    """

    def events(rows: DataFrame, source: str, ts: Column, ref: Column) -> DataFrame:
        return rows.select("request_id", ts.alias("ts"), F.lit(source).alias("source"), ref.alias("ref"))

    sent = _distinct(requests)
    tried = _distinct(usage)
    known = sent.select("request_id").union(tried.select("request_id")).filter(~blank(F.col("request_id"))).distinct()
    streams = chunks.groupBy("request_id", "attempt_id").agg(F.min("ts").alias("ts"))
    own = events(sent, "request", F.col("ts"), F.col("request_id"))
    own = own.union(events(tried, "attempt", F.coalesce(parse_rfc3339(F.col("timestamp")), "received_at"), F.col("attempt_id")))
    own = own.union(events(streams, "stream", F.col("ts"), F.col("attempt_id"))).join(known, "request_id", "left_semi")

    lines = _distinct(log_lines).select(
        F.regexp_extract("text", LOG_LINE, 2).alias("short"),
        F.regexp_extract("text", LOG_LINE, 1).try_cast("timestamp").alias("ts"),
        F.lit("log").alias("source"),
        F.concat_ws(":", "host", "file", F.col("line_no").cast("string")).alias("ref"),
    )
    files = _distinct(log_files).select(
        F.regexp_extract("path", r"-(.{8})\.log$", 1).alias("short"), F.col("modified_at").alias("ts"), F.lit("file").alias("source"), F.concat_ws(":", "host", "path").alias("ref")
    )
    short = known.select("request_id", F.substring("request_id", 1, SHORT_ID).alias("short"))
    logged = lines.union(files).filter("short <> '' AND ts IS NOT NULL").join(short, "short").select("request_id", "ts", "source", "ref")
    order = Window.partitionBy("request_id").orderBy("ts", "source", "ref")
    return own.union(logged).select("request_id", (F.row_number().over(order) - 1).cast("long").alias("position"), "ts", "source", "ref")


def _distinct(rows: DataFrame) -> DataFrame:
    """Rows without exact repeats; maps are compared by their sorted entries."""
    maps = [name for name, kind in rows.dtypes if kind.startswith("map")]
    return rows.withColumns({m: F.to_json(F.array_sort(F.map_entries(m))) for m in maps}).distinct()
