"""Application-log and request-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import traces
from switchyard.sources import app_logs, request_logs
from switchyard.sources.tables import load

# Cutoffs of the two log searches.
SINCE_CUTOFF = "2026-11-20 12:00:00"
SEARCH_CUTOFF = "2026-11-15 00:00:00"
# Lines returned by a tail.
TAIL_LINES = 200
# Retention budget per (host, directory) and number of error logs kept.
RETENTION_MAX_BYTES = 2_000_000
RETENTION_MAX_ERROR_FILES = 10
# Request logs are looked up for the ids in the first lines of each app log.
LOOKUP_LINES = 100


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "app_log_lines")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "request_log_files")


def read_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_logs.read_app_logs(_lines(spark, tables_dir))


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_logs.access_log(_lines(spark, tables_dir))


def logs_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_logs.logs_since(_lines(spark, tables_dir), SINCE_CUTOFF)


def search_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_logs.search_app_logs(_lines(spark, tables_dir), SEARCH_CUTOFF)


def tail_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_logs.tail_logs(_lines(spark, tables_dir), TAIL_LINES)


def read_request_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.read_request_logs(_files(spark, tables_dir)).select(
        "path", "request_id", "ts", "url", "method", "downstream_transport", "upstream_transport",
        "headers", "body", "status", "response", "sections",
    )


def upstream_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.upstream_attempts(_files(spark, tables_dir))


def websocket_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.websocket_events(_files(spark, tables_dir))


def sse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.sse_events(_files(spark, tables_dir))


def redact_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.redact_exchanges(_files(spark, tables_dir))


def archive_request_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the redacted exchanges table (masked headers and URL, every section kept)
    and return its summary columns."""
    from switchyard.session import materialize

    archive = materialize(request_logs.archive_exchanges(_files(spark, tables_dir)), "exchange-archive")
    return archive.select(
        "host", "path", "request_id", "ts", "url", "method", "status", "section_count", "secrets_masked", "is_error"
    )


def find_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request logs of the requests that the first lines of each app log name."""
    parsed = app_logs.parse_lines(_lines(spark, tables_dir).filter(F.col("line_no") < LOOKUP_LINES))
    ids = parsed.filter(F.col("request_id").isNotNull()).select("request_id")
    return request_logs.find_exchanges(_files(spark, tables_dir), ids)


def retention_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.retention_plan(_files(spark, tables_dir), RETENTION_MAX_BYTES, RETENTION_MAX_ERROR_FILES)


def list_error_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.list_error_logs(_files(spark, tables_dir))


def quota_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_logs.quota_report(_files(spark, tables_dir))


def usage_from_request_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token usage per upstream attempt recovered from captured responses.

    Streamed bodies are cut into events and reduced by the stream rules (one
    final usage, never a sum); whole JSON bodies are read at the usage
    location of their format.
    """
    from switchyard.operators import streams
    from switchyard.session import materialize

    files = _files(spark, tables_dir)
    # The files are parsed once; both the stream and the whole-body paths read the sections.
    exchanges = materialize(request_logs.read_request_logs(files).select("path", "sections"), "exchanges")
    events = request_logs.sse_events(files, exchanges)
    first = events.groupBy("path", "attempt").agg(F.min_by("data", "seq").alias("_d0"), F.max("seq").alias("_n"))
    fmt = (
        F.when(F.col("_d0").contains('"message_start"'), F.lit("claude"))
        .when(F.col("_d0").contains('"response.'), F.lit("openai-response"))
        .when(F.col("_d0").contains('"candidates"'), F.lit("gemini"))
        .otherwise(F.lit("openai"))
    )
    chunks = events.join(first.select("path", "attempt", fmt.alias("format")), ["path", "attempt"]).select(
        F.col("path").alias("request_id"),
        F.concat(F.col("path"), F.lit("#"), F.col("attempt").cast("string")).alias("attempt_id"),
        "seq",
        F.lit(None).cast("timestamp").alias("ts"),
        "format",
        "event",
        "data",
    )
    streamed = streams.final_stream_usage(chunks).select(
        F.regexp_extract("attempt_id", r"^(.*)#\d+$", 1).alias("path"),
        F.regexp_extract("attempt_id", r"#(\d+)$", 1).cast("int").alias("n"),
        F.lit(True).alias("streamed"),
        "format", "input_tokens", "output_tokens", "reasoning_tokens", "cached_tokens",
    )
    attempts = request_logs.upstream_attempts(files, exchanges)
    body = F.try_parse_json(F.col("response_body"))

    def first_long(*paths: str):
        return F.coalesce(*[F.try_variant_get(body, p, "long") for p in paths], F.lit(0))

    whole = attempts.filter(body.isNotNull()).select(
        "path",
        "n",
        F.lit(False).alias("streamed"),
        F.when(F.try_variant_get(body, "$.usageMetadata", "variant").isNotNull(), "gemini")
        .when(F.try_variant_get(body, "$.usage.prompt_tokens", "long").isNotNull(), "openai")
        .when(F.try_variant_get(body, "$.usage.input_tokens", "long").isNotNull() & (F.try_variant_get(body, "$.type", "string") == "message"), "claude")
        .when(F.try_variant_get(body, "$.usage", "variant").isNotNull(), "openai-response")
        .alias("format"),
        first_long("$.usage.prompt_tokens", "$.usage.input_tokens", "$.usageMetadata.promptTokenCount").alias("input_tokens"),
        first_long("$.usage.completion_tokens", "$.usage.output_tokens", "$.usageMetadata.candidatesTokenCount").alias("output_tokens"),
        first_long("$.usage.completion_tokens_details.reasoning_tokens", "$.usage.output_tokens_details.reasoning_tokens", "$.usageMetadata.thoughtsTokenCount").alias("reasoning_tokens"),
        first_long("$.usage.prompt_tokens_details.cached_tokens", "$.usage.input_tokens_details.cached_tokens", "$.usage.cache_read_input_tokens", "$.usageMetadata.cachedContentTokenCount").alias("cached_tokens"),
    ).filter(F.col("format").isNotNull())
    return streamed.unionByName(whole)


def trace_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered timeline per request id over all that was recorded about it."""
    tables = ("api_requests", "usage_feed", "stream_chunks", "app_log_lines", "request_log_files")
    return traces.request_traces(*(load(spark, tables_dir, t) for t in tables))
