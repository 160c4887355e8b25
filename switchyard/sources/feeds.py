"""Raw usage-queue lines and failure events: fixed-schema reads with a rejects table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import trim_ws, whole_json
from switchyard.functions.timefmt import parse_rfc3339
from switchyard.functions.usage import failed_flag

CONTROL_KEYS = ("refresh", "support_refresh")


def _str(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Adds the parsed payload ``v``, ``control`` and a reject ``reason`` (null when accepted)."""
    v = whole_json(F.col("payload"))
    staged = lines.withColumn("v", v)
    v = F.col("v")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    control = is_obj & (
        F.coalesce(F.try_variant_get(v, "$.refresh", "boolean"), F.lit(False))
        | F.coalesce(F.try_variant_get(v, "$.support_refresh", "boolean"), F.lit(False))
    ) & _str(v, "$.timestamp").isNull()
    ts = parse_rfc3339(_str(v, "$.timestamp"))
    latency_kind = _kind(v, "$.latency_ms")
    bad_latency = latency_kind.isNotNull() & ~latency_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "NULL")
    reason = (
        F.when(~is_obj, F.lit("not_json"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(bad_latency, F.lit("bad_latency"))
    )
    return staged.select("*", control.alias("control"), F.when(~control, reason).alias("reason"), ts.alias("requested_at"))


def _name_or_unknown(v: Column, path: str) -> Column:
    t = trim_ws(_str(v, path))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def accepted_usage(classified: DataFrame) -> DataFrame:
    """Normalised usage facts of the accepted lines."""
    v = F.col("v")
    status = F.try_variant_get(v, "$.fail.status_code", "int")
    failed = failed_flag(F.try_variant_get(v, "$.failed", "boolean"), status)

    def tok(name: str) -> Column:
        return F.coalesce(F.try_variant_get(v, f"$.tokens.{name}", "long"), F.lit(0))

    return classified.filter(~F.col("control") & F.col("reason").isNull()).select(
        "line_no",
        "requested_at",
        _str(v, "$.request_id").alias("request_id"),
        _name_or_unknown(v, "$.provider").alias("provider"),
        _name_or_unknown(v, "$.executor_type").alias("executor_type"),
        _name_or_unknown(v, "$.model").alias("model"),
        _str(v, "$.api_key").alias("api_key"),
        failed.alias("failed"),
        F.when(failed & F.coalesce(status >= 400, F.lit(False)), status).when(failed, F.lit(500)).otherwise(F.lit(200)).cast("int").alias("status_code"),
        F.try_variant_get(v, "$.latency_ms", "long").alias("latency_ms"),
        tok("input_tokens").alias("input_tokens"),
        tok("output_tokens").alias("output_tokens"),
        tok("total_tokens").alias("total_tokens"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("line_no", "received_at", "reason", "payload")


def failure_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flattened failure events and the rejects whose time does not parse."""
    ts = parse_rfc3339(F.col("timestamp"))
    staged = events.withColumn("_ts", ts)
    st = F.col("auth_status")
    model_retry = parse_rfc3339(st["model"]["next_retry_after"])
    account_retry = parse_rfc3339(st["next_retry_after"])
    good = staged.filter(F.col("_ts").isNotNull()).select(
        F.col("_ts").alias("ts"),
        "provider",
        "model",
        "auth_id",
        "status_code",
        "code",
        "retryable",
        st["status"].alias("account_status"),
        st["disabled"].alias("disabled"),
        st["unavailable"].alias("account_unavailable"),
        st["model"]["unavailable"].alias("model_unavailable"),
        st["quota"]["exceeded"].alias("quota_exceeded"),
        st["quota"]["backoff_level"].alias("backoff_level"),
        F.coalesce(model_retry, account_retry).alias("next_retry_after"),
    )
    bad = staged.filter(F.col("_ts").isNull()).drop("_ts").withColumn("reason", F.lit("bad_timestamp"))
    return good, bad
