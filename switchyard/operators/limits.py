"""What accounts served before they ran into their quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.text import blank
from switchyard.functions.timefmt import parse_rfc3339
from switchyard.functions.usage import report_tokens, with_requested_at
from switchyard.operators.conversations import row_key
from switchyard.session import materialize

# Hours before a hit that usage is counted over.
SPANS = {"5h": 5, "7d": 168}


def quota_hits(events: DataFrame) -> DataFrame:
    """Times at which an account went over its quota while no earlier report of that still held.

    Reports of one account and time are one event, which holds until the latest
    recovery time among them.
    """
    over = events.filter(F.col("auth_status.quota.exceeded") & ~blank(F.col("auth_index")))
    times = over.select("auth_index", parse_rfc3339(F.col("timestamp")).alias("hit_at"), parse_rfc3339(F.col("auth_status.quota.next_recover_at")).alias("recover_at"))
    known = times.filter("hit_at is not null").groupBy("auth_index", "hit_at").agg(F.max("recover_at").alias("recover_at"))
    earlier = Window.partitionBy("auth_index").orderBy("hit_at").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.max("recover_at").over(earlier) > F.col("hit_at"), F.lit(False))
    return known.withColumn("held", held).filter("not held").drop("held")


def usage_before_limit(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Requests and tokens of each account in the five hours and seven days up to each quota hit.

    Whole hours are read from hourly sums; single records are only looked at
    in the first and last hour of a span.  Exact repeats of a record count once.
    """
    hits = materialize(quota_hits(events), "quota-hits")
    rows = with_requested_at(usage.withColumn("row_key", row_key(usage)).filter(~blank(F.col("auth_index"))))
    rows = rows.dropDuplicates(["auth_index", "attempt_id", "row_key"]).select("auth_index", "requested_at", report_tokens().alias("tokens"))
    rows = materialize(rows.withColumn("hour", F.date_trunc("hour", "requested_at")), "account-usage")
    hourly = rows.groupBy("auth_index", "hour").agg(F.count("*").alias("requests"), F.sum("tokens").alias("tokens"))

    start = {name: F.col("hit_at") - F.expr(f"interval {hours} hours") for name, hours in SPANS.items()}
    trunc = lambda at: F.date_trunc("hour", at)
    key = ["auth_index", "hit_at"]
    inner = hits.select(*key, F.explode(F.sequence(trunc(start["7d"]), trunc(F.col("hit_at")), F.expr("interval 1 hour"))).alias("hour")).join(hourly, ["auth_index", "hour"])
    whole = {name: (F.col("hour") > trunc(at)) & (F.col("hour") < trunc(F.col("hit_at"))) for name, at in start.items()}
    edges = hits.select(*key, F.explode(F.array_distinct(F.array(*map(trunc, start.values()), trunc(F.col("hit_at"))))).alias("hour"))
    single = edges.join(rows, ["auth_index", "hour"]).withColumn("requests", F.lit(1))
    part = {
        name: F.col("hour").isin(trunc(at), trunc(F.col("hit_at"))) & (F.col("requested_at") > at) & (F.col("requested_at") <= F.col("hit_at"))
        for name, at in start.items()
    }
    columns = [f"{what}_{name}" for name in SPANS for what in ("requests", "tokens")]
    count = lambda found, where: found.select(*key, *(F.when(where[name], F.col(what)).otherwise(0).alias(f"{what}_{name}") for name in SPANS for what in ("requests", "tokens")))
    sums = count(inner, whole).unionByName(count(single, part)).groupBy(*key).agg(*(F.sum(c).alias(c) for c in columns))
    return hits.join(sums, key, "left").select(*key, "recover_at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns))
