"""The latest earlier row of the same key, for keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(probes: DataFrame, rows: DataFrame, order: list[str], value: str = "value", bucket: str = "hour") -> DataFrame:
    """``probes`` with the ``value`` of the last row of ``rows`` that has the same ``key`` and comes before it.

    Both tables have a ``key`` without nulls and the ``order`` columns, a
    timestamp first.  ``value`` is not null in ``rows``; it is null in the
    result where nothing comes before.  Every key is searched per time bucket,
    in parallel; one row per key and bucket carries the last value on to later
    buckets.  Both tables are read twice.
    """
    others = [c for c in probes.columns if c not in ("key", *order)]
    asked = probes.select("key", *order, F.struct(*others, F.lit(True).alias("_asked")).alias("_probe"))
    both = asked.unionByName(rows.select("key", *order, value), allowMissingColumns=True).withColumn("_bucket", F.date_trunc(bucket, order[0]))
    # At equal places the probe comes first, so it never meets the row that stands there.
    within = Window.partitionBy("key", "_bucket").orderBy(*order, F.col("_probe").isNull())
    here = F.last(value, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    found = both.withColumn("_here", here).filter(F.col("_probe").isNotNull())

    ends = both.groupBy("key", "_bucket").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy("key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    joined = found.join(carried, ["key", "_bucket"], "left")
    return joined.select("key", *order, *(F.col("_probe")[c].alias(c) for c in others), F.coalesce("_here", "_carried").alias(value))
