"""Rotated application logs: rotation order, line parsing and access lines.

Lines arrive as rows (host, file, line_no, text).  Rotation order is derived
from file names; a line's fields come from its bracketed prefix.  Carrying a
time onto untimed lines is done per file first and then across files with a
small per-file carry table, so no task has to see all of a host's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.text import trim_ws
from switchyard.functions.timefmt import go_duration_ms

PREFIX = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] "
CALLER = r"^\[([^\[\]\s]+:\d+)\] ?"
# Trailing 'key=value' tokens of a message.
FIELDS = r"((?:(?:^|\s+)[A-Za-z0-9_]+=\S*)+)$"
NO_REQUEST = "--------"


def rotation_key(file: Column) -> Column:
    """Sort key of a log file within its host: main.log.N (largest N first),
    then main-<time>.log[.gz] by time, then the active main.log."""
    name = F.regexp_extract(file, r"([^/]*)$", 1)
    n = F.regexp_extract(name, r"\.log\.(\d+)$", 1)
    stamp = F.regexp_extract(name, r"-([^/]*?)\.log(?:\.gz)?$", 1)
    group = F.when(n != "", F.lit(0)).when(stamp != "", F.lit(1)).otherwise(F.lit(2))
    return F.struct(
        group.alias("g"),
        F.when(n != "", -n.cast("long")).alias("n"),
        F.when(n == "", stamp).alias("t"),
        name.alias("name"),
    )


def file_orders(lines: DataFrame) -> DataFrame:
    """(host, file, file_order): 0-based rotation position of each file, oldest first."""
    files = lines.select("host", "file").distinct().withColumn("_k", rotation_key(F.col("file")))
    w = Window.partitionBy("host").orderBy("_k")
    return files.select("host", "file", (F.row_number().over(w) - 1).cast("long").alias("file_order"))


def message_text(text: Column) -> Column:
    """What follows the time, request id, level and caller of a line, with its k=v text."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, PREFIX, ""), CALLER, ""), r"\s+$", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ts, request_id, level, caller, message and k=v fields."""
    text = F.col("text")
    has_prefix = text.rlike(PREFIX)
    caller = F.regexp_extract(F.regexp_replace(text, PREFIX, ""), CALLER, 1)
    body = message_text(text)
    fields_text = F.regexp_extract(body, FIELDS, 1)
    message = F.regexp_replace(
        F.when(fields_text != "", F.expr("substring(_body, 1, length(_body) - length(_ftext))")).otherwise(body),
        r"\s+$",
        "",
    )
    tokens = F.filter(F.split(F.trim(F.col("_ftext")), r"\s+"), lambda t: t != "")
    fields = F.map_from_entries(
        F.transform(tokens, lambda t: F.struct(F.substring_index(t, "=", 1).alias("k"), F.regexp_extract(t, r"^[^=]*=(.*)$", 1).alias("v")))
    )
    rid = F.regexp_extract(text, PREFIX, 2)
    staged = lines.select(
        "*",
        has_prefix.alias("_p"),
        body.alias("_body"),
        fields_text.alias("_ftext"),
        caller.alias("_caller"),
    )
    empty_map = F.create_map().cast("map<string,string>")
    return staged.select(
        *[c for c in lines.columns],
        F.when(F.col("_p"), F.to_timestamp(F.regexp_extract(text, PREFIX, 1), "yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.when(F.col("_p") & (rid != NO_REQUEST), rid).alias("request_id"),
        F.when(F.col("_p"), trim_ws(F.regexp_extract(text, PREFIX, 3))).alias("level"),
        F.when(F.col("_p") & (F.col("_caller") != ""), F.col("_caller")).alias("caller"),
        F.when(F.col("_p"), message).otherwise(text).alias("message"),
        F.when(F.col("_p") & (F.col("_ftext") != ""), fields).otherwise(empty_map).alias("fields"),
    )


def read_app_logs(lines: DataFrame) -> DataFrame:
    """Parsed lines with their file's rotation order."""
    orders = file_orders(lines)
    parsed = parse_lines(lines.join(orders, ["host", "file"]))
    return parsed.select(
        "host", "file", "file_order", "line_no", "ts", "request_id", "level", "caller", "message", "fields"
    )


def read_app_log_files(spark, paths, host_col_value: str | None = None) -> DataFrame:
    """Read log files from storage into (host, file, line_no, text) rows.

    Each file is read whole (gzip rotations are decompressed by the text
    source), so line numbers are exact.  ``host`` is the parent folder name
    unless given.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file"), F.col("value"))
    host = F.lit(host_col_value) if host_col_value else F.regexp_extract(F.col("file"), r"([^/]+)/[^/]+$", 1)
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return raw.select(host.alias("host"), "file", F.posexplode(F.split(body, "\n")).alias("line_no", "text")).select(
        "host", "file", F.col("line_no").cast("long"), "text"
    )


def effective_times(lines: DataFrame) -> DataFrame:
    """Adds file_order, own ``ts`` and ``effective_ts``: an untimed line takes the
    time of the nearest earlier timed line of its host, across files."""
    orders = file_orders(lines)
    own = lines.join(orders, ["host", "file"]).withColumn(
        "ts",
        F.when(F.col("text").rlike(PREFIX), F.to_timestamp(F.regexp_extract(F.col("text"), PREFIX, 1), "yyyy-MM-dd HH:mm:ss")),
    )
    in_file = Window.partitionBy("host", "file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    own = own.withColumn("_running", F.last("ts", ignorenulls=True).over(in_file))
    last_per_file = own.groupBy("host", "file", "file_order").agg(
        F.max_by("ts", F.when(F.col("ts").isNotNull(), F.col("line_no"))).alias("_file_last")
    )
    earlier = Window.partitionBy("host").orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_file.select("host", "file", F.last("_file_last", ignorenulls=True).over(earlier).alias("_carry"))
    return own.join(carry, ["host", "file"]).withColumn(
        "effective_ts", F.coalesce(F.col("_running"), F.col("_carry"))
    ).drop("_running", "_carry")


def search_app_logs(lines: DataFrame, cutoff) -> DataFrame:
    """Lines whose effective time is strictly after ``cutoff``, text unchanged."""
    from switchyard.functions.timefmt import ts_lit

    eff = effective_times(lines)
    return eff.filter(F.col("effective_ts") > ts_lit(cutoff)).select(
        "host", "file", "line_no", F.col("effective_ts").alias("ts"), "text"
    )


def logs_since(lines: DataFrame, cutoff) -> DataFrame:
    """Per host: count of lines after the cutoff and the latest own time among them."""
    from switchyard.functions.timefmt import ts_lit

    eff = effective_times(lines).filter(F.col("effective_ts") > ts_lit(cutoff))
    return eff.groupBy("host").agg(F.count(F.lit(1)).alias("kept_lines"), F.max("ts").alias("latest_ts"))


def tail_logs(lines: DataFrame, n: int = 200) -> DataFrame:
    """The last n lines of each host in rotation order, oldest first.

    A row_number filter lets the planner insert a per-partition group limit
    before the shuffle, so a busy host sends only n rows per task.
    """
    orders = file_orders(lines)
    j = lines.join(orders, ["host", "file"])
    w = Window.partitionBy("host").orderBy(F.col("file_order").desc(), F.col("line_no").desc())
    last = j.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    w2 = Window.partitionBy("host").orderBy("file_order", "line_no")
    return last.select(
        "host", F.row_number().over(w2).cast("int").alias("position"), "file", "line_no", "text"
    )


ACCESS = (
    r"^\s*(\d{3})\s*\|\s*([^|]*?)\s*\|\s*([^|]*?)\s*\|\s*([A-Z]+)\s+\"(.*?)\"( \[credits\])?(?: \| (.*))?\s*$"
)


def access_log(lines: DataFrame) -> DataFrame:
    """Access lines: status, latency (whole ms), client IP, method, path, credits flag, error."""
    text = F.col("text")
    rest = F.regexp_replace(text, PREFIX, "")
    rest = F.regexp_replace(F.when(rest.rlike(CALLER), F.regexp_replace(rest, CALLER, "")).otherwise(rest), r"\s+$", "")
    staged = lines.filter(text.rlike(PREFIX)).select(
        "host", "file", "line_no",
        F.to_timestamp(F.regexp_extract(text, PREFIX, 1), "yyyy-MM-dd HH:mm:ss").alias("ts"),
        rest.alias("_m"),
    ).filter(F.col("_m").rlike(ACCESS))
    m = F.col("_m")
    err = F.regexp_extract(m, ACCESS, 7)
    return staged.select(
        "host", "file", "line_no", "ts",
        F.regexp_extract(m, ACCESS, 1).cast("int").alias("status"),
        go_duration_ms(F.regexp_extract(m, ACCESS, 2)).alias("latency_ms"),
        F.trim(F.regexp_extract(m, ACCESS, 3)).alias("client_ip"),
        F.trim(F.regexp_extract(m, ACCESS, 4)).alias("method"),
        F.regexp_extract(m, ACCESS, 5).alias("path"),
        (F.regexp_extract(m, ACCESS, 6) != "").alias("credits"),
        F.when(m.rlike(r"\" ?(\[credits\])? \| "), err).alias("error"),
    )
