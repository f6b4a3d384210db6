"""Machine monitor logs (``top``, ``iostat -x``, ``ifstat -t``) as tables.

Input is a lines table ``(run, tool, line_no, line)`` holding the logs of
many runs and hosts.  Everything that depends on line order (sample
numbers, which ``top`` snapshot a line belongs to, the latest ``Device``
header above a device line) is a running aggregate over ``line_no`` per run,
computed with the two-level scan so that a very long run is still split
across tasks.  Quartiles are exact, from distributed ranks rather than from
buffering a run's values in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numeric import as_double, finite_or_null
from driftline.functions.scan import Run, running
from driftline.functions.text import CLOCK_PATTERN, is_decimal, tokens

# Device names whose lines are disks (loop devices are left out).
DISK_PREFIX = r"^(sd|vd|nvme)"
_NUM = r"([0-9]+(?:\.[0-9]+)?)"


def _tool(lines: DataFrame, tool: str) -> DataFrame:
    return lines.filter(F.col("tool") == tool)


def _value_before(line: F.Column, word: str) -> F.Column:
    """The number written just before ``word`` (``11.5 us``), else null."""
    return F.regexp_extract(line, rf"{_NUM}\s*{word}\b", 1).try_cast("double")


def network_samples(lines: DataFrame) -> DataFrame:
    """ifstat lines of exactly three tokens, ``HH:MM:SS`` and two numbers."""
    t = _tool(lines, "ifstat").withColumn("_t", tokens(F.col("line")))
    a, b, c = (F.get("_t", i) for i in range(3))
    kept = t.filter((F.size("_t") == 3) & F.coalesce(a.rlike(CLOCK_PATTERN), F.lit(False))
                    & is_decimal(b) & is_decimal(c)) \
        .select("run", "line_no", a.alias("time"), b.cast("double").alias("kb_in"), c.cast("double").alias("kb_out"))
    numbered = running(kept, ["line_no"], [Run("sample_no", "count")], keys=["run"])
    return numbered.select("run", "sample_no", "time", "kb_in", "kb_out")


def cpu_memory_samples(lines: DataFrame) -> DataFrame:
    """One row per ``top`` snapshot (from a ``top -`` line to the next):
    time, user and busy CPU (100 - idle) from the first ``%Cpu(s):`` line,
    free and used MiB from the first ``MiB Mem`` line."""
    t = _tool(lines, "top").withColumn("_head", F.col("line").startswith("top -").cast("long"))
    snaps = running(t, ["line_no"], [Run("sample_no", "sum", "_head")], keys=["run"]).filter(F.col("sample_no") > 0)

    def first(prefix: str) -> F.Column:
        return F.min_by("line", F.when(F.col("line").startswith(prefix), F.col("line_no")))

    g = snaps.groupBy("run", "sample_no").agg(
        first("top -").alias("_h"), first("%Cpu(s):").alias("_cpu"), first("MiB Mem").alias("_mem"))
    clock = F.regexp_extract("_h", r"^top -\s+([0-9]{2}:[0-9]{2}:[0-9]{2})", 1)
    return g.select("run", "sample_no", F.when(clock != "", clock).alias("time"),
                    _value_before(F.col("_cpu"), "us").alias("user_cpu"),
                    (F.lit(100.0) - _value_before(F.col("_cpu"), "id")).alias("busy_cpu"),
                    _value_before(F.col("_mem"), "free").alias("free_mib"),
                    _value_before(F.col("_mem"), "used").alias("used_mib"))


def process_usage(lines: DataFrame) -> DataFrame:
    """Samples, processor and memory use of each process, from the tables that
    ``top`` prints: a ``PID`` header and the lines up to the next header, blank
    line or snapshot.  Values stand where that header has their names; lines
    shorter than it are left out, tokens that are no numbers do not count."""
    t = _tool(lines, "top").withColumn("_t", tokens(F.col("line")))
    header = F.coalesce(F.get("_t", F.lit(0)) == "PID", F.lit(False))
    over = (F.size("_t") == 0) | F.col("line").startswith("top -")
    t = t.withColumns({"_is_header": header, "_edge": F.when(header, F.col("line")).when(over, "")})
    scanned = running(t, ["line_no"], [Run("_header", "last", "_edge")], keys=["run"])
    rows = scanned.where("not _is_header and _header <> ''").withColumn("_ht", tokens(F.col("_header"))).where("size(_t) >= size(_ht)")

    def under(name: str) -> F.Column:
        at = F.array_position("_ht", name).cast("int")
        return F.when(at > 0, F.get("_t", at - 1))

    at = F.array_position("_ht", "COMMAND").cast("int")
    command = F.when(at > 0, F.array_join(F.slice("_t", F.greatest(at, F.lit(1)), F.size("_t")), " "))
    values = rows.select("run", under("PID").alias("pid"), command.alias("command"),
                         finite_or_null(as_double(under("%CPU"))).alias("cpu"), finite_or_null(as_double(under("%MEM"))).alias("memory"))
    return values.groupBy("run", "pid", "command").agg(
        F.count("*").alias("samples"), F.avg("cpu").alias("avg_cpu"), F.max("cpu").alias("max_cpu"),
        F.avg("memory").alias("avg_memory"), F.max("memory").alias("max_memory"))


def disk_samples(lines: DataFrame) -> DataFrame:
    """Device lines (``sd``, ``vd``, ``nvme``) with read and write kB/s
    found under ``rkB/s`` and ``wkB/s`` of the latest ``Device`` header, and
    utilisation from the last token.  Without a header above, read and write
    are null; a token that is no number is null for that value alone."""
    t = _tool(lines, "iostat").withColumn("_t", tokens(F.col("line")))
    t = t.withColumns({
        "_dev": F.coalesce(F.get("_t", 0).rlike(DISK_PREFIX), F.lit(False)),
        "_hdr": F.when(F.col("line").startswith("Device"), F.col("line"))})
    scanned = running(t, ["line_no"], [Run("sample_no", "sum", F.col("_dev").cast("long")),
                                        Run("_header", "last", "_hdr")], keys=["run"])
    dev = scanned.filter("_dev").withColumn("_ht", tokens(F.col("_header")))

    def under(name: str) -> F.Column:
        pos = F.array_position("_ht", name)
        return F.when(pos > 0, as_double(F.get("_t", (pos - 1).cast("int"))))

    util = as_double(F.try_element_at("_t", F.lit(-1)))
    return dev.select("run", "sample_no", F.get("_t", 0).alias("device"), under("rkB/s").alias("read_kbs"),
                      under("wkB/s").alias("write_kbs"), util.alias("util"))


def trailing_value_series(lines: DataFrame) -> DataFrame:
    """The last token of each iostat line when it is a number (CPU ``%idle``
    rows and idle loop devices included)."""
    t = _tool(lines, "iostat").withColumn("_last", F.try_element_at(tokens(F.col("line")), F.lit(-1)))
    return t.filter(is_decimal(F.col("_last"))).select("run", "line_no", F.col("_last").cast("double").alias("value"))


def describe_samples(samples: DataFrame, metrics: list[str], by: list[str] = ("run",)) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation
    at ``q * (n - 1)``) and max per group and metric.  Ranks come from a
    running sum over distinct values with their counts, so neither a large
    group nor one value repeated very often is buffered whole."""
    by = list(by)
    stacked = ", ".join(f"'{m}', `{m}`" for m in metrics)
    long = samples.selectExpr(*by, f"stack({len(metrics)}, {stacked}) as (metric, value)") \
        .filter(F.col("value").isNotNull())
    keys = [*by, "metric"]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    ranked = running(long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n")), ["value"],
                     [Run("_rank", "sum", "_n")], keys=keys)
    quartiles = []
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        pos = F.lit(q) * (F.col("count") - 1)
        lo, hi = (F.min(F.when(F.col("_rank") >= rank + 1, F.col("value"))) for rank in (F.floor(pos), F.ceil(pos)))
        quartiles.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    whole = ["count", "mean", "stddev", "min", "max"]
    return ranked.join(stats, keys).groupBy(*keys, *whole).agg(*quartiles).select(
        *keys, "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def compare_runs(metric_tables: list[tuple[str, DataFrame]], before: str, after: str) -> DataFrame:
    """One row per ``(metric, samples)`` pair with the plain mean of that
    metric in each of two runs (null when a run has no sample)."""
    rows = [t.agg(F.avg(F.when(F.col("run") == before, F.col(m))).alias("before_value"),
                  F.avg(F.when(F.col("run") == after, F.col(m))).alias("after_value"))
            .select(F.lit(m).alias("metric"), "before_value", "after_value") for m, t in metric_tables]
    return reduce(DataFrame.unionByName, rows)


def disk_summary(disk: DataFrame) -> DataFrame:
    return disk.groupBy("run").agg(F.avg("read_kbs").alias("avg_read_kbs"), F.avg("write_kbs").alias("avg_write_kbs"),
                                   F.avg("util").alias("avg_util"), F.max("util").alias("max_util"))


def network_summary(net: DataFrame) -> DataFrame:
    return net.groupBy("run").agg(F.bround(F.avg("kb_in"), 2).alias("avg_in"), F.bround(F.max("kb_in"), 2).alias("max_in"),
                                  F.bround(F.avg("kb_out"), 2).alias("avg_out"),
                                  F.bround(F.max("kb_out"), 2).alias("max_out"))


def cpu_memory_summary(top: DataFrame) -> DataFrame:
    return top.groupBy("run").agg(
        F.bround(F.avg("busy_cpu"), 2).alias("avg_busy_cpu"), F.bround(F.max("busy_cpu"), 2).alias("max_busy_cpu"),
        F.bround(F.avg("used_mib"), 2).alias("avg_used_mib"), F.bround(F.max("used_mib"), 2).alias("max_used_mib"))


def align_runs(samples: DataFrame, metric: str, before: str, after: str) -> DataFrame:
    """Two runs side by side on sample number; a run without that sample
    gives null."""
    two = samples.filter(F.col("run").isin(before, after))
    return two.groupBy("sample_no").agg(
        F.max(F.when(F.col("run") == before, F.col(metric))).alias("before_value"),
        F.max(F.when(F.col("run") == after, F.col(metric))).alias("after_value"))


def resource_report(top: DataFrame, disk: DataFrame, net: DataFrame) -> DataFrame:
    """Per run with any sample: CPU, memory, disk and network means and peaks."""
    c = top.groupBy("run").agg(F.avg("busy_cpu").alias("avg_busy_cpu"), F.max("busy_cpu").alias("max_busy_cpu"),
                               F.avg("used_mib").alias("avg_used_mib"), F.max("used_mib").alias("max_used_mib"))
    d = disk.groupBy("run").agg(F.avg("read_kbs").alias("avg_read_kbs"), F.max("util").alias("max_util"))
    n = net.groupBy("run").agg(F.avg("kb_in").alias("avg_kb_in"), F.max("kb_in").alias("max_kb_in"))
    return c.join(d, "run", "full").join(n, "run", "full").select(
        "run", "avg_busy_cpu", "max_busy_cpu", "avg_used_mib", "max_used_mib", "avg_read_kbs", "max_util",
        "avg_kb_in", "max_kb_in")
