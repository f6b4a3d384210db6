"""Resource-log jobs over ``monitor_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import logs as L
from driftline.session import new_output_dir, table
from driftline.sources.sinks import write_parquet

BEFORE_RUN = "r00000_mail_net_before"
AFTER_RUN = "r00001_mail_net_after"


def _lines(spark: SparkSession, data_dir: str, runs: list[str] | None = None) -> DataFrame:
    lines = table(spark, data_dir, "monitor_lines").select("run", "tool", "line_no", "line")
    return lines.filter(F.col("run").isin(*runs)) if runs else lines


def network_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ifstat samples per run: time and kB/s in and out."""
    return L.network_samples(_lines(spark, data_dir))


def cpu_memory_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top snapshot per run: time, user and busy CPU, free and used memory."""
    return L.cpu_memory_samples(_lines(spark, data_dir))


def disk_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iostat device line: read and write kB/s and utilisation, located by the Device header."""
    return L.disk_samples(_lines(spark, data_dir))


def trailing_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric last token of every iostat line, as a raw series."""
    return L.trailing_value_series(_lines(spark, data_dir))


def describe_network_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles and extremes of network throughput per run."""
    return L.describe_samples(network_samples(spark, data_dir), ["kb_in", "kb_out"])


def describe_cpu_memory_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles and extremes of busy CPU and used
    memory per run."""
    return L.describe_samples(cpu_memory_samples(spark, data_dir), ["busy_cpu", "used_mib"])


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU, memory, disk read and network in of the before and after runs, one row per metric."""
    lines = _lines(spark, data_dir, [BEFORE_RUN, AFTER_RUN])
    top = L.cpu_memory_samples(lines)
    return L.compare_runs([("user_cpu", top), ("used_mib", top), ("read_kbs", L.disk_samples(lines)),
                           ("kb_in", L.network_samples(lines))], BEFORE_RUN, AFTER_RUN)


def disk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run mean read, write and utilisation, and peak utilisation."""
    return L.disk_summary(disk_samples(spark, data_dir))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run mean and peak throughput in and out, rounded half-even to 2 places."""
    return L.network_summary(network_samples(spark, data_dir))


def cpu_memory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run mean and peak busy CPU and used memory, rounded half-even to 2 places."""
    return L.cpu_memory_summary(cpu_memory_samples(spark, data_dir))


def align_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy CPU of the before and after runs side by side on sample number."""
    top = L.cpu_memory_samples(_lines(spark, data_dir, [BEFORE_RUN, AFTER_RUN]))
    return L.align_runs(top, "busy_cpu", BEFORE_RUN, AFTER_RUN)


def run_resource_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse all logs into typed sample tables (by run), write the three
    summaries, and return the per-run report."""
    out = output_dir or new_output_dir(spark, "resource_report")
    lines = _lines(spark, data_dir)
    top = write_parquet(L.cpu_memory_samples(lines), f"{out}/cpu_memory_samples", partition_by=["run"])
    disk = write_parquet(L.disk_samples(lines), f"{out}/disk_samples", partition_by=["run"])
    net = write_parquet(L.network_samples(lines), f"{out}/network_samples", partition_by=["run"])
    write_parquet(L.disk_summary(disk), f"{out}/disk_summary")
    write_parquet(L.network_summary(net), f"{out}/network_summary")
    write_parquet(L.cpu_memory_summary(top), f"{out}/cpu_memory_summary")
    return write_parquet(L.resource_report(top, disk, net), f"{out}/report")


def process_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor and memory use of every process during a run."""
    return L.process_usage(_lines(spark, data_dir))
