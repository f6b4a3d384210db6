"""The side outputs each whole job must write."""

import glob
import json
import os

from pyspark.sql import functions as F

from driftline.operators import traffic as T
from driftline.plans import degree_jobs, log_jobs, social_jobs, traffic_jobs


def test_decode_writes_quarantine(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    decoded = traffic_jobs.decode_sensor_messages(spark, data_dir, scratch_dir)
    bad = decoded.filter(~F.col("value_ok")).count()
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert bad > 0 and quarantine.count() == bad
    assert set(quarantine.columns) >= {"kafka_topic", "kafka_partition", "kafka_offset", "raw_value"}


def test_archive_csv_has_preferred_columns_first(spark, data_root, scratch_dir):
    traffic_jobs.traffic_archive_job(spark, f"{data_root}/sf0.001", scratch_dir)
    first_csv = sorted(glob.glob(f"{scratch_dir}/archive_csv/*.csv"))[0]
    header = open(first_csv).readline().strip().split(",")
    assert header[:len(T.ARCHIVE_COLUMNS)] == T.ARCHIVE_COLUMNS
    for name in ("archive_summary", "measure_stats", "top_intersections_by_records", "direction_distribution"):
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() > 0


def test_text_degree_files(spark, data_root, scratch_dir):
    degree_jobs.hadoop_in_degree_job(spark, f"{data_root}/sf0.001", scratch_dir)
    parts = glob.glob(f"{scratch_dir}/in_degree/dataset=*/part-*")
    assert parts
    line = next(ln for p in parts for ln in open(p) if ln.strip())
    node, degree = line.rstrip("\n").split("\t")
    assert int(degree) >= 1 and node


def test_degree_job_writes_table_histogram_and_stats(spark, data_root, scratch_dir):
    degree_jobs.edge_file_in_degree_job(spark, f"{data_root}/sf0.001", scratch_dir)
    csvs = glob.glob(f"{scratch_dir}/degree_distribution/dataset=*/*.csv")
    assert csvs and open(csvs[0]).readline().strip() == "in_degree,node_count"
    assert spark.read.parquet(f"{scratch_dir}/in_degree").count() > 0


def test_clean_job_writes_json_lines_without_nulls(spark, data_root, scratch_dir):
    records = traffic_jobs.traffic_download_clean_job(spark, f"{data_root}/odd", scratch_dir)
    lines = [json.loads(ln) for p in glob.glob(f"{scratch_dir}/records_jsonl/*.json") for ln in open(p)]
    assert len(lines) == records.count()
    assert all(v is not None for rec in lines for v in rec.values())
    assert spark.read.parquet(f"{scratch_dir}/null_profile").count() == 20


def test_loader_publishes_keyed_messages(spark, data_root, scratch_dir):
    out = social_jobs.social_post_loader_job(spark, f"{data_root}/odd", scratch_dir)
    msgs = spark.read.parquet(f"{scratch_dir}/messages")
    assert msgs.count() == out.count()
    assert {r.topic for r in msgs.select("topic").distinct().collect()} == {"twitter-posts", "facebook-comments"}
    for r in msgs.limit(50).collect():
        body = json.loads(r.value)
        posted = body.get("date_posted", body.get("date_created", ""))
        assert '"' not in posted
    assert spark.read.parquet(f"{scratch_dir}/file_counts").agg(F.sum("records")).collect()[0][0] == out.count()


def test_resource_report_writes_samples_and_summaries(spark, data_root, scratch_dir):
    log_jobs.run_resource_report_job(spark, f"{data_root}/sf0.001", scratch_dir)
    for name in ("cpu_memory_samples", "disk_samples", "network_samples", "disk_summary", "network_summary",
                 "cpu_memory_summary"):
        assert os.path.isdir(f"{scratch_dir}/{name}")
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() > 0
