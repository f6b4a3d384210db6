"""Sources and sinks round-trip through fresh folders; batch plans stay on
the JVM and never build a Cartesian product."""

import gzip
import inspect
import json
import os

import pytest
from pyspark.sql import functions as F

from driftline.operators import posts as P
from driftline.plans import degree_jobs, graph_jobs, log_jobs, social_jobs, traffic_jobs
from driftline.session import table
from driftline.sources.lines import read_text_lines
from driftline.sources.messages import decode_json_fields, to_messages
from driftline.sources.sinks import write_json_lines


def test_json_lines_leave_out_nulls(spark, scratch_dir):
    df = spark.createDataFrame([("r1", None, 3), ("r2", "x", None)], "id string, name string, volume long")
    write_json_lines(df, f"{scratch_dir}/j")
    text = sorted(line for name in os.listdir(f"{scratch_dir}/j") if name.endswith(".json")
                  for line in open(f"{scratch_dir}/j/{name}"))
    assert [json.loads(t) for t in text] == [{"id": "r1", "volume": 3}, {"id": "r2", "name": "x"}]


def test_messages_round_trip(spark):
    df = spark.createDataFrame([("k1", "a", 1.5), ("k2", None, 2.0)], "k string, a string, b double")
    msgs = to_messages(df, "t", "k").withColumnRenamed("value", "msg_value")
    back = decode_json_fields(msgs, ["a", "b"]).orderBy("key").collect()
    assert [(r.key, r.value_ok, r.a, r.b) for r in back] == [("k1", True, "a", "1.5"), ("k2", True, None, "2.0")]


def test_post_records_rules(spark, data_root):
    exports = table(spark, f"{data_root}/odd", "post_exports")
    rec = P.post_records(P.clean_posts(exports)).cache()
    assert rec.filter(F.col("_record_id") != F.col("row_index")).count() == 0
    assert rec.filter(F.col("posted_clean").contains('"')).count() == 0
    assert rec.select("_processed_timestamp").distinct().count() == 1
    assert rec.filter(F.col("_source").isNull()).count() == 0


_FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _query_functions():
    out = []
    for mod in (degree_jobs, graph_jobs, log_jobs, social_jobs, traffic_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if name.startswith("_") or fn.__module__ != mod.__name__ or params != ["spark", "data_dir"]:
                continue
            if name in ("shortest_viewing_path",):
                continue
            out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("fn", _query_functions())
def test_batch_plans_stay_on_the_jvm(spark, data_root, fn):
    plan = fn(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not [bad for bad in _FORBIDDEN if bad in plan]


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = log_jobs.compare_runs(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "In(run, [r00000_mail_net_before,r00001_mail_net_after])" in plan
    assert "EqualTo(tool,ifstat)" in plan
    edges = degree_jobs.in_degree(spark, f"{data_root}/sf0.001")
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<dataset:string,source:bigint,target:bigint>" in plan
    assert "PartialAggregate" in plan or "partial_count" in plan


def test_csv_records_keep_multi_line_cells(spark, scratch_dir):
    from driftline.sources.records import read_records_csv
    with open(os.path.join(scratch_dir, "posts.csv"), "w") as f:
        f.write('id,text,likes\n1,"two\nlines",3\n2,"say ""hi""",\n')
    rows = sorted(tuple(r) for r in read_records_csv(spark, os.path.join(scratch_dir, "posts.csv")).collect())
    assert rows == [("1", "two\nlines", "3"), ("2", 'say "hi"', None)]


def test_json_lines_and_messages_round_trip(spark, scratch_dir):
    from driftline.sources.records import read_jsonl, write_messages
    with open(os.path.join(scratch_dir, "r.jsonl"), "w") as f:
        f.write('{"a": "x", "n": 1}\n\n{"a": "y"}\n')
    rows = read_jsonl(spark, os.path.join(scratch_dir, "r.jsonl"), "a string, n long")
    assert sorted(tuple(r) for r in rows.collect()) == [("x", 1), ("y", None)]
    write_messages(rows, "t", "a", f"{scratch_dir}/msgs")
    back = spark.read.parquet(f"{scratch_dir}/msgs").collect()
    assert sorted((r.topic, r.key, json.loads(r.value)) for r in back) == [("t", "x", {"n": 1}), ("t", "y", {})]


def test_log_files_become_runs(spark, scratch_dir):
    from driftline.operators import logs as L
    from driftline.sources.lines import read_log_lines
    with open(os.path.join(scratch_dir, "r7_before.log"), "w") as f:
        f.write("HH:MM:SS   KB/s in  KB/s out\n10:00:01 1.5 2.5\n")
    lines = read_log_lines(spark, os.path.join(scratch_dir, "r7_before.log"), "ifstat")
    assert [tuple(r) for r in L.network_samples(lines).collect()] == [("r7_before", 1, "10:00:01", 1.5, 2.5)]


def test_lines_are_numbered_across_splits(spark, scratch_dir):
    """A file read by many tasks, one without a final line feed, an empty one
    and lines that end in a carriage return."""
    texts = {"long.txt": [f"line {i}" if i % 7 else "" for i in range(5000)], "odd.txt": ["a\r", "", "b"], "none.txt": []}
    for name, lines in texts.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as f:
            f.write("\n".join(lines) + ("\n" if name == "long.txt" else ""))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        got = read_text_lines(spark, scratch_dir)
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 5
        rows = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))
