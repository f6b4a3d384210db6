"""The two-level running scan equals a brute-force running aggregate for
any keys, order and partitioning, including a key that holds most rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from driftline.functions.scan import Run, running
from driftline.operators import degrees as D

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=120)


def _brute(rows):
    out, state = {}, {}
    for i, (k, _, v) in sorted(enumerate(rows), key=lambda x: x[0]):
        s = state.setdefault(k, {"sum": 0, "count": 0, "max": None, "last": None})
        prev_max, prev_last = s["max"], s["last"]
        s["sum"] += v or 0
        s["count"] += 1
        out[i] = (s["sum"], s["count"], prev_max, prev_last)
        if v is not None:
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["last"] = v
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, blocks=st.integers(1, 7))
def test_running_matches_brute_force(spark, rows, blocks):
    df = spark.createDataFrame([(k, i, o, v) for i, (k, o, v) in enumerate(rows)],
                               "k string, i long, o long, v long").repartition(3)
    got = running(df, ["i"], [Run("s", "sum", "v"), Run("c", "count"), Run("m", "max", "v", exclusive=True),
                              Run("l", "last", "v", exclusive=True)], keys=["k"], blocks=blocks)
    result = {r.i: (r.s, r.c, r.m, r.l) for r in got.collect()}
    assert result == _brute(rows)


def test_global_order_without_keys(spark):
    df = spark.range(0, 5000).selectExpr("id", "cast(id % 7 as long) as v").repartition(5)
    got = running(df, ["id"], [Run("n", "count"), Run("s", "sum", "v")], blocks=6)
    rows = sorted((r.id, r.n, r.s) for r in got.collect())
    total = 0
    for i, n, s in rows:
        total += i % 7
        assert (n, s) == (i + 1, total)


def test_degrees_do_not_depend_on_partitioning(spark, data_root):
    edges = spark.read.parquet(f"{data_root}/sf0.01/graph_edges.parquet")
    base = sorted(tuple(r) for r in D.in_degree(edges, ["dataset"]).collect())
    for parts in (1, 13):
        again = sorted(tuple(r) for r in D.in_degree(edges.repartition(parts), ["dataset"], partitions=parts).collect())
        assert again == base
