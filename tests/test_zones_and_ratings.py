"""Flow zones and rating predictions against plain versions."""

import math
import random
from collections import defaultdict

import pytest
from driftline.operators.flow_zones import flow_zones
from driftline.operators.ratings import RatingModel
from driftline.plans import graph_jobs
from driftline.session import table


def reach(start, links):
    seen, todo = set(start), list(start)
    while todo:
        for other in links[todo.pop()] - seen:
            seen.add(other)
            todo.append(other)
    return seen


def plain_zones(edges):
    """Every node's reach in both directions, one node at a time."""
    ahead, behind, nodes = defaultdict(set), defaultdict(set), set()
    for a, b in edges:
        if a is not None and b is not None:
            ahead[a].add(b)
            behind[b].add(a)
            nodes |= {a, b}
    left, best = set(nodes), set()
    for node in sorted(nodes):
        if node in left:
            own = reach([node], ahead) & reach([node], behind)
            left -= own
            best = own if len(own) > len(best) else best
    after, before = reach(best, ahead), reach(best, behind)
    return {n: "core" if n in best else "in" if n in before else "out" if n in after else "other" for n in nodes}


def test_zones_of_many_small_networks(spark):
    draw = random.Random(5)
    networks = {"ring": [(i, (i + 1) % 9) for i in range(9)] + [(20, 0), (3, 30), (30, 31)], "chain": [(i + 1, i) for i in range(8)],
                "equal": [(5, 6), (6, 5), (1, 2), (2, 1), (2, 5)], "loops": [(4, 4), (3, 3), (None, 1)]}
    for k, links in enumerate([15, 25, 30, 35, 50]):
        networks[f"drawn{k}"] = [(draw.randrange(25), draw.randrange(25)) for _ in range(links)]
    edges = spark.createDataFrame([(name, a, b) for name, own in networks.items() for a, b in own], "dataset string, source long, target long")
    got = defaultdict(dict)
    for r in flow_zones(edges).collect():
        got[r.dataset][r.node_id] = r.zone
    assert got == {name: plain_zones(own) for name, own in networks.items()}


def test_a_rating_has_no_part_in_its_own_prediction(spark):
    draw = random.Random(3)
    rows = [(f"U{u}", f"M{m}", float(draw.randint(1, 5))) for u in range(6) for m in range(5) if draw.random() < 0.7] + [("U9", "M9", 2.0)]
    kind = "member_id string, movie_id string, actual_rating double"
    pairs = spark.createDataFrame(rows, kind)
    got = {(r.member_id, r.movie_id): r.predicted_rating for r in RatingModel.fit(pairs).predict(pairs).collect()}
    assert len(got) == len(rows)
    for row in [rows[0], rows[7], rows[-1]]:
        others = spark.createDataFrame([r for r in rows if r != row], kind)
        unrated = spark.createDataFrame([(*row[:2], None)], kind)
        assert math.isclose(RatingModel.fit(others).predict(unrated).first().predicted_rating, got[row[:2]], abs_tol=1e-9)


def test_one_or_no_rating(spark):
    pairs = spark.createDataFrame([("U1", "M1", 4.0)], "member_id string, movie_id string, actual_rating double")
    assert RatingModel.fit(pairs).predict(pairs).first().predicted_rating is None
    assert RatingModel.fit(pairs.limit(0)).predict(pairs.limit(0)).count() == 0


def test_predictions_are_not_worse_than_the_mean(spark, data_root, scratch_dir):
    rows = graph_jobs.rating_prediction_job(spark, f"{data_root}/sf0.01", f"{scratch_dir}/ratings").collect()
    mean = sum(r.actual_rating for r in rows) / len(rows)
    error = math.sqrt(sum((r.actual_rating - r.predicted_rating) ** 2 for r in rows) / len(rows))
    assert error <= 1.05 * math.sqrt(sum((r.actual_rating - mean) ** 2 for r in rows) / len(rows))
    assert math.isclose(spark.read.parquet(f"{scratch_dir}/ratings/error").first().root_mean_square_error, error)
