"""Hard negatives, importance resampling and quality rules against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm import hard_negatives, importance_resampling, quality_rules
from driftline.llm.cover_tree import CoverTree

VECTORS = "vec_id long, embedding array<double>, label int, v string, shard int"


def plain_negatives(rows):
    """All inner products of usable rows, sorted."""
    use = [(i, [math.floor(256 * x) for x in v], lab) for i, v, lab, *_ in rows
           if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, la in use:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, lab) for i, v, lab in use if i != a and len(v) == len(va))
        for p, pid, _ in [s for s in scored if s[2] == la][:5]:
            fits = [s for s in scored if s[2] != la and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, pid, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


def test_hard_negatives_equal_all_products(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        centre = draw.choice(range(4))
        vector = [draw.gauss(1.0 if k == centre else 0.0, 0.4) for k in range(6)]
        rows.append((i, vector, draw.randrange(3), "x", 1))
    rows += [(400 + k, rows[k][1], (rows[k][2] + 1) % 3, None, None) for k in range(40)]           # ties
    rows += [(500, None, 1, "", 0), (510, [1.0] * 6, None, "", 0), (520, [float("nan")] * 6, 1, "", 0),
             (530, [None] * 6, 1, "", 0), (540, [0.0] * 6, 1, "", 0), (550, [1.0, 2.0], 1, "", 0), (551, [1.0, 2.0], 1, "", 0), (552, [1.0, 1.9], 2, "", 0)]
    df = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.mine_hard_negatives(df.union(df.limit(3)), F.col("vec_id") % 10 == 0, shard_rows=100, block_rows=7)
    want = plain_negatives(rows)
    assert len(want) > 100
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_cover_tree_skips_no_vector():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 8))
    vectors = np.floor(100 * (centres[draw.integers(0, 20, 3000)] + 0.1 * draw.normal(size=(3000, 8))))
    vectors[:300] = vectors[0]                                                                     # copies
    ids = draw.permutation(3000)
    tree = CoverTree(vectors, ids, np.zeros(3000, np.int64))
    assert len(tree.ends) > 20
    for query in vectors[::211]:
        products = vectors @ query
        high = np.median(products)
        for low, top in ((-np.inf, np.inf), (high - 5000, high)):
            (found, near), = tree.search(query, np.ones(3000, bool), np.array([low]), np.array([top]), 7)
            inside = np.flatnonzero((products >= low) & (products <= top))
            best = inside[np.lexsort((ids[inside], -products[inside]))][:7]
            assert found.tolist() == ids[best].tolist() and near.tolist() == products[best].tolist()


def words_of(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_resampling(docs, targets, percent, least_words, longest):
    def features(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    own = [features(t) for _, t in docs]
    source, target = Counter(f for x in own for f in x), Counter(f for t in targets for f in features(t))
    s, t = sum(source.values()), sum(target.values())
    out = []
    for (i, text), x in zip(docs, own):
        gains = [math.floor(1000 * math.log((target[f] + 1) * (s + 10000) / ((source[f] + 1) * (t + 10000)))) for f in x]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out.append([i, len(words_of(text)), len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    eligible = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_sort(spark, longest, monkeypatch):
    draw = random.Random(longest)
    vocabulary = ["Alpha", "beta", "GAMMA", "Über", "日本", "x1", "end"]
    docs = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(vocabulary, k=draw.randrange(30)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "...!"), (303, "word " * 300_000)]
    targets = ["alpha beta alpha x1", "Alpha!", None]
    df = spark.createDataFrame([(i, t, 1, "w") for i, t in docs], "doc_id long, text string, score int, rank string").repartition(7)
    aims = spark.createDataFrame([(t,) for t in targets], "text string")
    got = importance_resampling.resample(df, aims, percent=30, least_words=5, longest=longest)
    assert sorted(map(tuple, got.collect())) == plain_resampling(docs, targets, 30, 5, longest)


def test_resampling_repeated_and_unnamed_rows(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "a b c d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance_resampling.resample(df, df.select("text"), percent=50, least_words=1).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert importance_resampling.resample(df.limit(0), df, percent=50).count() == 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_nth_key(spark, kind):
    draw = random.Random(3)
    rows = [(draw.randrange(5), draw.randrange(200)) for _ in range(1000)]
    df = spark.createDataFrame(rows, "a long, b long").select("a", F.col("b").cast(kind).alias("b")).repartition(9)
    want = sorted(map(tuple, df.collect()))
    for n in (1, 2, 333, 999, 1000):
        assert tuple(importance_resampling.nth_key(df, n, direct=3)) == want[n - 1]
    assert importance_resampling.nth_key(df, 1001, direct=3) is None


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_text_counts_equal_plain_ones():
    draw = random.Random(2)
    for size in [0, 1, 4, 5, 6] + [draw.randrange(200) for _ in range(200)]:
        text = "".join(draw.choice(["a", "bé", "#|", " x", "日"]) + draw.choice([" ", "  ", "\n", "\t\x0b", "\r\n"]) for _ in range(size))
        assert quality_rules.text_counts(text)[:5] == plain_counts(text)
    assert quality_rules.text_counts("one two three four five " * 200_000)[4] == 1_000_000


def test_repeated_words_with_more_distinct_words_than_fit():
    words = np.concatenate([np.arange(20_000), np.arange(100, 107)])
    assert quality_rules.repeated_words(words, 20_000) == 14


def junk_or_clean(draw, junk):
    """Made-up texts: junk has either many symbols or many capitals."""
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(draw.randrange(12, 60))]
    if junk:
        words = [w + "#$" for w in words] if draw.random() < 0.5 else [w.upper() for w in words]
    return " ".join(words)


def test_learned_rules_hold_for_unseen_documents(spark):
    draw = random.Random(11)
    rows = [(i, junk_or_clean(draw, i % 5 == 0), 0 if i % 5 == 0 else 1) for i in range(1000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (5000, "", None), (5001, "too short", None)],
                                 "doc_id long, text string, rule string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 500] + [(None, 0), (1, None), (2, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert len(got) == 1003
    assert not any(got[i].kept for i in (None, 5000, 5001))
    wrong = [i for i, _, q in rows if i >= 500 and got[i].kept != bool(q)]
    assert len(wrong) <= 5
    assert got[500].rule and got[501].rule is None


def test_quality_without_labels_keeps_what_passes(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j"), (2, "a b c d e " * 4)], "doc_id long, text string")
    got = quality_rules.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).select("doc_id", "base_failed", "kept")
    assert sorted(map(tuple, got.collect())) == [(1, False, True), (2, True, False)]
    assert quality_rules.judge_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0
