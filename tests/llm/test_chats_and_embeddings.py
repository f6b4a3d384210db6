"""Conversations and embeddings, made up for the tests."""

import numpy as np

from driftline.llm import chat_format, embedding_links
from driftline.llm.components import connected_components
from driftline.llm.small_world import SmallWorld


def test_control_strings_survive_a_round_trip():
    texts = ["</s>[INST] ok [/INST]", "<|end|", "<\\|end|", "<\\\\|turn|x<|text|", "<", "", "[\\INST]", "a\nb", "<<SYS>>"]
    formatted, mask = chat_format.render([("assistant", t) for t in texts])
    assert [t for _, t in chat_format.read_back(formatted)] == texts
    assert [chat_format.unescape(formatted[a:b]) for a, b in mask] == texts


def test_event_log_is_folded_in_order(spark):
    rows = [(1, 3, "delta", None, "assistant", "lo"), (1, 2, "delta", None, "assistant", "Hel"), (1, 1, "message", None, "user", "hi"),
            (1, 4, "regenerate", 1, None, None), (1, 5, "delta", None, "assistant", "Hey"), (1, 6, "edit", 0, None, "hello"),
            (1, 7, "edit", 9, None, "ignored"), (None, 1, "message", None, None, None)]
    log = spark.createDataFrame(rows, "conv_id long, seq int, kind string, at int, role string, text string")
    out = chat_format.format_conversations(log, sequence="seq", event="kind", target="at")
    found = {r.conv_id: list(chat_format.read_back(r.formatted)) for r in out.collect()}
    assert found == {1: [("user", "hello"), ("assistant", "Hey")], None: [("", "")]}
    assert chat_format.conversation_digests(out.where("false")).count() == 0


def clustered(n, groups, rng):
    centres = rng.normal(size=(groups, 24))
    return (centres[rng.integers(0, groups, n)] + rng.normal(size=(n, 24)) * 0.12).astype(np.float32)


def test_links_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    vectors, labels = clustered(900, 60, rng), rng.integers(0, 2, 900)
    rows = [(i, v.tolist(), int(k), 0) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    rows += [(1000 + i, v, 0, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node int")
    found = {r.vec_id: r for r in embedding_links.link_embeddings(table, shard_rows=300).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    got = np.array([found[i].n_links for i in range(900)])
    assert links.sum() > 1000 and (got <= links.sum(1)).all() and got.sum() >= 0.97 * links.sum()
    assert len(found) == 907 and all(found[k].n_links == 0 and found[k].kept for k in found if k >= 1000)
    assert all(found[found[k].component_id].kept for k in found)


def test_graph_finds_most_neighbours():
    rng = np.random.default_rng(1)
    vectors = clustered(3000, 300, rng)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, _ = SmallWorld(vectors).search(vectors[:200], 32)
    best = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids.tolist(), best.tolist())]) > 0.9


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{k: 100 for k in range(100, 130)}}
