"""The corpus pipeline on rows whose ids are null, repeated or text."""

import random

import pytest

import corpus_pipeline
from driftline.llm import language_id, language_model

DOCUMENTS = "doc_id {}, text string, lang string, source string, n_chars long"


def prose(draw, words=60):
    return " ".join("".join(draw.choices("etaoinshr", k=draw.randrange(2, 8))) for _ in range(words))


def joined(pieces):
    """Texts read back from the packed pieces, by sequence and offset."""
    texts, open_text = [], b""
    for row in sorted(pieces, key=lambda r: (r.doc_id is None, str(r.doc_id), r.start)):
        open_text += bytes(row.content)
        if open_text.endswith(b"\0"):
            texts.append((row.doc_id, open_text[:-1].decode()))
            open_text = b""
    return texts


@pytest.mark.parametrize("kind", ["long", "string"])
@pytest.mark.parametrize("lang", ["en", None])
def test_pipeline_keeps_each_row_once(spark, scratch_dir, kind, lang):
    draw = random.Random(4)
    item, plain, copied = prose(draw, 30), [prose(draw) for _ in range(4)], prose(draw)
    # The credential is made up for the test.
    secret = f"{prose(draw)} password=abcdefgh12345678"
    rows = [(1, plain[0]), (1, plain[1]), (None, plain[2]), (None, plain[3]), (2, copied), (2, copied), (3, copied), (None, copied),
            (4, f"{prose(draw, 20)} {item} {prose(draw, 20)}"), (None, f"{item} {prose(draw, 9)}"), (None, secret)]
    name = (lambda i: i) if kind == "long" else (lambda i: None if i is None else f"u-{i}")
    spark.createDataFrame([(name(i), t, lang, "s", len(t)) for i, t in rows], DOCUMENTS.format(kind)).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = joined(corpus_pipeline.run(spark, scratch_dir).collect())
    texts = [t for _, t in got]
    assert sorted(texts) == sorted([*plain, copied, secret[:secret.rindex("password")] + "[secret]"])
    assert {(i, t) for i, t in got if t in plain} == {(name(i), t) for i, t in rows[:4]}


def test_signs_are_no_letters():
    model = language_id.LanguageModel([("en", "the", 5), ("de", "der", 5)])
    for text in ("½", "²", "Ⅷ 12", "", "___"):
        assert model.predict(text) == ("und", 0.0)
    assert model.predict("½ the")[0] == "en"


def test_rows_without_id_are_scored_each(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b"), (1, "a b c")], "doc_id long, text string")
    got = language_model.score_documents(rows).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 2), (0, 3), (1, 3)]
