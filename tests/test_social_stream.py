"""Streaming tweet and comment jobs agree with the batch operators and do
not repeat output after a restart."""

from pyspark.sql import functions as F

from driftline.operators import social as S
from driftline.session import table
from driftline.streaming.social_stream import run_comment_stream, run_hashtag_stream
from tests.compare import assert_same


def test_hashtag_stream(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    path = f"{data_dir}/tweet_messages.parquet"
    got = run_hashtag_stream(spark, path, scratch_dir)
    batch = S.with_matches(S.tweet_events(table(spark, data_dir, "tweet_messages")))
    assert_same(got["previews"], S.tweet_preview(batch).toPandas())
    assert got["matching_count"].collect()[0][0] == batch.filter("matches").count()
    # One micro-batch: nothing is late yet, so every target tag is counted.
    tags = S.matched_hashtags(batch).count()
    assert got["hashtag_windows"].agg(F.sum("tag_count")).collect()[0][0] == tags
    again = run_hashtag_stream(spark, path, scratch_dir)
    assert again["previews"].count() == got["previews"].count()
    assert again["hashtag_windows"].count() == got["hashtag_windows"].count()


def test_comment_stream(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    path = f"{data_dir}/comment_messages.parquet"
    got = run_comment_stream(spark, path, scratch_dir)
    batch = S.comment_events(table(spark, data_dir, "comment_messages"))
    assert_same(got["previews"], S.comment_preview(batch).toPandas())
    malformed = {tuple(r) for r in batch.where("not value_ok").select("msg_partition", "msg_offset").collect()}
    assert malformed and {(r.msg_partition, r.msg_offset) for r in got["quarantine"].collect()} == malformed
    row = got["counts"].collect()[0]
    assert (row.comments, row.liked) == (batch.count(), batch.filter(F.col("num_likes") > 0).count())
    assert got["comment_windows"].agg(F.sum("comments")).collect()[0][0] == batch.count()
    again = run_comment_stream(spark, path, scratch_dir)
    assert again["previews"].count() == got["previews"].count()
