"""Movies that a member's friends have watched, and movies with the same viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def friend_recommendations(relations: DataFrame, most: int = 5) -> DataFrame:
    """``member_id, rank, movie_id, friends_watched, friends_rating``: the
    ``most`` movies that a member has not watched and most friends have.

    ``relations`` has ``src_id, rel_type, dst_id, rating``.  Friendship has no
    direction, nobody is their own friend, and repeated friendships are one.
    ``friends_rating`` is the mean over all ratings by those friends; it decides
    between movies watched by equally many (none comes last), then the id does.

    Viewings are first summed up per member and movie, so a much repeated
    viewing moves once, and candidates are counted before they are ranked.
    """
    ends = F.explode(F.array(F.struct(F.col("src_id").alias("member_id"), F.col("dst_id").alias("friend")),
                             F.struct(F.col("dst_id").alias("member_id"), F.col("src_id").alias("friend")))).alias("e")
    friends = relations.where("rel_type = 'IS_FRIENDS_WITH' and src_id <> dst_id").select(ends).select("e.*").distinct()
    viewed = relations.where("rel_type = 'VIEWED'").groupBy(F.col("src_id").alias("friend"), F.col("dst_id").alias("movie_id")).agg(
        F.sum("rating").alias("stars"), F.count("rating").alias("ratings"))
    candidates = friends.join(viewed, "friend").groupBy("member_id", "movie_id").agg(
        F.count("*").alias("friends_watched"), F.try_divide(F.sum("stars"), F.sum("ratings")).alias("friends_rating"))
    unseen = candidates.join(viewed.select(F.col("friend").alias("member_id"), "movie_id"), ["member_id", "movie_id"], "left_anti")
    order = Window.partitionBy("member_id").orderBy(F.desc("friends_watched"), F.desc_nulls_last("friends_rating"), "movie_id")
    return unseen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "member_id", "rank", "movie_id", "friends_watched", "friends_rating")


def also_watched(relations: DataFrame, most: int = 5) -> DataFrame:
    """``movie_id, rank, similar_id, shared_viewers, similarity``: the movies
    that share most viewers with each, in proportion to the viewers of either.

    Viewings are made distinct first, and each pair of movies is counted once,
    in the tasks that find it.  A member adds at most the square of the number
    of movies there are, however popular these may be.
    """
    viewed = relations.where("rel_type = 'VIEWED'").select(F.col("src_id").alias("member_id"), F.col("dst_id").alias("movie_id")).distinct()
    viewers = viewed.groupBy("movie_id").agg(F.count("*").alias("viewers"))
    pairs = (viewed.join(viewed.withColumnRenamed("movie_id", "similar_id"), "member_id").where("movie_id < similar_id")
             .groupBy("movie_id", "similar_id").agg(F.count("*").alias("shared_viewers")))
    known = pairs.join(viewers, "movie_id").join(viewers.select(F.col("movie_id").alias("similar_id"), F.col("viewers").alias("others")), "similar_id")
    alike = (F.col("shared_viewers") / (F.col("viewers") + F.col("others") - F.col("shared_viewers"))).alias("similarity")
    ways = F.explode(F.array(F.struct("movie_id", "similar_id"), F.struct(F.col("similar_id").alias("movie_id"), F.col("movie_id").alias("similar_id"))))
    both = known.select(ways.alias("p"), "shared_viewers", alike).select("p.*", "shared_viewers", "similarity")
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("shared_viewers"), "similar_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "movie_id", "rank", "similar_id", "shared_viewers", "similarity")
