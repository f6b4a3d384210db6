"""Predict what members would give movies that they have not rated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rated_pairs(relations: DataFrame) -> DataFrame:
    """``member_id, movie_id, actual_rating``: the mean of all ratings that a
    member gave a movie."""
    return (relations.where("rel_type = 'VIEWED' and rating is not null")
            .groupBy(F.col("src_id").alias("member_id"), F.col("dst_id").alias("movie_id")).agg(F.avg("rating").alias("actual_rating")))


@dataclass(frozen=True)
class RatingModel:
    """The mean rating, how far each movie lies from it, and how far each
    member's ratings lie from what their movies usually get.

    Movies and members with few ratings are drawn towards the mean: ``caution``
    ratings that equal it are thought to be there as well.  The model keeps
    sums instead of differences, so that one rating can be taken out again and
    a pair be predicted as if it had never been rated.
    """

    overall: DataFrame
    movies: DataFrame
    members: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame, caution: float = 10.0) -> RatingModel:
        """Learn from the rows of :func:`rated_pairs`."""
        sums = [F.sum("actual_rating").alias("stars"), F.count("*").alias("ratings")]
        movies = pairs.groupBy("movie_id").agg(*sums)
        weight = F.col("ratings") + caution
        usual = movies.select("movie_id", (F.col("stars") / weight).alias("movie_stars"), (F.col("ratings") / weight).alias("movie_share"))
        members = pairs.join(usual, "movie_id").groupBy("member_id").agg(
            *sums, F.sum("movie_stars").alias("movie_stars"), F.sum("movie_share").alias("movie_share"))
        return cls(pairs.agg(*sums).withColumn("caution", F.lit(caution)), movies, members)

    def save(self, path: str) -> None:
        for name, part in vars(self).items():
            part.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in ("overall", "movies", "members")))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows with ``member_id, movie_id`` and
        ``actual_rating``.  Where that is not null the pair's own rating is taken out of
        the model first.  Null if the model knows no other rating."""
        total = self.overall.first()
        caution = total["caution"]
        rows = pairs.join(self.movies.select("movie_id", F.struct("stars", "ratings").alias("_movie")), "movie_id", "left").join(
            self.members.select("member_id", F.struct("stars", "ratings", "movie_stars", "movie_share").alias("_member")), "member_id", "left")

        def known(part: str, name: str) -> F.Column:
            return F.coalesce(F.col(part)[name], F.lit(0.0))

        own, one = F.coalesce("actual_rating", F.lit(0.0)), F.col("actual_rating").isNotNull().cast("int")
        mean = F.try_divide(F.lit(total["stars"] or 0.0) - own, F.lit(total["ratings"]) - one)
        weight = known("_movie", "ratings") + caution
        stars, ratings = known("_movie", "stars") - own, known("_movie", "ratings") - one
        movie = (stars - ratings * mean) / (ratings + caution)
        others = known("_member", "ratings") - one
        expected = known("_member", "movie_stars") - one * known("_movie", "stars") / weight
        share = known("_member", "movie_share") - one * known("_movie", "ratings") / weight
        member = (known("_member", "stars") - own - others * mean - expected + share * mean) / (others + caution)
        return rows.select(*pairs.columns, (mean + movie + member).alias("predicted_rating"))
