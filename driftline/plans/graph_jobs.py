"""Movie-graph jobs over ``members``, ``movies``, ``actors`` and ``graph_rels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import graph as G
from driftline.operators.ratings import RatingModel, rated_pairs
from driftline.operators.recommendations import also_watched, friend_recommendations
from driftline.session import new_output_dir, table
from driftline.sources.sinks import write_parquet

VIEWING_TYPES = ["VIEWED", "ACTED_IN"]
FRIENDSHIP = "IS_FRIENDS_WITH"
GENRE = "Sci-Fi"
START_MEMBER = "U7"
PATH_FROM, PATH_TO = "U7", "U8"


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.node_table([
        (table(spark, data_dir, "members"), "User", "member_id", "name", ["age_group"]),
        (table(spark, data_dir, "movies"), "Movie", "movie_id", "title", ["genre", "release_year"]),
        (table(spark, data_dir, "actors"), "Actor", "actor_id", "name", []),
    ])


def _edges(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    rels = table(spark, data_dir, "graph_rels")
    # Filter before numbering: the numbering pass caches its input, so a
    # later filter could not reach the scan.
    return G.edge_table(rels.filter(F.col("rel_type").isin(*types)) if types else rels)


def _raw_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationships as edges without ids, for counts that need none."""
    return table(spark, data_dir, "graph_rels").select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), F.col("rel_type").alias("type"),
        F.lit(None).cast("string").alias("edge_id"))


def movie_graph_nodes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the node and typed edge tables; return the nodes."""
    out = output_dir or new_output_dir(spark, "movie_graph")
    write_parquet(_edges(spark, data_dir), f"{out}/edges", partition_by=["type"])
    return write_parquet(_nodes(spark, data_dir), f"{out}/nodes", partition_by=["label"]) \
        .select("node_id", "label", "name", "props")


def movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose genre property equals the chosen genre exactly."""
    movies = G.node_table([(table(spark, data_dir, "movies"), "Movie", "movie_id", "title", ["genre"])])
    return G.match_nodes(movies, "Movie", genre=GENRE).select(
        F.col("node_id").alias("movie_id"), F.col("name").alias("title"), F.col("props")["genre"].alias("genre"))


def movie_graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected viewing and acting adjacency with the number of parallel relationships per pair."""
    return G.relationship_counts(_raw_edges(spark, data_dir), VIEWING_TYPES)


def friends_within_two_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members one or two friendship hops from the start member, one row per walk."""
    members = table(spark, data_dir, "members").select("member_id", "name")
    walks = G.k_hop_paths(_edges(spark, data_dir, [FRIENDSHIP]), START_MEMBER, [FRIENDSHIP], max_hops=2)
    start_name = members.filter(F.col("member_id") == START_MEMBER).agg(F.first("name")).scalar()
    ends = walks.join(members, walks.end_id == members.member_id)
    return ends.select(start_name.alias("starting_user"), F.col("end_id").alias("connected_id"),
                       F.col("name").alias("connected_user"), F.col("hops").alias("degrees_away"))


def _connections(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = G.node_table([(table(spark, data_dir, "movies"), "Movie", "movie_id", "title", [])])
    return G.typed_degree(movies, _raw_edges(spark, data_dir), "Movie",
                          {"users_watched": "VIEWED", "actors": "ACTED_IN"})


def movie_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: incoming viewings, actor credits and relationships of any type."""
    return _connections(spark, data_dir).select(
        F.col("node_id").alias("movie_id"), F.col("name").alias("title"), "users_watched", "actors",
        "total_connections")


def top_connected_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three movies with the most incoming relationships."""
    return G.most_connected(_connections(spark, data_dir), 3).select(
        "rank", F.col("node_id").alias("movie_id"), F.col("name").alias("title"), "users_watched", "actors",
        "total_connections")


def shortest_viewing_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shortest path between two members over viewing and acting links, with node names."""
    path = G.shortest_path(_raw_edges(spark, data_dir), PATH_FROM, PATH_TO, VIEWING_TYPES)
    return G.describe_path(path, _nodes(spark, data_dir))


def movie_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each member, the five movies not yet watched that most friends have."""
    titles = table(spark, data_dir, "movies").select("movie_id", "title")
    found = friend_recommendations(table(spark, data_dir, "graph_rels"))
    return found.join(titles, "movie_id", "left").select("member_id", "rank", "movie_id", "title", "friends_watched", "friends_rating")


def also_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the five with the most similar viewers."""
    titles = table(spark, data_dir, "movies").select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    found = also_watched(table(spark, data_dir, "graph_rels"))
    return found.join(titles, "similar_id", "left").select("movie_id", "rank", "similar_id", "similar_title", "shared_viewers", "similarity")


def rating_prediction_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn members' taste from their ratings and store the model; returns
    each rated pair with what the other ratings alone predict.  The root mean
    square error is written beside it."""
    out = output_dir or new_output_dir(spark, "rating_prediction")
    pairs = write_parquet(rated_pairs(table(spark, data_dir, "graph_rels")), f"{out}/ratings")
    RatingModel.fit(pairs).save(f"{out}/model")
    predicted = write_parquet(RatingModel.load(spark, f"{out}/model").predict(pairs), f"{out}/predictions")
    error = F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("actual_rating"), F.lit(2)))).alias("root_mean_square_error")
    write_parquet(predicted.agg(F.count("*").alias("pairs"), error), f"{out}/error")
    return predicted
