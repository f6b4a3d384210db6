"""Reference SQL (DuckDB dialect) for the movie-graph jobs.  Walks are
enumerated by explicit self-joins with relationship row numbers; the
shortest path is a bounded recursion over (node, path) keeping the smallest
path per node and level."""

MOVIE_GRAPH_NODES = """
SELECT member_id AS node_id, 'User' AS label, name,
       map_from_entries(list_filter([struct_pack(k := 'age_group', v := age_group)], lambda x: x.v IS NOT NULL)) AS props
FROM members
UNION ALL
SELECT movie_id, 'Movie', title,
       map_from_entries(list_filter([struct_pack(k := 'genre', v := genre),
                                     struct_pack(k := 'release_year', v := CAST(release_year AS VARCHAR))],
                                    lambda x: x.v IS NOT NULL))
FROM movies
UNION ALL
SELECT actor_id, 'Actor', name, map_from_entries([]::STRUCT(k VARCHAR, v VARCHAR)[]) FROM actors"""

MOVIES_BY_GENRE = "SELECT movie_id, title, genre FROM movies WHERE genre = 'Sci-Fi'"

MOVIE_GRAPH_ADJACENCY = """
SELECT node_id, neighbor_id, rel_type, count(*) AS rel_count FROM (
  SELECT src_id AS node_id, dst_id AS neighbor_id, rel_type FROM graph_rels WHERE rel_type IN ('VIEWED', 'ACTED_IN')
  UNION ALL
  SELECT dst_id, src_id, rel_type FROM graph_rels WHERE rel_type IN ('VIEWED', 'ACTED_IN') AND src_id <> dst_id)
GROUP BY ALL"""

FRIENDS_WITHIN_TWO_HOPS = """
WITH f AS (SELECT src_id, dst_id, row_number() OVER () AS rid FROM graph_rels WHERE rel_type = 'IS_FRIENDS_WITH'),
adj AS (SELECT src_id AS a, dst_id AS b, rid FROM f UNION ALL SELECT dst_id, src_id, rid FROM f WHERE src_id <> dst_id),
w1 AS (SELECT b AS e, rid AS r1 FROM adj WHERE a = 'U7'),
w2 AS (SELECT adj.b AS e FROM w1 JOIN adj ON adj.a = w1.e AND adj.rid <> w1.r1),
w AS (SELECT e, 1 AS hops FROM w1 UNION ALL SELECT e, 2 FROM w2)
SELECT (SELECT name FROM members WHERE member_id = 'U7') AS starting_user, w.e AS connected_id,
       m.name AS connected_user, w.hops::INTEGER AS degrees_away
FROM w JOIN members m ON m.member_id = w.e WHERE w.e <> 'U7'"""

_CONN = """
WITH c AS (
  SELECT dst_id, count(*) FILTER (WHERE rel_type = 'VIEWED') AS uw, count(*) FILTER (WHERE rel_type = 'ACTED_IN') AS ac,
         count(*) AS tc
  FROM graph_rels GROUP BY dst_id),
mc AS (
  SELECT movie_id, title, coalesce(uw, 0) AS users_watched, coalesce(ac, 0) AS actors,
         coalesce(tc, 0) AS total_connections
  FROM movies LEFT JOIN c ON c.dst_id = movies.movie_id)"""

MOVIE_CONNECTIONS = _CONN + " SELECT * FROM mc"

TOP_CONNECTED_MOVIES = _CONN + """
SELECT (row_number() OVER (ORDER BY total_connections DESC, movie_id))::INTEGER AS rank, * FROM mc
QUALIFY rank <= 3"""

SHORTEST_VIEWING_PATH = """
WITH RECURSIVE adj AS (
  SELECT DISTINCT a, b FROM (
    SELECT src_id AS a, dst_id AS b FROM graph_rels WHERE rel_type IN ('VIEWED', 'ACTED_IN')
    UNION ALL SELECT dst_id, src_id FROM graph_rels WHERE rel_type IN ('VIEWED', 'ACTED_IN'))),
bfs(node, path, lvl) AS (
  SELECT 'U7', ['U7'], 0
  UNION ALL
  SELECT node, path, lvl FROM (
    SELECT adj.b AS node, min(list_append(bfs.path, adj.b)) AS path, bfs.lvl + 1 AS lvl
    FROM bfs JOIN adj ON adj.a = bfs.node
    WHERE NOT list_contains(bfs.path, adj.b) AND bfs.lvl < 12
      AND NOT EXISTS (SELECT 1 FROM bfs b2 WHERE b2.node = 'U8')
    GROUP BY adj.b, bfs.lvl)),
first_seen AS (SELECT node, min(lvl) AS lvl FROM bfs GROUP BY node),
best AS (SELECT b.node, min(b.path) AS path, b.lvl FROM bfs b JOIN first_seen f USING (node, lvl) GROUP BY b.node, b.lvl),
hit AS (SELECT path, lvl FROM best WHERE node = 'U8' ORDER BY lvl LIMIT 1),
steps AS (SELECT unnest(path) AS node_id, generate_subscripts(path, 1) AS pos, path, lvl FROM hit),
named AS (
  SELECT steps.*, CASE WHEN m.member_id IS NOT NULL THEN 'User: ' || m.name
                       WHEN mv.movie_id IS NOT NULL THEN 'Movie: ' || mv.title
                       ELSE 'Actor: ' || a.name END AS text
  FROM steps LEFT JOIN members m ON m.member_id = steps.node_id LEFT JOIN movies mv ON mv.movie_id = steps.node_id
  LEFT JOIN actors a ON a.actor_id = steps.node_id)
SELECT path AS node_ids, list(text ORDER BY pos) AS connection_path, lvl::INTEGER AS hop_count
FROM named GROUP BY path, lvl"""


ALSO_WATCHED_MOVIES = """
WITH v AS (SELECT DISTINCT src_id AS member, dst_id AS movie FROM graph_rels WHERE rel_type = 'VIEWED'),
n AS (SELECT movie, count(*) AS viewers FROM v GROUP BY movie),
s AS (
  SELECT a.movie AS movie_id, b.movie AS similar_id, count(*) AS shared_viewers
  FROM v a JOIN v b ON a.member = b.member AND a.movie <> b.movie GROUP BY ALL),
r AS (
  SELECT s.*, shared_viewers / (x.viewers + y.viewers - shared_viewers) AS similarity
  FROM s JOIN n x ON x.movie = s.movie_id JOIN n y ON y.movie = s.similar_id),
k AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, shared_viewers DESC, similar_id) AS rank FROM r)
SELECT k.movie_id, rank, similar_id, title AS similar_title, shared_viewers, similarity
FROM k LEFT JOIN movies m ON m.movie_id = k.similar_id WHERE rank <= 5"""
