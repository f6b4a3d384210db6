"""Reference SQL (DuckDB dialect) for the degree jobs, over the input tables
registered as views under their own names.  Tests run each statement and
compare it with the Spark job of the same name."""

_EDGES = "SELECT dataset, source, target FROM graph_edges WHERE source IS NOT NULL AND target IS NOT NULL"
_DEG = f"SELECT dataset, target AS node_id, count(*) AS in_degree FROM ({_EDGES}) GROUP BY dataset, target"
_DIST = f"SELECT dataset, in_degree, count(*) AS node_count FROM ({_DEG}) GROUP BY dataset, in_degree"

IN_DEGREE = _DEG

OUT_DEGREE = f"SELECT dataset, source AS node_id, count(*) AS out_degree FROM ({_EDGES}) GROUP BY dataset, source"

DEGREE_DISTRIBUTION = _DIST


def _stats(deg: str) -> str:
    """Statistics from per-node ranks (not from the histogram, as Spark does)."""
    return f"""
WITH r AS (
  SELECT dataset, in_degree,
         row_number() OVER (PARTITION BY dataset ORDER BY in_degree) AS rn,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM ({deg}))
SELECT dataset, sum(in_degree)::BIGINT AS total_edges, count(*) AS total_nodes,
       max(in_degree) AS max_in_degree, min(in_degree) AS min_in_degree,
       avg(in_degree) AS avg_in_degree,
       min(in_degree) FILTER (WHERE rn * 2 >= n) AS median_in_degree,
       min(in_degree) FILTER (WHERE rn * 100 >= n * 95) AS p95_in_degree
FROM r GROUP BY dataset"""


DEGREE_STATS = _stats(_DEG)

DEGREE_TAIL_PROFILE = f"""
SELECT dataset, count(*) AS total_nodes,
       count(*) FILTER (WHERE in_degree <= 5) AS low_nodes,
       100.0 * count(*) FILTER (WHERE in_degree <= 5) / count(*) AS low_percent,
       count(*) FILTER (WHERE in_degree > 20) AS high_nodes,
       100.0 * count(*) FILTER (WHERE in_degree > 20) / count(*) AS high_percent,
       (100.0 * count(*) FILTER (WHERE in_degree <= 5) / count(*) > 70
        AND 100.0 * count(*) FILTER (WHERE in_degree > 20) / count(*) < 10) AS heavy_tail
FROM ({_DEG}) GROUP BY dataset"""

TOP_DEGREES = f"""
SELECT dataset, rank::INTEGER AS rank, in_degree, node_count, node_percent FROM (
  SELECT dataset, in_degree, node_count,
         100.0 * node_count / sum(node_count) OVER (PARTITION BY dataset) AS node_percent,
         row_number() OVER (PARTITION BY dataset ORDER BY node_count DESC, in_degree) AS rank
  FROM ({_DIST})) WHERE rank <= 5"""

DEGREE_LOGLOG = f"""
SELECT dataset, in_degree, node_count, log10(in_degree) AS log_degree, log10(node_count) AS log_count
FROM ({_DIST})"""

PART_ORDER_IN_DEGREE = """
SELECT in_degree, count(*) AS node_count FROM (
  SELECT l_orderkey, count(*) AS in_degree FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_orderkey IS NOT NULL GROUP BY l_orderkey)
GROUP BY in_degree"""

_PROBE = r"""
WITH l AS (
  SELECT dataset, file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM edge_lines),
f AS (
  SELECT *, string_split(t, chr(9)) AS f0, string_split(t, ' ') AS f1, string_split(t, ',') AS f2
  FROM l WHERE NOT starts_with(t, '#')),
ok AS (
  SELECT *,
    coalesce(len(f0) >= 2 AND regexp_full_match(f0[1], '[0-9]+') AND regexp_full_match(f0[2], '[0-9]+')
      AND TRY_CAST(f0[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f0[2] AS BIGINT) IS NOT NULL, false) AS ok0,
    coalesce(len(f1) >= 2 AND regexp_full_match(f1[1], '[0-9]+') AND regexp_full_match(f1[2], '[0-9]+')
      AND TRY_CAST(f1[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f1[2] AS BIGINT) IS NOT NULL, false) AS ok1,
    coalesce(len(f2) >= 2 AND regexp_full_match(f2[1], '[0-9]+') AND regexp_full_match(f2[2], '[0-9]+')
      AND TRY_CAST(f2[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f2[2] AS BIGINT) IS NOT NULL, false) AS ok2
  FROM f),
sep AS (
  SELECT file_name,
         CASE WHEN bool_or(ok0) THEN 0 WHEN bool_or(ok1) THEN 1 WHEN bool_or(ok2) THEN 2 END AS s
  FROM ok GROUP BY file_name)"""

READ_EDGE_FILES = _PROBE + """,
picked AS (
  SELECT ok.dataset, ok.file_name, ok.line_no,
         CASE sep.s WHEN 0 THEN f0 WHEN 1 THEN f1 ELSE f2 END AS fs,
         CASE sep.s WHEN 0 THEN ok0 WHEN 1 THEN ok1 ELSE ok2 END AS good
  FROM ok JOIN sep USING (file_name) WHERE sep.s IS NOT NULL)
SELECT dataset, file_name, line_no, CAST(fs[1] AS BIGINT) AS source, CAST(fs[2] AS BIGINT) AS target
FROM picked WHERE good"""

EDGE_FILE_SEPARATORS = _PROBE + """,
picked AS (
  SELECT ok.dataset, ok.file_name,
         CASE sep.s WHEN 0 THEN 'tab' WHEN 1 THEN 'space' WHEN 2 THEN 'comma' END AS separator,
         coalesce(CASE sep.s WHEN 0 THEN ok0 WHEN 1 THEN ok1 WHEN 2 THEN ok2 END, false) AS good
  FROM ok JOIN sep USING (file_name))
SELECT dataset, file_name, any_value(separator) AS separator, count(good) AS candidate_lines,
       count(*) FILTER (WHERE good) AS parsed_lines, count(*) FILTER (WHERE NOT good) AS skipped_lines
FROM (SELECT dataset, file_name, separator, good FROM picked
      UNION ALL SELECT DISTINCT dataset, file_name, NULL, NULL::BOOLEAN FROM edge_lines)
GROUP BY dataset, file_name"""

EDGE_FILE_PROFILE = r"""
SELECT dataset, file_name, count(*) AS total_lines,
       count(*) FILTER (WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
                        AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')) AS data_lines,
       sum(strlen(line) + 1) / 1048576.0 AS size_mib
FROM edge_lines GROUP BY dataset, file_name"""

EDGE_FILE_IN_DEGREE_JOB = _stats(
    f"SELECT dataset, target, count(*) AS in_degree FROM ({READ_EDGE_FILES}) GROUP BY dataset, target")

HADOOP_IN_DEGREE_JOB = r"""
WITH t AS (SELECT dataset, regexp_extract_all(line, '[^ \t\r\n]+') AS tok FROM edge_lines)
SELECT dataset, tok[2] AS node_id, count(*) AS in_degree FROM t WHERE len(tok) = 2 GROUP BY dataset, tok[2]"""

COMPARE_GRAPHS = """
WITH files AS (SELECT dataset || '_files' AS dataset, source, target FROM (""" + READ_EDGE_FILES + """)),
e AS (
  SELECT dataset, source, target FROM graph_edges WHERE source IS NOT NULL AND target IS NOT NULL
  UNION ALL SELECT * FROM files
  UNION ALL SELECT 'part_order', l_partkey, l_orderkey FROM lineitem WHERE l_partkey IS NOT NULL AND l_orderkey IS NOT NULL),
d AS (SELECT dataset, target, count(*) AS in_degree FROM e GROUP BY dataset, target),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY in_degree) AS rn,
             count(*) OVER (PARTITION BY dataset) AS n FROM d)
SELECT dataset, sum(in_degree)::BIGINT AS total_edges, count(*) AS total_nodes, max(in_degree) AS max_in_degree,
       avg(in_degree) AS avg_in_degree, min(in_degree) FILTER (WHERE rn * 2 >= n) AS median_in_degree
FROM r GROUP BY dataset"""

OUT_DEGREE_STATS = """
WITH d AS (SELECT dataset, source, count(*) AS out_degree FROM graph_edges
           WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY dataset, source),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY out_degree) AS rn,
             count(*) OVER (PARTITION BY dataset) AS n FROM d)
SELECT dataset, sum(out_degree)::BIGINT AS total_edges, count(*) AS total_nodes, max(out_degree) AS max_out_degree,
       min(out_degree) AS min_out_degree, avg(out_degree) AS avg_out_degree,
       min(out_degree) FILTER (WHERE rn * 2 >= n) AS median_out_degree,
       min(out_degree) FILTER (WHERE rn * 100 >= n * 95) AS p95_out_degree
FROM r GROUP BY dataset"""
