r"""Reference SQL (DuckDB dialect) for the social stream jobs.

Lateness is a window over arrival order here, with windows aligned by epoch
microsecond arithmetic; JSON types come from ``json_type``."""

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?"


def _event_time(text: str) -> str:
    t = f"replace({text}, '\"', '')"
    zoned = f"CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {t} ELSE {t} || 'Z' END"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END, "
            f"msg_time)")


def _msgs(tbl: str) -> str:
    return f"""
m AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM {tbl}),
q AS (SELECT *, coalesce(try(json_valid(msg_value)) AND try(json_type(msg_value)) = 'OBJECT', false) AS value_ok,
             CASE WHEN coalesce(try(json_valid(msg_value)) AND try(json_type(msg_value)) = 'OBJECT', false)
                  THEN msg_value::JSON END AS v
      FROM m)"""


_TWEETS = "WITH " + _msgs("tweet_messages") + f""",
h AS (
  SELECT *, json_extract(v, '$.hashtags') AS hj FROM q),
a AS (
  SELECT *, CASE WHEN json_type(hj) = 'ARRAY' THEN hj
                 WHEN json_type(hj) = 'VARCHAR' AND coalesce(try(json_valid(hj ->> '$')), false)
                      AND json_type(hj ->> '$') = 'ARRAY' THEN (hj ->> '$')::JSON END AS arr
  FROM h),
t AS (
  SELECT topic, msg_partition, msg_offset, msg_time, value_ok, v ->> '$.id' AS tweet_id,
         v ->> '$.user_posted' AS user_posted, v ->> '$.description' AS description,
         v ->> '$.date_posted' AS date_posted,
         {_event_time("(v ->> '$.date_posted')")} AS event_time,
         coalesce([lower(x ->> '$') FOR x IN CAST(arr AS JSON[]) IF json_type(x) = 'VARCHAR'], []::VARCHAR[]) AS tags
  FROM a),
e AS (SELECT *, list_has_any(tags, ['ufctampa', 'ufc', 'espn', 'mma']) AS matches FROM t)"""


def _late(w: int) -> str:
    return (f"coalesce(make_timestamp((epoch_us(event_time) // {w * 1000000} + 1) * {w * 1000000}) "
            f"<= make_timestamp(epoch_us(max(event_time) OVER arrival)) - INTERVAL 5 SECONDS, false)")


_LATE_TWEETS = _TWEETS + f""",
l AS (
  SELECT *, {_late(5)} AS late_5s, {_late(10)} AS late_10s FROM e
  WINDOW arrival AS (ORDER BY msg_time, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def _windows(src: str, w: int, cond: str, name: str, keys: str = "") -> str:
    k = f", {keys}" if keys else ""
    return f"""
SELECT make_timestamp((epoch_us(event_time) // {w * 1000000}) * {w * 1000000}) AS window_start,
       make_timestamp((epoch_us(event_time) // {w * 1000000} + 1) * {w * 1000000}) AS window_end{k},
       count(*) FILTER (WHERE {cond}) AS {name}
FROM {src} GROUP BY ALL HAVING count(*) FILTER (WHERE {cond}) > 0"""


TWEET_EVENTS = _TWEETS + """
SELECT msg_partition, msg_offset, msg_time, value_ok, tweet_id, user_posted, event_time, tags, matches FROM e"""

LATE_TWEETS = _LATE_TWEETS + " SELECT msg_partition, msg_offset, event_time, late_5s, late_10s FROM l"

MATCHED_HASHTAGS = _TWEETS + """
SELECT msg_partition, msg_offset, (pos - 1)::INTEGER AS position, event_time, hashtag FROM (
  SELECT msg_partition, msg_offset, event_time, unnest(tags) AS hashtag, generate_subscripts(tags, 1) AS pos FROM e)
WHERE hashtag IN ('ufctampa', 'ufc', 'espn', 'mma')"""

TOTAL_MATCHING_TWEETS = _TWEETS + " SELECT count(*) FILTER (WHERE matches) AS matching_tweets FROM e"

MATCHING_TWEET_WINDOWS = _LATE_TWEETS + _windows("l", 5, "matches AND NOT late_5s", "matching_tweets")

TWEET_RATE = _LATE_TWEETS + """,
r AS (""" + _windows("l", 10, "matches AND NOT late_10s", "matching_tweets") + """)
SELECT window_start, window_end, matching_tweets, matching_tweets / 10.0 AS tweets_per_second FROM r"""

HASHTAG_WINDOW_JOB = _LATE_TWEETS + """,
x AS (SELECT event_time, unnest(tags) AS hashtag FROM l WHERE NOT late_5s),
y AS (SELECT * FROM x WHERE hashtag IN ('ufctampa', 'ufc', 'espn', 'mma'))""" + \
    _windows("y", 5, "true", "tag_count", "hashtag")

HASHTAG_COUNTER_JOB = _TWEETS + """
SELECT msg_partition, msg_offset, coalesce(user_posted, 'unknown') AS "user", coalesce(left(date_posted, 19), '') AS date,
       tags, CASE WHEN length(coalesce(description, '')) > 80 THEN left(description, 80) || '...'
                  ELSE coalesce(description, '') END AS text
FROM e WHERE matches"""

_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

_COMMENTS = "WITH " + _msgs("comment_messages") + f""",
c AS (
  SELECT topic, msg_partition, msg_offset, msg_time, value_ok, v ->> '$.post_id' AS post_id,
         v ->> '$.user_name' AS user_name, v ->> '$.comment_text' AS comment_text,
         v ->> '$.date_created' AS date_created,
         {_event_time("(v ->> '$.date_created')")} AS event_time,
         json_type(v, '$.num_likes') AS lt, json_type(v, '$.num_replies') AS rt,
         CASE WHEN json_type(v, '$.num_likes') IN {_NUMERIC} THEN (v -> '$.num_likes')::DOUBLE END AS num_likes,
         CASE WHEN json_type(v, '$.num_replies') IN {_NUMERIC} THEN (v -> '$.num_replies')::DOUBLE END AS num_replies
  FROM q),
ce AS (
  SELECT *, CASE WHEN NOT value_ok OR (lt IS NOT NULL AND lt NOT IN {_NUMERIC})
                      OR (rt IS NOT NULL AND rt NOT IN {_NUMERIC}) THEN 'error'
                 WHEN coalesce(num_likes, 0) + coalesce(num_replies, 0) >= 10 THEN 'high_engagement'
                 WHEN coalesce(num_likes, 0) + coalesce(num_replies, 0) >= 5 THEN 'medium_engagement'
                 WHEN coalesce(num_likes, 0) + coalesce(num_replies, 0) >= 1 THEN 'low_engagement'
                 ELSE 'zero_engagement' END AS tier
  FROM c)"""

_LATE_COMMENTS = _COMMENTS + f""",
l AS (
  SELECT *, {_late(30)} AS late_30s, {_late(60)} AS late_60s FROM ce
  WINDOW arrival AS (ORDER BY msg_time, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

COMMENT_EVENTS = _COMMENTS + """
SELECT msg_partition, msg_offset, msg_time, value_ok, post_id, event_time, num_likes, num_replies, tier FROM ce"""

TOTAL_COMMENTS = _COMMENTS + " SELECT count(*) AS comments FROM ce"

LIKED_COMMENTS = _COMMENTS + " SELECT count(*) FILTER (WHERE num_likes > 0) AS liked FROM ce"

POPULAR_COMMENTS = _LATE_COMMENTS + _windows("l", 30, "num_likes > 0 AND NOT late_30s", "liked_comments")

COMMENT_WINDOW_JOB = _LATE_COMMENTS + _windows("l", 60, "NOT late_60s", "comments")

ENGAGEMENT_WINDOW_JOB = _LATE_COMMENTS + _windows("l", 30, "NOT late_30s", "comments", "tier")

COMMENT_COUNTER_JOB = _COMMENTS + """
SELECT msg_partition, msg_offset, coalesce(user_name, 'Unknown') AS "user", coalesce(left(date_created, 19), '') AS date,
       num_likes AS likes, num_replies AS replies,
       CASE WHEN length(coalesce(comment_text, '')) > 100 THEN left(comment_text, 100) || '...'
            ELSE coalesce(comment_text, '') END AS text
FROM ce WHERE value_ok"""

_CLEAN = """
WITH tw AS (
  SELECT file_name, row_index, coalesce(id, '') AS ident, coalesce(user_posted, '') AS "user",
         coalesce(description, '') AS "text", coalesce(date_posted, '') AS posted, coalesce(hashtags, '') AS hashtags,
         CASE WHEN likes IS NULL OR likes = '' THEN 0.0 ELSE TRY_CAST(trim(likes) AS DOUBLE) END AS likes,
         NULL::DOUBLE AS replies
  FROM post_exports WHERE starts_with(file_name, 'twitter')
    AND NOT (id IS NULL AND user_posted IS NULL AND description IS NULL AND date_posted IS NULL
             AND hashtags IS NULL AND likes IS NULL)),
fb AS (
  SELECT file_name, row_index, coalesce(post_id, '') AS ident, coalesce(user_name, '') AS "user",
         coalesce(comment_text, '') AS "text", coalesce(date_created, '') AS posted, NULL::VARCHAR AS hashtags,
         CASE WHEN num_likes IS NULL OR num_likes = '' THEN 0.0 ELSE TRY_CAST(trim(num_likes) AS DOUBLE) END AS likes,
         CASE WHEN num_replies IS NULL OR num_replies = '' THEN 0.0 ELSE TRY_CAST(trim(num_replies) AS DOUBLE) END AS replies
  FROM post_exports WHERE starts_with(file_name, 'facebook')
    AND NOT (post_id IS NULL AND user_name IS NULL AND comment_text IS NULL AND date_created IS NULL
             AND num_likes IS NULL AND num_replies IS NULL)),
u AS (SELECT * FROM tw UNION ALL SELECT * FROM fb),
cp AS (
  SELECT file_name, row_index, row_number() OVER (PARTITION BY file_name ORDER BY row_index) - 1 AS position,
         ident, "user", "text", posted, hashtags, likes, replies
  FROM u),
pk AS (
  SELECT *, CASE WHEN starts_with(file_name, 'twitter') AND ident <> '' AND coalesce(TRY_CAST(trim(ident) AS DOUBLE) <> 0, true)
                 THEN ident
                 WHEN starts_with(file_name, 'facebook') AND ident <> '' THEN ident
                 ELSE 'record_' || position END AS message_key
  FROM cp)"""

CLEAN_POSTS = _CLEAN + " SELECT file_name, row_index, position, ident, \"user\", \"text\", posted, hashtags, likes, replies FROM cp"

POST_KEYS = _CLEAN + " SELECT file_name, row_index, message_key FROM pk"

SOCIAL_POST_LOADER_JOB = _CLEAN + """
SELECT file_name, row_index AS _record_id, message_key,
       CASE WHEN starts_with(file_name, 'twitter') THEN 'twitter' ELSE 'facebook' END AS _source FROM pk"""


POST_ENGAGEMENT = _COMMENTS + """
SELECT post_id, count(*) AS comments, count(DISTINCT user_name) AS commenters, coalesce(sum(num_likes), 0) AS likes,
       coalesce(sum(num_replies), 0) AS replies, min(event_time) AS first_comment, max(event_time) AS last_comment
FROM ce WHERE value_ok AND post_id <> '' GROUP BY post_id"""

TRENDING_HASHTAGS_JOB = _TWEETS + """,
tg AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
         ltrim(trim(unnest(tags), ' '), '#') AS hashtag
  FROM e),
hc AS (SELECT hour_start, hashtag, count(*) AS tweets FROM tg WHERE hashtag <> '' GROUP BY ALL),
g AS (
  SELECT c.*, coalesce(p.tweets, 0) AS previous_tweets
  FROM hc c LEFT JOIN hc p ON p.hashtag = c.hashtag AND p.hour_start = c.hour_start - INTERVAL 1 HOUR)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY tweets - previous_tweets DESC, tweets DESC, hashtag) AS rank,
       hashtag, tweets, previous_tweets
FROM g WHERE tweets > previous_tweets QUALIFY rank <= 10"""
