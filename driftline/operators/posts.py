"""Exported post files (tweets and comments) before they are published.

Each file is one ``file_name``; twitter files fill six tweet columns and
facebook files six comment columns.  Cleaning drops rows whose own six cells
are all null and fills missing cells: counts become doubles with missing as
0, other cells become ``''``.  Both kinds are mapped onto one schema
(``ident, user, text, posted, hashtags, likes, replies``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numeric import as_double
from driftline.functions.scan import Run, running
from driftline.sources.messages import to_messages

TWEET_TOPIC = "twitter-posts"
COMMENT_TOPIC = "facebook-comments"

# Per source: its own columns mapped onto the common names.
SOURCES = {
    "twitter": {"ident": "id", "user": "user_posted", "text": "description", "posted": "date_posted",
                "hashtags": "hashtags", "likes": "likes"},
    "facebook": {"ident": "post_id", "user": "user_name", "text": "comment_text", "posted": "date_created",
                 "likes": "num_likes", "replies": "num_replies"},
}
NUMERIC = {"likes", "replies"}
COMMON = ["ident", "user", "text", "posted", "hashtags", "likes", "replies"]


def source_of(file_name: F.Column) -> F.Column:
    return F.when(file_name.startswith("twitter"), "twitter").when(file_name.startswith("facebook"), "facebook")


def _count(c: F.Column) -> F.Column:
    return F.when(c.isNull() | (c == ""), 0.0).otherwise(as_double(F.trim(c)))


def clean_posts(exports: DataFrame) -> DataFrame:
    """Kept rows of every file with the common columns and ``position``,
    the 0-based rank among the file's kept rows."""
    parts = []
    for source, cols in SOURCES.items():
        rows = exports.filter(source_of(F.col("file_name")) == source)
        own = list(cols.values())
        rows = rows.filter(F.greatest(*[F.col(c).isNotNull().cast("int") for c in own]) == 1)
        mapped = []
        for name in COMMON:
            if name not in cols:
                mapped.append(F.lit(None).cast("double" if name in NUMERIC else "string").alias(name))
            elif name in NUMERIC:
                mapped.append(_count(F.col(cols[name])).alias(name))
            else:
                mapped.append(F.coalesce(F.col(cols[name]), F.lit("")).alias(name))
        parts.append(rows.select("file_name", "row_index", *mapped))
    kept = parts[0].unionByName(parts[1])
    ranked = running(kept, ["row_index"], [Run("_n", "count")], keys=["file_name"])
    return ranked.select("file_name", "row_index", (F.col("_n") - 1).alias("position"), *COMMON)


def post_records(clean: DataFrame, processed_at: F.Column | None = None) -> DataFrame:
    """Source label, record id (the row number before cleaning, so it has
    gaps), the date without double quotes, and the processing time."""
    return clean.withColumns({
        "_source": source_of(F.col("file_name")), "_record_id": F.col("row_index"),
        "posted_clean": F.regexp_replace("posted", '"', ""),
        "_processed_timestamp": processed_at if processed_at is not None else F.current_timestamp()})


def post_keys(clean: DataFrame) -> DataFrame:
    """The message key: a tweet's id unless empty or numerically zero, a
    comment's post id unless empty, else ``record_<position>``."""
    src = source_of(F.col("file_name"))
    ident = F.col("ident")
    zero = F.coalesce(as_double(F.trim(ident)) == 0, F.lit(False))
    usable = F.when(src == "twitter", (ident != "") & ~zero).otherwise(ident != "")
    return clean.withColumn("message_key", F.when(F.coalesce(usable, F.lit(False)), ident)
                            .otherwise(F.concat(F.lit("record_"), F.col("position").cast("string"))))


def post_messages(records: DataFrame) -> DataFrame:
    """Each record as a keyed JSON message on its source's topic, with the
    source's own field names and the quote-free date."""
    out = []
    for source, cols in SOURCES.items():
        rows = records.filter(F.col("_source") == source)
        topic = TWEET_TOPIC if source == "twitter" else COMMENT_TOPIC
        fields = rows.select(
            "message_key", *[F.col("posted_clean" if name == "posted" else name).alias(col)
                             for name, col in cols.items()],
            "_source", F.date_format("_processed_timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("_processed_timestamp"),
            "_record_id")
        out.append(to_messages(fields, topic, "message_key"))
    return out[0].unionByName(out[1])
