"""Declared schemas of the forum tables and of the tables the jobs write.

Raw forum dumps arrive as JSON lines (comments, stories) and as a headered CSV
(hand labels).  Staging never infers types: every reader in this package takes
one of these schemas, so a drifting source is caught at the boundary instead
of silently changing a column type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("stickied", T.BooleanType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("domain", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("selftext", T.StringType()),
    ]
)

# Hand labels stay text end to end: training decides what counts as a label.
HAND_LABELS = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("labeldem", T.StringType()),
        T.StructField("labelgop", T.StringType()),
        T.StructField("labeldjt", T.StringType()),
    ]
)

MAP_REGIONS = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("lower48", T.BooleanType()),
    ]
)

# Labelled comments as the classifiers read them: term bags and 0/1 targets.
TRAINING_ROWS = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("labeldjt", T.StringType()),
        T.StructField("pos_label", T.IntegerType()),
        T.StructField("neg_label", T.IntegerType()),
    ]
)

# Scored comments as persisted between scoring and reporting: no text, no vectors.
SCORED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("cscore", T.LongType()),
        T.StructField("sub_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("sscore", T.LongType()),
        T.StructField("pos", T.DoubleType()),
        T.StructField("neg", T.DoubleType()),
    ]
)

SCORED_COLUMNS = [f.name for f in SCORED.fields]

# Repeated looks at a story's score and comment count.
STORY_CRAWLS = T.StructType(
    [
        T.StructField("story_id", T.StringType()),
        T.StructField("crawled_at", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
    ]
)

# Posts in other forums, compared with each other to find copied texts.
OUTSIDE_POSTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("forum", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
    ]
)

TABLES = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "hand_labels": HAND_LABELS,
    "map_regions": MAP_REGIONS,
    "story_crawls": STORY_CRAWLS,
    "outside_posts": OUTSIDE_POSTS,
}
