"""DuckDB reference queries for the output of the streaming jobs after they process an entire input table."""

from forumlens.plans import inputs_sql as sql
from forumlens.plans.reports_sql import HASHTAG_OCCURRENCES, HOURLY_SENTIMENT
from forumlens.plans.sentiment_sql import sentiment_scores_query

STREAM_INGEST = f"""
SELECT * EXCLUDE (fetched_at, stop), {sql.strict_text("text", "stop")} AS clean_text
FROM (SELECT *, {sql.stop_list("clean")} AS stop FROM ({sql.FEED_POSTS}))
"""

STREAM_DEDUPE_WITHIN = f"""
WITH RECURSIVE sightings AS (SELECT DISTINCT * FROM ({sql.FEED_POSTS})),
kept AS (
    SELECT post_id, min(fetched_at) AS fetched_at FROM sightings GROUP BY post_id
    UNION ALL
    SELECT later.post_id, min(later.fetched_at)
    FROM kept JOIN sightings AS later
        ON later.post_id = kept.post_id AND later.fetched_at >= kept.fetched_at + INTERVAL 24 HOUR
    GROUP BY later.post_id
)
SELECT * EXCLUDE (fetched_at, stop), {sql.strict_text("text", "stop")} AS clean_text, fetched_at
FROM (SELECT *, {sql.stop_list("clean")} AS stop FROM sightings SEMI JOIN kept USING (post_id, fetched_at))
"""

STREAM_UPSERT_FEATURES = f"""
WITH posts AS (SELECT *, {sql.basic_text("text")} AS clean_text FROM ({sql.LATEST_FEED_POSTS}))
SELECT post_id, fetched_at, score, num_comments, clean_text, sent_compound,
       len({sql.whitespace_tokens("clean_text")}) AS word_count, {sql.ENGAGEMENT} AS engagement_raw
FROM posts JOIN ({sentiment_scores_query("posts", "clean_text")}) USING (post_id)
"""

STREAM_HOURLY_SENTIMENT = (
    f'SELECT date, hour, "count", mean_sentiment FROM ({HOURLY_SENTIMENT})'
)

STREAM_HASHTAG_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, hashtag, count(*) AS "count"
FROM (
    SELECT hashtag, time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({HASHTAG_OCCURRENCES})
)
GROUP BY window_start, hashtag
"""

STREAM_MENTION_GRAPH = f"""
SELECT src, dst, count(DISTINCT post_id) AS n_posts, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, author AS src, unnest({sql.mentions("text")}) AS dst FROM ({sql.FEED_POSTS}))
GROUP BY src, dst
"""
