"""DuckDB reference queries for the ingestion plans."""

from forumlens.plans.inputs_sql import (
    FEED_POSTS,
    LATEST_FEED_POSTS,
    NON_SPACE,
    from_epoch,
    from_time_text,
    utc,
)

INGEST_SUBMISSIONS = f"SELECT * EXCLUDE (fetched_at) FROM ({LATEST_FEED_POSTS})"

COLLECT_HOT_POSTS = f"""
SELECT * FROM ({INGEST_SUBMISSIONS})
WHERE subreddit IN ('marketing', 'socialmedia')
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, post_id) <= 100
"""

NEW_LISTING = f"""
SELECT CAST(row_number() OVER (ORDER BY created_utc DESC NULLS LAST, post_id) AS INT) AS position, * EXCLUDE (subreddit)
FROM ({INGEST_SUBMISSIONS})
WHERE subreddit = 'marketing'
QUALIFY position <= 50
"""

INGEST_COUNTS = f"""
SELECT subreddit, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts, count(DISTINCT fetched_at) AS n_polls,
       min(fetched_at) AS first_poll, max(fetched_at) AS last_poll
FROM ({FEED_POSTS})
GROUP BY subreddit
"""

ENGAGEMENT_GROWTH = f"""
SELECT post_id, fetched_at, CAST(row_number() OVER polls AS INT) AS sighting,
       (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER polls)) / 3.6e9 AS hours_since,
       score - lag(score) OVER polls AS score_change,
       num_comments - lag(num_comments) OVER polls AS comment_change,
       CASE WHEN row_number() OVER polls > 1 THEN text IS DISTINCT FROM lag(text) OVER polls END AS text_changed
FROM (SELECT DISTINCT * FROM ({FEED_POSTS}))
WINDOW polls AS (PARTITION BY post_id ORDER BY fetched_at)
"""

UNION_FEEDS = f"""
SELECT 'submissions' AS source, * EXCLUDE (fetched_at) REPLACE ({from_epoch("created_utc")} AS created_utc)
FROM ({FEED_POSTS})
UNION ALL BY NAME
SELECT 'raw_posts' AS source, * REPLACE ({utc("created_utc")} AS created_utc) FROM raw_posts
UNION ALL BY NAME
SELECT 'stored_posts' AS source, * EXCLUDE (_id) REPLACE ({from_epoch("created_utc")} AS created_utc) FROM stored_posts
"""

CHECKED_LINES = f"""
SELECT *, CASE WHEN NOT regexp_matches(coalesce(doc, ''), '{NON_SPACE}') THEN 'empty'
               WHEN fields IS NULL THEN 'not_an_object'
               WHEN json_type(fields, '$.post_id') IS DISTINCT FROM 'VARCHAR' OR (fields ->> '$.post_id') = ''
                   THEN 'no_post_id'
          END AS reason
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(doc AS JSON)) = 'OBJECT' THEN doc END AS fields FROM post_docs)
"""


def _text_field(name: str) -> str:
    return f"CASE WHEN json_type(fields, '$.{name}') = 'VARCHAR' THEN fields ->> '$.{name}' END AS {name}"


def _count_field(name: str) -> str:
    is_integer = f"json_type(fields, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(fields ->> '$.{name}' AS BIGINT) END AS {name}"


SCAN_POST_DOCS = f"""
SELECT line_id, {", ".join(map(_text_field, ("platform", "post_id", "author", "title", "text")))},
       {_count_field("score")},
       CASE WHEN time_type = 'VARCHAR' THEN {from_time_text("time_value")}
            WHEN time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {from_epoch("TRY_CAST(time_value AS DOUBLE)")}
       END AS created_utc,
       {_count_field("num_comments")}
FROM (
    SELECT *, json_type(fields, '$.created_utc') AS time_type, fields ->> '$.created_utc' AS time_value
    FROM ({CHECKED_LINES})
    WHERE reason IS NULL
)
"""

VALIDATE_POST_DOCS = (
    f"SELECT line_id, reason, doc FROM ({CHECKED_LINES}) WHERE reason IS NOT NULL"
)

POST_DOC_FIELDS = f"""
WITH objects AS (SELECT line_id, fields FROM ({CHECKED_LINES}) WHERE fields IS NOT NULL),
entries AS (SELECT line_id, unnest(json_keys(fields)) AS field, unnest(json_type(fields, '$.*')) AS kind FROM objects)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_docs, count(*) / (SELECT count(*) FROM objects) AS share, min(line_id) AS first_line_id
FROM entries
GROUP BY 1, 2
"""
