"""DuckDB reference queries for the store plans."""

from forumlens.plans.ingestion_sql import CHECKED_LINES
from forumlens.plans.inputs_sql import (
    DEDUPLICATED_STORED_POSTS,
    CLEANED_POSTS,
    ENGAGEMENT,
    FEED_POSTS,
    LATEST_FEED_POSTS,
    basic_text,
    from_epoch,
    nan_to_null,
    stop_list,
    utc,
    words,
)

_STORE_WITH_TIMESTAMPS = (
    f"SELECT * REPLACE ({from_epoch('created_utc')} AS created_utc) FROM stored_posts"
)

APPEND_TO_STORE = f"""
SELECT * EXCLUDE (_id) REPLACE ({nan_to_null("created_utc")} AS created_utc) FROM stored_posts
UNION ALL BY NAME
SELECT * EXCLUDE (subreddit, fetched_at) FROM ({FEED_POSTS})
"""

COMPACT_STORE = f"""
SELECT * EXCLUDE (_id) REPLACE ({from_epoch("created_utc")} AS created_utc) FROM ({DEDUPLICATED_STORED_POSTS})
"""

DUPLICATE_KEYS = """
SELECT post_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT post_id, count(*) AS copies FROM stored_posts GROUP BY post_id, title, text, score, num_comments)
GROUP BY post_id
HAVING n_rows > 1
"""

LATEST_POSTS = f"""
SELECT row_number() OVER (ORDER BY created_utc DESC NULLS LAST, post_id, _id) AS position, * EXCLUDE (_id)
FROM ({_STORE_WITH_TIMESTAMPS})
QUALIFY position <= 500
"""

TIME_RANGE_READ = f"""
SELECT *, CAST(created_utc AS DATE) AS date
FROM ({_STORE_WITH_TIMESTAMPS})
WHERE created_utc >= TIMESTAMP '2025-02-10 06:00:00' AND created_utc < TIMESTAMP '2025-02-24 18:00:00'
"""

UPSERT_FEATURES = f"""
WITH updates AS (SELECT *, {ENGAGEMENT} AS engagement_raw FROM ({DEDUPLICATED_STORED_POSTS}))
SELECT post_id, u.author, u.score, {nan_to_null("u.created_utc")} AS created_utc, u.num_comments, campaign,
       engagement_raw
FROM updates AS u LEFT JOIN feature_store USING (post_id)
UNION ALL BY NAME
SELECT * FROM feature_store ANTI JOIN updates USING (post_id)
"""

UPSERT_TALLIES = f"""
WITH polled AS (
    SELECT id AS post_id, {{'author': author, 'score': score, 'comments': num_comments}} AS state, fetched_at,
           1 + ({utc("fetched_at")} >= '2025-03-24')::INT + ({utc("fetched_at")} >= '2025-03-30')::INT AS refresh
    FROM submissions
), states AS (
    SELECT post_id, refresh, arg_max(state, fetched_at) AS state FROM polled GROUP BY post_id, refresh
    UNION ALL
    SELECT post_id, 0, {{'author': author, 'score': score, 'comments': num_comments}} FROM feature_store
), tallies AS (
    SELECT refresh, count(*) FILTER (earlier IS NULL) AS n_new,
           count(earlier) FILTER (earlier IS DISTINCT FROM state) AS n_changed,
           count(*) FILTER (earlier IS NOT DISTINCT FROM state) AS n_same
    FROM (SELECT *, lag(state) OVER (PARTITION BY post_id ORDER BY refresh) AS earlier FROM states)
    GROUP BY refresh
)
SELECT refresh, coalesce(n_new, 0) AS n_new, coalesce(n_changed, 0) AS n_changed, coalesce(n_same, 0) AS n_same,
       (SELECT count(DISTINCT post_id) FROM states WHERE states.refresh <= refreshes.refresh) AS n_posts
FROM (VALUES (1), (2), (3)) AS refreshes (refresh) LEFT JOIN tallies USING (refresh)
"""


def _exported_count(field: str) -> str:
    """Build SQL that parses a JSON number or string as an integer and flags whether the field is non-null."""
    text = f"(fields ->> '$.{field}')"
    json_type = f"json_type(fields, '$.{field}')"
    is_integral_double = f"{json_type} = 'DOUBLE' AND TRY_CAST({text} AS DOUBLE) = TRY_CAST({text} AS BIGINT)"
    is_integer_literal = f"regexp_full_match({text}, '-?(0|[1-9][0-9]*)')"
    value = f"CASE WHEN {is_integer_literal} OR {is_integral_double} THEN TRY_CAST({text} AS BIGINT) END"
    return f"{value} AS {field}, coalesce({json_type}, 'NULL') != 'NULL' AS has_{field}"


_VALIDATED_LINES = f"""
SELECT *, CASE WHEN post_id IS NULL THEN 'no post_id'
               WHEN has_score AND score IS NULL THEN 'score does not fit bigint'
               WHEN has_num_comments AND num_comments IS NULL THEN 'num_comments does not fit bigint'
          END AS quarantine_reason
FROM (
    SELECT line_id, CASE WHEN reason IS NULL THEN fields ->> '$.post_id' END AS post_id,
           {_exported_count("score")}, {_exported_count("num_comments")}
    FROM ({CHECKED_LINES})
)
"""

UPSERT_EXPORT = f"""
WITH updates AS (
    SELECT * FROM ({_VALIDATED_LINES})
    WHERE quarantine_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_id DESC) = 1
)
SELECT post_id, author, u.score, created_utc, u.num_comments, campaign
FROM updates AS u LEFT JOIN feature_store USING (post_id)
UNION ALL BY NAME
SELECT * FROM feature_store ANTI JOIN updates USING (post_id)
"""

EXPORT_MISFITS = f"""
SELECT line_id, post_id, quarantine_reason FROM ({_VALIDATED_LINES}) WHERE quarantine_reason IS NOT NULL
"""

LATEST_POLL_LOOKUP = f"""
SELECT post_id, count(stored_at) AS n_stored, max(stored_at) AS last_stored
FROM (SELECT *, CASE WHEN fetched_at < '2025-03-30' THEN fetched_at END AS stored_at FROM ({FEED_POSTS}))
GROUP BY post_id
HAVING max(fetched_at) >= '2025-03-30'
"""

FEATURE_STORE_CHANGES = f"""
SELECT post_id, status, CASE WHEN status = 'changed' THEN differing ELSE [] END AS changed_columns
FROM (
    SELECT post_id,
           [name FOR name IN [
               CASE WHEN s.author IS DISTINCT FROM f.author THEN 'author' END,
               CASE WHEN s.score IS DISTINCT FROM f.score THEN 'score' END,
               CASE WHEN s.num_comments IS DISTINCT FROM f.num_comments THEN 'num_comments' END
           ] IF name IS NOT NULL] AS differing,
           CASE WHEN f.post_id IS NULL THEN 'new' WHEN s.post_id IS NULL THEN 'orphan'
                WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END AS status
    FROM ({DEDUPLICATED_STORED_POSTS}) AS s FULL JOIN feature_store AS f USING (post_id)
)
"""

TERM_POSTINGS = f"""
SELECT term, post_id, count(*) AS tf
FROM (
    SELECT post_id, unnest({words("clean_text", "stop")}) AS term
    FROM (SELECT *, {stop_list("clean")} AS stop FROM ({CLEANED_POSTS}))
)
GROUP BY term, post_id
"""

KEYWORD_SEARCH = f"""
WITH wanted AS (
    SELECT DISTINCT unnest({words("'Budget for the ads campaign'", "stop")}) AS term
    FROM (SELECT {stop_list("clean")} AS stop)
)
SELECT post_id, list(term ORDER BY term) AS matched_terms, CAST(sum(tf) AS BIGINT) AS hits,
       count(*) = (SELECT count(*) FROM wanted) AS has_all, title, {utc("created_utc")} AS created_utc
FROM ({TERM_POSTINGS}) JOIN wanted USING (term) JOIN raw_posts USING (post_id)
GROUP BY post_id, title, raw_posts.created_utc
"""

REINDEX_AFTER_UPSERT = f"""
SELECT term, post_id, count(*) AS tf, score, CAST(created_utc AS DATE) AS date
FROM (
    SELECT *, unnest({words(basic_text("text"), "stop")}) AS term
    FROM (SELECT *, {stop_list("clean")} AS stop FROM ({LATEST_FEED_POSTS}))
)
GROUP BY ALL
"""
