"""DuckDB reference queries for the report plans."""

from forumlens.plans.inputs_sql import DATED_POSTS, WORD, hashtags, stop_list, timeline

RESOLVE_REPORT_COLUMNS = (
    f"SELECT post_id, created_at, date, hour, sentiment, polarity FROM ({DATED_POSTS})"
)

SENTIMENT_TIMELINE = timeline(DATED_POSTS)

HOURLY_SENTIMENT = f"""
SELECT date, hour, avg(sentiment) AS mean_sentiment, count(*) AS "count" FROM ({DATED_POSTS}) GROUP BY date, hour
"""

SENTIMENT_HEATMAP = f"""
SELECT date, {", ".join(f"avg(sentiment) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM ({DATED_POSTS})
GROUP BY date
"""

TOPIC_DISTRIBUTION = f"""
SELECT topic_label AS topic_id, count(*) AS post_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, topic_label) AS INT) AS rank
FROM ({DATED_POSTS})
WHERE topic_label IS NOT NULL
GROUP BY topic_label
"""

TOPIC_TREND = f"""
SELECT date, topic_label AS topic_id, count(*) AS "count"
FROM ({DATED_POSTS})
WHERE topic_label IS NOT NULL
GROUP BY date, topic_label
"""

HASHTAG_OCCURRENCES = f"""
SELECT *, unnest({hashtags("text")}) AS hashtag FROM (SELECT *, row_number() OVER () AS row_id FROM ({DATED_POSTS}))
"""

HASHTAG_COUNTS = f"""
SELECT hashtag, count(*) AS "count", count(DISTINCT row_id) AS n_posts FROM ({HASHTAG_OCCURRENCES}) GROUP BY hashtag
"""

TOP_HASHTAGS = f"""
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, hashtag) AS INT) AS rank, hashtag, "count"
FROM ({HASHTAG_COUNTS})
QUALIFY rank <= 20
"""

DAILY_TOP_HASHTAGS = f"""
WITH daily AS (SELECT date, hashtag, count(*) AS n FROM ({HASHTAG_OCCURRENCES}) GROUP BY date, hashtag)
SELECT d.date, CAST(row_number() OVER (PARTITION BY d.date ORDER BY d.n DESC, d.hashtag) AS INT) AS rank,
       d.hashtag, d.n AS "count", coalesce(eve.n, 0) AS previous_count
FROM daily AS d LEFT JOIN daily AS eve ON eve.hashtag = d.hashtag AND eve.date = d.date - 1
QUALIFY rank <= 15
"""

HASHTAG_SENTIMENT = f"""
SELECT hashtag, count(*) AS n_posts, avg(sentiment) AS mean_sentiment,
       count(*) FILTER (sentiment > 0.2) AS n_positive, count(*) FILTER (sentiment < -0.2) AS n_negative
FROM (SELECT DISTINCT row_id, hashtag, sentiment FROM ({HASHTAG_OCCURRENCES}))
GROUP BY hashtag
"""

DASHBOARD_REPORT = f"""
WITH posts AS ({DATED_POSTS})
SELECT metric, coalesce(value, 'N/A') AS value
FROM (VALUES
    ('Total Posts', (SELECT CAST(count(*) AS VARCHAR) FROM posts)),
    ('Date Range', (SELECT min(date) || ' → ' || max(date) FROM posts)),
    ('Avg Sentiment', (SELECT printf('%.3f', round(avg(sentiment), 3) + 0.0) FROM posts)),
    ('Most Common Topic', (SELECT CAST(topic_id AS VARCHAR) FROM ({TOPIC_DISTRIBUTION}) WHERE rank = 1)),
    ('Top Hashtag', (SELECT hashtag FROM ({TOP_HASHTAGS}) WHERE rank = 1))
) AS summary(metric, value)
"""

_NORMALIZED_WORDS = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, polarity, [
        t FOR t IN [regexp_replace(w, '''s$', '') FOR w IN regexp_extract_all(lower(text), '{WORD}(?:{WORD}|'')*')]
        IF NOT regexp_full_match(t, '\p{{Nd}}+')
    ] AS tokens
    FROM ({DATED_POSTS})
    WHERE polarity IS NOT NULL
),
uses AS (
    SELECT * FROM (SELECT row_id, polarity, unnest(tokens) AS form, generate_subscripts(tokens, 1) AS place FROM texts)
    WHERE NOT list_contains({stop_list("cloud")}, form)
)
SELECT row_id, place, uses.polarity, coalesce(singular.form, uses.form) AS word
FROM uses LEFT JOIN (SELECT DISTINCT polarity, form FROM uses WHERE NOT ends_with(form, 's')) AS singular
    ON singular.polarity = uses.polarity AND singular.form || 's' = uses.form
"""

POLARITY_WORD_COUNTS = f'SELECT polarity, word, count(*) AS "count" FROM ({_NORMALIZED_WORDS}) GROUP BY polarity, word'


def _log_likelihood(k: str, n: str, p: str) -> str:
    return f"(({k}) * ln(greatest({p}, 1e-10)) + (({n}) - ({k})) * ln(greatest(1 - {p}, 1e-10)))"


POLARITY_COLLOCATIONS = f"""
WITH words AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY polarity, word) AS uses, count(*) OVER (PARTITION BY polarity) AS n
    FROM ({_NORMALIZED_WORDS})
),
pairs AS (
    SELECT x.polarity, x.word AS first_word, y.word AS second_word, x.uses AS a, y.uses AS b, x.n, count(*) AS c
    FROM words AS x JOIN words AS y ON y.row_id = x.row_id AND y.place = x.place + 1
    GROUP BY ALL
)
SELECT polarity, first_word, second_word, c AS "count",
       CASE WHEN n IN (a, b) THEN 0 ELSE 2 * (
           {_log_likelihood("c", "a", "c / a")} + {_log_likelihood("b - c", "n - a", "(b - c) / (n - a)")}
           - {_log_likelihood("c", "a", "b / n")} - {_log_likelihood("b - c", "n - a", "b / n")}
       ) END AS score
FROM pairs
WHERE score > 30
"""

WORD_CLOUD_TERMS = f"""
WITH phrases AS ({POLARITY_COLLOCATIONS}),
terms AS (
    SELECT polarity, word AS term, CAST(sum("count") AS BIGINT) AS n
    FROM (
        SELECT * FROM ({POLARITY_WORD_COUNTS})
        UNION ALL SELECT polarity, first_word || ' ' || second_word, "count" FROM phrases
        UNION ALL SELECT polarity, first_word, -"count" FROM phrases
        UNION ALL SELECT polarity, second_word, -"count" FROM phrases
    )
    GROUP BY polarity, word
    HAVING n > 0
)
SELECT polarity, CAST(row_number() OVER (PARTITION BY polarity ORDER BY n DESC, term) AS INT) AS rank, term,
       n AS "count", n / max(n) OVER (PARTITION BY polarity) AS weight
FROM terms
QUALIFY rank <= 200
"""
