"""DuckDB reference queries for the sentiment plans."""

from forumlens.plans.inputs_sql import (
    LATEST_FEED_POSTS,
    basic_text,
    whitespace_tokens,
    timeline,
    utc,
)
from forumlens.plans.text_sql import ENGAGEMENT_SCORES


def _valence_ctes(posts_table: str, text_expr: str) -> str:
    """Build a WITH clause defining the ``spelled``, ``tokens`` and ``valences`` CTEs over ``text_expr``."""
    return rf"""
    WITH spelled AS (
        SELECT post_id, coalesce(array_to_string(
            [coalesce(' ' || names[c] || ' ', c) FOR c IN regexp_extract_all({text_expr}, '[ -~]+|.')], ''
        ), '') AS body
        FROM (SELECT *, (SELECT map(list(emoji), list(description)) FROM emoji_names) AS names FROM {posts_table})
    ),
    written AS (
        SELECT post_id, unnest(parts) AS part, generate_subscripts(parts, 1) - 1 AS position
        FROM (SELECT post_id, {whitespace_tokens("body")} AS parts FROM spelled)
    ),
    tokens AS (
        SELECT post_id, position, lower(CASE WHEN length(bare) < 3 THEN part ELSE bare END) AS token,
               regexp_matches(part, '\p{{Lu}}') AND NOT regexp_matches(part, '\p{{Ll}}') AS capitals
        FROM (SELECT *, regexp_replace(part, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS bare FROM written)
    ),
    effects AS (
        SELECT post_id, position, token, kind, valence,
               CASE WHEN capitals AND NOT bool_and(capitals) OVER post THEN 0.733 ELSE 0 END AS shout,
               CASE WHEN valence IS NULL AND kind = 'booster' THEN weight + shout ELSE 0 END AS boost,
               CASE WHEN valence IS NULL AND (kind = 'negator' OR contains(token, 'n''t'))
                    THEN -0.74 ELSE 1 END AS flip,
               min(position) FILTER (token = 'but') OVER post AS first_but
        FROM tokens LEFT JOIN lexicon USING (token) LEFT JOIN modifiers USING (token)
        WINDOW post AS (PARTITION BY post_id)
    ),
    contexts AS (
        SELECT *, [lag(boost, 1, 0) OVER text, lag(boost, 2, 0) OVER text, lag(boost, 3, 0) OVER text] AS boosts,
               [lag(flip, 1, 1) OVER text, lag(flip, 2, 1) OVER text, lag(flip, 3, 1) OVER text] AS flips
        FROM effects
        WINDOW text AS (PARTITION BY post_id ORDER BY position)
    ),
    valences AS (
        SELECT post_id, CAST(position AS INT) AS position, token,
               v3 * CASE WHEN position < first_but THEN 0.5 WHEN position > first_but THEN 1.5 ELSE 1 END AS valence
        FROM (
            SELECT *, valence + sign(valence) * shout AS v0,
                   (v0 + sign(v0) * boosts[1]) * flips[1] AS v1,
                   (v1 + sign(v1) * boosts[2] * 0.95) * flips[2] AS v2,
                   (v2 + sign(v2) * boosts[3] * 0.9) * flips[3] AS v3
            FROM contexts
            WHERE valence IS NOT NULL AND kind IS DISTINCT FROM 'booster'
        )
    )
    """


def sentiment_scores_query(posts_table: str, text_expr: str) -> str:
    """Build a query that computes the four sentiment scores of ``text_expr`` for each post."""
    return f"""
    {_valence_ctes(posts_table, text_expr)},
    sums AS (
        SELECT post_id, sum(v) AS s, coalesce(sum(v + 1) FILTER (v >= 1e-9), 0) AS p,
               coalesce(sum(1 - v) FILTER (v <= -1e-9), 0) AS m, count(*) FILTER (abs(v) < 1e-9) AS z
        FROM (SELECT post_id, coalesce(valence, 0) AS v FROM tokens LEFT JOIN valences USING (post_id, position))
        GROUP BY post_id
    ),
    emphasised AS (
        SELECT post_id, z, len(regexp_extract_all(body, '[?]')) AS questions,
               0.292 * least(len(regexp_extract_all(body, '!')), 4)
                   + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS e,
               CASE WHEN abs(s) < 1e-9 THEN 0 ELSE s + sign(s) * e END AS balance,
               CASE WHEN p - m >= 1e-9 THEN p + e ELSE p END AS positive,
               CASE WHEN m - p >= 1e-9 THEN m + e ELSE m END AS negative
        FROM spelled LEFT JOIN sums USING (post_id)
    )
    SELECT post_id, coalesce(negative / (positive + negative + z), 0) AS sent_neg,
           coalesce(z / (positive + negative + z), 0) AS sent_neu,
           coalesce(positive / (positive + negative + z), 0) AS sent_pos,
           coalesce(balance / sqrt(balance * balance + 15), 0) AS sent_compound
    FROM emphasised
    """


SENTIMENT_WORD_VALENCES = (
    f"{_valence_ctes('raw_posts', basic_text('text'))} SELECT * FROM valences"
)

SENTIMENT_SCORES = sentiment_scores_query("raw_posts", basic_text("text"))

_SCORED_RAW_POSTS = f"""
SELECT post_id, CAST({utc("created_utc")} AS DATE) AS date, CAST(hour({utc("created_utc")}) AS INT) AS hour,
       sent_compound AS sentiment
FROM raw_posts JOIN ({SENTIMENT_SCORES}) USING (post_id)
WHERE created_utc IS NOT NULL
"""

TEXT_TO_TIMELINE = timeline(_SCORED_RAW_POSTS)

SUBREDDIT_SENTIMENT_TREND = f"""
WITH posts AS ({LATEST_FEED_POSTS})
SELECT *, avg(mean_sentiment) OVER (PARTITION BY subreddit ORDER BY date ROWS 6 PRECEDING) AS rolling_mean
FROM (
    SELECT subreddit, CAST(created_utc AS DATE) AS date, count(*) AS "count", avg(sent_compound) AS mean_sentiment
    FROM posts JOIN ({sentiment_scores_query("posts", basic_text("text"))}) USING (post_id)
    WHERE created_utc IS NOT NULL
    GROUP BY 1, 2
)
"""

ENGAGEMENT_BY_POLARITY = f"""
SELECT CASE WHEN sentiment > 0.2 THEN 'positive' WHEN sentiment < -0.2 THEN 'negative' ELSE 'neutral' END AS polarity,
       hour, count(*) AS n_posts, avg(engagement_norm) AS mean_engagement, median(engagement_norm) AS median_engagement
FROM ({_SCORED_RAW_POSTS}) JOIN ({ENGAGEMENT_SCORES}) USING (post_id)
GROUP BY 1, 2
"""
