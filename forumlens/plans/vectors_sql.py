"""DuckDB reference queries for the vocabulary, TF-IDF and embedding plans."""

from forumlens.plans import inputs_sql as sql

_ALPHA_COUNTS = f"""
SELECT post_id, term, count(*) AS tf
FROM (SELECT post_id, unnest({sql.alpha_words("clean_text")}) AS term FROM ({sql.CLEANED_POSTS}))
GROUP BY post_id, term
"""

PRUNED_DICTIONARY = f"""
SELECT term, CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INT) AS term_id, count(*) AS doc_freq
FROM ({_ALPHA_COUNTS})
GROUP BY term
HAVING doc_freq >= 5 AND 2 * doc_freq <= (SELECT count(*) FROM raw_posts)
QUALIFY term_id < 100000
"""

BAG_OF_WORDS = (
    f"SELECT * FROM ({_ALPHA_COUNTS}) SEMI JOIN ({PRUNED_DICTIONARY}) USING (term)"
)

COUNT_VECTORS = f"""
SELECT post_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS doc_freq
FROM (
    SELECT post_id, unnest({sql.words("text", "stop")}) AS term
    FROM (SELECT *, {sql.stop_list("vector")} AS stop FROM raw_posts)
)
GROUP BY post_id, term
QUALIFY doc_freq >= 5 AND 100 * doc_freq <= 95 * (SELECT count(*) FROM raw_posts)
"""


def _term_counts(cleaned_posts_sql: str) -> str:
    return f"""
    SELECT post_id, term, count(*) AS tf
    FROM (
        SELECT post_id, unnest(tokens || {sql.bigrams("tokens")}) AS term
        FROM (
            SELECT post_id, {sql.words("clean_text", "stop")} AS tokens
            FROM (SELECT *, {sql.stop_list("vector")} AS stop FROM ({cleaned_posts_sql}))
        )
    )
    GROUP BY post_id, term
    """


TFIDF_VOCABULARY = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_id, corpus_freq, doc_freq,
       ln((1 + (SELECT count(*) FROM raw_posts)) / (1 + doc_freq)) + 1 AS idf
FROM (
    SELECT term, CAST(sum(tf) AS BIGINT) AS corpus_freq, count(*) AS doc_freq
    FROM ({_term_counts(sql.CLEANED_POSTS)})
    GROUP BY term
    ORDER BY corpus_freq DESC, term
    LIMIT 5000
)
"""


def _weights(cleaned_posts_sql: str) -> str:
    return f"""
    SELECT post_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY post_id)) AS weight
    FROM ({_term_counts(cleaned_posts_sql)}) JOIN ({TFIDF_VOCABULARY}) USING (term)
    """


TFIDF_WEIGHTS = _weights(sql.CLEANED_POSTS)

APPLY_SAVED_TFIDF = _weights(sql.with_clean_text(f"({sql.DEDUPLICATED_STORED_POSTS})"))

EMBED_POSTS = f"""
WITH entries AS (
    SELECT post_id, generate_subscripts(vec, 1) AS place, CAST(unnest(vec) AS DOUBLE) AS entry
    FROM (SELECT post_id, unnest({sql.words("clean_text")}) AS token FROM ({sql.CLEANED_POSTS}))
    JOIN word_vectors USING (token)
),
means AS (
    SELECT post_id, max(n) AS n_known, list(mean ORDER BY place) AS embedding
    FROM (SELECT post_id, place, count(*) AS n, avg(entry) AS mean FROM entries GROUP BY post_id, place)
    GROUP BY post_id
)
SELECT post_id, coalesce(n_known, 0) AS n_known, coalesce(embedding, [0.0 FOR place IN range(64)]) AS embedding
FROM raw_posts LEFT JOIN means USING (post_id)
"""
