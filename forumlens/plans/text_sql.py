"""DuckDB reference queries for the text plans."""

from forumlens.plans import inputs_sql as sql

CLEAN_POSTS = f"""
SELECT platform, post_id, author, coalesce(title, '') AS title, text, score, {sql.utc("created_utc")} AS created_utc,
       num_comments, clean_text
FROM ({sql.CLEANED_POSTS})
"""

CLEAN_BASIC = f"SELECT post_id, {sql.basic_text('text')} AS clean_text FROM raw_posts"

CLEAN_STRICT = f"""
SELECT post_id, {sql.strict_text("text", "stop")} AS clean_text
FROM (SELECT *, {sql.stop_list("clean")} AS stop FROM raw_posts)
"""

TEXT_STATS = rf"""
SELECT post_id, length(body) AS text_length, len(tokens) AS word_count,
       coalesce(list_avg([length(t) FOR t IN tokens]), 0) AS avg_word_len,
       CAST(regexp_matches(body, '{sql.URL}') AS INT) AS has_url,
       len(regexp_extract_all(body, '\p{{Lu}}')) / greatest(length(body), 1) AS uppercase_ratio,
       length(regexp_replace(body, '{sql.WORD}|{sql.SPACE}', '', 'g')) AS punctuation_count
FROM (SELECT post_id, coalesce(text, '') AS body, {sql.whitespace_tokens("text")} AS tokens FROM raw_posts)
"""

ENGAGEMENT_SCORES = f"""
SELECT *, coalesce(
    (engagement_raw - min(engagement_raw) OVER ())
    / nullif(max(engagement_raw) OVER () - min(engagement_raw) OVER (), 0), 0
) AS engagement_norm
FROM (SELECT post_id, score, num_comments, {sql.ENGAGEMENT} AS engagement_raw FROM raw_posts)
"""

TAGS_AND_MENTIONS = f"""
SELECT post_id, {sql.hashtags("text")} AS hashtags, {sql.mentions("text")} AS mentions FROM raw_posts
"""

TOKENIZE_POSTS = f"""
SELECT *, {sql.bigrams("word_tokens")} AS bigrams
FROM (
    SELECT post_id, {sql.whitespace_tokens("text")} AS space_tokens, {sql.alpha_words("text")} AS alpha_tokens,
           {sql.words("text", "stop")} AS word_tokens
    FROM (SELECT *, {sql.stop_list("vector")} AS stop FROM raw_posts)
)
"""
