"""DuckDB SQL for the text processing, timestamp parsing and input views shared by several plans."""

SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NON_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"
WORD = r"[\p{L}\p{N}_]"
URL = f"http{NON_SPACE}+"


def stop_list(name: str) -> str:
    return (
        f"(SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = '{name}')"
    )


def whitespace_tokens(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{NON_SPACE}+')"


def strip_links(text: str, url_pattern: str = URL) -> str:
    return rf"regexp_replace(regexp_replace(coalesce({text}, ''), '{url_pattern}', '', 'g'), '\[.*?\]\(.*?\)', '', 'g')"


def basic_text(text: str) -> str:
    return f"trim(regexp_replace({strip_links(text)}, '{SPACE}+', ' ', 'g'), ' ')"


def web_text(text: str, stop_words: str) -> str:
    tokens = whitespace_tokens(strip_links(text, f"{URL}|www.{NON_SPACE}+"))
    return f"coalesce(array_to_string([t FOR t IN {tokens} IF NOT list_contains({stop_words}, lower(t))], ' '), '')"


def strict_text(text: str, stop_words: str) -> str:
    tokens = whitespace_tokens(
        rf"lower(regexp_replace({strip_links(text)}, '[^A-Za-z0-9\t-\r\x1c-\x20\x85\p{{Z}}]', '', 'g'))"
    )
    return f"coalesce(array_to_string([t FOR t IN {tokens} IF NOT list_contains({stop_words}, t)], ' '), '')"


def words(text: str, stop_words: str = "[]") -> str:
    tokens = f"regexp_extract_all(lower(coalesce({text}, '')), '{WORD}{{2,}}')"
    return f"[t FOR t IN {tokens} IF NOT list_contains({stop_words}, t)]"


def alpha_words(text: str) -> str:
    tokens = rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{Nl}}\p{{No}}_]+')"
    return f"[t FOR t IN {tokens} IF length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')]"


def bigrams(tokens: str) -> str:
    return f"[p[1] || ' ' || p[2] FOR p IN list_zip({tokens}, {tokens}[2:], true)]"


def hashtags(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '#({WORD}+)', 1)"


def mentions(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '@([A-Za-z0-9_]+)', 1)"


def nan_to_null(number: str) -> str:
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def from_epoch(seconds: str) -> str:
    is_valid = f"isfinite({seconds}) AND abs({seconds}) <= 9.2e9"
    return (
        f"CASE WHEN {is_valid} THEN make_timestamp(CAST({seconds} * 1e6 AS BIGINT)) END"
    )


def from_time_text(text: str) -> str:
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '-?\d+(\.\d+)?') THEN {from_epoch(f"TRY_CAST({text} AS DOUBLE)")}
        WHEN starts_with({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern})?') THEN TRY_CAST({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d{time_pattern}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN {utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")}
    END"""


ENGAGEMENT = "0.6 * ln(1 + greatest(coalesce(score, 0), 0)) + 0.4 * ln(1 + greatest(coalesce(num_comments, 0), 0))"

FEED_POSTS = f"""
SELECT 'Reddit' AS platform, id AS post_id, coalesce(author, 'None') AS author, title, selftext AS text, score,
       {nan_to_null("created_utc")} AS created_utc, num_comments, subreddit, {utc("fetched_at")} AS fetched_at
FROM submissions
"""

LATEST_FEED_POSTS = f"""
SELECT * REPLACE ({from_epoch("created_utc")} AS created_utc)
FROM ({FEED_POSTS})
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
"""

DEDUPLICATED_STORED_POSTS = """
SELECT *, count(*) OVER (PARTITION BY post_id) AS n_rows
FROM stored_posts
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY num_comments DESC NULLS LAST, score DESC NULLS LAST, _id DESC
) = 1
"""


def with_clean_text(posts: str) -> str:
    return f"""
    SELECT * EXCLUDE (stop), {web_text("text", "stop")} AS clean_text
    FROM (SELECT *, {stop_list("clean")} AS stop FROM {posts})
    """


CLEANED_POSTS = with_clean_text("raw_posts")

DATED_POSTS = f"""
SELECT *, CAST(created_at AS DATE) AS date, CAST(hour(created_at) AS INT) AS hour,
       CASE WHEN sentiment > 0.2 THEN 'positive' WHEN sentiment < -0.2 THEN 'negative' END AS polarity
FROM (
    SELECT * REPLACE ({from_time_text("created_at")} AS created_at, {nan_to_null("sentiment")} AS sentiment)
    FROM rated_posts
)
WHERE created_at IS NOT NULL
"""


def timeline(posts_query: str) -> str:
    return f"""
    SELECT *, avg(mean_sentiment) OVER (ORDER BY date ROWS 6 PRECEDING) AS rolling_mean,
           100.0 * "count" / max("count") OVER () AS relative_volume
    FROM (SELECT date, avg(sentiment) AS mean_sentiment, count(*) AS "count" FROM ({posts_query}) GROUP BY date)
    """
