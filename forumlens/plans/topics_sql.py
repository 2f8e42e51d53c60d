"""DuckDB reference queries for the plans that use manually labeled topics."""

from forumlens.plans.inputs_sql import whitespace_tokens, stop_list, words

TOPIC_KEYWORDS = f"""
SELECT topic_id, CAST(row_number() OVER (PARTITION BY topic_id ORDER BY count(*) DESC, term) AS INT) AS rank,
       term, count(*) AS weight
FROM (
    SELECT topic_label AS topic_id, unnest({words("text", "stop")}) AS term
    FROM (SELECT *, {stop_list("vector")} AS stop FROM rated_posts)
    WHERE topic_label IS NOT NULL
)
GROUP BY topic_id, term
QUALIFY rank <= 12
"""

TOPIC_COHERENCE = f"""
WITH keywords AS ({TOPIC_KEYWORDS}),
texts AS (SELECT post_id, {whitespace_tokens("text")} AS tokens, greatest(len(tokens) - 109, 1) AS n_windows FROM raw_posts),
hits AS (
    SELECT *
    FROM (SELECT post_id, n_windows, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place FROM texts)
    SEMI JOIN keywords USING (term)
),
in_window AS (
    SELECT DISTINCT post_id, term, unnest(generate_series(greatest(place - 109, 1), least(place, n_windows))) AS start
    FROM hits
),
shares AS (
    SELECT x.term AS a, y.term AS b, count(*) / (SELECT sum(n_windows) FROM texts) AS p
    FROM in_window AS x JOIN in_window AS y USING (post_id, start)
    GROUP BY a, b
),
found AS (SELECT topic_id, term, p FROM keywords JOIN shares ON term = a AND term = b),
pairs AS (
    SELECT topic_id, x.term AS a, y.term AS b, coalesce(shares.p, 0) + 1e-12 AS j, ln(j / (x.p * y.p)) / -ln(j) AS npmi
    FROM found AS x JOIN found AS y USING (topic_id) LEFT JOIN shares ON shares.a = x.term AND shares.b = y.term
),
cosines AS (
    SELECT topic_id, a, sum(npmi * total) / nullif(sqrt(sum(npmi * npmi) * sum(total * total)), 0) AS cosine
    FROM (SELECT *, sum(npmi) OVER (PARTITION BY topic_id, b) AS total FROM pairs)
    GROUP BY topic_id, a
)
SELECT *, avg(coherence) OVER () AS model_coherence
FROM (
    SELECT topic_id, CAST(count(a) AS INT) AS n_keywords,
           CASE WHEN count(cosine) = count(a) THEN avg(cosine) END AS coherence
    FROM (SELECT DISTINCT topic_id FROM keywords) LEFT JOIN cosines USING (topic_id)
    GROUP BY topic_id
)
"""
