"""DuckDB reference queries for the mention graph structure plans."""

from forumlens.plans.inputs_sql import mentions

MENTION_GRAPH = f"""
SELECT src, dst, count(*) AS n_mentions, count(DISTINCT post_id) AS n_posts
FROM (SELECT post_id, coalesce(author, 'unknown') AS src, unnest({mentions("text")}) AS dst FROM raw_posts)
GROUP BY src, dst
"""

GRAPH_SIZE = f"""
WITH edges AS ({MENTION_GRAPH})
SELECT CAST(coalesce(sum(n_mentions), 0) AS BIGINT) AS n_mentions,
       (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS n_nodes,
       count(*) AS n_edges
FROM edges
"""

DEGREE_CENTRALITY = f"""
WITH edges AS ({MENTION_GRAPH})
SELECT name AS "user", count(*) FILTER (incoming) AS in_degree, count(*) FILTER (NOT incoming) AS out_degree,
       coalesce(count(*) / nullif(count(*) OVER () - 1, 0), 1) AS degree_centrality
FROM (SELECT dst AS name, true AS incoming FROM edges UNION ALL SELECT src, false FROM edges)
GROUP BY name
"""

UNDIRECTED_GRAPH = f"""
SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b, count(*) = 2 AS mutual
FROM ({MENTION_GRAPH})
GROUP BY user_a, user_b
"""
