"""DuckDB reference query for the model-independent columns of the live pipeline's feature table."""

from forumlens.plans import inputs_sql as sql

LIVE_FEATURES = f"""
SELECT post_id, author, subreddit, created_utc AS created_utc_parsed, {sql.strict_text("text", "stop")} AS clean_text,
       coalesce((raw - min(raw) OVER ()) / nullif(max(raw) OVER () - min(raw) OVER (), 0), 0) AS engagement_norm
FROM (SELECT *, {sql.ENGAGEMENT} AS raw, {sql.stop_list("clean")} AS stop FROM ({sql.LATEST_FEED_POSTS}))
"""
