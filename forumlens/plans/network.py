"""Query plans for the user mention graph built from the raw posts."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.functions.tokens import word_tokens
from forumlens.jobs.network import report_network
from forumlens.operators import insights
from forumlens.operators.graph import communities, mentions
from forumlens.operators.graph import pagerank as ranking
from forumlens.operators.graph.layout import spring_layout
from forumlens.operators.graph.louvain import find_communities
from forumlens.plans.inputs import raw_posts
from forumlens.runtime import materialize, new_scratch_path
from forumlens.sources.tables import Tables


def mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one directed edge from each author to each user they mention."""
    return mentions.mention_edges(Tables(spark, data_dir)["raw_posts"])


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions, nodes and edges in the mention graph."""
    return mentions.graph_size(mention_graph(spark, data_dir))


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's in-degree, out-degree and degree centrality."""
    return mentions.degree_centrality(mention_graph(spark, data_dir))


def undirected_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention graph as an undirected edge list."""
    return mentions.undirected_ties(mention_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank as a measure of influence."""
    return ranking.pagerank(
        materialize(mention_graph(spark, data_dir).select("src", "dst"))
    )


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by PageRank."""
    return ranking.top_influencers(pagerank(spark, data_dir))


def influencer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank, post engagement and the sentiment of posts that mention them."""
    tables = Tables(spark, data_dir)
    return insights.influencer_profiles(
        raw_posts(tables), pagerank(spark, data_dir), tables.lexicon
    )


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to communities by running Louvain on the undirected mention graph."""
    return find_communities(undirected_graph(spark, data_dir))


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's size, cohesion and highest-degree member."""
    edges = materialize(undirected_graph(spark, data_dir))
    return communities.community_summary(edges, find_communities(edges))


def community_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the edges between communities into a weighted graph that is small enough to plot."""
    edges = materialize(undirected_graph(spark, data_dir))
    return communities.community_links(edges, find_communities(edges))


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's keywords, sentiment and engagement."""
    tables = Tables(spark, data_dir)
    tokens = word_tokens("text", tables.stop_lists.vector)
    return insights.community_profiles(
        raw_posts(tables), mention_communities(spark, data_dir), tables.lexicon, tokens
    )


def network_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node coordinates with a force-directed layout that places connected users close together."""
    return spring_layout(undirected_graph(spark, data_dir))


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the network job and return its node table: PageRank, degree centrality and community per user."""
    return report_network(
        spark,
        Tables(spark, data_dir).path("raw_posts"),
        new_scratch_path(spark, "network"),
    )
