import itertools
import random
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from forumlens.functions.tokens import word_tokens
from forumlens.operators.insights import community_profiles
from forumlens.plans import network, sentiment, sentiment_sql, text_sql, vectors_sql
from forumlens.runtime import checkpoint, materialize
from forumlens.sources.tables import Tables
from tests import brute_force
from tests.support import PlanResults, assert_same_rows, read_rows, run_sql


def make_edges_df(spark, edges):
    return materialize(spark.createDataFrame(edges, "src string, dst string"))


def make_undirected_edges_df(spark, edges):
    return spark.createDataFrame(edges, "user_a string, user_b string")


@pytest.fixture(scope="module")
def edges(awkward_dir):
    return brute_force.mention_edges(read_rows(awkward_dir, "raw_posts"))


@pytest.fixture(scope="module")
def result(spark, awkward_dir):
    plans = (
        network.mention_communities,
        network.community_summary,
        network.top_influencers,
        network.influencer_profiles,
    )
    return PlanResults(
        spark, awkward_dir, network.network_layout, network.community_profiles, *plans
    )


@pytest.fixture(scope="module")
def communities(result):
    return dict(result[network.mention_communities].collect())


def test_top_influencers_match_exact_pagerank(result, edges):
    exact_pagerank = brute_force.pagerank(edges)
    top = result[network.top_influencers].orderBy("rank").collect()
    assert [row["rank"] for row in top] == list(range(1, 21))
    assert [row.pagerank for row in top] == pytest.approx(
        [exact_pagerank[row.user] for row in top], rel=1e-3
    )
    assert [row.pagerank for row in top] == pytest.approx(
        sorted(exact_pagerank.values(), reverse=True)[:20], rel=1e-3
    )


def test_community_modularity_is_close_to_sequential_louvain(edges, communities):
    undirected_edges = brute_force.undirected_edges(edges)
    components = brute_force.components(undirected_edges)
    assert communities.keys() == components.keys()
    assert all(
        community <= user and communities[community] == community
        for user, community in communities.items()
    )
    assert all(
        components[user] == components[community]
        for user, community in communities.items()
    )
    baseline_modularity = brute_force.modularity(
        undirected_edges, brute_force.sequential_louvain(undirected_edges)
    )
    assert (
        brute_force.modularity(undirected_edges, communities)
        >= baseline_modularity - 0.025
    )


def test_layout_places_adjacent_users_close_without_overlap(result, edges):
    undirected_edges = brute_force.undirected_edges(edges)
    positions = {
        row.user: complex(row.x, row.y)
        for row in result[network.network_layout].collect()
    }
    assert positions.keys() == {user for edge in undirected_edges for user in edge}
    points = np.array(list(positions.values()))
    assert (abs(points.mean()), np.abs(points.view(float)).max()) == pytest.approx(
        (0, 1), abs=1e-9
    )
    distances = np.abs(points[:, None] - points)[
        ~np.eye(len(points), dtype=bool)
    ].reshape(len(points), -1)
    assert (
        mean(abs(positions[a] - positions[b]) for a, b in undirected_edges if a != b)
        < 0.5 * distances.mean()
    )
    assert (distances.min(axis=1) > 0.02 / np.sqrt(len(points))).mean() > 0.9


def test_summary_matches_community_assignments(result, edges, communities):
    undirected_edges = brute_force.undirected_edges(edges)
    degree = Counter(user for edge in undirected_edges for user in edge)
    community_ids = set(communities.values())
    expected = []
    for community in community_ids:
        members = [user for user in communities if communities[user] == community]
        n_internal_edges = sum(
            communities[a] == communities[b] == community for a, b in undirected_edges
        )
        total_degree = sum(degree[user] for user in members)
        modularity_term = (
            n_internal_edges / len(undirected_edges)
            - (total_degree / (2 * len(undirected_edges))) ** 2
        )
        top_user = max(sorted(members), key=degree.get)
        expected.append(
            (
                community,
                len(members),
                n_internal_edges,
                total_degree,
                modularity_term,
                top_user,
                len(community_ids),
            )
        )
    assert_same_rows(result[network.community_summary], expected)


def test_influencer_profiles_combine_pagerank_engagement_and_mention_sentiment(
    result, awkward_dir
):
    posts = read_rows(awkward_dir, "raw_posts")
    sql = f"SELECT * FROM ({sentiment_sql.SENTIMENT_SCORES}) JOIN ({text_sql.ENGAGEMENT_SCORES}) USING (post_id)"
    scores = {row["post_id"]: row for row in run_sql(awkward_dir, sql).to_pylist()}
    for post in posts:
        post |= scores[post["post_id"]] | {
            "names": re.findall(r"@(\w+)", post["text"] or "", re.ASCII)
        }
        post["author"] = "unknown" if post["author"] is None else post["author"]

    exact_pagerank = brute_force.pagerank(brute_force.mention_edges(posts))
    expected = []
    for user in exact_pagerank:
        engagement = [
            post["engagement_norm"] for post in posts if post["author"] == user
        ]
        sentiments = [
            post["sent_compound"]
            for post in posts
            if post["author"] != user and user in post["names"]
        ]
        expected.append(
            (
                user,
                len(engagement),
                mean(engagement) if engagement else None,
                len(sentiments),
                mean(sentiments) if sentiments else None,
            )
        )
    profiles = result[network.influencer_profiles]
    assert_same_rows(profiles.drop("pagerank"), expected)
    assert dict(profiles.select("user", "pagerank").collect()) == pytest.approx(
        exact_pagerank, rel=1e-3
    )


def test_community_profiles_aggregate_member_posts(
    spark, result, communities, awkward_dir
):
    posts = read_rows(awkward_dir, "raw_posts")
    sentiment_df = sentiment.sentiment_full_rules(spark, awkward_dir)
    sentiments = dict(sentiment_df.select("post_id", "sent_compound").collect())
    engagement = {
        row["post_id"]: row
        for row in run_sql(awkward_dir, text_sql.ENGAGEMENT_SCORES).to_pylist()
    }
    community_by_post = {
        post["post_id"]: communities.get(
            "unknown" if post["author"] is None else post["author"]
        )
        for post in posts
    }
    term_counts = {community: Counter() for community in (None, *communities.values())}
    for row in run_sql(awkward_dir, vectors_sql.COUNT_VECTORS).to_pylist():
        term_counts[community_by_post[row["post_id"]]][row["term"]] += row["tf"]

    expected = []
    for community in set(communities.values()):
        member_posts = [
            post for post in posts if community_by_post[post["post_id"]] == community
        ]
        mean_sentiment = mean(sentiments[post["post_id"]] for post in member_posts)
        mean_engagement = mean(
            engagement[post["post_id"]]["engagement_norm"] for post in member_posts
        )
        keywords = sorted(
            sorted(term_counts[community]), key=term_counts[community].get, reverse=True
        )[:12]
        expected.append(
            (community, len(member_posts), mean_sentiment, mean_engagement, keywords)
        )
    assert_same_rows(result[network.community_profiles], expected)


def test_profiles_include_communities_without_posts_or_terms(spark, small_dir):
    posts = spark.createDataFrame(
        [("a", "hello"), ("stranger", "good")], "author string, text string"
    )
    memberships = spark.createDataFrame(
        [("a", "a"), ("b", "b")], "user string, community string"
    )
    profiles = community_profiles(
        posts, memberships, Tables(spark, small_dir).lexicon, word_tokens("text")
    )
    assert_same_rows(profiles, [("a", 1, 0.0, 0.0, []), ("b", 0, None, None, [])])
