"""Single-process reference implementations, written for clarity and used to validate the Spark versions."""

import json
import math
import random
import re
import string
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np


def strip_links(text, www=False):
    text = re.sub(r"http\S+|www.\S+" if www else r"http\S+", "", text or "")
    return re.sub(r"\[.*?\]\(.*?\)", "", text)


def clean_web_text(text, stop_words):
    return " ".join(
        token
        for token in strip_links(text, www=True).split()
        if token.lower() not in stop_words
    )


def words(text, stop_words=()):
    return [
        word
        for word in re.findall(r"\w{2,}", (text or "").lower())
        if word not in stop_words
    ]


def alpha_words(text):
    return [
        word
        for word in re.findall(r"[^\W\d]+", (text or "").lower())
        if 2 <= len(word) <= 15 and word[0] != "_"
    ]


def count_matrix(token_lists, min_posts, max_post_fraction):
    """Return the sorted vocabulary and the document-term count matrix."""
    doc_freq = Counter(term for tokens in token_lists for term in set(tokens))
    terms = sorted(
        term
        for term, n in doc_freq.items()
        if min_posts <= n <= max_post_fraction * len(token_lists)
    )
    return terms, np.array(
        [[counts[term] for term in terms] for counts in map(Counter, token_lists)],
        dtype=float,
    )


def _parse_number(text, data_type):
    """Parse ``text`` as ``data_type`` and return its value as a float, or None if it is invalid for that type."""
    time_pattern = r"([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    try:
        if data_type == "timestamp":
            parsed = datetime.fromisoformat(
                re.fullmatch(r"\d{4}-\d\d-\d\d" + time_pattern, text, re.ASCII)[0]
            )
            return parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp()
        value = json.loads(text.lower()) if text == text.strip() else None
    except (TypeError, ValueError):
        return None
    matches_type = {
        "bigint": type(value) is int and -(2**63) <= value < 2**63,
        "double": type(value) in (int, float) and math.isfinite(value),
        "boolean": type(value) is bool,
    }
    return float(value) if matches_type[data_type] else None


def profile_column(fields):
    """Return the inferred type, non-empty count, minimum and maximum of a CSV column."""
    texts = [field for field in fields if field]
    for data_type in ("bigint", "double", "boolean", "timestamp"):
        if texts and None not in (
            values := [_parse_number(text, data_type) for text in texts]
        ):
            return (
                data_type,
                len(texts),
                *(
                    (None, None)
                    if data_type == "boolean"
                    else (min(values), max(values))
                ),
            )
    return "string", len(texts), None, None


def full_sentiment(text, valences, lexicon):
    """Return (negative, neutral, positive, compound) scores with all rules and special cases applied."""
    text = "".join(
        f" {lexicon.emoji[c]} " if c in lexicon.emoji else c for c in text or ""
    )
    raw_tokens = text.split()
    if not raw_tokens:
        return 0.0, 0.0, 0.0, 0.0
    tokens = [
        (
            stripped if len(stripped := raw.strip(string.punctuation)) > 2 else raw
        ).lower()
        for raw in raw_tokens
    ]
    caps_boosts = [
        0.0 if all(map(str.isupper, raw_tokens)) else 0.733 * raw.isupper()
        for raw in raw_tokens
    ]
    for length in sorted(
        {len(idiom.split()) for idiom in lexicon.idioms}, reverse=True
    ):
        for start in range(len(tokens) - length + 1):
            if (phrase := " ".join(tokens[start : start + length])) in lexicon.idioms:
                tokens[start : start + length] = [phrase] + [""] * (length - 1)
    values = [
        _contextual_valence(i, tokens, caps_boosts, valences, lexicon)
        for i in range(len(tokens))
    ]
    if "but" in tokens:
        but_index = tokens.index("but")
        values = [
            value * (0.5 if i < but_index else 1.5 if i > but_index else 1)
            for i, value in enumerate(values)
        ]

    n_questions = text.count("?")
    emphasis = 0.292 * min(text.count("!"), 4) + (
        0.96 if n_questions > 3 else 0.18 * n_questions * (n_questions > 1)
    )
    positive = sum(1 + v for v in values if v > 1e-9)
    negative = sum(1 - v for v in values if v < -1e-9)
    scores = np.array(
        [negative, sum(abs(v) < 1e-9 for v in values), positive], dtype=float
    )
    if abs(positive - negative) > 1e-9:
        scores[0 if negative > positive else 2] += emphasis
    net_valence = (
        sum(values) + math.copysign(emphasis, sum(values))
        if abs(sum(values)) > 1e-9
        else 0.0
    )
    return *(scores / scores.sum()).tolist(), net_valence / math.sqrt(
        net_valence**2 + 15
    )


def _contextual_valence(i, tokens, caps_boosts, valences, lexicon):
    def token_at(offset):
        return tokens[i + offset] if 0 <= i + offset < len(tokens) else None

    value = lexicon.idioms.get(token_at(0), valences.get(token_at(0)))
    if value is None or token_at(0) in lexicon.boosters:
        return 0.0
    if (token_at(0), token_at(1)) == ("kind", "of") or (
        token_at(0) == "no" and token_at(1) in valences
    ):
        return 0.0
    if "no" in (token_at(-1), token_at(-2)) or (
        token_at(-3) == "no" and token_at(-1) in ("or", "nor")
    ):
        value *= -0.74
    value += np.sign(value) * caps_boosts[i]
    for distance, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
        word = token_at(-distance)
        between = tokens[i - distance + 1 : i]
        if word is None or word in valences:
            continue
        if word in lexicon.boosters:
            value += (
                np.sign(value)
                * (lexicon.boosters[word] + caps_boosts[i - distance])
                * decay
            )
        if word == "never" and between[:1] in (["so"], ["this"]):
            value *= 1.25
        elif (word in lexicon.negators or "n't" in word) and not (
            word == "without" and "doubt" in between
        ):
            value *= -0.74
    if (
        token_at(-1) == "least"
        and "least" not in valences
        and token_at(-2) not in ("at", "very")
    ):
        value *= -0.74
    return float(value)


def coherence(keywords, texts, window_size=110):
    """Compute C_v topic coherence by enumerating every sliding window."""
    docs = [(text or "").split() for text in texts]
    windows = [
        set(doc[i : i + window_size])
        for doc in docs
        for i in range(max(len(doc) - window_size + 1, 1))
    ]
    present = np.array(
        [[word in window for word in keywords] for window in windows], dtype=float
    )
    present = present[:, present.any(axis=0)]
    if present.size == 0:
        return None
    p_joint = present.T @ present / len(windows)
    npmi = np.log(
        (p_joint + 1e-12) / np.outer(p_joint.diagonal(), p_joint.diagonal())
    ) / -np.log(p_joint + 1e-12)
    topic_vector = npmi.sum(axis=0)
    return float(
        np.mean(
            npmi
            @ topic_vector
            / np.linalg.norm(npmi, axis=1)
            / np.linalg.norm(topic_vector)
        )
    )


def digamma(x):
    return np.vectorize(
        lambda v: (math.lgamma(v * (1 + 1e-5)) - math.lgamma(v * (1 - 1e-5)))
        / (2e-5 * v)
    )(x)


def lda_pass(counts, weights):
    """Run one pass of batch variational Bayes and return the new term weights and per-post topic distributions."""
    prior = 1 / weights.shape[1]
    exp_elog_beta = np.exp(digamma(weights) - digamma(weights.sum(axis=0)))
    new_weights = np.full_like(weights, prior)
    topic_distributions = []

    def compute_expected_counts(term_counts, gamma):
        joint = exp_elog_beta * np.exp(digamma(gamma))
        return term_counts[:, None] * joint / joint.sum(axis=1, keepdims=True)

    for term_counts in counts:
        gamma = np.ones(weights.shape[1])
        for _ in range(100):
            gamma, prev_gamma = (
                prior + compute_expected_counts(term_counts, gamma).sum(axis=0),
                gamma,
            )
            if np.abs(gamma - prev_gamma).mean() < 1e-3:
                break
        new_weights += compute_expected_counts(term_counts, gamma)
        topic_distributions.append(gamma / gamma.sum())
    return new_weights, np.array(topic_distributions)


def online_lda(batches, weights, decay):
    """Return the term weights after one update per mini-batch of document-term counts, skipping all-zero batches."""
    prior = 1 / weights.shape[1]
    for counts in filter(np.any, batches):
        n_seen = (weights - prior).sum()
        n_new = counts.sum()
        step = (1 + n_seen / n_new) ** -decay
        proportions = (1 - step) * (weights - prior) / n_seen + step * (
            lda_pass(counts, weights)[0] - prior
        ) / n_new
        weights = prior + (n_seen + n_new) * proportions
    return weights


def best_log_probability(counts, probabilities):
    """Return the mean log probability per token after fitting each post's mixture of the term-topic probabilities."""
    counts = counts[counts.any(axis=1)]
    mixtures = np.full(
        (len(counts), probabilities.shape[1]), 1 / probabilities.shape[1]
    )
    for _ in range(50):
        mixtures *= (
            counts
            / (mixtures @ probabilities.T)
            @ probabilities
            / counts.sum(axis=1, keepdims=True)
        )
    return (counts * np.log(mixtures @ probabilities.T)).sum() / counts.sum()


def similarity_ratio(counts, labels):
    """Return the ratio of mean within-label to mean between-label cosine similarity of posts."""
    has_terms = counts.any(axis=1)
    unit_vectors = counts[has_terms] / np.linalg.norm(
        counts[has_terms], axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T
    same_label = np.equal.outer(*[np.asarray(labels)[has_terms]] * 2)
    return (
        cosines[same_label & ~np.eye(len(unit_vectors), dtype=bool)].mean()
        / cosines[~same_label].mean()
    )


def mention_edges(posts):
    author_texts = (
        ("unknown" if post["author"] is None else post["author"], post["text"] or "")
        for post in posts
    )
    return sorted(
        {
            (author, name)
            for author, text in author_texts
            for name in re.findall(r"@(\w+)", text, re.ASCII)
        }
    )


def pagerank(edges, damping=0.85):
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {
        name: i
        for i, name in enumerate(sorted({name for edge in edges for name in edge}))
    }
    n = len(node_index)
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, ~adjacency.any(axis=0)] = 1
    ranks = np.linalg.solve(
        np.eye(n) - damping * adjacency / adjacency.sum(axis=0),
        np.full(n, (1 - damping) / n),
    )
    return dict(zip(node_index, ranks))


def undirected_edges(edges):
    return sorted({tuple(sorted(edge)) for edge in edges})


def modularity(edges, community):
    community_degree = Counter(community[name] for edge in edges for name in edge)
    n_internal_edges = sum(community[a] == community[b] for a, b in edges)
    return n_internal_edges / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in community_degree.values()
    )


def sequential_louvain(edges):
    community = {name: name for edge in edges for name in edge}
    while True:
        assignments = _louvain_local_moves(
            [(community[a], community[b]) for a, b in edges]
        )
        if len(set(assignments.values())) == len(assignments):
            return community
        community = {name: assignments[node] for name, node in community.items()}


def _louvain_local_moves(edges):
    degree = Counter(node for edge in edges for node in edge)
    neighbours = defaultdict(list)
    for a, b in edges:
        if a != b:
            neighbours[a].append(b)
            neighbours[b].append(a)
    community = {node: node for node in degree}
    total_degree = Counter(degree)
    rng = random.Random(0)
    changed = True
    while changed:
        changed = False
        for node in rng.sample(sorted(degree), len(degree)):
            links = Counter(community[neighbour] for neighbour in neighbours[node])
            total_degree[community[node]] -= degree[node]
            best = max(
                [community[node], *links],
                key=lambda c: 2 * len(edges) * links[c]
                - total_degree[c] * degree[node],
            )
            changed |= best != community[node]
            community[node] = best
            total_degree[best] += degree[node]
    return community


def components(edges):
    component_ids = {name: name for edge in edges for name in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
