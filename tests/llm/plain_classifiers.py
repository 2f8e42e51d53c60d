"""Reference scoring for both classifiers, one word and one window at a time, sharing no code with the models."""

import unicodedata

import numpy as np

GOLDEN_RATIO_MULTIPLIER = 0x9E3779B1


def mix_hash(value):
    value = value * GOLDEN_RATIO_MULTIPLIER % 2**32
    return (value ^ value >> 15) * GOLDEN_RATIO_MULTIPLIER % 2**32


def word_hash(word):
    return (
        sum(
            mix_hash(mix_hash(ord(char)) + position)
            for position, char in enumerate(f" {word} ")
        )
        % 2**32
    )


def char_ngram_hashes(word, sizes):
    padded, hashes = f" {word} ", []
    for ngram in (
        padded[start : start + size]
        for size in sizes
        for start in range(len(padded) - size + 1)
    ):
        hashes.append(0)
        for char in ngram:
            hashes[-1] = mix_hash(hashes[-1]) + ord(char)
    return hashes


def lookup_embeddings(table, hashes):
    return table[[mix_hash(value) * len(table) >> 32 for value in hashes]].astype(float)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


def quality(weights, text):
    table = weights["embeddings"]
    prev_hash = GOLDEN_RATIO_MULTIPLIER
    vectors = []
    for word in split_words(text):
        unigram, bigram = lookup_embeddings(
            table, [word_hash(word), word_hash(word) - prev_hash]
        )
        vectors += [
            unigram,
            bigram,
            lookup_embeddings(table, char_ngram_hashes(word, (1, 2, 3, 4))).mean(
                axis=0
            ),
        ]
        prev_hash = word_hash(word)
    junk_logit, good_logit = (
        np.mean(vectors or [0 * table[0]], axis=0) @ weights["output"] + weights["bias"]
    )
    return sigmoid(good_logit - junk_logit)


def _states(weights, direction, inputs):
    state = np.zeros(len(weights["query"]))
    for vector in inputs:
        input_proj = np.split(
            weights["input"][direction] @ vector
            + weights["gate_bias"][direction, :, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
        reset = sigmoid(input_proj[0] + hidden_proj[0])
        update = sigmoid(input_proj[1] + hidden_proj[1])
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def _score_window(weights, window):
    states = np.hstack(
        [[*_states(weights, 0, window)], [*_states(weights, 1, window[::-1])][::-1]]
    )
    attention = np.exp(np.tanh(states @ weights["attention"].T) @ weights["query"])
    return (
        attention @ states @ weights["output"] / attention.sum()
        + weights["output_bias"][0]
    )


def toxicity(weights, text):
    inputs = []
    for word in split_words(text):
        word = word.lower().strip(
            "".join(char for char in word if unicodedata.category(char)[0] == "P")
        )
        ngram_vectors = lookup_embeddings(
            weights["grams"], char_ngram_hashes(word, (4, 6, 8))
        )
        subword_vector = ngram_vectors.sum(axis=0) / max(len(ngram_vectors), 1) ** 0.5
        inputs.append(
            np.append(
                lookup_embeddings(weights["words"], [word_hash(word)]), subword_vector
            )
        )
    if not inputs:
        return 0.0
    last_start = max(len(inputs) - 32, 0)
    logits = sorted(
        _score_window(weights, inputs[i : i + 32])
        for i in {*range(0, last_start, 16), last_start}
    )
    return sigmoid(np.log1p(np.exp(logits[-4:])).sum() + weights["text_bias"][0])
