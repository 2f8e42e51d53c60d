import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forumlens.errors import MissingModelError
from forumlens.llm.classifier import Examples
from forumlens.llm.kernels import subword_model
from forumlens.llm.kernels.recurrent import ForwardPass, init_weights
from forumlens.llm.quality import QualityModel
from forumlens.llm.toxicity import ToxicityModel
from tests.llm import corpus, plain_classifiers
from tests.support import physical_plan

LABELLED_SCHEMA = "doc_id long, text string, quality int, toxic int"


@pytest.fixture(scope="module")
def models():
    _, texts, quality, toxic = zip(*corpus.generate_labelled_documents(400, seed=0))
    return {
        "quality": QualityModel.fit(Examples(pa.array(texts), np.array(quality))),
        "toxic": ToxicityModel.fit(Examples(pa.array(texts), np.array(toxic))),
    }


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(
            spark.createDataFrame(zip(texts), "text string").coalesce(2)
        ).collect()
    ]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = ForwardPass(weights, inputs, mask, recorded=True).gradients(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ d_logits
            values[index] += 1e-7
            perturbed = ForwardPass(weights, inputs, mask).logits @ d_logits
            assert (perturbed - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_network_is_order_sensitive_and_ignores_padding():
    rng = np.random.default_rng(1)
    weights = init_weights(rng, 3, 4)
    inputs = rng.normal(size=(6, 3, 1))
    mask = np.arange(6)[:, None] < 4
    logits = ForwardPass(weights, inputs[:4], mask[:4]).logits
    assert ForwardPass(weights, inputs, mask).logits == pytest.approx(logits)
    assert ForwardPass(weights, inputs[[1, 0, 2, 3]], mask[:4]).logits != pytest.approx(
        logits
    )


@pytest.mark.parametrize(("label", "threshold"), [("toxic", 0.7), ("quality", 0.3)])
def test_saved_model_classifies_unseen_texts(spark, tmp_path, models, label, threshold):
    models[label].save(spark, str(tmp_path))
    test_df = spark.createDataFrame(
        corpus.generate_labelled_documents(300, seed=1), LABELLED_SCHEMA
    ).coalesce(2)
    misclassified_df = (
        type(models[label])
        .load(spark, str(tmp_path))
        .score(test_df)
        .filter(f"int(score >= {threshold}) != {label}")
    )
    assert misclassified_df.count() <= 3
    assert physical_plan(misclassified_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(misclassified_df)
    with pytest.raises(MissingModelError):
        (QualityModel if label == "toxic" else ToxicityModel).load(spark, str(tmp_path))


def test_detects_abuse_anywhere_in_long_text_and_in_unseen_spellings(spark, models):
    clean = corpus.prose(random.Random(2), 100_000)
    abuse = " ".join(corpus.INSULTS)
    spelling_variants = "ka DUNDERHEADS, lo (blockheaded) nitwit!"
    texts = [
        clean,
        f"{abuse} {clean}",
        f"{clean} {abuse} {clean}",
        f"{clean} {abuse}",
        spelling_variants,
    ]
    clean_score, *abusive_scores = score_texts(spark, models["toxic"], texts)
    assert clean_score < 0.3 and min(abusive_scores) > 0.7


def test_quality_score_is_softmax_of_averaged_embeddings(spark, models):
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS]
    weights = models["quality"].weights
    features = (subword_model.features(pa.array([text])) for text in texts)
    averages = np.array(
        [
            bucket_weights @ weights["embeddings"][buckets]
            for buckets, bucket_weights in features
        ]
    )
    expected = subword_model.softmax(averages @ weights["output"] + weights["bias"])[
        :, 1
    ]
    assert score_texts(spark, models["quality"], texts) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    ("label", "plain"),
    [("toxic", plain_classifiers.toxicity), ("quality", plain_classifiers.quality)],
)
def test_scores_match_reference_implementation(spark, models, label, plain):
    rng = random.Random(6)
    texts = [
        generate(rng, n)
        for generate in (corpus.prose, corpus.abusive, corpus.junk)
        for n in (3, 29, 32, 33, 48, 150)
    ]
    texts += [None, " ", "a", "(ÉCOLE) ... nitwits! 広告の予算 🦩"]
    expected = [plain(models[label].weights, text) for text in texts]
    assert score_texts(spark, models[label], texts) == pytest.approx(expected, abs=1e-4)


def test_abuse_detection_depends_on_learned_embeddings(spark, models):
    weights = models["toxic"].weights
    texts = [corpus.abusive(random.Random(seed), 60) for seed in range(20)]
    untrained = (
        np.random.default_rng(0)
        .normal(0, 0.01, weights["words"].shape)
        .astype(np.float32)
    )
    assert (
        min(score_texts(spark, ToxicityModel(weights | {"words": untrained}), texts))
        > 0.7
    )
    assert (
        max(
            score_texts(
                spark,
                ToxicityModel(weights | {"words": untrained, "grams": untrained}),
                texts,
            )
        )
        < 0.7
    )


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_edge_case_scores_depend_only_on_text(spark, models, label):
    texts = [*corpus.EDGE_CASE_TEXTS, "x" * 3_000_000]
    rows = [(None, text, "old") for text in [*texts, *reversed(texts)]]
    df = spark.createDataFrame(rows, "doc_id long, text string, Score string").coalesce(
        3
    )
    df = corpus.with_clashing_columns(df)
    scores = [row.score for row in models[label].score(df).select("score").collect()]
    assert scores == pytest.approx(scores[::-1], abs=1e-5) and len(scores) == len(rows)
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    filtered_df = models[label].keep_harmless(df, 0.5)
    assert filtered_df.columns == df.columns
    assert filtered_df.count() == sum(
        (score >= 0.5) == (label == "quality") for score in scores
    )


@pytest.mark.parametrize(
    ("labels", "toxicity", "quality"), [([], 0, 1), ([0], 0, 0), ([1, 1], 1, 1)]
)
def test_fit_returns_constant_model_when_a_class_is_missing(labels, toxicity, quality):
    examples = Examples(pa.array(["text"] * len(labels), pa.string()), np.array(labels))
    assert ToxicityModel.fit(examples) == ToxicityModel(None, toxicity)
    assert QualityModel.fit(examples) == QualityModel(None, quality)


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_fit_on_blank_texts_produces_finite_weights(kind):
    weights = kind.fit(
        Examples(pa.array(["", " "]), np.array([0, 1])), steps=10
    ).weights
    assert all(np.isfinite(values).all() for values in weights.values())


def test_sample_is_bounded_and_excludes_duplicates_and_invalid_labels(spark):
    rng = random.Random(3)
    rows, base_text = corpus.generate_labelled_documents(100, seed=4), corpus.prose(
        rng, 500
    )
    rows += [(200 + i, f"{base_text} {i // 2}", 1, 1) for i in range(20)]
    rows += [(None, "unkeyed", 1, 1), (300, "unlabelled", 1, None), (302, "odd", 1, 2)]
    rows += [(301, "both", 1, 0), (301, "both", 1, 1)]
    df = spark.createDataFrame([*rows, rows[0]], LABELLED_SCHEMA)
    full_sample = Examples.draw(df, df, "toxic")
    sampled_pairs = set(zip(full_sample.texts.to_pylist(), full_sample.labels))
    assert len(full_sample.labels) == 101 and sampled_pairs > {
        (text, toxic) for _, text, _, toxic in rows[:100]
    }

    assert len(Examples.draw(df, df, "toxic", drop_copies=False).labels) == 120

    limits = {"max_per_class": 8, "max_bytes": 5_000}
    sample, rerun = (
        Examples.draw(input_df, input_df, "toxic", **limits)
        for input_df in (df, df.repartition(3))
    )
    assert sample.texts == rerun.texts and set(sample.labels) == {0, 1}
    assert (
        np.bincount(sample.labels).max() <= 8
        and sum(map(len, sample.texts.to_pylist())) <= 5_000
    )


def test_sampling_skips_text_in_files_without_sampled_keys(
    spark, tmp_path, as_if_large
):
    df = spark.createDataFrame(
        corpus.generate_labelled_documents(40, seed=5), LABELLED_SCHEMA
    ).coalesce(1)
    parquet_dir = tmp_path / "a 100% é"
    table = df.toArrow()
    labels_df = df.filter("doc_id < 20")
    parquet_dir.mkdir()
    for start in range(0, 40, 10):
        pq.write_table(table[start : start + 10], parquet_dir / f"{start}.parquet")
    # Deliberately corrupt this file's text column so that any attempt to read it fails.
    text_metadata = pq.read_metadata(parquet_dir / "30.parquet").row_group(0).column(1)
    with open(parquet_dir / "30.parquet", "r+b") as file:
        file.seek(text_metadata.dictionary_page_offset)
        file.write(bytes(text_metadata.total_compressed_size))

    with as_if_large():
        sample = Examples.draw(spark.read.parquet(str(parquet_dir)), labels_df, "toxic")
    assert (
        len(sample.texts) == 20
        and sample.texts == Examples.draw(df, labels_df, "toxic").texts
    )
