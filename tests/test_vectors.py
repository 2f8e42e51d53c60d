import numpy as np
import pytest
from forumlens.kernels.sentence_model import split_into_windows, mean_pool
from forumlens.operators import svd
from forumlens.operators.svd import Projection
from forumlens.plans import vectors_sql
from tests.support import run_sql


def weight_matrix(data_dir, query, post_ids):
    terms = sorted(run_sql(data_dir, vectors_sql.TFIDF_VOCABULARY)["term"].to_pylist())
    weights = (
        run_sql(data_dir, query)
        .to_pandas()
        .pivot(index="post_id", columns="term", values="weight")
    )
    return weights.reindex(index=post_ids, columns=terms).fillna(0).to_numpy()


def column_matrix(df, column):
    return np.array([row[column] for row in df.orderBy("post_id").collect()])


def loading_matrix(components_df):
    components_pdf = components_df.toArrow().to_pandas()
    singular_values = components_pdf.groupby("component").singular_value.unique()
    return components_pdf.pivot(
        index="term", columns="component", values="loading"
    ).to_numpy(), np.concatenate(list(singular_values))


def assert_leading_coordinates(coordinates, matrix, tolerance):
    norms = np.linalg.norm(coordinates, axis=0)
    singular_values = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[::-1][: len(norms)])
    assert norms == pytest.approx(singular_values, rel=tolerance)
    assert np.allclose(
        coordinates.T @ coordinates / np.outer(norms, norms),
        np.eye(len(norms)),
        atol=1e-8,
    )


def test_heavily_duplicated_row_does_not_mask_smaller_singular_values(spark):
    rng = np.random.default_rng(1)
    matrix = rng.random((300, 600)) * (rng.random((300, 600)) < 0.02)
    # For the SVD, scaling a row by 1000 is equivalent to repeating it a million times.
    matrix[0] *= 1000
    vectors_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "post_id int, vector array<double>"
    ).coalesce(2)
    projection = Projection.by_iteration(vectors_df, "vector", 600, n_components=10)
    assert projection.singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:10], rel=0.02
    )


@pytest.mark.parametrize("width", [6, 600])
@pytest.mark.parametrize(
    "decompose", [Projection.by_iteration, Projection.by_gram_matrix]
)
def test_components_beyond_matrix_rank_are_zero(spark, width, decompose):
    distinct_rows = np.random.default_rng(0).standard_normal((2, width))
    matrix = np.vstack([distinct_rows, distinct_rows, np.zeros(width)])
    vectors_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "post_id int, vector array<double>"
    )
    projection = decompose(vectors_df, "vector", width, n_components=4)
    coordinates = column_matrix(
        vectors_df.withColumn("reduced", projection.project("vector")), "reduced"
    )
    assert_leading_coordinates(coordinates[:, :2], matrix, tolerance=1e-9)
    assert not coordinates[:, 2:].any() and not projection.components[:, 2:].any()
    assert (coordinates[:2] == coordinates[2:4]).all()


def test_long_texts_are_mean_pooled_across_all_windows():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "<s>": 1, "a": 2, "b": 3}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="<s> $A", special_tokens=[("<s>", 1)]
    )
    windows = split_into_windows(tokenizer, ["a a a a b", "b"], max_tokens=3)
    assert windows == [(0, [1, 2, 2]), (0, [1, 2, 2]), (0, [1, 3]), (1, [1, 3])]

    embeddings = np.array([[9.0, 9.0], [0, 0], [1, 0], [0, 3]])
    pooled = mean_pool(windows, lambda ids, mask: embeddings[ids], n_texts=3, width=2)
    assert pooled == pytest.approx(np.array([[0.8, 0.6], [0, 1], [0, 0]]))
