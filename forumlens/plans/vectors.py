"""Plans that vectorize posts as term counts, TF-IDF weights and dense vectors."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.functions.tokens import alpha_tokens, word_tokens
from forumlens.operators import embeddings, vocabulary
from forumlens.operators.features import DICTIONARY_PRUNING
from forumlens.operators.lsa import LsaModel
from forumlens.operators.tfidf import TfidfModel, leading_terms
from forumlens.operators.topics import analysis
from forumlens.plans.inputs import cleaned_posts, cleaned_stored_posts, raw_posts
from forumlens.runtime import materialize, new_scratch_path
from forumlens.sources.tables import Tables


def pruned_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary from the cleaned text, pruning very rare and very common terms."""
    posts = cleaned_posts(Tables(spark, data_dir))
    return vocabulary.build_vocabulary(
        posts, alpha_tokens("clean_text"), DICTIONARY_PRUNING
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pruned dictionary's terms in each cleaned post, as input for the topic features."""
    posts = cleaned_posts(Tables(spark, data_dir))
    tokens = alpha_tokens("clean_text")
    vocab_df = materialize(
        vocabulary.build_vocabulary(posts, tokens, DICTIONARY_PRUNING)
    )
    return vocabulary.bag_of_words(posts, tokens, vocab_df).select(
        "post_id", "term", "tf"
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in each raw post, pruned by document frequency, as input for the topic job."""
    tables = Tables(spark, data_dir)
    posts = raw_posts(tables)
    tokens = word_tokens("text", tables.stop_lists.vector)
    vocab_df = vocabulary.require_terms(
        materialize(vocabulary.build_vocabulary(posts, tokens, analysis.PRUNING))
    )
    return vocabulary.bag_of_words(posts, tokens, vocab_df).select(
        "post_id", "term", "tf", "doc_freq"
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent unigrams and bigrams in the cleaned text with their IDF values."""
    tables = Tables(spark, data_dir)
    return leading_terms(cleaned_posts(tables), tables.stop_lists.vector)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each post."""
    tables = Tables(spark, data_dir)
    tfidf, vectors = TfidfModel.fit_with_vectors(
        cleaned_posts(tables), tables.stop_lists.vector
    )
    return tfidf.entries(vectors)


def apply_saved_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a TF-IDF model on the collected posts, then reload it and apply it to the stored posts."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "tfidf")
    TfidfModel.fit(cleaned_posts(tables), tables.stop_lists.vector).save(path)
    return TfidfModel.load(spark, path).weights(cleaned_stored_posts(tables))


def _vectors_and_lsa(tables: Tables) -> tuple[DataFrame, LsaModel]:
    tfidf, vectors = TfidfModel.fit_with_vectors(
        cleaned_posts(tables), tables.stop_lists.vector
    )
    vectors = materialize(vectors)
    return vectors, LsaModel.fit(vectors, tfidf)


def lsa_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each post's TF-IDF vector onto 50 latent semantic analysis (LSA) components."""
    vectors, model = _vectors_and_lsa(Tables(spark, data_dir))
    return model.project(vectors).select("post_id", "lsa")


def lsa_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an LSA model, then read back each component's strength and term loadings."""
    path = new_scratch_path(spark, "lsa")
    _, model = _vectors_and_lsa(Tables(spark, data_dir))
    model.save(path)
    return LsaModel.loadings(spark, path)


def embed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each cleaned post as the mean of its word vectors."""
    tables = Tables(spark, data_dir)
    return embeddings.embed_posts(
        cleaned_posts(tables), embeddings.WordVectorEncoder(tables["word_vectors"])
    )


def reduce_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int | None = 16
) -> DataFrame:
    """Reduce the post embeddings to their top ``dimensions`` components."""
    tables = Tables(spark, data_dir)
    encoder = embeddings.WordVectorEncoder(tables["word_vectors"])
    vectors = embeddings.embed_posts(cleaned_posts(tables), encoder)
    reduced_df = embeddings.reduce_embeddings(vectors, encoder.width, dimensions)
    return reduced_df.selectExpr("post_id", "embedding AS reduced")
