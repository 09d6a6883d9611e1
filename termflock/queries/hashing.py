"""Hashed features, which need no vocabulary, and the models fitted on them."""

from pyspark.sql import DataFrame, SparkSession

from termflock.jobs.clustering import HASHED_SEED, cluster_documents
from termflock.operators import features, vocabulary
from termflock.operators.centroids import centroids, top_features
from termflock.operators.kmeans import bisect, kmeans
from termflock.operators.members import first_documents
from termflock.operators.summaries import TOP_TERMS
from termflock.operators.terms import with_bucket_terms
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.queries import inputs
from termflock.sources.models import Model

AUDITED_HASH_BITS = (12, 14, 16, 18, 20)
PREVIEW_SIZE = 5
LABELLED_PREVIEW_SIZE = 10


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each review's tokens per hash bucket."""
    counts = features.bag_of_words(
        inputs.reviews(spark, folder), features.DEFAULT_BUCKETS
    )
    return counts.selectExpr("doc_id AS review_id", "feature AS bucket", "n")


def bucket_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the smoothed inverse document frequency of each non-empty bucket."""
    idf = features.bucket_idf(inputs.reviews(spark, folder))
    return idf.selectExpr("feature AS bucket", "df", "idf")


def _as_arrays(vectors: Vectors) -> DataFrame:
    return vectors.packed().selectExpr(
        "doc_id AS review_id", "features AS buckets", "weights"
    )


def hashed_tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sparse hashed TF-IDF vector for each review."""
    return _as_arrays(features.hashed_tfidf(inputs.reviews(spark, folder)))


def preview_hashed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectorise the first reviews with the full corpus IDF, as a check before a long fit."""
    docs = inputs.reviews(spark, folder)
    tfidf = features.fit_hashed_tfidf(docs)
    return _as_arrays(tfidf.transform(first_documents(docs, PREVIEW_SIZE)))


def hash_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count colliding terms and tokens at several hash widths to help choose the bucket count."""
    return vocabulary.count_hash_collisions(
        inputs.reviews(spark, folder), AUDITED_HASH_BITS
    )


def name_centroid_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Map the highest-weighted buckets of each topic's hashed centroid back to terms."""
    tfidf = features.fit_hashed_tfidf(inputs.reviews(spark, folder))
    members = inputs.members(spark, folder)
    top_buckets = top_features(centroids(tfidf.transform(members)), TOP_TERMS)
    return with_bucket_terms(
        top_buckets, members, tfidf.n_buckets, "cluster"
    ).selectExpr(
        "cluster AS topic", "rank", "feature AS bucket", "weight", "term", "n_terms"
    )


def hashed_kmeans_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Fit randomly initialised k-means on hashed TF-IDF and return the centres."""
    vectors = features.hashed_tfidf(inputs.reviews(spark, folder))
    fit = kmeans(vectors, inputs.HASHED_K, seed=HASHED_SEED)
    return fit.centres().packed().withColumnRenamed("features", "buckets")


def preview_labelled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first reviews' vectors and hashed k-means labels, as a check after a fit."""
    docs = inputs.reviews(spark, folder)
    model = cluster_documents(docs, "K", inputs.HASHED_K).model()
    preview_docs = checkpoint(first_documents(docs, LABELLED_PREVIEW_SIZE))
    labels = model.predict(preview_docs).withColumnRenamed("doc_id", "review_id")
    return labels.join(_as_arrays(model.weighting.transform(preview_docs)), "review_id")


def bisecting_tree_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's path in the bisecting k-means tree, for drill-down browsing."""
    vectors = features.hashed_tfidf(inputs.reviews(spark, folder))
    tree = bisect(vectors, inputs.HASHED_K, seed=HASHED_SEED)
    return tree.assignments().selectExpr("doc_id AS review_id", "path", "sq_dist")


def _label_with_saved_model(
    spark: SparkSession, folder: str, mode: str, output: str | None
) -> DataFrame:
    stored = inputs.reviews(spark, folder)
    added = inputs.read_added_reviews(spark, folder)
    output = inputs.resolve_output_folder(spark, output)
    cluster_documents(stored, mode, inputs.HASHED_K).model().save(output)
    docs = stored.selectExpr("'reviews' AS origin", "doc_id AS item_id", "text").union(
        added.selectExpr("'feed'", "doc_id", "text")
    )
    return Model.load(spark, output).predict(docs)


def saved_model_predict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save a hashed k-means model, load it, and label stored and newly added reviews with it."""
    return _label_with_saved_model(spark, folder, "K", output)


def saved_tree_predict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save a bisecting k-means tree, load it, and assign stored and added reviews to its leaves."""
    return _label_with_saved_model(spark, folder, "B", output)
