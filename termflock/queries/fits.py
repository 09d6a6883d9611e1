"""K-means queries covering initialisation methods, feature types, input datasets and tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from termflock.operators import features, tuning
from termflock.operators.explanations import explain
from termflock.operators.kmeans import (
    DEFAULT_SEED,
    kmeans,
    kmeans_by,
    refine,
    seed_centres,
    spread_seeds,
)
from termflock.operators.members import largest_cluster, get_cluster_members
from termflock.operators.quality import compare_clusterings
from termflock.operators.validation import cross_validate
from termflock.operators.vectors import DenseVectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.joins import Lookup
from termflock.plans.layout import map_concurrently
from termflock.queries import inputs, sql
from termflock.sources.models import write_centres
from termflock.sources.tables import read_table

SWEEP_K_VALUES = range(2, 9)
RESTART_SEEDS = range(DEFAULT_SEED, DEFAULT_SEED + 4)
MIN_REVIEWS_PER_TERM = 5
MAX_SHARE_PER_TERM = 0.5
EMBEDDING_WIDTH = 64


def seed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF vectors of the reviews selected as initial k-means centres."""
    seeds = seed_centres(
        features.tfidf(inputs.reviews(spark, folder)), inputs.K
    ).packed()
    return seeds.selectExpr(
        "cluster", "doc_id AS review_id", "features AS terms", "weights"
    )


SEED_CENTROIDS_SQL = f"""
    WITH {sql.TFIDF},
    picks AS (
        SELECT doc_id, row_number() OVER (ORDER BY md5('{DEFAULT_SEED}:' || doc_id)) - 1 AS cluster
        FROM docs QUALIFY cluster < {inputs.K})
    SELECT cluster::INT AS cluster, doc_id AS review_id,
           coalesce(list(term ORDER BY term) FILTER (term IS NOT NULL), []) AS terms,
           coalesce(list(weight ORDER BY term) FILTER (term IS NOT NULL), []) AS weights
    FROM picks LEFT JOIN weights USING (doc_id) GROUP BY 1, 2"""


def spread_seed_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Sample reviews as initial centres, favouring those far from the centres already selected."""
    seeds = spread_seeds(
        features.tfidf(inputs.reviews(spark, folder)), inputs.K
    ).packed()
    return seeds.selectExpr(
        "cluster", "doc_id AS review_id", "features AS terms", "weights"
    )


def warm_start_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means on word counts from the predefined centres, and return the refined centres."""
    vectors = features.word_counts(inputs.reviews(spark, folder))
    model = refine(vectors, inputs.given_centres(spark, folder))
    centre_weights = model.centres().cells.join(broadcast(model.totals()), "cluster")
    return centre_weights.selectExpr(
        "cluster AS topic",
        "feature AS term",
        "weight",
        "size",
        f"{model.passes} AS passes",
    )


def kmeans_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Report error and movement per iteration, to show how quickly k-means converges."""
    return tuning.trace_convergence(
        features.tfidf(inputs.reviews(spark, folder)), inputs.K
    )


def elbow_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report error and cluster balance for a range of k, to choose k by the elbow method."""
    return tuning.sweep_k(features.tfidf(inputs.reviews(spark, folder)), SWEEP_K_VALUES)


def best_of_restarts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare k-means runs with different random seeds and write the best model's centres."""
    vectors = features.tfidf(inputs.reviews(spark, folder))
    best_model, comparison = tuning.select_best_restart(
        vectors, inputs.K, RESTART_SEEDS
    )
    write_centres(
        best_model.centres(), f"{inputs.resolve_output_folder(spark, output)}/centres"
    )
    return comparison


def unit_length_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Run spherical k-means, so that review length does not determine the cluster."""
    vectors = features.tfidf(inputs.reviews(spark, folder)).unit_length()
    assignments = kmeans(vectors, inputs.K, spherical=True).assignments()
    return assignments.selectExpr("doc_id AS review_id", "cluster", "dot AS cosine")


def pruned_vocabulary_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster on word counts, pruning terms by document frequency to keep the centres small."""
    docs = inputs.reviews(spark, folder)
    vectorizer = features.fit_pruned_counts(
        docs, MIN_REVIEWS_PER_TERM, MAX_SHARE_PER_TERM
    )
    model = kmeans(vectorizer.transform(docs), inputs.K)
    return model.describe().selectExpr(
        "cluster", "size", "error", f"{vectorizer.idf.n_rows}L AS n_terms", "terms"
    )


def kmeans_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means on word counts per business category, sharing scans across categories."""
    categories = read_table(spark, folder, "businesses").select(
        "business_id", "category"
    )
    reviews = inputs.reviews(spark, folder, "business_id")
    docs = Lookup(categories, "business_id").join(reviews, "left")
    assignments = kmeans_by(features.word_counts(docs), "category", inputs.K)
    return assignments.selectExpr(
        "doc_id AS review_id", "category", "cluster", "sq_dist"
    )


def split_largest_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Split the largest topic into subclusters by running k-means on its reviews' word counts."""
    tagged_df = inputs.members(spark, folder)
    topic = largest_cluster(tagged_df)
    vectors = features.word_counts(
        checkpoint(get_cluster_members(tagged_df, topic).drop("cluster"))
    )
    model = kmeans(vectors, inputs.K, allow_fewer=True)
    return model.describe().select(
        "cluster", lit(topic).cast("int").alias("topic"), "size", "error", "terms"
    )


def cluster_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster businesses on TF-IDF, treating each business's reviews as a single document."""
    reviews = inputs.reviews(spark, folder, "business_id").where(
        "business_id IS NOT NULL"
    )
    texts = reviews.selectExpr("business_id AS doc_id", "text")
    assignments = kmeans(features.PooledTfIdf(texts), inputs.K).assignments()
    return assignments.join(
        texts.groupBy("doc_id").count().hint("merge"), "doc_id"
    ).selectExpr("doc_id AS business_id", "count AS n_reviews", "cluster", "sq_dist")


def dense_vector_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means on embeddings. Malformed or non-finite embeddings get a null cluster."""
    embeddings = read_table(spark, folder, "embeddings").withColumnRenamed(
        "vec_id", "doc_id"
    )
    is_valid = expr(f"""(size(embedding) = {EMBEDDING_WIDTH}
             AND forall(embedding, value -> abs(value) < float('inf'))) IS TRUE""")
    assignments = kmeans(
        DenseVectors(embeddings.where(is_valid), "embedding"), inputs.K
    ).assignments()
    result_df = assignments.unionByName(
        embeddings.where(~is_valid), allowMissingColumns=True
    )
    return result_df.selectExpr("doc_id AS vec_id", "cluster", "sq_dist")


def feature_mode_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the agreement between the word-count and TF-IDF clusterings."""
    docs = inputs.reviews(spark, folder)
    count_assignments, tfidf_assignments = map_concurrently(
        spark,
        lambda vectorize: kmeans(vectorize(docs), inputs.K).assignments(),
        [features.word_counts, features.tfidf],
    )
    comparison = compare_clusterings(count_assignments, tfidf_assignments, inputs.K)
    return comparison.withColumnsRenamed(
        {"first": "count_cluster", "second": "tfidf_cluster"}
    )


def cross_validate_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate TF-IDF clusters on held-out reviews using five-fold cross-validation."""
    return cross_validate(inputs.reviews(spark, folder), inputs.K)


def explain_review_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's assigned cluster, runner-up cluster and top contributing terms."""
    vectors = features.tfidf(inputs.reviews(spark, folder))
    explanations = explain(vectors, kmeans(vectors, inputs.K).centres())
    return explanations.withColumnRenamed("doc_id", "review_id")
