"""Approximate queries that trade some accuracy for much less computation or a smaller model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from termflock.operators import features, sketches
from termflock.operators.centroids import centroids, truncate_centres
from termflock.operators.kmeans import refine
from termflock.operators.members import sample_documents
from termflock.operators.reduction import compute_lsa_coordinates, random_projection
from termflock.operators.scoring import Scorer
from termflock.operators.topics import fit_topics
from termflock.operators.trends import truncate_to_month
from termflock.operators.tuning import select_best_restart
from termflock.operators.vectors import DenseVectors
from termflock.queries import inputs
from termflock.sources.models import write_centres

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SAMPLE_FRACTION = 0.1
MIN_SAMPLE_SIZE = 1000
SEED = 42
COMPACT_TERMS = 1000
N_TOPICS = 8
LATENT_RANK = 16


def approx_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative vocabulary size, to help choose the vector dimension."""
    reviews = truncate_to_month(inputs.reviews(spark, folder, "posted_at"))
    growth = sketches.estimate_vocabulary_growth(reviews, "month_start")
    return growth.withColumnRenamed("period_terms", "month_terms")


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each topic's ten most frequent terms without counting the whole vocabulary."""
    return sketches.estimate_frequent_terms(inputs.members(spark, folder)).selectExpr(
        "cluster AS topic", "rank", "n_tokens", "term", "n AS n_estimate"
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distance quantiles around each predefined centre, to set outlier thresholds."""
    labelled_df = Scorer(inputs.given_centres(spark, folder)).label(
        inputs.reviews(spark, folder)
    )
    return sketches.estimate_distance_quantiles(
        labelled_df, QUANTILES
    ).withColumnRenamed("cluster", "topic")


def sampled_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the predefined centres on a random sample, then label the whole corpus with them."""
    docs = inputs.reviews(spark, folder)
    sample = sample_documents(docs, SAMPLE_FRACTION, MIN_SAMPLE_SIZE, SEED)
    model = refine(features.word_counts(sample), inputs.given_centres(spark, folder))
    assignments = Scorer(model.centres()).assign(features.word_counts(docs))
    return assignments.selectExpr("doc_id AS review_id", "cluster AS topic", "sq_dist")


def compact_centroid_assign(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write topic centroids truncated to ``COMPACT_TERMS`` terms, and assign reviews to them."""
    docs = inputs.reviews(spark, folder)
    tfidf_model = features.fit_tfidf(docs)
    full_centres = centroids(
        tfidf_model.transform(docs.join(inputs.read_tags(spark, folder), "doc_id"))
    )
    path = f"{inputs.resolve_output_folder(spark, output)}/centres"
    truncated_centres = write_centres(
        truncate_centres(full_centres, COMPACT_TERMS), path
    )
    assignments = Scorer(truncated_centres).assign(tfidf_model.transform(docs))
    return assignments.selectExpr("doc_id AS review_id", "cluster AS topic")


def projected_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly project TF-IDF vectors to 256 dimensions, approximately preserving distances."""
    projected_df = random_projection(features.tfidf(inputs.reviews(spark, folder)))
    return projected_df.withColumnRenamed("doc_id", "review_id")


def latent_space_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster reviews on L2-normalised LSA vectors, so related terms count as similar."""
    vectors = features.tfidf(inputs.reviews(spark, folder)).unit_length()
    lsa_vectors = DenseVectors(
        compute_lsa_coordinates(vectors, LATENT_RANK), "coordinates"
    )
    best_model, _ = select_best_restart(
        lsa_vectors.unit_length(), N_TOPICS, range(SEED, SEED + 3)
    )
    return best_model.assignments().selectExpr(
        "doc_id AS review_id", "cluster", "sq_dist"
    )


def soft_topic_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Fit eight topics and return each review's ``share`` of each, with its top ten terms."""
    topic_model = fit_topics(inputs.reviews(spark, folder), N_TOPICS)
    shares = topic_model.mixtures.selectExpr(
        "doc_id", "posexplode(mixture) AS (cluster, share)"
    )
    return shares.join(broadcast(topic_model.terms), "cluster", "left").selectExpr(
        "doc_id AS review_id", "cluster AS topic", "share", "terms"
    )
