"""Summarise predefined groups of reviews: author-assigned topics and businesses."""

from pyspark.sql import DataFrame, SparkSession

from termflock.functions.numeric import denoised
from termflock.operators import members, quality, summaries, terms, vocabulary
from termflock.operators.centroids import centroids, centroids_with_errors, top_features
from termflock.operators.features import fit_tfidf, tokenize
from termflock.operators.scoring import Scorer
from termflock.queries import inputs, sql
from termflock.sources.files import overwrite_table

N_EXEMPLARS = 5
OUTLIERS_ONE_IN = 100
SAMPLE_SIZE = 10
SAMPLE_SEED = 42


def topic_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean TF-IDF vector of each topic."""
    cells = centroids(inputs.build_member_vectors(spark, folder)).cells.where(
        "weight > 0"
    )
    return cells.selectExpr("cluster AS topic", "feature AS term", "weight", "size")


TOPIC_CENTROIDS_SQL = f"WITH {sql.TAGGED} SELECT * FROM centroids WHERE weight > 0"


def _compute_residuals(spark: SparkSession, folder: str) -> DataFrame:
    vectors = inputs.build_member_vectors(spark, folder, reused=True)
    return Scorer(centroids(vectors)).residuals(vectors)


def member_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the squared distance from each tagged review to its topic's centroid."""
    residuals = _compute_residuals(spark, folder).select(
        "doc_id", "cluster", denoised("sq_dist")
    )
    return residuals.toDF("review_id", "topic", "sq_dist")


MEMBER_RESIDUALS_SQL = f"""
    WITH {sql.TAGGED} SELECT doc_id AS review_id, topic, sq_dist FROM residuals"""


def export_labelled_reviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the tagged reviews with their tokens, partitioned by topic, and read them back."""
    labelled = tokenize(inputs.members(spark, folder))
    table = labelled.selectExpr(
        "doc_id AS review_id", "cluster AS topic", "text", "tokens"
    )
    return overwrite_table(
        table, f"{inputs.resolve_output_folder(spark, output)}/reviews", "topic"
    )


EXPORT_LABELLED_REVIEWS_SQL = f"""
    WITH {sql.TAGGED} SELECT review_id, topic, text, tokens FROM docs JOIN members USING (doc_id)"""


def cluster_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each term's occurrences and the reviews that contain it, per topic."""
    term_counts = terms.count_cluster_terms(inputs.members(spark, folder))
    return term_counts.selectExpr(
        "cluster AS topic", "term", "n", "n_docs AS n_reviews"
    )


CLUSTER_TERM_COUNTS_SQL = f"""
    WITH {sql.TAGGED}
    SELECT topic, term, sum(n)::BIGINT AS n, count(*) AS n_reviews
    FROM members JOIN docs_bags USING (doc_id) GROUP BY 1, 2"""


def top_terms_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-weighted terms of each topic's centroid, with their vocabulary IDs."""
    top = top_features(
        centroids(inputs.build_member_vectors(spark, folder)), summaries.TOP_TERMS
    )
    with_ids = vocabulary.build_term_lookup(inputs.reviews(spark, folder)).join_even(
        top
    )
    return with_ids.selectExpr(
        "cluster AS topic", "rank", "feature AS term", "id AS term_id", "weight"
    )


TOP_TERMS_BY_WEIGHT_SQL = f"""
    WITH {sql.TAGGED}
    SELECT topic,
           row_number() OVER (PARTITION BY topic ORDER BY round(weight, 12) DESC, term DESC)::INT
               AS rank,
           term, term_id, weight
    FROM centroids JOIN vocabulary USING (term) WHERE weight > 0 QUALIFY rank <= 10"""


def top_terms_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent terms of each topic."""
    counts = vocabulary.count_terms(inputs.members(spark, folder), "cluster")
    return summaries.get_most_frequent_terms(counts).selectExpr(
        "cluster AS topic", "rank", "term", "n"
    )


TOP_TERMS_BY_COUNT_SQL = f"""
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY n DESC, term DESC)::INT AS rank,
           term, n
    FROM ({CLUSTER_TERM_COUNTS_SQL}) QUALIFY rank <= 10"""


def distinctive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's ten most distinctive terms, as all topics share the most frequent."""
    ranked = terms.rank_distinctive_terms(inputs.members(spark, folder))
    return ranked.selectExpr("cluster AS topic", "rank", "term", "inside", "outside")


DISTINCTIVE_TERMS_SQL = f"""
    WITH {sql.TAGGED},
    held AS (SELECT topic, term FROM members JOIN docs_bags USING (doc_id)),
    shares AS (
        SELECT topic, term, here / size AS inside,
               coalesce((anywhere - here) / nullif((SELECT count(*) FROM members) - size, 0), 0)
                   AS outside
        FROM (SELECT topic, term, count(*) AS here FROM held GROUP BY 1, 2)
        JOIN (SELECT term, count(*) AS anywhere FROM held GROUP BY 1) USING (term)
        JOIN sizes USING (topic))
    SELECT topic,
           row_number() OVER (
               PARTITION BY topic ORDER BY round(inside - outside, 12) DESC, term DESC
           )::INT AS rank,
           term, inside, outside
    FROM shares WHERE inside > outside QUALIFY rank <= 10"""


def cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five reviews of each topic that are closest to its centroid."""
    exemplars = members.select_exemplars(_compute_residuals(spark, folder), N_EXEMPLARS)
    return members.with_texts(exemplars, inputs.reviews(spark, folder)).selectExpr(
        "cluster AS topic", "rank", "doc_id AS review_id", "sq_dist", "text"
    )


CLUSTER_EXEMPLARS_SQL = f"""
    WITH {sql.TAGGED}
    SELECT topic,
           row_number() OVER (PARTITION BY topic ORDER BY round(sq_dist, 9), doc_id)::INT AS rank,
           review_id, sq_dist, text
    FROM residuals JOIN docs USING (doc_id) QUALIFY rank <= 5"""


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1% of each topic's reviews farthest from its centroid, with their error share."""
    return members.find_outliers(
        _compute_residuals(spark, folder), OUTLIERS_ONE_IN
    ).selectExpr(
        "doc_id AS review_id", "cluster AS topic", "rank", "sq_dist", "error_fraction"
    )


CLUSTER_OUTLIERS_SQL = f"""
    WITH {sql.TAGGED}
    SELECT doc_id AS review_id, topic,
           row_number() OVER (PARTITION BY topic ORDER BY round(sq_dist, 9) DESC, doc_id) AS rank,
           sq_dist, sq_dist / nullif(sum(sq_dist) OVER (PARTITION BY topic), 0) AS error_fraction
    FROM residuals JOIN sizes USING (topic) QUALIFY rank <= ceil(size / 100)"""


def sample_cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic random sample of ten reviews per topic for manual inspection."""
    docs = inputs.reviews(spark, folder)
    tagged = docs.drop("text").join(inputs.read_tags(spark, folder), "doc_id")
    sampled = members.sample_members(tagged, SAMPLE_SIZE, SAMPLE_SEED)
    return members.with_texts(sampled, docs).selectExpr(
        "cluster AS topic", "rank AS draw", "doc_id AS review_id", "text", "size"
    )


def topic_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's silhouette score, from -1 to 1, over all of its members."""
    scores = quality.compute_silhouette_scores(
        inputs.build_member_vectors(spark, folder, reused=True)
    )
    return scores.withColumnRenamed("cluster", "topic")


def topic_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare pairwise centroid distances with within-topic spread to find merge candidates."""
    pairs = quality.compute_cluster_separation(
        inputs.build_member_vectors(spark, folder, reused=True)
    )
    return pairs.withColumnsRenamed({"cluster_a": "topic_a", "cluster_b": "topic_b"})


def nearest_centroid_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a topic for each untagged review by nearest centroid."""
    docs = inputs.reviews(spark, folder)
    tags = inputs.read_tags(spark, folder)
    tfidf = fit_tfidf(docs)
    centres = centroids(tfidf.transform(docs.join(tags, "doc_id")))
    predictions = Scorer(centres).assign(
        tfidf.transform(docs.join(tags, "doc_id", "left_anti"))
    )
    predictions = predictions.select("doc_id", "cluster", denoised("sq_dist"))
    return predictions.toDF("review_id", "topic", "sq_dist")


NEAREST_CENTROID_TAGGING_SQL = f"""
    WITH {sql.TAGGED},
    untagged AS (SELECT doc_id FROM docs ANTI JOIN members USING (doc_id)),
    options AS (SELECT doc_id, unnest((SELECT list(topic) FROM sizes)) AS topic FROM untagged),
    {sql.distance_cte("options", "scores")}
    SELECT doc_id AS review_id, topic, sq_dist FROM untagged LEFT JOIN scores USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(sq_dist, 12), topic) = 1"""


def business_text_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Treat each business as a cluster and return its size, squared error and top ten terms."""
    docs = inputs.reviews(spark, folder, "business_id AS cluster")
    vectors = fit_tfidf(docs).transform(docs.where("cluster IS NOT NULL"))
    summary = summaries.describe_by_weight(*centroids_with_errors(vectors))
    return summary.withColumnRenamed("cluster", "business_id")


BUSINESS_TEXT_SUMMARY_SQL = f"""
    WITH {sql.centroid_ctes("SELECT doc_id, business_id AS topic FROM docs WHERE topic IS NOT NULL")}
    SELECT topic AS business_id, size, error, coalesce(terms, []) AS terms
    FROM (SELECT topic, count(*) AS size, sum(sq_dist) AS error FROM residuals GROUP BY 1)
    LEFT JOIN (SELECT topic, list(term ORDER BY round(weight, 12) DESC, term DESC)[:10] AS terms
               FROM centroids WHERE weight > 0 GROUP BY 1) USING (topic)"""
