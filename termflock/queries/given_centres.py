"""Score the corpus against word-count centres predefined by an analyst."""

from pyspark.sql import DataFrame, SparkSession

from termflock.operators import summaries, trends
from termflock.operators.features import word_counts
from termflock.operators.members import largest_cluster, get_cluster_members
from termflock.operators.quality import compute_purity
from termflock.operators.scoring import Scorer
from termflock.queries import inputs, sql
from termflock.sources.reports import read_report, write_report
from termflock.sources.tables import read_table

LABELLED_CTES = sql.labelled_ctes(sql.REVIEWS)
DESCRIBED_CTES = f"{LABELLED_CTES}, {sql.described('docs_labelled')}"


def _label(
    spark: SparkSession, folder: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the reviews labelled with their nearest centre, and a DataFrame of all clusters."""
    scorer = Scorer(inputs.given_centres(spark, folder))
    return scorer.label(inputs.reviews(spark, folder, *columns)), scorer.clusters


def _rename_cluster_to_topic(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("cluster", "topic")


def centre_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Euclidean distance from every review to every centre."""
    vectors = word_counts(inputs.reviews(spark, folder))
    distances = Scorer(inputs.given_centres(spark, folder)).distances(vectors)
    return distances.selectExpr(
        "doc_id AS review_id", "cluster AS topic", "sq_dist", "sqrt(sq_dist) AS dist"
    )


CENTRE_DISTANCES_SQL = f"""
    WITH {LABELLED_CTES}
    SELECT doc_id AS review_id, topic, sq_dist, sqrt(sq_dist) AS dist FROM docs_distances"""


def nearest_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each review to its nearest centre."""
    labelled_df, _ = _label(spark, folder)
    return labelled_df.selectExpr("doc_id AS review_id", "cluster AS topic", "sq_dist")


NEAREST_CENTRE_SQL = (
    f"WITH {LABELLED_CTES} SELECT review_id, topic, sq_dist FROM docs_labelled"
)


def cluster_error_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's size and error, with a running total that reconciles to the WSSSE."""
    return _rename_cluster_to_topic(
        summaries.with_running_error(
            summaries.compute_cluster_totals(*_label(spark, folder))
        )
    )


CLUSTER_ERROR_LEDGER_SQL = f"""
    WITH {DESCRIBED_CTES}
    SELECT topic, size, error, sum(error) OVER (ORDER BY topic) AS running_error,
           sum(error) OVER () AS wssse
    FROM described"""


def cluster_error_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's share of the total error, as integers that sum to 1000."""
    shares = summaries.with_error_shares(
        summaries.compute_cluster_totals(*_label(spark, folder))
    )
    return _rename_cluster_to_topic(shares).drop("size")


CLUSTER_ERROR_SHARE_SQL = f"""
    WITH {DESCRIBED_CTES}
    SELECT topic, error, (base + if(place = 1, 1000 - sum(base) OVER (), 0))::INT AS share
    FROM (SELECT *, if(error = 0, 1, floor(error * 1000 / sum(error) OVER ())) AS base,
                 row_number() OVER (ORDER BY error DESC, topic) AS place
          FROM described)"""


def largest_cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reviews in the largest cluster, for inspection."""
    labelled_df, _ = _label(spark, folder)
    members = get_cluster_members(labelled_df, largest_cluster(labelled_df))
    return members.selectExpr(
        "doc_id AS review_id", "cluster AS topic", "sq_dist", "text"
    )


LARGEST_CLUSTER_MEMBERS_SQL = f"""
    WITH {DESCRIBED_CTES}
    SELECT review_id, topic, sq_dist, text FROM docs_labelled
    WHERE topic = (SELECT topic FROM described ORDER BY size DESC, topic LIMIT 1)"""


def distinct_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise clusters over deduplicated reviews. The WSSSE still includes duplicates."""
    scorer = Scorer(inputs.given_centres(spark, folder))
    deduplicated_df = summaries.deduplicate_by_tokens(
        read_table(spark, folder, "reviews").select("text")
    )
    return summaries.describe_distinct(
        scorer.label(deduplicated_df), scorer.clusters
    ).selectExpr(
        "cluster AS topic", "size", "error", "terms", "n_docs AS n_reviews", "wssse"
    )


DISTINCT_REVIEW_REPORT_SQL = f"""
    WITH {LABELLED_CTES},
    {sql.described("(SELECT DISTINCT ON (tokens) tokens, topic, sq_dist FROM docs_labelled)")}
    SELECT *, (SELECT count(*) FROM docs_labelled l WHERE l.topic = d.topic) AS n_reviews,
           (SELECT coalesce(sum(sq_dist), 0) FROM docs_labelled) AS wssse
    FROM described d"""


def nested_json_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cluster summary as a single nested JSON object and read it back."""
    path = f"{inputs.resolve_output_folder(spark, output)}/report"
    summary_df = summaries.describe_by_count(*_label(spark, folder))
    write_report(summaries.nest_report(summary_df, "K-Means"), path)
    return read_report(spark, path)


NESTED_JSON_REPORT_SQL = f"""
    WITH {DESCRIBED_CTES}
    SELECT 'K-Means' AS algorithm, coalesce(sum(error), 0) AS wssse,
           coalesce(list(struct_pack(id := topic, size, error, terms) ORDER BY topic), []) clusters
    FROM described"""


def cluster_category_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's most frequent business category, purity and entropy."""
    labelled_df, clusters = _label(spark, folder, "business_id")
    category_counts = trends.count_by_category(
        labelled_df, read_table(spark, folder, "businesses")
    )
    return _rename_cluster_to_topic(compute_purity(category_counts, clusters))


CLUSTER_CATEGORY_PURITY_SQL = f"""
    WITH {DESCRIBED_CTES},
    shares AS (
        SELECT topic, category, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY topic) AS p
        FROM docs_labelled JOIN businesses USING (business_id)
        WHERE category IS NOT NULL GROUP BY 1, 2)
    SELECT topic, size, coalesce(sum(n), 0)::BIGINT AS n_known,
           first(category ORDER BY n DESC, category) AS top_category,
           max(p) AS purity, sum(-p * ln(p)) AS entropy
    FROM described LEFT JOIN shares USING (topic) GROUP BY 1, 2"""


def business_topic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each business's review count, share and mean rating per cluster."""
    labelled_df, _ = _label(spark, folder, "business_id", "stars")
    return _rename_cluster_to_topic(
        trends.compute_business_mix(
            labelled_df, read_table(spark, folder, "businesses")
        )
    )


BUSINESS_TOPIC_MIX_SQL = f"""
    WITH {LABELLED_CTES}
    SELECT business_id, topic, business_name, count(*) AS n_reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY business_id) AS share,
           avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
    FROM docs_labelled LEFT JOIN businesses USING (business_id)
    WHERE business_id IS NOT NULL GROUP BY 1, 2, 3"""


def monthly_topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's monthly review count, share, mean squared distance and mean rating."""
    return _rename_cluster_to_topic(
        trends.compute_monthly_trend(*_label(spark, folder, "posted_at", "stars"))
    )


MONTHLY_TOPIC_TREND_SQL = f"""
    WITH {LABELLED_CTES},
    dated AS (
        SELECT *, date_trunc('month', posted_at)::DATE AS month_start
        FROM docs_labelled WHERE posted_at IS NOT NULL)
    SELECT month_start, topic, count(doc_id) AS n_reviews,
           count(doc_id) / sum(count(doc_id)) OVER (PARTITION BY month_start) AS share,
           avg(sq_dist) AS mean_sq_dist, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
    FROM (SELECT month_start, unnest((SELECT list(DISTINCT topic) FROM topic_centres)) AS topic
          FROM (SELECT DISTINCT month_start FROM dated))
    LEFT JOIN dated USING (month_start, topic) GROUP BY 1, 2"""


def feed_topic_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cluster shares and mean error of stored and new reviews, to decide when to refit."""
    scorer = Scorer(inputs.given_centres(spark, folder))
    stored_df = scorer.label(inputs.reviews(spark, folder))
    added_df = scorer.label(inputs.read_added_reviews(spark, folder))
    return _rename_cluster_to_topic(
        trends.compute_drift(stored_df, added_df, scorer.clusters)
    )


FEED_TOPIC_DRIFT_SQL = f"""
    WITH {LABELLED_CTES}, {sql.labelled_ctes(sql.select_events("add"), "added")}
    SELECT topic, coalesce(o.n, 0) AS old_n, coalesce(a.n, 0) AS new_n,
           coalesce(o.n, 0) / sum(o.n) OVER () AS old_share,
           coalesce(a.n, 0) / sum(a.n) OVER () AS new_share,
           o.fit AS old_mean_sq_dist, a.fit AS new_mean_sq_dist
    FROM (SELECT DISTINCT topic FROM topic_centres)
    LEFT JOIN (SELECT topic, count(*) AS n, avg(sq_dist) AS fit FROM docs_labelled GROUP BY 1) o
        USING (topic)
    LEFT JOIN (SELECT topic, count(*) AS n, avg(sq_dist) AS fit FROM added_labelled GROUP BY 1) a
        USING (topic)"""
