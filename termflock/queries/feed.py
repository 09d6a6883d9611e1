"""Apply the change feed to the stored corpus in a single batch."""

from pyspark.sql import DataFrame, SparkSession

from termflock.jobs.feed import FrequencyStore, ReviewStore
from termflock.plans.layout import repartition_small_scan
from termflock.queries import inputs, sql
from termflock.sources.tables import read_table


def merge_review_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the reviews, quarantining unknown change types."""
    store = ReviewStore(spark, inputs.resolve_output_folder(spark, output))
    store.load(read_table(spark, folder, "reviews"))
    store.merge(read_table(spark, folder, "review_feed"))
    return store.reviews()


MERGE_REVIEW_FEED_SQL = sql.MERGED_REVIEWS


def refresh_idf_from_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored document frequencies and IDF from the change feed."""
    reviews = repartition_small_scan(read_table(spark, folder, "reviews"), "review_id")
    store = FrequencyStore(
        reviews, f"{inputs.resolve_output_folder(spark, output)}/frequencies"
    )
    store.load()
    store.merge(read_table(spark, folder, "review_feed"))
    return store.idf().selectExpr(
        "feature AS term", "old_df", "df", "n_docs AS n_reviews", "idf"
    )


REFRESH_IDF_FROM_FEED_SQL = f"""
    WITH {sql.tokenized_ctes(sql.REVIEWS)}, {sql.tokenized_ctes(sql.MERGED_DOCS, "merged")}
    SELECT term, coalesce(o.df, 0) AS old_df, coalesce(m.df, 0) AS df,
           (SELECT count(*) FROM merged) AS n_reviews,
           ln((SELECT count(*) FROM merged) / m.df) AS idf
    FROM (SELECT term, count(*) AS df FROM docs_bags GROUP BY 1) o
    FULL JOIN (SELECT term, count(*) AS df FROM merged_bags GROUP BY 1) m USING (term)"""
