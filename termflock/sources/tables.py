"""Read the review warehouse's Parquet tables with explicit schemas.

Timestamps are UTC values stored as ``timestamp_ntz``, so dates do not depend on the session time
zone.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": (
        "review_id bigint, business_id bigint, stars int, posted_at timestamp_ntz, text string"
    ),
    "review_files": "file_id bigint, file_name string, file_text string",
    "review_feed": (
        "event_id bigint, review_id bigint, change_kind string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, business_id bigint, stars int, text string"
    ),
    "businesses": "business_id bigint, business_name string, category string, city string",
    "review_tags": "review_id bigint, topic int",
    "topic_centres": "topic int, term string, weight double",
    "run_requests": "request_id bigint, mode_arg string, k_arg string, iterations_arg string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
