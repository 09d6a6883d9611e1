"""Build a corpus vocabulary and compute statistics for sizing a clustering job."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from termflock.functions.text import hash_bucket
from termflock.operators.features import document_count, explode_tokens, tokenize
from termflock.plans.joins import Lookup
from termflock.plans.layout import create_local_df
from termflock.plans.ordering import with_row_index


def count_terms(docs: DataFrame, *group_cols: str) -> DataFrame:
    """Return the occurrence count ``n`` of each ``term``, optionally grouped by ``group_cols``."""
    return explode_tokens(docs).groupBy(*group_cols, "term").agg(expr("count(*) AS n"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """Return each ``term`` with its count ``n`` and zero-based ``term_id`` in code-point order."""
    indexed_df, _ = with_row_index(count_terms(docs), "term_id", "term")
    return indexed_df


def build_term_lookup(docs: DataFrame) -> Lookup:
    """Return the vocabulary as a lookup from ``feature`` to ``id``."""
    return Lookup(
        vocabulary(docs).selectExpr("term AS feature", "term_id AS id"), "feature"
    )


def profile_corpus(docs: DataFrame) -> DataFrame:
    """Return one row with the corpus's document, token, term and non-zero cell counts."""
    doc_terms_df = (
        tokenize(docs)
        .selectExpr("size(tokens) AS n_tokens", "tokens")
        .selectExpr(
            "n_tokens", "posexplode(array_distinct(tokens)) AS (position, term)"
        )
    )
    # Count document-level statistics on each document's first term, so one scan is enough.
    term_stats_df = doc_terms_df.groupBy("term").agg(
        expr("count(*) AS df"),
        expr("count_if(position = 0) AS n_docs"),
        expr("sum(IF(position = 0, n_tokens, 0)) AS n_tokens"),
        expr("max(n_tokens) AS max_tokens"),
    )
    totals_df = term_stats_df.selectExpr(
        "coalesce(sum(n_docs), 0) AS n_with_tokens",
        "coalesce(sum(n_tokens), 0) AS n_tokens",
        "count(*) AS n_terms",
        "coalesce(sum(df), 0) AS n_pairs",
        "coalesce(max(max_tokens), 0L) AS max_tokens",
    )
    return totals_df.withColumn("n_docs", document_count(docs)).selectExpr(
        "n_docs",
        "n_docs - n_with_tokens AS n_tokenless",
        "n_tokens",
        "n_terms",
        "n_pairs",
        "max_tokens",
    )


def count_hash_collisions(docs: DataFrame, bit_widths: Sequence[int]) -> DataFrame:
    """Count the terms and tokens affected by hash collisions for each hash width in ``bits``."""
    bucket_counts_df = (
        count_terms(docs)
        .select(hash_bucket("term", 2 ** max(bit_widths)).alias("bucket"), "n")
        .withColumn("bits", explode(lit(list(bit_widths))))
        .groupBy("bits", expr("bucket % shiftleft(1, bits)"))
        .agg(expr("count(*) AS n_terms"), expr("sum(n) AS n_tokens"))
    )
    collisions_df = bucket_counts_df.groupBy("bits").agg(
        expr("sum(n_terms) AS n_terms"),
        expr("count(*) AS occupied"),
        expr("sum(n_terms) FILTER (WHERE n_terms > 1) AS colliding_terms"),
        expr("sum(n_tokens) FILTER (WHERE n_terms > 1) AS colliding_tokens"),
        expr("max(n_terms) AS max_load"),
    )
    widths_df = create_local_df(docs.sparkSession, bits=np.array(bit_widths, np.int32))
    return widths_df.join(collisions_df, "bits", "left").fillna(0)
