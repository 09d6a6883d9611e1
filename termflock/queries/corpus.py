"""Queries for corpus loading, tokenisation, vocabulary building and exact TF-IDF."""

from pyspark.sql import DataFrame, SparkSession

from termflock.operators import features, vocabulary
from termflock.queries import inputs, sql
from termflock.sources.files import overwrite_table
from termflock.sources.text_files import read_corpus


def read_corpus_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the review files, one review per line, into a numbered document table."""
    lines = read_corpus(spark, inputs.unpack_review_files(spark, folder)).drop("path")
    return overwrite_table(
        lines, f"{inputs.resolve_output_folder(spark, output)}/documents"
    )


READ_CORPUS_LINES_SQL = sql.FILE_LINES


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's tokens and token count."""
    tokenized_df = features.tokenize(inputs.reviews(spark, folder))
    return tokenized_df.selectExpr(
        "doc_id AS review_id", "tokens", "size(tokens) AS n_tokens"
    )


REVIEW_TOKENS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.REVIEWS)}
    SELECT review_id, tokens, len(tokens)::INT AS n_tokens FROM docs"""


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the corpus before clustering: count reviews, tokens, terms and non-zero entries."""
    profile = vocabulary.profile_corpus(inputs.reviews(spark, folder))
    return profile.withColumnRenamed("n_docs", "n_reviews")


CORPUS_PROFILE_SQL = f"""
    WITH {sql.tokenized_ctes(sql.REVIEWS)}
    SELECT count(*) AS n_reviews, count(*) FILTER (len(tokens) = 0) AS n_tokenless,
           coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
           (SELECT count(DISTINCT term) FROM docs_bags) AS n_terms,
           (SELECT count(*) FROM docs_bags) AS n_pairs,
           coalesce(max(len(tokens)), 0) AS max_tokens
    FROM docs"""


def review_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's bag of words, with raw and length-normalised frequencies."""
    term_frequencies = features.bag_of_words(inputs.reviews(spark, folder))
    return term_frequencies.selectExpr(
        "doc_id AS review_id", "feature AS term", "n", "tf"
    )


REVIEW_TERM_FREQUENCIES_SQL = f"""
    WITH {sql.tokenized_ctes(sql.REVIEWS)}
    SELECT doc_id AS review_id, term, n, tf FROM docs_bags"""


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full sorted vocabulary, with each term's feature index and corpus frequency."""
    return vocabulary.vocabulary(inputs.reviews(spark, folder)).select(
        "term", "term_id", "n"
    )


CORPUS_VOCABULARY_SQL = (
    f"WITH {sql.TFIDF} SELECT term, term_id, total AS n FROM vocabulary"
)


def term_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's document frequency and unsmoothed inverse document frequency."""
    idf = features.term_idf(inputs.reviews(spark, folder))
    return idf.selectExpr("feature AS term", "df", "n_docs AS n_reviews", "idf")


TERM_IDF_SQL = f"""
    WITH {sql.TFIDF}
    SELECT term, df, (SELECT count(*) FROM reviews) AS n_reviews, idf FROM vocabulary"""


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each review as a sparse word-count vector over the sorted vocabulary."""
    docs = inputs.reviews(spark, folder)
    term_lookup = vocabulary.build_term_lookup(docs)
    sparse_vectors = features.word_counts(docs).renumber(term_lookup).packed()
    return sparse_vectors.selectExpr(
        "doc_id AS review_id",
        f"{term_lookup.n_rows}L AS n_terms",
        "features AS term_ids",
        "CAST(weights AS array<bigint>) AS counts",
    )


COUNT_VECTORS_SQL = f"""
    WITH {sql.TFIDF}
    SELECT review_id, (SELECT count(*) FROM vocabulary) AS n_terms,
           coalesce(term_ids, []) AS term_ids, coalesce(counts, []) AS counts
    FROM docs LEFT JOIN (
        SELECT doc_id, list(term_id ORDER BY term_id) AS term_ids,
               list(n ORDER BY term_id) AS counts
        FROM docs_bags JOIN vocabulary USING (term) GROUP BY 1) USING (doc_id)"""


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each review, using the exact vocabulary."""
    weights = features.tfidf(inputs.reviews(spark, folder)).cells
    return weights.selectExpr("doc_id AS review_id", "feature AS term", "weight")


TFIDF_WEIGHTS_SQL = (
    f"WITH {sql.TFIDF} SELECT doc_id AS review_id, term, weight FROM weights"
)


def frozen_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored corpus's IDF to new reviews, and count out-of-vocabulary tokens."""
    idf = features.fit_tfidf(inputs.reviews(spark, folder)).idf
    weighted_df = features.tfidf_with_coverage(
        inputs.read_added_reviews(spark, folder), idf
    )
    return weighted_df.withColumnRenamed("doc_id", "event_id")


FROZEN_IDF_WEIGHTS_SQL = f"""
    WITH {sql.TFIDF}, {sql.tokenized_ctes(sql.select_events("add"), "added")}
    SELECT event_id,
           coalesce(list(term ORDER BY term) FILTER (idf IS NOT NULL), []) AS terms,
           coalesce(list(tf * idf ORDER BY term) FILTER (idf IS NOT NULL), []) AS weights,
           coalesce(sum(n) FILTER (idf IS NULL), 0)::BIGINT AS n_unknown
    FROM added LEFT JOIN added_bags USING (doc_id) LEFT JOIN vocabulary USING (term) GROUP BY 1"""
