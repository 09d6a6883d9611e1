"""Text vectorization: word counts, TF-IDF and hashed TF-IDF.

A document table has ``doc_id`` and ``text`` columns. Any other columns become vector keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    explode_outer,
    expr,
    lit,
    sort_array,
)

from termflock.functions.sparse import SparseRows, count_items, find_positions
from termflock.functions.text import (
    DEFAULT_BUCKETS,
    SEPARATOR,
    hash_bucket,
    split_tokens,
    trim_trailing_spaces,
)
from termflock.operators.vectors import RowEncoding, Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.joins import Lookup


def tokenize(docs: DataFrame) -> DataFrame:
    """Add a ``tokens`` column containing each document's tokens."""
    return docs.withColumn("tokens", split_tokens())


def explode_tokens(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``term`` column, with one row per token occurrence."""
    return docs.withColumn("term", explode(split_tokens())).drop("text")


def document_count(docs: DataFrame) -> Column:
    """Return the document count, including blanks and duplicates, as a scalar subquery."""
    return docs.selectExpr("count(*)").scalar()


def _token_features(n_buckets: int | None) -> Column:
    if n_buckets is None:
        return split_tokens()
    return F.transform(split_tokens(), lambda term: hash_bucket(term, n_buckets))


def bag_of_words(docs: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Return the count ``n`` and relative term frequency ``tf`` per document and ``feature``.

    Features are terms, or hash buckets if ``n_buckets`` is given. Counts are computed by
    run-length encoding each document's sorted tokens, which avoids a shuffle.
    """
    keys = [name for name in docs.columns if name != "text"]
    boundaries_expr = "filter(sequence(0, size(items)), i -> NOT (get(items, i - 1) <=> get(items, i)))"
    runs_expr = """transform(slice(edges, 2, size(edges)),
                        (stop, i) -> struct(items[stop - 1] AS feature, stop - edges[i] AS n))"""
    return (
        docs.select(*keys, sort_array(_token_features(n_buckets)).alias("items"))
        .selectExpr("*", f"{boundaries_expr} AS edges", "size(items) AS n_tokens")
        .selectExpr(*keys, "n_tokens", f"inline({runs_expr})")
        .selectExpr(*keys, "feature", "bigint(n) AS n", "n / n_tokens AS tf")
    )


def document_frequencies(docs: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Count the documents containing each ``feature``, as column ``df``."""
    doc_features = docs.select(
        explode(array_distinct(_token_features(n_buckets))).alias("feature")
    )
    return doc_features.groupBy("feature").agg(expr("count(*) AS df"))


def with_idf(
    frequencies: DataFrame, n_docs: Column | int, smoothing: int = 0
) -> DataFrame:
    """Add ``n_docs`` and ``idf``, the log of (n_docs + smoothing) / (df + smoothing)."""
    with_doc_count = frequencies.withColumn("n_docs", lit(n_docs).cast("bigint"))
    return with_doc_count.selectExpr(
        "*", f"ln(try_divide(n_docs + {smoothing}, df + {smoothing})) AS idf"
    )


def term_idf(docs: DataFrame) -> DataFrame:
    """Compute the unsmoothed IDF of each term, which is 0 for terms found in every document."""
    return with_idf(document_frequencies(docs), document_count(docs))


def bucket_idf(docs: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Compute the smoothed IDF of each non-empty hash bucket."""
    return with_idf(
        document_frequencies(docs, n_buckets), document_count(docs), smoothing=1
    )


@dataclass(frozen=True)
class Weighting:
    """Term weighting scheme for vectorizing text. Defaults to raw term counts.

    Counts are computed per hash bucket if ``n_buckets`` is set, divided by the token count if
    ``by_length``, multiplied by the feature's IDF if ``idf`` is set, and L2-normalized if ``unit``.
    Features missing from the IDF table use ``unseen_idf``, or are dropped if it is None.
    """

    n_buckets: int | None = None
    by_length: bool = False
    idf: Lookup | None = None
    unseen_idf: float | None = None
    unit: bool = False

    def transform(self, docs: DataFrame) -> TextVectors:
        """Vectorize documents, whether or not they were in the training corpus."""
        return TextVectors(docs, self)

    def transform_fitted(self, docs: DataFrame) -> TextVectors:
        """Vectorize the training corpus, whose features can be listed without a scan."""
        return TextVectors(docs, replace(self, unseen_idf=None))

    def cells(self, docs: DataFrame) -> DataFrame:
        """Return the ``weight`` per document and ``feature``. Supports IDF tables of any size."""
        rows = docs.drop("text")
        weight_expr = "tf AS weight" if self.by_length else "double(n) AS weight"
        term_weights = bag_of_words(docs, self.n_buckets).selectExpr(
            *rows.columns, "feature", weight_expr
        )
        cells = self.apply_idf(term_weights)
        return Vectors(rows, cells).unit_length().cells if self.unit else cells

    def apply_idf(self, cells: DataFrame, shuffle: bool = False) -> DataFrame:
        """Multiply each ``weight`` by the IDF of its ``feature``.

        Set ``shuffle`` to use a sort-merge join and avoid collecting the IDF table. This is only
        suitable when ``cells`` is not skewed on ``feature``.
        """
        if self.idf is None:
            return cells
        join_type = "inner" if self.unseen_idf is None else "left"
        if shuffle:
            joined = cells.join(self.idf.table.hint("merge"), "feature", join_type)
        else:
            joined = self.idf.join(cells, join_type)
        weight = expr(f"weight * coalesce(idf, {self.unseen_idf or 0}D)")
        return joined.withColumn("weight", weight).select(*cells.columns)

    def row_form(self, docs: DataFrame) -> RowEncoding | None:
        """Return a row encoding decoded per batch, or None if the IDF is too large to broadcast."""
        if self.idf and not self.idf.small:
            return None
        hashed = self.n_buckets is not None
        by_length = self.by_length
        normalize = self.unit
        idf = self.idf and self.idf.broadcast
        unseen_idf = self.unseen_idf

        def decode(column: pa.Array) -> tuple[SparseRows, pa.Array]:
            rows, features = count_items(
                column if hashed else pc.split_pattern(column, SEPARATOR)
            )
            if by_length:
                rows.weights /= rows.per_cell(rows.row_sums(rows.weights))
            if idf:
                idf_indices = find_positions(features, idf.value["feature"])[rows.dims]
                rows.weights *= np.append(idf.value["idf"], unseen_idf or 0)[
                    idf_indices
                ]
                if unseen_idf is None:
                    rows = rows.renumber(np.where(idf_indices >= 0, rows.dims, -1))
            if normalize:
                rows.scale_to_unit()
            return rows, features

        # Raw strings transfer to Python about twice as fast as token arrays.
        vector = _token_features(self.n_buckets) if hashed else trim_trailing_spaces()
        return RowEncoding(docs.withColumn("vector", vector).drop("text"), decode)


class TextVectors(Vectors):
    """Vectors computed lazily from text, either as cells or as one row per document."""

    def __init__(self, docs: DataFrame, weighting: Weighting):
        self.docs = docs
        self.weighting = weighting
        self.rows = docs.drop("text")

    @cached_property
    def cells(self) -> DataFrame:
        return self.weighting.cells(self.docs)

    @cached_property
    def row_form(self) -> RowEncoding | None:
        return self.weighting.row_form(self.docs)

    @property
    def feature_type(self) -> str:
        return "string" if self.weighting.n_buckets is None else "int"

    def fit_in_rows(self, n_bytes: int) -> bool:
        return True

    def gather_unscaled(
        self,
    ) -> tuple[RowEncoding, Callable[[DataFrame], DataFrame], bool]:
        unscaled = replace(self.weighting, idf=None, unit=False).row_form(self.docs)
        return (
            unscaled,
            partial(self.weighting.apply_idf, shuffle=True),
            self.weighting.unit,
        )

    def rekey(self, transform: Callable[[DataFrame], DataFrame]) -> TextVectors:
        return TextVectors(transform(self.docs), self.weighting)

    def detach(self) -> TextVectors:
        if self.weighting.idf is None:
            return self
        docs = checkpoint(self.docs)
        used_features = word_counts(
            docs.select("text"), self.weighting.n_buckets
        ).used_features()
        idf = Lookup(
            used_features.join_even(self.weighting.idf.table, "left_semi"), "feature"
        )
        return TextVectors(docs, replace(self.weighting, idf=idf))

    def unit_length(self) -> TextVectors:
        return TextVectors(self.docs, replace(self.weighting, unit=True))

    def sum_by(self, *keys: str) -> DataFrame:
        if self.weighting.unit:
            return super().sum_by(*keys)
        # Sums are linear, so skip per-document term counts and apply the IDF after aggregating.
        token_weight_expr = (
            "try_divide(1, size(items))" if self.weighting.by_length else "1D"
        )
        totals = (
            self.docs.select(
                *keys, _token_features(self.weighting.n_buckets).alias("items")
            )
            .selectExpr("*", f"{token_weight_expr} AS share")
            .selectExpr(*keys, "share", "explode(items) AS feature")
            .groupBy(*keys, "feature")
            .agg(expr("sum(share) AS weight"))
        )
        return self.weighting.apply_idf(totals)

    def used_features(self) -> Lookup:
        if (
            self.weighting.idf
            and self.weighting.unseen_idf is None
            and not self.segment
        ):
            return self.weighting.idf
        feature_col = explode_outer(_token_features(self.weighting.n_buckets)).alias(
            "feature"
        )
        return Lookup(
            self.docs.select(*self.segment, feature_col).distinct(),
            *self.segment,
            "feature",
        )


def _build_idf_lookup(idf: DataFrame) -> Lookup:
    return Lookup(idf.select("feature", "idf", "df"), "feature", demand="df")


def fit_counts(docs: DataFrame, n_docs: int | None = None) -> Weighting:
    """Return a raw term count weighting. No fitting is needed, so ``docs`` is unused."""
    return Weighting()


def fit_pruned_counts(
    docs: DataFrame, min_docs: int, max_doc_fraction: float
) -> Weighting:
    """Fit a term count weighting with the vocabulary pruned by document frequency.

    Terms must appear in at least ``min_docs`` documents and at most ``max_doc_fraction`` of all
    documents.
    """
    vocabulary = term_idf(docs).where(
        f"df >= {min_docs} AND df <= n_docs * {max_doc_fraction}D"
    )
    return Weighting(idf=_build_idf_lookup(vocabulary.withColumn("idf", lit(1.0))))


def fit_tfidf(docs: DataFrame, n_docs: int | None = None) -> Weighting:
    """Fit relative TF times unsmoothed IDF on the exact vocabulary of the ``n_docs`` documents."""
    return tfidf_weighting(document_frequencies(docs), n_docs or document_count(docs))


def tfidf_weighting(frequencies: DataFrame, n_docs: Column | int) -> Weighting:
    """Build the :func:`fit_tfidf` weighting from a precomputed ``df`` per ``feature``."""
    return Weighting(
        by_length=True, idf=_build_idf_lookup(with_idf(frequencies, n_docs))
    )


def fit_hashed_tfidf(
    docs: DataFrame, n_buckets: int = DEFAULT_BUCKETS, n_docs: int | None = None
) -> Weighting:
    """Fit raw bucket counts times smoothed IDF, with fixed dimensionality for any vocabulary."""
    n_docs = n_docs or docs.count()
    idf = with_idf(document_frequencies(docs, n_buckets), n_docs, smoothing=1)
    return Weighting(
        n_buckets=n_buckets, idf=_build_idf_lookup(idf), unseen_idf=log(n_docs + 1)
    )


def word_counts(docs: DataFrame, n_buckets: int | None = None) -> TextVectors:
    """Return raw count vectors by term or hash bucket. Counts of colliding terms are summed."""
    return Weighting(n_buckets).transform(docs)


def tfidf(docs: DataFrame) -> TextVectors:
    """Fit TF-IDF on ``docs`` and return their vectors."""
    return fit_tfidf(docs).transform(docs)


def hashed_tfidf(docs: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> TextVectors:
    """Fit hashed TF-IDF on ``docs`` and return their vectors."""
    return fit_hashed_tfidf(docs, n_buckets).transform_fitted(docs)


def tfidf_with_coverage(docs: DataFrame, idf: Lookup) -> DataFrame:
    """Return each document's in-vocabulary ``terms`` and their TF-IDF ``weights``.

    ``n_unknown`` is the number of out-of-vocabulary tokens.
    """
    rows = docs.drop("text")
    doc_terms = idf.join(bag_of_words(docs), "left").unionByName(
        rows, allowMissingColumns=True
    )
    known_term_expr = "IF(idf IS NULL, NULL, struct(feature, tf * idf AS weight))"
    grouped = doc_terms.groupBy(*rows.columns).agg(
        expr(f"sort_array(collect_list({known_term_expr})) AS known"),
        expr("coalesce(sum(n) FILTER (WHERE idf IS NULL), 0) AS n_unknown"),
    )
    return grouped.selectExpr(
        *rows.columns, "known.feature AS terms", "known.weight AS weights", "n_unknown"
    )


class PooledTfIdf(Vectors):
    """TF-IDF vectors that treat all ``texts`` with the same ``doc_id`` as one document.

    Counts are aggregated per term, so even very large documents stay distributed across tasks.
    """

    def __init__(self, texts: DataFrame):
        doc_ids = texts.select("doc_id").distinct()
        counts = Vectors(doc_ids, word_counts(texts).sum_by("doc_id")).store()
        frequencies = counts.cells.groupBy("feature").agg(expr("count(*) AS df"))
        self._idf = _build_idf_lookup(
            with_idf(frequencies, document_count(counts.rows))
        )
        doc_lengths = Lookup(counts.sums(n_tokens="weight"), "doc_id")
        tf_vectors = counts.reweigh(doc_lengths, "weight / n_tokens")
        super().__init__(
            counts.rows, tf_vectors.reweigh(self._idf, "weight * idf").cells
        )
        self._counts, self._shares = counts, tf_vectors

    def fit_in_rows(self, n_bytes: int) -> bool:
        return self._counts.fit_in_rows(n_bytes)

    def gather_unscaled(
        self,
    ) -> tuple[RowEncoding, Callable[[DataFrame], DataFrame], bool]:
        scale = partial(Weighting(idf=self._idf).apply_idf, shuffle=True)
        return self._shares.gather(), scale, False

    def used_features(self) -> Lookup:
        return self._idf
