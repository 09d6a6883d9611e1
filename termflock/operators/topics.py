"""Topic modelling for documents that cover multiple topics.

Implements smoothed probabilistic latent semantic analysis (Hofmann, 1999), fitted by expectation
maximisation. Each scan soft-assigns every token to the topics and sums the expected counts per
topic and word.
"""

from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termflock.functions.sparse import SparseRows, matrix_to_list_array
from termflock.operators.blocks import Block
from termflock.operators.centroids import top_features
from termflock.operators.features import word_counts
from termflock.operators.loadings import Loadings, random_loadings
from termflock.operators.summaries import TOP_TERMS
from termflock.operators.vectors import Vectors

# Pseudo-count per topic and word. Each document also gets one token split evenly across topics.
WORD_PRIOR = 0.01
# Number of iterations used to re-estimate each document's mixture from scratch in every scan.
MIXTURE_STEPS = 8


@dataclass(frozen=True)
class TopicFit:
    """A fitted model: each document's topic ``mixture`` and each topic's ``terms`` by ``cluster``.

    ``log_likelihoods`` holds the corpus log-likelihood for each scan.
    """

    mixtures: DataFrame
    terms: DataFrame
    log_likelihoods: list[float]


def fit_topics(
    docs: DataFrame,
    k: int,
    tolerance: float = 1e-3,
    max_scans: int = 100,
    seed: int = 42,
) -> TopicFit:
    """Fit ``k`` topics. Mixtures sum to 1 and are uniform for documents without tokens.

    Fitting stops once the relative log-likelihood gain is within ``tolerance`` and not growing.
    """
    topics = _normalize_topics(
        random_loadings(word_counts(docs), k, seed).change(np.exp)
    )
    history = []
    with closing(topics):
        while len(history) < max_scans and not _has_converged(history, tolerance):
            expected_counts, log_likelihood = topics.scan(_accumulate_expected_counts)
            topics = _normalize_topics(expected_counts)
            history.append(log_likelihood)
        topics = topics.store()

    terms_df = (
        top_features(Vectors.from_cells(topics.cells(TOP_TERMS)), TOP_TERMS)
        .groupBy("cluster")
        .agg(expr("sort_array(collect_list(struct(rank, feature))).feature AS terms"))
    )
    return TopicFit(
        topics.map(_infer_mixtures, "doc_id bigint, mixture array<double>"),
        terms_df,
        history,
    )


def _has_converged(history: list[float], tolerance: float) -> bool:
    # Topics start out similar, so gains are small but increasing until the topics separate.
    gains = np.diff(history[-3:])
    return len(gains) == 2 and gains[1] <= gains[0] <= tolerance * abs(history[-1])


def _normalize_topics(expected_counts: Loadings) -> Loadings:
    totals = expected_counts.total(lambda counts: (counts + WORD_PRIOR).sum(axis=1))
    return expected_counts.change(
        lambda counts: (counts + WORD_PRIOR) / totals[:, None]
    )


def _compute_expected_counts(
    rows: SparseRows, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each topic's expected token counts per cell, and per document including the prior."""
    likelihoods = topics.take(rows.dims, axis=1)
    doc_topic_counts = np.ones((len(topics), len(rows)))
    for _ in range(MIXTURE_STEPS):
        cell_counts = np.repeat(doc_topic_counts, rows.lengths, axis=1)
        cell_counts *= likelihoods
        cell_counts *= rows.weights / cell_counts.sum(axis=0)
        doc_topic_counts = np.array(
            [rows.row_sums(counts) for counts in cell_counts]
        ) + 1 / len(topics)
    return cell_counts, doc_topic_counts


def _accumulate_expected_counts(
    block: Block, topics: np.ndarray, totals: np.ndarray
) -> float:
    """Add expected topic-word counts to ``totals`` in place; return the block's log-likelihood."""
    rows, token_probs = block.rows, 0
    cell_counts, doc_topic_counts = _compute_expected_counts(rows, topics)
    for counts, total in zip(cell_counts, totals):
        total += np.bincount(rows.dims, counts, len(total))
    for topic, mixture_weights in zip(
        topics, doc_topic_counts / doc_topic_counts.sum(axis=0)
    ):
        token_probs += topic[rows.dims] * rows.per_cell(mixture_weights)
    return float(np.sum(rows.weights * np.log(token_probs)))


def _infer_mixtures(block: Block, topics: np.ndarray) -> dict:
    _, doc_topic_counts = _compute_expected_counts(block.rows, topics)
    mixtures = (doc_topic_counts / doc_topic_counts.sum(axis=0)).T
    return {"doc_id": block.doc_ids, "mixture": matrix_to_list_array(mixtures)}
