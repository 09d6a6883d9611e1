"""Identify the language of web pages by combining four signals with Bayes' rule.

    P(language | page)  ~  P(text | language) P(declared | language) P(language | host)

Only the text model needs labelled data. The other terms are estimated from the crawl itself, with
each page contributing a soft vote based on its text. Aggregating the votes gives the reliability
of declared languages and the language distribution of each host. A host with few pages is smoothed
towards its domain, the domain towards its suffix, and the suffix towards the whole crawl. A vote
is never counted at two levels or for its own page (leave-one-out).
"""

from __future__ import annotations

import html
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    zip_with,
)

from termflock.llm.frames import attach
from termflock.llm.kernels import arrays
from termflock.llm.kernels.words import NOT_ALPHABETIC, split_words
from termflock.plans.checkpoints import scratch_table_with

BUCKET_BITS = 16
# At four bytes per language per bucket, this caps the model size at 64 MiB.
MAX_LANGUAGES = 256
UNDETERMINED = "und"

NON_TEXT_HTML_PATTERN = (
    r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^<>]*>"
)
LANG_DECLARATION_PATTERNS = [
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
    r"""(?i)<meta\b[^<>]*content-language[^<>]*content\s*=\s*["']?(?P<code>[a-z]{2,3})[^a-z]""",
]
HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Includes the second-level labels common under country-code TLDs, such as co.uk.
DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.0-9][^.]*)$"


@dataclass(frozen=True)
class TextModel:
    """A naive Bayes model over the hashed byte trigrams of words.

    ``log_shares`` holds one row of log probabilities per language.
    """

    languages: list[str]
    log_shares: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> TextModel:
        """Fit the model on trigram counts from rows with non-null ``text`` and ``lang``.

        If there are none, the model's only language is ``und``.
        """
        labelled_df = docs.select("lang", "text").dropna()
        schema = "lang string, bucket long, n long"
        counts_df, metrics = scratch_table_with(
            labelled_df.mapInArrow(_count_trigrams, schema)
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .groupBy("lang")
            .agg(collect_list(struct("bucket", "n")).alias("cells")),
            n_languages="count(*)",
        )
        if metrics["n_languages"] > MAX_LANGUAGES:
            raise ValueError(
                f"a model can tell at most {MAX_LANGUAGES} languages apart"
            )
        table = counts_df.toArrow().sort_by("lang")
        smoothed = np.full((max(len(table), 1), 2**BUCKET_BITS), 0.01)
        for row, bucket_counts in zip(smoothed, table["cells"]):
            buckets, counts = bucket_counts.values.flatten()
            row[buckets.to_numpy()] += counts.to_numpy()
        log_shares = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(table["lang"].to_pylist() or [UNDETERMINED], log_shares)


@dataclass(frozen=True)
class LanguagePriors:
    """Prior hyperparameters for language identification.

    Each level of the domain hierarchy is smoothed towards its parent's distribution with a
    pseudocount of ``parent_votes``. ``declared_accuracy`` is the prior probability that a declared
    language is correct, weighted by a pseudocount of ``declared_votes``.
    """

    parent_votes: float = 4.0
    declared_accuracy: float = 0.9
    declared_votes: float = 20.0


def identify_languages(
    pages: DataFrame, model: TextModel, priors: LanguagePriors = LanguagePriors()
) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each row (``page_id``, ``url``, ``html``).

    The output also includes ``host`` and the per-signal predictions ``text_lang``,
    ``declared_lang`` and ``host_lang``. Missing signals are skipped: a page whose ``html`` is null
    or has no words falls back to its URL, and one without a ``url`` uses the crawl-wide prior. Ties
    go to the first language in code-point order. Duplicate rows each contribute a vote, other
    columns are ignored, and empty input gives empty output. Pages are read once, in full, and are
    not shuffled.
    """
    n_languages = len(model.languages)
    vote_sums_sql = f"array({', '.join(f'sum(vote[{n}])' for n in range(n_languages))})"
    signals_df, crawl_totals = scratch_table_with(
        _extract_language_signals(pages, model),
        votes=vote_sums_sql,
        declaring=vote_sums_sql.replace("])", "] * int(declared_lang IS NOT NULL))"),
    )
    crawl_totals = {
        name: lit([total or 0.0 for total in totals])
        for name, totals in crawl_totals.items()
    }
    joined_df = signals_df
    for level in ("suffix", "domain", "host", "declared_lang"):
        votes_df = signals_df.groupBy(level).agg(
            expr(vote_sums_sql).alias(f"{level}_votes")
        )
        joined_df = attach(joined_df, votes_df, **{level: col(level)})

    host_prior = lit([1 / n_languages] * n_languages)
    levels = [
        crawl_totals["votes"],
        "suffix_votes",
        "domain_votes",
        "host_votes",
        "vote",
    ]
    for depth in range(len(levels) - 1):
        sibling_votes = _subtract_clamped(
            coalesce(*levels[depth:]), coalesce(*levels[depth + 1 :])
        )
        host_prior = _normalise(
            zip_with(
                sibling_votes, host_prior, lambda n, p: n + priors.parent_votes * p
            )
        )
    joined_df = joined_df.withColumn("prior", host_prior)
    context_weights = zip_with(
        "prior",
        _declared_likelihood(model, priors, crawl_totals["declaring"]),
        _multiply,
    )
    log_joint = zip_with(
        "log_likelihood", context_weights, lambda text, weight: text + log(weight)
    )
    joined_df = joined_df.withColumn(
        "posterior", _normalise(transform(log_joint, lambda x: exp(x)))
    )

    def get_top_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        return element_at(lit(model.languages), position)

    return joined_df.select(
        "page_id",
        "host",
        get_top_language("posterior").alias("lang"),
        array_max("posterior").alias("confidence"),
        when(array_max("vote") > 0, get_top_language("vote")).alias("text_lang"),
        "declared_lang",
        get_top_language("prior").alias("host_lang"),
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    model_broadcast = pages.sparkSession.sparkContext.broadcast(model.log_shares)

    def extract_or_null(column: Column, pattern: str) -> Column:
        return nullif(regexp_extract(column, pattern, 1), lit(""))

    host = extract_or_null(lower("url"), HOST_PATTERN).alias("host")
    input_df = pages.select(
        col("page_id").cast("long"), host, col("html").alias("text")
    )
    return input_df.mapInArrow(
        partial(_score_pages, model_broadcast),
        "page_id long, host string, declared_lang string, "
        "log_likelihood array<double>, vote array<double>",
    ).withColumns(
        {
            "suffix": extract_or_null(col("host"), rf"\.({DOMAIN_SUFFIX_PATTERN})"),
            "domain": extract_or_null(
                col("host"), rf"(?:^|\.)([^.]+\.{DOMAIN_SUFFIX_PATTERN})"
            ),
        }
    )


def _declared_likelihood(
    model: TextModel, priors: LanguagePriors, declared_totals: Column
) -> Column:
    """Estimate P(declared | language) per language from the other pages with a declaration."""
    error_prob = (1 - priors.declared_accuracy) / len(model.languages)

    def add_pseudocounts(votes: Column, language: Column) -> Column:
        is_declared = (language == col("declared_lang")).cast("int")
        return votes + priors.declared_votes * (
            error_prob + is_declared * priors.declared_accuracy
        )

    matching_votes = _subtract_clamped("declared_lang_votes", "vote")
    likelihoods = zip_with(
        zip_with(matching_votes, lit(model.languages), add_pseudocounts),
        _subtract_clamped(declared_totals, "vote"),
        lambda count, total: count / (total + priors.declared_votes),
    )
    return coalesce(likelihoods, array_repeat(lit(1.0), len(model.languages)))


def _subtract_clamped(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(0.0)))


def _multiply(left: Column, right: Column) -> Column:
    return left * right


def _normalise(weights: Column) -> Column:
    """Scale ``weights`` to sum to one.

    The expression is wrapped in an array so that it appears in the plan, and is evaluated, once.
    """

    def scale(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda total, value: total + value,
            lambda total: transform(values, lambda value: value / total),
        )

    return transform(array(weights), scale)[0]


def _word_trigrams(texts: pa.Array):
    """Return the tokenized texts, their vocabulary's trigram buckets, and per-word offsets."""
    words = split_words(pc.utf8_lower(texts), NOT_ALPHABETIC)
    padded, offsets = arrays.unpack(
        pc.binary_join_element_wise(b"", words.vocabulary, b"", b" ")
    )
    padded, centres = padded.astype(np.uint32), np.flatnonzero(padded != ord(" "))
    trigrams = padded[centres - 1] << 16 | padded[centres] << 8 | padded[centres + 1]
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    return words, buckets, offsets - 2 * np.arange(len(offsets))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in arrays.split_text_batches(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, buckets, offsets = _word_trigrams(texts)
            freqs = np.repeat(np.bincount(words.ids), np.diff(offsets))
            counts[language.as_py()] += np.bincount(
                buckets, freqs, 2**BUCKET_BITS
            ).astype(np.int64)
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        labels = pa.repeat(language, len(nonzero))
        yield pa.record_batch({"lang": labels, "bucket": nonzero, "n": totals[nonzero]})


def _score_pages(
    log_shares: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        visible_text = pc.replace_substring_regex(
            batch["text"].fill_null(""), NON_TEXT_HTML_PATTERN, " "
        )
        words, buckets, offsets = _word_trigrams(
            pa.array(map(_unescape, visible_text.to_pylist()))
        )
        word_scores = (
            arrays.row_sums(row[buckets], offsets, float) for row in log_shares.value
        )
        page_scores = [
            arrays.row_sums(scores[words.ids], words.bounds, float)
            for scores in word_scores
        ]
        # Each byte appears in three trigrams, so the unscaled likelihood would triple-count it.
        log_likelihood = (page_scores - np.max(page_scores, axis=0)).T / 3
        vote = np.exp(log_likelihood)
        vote *= (words.counts > 0)[:, None] / vote.sum(axis=1, keepdims=True)
        declared_codes = (
            pc.struct_field(pc.extract_regex(batch["text"], pattern), 0)
            for pattern in LANG_DECLARATION_PATTERNS
        )
        row_offsets = np.arange(len(batch) + 1) * len(page_scores)
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "host": batch["host"],
                "declared_lang": pc.ascii_lower(pc.coalesce(*declared_codes)),
                "log_likelihood": arrays.to_list_array(
                    log_likelihood.ravel(), row_offsets
                ),
                "vote": arrays.to_list_array(vote.ravel(), row_offsets),
            }
        )


def _unescape(text: str) -> str:
    """Decode HTML character references.

    Returns the text unchanged if a numeric reference exceeds Python's integer conversion limit.
    """
    try:
        return html.unescape(text)
    except ValueError:
        return text
