"""Upsample or downsample each source's documents to match the target mixture weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from termflock.llm.frames import attach
from termflock.plans.checkpoints import scratch_table, scratch_table_with
from termflock.plans.layout import get_unused_column_name
from termflock.plans.ordering import with_row_index

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. A null text has 0 words."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def compute_sampling_rates(
    doc_sizes: DataFrame, weights: Weights, budget: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` per ``source`` from each row's ``size``.

    ``budget`` times the total size is allocated to the sources by weight. Each target is capped at
    ``max_rate`` times its source's size; the excess is redistributed to the other sources, or left
    unused if all are capped.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is instead assigned round-robin
    to the sources in code-point order. Null is treated as its own source and sorts last. A source
    of size 0 has rate 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "weights must be given; they, budget and max_rate cannot be negative"
        )
    source_sizes, totals = scratch_table_with(
        doc_sizes.groupBy("source").agg(expr("coalesce(sum(size), 0) AS source_size")),
        size="coalesce(sum(source_size), 0)",
    )
    sources = _add_source_weights(source_sizes, weights).withColumn(
        "most", col("source_size") * float(max_rate)
    )
    size_per_weight = _solve_size_per_weight(sources, budget * totals["size"])
    target = least("most", col("weight") * size_per_weight)
    rate = least(coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_rate))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def count_copies(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Join ``rates`` by source and add ``copies``, the number of times each row is sampled.

    ``copies`` is the integer part of the rate, plus one if a hash of ``seed`` and ``doc_id`` falls
    below the fractional part. Rows with the same id, including null, get the same random value.
    """
    docs_with_rates = attach(docs, _key_by_source(rates), source_key=_source_key())
    return docs_with_rates.withColumn("copies", _sample_copy_count(col("rate"), seed))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the source weights by word count, leaving columns unchanged.

    Null and empty texts have no words and are sampled at their source's rate. Duplicate rows are
    all counted, and empty input yields empty output. Texts are not shuffled. See
    :func:`compute_sampling_rates` and :func:`count_copies`.
    """
    doc_sizes = docs.select("source", word_count().alias("size"))
    rate_col = get_unused_column_name(docs, "rate")
    copy_col = get_unused_column_name(docs, "copy")
    rates = compute_sampling_rates(doc_sizes, weights, budget, max_rate).selectExpr(
        "source", f"rate AS {rate_col}"
    )
    docs_with_rates = attach(docs, _key_by_source(rates), source_key=_source_key())
    repeats = array_repeat(
        lit(True), _sample_copy_count(col(rate_col), seed).cast("int")
    )
    return docs_with_rates.withColumn(copy_col, explode(repeats)).drop(
        rate_col, copy_col
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    indexed, _ = with_row_index(sources, "number", asc_nulls_last("source"))
    weight_index = pmod("number", lit(len(weights))).cast("int")
    return scratch_table(
        indexed.withColumn("weight", lit([float(w) for w in weights])[weight_index])
    )


def _solve_size_per_weight(sources: DataFrame, target_size: float) -> float:
    """Find the size per unit weight by water-filling, giving the excess to uncapped sources."""
    size_per_weight = 0.0
    prev_n_uncapped = float("inf")
    while True:
        is_capped = col("most") <= col("weight") * size_per_weight
        capped_size, uncapped_weight, n_uncapped = sources.agg(
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or n_uncapped >= prev_n_uncapped:
            return size_per_weight
        size_per_weight = (target_size - capped_size) / uncapped_weight
        prev_n_uncapped = n_uncapped


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(2**53)
    return coalesce(floor(rate) + (uniform < rate - floor(rate)).cast("long"), lit(0))


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key so that null sources also match."""
    return expr("coalesce('=' || source, '')")


def _key_by_source(rates: DataFrame) -> DataFrame:
    return rates.withColumn("source_key", _source_key()).drop("source")
