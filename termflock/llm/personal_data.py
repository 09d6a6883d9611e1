"""Detect personal data (PII) with rules and context patterns bootstrapped from the rule matches.

Validated email addresses, IP addresses, card numbers and international phone numbers are the seeds.
The words around a seed, such as ``call me on <number>``, are patterns. Patterns and the values they
match form a bipartite graph that is scored iteratively, as in Snowball (Agichtein and Gravano,
2000): a pattern's confidence derives from its values, and a value's reliability from its best
pattern. Values matched only by trusted patterns are reported with the kind ``identifier``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termflock.llm.frames import attach, text_key
from termflock.llm.kernels.mentions import SEED_RULES, PREFILTER_PATTERN, find_mentions
from termflock.plans.checkpoints import scratch_table, scratch_table_with
from termflock.plans.layout import get_unused_column_name

SEED_KINDS = list(SEED_RULES)
DISCOVERED_KIND = "identifier"
MENTION_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the maximum number of bootstrapping rounds.

    A pattern's confidence is the summed reliability of its ``n`` distinct values divided by
    ``n + 1``. At least ``min_support`` of those values must already be known.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    max_rounds: int = 4


class PersonalDataDetector:
    """Detect personal data in ``docs``. Texts are scanned in full and are not shuffled.

    ``patterns`` lists the trusted patterns with their ``confidence`` and ``support``, for review.

    Results depend only on the texts, so ids may be null or duplicated. Duplicate texts or values
    add no weight to a pattern. A null or empty text has no spans; empty input yields empty output.
    """

    def __init__(self, docs: DataFrame, config: BootstrapConfig = BootstrapConfig()):
        self.docs = docs
        texts = docs.select(text_key().alias("text_key"), "text")
        texts = texts.where(col("text").rlike(PREFILTER_PATTERN))
        mentions = scratch_table(
            texts.mapInArrow(_scan_texts, from_arrow_schema(MENTION_SCHEMA))
        )
        self.patterns, known_instances = _bootstrap(mentions, config)
        kinds = lit([*SEED_KINDS, DISCOVERED_KIND])
        kind = coalesce("kind", lit(DISCOVERED_KIND))
        sortable_span = struct(
            "start", array_position(kinds, kind), "end", kind.alias("kind")
        )
        spans = transform(
            array_sort(collect_set(sortable_span)),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        pii_mentions = mentions.join(known_instances, "instance", "left_semi")
        self._spans = pii_mentions.groupBy("text_key").agg(spans.alias("spans"))

    def annotate(self, output_col: str = "spans") -> DataFrame:
        """Return all rows with ``output_col`` set to a list of ``(kind, start, end)`` spans.

        Any existing column of that name is replaced. Spans are sorted by start. Offsets are
        zero-based code point positions, and the end is exclusive.
        """
        annotated = attach(
            self.docs, self._spans.toDF("text_key", output_col), text_key=text_key()
        )
        return annotated.withColumn(output_col, coalesce(output_col, array()))

    def redact(self) -> DataFrame:
        """Return all rows with each span or overlapping group replaced by a tag like ``[EMAIL]``."""
        spans_col = get_unused_column_name(self.docs, "spans")
        text_to_redact = when(size(spans_col) > 0, col("text"))
        redacted = arrow_udf(_redact_texts, "string")(text_to_redact, spans_col)
        return (
            self.annotate(spans_col)
            .withColumn("text", coalesce(redacted, "text"))
            .drop(spans_col)
        )


def _bootstrap(
    mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns, and each ``instance`` classed as PII with its ``reliability``."""
    if config.max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    edges = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = scratch_table(edges.distinct())
    seeds = mentions.where("kind IS NOT NULL").selectExpr(
        "instance", "1D AS reliability"
    )
    known_instances, prev_metrics = scratch_table_with(seeds.distinct(), n="count(*)")
    for _ in range(config.max_rounds):
        trusted_patterns = scratch_table(
            edges.join(known_instances, "instance", "left")
            .groupBy("pattern")
            .agg(
                expr("round(sum(reliability) / (count(*) + 1), 9) AS confidence"),
                count("reliability").alias("support"),
            )
            .where(col("confidence") >= config.min_confidence)
            .where(col("support") >= config.min_support)
        )
        matches = edges.join(trusted_patterns, "pattern").select(
            "instance", "confidence"
        )
        known_instances, metrics = scratch_table_with(
            known_instances.union(matches)
            .groupBy("instance")
            .agg(F.max("reliability").alias("reliability")),
            n="count(*)",
        )
        if metrics == prev_metrics:
            break
        prev_metrics = metrics
    return trusted_patterns, known_instances


def _scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mentions = (
        mention | {"text_key": key.as_py()}
        for batch in batches
        for key, text in zip(batch["text_key"], batch["text"])
        for mention in find_mentions(text.as_py())
    )
    while chunk := list(islice(mentions, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, MENTION_SCHEMA)


def _redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def redact(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    pairs = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [text and redact(text, spans) for text, spans in pairs], pa.string()
    )
