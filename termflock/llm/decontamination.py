"""Detect and remove benchmark contamination in training documents.

The corpus is indexed within its existing partitions, without a shuffle, using one FM-index per
shard of a few megabytes. The indexes form a regular table that can be persisted and reused for
other benchmarks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    when,
)

from termflock.llm.frames import LOOKUP_MEMORY_FRACTION, attach, text_key
from termflock.llm.kernels import arrays
from termflock.llm.kernels.fm_index import FmIndex
from termflock.llm.kernels.memory import ScratchMemory
from termflock.llm.kernels.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    window_counts,
)
from termflock.plans.checkpoints import scratch_table, scratch_table_with
from termflock.plans.joins import get_broadcast_limit
from termflock.plans.layout import union_all, get_unused_column_name
from termflock.plans.ordering import with_exclusive_prefix_sum

INDEX_SCHEMA = (
    "doc_ids array<long>, text_keys array<binary>, n_words array<long>, "
    "vocabulary binary, vocabulary_lengths binary, bits binary, samples binary"
)
SPANS_TYPE = "array<struct<start: long, end: long>>"
HITS_SCHEMA = f"doc_id long, text_key binary, n_words long, spans {SPANS_TYPE}, items array<string>"
WORD = re.compile(b"[^" + re.escape(NOT_ALPHANUMERIC) + b"]+")

SHARD_BYTES = 4 * 2**20
# Searching allocates several arrays per benchmark word, so a block needs far more memory than its text.
MEMORY_PER_BENCHMARK_BYTE = 8


def index_corpus(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build one FM-index row per shard. Documents are never split across shards."""
    return _select_with_text_key(docs).mapInArrow(
        partial(_index_shards, shard_bytes), INDEX_SCHEMA
    )


def find_overlaps(
    indexes: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Search the indexed documents for every benchmark n-gram of ``window`` words.

    Returns one row per indexed document, including duplicates and rows with a null id:
    ``doc_id``, ``text_key``, ``n_words``, the merged ``spans`` of matched words (zero-based, end
    exclusive), the matched word count ``n_hit``, and the matched ids in ``items`` as sorted strings.

    An item shorter than ``window`` is treated as one window. Null and empty texts match nothing.
    Items with a null id are searched but omitted from ``items``, and item ids are deduplicated.
    A benchmark that is too large to broadcast is searched block by block.
    """
    blocks = _split_benchmark(benchmark)
    if len(blocks) > 1:
        return _add_hit_counts(_search_blocks_sequentially(indexes, blocks, window))
    return _add_hit_counts(
        indexes.mapInArrow(_make_search_fn(blocks[0], window), HITS_SCHEMA)
    )


def scan_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the same result as :func:`find_overlaps`, building temporary indexes on the fly.

    Indexing and search run in the same worker, so a task needs one Python process instead of two.
    The indexes are materialized only when the benchmark has multiple blocks.
    """
    blocks = _split_benchmark(benchmark)
    if len(blocks) > 1:
        return _add_hit_counts(
            _search_blocks_sequentially(index_corpus(docs, shard_bytes), blocks, window)
        )
    search = _make_search_fn(blocks[0], window)

    def index_and_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search(_index_shards(shard_bytes, batches))

    return _add_hit_counts(
        _select_with_text_key(docs).mapInArrow(index_and_search, HITS_SCHEMA)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark overlap (see :func:`find_overlaps`), unchanged."""
    contaminated_keys = _spans_by_text(docs, benchmark, window).select("text_key")
    return attach(docs, contaminated_keys, "left_anti", text_key=text_key())


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove each matched span from ``text``, first word through last, keeping all rows."""
    spans_col = get_unused_column_name(docs, "spans")
    spans = _spans_by_text(docs, benchmark, window).withColumnRenamed(
        "spans", spans_col
    )
    docs_with_spans = attach(docs, spans, text_key=text_key())
    cleaned_text = arrow_udf(_remove_spans, "string")(
        when(isnotnull(spans_col), col("text")), spans_col
    )
    return docs_with_spans.withColumn("text", coalesce(cleaned_text, "text")).drop(
        spans_col
    )


def _spans_by_text(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    overlaps = scan_overlaps(docs, benchmark, window)
    return overlaps.where("n_hit > 0").select("text_key", "spans").distinct()


def _select_with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_key().alias("text_key"), "text")


def _add_hit_counts(hits: DataFrame) -> DataFrame:
    n_hit = "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    return hits.withColumns({"n_hit": expr(n_hit), "items": array_sort("items")})


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed the memory limit by at most one item each."""
    items = benchmark.where("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id",
        "text",
        f"(octet_length(text) + 32L) * {MEMORY_PER_BENCHMARK_BYTE} AS size",
    )
    items, stats = scratch_table_with(items, size="coalesce(sum(size), 0)")
    limit = LOOKUP_MEMORY_FRACTION * get_broadcast_limit(benchmark.sparkSession)
    if stats["size"] <= limit:
        return [items]
    assigned_items = with_exclusive_prefix_sum(items, "size", "offset")
    assigned_items = scratch_table(
        assigned_items.withColumn("block", floor(col("offset") / limit))
    )
    block_ids = assigned_items.select("block").distinct().collect()
    return [assigned_items.where(col("block") == block_id) for (block_id,) in block_ids]


def _make_search_fn(block: DataFrame, window: int) -> Callable:
    """Broadcast a benchmark block and return a ``mapInArrow`` function that searches indexes for it."""
    if window < 1:
        raise ValueError("window must be at least 1")
    items = block.select("item_id", "text").toArrow()
    return partial(
        _search_shards, block.sparkSession.sparkContext.broadcast(items), window
    )


def _search_blocks_sequentially(
    indexes: DataFrame, blocks: list[DataFrame], window: int
) -> DataFrame:
    indexes = scratch_table(indexes)

    def search_block(block: DataFrame) -> DataFrame:
        hits = indexes.mapInArrow(_make_search_fn(block, window), HITS_SCHEMA).where(
            "size(spans) > 0"
        )
        return scratch_table(hits.select("text_key", "spans", "items").distinct())

    merged_hits = (
        union_all(map(search_block, blocks))
        .groupBy("text_key")
        .agg(
            expr("flatten(collect_list(spans)) AS spans"),
            expr("array_distinct(flatten(collect_list(items))) AS items"),
        )
        .withColumn("spans", arrow_udf(_merge_span_lists, SPANS_TYPE)("spans"))
    )
    docs = indexes.selectExpr("inline(arrays_zip(doc_ids, text_keys, n_words))")
    docs = docs.toDF("doc_id", "text_key", "n_words")
    return attach(docs, merged_hits, text_key=col("text_key")).withColumns(
        {name: coalesce(name, array()) for name in ("spans", "items")}
    )


def _index_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_index_shard, arrays.split_text_batches(batches, shard_bytes))


def _index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Index a shard, ending each document with a unique sentinel to prevent cross-document matches."""
    words = split_words(docs["text"], NOT_ALPHANUMERIC)
    sentinels = len(words.vocabulary) + np.arange(len(docs))
    index = FmIndex.build(np.insert(words.ids, words.bounds[1:], sentinels))
    vocabulary_bytes, word_offsets = arrays.unpack(words.vocabulary)
    shard_offsets = np.array([0, len(docs)])
    return pa.record_batch(
        {
            "doc_ids": arrays.to_list_array(docs["doc_id"], shard_offsets),
            "text_keys": arrays.to_list_array(docs["text_key"], shard_offsets),
            "n_words": arrays.to_list_array(words.counts, shard_offsets),
            "vocabulary": [vocabulary_bytes.tobytes()],
            "vocabulary_lengths": [np.diff(word_offsets).astype(np.int32).tobytes()],
            "bits": [index.bits.tobytes()],
            "samples": [index.samples.tobytes()],
        }
    )


def _search_shards(
    items: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words = split_words(items.value["text"], NOT_ALPHANUMERIC)
    item_ids = items.value["item_id"].to_pylist()
    for batch in batches:
        for row in range(len(batch)):
            yield _search_shard(batch.slice(row, 1), words, item_ids, window)


@ScratchMemory()
def _search_shard(
    shard: pa.RecordBatch, items: TokenizedTexts, item_ids: list, window: int
):
    def unpack_field(name: str, dtype) -> np.ndarray:
        return arrays.unpack(shard[name], dtype)[0]

    n_words = shard["n_words"].flatten().to_numpy()
    doc_offsets = arrays.lengths_to_offsets(n_words + 1)
    index = FmIndex(
        int(doc_offsets[-1]),
        unpack_field("bits", np.uint64),
        unpack_field("samples", np.int32),
    )
    word_offsets = arrays.lengths_to_offsets(
        unpack_field("vocabulary_lengths", np.int32)
    )
    vocabulary = arrays.pack(unpack_field("vocabulary", np.uint8), word_offsets)
    symbols = (
        pc.index_in(items.vocabulary, vocabulary).fill_null(-1).to_numpy()[items.ids]
    )

    n_windows = window_counts(items.counts, window)
    item_indices = np.repeat(np.arange(len(item_ids)), n_windows)
    lengths = np.minimum(items.counts, window)[item_indices]
    window_starts = arrays.concat_ranges(items.bounds[:-1], n_windows)
    first_rows, n_matches = index.search(symbols, window_starts, lengths)

    # Identical windows map to the same index rows, so deduplicate them and locate each n-gram once.
    matched_windows = np.flatnonzero(n_matches)
    dedup_keys = first_rows[matched_windows] * (window + 1) + lengths[matched_windows]
    _, first_indices, ngram_indices = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    ngrams = matched_windows[first_indices]
    item_ids_by_ngram = [set() for _ in first_indices]
    for ngram, item in zip(ngram_indices, item_indices[matched_windows]):
        item_ids_by_ngram[ngram].add(item_ids[item])
    starts = index.locate(arrays.concat_ranges(first_rows[ngrams], n_matches[ngrams]))
    order = np.argsort(starts)
    starts, hit_ngrams = (
        starts[order],
        np.repeat(np.arange(len(ngrams)), n_matches[ngrams])[order],
    )
    item_ids_by_doc = [
        list(
            set().union(
                *(item_ids_by_ngram[ngram] for ngram in set(hit_ngrams[start:end]))
            )
            - {None}
        )
        for start, end in pairwise(np.searchsorted(starts, doc_offsets).tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": shard["doc_ids"].flatten(),
            "text_key": shard["text_keys"].flatten(),
            "n_words": n_words,
            "spans": _merge_spans(
                starts, starts + lengths[ngrams][hit_ngrams], doc_offsets
            ),
            "items": pa.array(item_ids_by_doc, pa.list_(pa.string())),
        }
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    """Merge adjacent or overlapping spans and return them per document, relative to its start."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = doc_offsets[arrays.offsets_to_row_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return arrays.to_list_array(spans, span_offsets)


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    starts, ends = (column.to_numpy() for column in lists.flatten().flatten())
    doc_offsets = np.arange(len(lists) + 1) * (ends.max(initial=0) + 1)
    doc_starts = np.repeat(doc_offsets[:-1], lists.value_lengths().to_numpy())
    return _merge_spans(doc_starts + starts, doc_starts + ends, doc_offsets)


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        word_ranges = [match.span() for match in WORD.finditer(text)]
        starts = [0, *(word_ranges[span["end"] - 1][1] for span in spans)]
        ends = [*(word_ranges[span["start"]][0] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts.cast(pa.binary()).to_pylist(), span_lists.to_pylist())
    cleaned_texts = [text and remove_from_text(text, spans) for text, spans in pairs]
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())
