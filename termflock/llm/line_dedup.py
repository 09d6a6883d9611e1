"""Deduplicate lines across documents with an index that supports incremental inserts and deletes.

The index never modifies a text. It tracks which documents contain each line, so deleting documents
restores exactly the lines that were dropped because of them. Each update appends to three tables:

* ``references``: a +1 or -1 delta per line key and document;
* ``counts``: the exact document count and largest document id (``keeper``) per affected key;
* ``filters``: a cuckoo filter of the repeated keys per affected shard.

Keys are added to or removed from a filter as their counts cross the threshold. Lines are first
checked against the filters, which take a few bytes per repeated key, and only matches are joined
with the exact counts. Updates are periodically compacted into a snapshot to keep reads fast.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    lit,
    lpad,
    max_by,
    pmod,
    size,
    split,
    unhex,
    xxhash64,
)

from termflock.llm.frames import LOOKUP_MEMORY_FRACTION, attach
from termflock.llm.kernels import arrays
from termflock.llm.kernels.cuckoo import CuckooFilter
from termflock.llm.kernels.words import WHITESPACE
from termflock.plans.checkpoints import scratch_table, scratch_table_with
from termflock.plans.joins import Lookup
from termflock.plans.layout import get_shuffle_partitions, get_unused_column_name
from termflock.sources.versions import VersionStore

# The halves of a line's 128-bit hash: key_high selects the shard, key_low goes in its filter.
KEY_COLUMNS = ["key_high", "key_low"]
FILTER_SCHEMA = "shard long, filter binary"
UPDATES_PER_SNAPSHOT = 64


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for treating a line as repeated.

    A line is repeated if its key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. Lines are split on LF. The key is the line with leading and
    trailing ASCII whitespace trimmed and A-Z lowercased.
    """

    min_length: int = 20
    min_documents: int = 3


class LineIndex:
    """A single-writer index of document lines, persisted in ``folder``.

    Updates are atomic. An existing index keeps the rules and shard count it was created with; the
    default is one shard per shuffle partition.

    Rows with the same id count as one document, and rows with a null id are not indexed.
    Reinserting a document, deleting an unknown one, or passing an empty DataFrame has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: LineDedupConfig = LineDedupConfig(),
        n_shards: int | None = None,
    ):
        self._versions = VersionStore(spark, folder)
        metadata = self._versions.facts()
        self.rules = LineDedupConfig(**metadata["rules"]) if metadata else rules
        self.n_shards: int = (
            metadata.get("n_shards") or n_shards or get_shuffle_partitions(spark)
        )

    def insert(self, docs: DataFrame) -> None:
        """Add documents (``doc_id``, ``text``). To replace one, delete it first."""
        new_refs = (
            self._lines(docs)
            .where("doc_id IS NOT NULL")
            .select(*KEY_COLUMNS, "doc_id")
            .distinct()
        )
        if self._versions.numbers:
            existing_refs = self._references(docs.select("doc_id"))
            new_refs = new_refs.join(
                existing_refs, [*KEY_COLUMNS, "doc_id"], "left_anti"
            )
        changes = scratch_table(new_refs.withColumn("change", lit(1)))
        keeper = greatest("keeper", "largest_changed")
        self._commit(changes, self._recount(changes).withColumn("keeper", keeper))

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``; the ``text`` column is not required."""
        if not self._versions.numbers:
            return
        deleted_ids = docs.select("doc_id")
        changes = scratch_table(
            self._references(deleted_ids).withColumn("change", lit(-1))
        )
        counts = scratch_table(self._recount(changes))
        orphaned_keys = counts.where("keeper = largest_changed AND n_docs > 0").select(
            *KEY_COLUMNS
        )
        remaining_refs = self._references(orphaned_keys).join(
            deleted_ids, "doc_id", "left_anti"
        )
        new_keepers = remaining_refs.groupBy(*KEY_COLUMNS).agg(
            F.max("doc_id").alias("heir")
        )
        keeper = expr("if(keeper = largest_changed, heir, keeper)")
        self._commit(
            changes,
            counts.join(new_keepers, KEY_COLUMNS, "left").withColumn("keeper", keeper),
        )

    def compact(self) -> None:
        """Compact all updates into a snapshot that excludes deleted documents.

        Results are unaffected. Earlier versions are no longer read, so their folders may be expired.
        """
        if len(self._live_versions()) < 2:
            return
        counts = _get_latest_records(self._log("counts"), KEY_COLUMNS).where(
            "n_docs > 0"
        )
        tables = {
            "references": self._references().withColumn("change", lit(1)),
            "counts": counts.withColumn("n_before", col("n_docs")),
            "filters": _get_latest_records(self._log("filters"), ["shard"]),
        }
        self._save(tables, snapshot=self._versions.latest + 1)

    def repeated_lines(self) -> DataFrame:
        """Return the key, ``n_docs`` and ``keeper`` of every currently repeated line."""
        # Most counts stay below the threshold, so filter them out at scan time.
        log = self._log("counts").where(
            self._is_repeated("n_docs") | self._is_repeated("n_before")
        )
        return _get_latest_records(log.drop("n_before"), KEY_COLUMNS).where(
            self._is_repeated("n_docs")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove each repeated line from ``text`` in all documents except the line's ``keeper``.

        Every row is returned, with ``n_lines`` and ``n_dropped`` added or replaced, and its other
        columns unchanged. A null or empty text counts as one line and is left unchanged.
        """
        candidates = scratch_table(self._suspects(docs))
        join_keys = {name: col(name) for name in KEY_COLUMNS}
        repeated = attach(candidates, self.repeated_lines(), "inner", **join_keys)
        duplicates = repeated.where("NOT (doc_id <=> keeper)")
        dropped_col = get_unused_column_name(docs, "dropped")
        lines_col = get_unused_column_name(docs, "lines")
        lines_to_drop = duplicates.groupBy("row_key").agg(
            collect_set("line").alias(dropped_col)
        )
        annotated = attach(docs, lines_to_drop, row_key=_row_key())
        kept_indices_sql = (
            f"array_except(sequence(0, size({lines_col}) - 1), {dropped_col})"
        )
        deduped_text_sql = f"array_join(transform({kept_indices_sql}, number -> {lines_col}[number]), '\\n')"
        output_columns = {
            "text": expr(f"if({dropped_col} IS NULL, text, {deduped_text_sql})"),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
        }
        lines = split(coalesce("text", lit("")), "\n")
        return (
            annotated.withColumn(lines_col, lines)
            .withColumns(output_columns)
            .drop(lines_col, dropped_col)
        )

    def _lines(self, docs: DataFrame, prefilter: Callable = iter) -> DataFrame:
        """Hash the lines that meet ``min_length`` and apply ``prefilter`` in the same worker."""
        min_length = self.rules.min_length
        keyed_docs = docs.select(
            col("doc_id").cast("long"), _row_key().alias("row_key"), "text"
        )
        schema = "doc_id long, row_key binary, line int, key_high long, key_low long"
        return keyed_docs.mapInArrow(
            lambda batches: prefilter(_hash_lines(min_length, batches)), schema
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod("key_high", lit(self.n_shards)))

    def _is_repeated(self, count: str) -> Column:
        return col(count) >= max(self.rules.min_documents, 1)

    def _references(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Return the active references, optionally semi-joined with ``filter_keys``."""
        log = self._log("references", filter_keys)
        net_changes = log.groupBy(*KEY_COLUMNS, "doc_id").agg(
            F.sum("change").alias("change")
        )
        return net_changes.where("change > 0").drop("change")

    def _log(self, table_name: str, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read a table's rows from the latest snapshot onward, with their ``version``.

        If ``filter_keys`` is given, keep only the rows that match it on all of its columns.
        """
        log = self._versions.read_numbered(table_name, *self._live_versions())
        return (
            log
            if filter_keys is None
            else log.join(filter_keys.distinct(), filter_keys.columns, "left_semi")
        )

    def _live_versions(self) -> list[int]:
        return [
            version for version in self._versions.numbers if version >= self._snapshot()
        ]

    def _snapshot(self) -> int:
        return self._versions.facts().get("snapshot", 0)

    def _recount(self, changes: DataFrame) -> DataFrame:
        """Return ``n_before``, ``n_docs``, old ``keeper`` and ``largest_changed`` per changed key."""
        totals = changes.groupBy(*KEY_COLUMNS).agg(
            F.sum("change").alias("change"), F.max("doc_id").alias("largest_changed")
        )
        if self._versions.numbers:
            counts = _get_latest_records(
                self._log("counts", changes.select(*KEY_COLUMNS)), KEY_COLUMNS
            )
            totals = totals.join(counts, KEY_COLUMNS, "left")
        else:
            totals = totals.selectExpr("*", "0L AS n_docs", "bigint(NULL) AS keeper")
        previous_count = coalesce("n_docs", lit(0))
        return totals.withColumns(
            {"n_before": previous_count, "n_docs": previous_count + col("change")}
        )

    def _commit(self, changes: DataFrame, counts: DataFrame) -> None:
        counts = scratch_table(
            counts.select(*KEY_COLUMNS, "n_docs", "keeper", "n_before")
        )
        tables = {
            "references": changes,
            "counts": counts,
            "filters": self._updated_filters(counts),
        }
        self._save(tables, self._snapshot())
        if len(self._live_versions()) > UPDATES_PER_SNAPSHOT:
            self.compact()

    def _save(self, tables: dict[str, DataFrame], snapshot: int) -> None:
        rules = asdict(self.rules)
        self._versions.commit(
            tables, rules=rules, n_shards=self.n_shards, snapshot=snapshot
        )

    def _updated_filters(self, counts: DataFrame) -> DataFrame:
        counts = self._sharded(counts).withColumn("enters", self._is_repeated("n_docs"))
        if not self._versions.numbers:
            return _build_filters(counts.where("enters"))
        crossing = counts.where(col("enters") != self._is_repeated("n_before"))
        stored = _get_latest_records(
            self._log("filters", crossing.select("shard")), ["shard"]
        )
        updated, metrics = scratch_table_with(
            crossing.select("shard", "key_low", "enters")
            .groupBy("shard")
            .cogroup(stored.groupBy("shard"))
            .applyInArrow(_update_filter, FILTER_SCHEMA),
            n_full="count_if(filter IS NULL)",
        )
        if not metrics["n_full"]:
            return updated
        # A cuckoo filter cannot be resized from its fingerprints, so rebuild full ones from counts.
        unchanged_keys = self._sharded(
            self.repeated_lines().join(counts, KEY_COLUMNS, "left_anti")
        )
        repeated_keys = unchanged_keys.unionByName(
            counts.where("enters").select(*unchanged_keys.columns)
        )
        full_shards = updated.where("filter IS NULL")
        rebuilt = _build_filters(repeated_keys.join(full_shards, "shard", "left_semi"))
        return updated.where("filter IS NOT NULL").union(rebuilt)

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return the lines that match the cuckoo filters, including any false positives."""
        n_shards = self.n_shards
        filters = Lookup(
            _get_latest_records(self._log("filters"), ["shard"]),
            "shard",
            share=LOOKUP_MEMORY_FRACTION,
        )
        if filters.small:
            broadcast_filters = filters.broadcast
            return self._lines(
                docs,
                lambda batches: _probe_filters(
                    batches, broadcast_filters.value, n_shards
                ),
            )

        def probe_shard(keys: pa.Table, shard_filter: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _probe_filters(keys.to_batches(), shard_filter, n_shards), keys.schema
            )

        lines = scratch_table(self._lines(docs))
        keys = self._sharded(lines.select(*KEY_COLUMNS).distinct())
        candidate_keys = keys.groupBy("shard").cogroup(filters.table.groupBy("shard"))
        candidate_keys = candidate_keys.applyInArrow(probe_shard, keys.schema).drop(
            "shard"
        )
        return attach(
            lines,
            candidate_keys,
            "left_semi",
            **{name: col(name) for name in KEY_COLUMNS},
        )


def _get_latest_records(log: DataFrame, key: list[str]) -> DataFrame:
    value_columns = [name for name in log.columns if name not in (*key, "version")]
    return log.groupBy(*key).agg(
        *(max_by(name, "version").alias(name) for name in value_columns)
    )


def _row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that tolerates null or duplicate ids."""
    hex_hashes = (lpad(F.hex(xxhash64(name)), 16, "0") for name in ("doc_id", "text"))
    return unhex(concat(*hex_hashes))


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.split_text_batches(batches):
        lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE.decode()))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(line_indices).cast(pa.binary()).to_pylist(),
        )
        hash_halves = np.frombuffer(b"".join(digests), np.int64)
        doc_indices = lines.value_parent_indices().to_numpy()[line_indices]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "row_key": docs["row_key"].take(doc_indices),
                "line": (line_indices - lines.offsets.to_numpy()[doc_indices]).astype(
                    np.int32
                ),
                "key_high": hash_halves[::2],
                "key_low": hash_halves[1::2],
            }
        )


def _build_filters(keys: DataFrame) -> DataFrame:
    def build_shard_filter(shard: pa.Table) -> pa.Table:
        return _filter_row(shard, CuckooFilter.of(shard["key_low"].to_numpy()))

    return (
        keys.select("shard", "key_low")
        .groupBy("shard")
        .applyInArrow(build_shard_filter, FILTER_SCHEMA)
    )


def _update_filter(crossing: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter, returning a null ``filter`` on overflow."""
    keys = crossing["key_low"].to_numpy()
    is_insert = crossing["enters"].to_numpy()
    if not len(stored):
        return _filter_row(crossing, CuckooFilter.of(keys))
    shard_filter = CuckooFilter(stored["filter"][0].as_py())
    shard_filter.delete(keys[~is_insert])
    return _filter_row(
        crossing, shard_filter if shard_filter.insert(keys[is_insert]) else None
    )


def _filter_row(shard: pa.Table, shard_filter: CuckooFilter | None) -> pa.Table:
    serialized = pa.array([shard_filter and shard_filter.to_bytes()], pa.binary())
    return pa.table({"shard": shard["shard"][:1], "filter": serialized})


def _probe_filters(
    batches: Iterator[pa.RecordBatch], filters: pa.Table, n_shards: int
) -> Iterator[pa.RecordBatch]:
    filters_by_shard = {
        row["shard"]: CuckooFilter(row["filter"]) for row in filters.to_pylist()
    }
    for lines in batches:
        shards = lines["key_high"].to_numpy() % n_shards
        keys = lines["key_low"].to_numpy()
        order = np.argsort(shards)
        is_candidate = np.zeros(len(lines), bool)
        for row_indices in np.split(
            order, np.flatnonzero(arrays.run_start_mask(shards[order]))
        )[1:]:
            if shard_filter := filters_by_shard.get(shards[row_indices[0]]):
                is_candidate[row_indices] = shard_filter.contains(keys[row_indices])
        yield lines.filter(is_candidate)
