"""Compute corpus-wide frequencies for each block's hashes, shuffling only a few bytes per hash.

One row per hash would be ten times the size of the hash itself. Each block therefore packs its
counts into one request row per destination bucket, and receives one byte per hash in the same
order. With millions of buckets, those rows would again hold only one hash each. In that case the
shuffle runs in several hops, each of which resolves one digit of the destination bucket id and
partially aggregates the counts by hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from termflock.llm.kernels import arrays
from termflock.plans.layout import get_shuffle_partitions

# Maximum number of rows that a block or bucket sends or receives in one hop.
MAX_FAN_OUT = 8192

REQUEST_SCHEMA = "sender int, bucket int, tags binary, counts binary"
RESPONSE_SCHEMA = "sender int, bucket int, commonness binary"


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan from ``n_blocks`` blocks to as many buckets, with ``n_hops`` remaining."""

    n_blocks: int
    fan_out: int
    n_hops: int

    @classmethod
    def among(cls, min_blocks: int) -> ShuffleRoute:
        """Build the route with the fewest hops that covers at least ``min_blocks`` blocks."""
        n_hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= min_blocks)
        fan_out = min(math.ceil(min_blocks ** (1 / n_hops)), MAX_FAN_OUT)
        return cls(fan_out**n_hops, fan_out, n_hops)

    def group(self, rows: DataFrame, number: str) -> GroupedData:
        """Repartition and group rows by the block or bucket id column named by ``number``."""
        # Assign ids round-robin. Hash partitioning so few keys would double some tasks' load.
        n_partitions = min(self.n_blocks, get_shuffle_partitions(rows.sparkSession))
        return rows.repartitionById(n_partitions, number).groupBy(number)

    def ask(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build one block's requests from its distinct, ascending 64-bit hashes. Runs in a task.

        The high 32 bits select the bucket, and the low 32 bits identify the hash within it.
        Collisions there overestimate frequencies, and capping counts at 255 underestimates them.
        """
        stride = self.fan_out ** (self.n_hops - 1)
        final_buckets = ((hashes >> 32) * np.uint64(self.n_blocks) >> 32).astype(
            np.int32
        )
        next_buckets = final_buckets - final_buckets % stride + sender % stride
        run_starts = np.flatnonzero(arrays.run_start_mask(next_buckets))
        offsets = np.append(run_starts, len(next_buckets))
        return pa.table(
            {
                "sender": np.full(len(run_starts), sender, np.int32),
                "bucket": next_buckets[run_starts],
                "tags": arrays.pack(hashes.astype(self._tag_type), offsets),
                "counts": arrays.pack(
                    np.minimum(counts, 255).astype(np.uint8), offsets
                ),
            }
        )

    def answer(self, requests: DataFrame) -> GroupedData:
        """Return responses to all requests, grouped by block for :func:`decode_log_frequencies`."""
        buckets = self.group(requests, "bucket")
        next_route = replace(self, n_hops=self.n_hops - 1)

        def resolve_requests(bucket: pa.Table) -> pa.Table:
            _, totals, inverse = self._add_up(bucket)
            return self._reply(
                bucket, np.ceil(np.log2(totals)).astype(np.uint8)[inverse]
            )

        def forward_requests(bucket: pa.Table) -> pa.Table:
            hashes, totals, _ = self._add_up(bucket)
            return next_route.ask(bucket["bucket"][0].as_py(), hashes, totals)

        def relay_responses(bucket: pa.Table, responses: pa.Table) -> pa.Table:
            _, _, inverse = self._add_up(bucket)
            return self._reply(bucket, decode_log_frequencies(responses)[inverse])

        if next_route.n_hops:
            hop_results = next_route.answer(
                buckets.applyInArrow(forward_requests, REQUEST_SCHEMA)
            )
            responses = buckets.cogroup(hop_results).applyInArrow(
                relay_responses, RESPONSE_SCHEMA
            )
        else:
            responses = buckets.applyInArrow(resolve_requests, RESPONSE_SCHEMA)
        return self.group(responses, "sender")

    @property
    def _tag_type(self) -> type:
        return np.uint32 if self.n_hops == 1 else np.uint64

    def _add_up(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a bucket's distinct tags, their total counts, and the inverse indices."""
        tags, _ = arrays.unpack(bucket["tags"], self._tag_type)
        distinct_tags, inverse = np.unique(tags, return_inverse=True)
        return (
            distinct_tags,
            np.bincount(inverse, arrays.unpack(bucket["counts"])[0]),
            inverse,
        )

    @staticmethod
    def _reply(bucket: pa.Table, log_frequencies: np.ndarray) -> pa.Table:
        packed = arrays.pack(log_frequencies, arrays.unpack(bucket["counts"])[1])
        return bucket.select(["sender", "bucket"]).append_column("commonness", packed)


def decode_log_frequencies(responses: pa.Table) -> np.ndarray:
    """Return ``ceil(log2(total count))`` for each hash that a block requested.

    The value is the same in every block, and is 0 only for a hash counted once in the whole corpus.
    """
    return arrays.unpack(responses.sort_by("bucket")["commonness"])[0]
