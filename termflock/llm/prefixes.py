"""Compute each text's shingle prefix for prefix filtering in a Jaccard similarity join.

Shingles are ordered by ascending frequency. Two sets with Jaccard similarity at least t must share
one of the first ``n - ceil(t n) + 1`` shingles of each, its prefix (Bayardo et al., "Scaling Up All
Pairs Similarity Search"). Shingles that occur in only one text are omitted from the result, so most
texts have an empty prefix, and boilerplate is too frequent to appear in any prefix.

Frequencies are counted over the whole corpus, which is hash-partitioned into blocks by content (see
:mod:`~termflock.llm.commonness`). Approximate counts only affect the shingle order, and any order
is valid as long as it is the same for all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from termflock.llm.commonness import (
    REQUEST_SCHEMA,
    ShuffleRoute,
    decode_log_frequencies,
)
from termflock.llm.kernels import arrays
from termflock.llm.kernels.memory import ScratchMemory
from termflock.llm.kernels.shingles import ShingleSets

BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts match if the Jaccard index of their ``width``-word shingles is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    is a single shingle. A null or blank text has no shingles and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    def least_overlap(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles two sets must share to match.

        Uses integer arithmetic so that pairs exactly at the threshold match.
        """
        numerator, denominator = self._ratio()
        return -(-numerator * summed_sizes // (numerator + denominator))

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: the number of its shingles a match may lack, plus one."""
        numerator, denominator = self._ratio()
        return np.minimum(sizes * (denominator - numerator) // denominator + 1, sizes)

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_prefixes(
    texts: DataFrame, n_bytes: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute the prefix of each distinct ``(text_key, first_id, text)``.

    ``n_bytes`` is the approximate total size of the texts. Returns ``text_key``, ``first_id``,
    ``n_shingles``, ``prefix`` and, unless the prefix is empty, the shingle set's ``signature``.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    route = ShuffleRoute.among(n_bytes // BLOCK_BYTES + n_cores)
    block = pmod(xxhash64("text_key"), lit(route.n_blocks)).cast("int")
    blocks = route.group(texts.withColumn("block", block), "block")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(_deduplicate_texts(block), route, similarity.width)

    def compute_prefixes(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_block_prefixes(
            _deduplicate_texts(block), decode_log_frequencies(responses), similarity
        )

    responses = route.answer(blocks.applyInArrow(count_shingles, REQUEST_SCHEMA))
    schema = "text_key binary, first_id long, n_shingles long, prefix array<long>, signature binary"
    return blocks.cogroup(responses).applyInArrow(compute_prefixes, schema)


def _deduplicate_texts(block: pa.Table) -> pa.Table:
    keys = block["text_key"].combine_chunks().dictionary_encode().indices
    return block.take(np.unique(keys, return_index=True)[1])


@ScratchMemory()
def _count_block_shingles(block: pa.Table, route: ShuffleRoute, width: int) -> pa.Table:
    sets = ShingleSets.of(block["text"], width)
    return route.ask(
        block["block"][0].as_py(), sets.distinct, np.bincount(sets.members)
    )


@ScratchMemory()
def _compute_block_prefixes(
    block: pa.Table, commonness: np.ndarray, similarity: JaccardSimilarity
) -> pa.Table:
    sets = ShingleSets.of(block["text"], similarity.width)
    n_unique = arrays.row_sums(commonness[sets.members] == 0, sets.bounds)
    n_shared = np.maximum(similarity.prefix_length(sets.sizes) - n_unique, 0)
    candidates = sets.only(n_shared > 0)
    order = np.lexsort(
        [
            commonness[candidates.members],
            arrays.offsets_to_row_indices(candidates.bounds),
        ]
    )
    prefixes = candidates.hashes[
        order[arrays.concat_ranges(candidates.bounds[:-1] + n_unique, n_shared)]
    ]
    return pa.table(
        {
            "text_key": block["text_key"],
            "first_id": block["first_id"],
            "n_shingles": sets.sizes,
            "prefix": arrays.to_list_array(
                prefixes.view(np.int64), arrays.lengths_to_offsets(n_shared)
            ),
            "signature": candidates.signatures(),
        }
    )
