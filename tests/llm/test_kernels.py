import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termflock.llm.kernels import arrays, mentions, warc_records
from termflock.llm.kernels.boosting import BoostingParams, fit_boosted_trees
from termflock.llm.kernels.cuckoo import CuckooFilter
from termflock.llm.kernels.fm_index import FmIndex, build_suffix_array
from termflock.llm.kernels.forest import union_components
from termflock.llm.kernels.shingles import (
    ShingleSets,
    pairwise_hamming_distances,
    intersection_size,
)
from termflock.llm.kernels.statistics import STATISTICS, text_statistics
from termflock.llm.kernels.words import NOT_ALPHANUMERIC, split_words
from tests.llm import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
text_lists = st.lists(
    st.none() | st.text("aAbÉé \n\t.\x00🙂", max_size=200), max_size=6
)


@deterministic_settings
@given(text_lists)
def test_split_words_matches_reference_regex(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_ALPHANUMERIC
    )
    tokens = arrays.to_list_array(
        words.vocabulary.take(words.ids).cast(pa.string()), words.bounds
    )
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert tokens.to_pylist() == [
        re.findall(pattern, brute_force.ascii_lower(text)) for text in texts
    ]


def test_slices_cover_all_rows_and_are_bounded():
    texts = pa.array(["a" * 30, None, "", "b" * 500, "c" * 60, "d" * 60, "e"])
    batches = [
        texts[row_slice].to_pylist()
        for row_slice in arrays.slice_by_bytes(texts, limit=100)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[:-1]) < 100 for batch in batches)


@deterministic_settings
@given(text_lists, st.integers(1, 5))
def test_signatures_never_underestimate_overlap(texts, width):
    expected, _ = brute_force.jaccard_links(texts, width, 1)
    sets = ShingleSets.of(pa.array(texts, pa.string()), width)
    assert sets.sizes.tolist() == list(map(len, expected))
    hashes = np.split(sets.hashes, sets.bounds[1:])
    signatures = sets.signatures().to_pylist()
    for a in np.flatnonzero(sets.sizes):
        for b in np.flatnonzero(sets.sizes):
            assert intersection_size(hashes[a], hashes[b]) == len(
                expected[a] & expected[b]
            )
            lower_bound = pairwise_hamming_distances([signatures[a]], [signatures[b]])
            assert lower_bound <= len(expected[a] ^ expected[b])


def test_signatures_distinguish_dissimilar_sets():
    texts = [" ".join(f"w{i}" for i in range(start, start + 400)) for start in (0, 50)]
    left, right = ShingleSets.of(pa.array(texts), 3).signatures().to_pylist()
    assert 80 <= pairwise_hamming_distances([left], [right]) <= 100


@deterministic_settings
@given(
    st.lists(st.integers(0, 2), max_size=300),
    st.lists(st.lists(st.integers(-1, 2), min_size=1, max_size=6), min_size=1),
    st.sampled_from([3, 2**30]),
)
def test_fm_index_finds_every_occurrence(tokens, phrases, sentinel):
    sequence = [*tokens, sentinel]
    assert build_suffix_array(np.array(sequence)).tolist() == sorted(
        range(len(sequence)), key=lambda start: sequence[start:]
    )
    index = FmIndex.build(np.array(sequence))
    lengths = np.array(list(map(len, phrases)))
    matches = index.search(
        np.concatenate(phrases), arrays.lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, first_row, count in zip(phrases, *matches):
        expected = [
            i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39))))
def test_union_find_uses_smallest_node_as_root(edges):
    roots = union_components(np.arange(40), *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == brute_force.connected_components(range(40), edges)


def test_cuckoo_filter_delete_preserves_other_keys():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 130_000)
    retained_keys = keys[:10_000]
    deleted_keys = keys[10_000:30_000]
    absent_keys = keys[30_000:]
    cuckoo = CuckooFilter.of(retained_keys)
    assert cuckoo.insert(deleted_keys) and cuckoo.contains(keys[:30_000]).all()
    assert cuckoo.contains(absent_keys).mean() < 3e-4
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.delete(deleted_keys)
    assert cuckoo.contains(retained_keys).all() and np.count_nonzero(
        cuckoo.buckets
    ) == len(retained_keys)
    with pytest.raises(KeyError):
        cuckoo.delete(absent_keys[:10])
    assert not CuckooFilter.of(retained_keys[:10]).insert(deleted_keys[:100])


def test_keys_with_same_fingerprint_are_counted_separately():
    colliding_keys = np.array([5, 5 + 2**20, 5 + 2**21])
    cuckoo = CuckooFilter.of(colliding_keys)
    cuckoo.delete(colliding_keys[:2])
    assert cuckoo.contains(colliding_keys[2:]).all()


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).random((4000, 5))
    labels = ((samples[:, 1] > 0.3) ^ (samples[:, 3] > 0.6)).astype(int)
    model = fit_boosted_trees(samples[:3000], labels[:3000], BoostingParams())
    assert np.mean((model.predict(samples[3000:]) > 0.5) == labels[3000:]) > 0.97

    margin = model.bias
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert model.predict(samples[:1])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_known_values():
    stats, empty_stats, null_stats = text_statistics(
        pa.array(["Go go go!\nx\nx", "", None])
    )
    stats = dict(zip(STATISTICS, stats))
    assert not empty_stats.any() and not null_stats.any()
    assert stats["n_words"] == 5 and stats["upper_case_share"] == 1 / 13
    assert stats["stutter_share"] == 2 / 5 and stats["distinct_word_share"] == 3 / 5
    assert stats["distinct_line_share"] == 2 / 3


# Synthetic fragments of addresses and numbers.
TEXT_FRAGMENTS = [
    *"a@. -+()0é_",
    "b.c",
    "1",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "11111111",
    "+1 555",
    "٣",
]


@settings(deterministic_settings, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_seed_spans_match_reference_patterns(text):
    assert mentions.find_seed_spans(text) == brute_force.seed_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "7.", "a@", "+7 ", "(7) ", "a.", "7 ", "(", "@-"]
)
def test_long_runs_are_scanned_in_linear_time(unit):
    actual = mentions.find_mentions(unit * 100_000 + "@")
    assert not any(mention["kind"] == "email" for mention in actual)


@deterministic_settings
@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    encoded = warc_records.encode_chunked(payload, chunk_bytes)
    assert warc_records.extract_http_payload(headers + encoded) == payload
    assert warc_records.extract_http_payload(headers + encoded[:-5]) is None
    assert (
        warc_records.extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + encoded)
        == encoded
    )
