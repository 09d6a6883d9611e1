"""Brute-force Python reference implementations of the operators, for small inputs."""

import base64
import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def connected_components(ids, edges):
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def word_shingles(words, ngram_size):
    return [
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    ]


def jaccard_links(texts, ngram_size, threshold):
    """Return the shingle sets and the Jaccard similarity of row pairs that meet ``threshold``."""
    sets = [
        set(
            word_shingles(
                re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), ngram_size
            )
        )
        for text in texts
    ]
    pairs = combinations([row for row, shingles in enumerate(sets) if shingles], 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    min_similarity = Fraction(str(threshold))
    return sets, {
        pair: float(sim) for pair, sim in similarities.items() if sim >= min_similarity
    }


def jaccard_groups(rows, ngram_size, threshold):
    ids, texts = zip(*rows)
    sets, edges = jaccard_links(texts, ngram_size, threshold)
    return list(zip(ids, map(len, sets), connected_components(ids, edges)))


def vector_groups(rows, threshold):
    ids = [vec_id for vec_id, _ in rows]
    vectors = {
        row: np.array(v, np.float32).astype(float)
        for row, (_, v) in enumerate(rows)
        if v
    }
    valid_vectors = {
        row: v for row, v in vectors.items() if np.isfinite(v).all() and v.any()
    }
    unit_vectors = {row: v / np.linalg.norm(v) for row, v in valid_vectors.items()}
    same_dim_pairs = (
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    )
    edges = [
        (a, b)
        for a, b in same_dim_pairs
        if unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in zip(
            ids, degrees, connected_components(ids, edges)
        )
    ]


def find_overlaps(rows, items, ngram_size):
    """Yield ``(doc_id, n_words, matched word positions, matched item ids)`` for each row."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in word_shingles(tokenize(text), ngram_size):
            ngram_index[ngram] |= set() if item_id is None else {str(item_id)}
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_ids)


def deduplicated_lines(rows, indexed_rows, min_length, min_documents):
    """Deduplicate lines against ``indexed_rows``; yield ``(doc_id, text, n_lines, n_dropped)``."""

    def dedup_key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in indexed_rows:
        for key in map(dedup_key, (text or "").split("\n")):
            if len(key) >= min_length and doc_id is not None:
                doc_ids_by_key[key].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(dedup_key(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def seed_spans(text):
    def is_luhn_valid(digits):
        products = (
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return sum(map(int, "".join(products))) % 10 == 0

    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def min_shard_capacity(sizes, n_shards):
    """Minimise the largest shard size over all splits of ``sizes`` into contiguous shards."""

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, n_shards)


def compute_source_targets(sizes, weights, budget, max_rate):
    targets = {}
    while pending := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        allocations = {
            s: remaining_budget * weights[s] / sum(weights[other] for other in pending)
            for s in pending
        }
        capped = {
            s: max_rate * sizes[s]
            for s in pending
            if allocations[s] > max_rate * sizes[s]
        }
        targets |= capped or allocations
    return {source: float(targets.get(source, 0)) for source in sizes}


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
