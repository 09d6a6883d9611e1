"""Brute-force, single-process reference implementations using dense matrices."""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np


def tokenize(text):
    if text is None:
        return []
    tokens = text.split(" ")
    while text and tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def file_lines(files):
    """Return the lines of all files, keyed by document id."""
    lines = []
    for file in sorted(files, key=lambda file: file.file_id):
        parts = re.split(r"\r\n|\r|\n", file.file_text)
        lines += parts if parts[-1] else parts[:-1]
    return dict(enumerate(lines))


def bucket(term, bits=20):
    """Return the term's hash bucket using 32-bit Murmur3 with seed 42.

    Each tail byte is mixed as its own signed block.
    """
    mask = 2**32 - 1

    def rotate_left(value, shift):
        return (value << shift | value >> (32 - shift)) & mask

    data = term.encode()
    aligned_len = len(data) // 4 * 4
    chunks = [data[i : i + 4] for i in range(0, aligned_len, 4)]
    chunks += [data[i : i + 1] for i in range(aligned_len, len(data))]
    state = 42
    for chunk in chunks:
        block = int.from_bytes(chunk, "little", signed=True) * 0xCC9E2D51 & mask
        state ^= rotate_left(block, 15) * 0x1B873593 & mask
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return (state ^ state >> 16) % 2**bits


def counts(texts):
    return {key: Counter(tokenize(text)) for key, text in texts.items()}


def hashed_counts(texts):
    return {key: Counter(map(bucket, tokenize(text))) for key, text in texts.items()}


def document_frequencies(bags):
    return Counter(feature for bag in bags.values() for feature in bag)


def tfidf(bags):
    doc_freq = document_frequencies(bags)
    return {
        key: {
            term: n / bag.total() * math.log(len(bags) / doc_freq[term])
            for term, n in bag.items()
        }
        for key, bag in bags.items()
    }


def hashed_tfidf(texts, corpus=None):
    corpus = texts if corpus is None else corpus
    doc_freq = document_frequencies(hashed_counts(corpus))
    return {
        key: {
            b: n * math.log((len(corpus) + 1) / (doc_freq[b] + 1))
            for b, n in bag.items()
        }
        for key, bag in hashed_counts(texts).items()
    }


def top_by_count(texts):
    totals = Counter(token for text in texts for token in tokenize(text))
    return sorted(totals, key=lambda term: (totals[term], term), reverse=True)[:10]


def denoise(value):
    return 0.0 if value < 1e-9 else float(value)


def sq_distances(points, centres):
    return np.column_stack(
        [np.square(points - centre).sum(axis=1) for centre in centres]
    )


def first_argmin(scores):
    min_scores = scores.min(axis=1, keepdims=True)
    return np.isclose(scores, min_scores, rtol=1e-12, atol=1e-14).argmax(axis=1)


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


class Points:
    """Sparse vectors keyed by id, stored as the rows of a dense matrix."""

    def __init__(self, vectors, also=()):
        self.ids = list(vectors)
        self.features = sorted(
            {f for vector in [*vectors.values(), *also] for f in vector}
        )
        self.matrix = self.dense(vectors.values())

    def dense(self, vectors):
        feature_index = {feature: i for i, feature in enumerate(self.features)}
        matrix = np.zeros((len(vectors), len(feature_index)))
        for row, vector in zip(matrix, vectors):
            row[[feature_index[feature] for feature in vector]] = list(vector.values())
        return matrix

    def seeds(self, k, seed=20181031):
        digests = [hashlib.md5(f"{seed}:{key}".encode()).digest() for key in self.ids]
        return self.matrix[sorted(range(len(digests)), key=digests.__getitem__)[:k]]

    def kmeans(self, k, seed=20181031, **options):
        return run_lloyd(self.matrix, self.seeds(k, seed), **options)

    def top_features(self, centre):
        ranked = sorted(zip(np.round(centre, 12), self.features, centre), reverse=True)
        return [feature for _, feature, weight in ranked if weight > 0][:10]

    def means(self, labels):
        """Return the centroid of each label, given a mapping from id to label."""
        row_labels = np.array([labels[key] for key in self.ids])
        return {
            label: self.matrix[row_labels == label].mean(axis=0)
            for label in sorted(set(row_labels))
        }

    def fit_of(self, labels):
        """Return the fraction of rows assigned to their nearest centroid, and the WSSSE."""
        means = self.means(labels)
        sq_dists = sq_distances(self.matrix, means.values())
        assigned_sq_dists = sq_dists[
            range(len(sq_dists)), [list(means).index(labels[key]) for key in self.ids]
        ]
        return (
            np.mean(assigned_sq_dists <= sq_dists.min(axis=1) + 1e-9),
            assigned_sq_dists.sum(),
        )


@dataclass
class KMeansResult:
    centres: np.ndarray
    labels: np.ndarray | None = None
    scores: np.ndarray | None = None
    trace: list = field(default_factory=list)

    @property
    def sizes(self):
        return np.bincount(self.labels, minlength=len(self.centres))

    @property
    def errors(self):
        return [
            denoise(e) for e in np.bincount(self.labels, self.scores, len(self.centres))
        ]

    @property
    def wssse(self):
        return denoise(self.scores.sum())

    def assignments(self, points):
        return list(zip(points.ids, self.labels, map(denoise, self.scores)))

    def described(self, points):
        """Return each cluster's size, error and top terms."""
        return [
            (size, error, points.top_features(centre) if size else [])
            for size, error, centre in zip(self.sizes, self.errors, self.centres)
        ]


def run_lloyd(matrix, start, max_passes=20, spherical=False):
    result = KMeansResult(np.array(start, float), labels=np.full(len(matrix), -1))
    for iteration in range(1, max_passes + 1):
        scores = (
            -matrix @ result.centres.T
            if spherical
            else sq_distances(matrix, result.centres)
        )
        labels = first_argmin(scores)
        n_reassigned = np.sum(labels != result.labels)
        result.labels, result.scores = labels, scores[range(len(matrix)), labels]
        result.trace.append(
            (iteration, n_reassigned, result.wssse, np.sum(result.sizes == 0))
        )
        for cluster in set(labels):
            mean = matrix[labels == cluster].mean(axis=0)
            if not spherical:
                result.centres[cluster] = mean
            elif mean.any():
                result.centres[cluster] = normalize_rows(mean)
        if not n_reassigned:
            break
    return result
