"""Dimensionality reduction from sparse vectors to dense embeddings."""

from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from termflock.functions.sparse import feature_hashes, matrix_to_list_array
from termflock.operators.blocks import Block
from termflock.operators.loadings import Loadings, random_loadings
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint

# A 64-bit hash gives each feature one byte per band: a sign and one of up to 128 buckets.
BANDS = 8
# Extra basis vectors that help the leading singular vectors converge in a few scans.
OVERSAMPLING = 8
# Eigenvalues below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-12


def random_projection(vectors: Vectors, width: int = 256, seed: int = 42) -> DataFrame:
    """Project each vector to ``width`` dimensions as ``projected``, roughly preserving distances.

    This is the sparse Johnson-Lindenstrauss transform (Kane and Nelson, 2014): a feature adds its
    weight, with a random sign, to one bucket in each of eight bands. Signs and buckets come
    from the feature's hash, so there is no matrix to store and new terms need no refit.
    """
    band_width = width // BANDS
    if width % BANDS or not 1 <= band_width <= 128:
        raise ValueError(
            f"width must be a multiple of {BANDS} up to {128 * BANDS}, not {width}"
        )

    table, decode = vectors.gather()

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        rows, features = decode(column)
        [hashes] = feature_hashes(features, seed, 1)
        projections = np.zeros((len(rows), BANDS, band_width))
        offsets = rows.per_cell(np.arange(len(rows)) * band_width)
        for band, hash_bytes in enumerate(
            hashes.astype("<u8").view(np.uint8).reshape(-1, BANDS).T
        ):
            buckets = (hash_bytes >> 1) % band_width
            signs = np.where(hash_bytes & 1, 1, -1) / BANDS**0.5
            signed_weights = signs[rows.dims] * rows.weights
            sums = np.bincount(
                offsets + buckets[rows.dims], signed_weights, len(rows) * band_width
            )
            projections[:, band] = sums.reshape(-1, band_width)
        return matrix_to_list_array(projections.reshape(-1, width))

    return table.select(*vectors.keys, project("vector").alias("projected"))


def compute_lsa_coordinates(
    vectors: Vectors, rank: int, scans: int = 5, seed: int = 42
) -> DataFrame:
    """Compute each document's ``coordinates`` along the corpus's top ``rank`` singular vectors.

    This is latent semantic analysis by randomised subspace iteration (Halko et al., 2011). Each
    scan multiplies a thin basis matrix, with one column per feature, by X^T X.
    """
    basis = random_loadings(vectors, rank + OVERSAMPLING, seed)
    with closing(basis):
        for _ in range(scans):
            product, _ = basis.scan(_add_gram_product)
            basis = _orthonormalize(product)
        components = basis.change(lambda directions: directions[:rank])
        return checkpoint(
            components.map(_project_block, "doc_id bigint, coordinates array<double>")
        )


def _orthonormalize(product: Loadings) -> Loadings:
    """Compute a thin matrix's singular vectors from its small Gram matrix.

    The vectors are ordered by descending singular value.
    """
    gram = product.total(lambda matrix: (matrix @ matrix.T).ravel())
    eigvals, eigvecs = np.linalg.eigh(gram.reshape(round(len(gram) ** 0.5), -1))
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvecs))])
    norms = np.sqrt(np.where(eigvals > RANK_TOLERANCE * eigvals[-1], eigvals, np.inf))
    return product.change(partial(np.matmul, (eigvecs * signs / norms).T[::-1].copy()))


def _add_gram_product(block: Block, basis: np.ndarray, totals: np.ndarray) -> float:
    rows = block.rows
    for direction, total in zip(basis, totals):
        contributions = rows.per_cell(rows.dot(direction)) * rows.weights
        total += np.bincount(rows.dims, contributions, len(total))
    return 0.0


def _project_block(block: Block, directions: np.ndarray) -> dict:
    coordinates = np.column_stack(
        [block.rows.dot(direction) for direction in directions]
    )
    return {"doc_id": block.doc_ids, "coordinates": matrix_to_list_array(coordinates)}
