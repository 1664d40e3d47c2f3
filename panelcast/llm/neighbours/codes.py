"""One-bit vector quantization and inner product estimation.

Gao and Long (2024), "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound
for approximate nearest neighbor search". A vector's residual from its cell centroid is randomly
rotated and only its sign bits are stored. Correction scalars turn the product of these signs with
a query into an unbiased estimate of the inner product, and bound that estimate's error.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ROUNDING_MARGIN = 1e-9

_QUERY_BITS = 4
_LLOYD_STEPS = 8
_PAIRS_PER_STEP = 1 << 16
_DISTANCES_PER_STEP = 1 << 22


class QuantizedVectors(NamedTuple):
    """Bit-packed ``signs`` and three correction ``scalars`` for each vector.

    The scalars are the residual's inner product with the centroid, the factor that scales the signs
    to the residual, and the standard error per unit of query norm.
    """

    signs: np.ndarray
    scalars: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """Cell centroids (``centres``) and a random ``rotation`` into one dimension per code bit."""

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, n_bits: int, seed: int
    ) -> "Quantizer":
        """Fit the centroids with k-means, initialized from the first rows of a shuffled sample."""
        gaussian = np.random.default_rng(seed).normal(size=(n_bits, sample.shape[1]))
        q, r = np.linalg.qr(gaussian)
        centroids = (
            np.unique(sample[:n_cells], axis=0) if len(sample) else 0 * gaussian[:1]
        )
        quantizer = cls(centroids, (q * np.sign(np.diag(r))).T)
        for _ in range(_LLOYD_STEPS):
            cells = quantizer.cells(sample)
            sums = np.zeros(centroids.shape)
            np.add.at(sums, cells, sample)
            sizes = np.bincount(cells, minlength=len(centroids))[:, None]
            np.divide(sums, sizes, out=centroids, where=sizes > 0)
        return quantizer

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector."""
        half_sq_norms = (self.centres**2).sum(axis=1) / 2
        chunks = np.array_split(
            vectors, 1 + len(vectors) * len(half_sq_norms) // _DISTANCES_PER_STEP
        )
        return np.concatenate(
            [
                (chunk @ self.centres.T - half_sq_norms).argmax(axis=1)
                for chunk in chunks
            ]
        )

    def encode(self, vectors: np.ndarray, cells: np.ndarray) -> QuantizedVectors:
        centroids = self.centres[cells]
        n_bits = self.rotation.shape[1]
        rotated = (vectors - centroids) @ self.rotation
        sq_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            sq_norms, l1_norms, out=np.zeros(len(vectors)), where=l1_norms > 0
        )
        # The quantization error is orthogonal to the residual and points in a random direction.
        std_error = np.sqrt(np.maximum(n_bits * scale**2 - sq_norms, 0) / (n_bits - 1))
        residual_dots = ((vectors - centroids) * centroids).sum(axis=1)
        return QuantizedVectors(
            _pack_bits(rotated > 0).view(np.int64),
            np.column_stack([residual_dots, scale, std_error]),
        )

    def estimates(
        self, cell: int, codes: QuantizedVectors, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with a cell's codes and their standard errors.

        The query component along the centroid is exact. The remainder is quantized to a few bits per
        dimension, and each bit plane is multiplied with the signs using a bitwise AND and popcount.
        """
        centroid, (residual_dots, scale, std_error) = (
            self.centres[cell],
            codes.scalars.T,
        )
        centroid_scores = queries @ centroid
        projections = centroid_scores / (centroid @ centroid or 1)
        rotated = (queries - projections[:, None] * centroid) @ self.rotation
        minima = rotated.min(axis=1, keepdims=True)
        step_sizes = np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
        levels = np.rint(
            (rotated - minima) / np.where(step_sizes > 0, step_sizes, 1)
        ).astype(np.uint8)
        bit_planes = [
            _pack_bits(levels >> bit & 1) for bit in reversed(range(_QUERY_BITS))
        ]
        query_sums = minima * rotated.shape[1] + step_sizes * levels.sum(
            axis=1, keepdims=True
        )

        sign_words = np.ascontiguousarray(codes.signs.view(np.uint64).T)
        popcounts = np.bitwise_count(sign_words).sum(axis=0)
        rotated_norms = np.linalg.norm(rotated, axis=1)
        margins = (
            ROUNDING_MARGIN * np.linalg.norm(queries, axis=1) * np.linalg.norm(centroid)
        )
        chunk_size = max(1, _PAIRS_PER_STEP // len(scale))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(queries), chunk_size)
        ):
            counts = np.zeros((len(minima[chunk]), len(scale)), np.uint32)
            for plane in bit_planes:
                counts *= 2
                for query_word, sign_word in zip(plane[chunk].T, sign_words):
                    counts += np.bitwise_count(query_word[:, None] & sign_word)
            sign_dots = (
                2 * (minima[chunk] * popcounts + step_sizes[chunk] * counts)
                - query_sums[chunk]
            )
            estimates = (
                centroid_scores[chunk, None]
                + projections[chunk, None] * residual_dots
                + scale * sign_dots
            )
            yield from zip(
                estimates, rotated_norms[chunk, None] * std_error + margins[chunk, None]
            )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
