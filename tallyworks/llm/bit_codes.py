"""Binary quantization of rotated vectors (after Gao and Long, 2024), with guaranteed inner product bounds.

A vector's code is the signs of its components after a fixed rotation, interpreted as a unit vector. The vector
decomposes into its projection onto the code (``alignment``) and an orthogonal residual. The inner product of a query
with the code takes a few popcounts, and by the Cauchy-Schwarz inequality the residual contributes at most its norm
times the norm of the query's orthogonal component. The bounds are deterministic: they hold for every pair.

A single code leaves a residual of about 0.6 of the vector's norm, which only prunes distant rows. The residual is
therefore rotated and quantized again. Each layer shrinks the residual, and the interval, by the same factor.
"""

from typing import NamedTuple

import numpy as np

from tallyworks.llm.tasks import splitmix64

ROTATION_STEPS = 3
LAYERS = 5
# Enough to keep the query's quantization error, across all layers, well below the final residual.
QUERY_BITS = 7
MAX_QUANTIZATION_LEVEL = 2**QUERY_BITS - 1
# Relative to the product of both norms; far larger than floating-point error, even under a square root.
ROUNDING_TOLERANCE = 1e-6
# The first six levels of the Walsh-Hadamard transform, which are faster as one matrix multiplication.
HADAMARD = (-1.0) ** np.bitwise_count(np.arange(64)[:, None] & np.arange(64))


class BinaryCodes(NamedTuple):
    """Encoded vectors, indexed by the last axis: each layer's sign bits in 64-bit words, and the vector's norm.

    ``alignment`` is the projection onto each layer's code and ``residual`` the unencoded rest, both relative to the norm.
    """

    bits: np.ndarray
    norm: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray


class QuantizedQuery(NamedTuple):
    """A query rotated for each layer and quantized to ``steps`` times a sum of sign ``planes`` weighted 1, 2, 4...

    ``norm`` is the norm of the last layer's quantized query, and ``error`` the L2 quantization error across all layers.
    """

    planes: np.ndarray
    steps: np.ndarray
    norm: float
    error: float


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Pad rows to a power of two, then apply several rounds of fixed sign flips and the Walsh-Hadamard transform."""
    num_vectors = len(vectors)
    padded_dim = max(64, 1 << (vectors.shape[1] - 1).bit_length())
    rotated = np.zeros((num_vectors, padded_dim))
    rotated[:, : vectors.shape[1]] = vectors
    flips = (
        splitmix64(np.arange(1, ROTATION_STEPS * padded_dim + 1, dtype=np.uint64)) >> 63
    )
    for signs in (1 - 2.0 * flips).reshape(ROTATION_STEPS, padded_dim):
        rotated *= signs / np.sqrt(padded_dim)
        rotated = (rotated.reshape(-1, 64) @ HADAMARD).reshape(num_vectors, padded_dim)
        for level in range(6, padded_dim.bit_length() - 1):
            upper, lower = rotated.reshape(-1, 2, 1 << level).transpose(1, 0, 2)
            upper[:], lower[:] = upper + lower, upper - lower
    return rotated


def encode(vectors: np.ndarray) -> BinaryCodes:
    norm = np.linalg.norm(vectors, axis=1)
    residual = vectors / np.where(norm > 0, norm, 1)[:, None]
    bits = []
    alignment = []
    for _ in range(LAYERS):
        residual = rotate(residual)
        code = np.copysign(residual.shape[1] ** -0.5, residual)
        bits.append(_pack_bits(code > 0).T)
        alignment.append(np.einsum("nd,nd->n", residual, code))
        residual -= alignment[-1][:, None] * code
    return BinaryCodes(
        np.array(bits, order="C"),
        norm,
        np.array(alignment),
        np.linalg.norm(residual, axis=1),
    )


def quantize_queries(queries: np.ndarray) -> list[QuantizedQuery]:
    rotated = queries
    planes = []
    steps = []
    errors = []
    for _ in range(LAYERS):
        rotated = rotate(rotated)
        step = np.abs(rotated).max(axis=1, keepdims=True) / MAX_QUANTIZATION_LEVEL
        levels = np.rint(
            (rotated / np.where(step > 0, step, 1) + MAX_QUANTIZATION_LEVEL) / 2
        ).astype(np.uint8)
        quantized = (2.0 * levels - MAX_QUANTIZATION_LEVEL) * step
        planes.append(
            np.stack(
                [_pack_bits(levels >> plane & 1) for plane in range(QUERY_BITS)], axis=1
            )
        )
        steps.append(step)
        errors.append(np.linalg.norm(rotated - quantized, axis=1))
    norms = np.linalg.norm(quantized, axis=1)
    errors = np.linalg.norm(errors, axis=0)
    return list(
        map(QuantizedQuery, np.stack(planes, axis=2), np.hstack(steps), norms, errors)
    )


def estimate_inner_products(
    query: QuantizedQuery, codes: BinaryCodes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query's estimated inner product with each vector, and a bound on each estimate's absolute error."""
    weighted_hamming = np.zeros(codes.bits.shape, np.int16)
    for plane in query.planes[::-1]:
        weighted_hamming += weighted_hamming
        weighted_hamming += np.bitwise_count(codes.bits ^ plane[:, :, None])
    projections = (64 * MAX_QUANTIZATION_LEVEL - 2 * weighted_hamming).sum(
        axis=1, dtype=float
    )
    projections *= query.steps[:, None] / np.sqrt(64 * codes.bits.shape[1])
    orth_norm = np.sqrt(np.maximum(query.norm**2 - projections[-1] ** 2, 0))
    # A vector's squared alignments and residual sum to 1, so by Cauchy-Schwarz quantization adds at most query.error.
    margin = query.error + ROUNDING_TOLERANCE * (query.norm + query.error)
    return codes.norm * np.einsum(
        "ln,ln->n", codes.alignment, projections
    ), codes.norm * (orth_norm * codes.residual + margin)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
