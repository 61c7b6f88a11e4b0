"""t-SNE attractive forces along the edges of a neighbour graph. Positions are stored as complex numbers."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np

# Process edges in slices of about this size so that tasks stay within their CPU caches and avoid memory contention.
EDGES_PER_SLICE = 32_768


def build_attraction_fn(
    degrees: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps positions to the attractive force on each source node.

    Edges must be ordered by source, with at least one per source. Source nodes come first in the positions array.
    """
    indptr, targets = np.append(0, np.cumsum(degrees)), targets.astype(np.intp)
    slice_bounds = np.union1d(
        np.searchsorted(indptr, np.arange(0, len(targets), EDGES_PER_SLICE)),
        len(degrees),
    )

    def compute_attraction(positions: np.ndarray) -> np.ndarray:
        forces = np.empty(len(degrees), np.complex64)
        for start, end in pairwise(slice_bounds.tolist()):
            edge_slice = slice(indptr[start], indptr[end])
            offsets = positions[start:end].repeat(degrees[start:end])
            offsets -= positions.take(targets[edge_slice], mode="wrap")
            denominator = np.square(offsets.real)
            denominator += 1
            denominator += np.square(offsets.imag)
            offsets *= np.divide(weights[edge_slice], denominator, out=denominator)
            forces[start:end] = np.add.reduceat(
                offsets, indptr[start:end] - edge_slice.start
            )
        return forces

    return compute_attraction
