import tracemalloc

import numpy as np
import pytest

from tabspark.clustering.attraction import build_attraction_fn


def make_random_graph(n_sources):
    """Return the degrees, targets, weights and positions of a graph with one hub and some target-only nodes."""
    rng = np.random.default_rng(0)
    degrees = rng.integers(1, 200, n_sources)
    degrees[n_sources // 2] = 100_000
    positions = (rng.normal(size=(n_sources + 50, 2)) @ [3, 3j]).astype(np.complex64)
    return (
        degrees,
        rng.integers(len(positions), size=degrees.sum()),
        rng.random(degrees.sum(), np.float32),
        positions,
    )


@pytest.mark.parametrize("n_sources", [1, 2, 3_000])
def test_chunked_attraction_exactly_matches_unchunked(n_sources):
    degrees, targets, weights, positions = make_random_graph(n_sources)
    offsets = np.repeat(positions[:n_sources], degrees) - positions[targets]
    forces = offsets * (weights / (1 + offsets.real**2 + offsets.imag**2))
    expected = np.add.reduceat(forces, np.cumsum(degrees) - degrees)
    assert np.array_equal(
        build_attraction_fn(degrees, targets, weights)(positions), expected
    )


def test_attraction_step_does_not_allocate_full_size_edge_arrays():
    degrees, targets, weights, positions = make_random_graph(20_000)
    attraction_fn = build_attraction_fn(degrees, targets, weights)
    tracemalloc.start()
    try:
        attraction_fn(positions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < weights.nbytes / 2
