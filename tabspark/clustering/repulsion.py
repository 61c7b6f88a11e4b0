"""t-SNE repulsive forces between all points, approximated on a density grid. Positions are stored as complex numbers."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The kernel decays over a distance of about 1, so cap the node spacing regardless of the embedding's width.
MAX_SPACING = 0.75
# Grids with up to this many nodes per side are cheap to compute, so small embeddings use this finer spacing.
CHEAP_NODES, FINE_SPACING = 128, 0.3
NODES_PER_STEP = 32
# Headroom for the embedding to expand before the next synchronization.
GROWTH, MARGIN = 1.2, 4.0


class Grid(NamedTuple):
    """A square grid of ``size`` by ``size`` nodes centred on the origin."""

    size: int
    spacing: float

    @classmethod
    def around(cls, extent: float) -> Grid:
        """Create a grid that covers coordinates up to ``extent`` in magnitude, with headroom for growth."""
        width = 2 * (extent * GROWTH + MARGIN)
        min_size = max(width / MAX_SPACING + 1, min(width / FINE_SPACING, CHEAP_NODES))
        size = NODES_PER_STEP * math.ceil(min_size / NODES_PER_STEP)
        return cls(size, width / (size - 1))

    def clipped(self, positions: np.ndarray) -> np.ndarray:
        """Return the positions clipped to the grid bounds."""
        half_width = self.spacing * (self.size - 1) / 2
        return (
            positions.view(np.float32).clip(-half_width, half_width).view(np.complex64)
        )

    def density(
        self, positions: np.ndarray, mass: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Distribute each point's mass over its four surrounding nodes using bilinear weights."""
        nodes, weights, _ = self._corners(positions)
        return self._deposit(nodes, weights * mass)

    def resampled(self, density: np.ndarray, source: Grid) -> np.ndarray:
        """Resample a density from the ``source`` grid onto this grid."""
        axis = (np.arange(source.size) - (source.size - 1) / 2) * source.spacing
        return self.density(
            (axis[:, None] + 1j * axis).ravel().astype(np.complex64), density.ravel()
        )

    def repulsion(
        self, fixed_density: np.ndarray, mass: np.ndarray, n_rows: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function giving the normalized repulsion on weighted points from each other and a fixed density."""
        padded_shape = (2 * self.size, 2 * self.size)
        axis = np.fft.fftfreq(2 * self.size, 1 / (2 * self.size * self.spacing)).astype(
            np.float32
        )
        dx, dy = axis[:, None], axis[None, :]
        kernel = 1 / (1 + dx * dx + dy * dy)
        # Interpolating mass onto the grid and forces back to the points both add blur; deconvolve to correct for it.
        blur = (
            np.outer(
                np.sinc(np.fft.fftfreq(2 * self.size)),
                np.sinc(np.fft.rfftfreq(2 * self.size)),
            )
            ** 4
        )
        spectra = np.fft.rfft2(
            np.stack([dx * kernel**2, dy * kernel**2, kernel])
        ) / blur.astype(np.float32)
        kernel = np.fft.irfft2(spectra[2])

        def compute_repulsion(positions: np.ndarray) -> np.ndarray:
            nodes, weights, (cross_x, cross_y) = self._corners(positions)
            density = (fixed_density + self._deposit(nodes, weights * mass)).astype(
                np.float32
            )
            rows = np.fft.ifft(spectra * np.fft.rfft2(density, padded_shape), axis=1)[
                :, : self.size
            ]
            force_x, force_y, potential = np.fft.irfft(rows, axis=2)[:, :, : self.size]
            # The potential includes each point's self-interaction across its four nodes, which must be subtracted.
            self_term = np.einsum(
                "ij,in,jn,n->",
                kernel[:2, :2],
                [1 - cross_x, cross_x],
                [1 - cross_y, cross_y],
                mass,
            )
            normalizer = max(
                float((density * potential).sum())
                - n_rows * float(self_term / mass.sum()),
                1e-6,
            )
            return ((force_x + 1j * force_y).take(nodes) * weights).sum(
                axis=0
            ) / np.float32(normalizer)

        return compute_repulsion

    def _corners(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's four surrounding nodes, their bilinear weights, and the per-axis cross terms.

        A cross term is the probability that two nodes sampled with these weights differ along that axis.
        """
        scaled = np.stack([positions.real, positions.imag]) / np.float32(
            self.spacing
        ) + np.float32((self.size - 1) / 2)
        lower = np.floor(scaled).clip(0, self.size - 2)
        x, y = frac = (scaled - lower).clip(0, 1)
        base_index = (lower[0] * self.size + lower[1]).astype(np.intp)
        nodes = base_index + np.array([0, 1, self.size, self.size + 1])[:, None]
        return (
            nodes,
            np.stack([(1 - x) * (1 - y), (1 - x) * y, x * (1 - y), x * y]),
            2 * frac * (1 - frac),
        )

    def _deposit(self, nodes: np.ndarray, mass: np.ndarray) -> np.ndarray:
        return np.bincount(nodes.ravel(), mass.ravel(), self.size**2).reshape(
            self.size, self.size
        )
