"""Randomly rotated and shifted Hilbert curves over a vector space."""

from typing import NamedTuple

import numpy as np

_MAX_AXES = 14
KEY_BITS = 56


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates using Skilling's transform (2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so each index bit is the parity of the bits seen so far.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


class Curve(NamedTuple):
    """A projection onto a few random orthogonal axes, with the centre and scale of a Hilbert grid along them."""

    axes: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Fit a curve's grid to the sample, with a random shift so that cell boundaries differ between curves.

        One step of subspace iteration rotates the random axes towards the sample's directions of highest variance.
        More steps would make all curves converge to the same axes.
        """
        dimension = sample.shape[1]
        centred = sample - np.median(sample, axis=0)
        # Normalize to unit length so that a single large outlier cannot dominate the axes.
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        directions = centred / np.where(norms > 0, norms, 1.0)
        initial_axes = rng.standard_normal((dimension, min(dimension, _MAX_AXES)))
        axes = np.linalg.qr(
            initial_axes + directions.T @ (directions @ initial_axes) * dimension
        )[0]
        low, median, high = np.percentile(sample @ axes, [16, 50, 84], axis=0)
        spread = np.where(high > low, (high - low) / 2, 1.0)
        return cls(axes, median + spread * rng.uniform(-0.5, 0.5, len(spread)), spread)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index in at most ``KEY_BITS`` bits. The grid's outer cells are unbounded."""
        bits = KEY_BITS // len(self.spread)
        unit_coords = (
            1
            + np.tanh(np.nan_to_num((vectors @ self.axes - self.centre) / self.spread))
        ) / 2
        return hilbert_index(
            np.minimum((unit_coords * 2**bits).astype(np.int64), 2**bits - 1), bits
        )
