"""Hilbert curve sort keys for randomly projected and shifted vectors."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 60
MAX_DIMENSIONS = 15


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates, which must be below ``2 ** bits``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
    # The interleaved bits now form a Gray code; decode it with a cumulative XOR.
    index, parity = np.zeros(len(coords), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            index = index << 1 | parity
    return index


@dataclass(frozen=True)
class Curve:
    """A Hilbert ordering of unit vectors, projected onto random ``axes`` in a grid with a random ``shift``."""

    axes: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Fit a curve whose grid is centred on and scaled to ``sample``."""
        axes, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], MAX_DIMENSIONS)))
        projected = sample @ axes
        return cls(
            axes,
            projected.mean(axis=0),
            projected.std(axis=0) + 1e-9,
            rng.uniform(-0.5, 0.5, axes.shape[1]),
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the Hilbert key of each vector. Cells widen towards the edges so that outliers fit the grid."""
        bits = min(KEY_BITS // self.axes.shape[1], 30)
        normalized = (
            1
            + np.tanh(
                (unit_vectors @ self.axes - self.centre) / self.spread + self.shift
            )
        ) / 2
        return hilbert_index(np.minimum(normalized * 2**bits, 2**bits - 1), bits)
