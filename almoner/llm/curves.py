"""Locality-preserving vector keys from shifted Hilbert curves over random projections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 10
BITS_PER_AXIS = 6
# Maximum shift as a fraction of an axis. More would leave one half of the first split nearly empty.
MAX_SHIFT = 0.25


@dataclass(frozen=True)
class HilbertCurves:
    """The projection matrix and grid shift for each Hilbert curve."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> HilbertCurves:
        """Draw orthogonal axes biased towards high-variance directions of sampled unit vectors."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        n_axes = min(AXES, sample.shape[1])
        centred = sample - centre
        projections = np.linalg.qr(
            centred.T @ rng.normal(size=(n_curves, len(sample), n_axes))
        )[0]
        scales = np.maximum((centred @ projections).std(axis=1, keepdims=True), 1e-9)
        return cls(
            centre, projections / scales, rng.uniform(0, MAX_SHIFT, (n_curves, n_axes))
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per unit vector and one column per curve."""
        centred, columns = vectors - self.centre, []
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF so that vectors are spread roughly evenly across cells.
            uniform = (1 + np.tanh(0.85 * centred @ projection)) / 2
            cells = ((uniform + shift) / (1 + MAX_SHIFT) * 2**BITS_PER_AXIS).astype(
                np.int64
            )
            columns.append(hilbert_keys(cells, BITS_PER_AXIS))
        return np.column_stack(columns)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Orient the low-order bits: invert those of the first axis, or swap with this axis.
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
