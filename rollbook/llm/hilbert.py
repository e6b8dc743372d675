"""Hilbert curve indexing over multiple random projections and shifts of a vector space."""

from dataclasses import dataclass

import numpy as np

_BITS = 8
_MAX_MIRRORED_AXES = 12
_VECTOR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class HilbertCurves:
    """Randomized Hilbert curves. Points split by a cell boundary on one curve are likely to be close on another."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    def __len__(self) -> int:
        return len(self.shifts)

    def keys(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return Hilbert keys as big-endian bytes, indexed by vector and slot.

        Slot ``probe * len(self) + curve`` holds the vector's own key for probe 0. Later probes hold the keys of its
        reflections into neighbouring cells, nearest first. With very few axes, there may be fewer cells than ``probes``.
        """
        batch_size = max(1, _VECTOR_BATCH_SIZE // probes)
        return np.concatenate(
            [
                self._keys(vectors[i : i + batch_size], probes)
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _keys(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        projected = np.nan_to_num(
            (vectors - self.centre) @ self.projections + self.shifts[:, None, :]
        )
        # tanh keeps outliers inside the grid and gives the highest resolution where points are densest.
        probe_points = _reflect_points(np.tanh(projected), probes).transpose(1, 2, 0, 3)
        cells = np.minimum(
            (1 + probe_points) * 2 ** (_BITS - 1), 2**_BITS - 1
        ).astype(np.uint8)
        axes = cells.shape[-1]
        return compute_hilbert_keys(cells.reshape(-1, axes)).reshape(
            len(vectors), -1, axes
        )


def _reflect_points(points: np.ndarray, count: int) -> np.ndarray:
    """Return each point followed by its reflections across the nearest top-level grid boundaries."""
    axes = points.shape[-1]
    mirrored_axes = min(axes, _MAX_MIRRORED_AXES, 2 * (count - 1).bit_length())
    flip_masks = np.arange(1 << mirrored_axes)[:, None] >> np.arange(axes) & 1
    nearest = np.argsort(np.abs(points) @ flip_masks.T, kind="stable")[..., :count]
    return points[..., None, :] * (1 - 2 * flip_masks[nearest])


def fit_curves(sample: np.ndarray, curves: int, axes: int, seed: int) -> HilbertCurves:
    """Fit curves with ``axes`` random orthogonal directions each, centred on the sample and scaled to its spread."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    projections = np.linalg.qr(
        rng.normal(size=(curves, sample.shape[1], min(axes, sample.shape[1])))
    )[0]
    spread = np.median(np.abs((sample - centre) @ projections)) or 1.0
    return HilbertCurves(
        centre,
        projections / (2 * spread),
        rng.uniform(-0.25, 0.25, (curves, projections.shape[2])),
    )


def compute_hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Compute the Hilbert index of each row of 8-bit coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.copy()
    for level in range(_BITS - 1, 0, -1):
        lower_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in range(_BITS - 1, 0, -1):
        axes ^= (last_axis >> level & 1) * np.uint8((1 << level) - 1)
    bits_by_level = np.unpackbits(axes.T[:, None, :], axis=1)
    return np.packbits(
        bits_by_level.reshape(len(cells), _BITS * cells.shape[1]), axis=1
    )
