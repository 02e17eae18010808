"""Hilbert curve indexing in any number of dimensions.

The curve preserves locality: consecutive cells are adjacent, so a short index range has a small
bounding box. See Skilling, "Programming the Hilbert Curve" (2004).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starassay.llm.arrays import binary_array

_BITS_PER_AXIS = 4


@dataclass(frozen=True)
class HilbertGrid:
    """A grid with 16 cells per axis. Out-of-range points are clamped to the edge cells.

    Attributes:
        origin, cell_size: The start of the first cell and the cell width, per axis.
    """

    origin: np.ndarray
    cell_size: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray) -> HilbertGrid:
        """Fit a grid to the 1st to 99th percentiles of ``sample`` so outliers can't stretch it."""
        low, high = np.quantile(sample.astype(float), [0.01, 0.99], axis=0)
        return cls(low, (high - low + 1) / 2**_BITS_PER_AXIS)

    def positions(self, points: np.ndarray) -> pa.Array:
        """Return the Hilbert index of each point's cell as a binary sort key."""
        cells = np.clip(
            (points - self.origin) / self.cell_size, 0, 2**_BITS_PER_AXIS - 1
        )
        indices = hilbert_indices(cells.astype(np.uint8), _BITS_PER_AXIS)
        return binary_array(
            indices.tobytes(), np.arange(len(indices) + 1) * indices.shape[1]
        )


def hilbert_indices(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells`` as bytes, most significant bit first.

    ``bits`` is the number of bits per coordinate, at most 8.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    levels = range(bits - 1, 0, -1)
    # Undo each sub-cube's rotation: an axis inverts the first axis's low bits or swaps with them.
    for level in levels:
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in (*levels, 0)])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
