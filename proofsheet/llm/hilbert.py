"""Hilbert curve indexing, using the method from Skilling, "Programming the Hilbert Curve" (2004)."""

import numpy as np

from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, with ``n_bits`` bits per coordinate and at most 63 in total.

    Cells with consecutive indices are adjacent, so sorting by index preserves spatial locality.
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(n_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | (is_bit_set * low_mask)

    # Interleaved level by level, the bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(n_bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
