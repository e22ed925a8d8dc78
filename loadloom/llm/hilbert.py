"""Hilbert curve indexing, based on J. Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be in ``[0, 2**bits)``.

    Cells with consecutive indices share a face, so points that are close on the curve are close in space.
    """
    if coordinates.shape[1] * bits > 63:
        raise ValueError("a key has at most 63 bits")
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys, parity = np.zeros((2, len(coordinates)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys
