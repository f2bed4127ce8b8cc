"""Golomb coding for sorted random integers, using about log2(mean gap) + 1.5 bits per value.

Each gap is divided by a fixed divisor. The quotient is encoded in unary and the remainder in truncated
binary. The output stores all quotients, then the fixed-width prefixes of all remainders, then the extra
bits of the long remainders, so each section can be decoded with vectorized operations.
"""

import math

import numpy as np


def encode(values: np.ndarray, upper_bound: int) -> bytes:
    """Encode a non-empty, non-decreasing array of integers in the range ``[0, upper_bound)``."""
    divisor, bit_width, cutoff = _coding_parameters(len(values), upper_bound)
    quotients, remainders = np.divmod(np.diff(values, prepend=0), divisor)
    unary = np.zeros(quotients.sum() + len(values), bool)
    unary[(quotients + 1).cumsum() - 1] = True
    is_long = remainders >= cutoff
    prefixes = np.where(is_long, (remainders + cutoff) >> 1, remainders)
    bit_planes = [(prefixes >> bit & 1).astype(bool) for bit in range(bit_width)]
    return np.packbits(
        np.concatenate(
            [unary, *bit_planes, ((remainders[is_long] + cutoff) & 1).astype(bool)]
        )
    ).tobytes()


def decode(encoded: bytes, count: int, upper_bound: int) -> np.ndarray:
    """Decode the ``count`` integers written by :func:`encode`."""
    divisor, bit_width, cutoff = _coding_parameters(count, upper_bound)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    stop_positions = np.flatnonzero(bits)[:count]
    bit_planes, extra_bits = np.split(
        bits[stop_positions[-1] + 1 :], [bit_width * count]
    )
    remainders = (1 << np.arange(bit_width)) @ bit_planes.reshape(bit_width, count)
    is_long = remainders >= cutoff
    remainders[is_long] = 2 * remainders[is_long] + extra_bits[: is_long.sum()] - cutoff
    return ((np.diff(stop_positions, prepend=-1) - 1) * divisor + remainders).cumsum()


def _coding_parameters(count: int, upper_bound: int) -> tuple[int, int, int]:
    """Return the optimal divisor for geometric gaps, the short remainder bit width and the truncated binary cutoff."""
    divisor = max(round(math.log(2) * upper_bound / count), 1)
    bit_width = divisor.bit_length() - 1
    return divisor, bit_width, (2 << bit_width) - divisor
