"""Byte-aligned variable-length integer encoding, with lengths stored in separate control bytes.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each value uses the minimum number of
little-endian bytes, and a `bits`-bit field in a control byte stores that length minus one. Fields
are packed from the least significant bit. Values below 2 ** 16 need one bit; 32-bit values, two.

In both cases a control byte covers sixteen bytes of fixed-width values. A lookup table marks which
of those are stored, so encoding and decoding are vectorised as one lookup and one masked copy.
"""

from __future__ import annotations

import numpy as np

from chartloom.session import register_module_by_value

register_module_by_value(__name__)


def control_field_bits(upper_bound: int) -> int:
    """Return the control field width in bits for values below `upper_bound`."""
    return 1 if upper_bound <= 1 << 16 else 2


def control_size(count: int, bits: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return -(-count * bits // 8)


def _stored_byte_mask(control: np.ndarray, count: int, bits: int) -> np.ndarray:
    """Return a mask of which bytes of `count` fixed-width values are in the data stream."""
    fields = np.arange(256)[:, None] >> np.arange(0, 8, bits) & (1 << bits) - 1
    lookup_table = (np.arange(1 << bits) <= fields[:, :, None]).reshape(256, 16)
    return lookup_table.take(control, axis=0).ravel()[: count << bits]


def encode(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as (control bytes, data bytes)."""
    width = 1 << bits
    if int(values.max(initial=0)) >> 8 * width:
        raise ValueError(f"a value does not fit {width} bytes")
    values = values.astype(f"<u{width}")
    fields = np.zeros((control_size(len(values), bits), 8 // bits), np.uint8)
    for byte_idx in range(1, width):
        fields.ravel()[: len(values)] += values >= 1 << 8 * byte_idx
    control = np.zeros(len(fields), np.uint8)
    for field_idx, column in enumerate(fields.T):
        control |= column << field_idx * bits
    return control, values.view(np.uint8)[_stored_byte_mask(control, len(values), bits)]


def decode(control: np.ndarray, data: np.ndarray, count: int, bits: int) -> np.ndarray:
    """Decode `count` values from the output of `encode`."""
    padded = np.zeros(count << bits, np.uint8)
    padded[_stored_byte_mask(control, count, bits)] = data
    return padded.view(f"<u{1 << bits}")
