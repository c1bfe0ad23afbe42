"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit values in one to four bytes each.

The data stream holds each value's bytes in little-endian order. A separate control stream holds each
length minus one as a 2-bit code, four per byte, with the first value in the lowest bits.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup table from control byte to the byte lengths of its four values.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = np.array([(1 << 8 * length) - 1 for length in range(5)], "<u4")
# Lookup tables from control byte to each value's byte offset within the group and its bit mask.
_BYTE_OFFSETS = np.cumsum(_LENGTHS, axis=1, dtype=np.int64) - _LENGTHS
_VALUE_MASKS = _MASKS[_LENGTHS]
_GROUP_BYTES = _LENGTHS.sum(axis=1, dtype=np.int64)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros((len(values) + 3) // 4 * 4, np.uint8)
    for limit in _MASKS[1:4]:
        codes[: len(values)] += values > limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = (
        _VALUE_MASKS.take(control, axis=0).ravel()[: len(values)].view(np.uint8) != 0
    )
    return control, values.view(np.uint8).compress(byte_mask)


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from the control and data streams."""
    group_sizes = _GROUP_BYTES.take(control)
    padding = 4 * len(control) - count
    if not 0 <= padding < 4 or group_sizes.sum() - padding != len(data):
        raise ValueError("the control bytes do not fit the data")
    offsets = _BYTE_OFFSETS.take(control, axis=0)
    offsets += (np.cumsum(group_sizes) - group_sizes)[:, None]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    return (sliding_view[offsets.ravel()] & _VALUE_MASKS.take(control, axis=0).ravel())[
        :count
    ]
