"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with lengths stored separately.

Each control byte describes four integers, storing length - 1 in two bits each, starting at the least significant bits.
The data stream holds the integers in little-endian order, omitting high-order zero bytes.
"""

import numpy as np

GROUP_SIZE = 4

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# Lookup tables by control byte: the number of data bytes, and which of the group's 16 bytes are stored.
DATA_BYTES = _LENGTHS.sum(axis=1)
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 ``values`` as (control bytes, data bytes). The input length must be a multiple of four."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[i::GROUP_SIZE] << shift for i, shift in enumerate(_SHIFTS)
    )
    return control, np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), values.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode uint32 values by scattering the data bytes according to each control byte's mask."""
    decoded_bytes = np.zeros(len(control) * 16, np.uint8)
    decoded_bytes[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return decoded_bytes.view("<u4")
