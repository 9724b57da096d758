"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 256.

Block layout, in order:

- header: minimum (4 bytes, little-endian), bit width, exception count and size (1 byte each);
- the low ``width`` bits of each value's delta from the minimum, as one 32-byte plane per bit;
- exceptions: for each delta that overflows, its index (1 byte) and high bits (``size`` bytes).

The bit width is chosen from a percentile of the block, so a few outliers do not inflate it.
Encoding is vectorized: each block is a matrix row, and a mask selects the bytes in use.
"""

import math

import numpy as np

BLOCK_SIZE = 256

_PLANE_BYTES = BLOCK_SIZE // 8
_VALUE_DTYPE = np.dtype("<u4")
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("size", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("rest", "<u4")])


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. The last block is padded with its last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(
        values.astype(_VALUE_DTYPE), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    deltas = blocks - minima[:, None]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(percentile / 100 * (BLOCK_SIZE - 1))] - minima
    )
    high_bits = deltas >> widths[:, None]
    outliers = np.flatnonzero(high_bits.astype(bool))
    counts = np.bincount(outliers // BLOCK_SIZE, minlength=len(blocks))

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"], headers["exceptions"] = minima, widths, counts
    headers["size"] = (_bit_length(sorted_blocks[:, -1] - minima) - widths + 7) // 8
    exceptions = np.zeros((len(blocks), counts.max()), _EXCEPTION_DTYPE)
    exception_mask = np.arange(counts.max()) < counts[:, None]
    exceptions["place"][exception_mask] = outliers % BLOCK_SIZE
    exceptions["rest"][exception_mask] = high_bits.ravel()[outliers]

    sections = [
        headers[:, None].view(np.uint8),
        *_pack_bit_planes(deltas, int(widths.max())),
    ]
    used_mask = _used_bytes_mask(headers)
    return np.hstack([*sections, exceptions.view(np.uint8)])[used_mask], _block_sizes(
        headers
    )


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks in ``data``, which start at ``block_offsets``."""
    if not len(block_offsets):
        return np.empty(0, _VALUE_DTYPE)
    headers = data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    if not np.array_equal(
        _block_sizes(headers), np.diff(block_offsets, append=len(data))
    ):
        raise ValueError("The blocks do not have the sizes that their headers give.")
    used_mask = _used_bytes_mask(headers)
    matrix = np.zeros(used_mask.shape, np.uint8)
    matrix[used_mask] = data
    max_width = int(headers["width"].max())
    planes, exception_bytes = np.hsplit(
        matrix[:, _HEADER_DTYPE.itemsize :], [max_width * _PLANE_BYTES]
    )

    deltas = np.zeros((len(block_offsets), BLOCK_SIZE), _VALUE_DTYPE)
    for first_bit in range(0, max_width, 8):
        octets = np.zeros(deltas.shape, np.uint8)
        for bit in reversed(range(first_bit, min(first_bit + 8, max_width))):
            octets += octets
            octets |= np.unpackbits(
                planes[:, bit * _PLANE_BYTES :][:, :_PLANE_BYTES], axis=1
            )
        deltas |= octets.astype(_VALUE_DTYPE) << first_bit
    exceptions = np.ascontiguousarray(exception_bytes).view(_EXCEPTION_DTYPE)
    block, slot = np.nonzero(exceptions["rest"])
    patches = exceptions[block, slot]
    deltas[block, patches["place"]] |= patches["rest"] << headers["width"][block]
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(_VALUE_DTYPE)


def _pack_bit_planes(deltas: np.ndarray, num_bits: int) -> list[np.ndarray]:
    octets = [(deltas >> shift).astype(np.uint8) for shift in range(0, num_bits, 8)]
    return [
        np.packbits(octets[bit // 8] & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
        for bit in range(num_bits)
    ]


def _block_sizes(headers: np.ndarray) -> np.ndarray:
    width, num_exceptions, size = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    return _HEADER_DTYPE.itemsize + width * _PLANE_BYTES + num_exceptions * (1 + size)


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Mask the bytes each block uses in a row sized for the maximum plane and exception counts."""
    width, num_exceptions, size = (
        headers[name][:, None] for name in _HEADER_DTYPE.names[1:]
    )
    plane = np.arange(width.max(), dtype=np.uint8).repeat(_PLANE_BYTES)
    slot, byte = np.indices(
        (num_exceptions.max(), _EXCEPTION_DTYPE.itemsize), np.uint8
    ).reshape(2, -1)
    header_mask = np.ones((len(headers), _HEADER_DTYPE.itemsize), bool)
    return np.hstack(
        [header_mask, plane < width, (slot < num_exceptions) & (byte <= size)]
    )
