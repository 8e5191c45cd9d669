"""A bit-packed file format for token ids, with random access to any range.

    blocks   ids of ``bits`` bits each, least significant bit first; blocks are byte-aligned
    table    token offset and byte offset (2 x uint64) of each block and of the end of the data
    trailer  block count (uint64), ``bits`` (uint32) and the magic bytes ``TOK1``

All numbers are little-endian. Reading requires only numpy, so a training job can use this module
without Spark.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np

_MAGIC = b"TOK1"
_TRAILER = struct.Struct("<QI4s")
_TABLE_ENTRY = np.dtype(("<i8", 2))
# A group of this many ids ends on a byte boundary at any bit width.
_GROUP_SIZE = 8


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids, which must be below ``2 ** bits``. The last byte is zero-padded."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The ids do not fit {bits} bits.")
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(groups), bits), np.uint8)
    for position in range(_GROUP_SIZE):
        byte_offset, shift = divmod(position * bits, 8)
        shifted = groups[:, position].astype(np.uint64) << shift
        for byte_index in range(_bytes_for(shift + bits)):
            packed[:, byte_offset + byte_index] |= (shifted >> 8 * byte_index).astype(
                np.uint8
            )
    return packed.tobytes()[: _bytes_for(len(ids) * bits)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of ``pack``."""
    num_groups = -(-count // _GROUP_SIZE)
    padded = data.ljust((num_groups + 1) * bits + 8, b"\0")
    ids = np.empty((num_groups, _GROUP_SIZE), "<u4")
    for position in range(_GROUP_SIZE):
        byte_offset, shift = divmod(position * bits, 8)
        packed_words = np.ndarray(
            num_groups, "<u8", padded, byte_offset, strides=(bits,)
        )
        ids[:, position] = (packed_words >> shift) & (2**bits - 1)
    return ids.reshape(-1)[:count]


class TokenFileWriter:
    """Appends blocks to an open binary stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._table = [(0, 0)]

    def __len__(self) -> int:
        return self._table[-1][0]

    def add_block(self, ids: np.ndarray) -> None:
        """Write ids as one block."""
        data = pack(ids, self._bits)
        self._stream.write(data)
        self._table.append((len(self) + len(ids), self._table[-1][1] + len(data)))

    def finish(self) -> None:
        """Write the block table and the trailer."""
        self._stream.write(np.array(self._table, _TABLE_ENTRY.base).tobytes())
        self._stream.write(_TRAILER.pack(len(self._table) - 1, self._bits, _MAGIC))


class TokenFile:
    """Random-access reader for token ids in an open, seekable binary stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        trailer_offset = stream.seek(0, os.SEEK_END) - _TRAILER.size
        trailer = self._bytes(max(trailer_offset, 0), _TRAILER.size)
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a whole token file.")
        num_blocks, self.bits, _ = _TRAILER.unpack(trailer)
        table_size = (num_blocks + 1) * _TABLE_ENTRY.itemsize
        self._firsts, self._offsets = np.frombuffer(
            self._bytes(trailer_offset - table_size, table_size), _TABLE_ENTRY
        ).T

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at index ``start``, fetching only the bytes needed."""
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(
                f"Ids {start} to {start + count} of {len(self)} were asked for."
            )
        ids, num_read = np.empty(count, "<u4"), 0
        while num_read < count:
            block_index = np.searchsorted(self._firsts, start + num_read, "right") - 1
            group_index, num_skipped = divmod(
                start + num_read - int(self._firsts[block_index]), _GROUP_SIZE
            )
            num_to_read = min(
                count - num_read, int(self._firsts[block_index + 1]) - start - num_read
            )
            offset = int(self._offsets[block_index]) + group_index * self.bits
            data = self._bytes(
                offset, _bytes_for((num_skipped + num_to_read) * self.bits)
            )
            ids[num_read : num_read + num_to_read] = unpack(
                data, self.bits, num_skipped + num_to_read
            )[num_skipped:]
            num_read += num_to_read
        return ids

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _bytes_for(bits: int) -> int:
    return -(-bits // 8)
