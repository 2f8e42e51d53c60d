"""Store token ids in fixed-size blocks, each transposed into independently compressed bit or byte planes."""

from __future__ import annotations

from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from forumlens.llm.kernels.batches import sizes_to_offsets


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split a block into planes, least significant first, omitting planes above its highest set bit."""
    shifts = range(0, max(int(ids.max()).bit_length(), 1), plane_bits)
    planes = (
        ((ids >> shift) & (2**plane_bits - 1)).astype(np.uint8) for shift in shifts
    )
    return [
        (np.packbits(plane) if plane_bits == 1 else plane).tobytes() for plane in planes
    ]


def from_planes(planes: list[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    ids = np.zeros(n_ids, np.uint32)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=n_ids) if plane_bits == 1 else values
        ids |= values.astype(np.uint32) << (plane_index * plane_bits)
    return ids


class BlockWriter:
    """Appends token ids to a file. ``chunks`` records each block's offset, id count and compressed plane sizes."""

    def __init__(self, sink: BinaryIO, block_ids: int, plane_bits: int, level: int):
        self._sink = sink
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self.chunks: list[dict] = []
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(np.uint32)])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        frames = [
            self._compressor.compress(plane)
            for plane in to_planes(block, self._plane_bits)
        ]
        self.chunks.append(
            {
                "offset": self._sink.tell(),
                "n_ids": len(block),
                "plane_bytes": list(map(len, frames)),
            }
        )
        self._sink.write(b"".join(frames))


def read_ids(
    file: pa.NativeFile, chunks: list[dict], plane_bits: int, start: int, stop: int
) -> np.ndarray:
    """Return the token ids at positions ``[start, stop)``, reading only the blocks that overlap the range."""
    if start == stop:
        return np.empty(0, np.uint32)
    block_starts = sizes_to_offsets(np.array([chunk["n_ids"] for chunk in chunks]))
    first_block, last_block = (
        np.searchsorted(block_starts, [start, stop - 1], side="right") - 1
    )
    decompressor = zstandard.ZstdDecompressor()
    blocks = []
    for chunk in chunks[first_block : last_block + 1]:
        frame_offsets = sizes_to_offsets(np.array(chunk["plane_bytes"]))
        frames = file.read_at(frame_offsets[-1], chunk["offset"])
        planes = [
            decompressor.decompress(frames[begin:end])
            for begin, end in zip(frame_offsets, frame_offsets[1:])
        ]
        blocks.append(from_planes(planes, plane_bits, chunk["n_ids"]))
    return np.concatenate(blocks)[
        start - block_starts[first_block] : stop - block_starts[first_block]
    ]
