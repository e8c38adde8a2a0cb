"""A file format that transposes token ids into bit or byte planes and compresses each plane separately.

The high bits of token ids are mostly zero and the low bits are nearly random, so they compress better separately.
File layout:

1. Chunks of a fixed number of ids (the last may be shorter), each stored as one zstandard frame per plane.
2. The index, one frame of 64-bit integers: the file offset of each plane plus the final end offset, the
   document ids, and the token offset of each document plus the final end offset.
3. A footer: index offset, document count, ids per chunk, bits per plane and magic bytes.

All numbers are little-endian. The index lets a reader fetch any range of tokens without reading the rest.
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from lakemill.llm.arrays import sizes_to_offsets
from lakemill.llm.tokenization import ID_TYPE

_MAGIC = b"PLANES01"
_FOOTER = struct.Struct("<qqii8s")


@dataclass(frozen=True)
class PlaneLayout:
    """The number of token ids per chunk and the bits of each id stored per plane (1 or 8)."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("chunk_ids must be positive, and plane_bits 1 or 8.")

    @property
    def planes(self) -> int:
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose token ids into one row of bytes per plane, least significant first."""
        planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        )
        return (
            planes
            if self.plane_bits == 8
            else np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
        )

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct `count` token ids from the output of `to_planes`."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
            )
        return np.stack(list(planes), axis=1).view(ID_TYPE).ravel()


class PlaneWriter:
    """Appends documents to a stream, buffering less than one chunk of token ids."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.n_tokens = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._held = np.empty(0, ID_TYPE)
        self._plane_offsets = [0]
        self._documents: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in `ids`."""
        self._documents.append(np.stack([doc_ids, lengths]))
        self.n_tokens += len(ids)
        ids = np.concatenate([self._held, ids])
        chunk_size = self._layout.chunk_ids
        *chunks, self._held = np.split(ids, range(chunk_size, len(ids) + 1, chunk_size))
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> np.ndarray:
        """Flush the last chunk, write the index and footer, and return all document ids."""
        if len(self._held):
            self._write_chunk(self._held)
        doc_ids, lengths = np.hstack(self._documents)
        index = np.concatenate(
            [self._plane_offsets, doc_ids, sizes_to_offsets(lengths)], dtype="<i8"
        )
        self._stream.write(self._compressor.compress(index.tobytes()))
        self._stream.write(
            _FOOTER.pack(
                self._plane_offsets[-1], len(doc_ids), *astuple(self._layout), _MAGIC
            )
        )
        return doc_ids

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            bytes_written = self._stream.write(
                self._compressor.compress(plane.tobytes())
            )
            self._plane_offsets.append(self._plane_offsets[-1] + bytes_written)


class PlaneReader:
    """Random-access token file reader. Document `doc_ids[i]` spans tokens `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        index_end = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, index_end)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        index_start, num_documents, *layout, _ = _FOOTER.unpack(footer)
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._decompressor = zstandard.ZstdDecompressor()
        index = np.frombuffer(
            self._decompressor.decompress(
                file.read_at(index_end - index_start, index_start)
            ),
            "<i8",
        )
        self._plane_offsets, self.doc_ids, self.offsets = np.split(
            index, [-2 * num_documents - 1, -num_documents - 1]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, fetching only the chunks that contain them."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(f"The file has no tokens from {start} to {stop}.")
        chunk_size = self._layout.chunk_ids
        chunks = np.concatenate(
            [
                self._chunk(i)
                for i in range(start // chunk_size, (stop - 1) // chunk_size + 1)
            ]
        )
        return chunks[start % chunk_size :][: stop - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        layout = self._layout
        bounds = self._plane_offsets[chunk_index * layout.planes :][: layout.planes + 1]
        compressed = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        planes = b"".join(
            map(
                self._decompressor.decompress,
                np.split(compressed, bounds[1:-1] - bounds[0]),
            )
        )
        count = min(layout.chunk_ids, self.offsets[-1] - chunk_index * layout.chunk_ids)
        return layout.from_planes(
            np.frombuffer(planes, np.uint8).reshape(layout.planes, -1), count
        )
