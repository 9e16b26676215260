"""Read and write a shard of token ids in the Zstandard seekable format.

    frame ... frame | document index | seek table

Each frame is compressed independently and holds whole documents as little-endian token ids. The
seek table stores each frame's sizes and the low 32 bits of its XXH64. The seek table and index are
skippable frames, so `zstd -d` decompresses a shard to the raw stream of token ids.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from gradecast.llm.support.tasks import lengths_to_offsets, run_bounds

# Seekable format magic numbers and layouts. The index uses the first skippable-frame magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


class CorruptShardError(OSError):
    """Raised when a shard is truncated or fails checksum validation."""


class ShardWriter:
    """Appends documents to a stream, flushing a frame once `frame_bytes` of ids are buffered."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_bytes: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = bytearray()
        self._frames = []
        self._documents = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        self._documents.append((doc_id or 0, doc_id is not None, len(token_ids)))
        self._pending += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> None:
        self._end_frame()
        index = (
            bytes([self._id_bytes])
            + np.array(self._documents, _DOCUMENT_DTYPE).tobytes()
        )
        self._write(
            _build_skippable_frame(_INDEX_MAGIC, self._compressor.compress(index)), b""
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        entries = np.array(self._frames, _FRAME_DTYPE).tobytes()
        self._stream.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer))

    def _end_frame(self) -> None:
        if self._pending:
            self._write(self._compressor.compress(self._pending), self._pending)
            self._pending = bytearray()

    def _write(self, compressed: bytes, uncompressed: bytes) -> None:
        self._stream.write(compressed)
        self._frames.append(
            (len(compressed), len(uncompressed), _checksum(uncompressed))
        )


class ShardReader:
    """Reads selected documents from a seekable stream. `documents` is the index, in file order."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        n_frames, _, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, struct.calcsize(_FOOTER_FORMAT))
        )
        if magic != _FOOTER_MAGIC:
            raise CorruptShardError("The shard does not end in a seek table")
        table_bytes = n_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), _FRAME_DTYPE
        )
        self._stored_at = lengths_to_offsets(self._frames["stored"])
        self._plain_at = lengths_to_offsets(self._frames["plain"])
        index = self._decompress(
            n_frames - 1, skip=struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
        )
        self._id_bytes = index[0]
        self.documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=1)
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def read(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield token ids for the documents at `positions`, reading and verifying only their frames."""
        byte_offsets = self.starts[positions] * self._id_bytes
        frames = np.searchsorted(self._plain_at, byte_offsets, side="right") - 1
        offsets_in_frame = byte_offsets - self._plain_at[frames]
        counts = self.documents["n_tokens"][positions]
        for start, end in run_bounds(frames):
            uncompressed = self._decompress(frames[start])
            if _checksum(uncompressed) != self._frames["checksum"][frames[start]]:
                raise CorruptShardError(f"Frame {frames[start]} fails its checksum")
            for offset, count in zip(offsets_in_frame[start:end], counts[start:end]):
                yield np.frombuffer(uncompressed, f"<u{self._id_bytes}", count, offset)

    def _decompress(self, frame: int, skip: int = 0) -> bytes:
        compressed = self._read(
            int(self._stored_at[frame]), int(self._frames["stored"][frame])
        )
        try:
            return self._decompressor.decompress(compressed[skip:])
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"Frame {frame} can't be decompressed: {error}"
            ) from error

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptShardError("The shard is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
