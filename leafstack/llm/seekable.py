"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any Zstandard tool can decompress the whole file. User metadata is stored in a skippable frame before the seek table.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from leafstack.llm.arrays import lengths_to_offsets

# Magic numbers, layouts and the checksum flag, as defined by the format specification.
_NOTES_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)
_CHECKSUM_FLAG = 0x80


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class SeekableWriter:
    """Compresses a byte stream into frames of ``frame_bytes`` uncompressed bytes each."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._pending, self._entries = b"", []

    def write(self, content: bytes) -> None:
        """Write all complete frames and buffer the remaining bytes."""
        content = self._pending + content
        aligned_size = len(content) - len(content) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            chunk = content[start : start + self._frame_bytes]
            self._add(self._compress(chunk), chunk)
        self._pending = content[aligned_size:]

    def finish(self, metadata: bytes) -> None:
        """Flush the buffer, then write the metadata and the seek table."""
        if self._pending:
            self._add(self._compress(self._pending), self._pending)
        self._add(_build_skippable_frame(_NOTES_MAGIC, self._compress(metadata)), b"")
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._file.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _add(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random-access reader that fetches and validates only the frames overlapping the requested byte range."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")
        file.seek(0, 2)
        table_end = file.tell() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._fetch(table_end, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError("The file does not end in a seek table.")
        table_bytes = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._fetch(table_end - table_bytes, table_bytes), _SEEK_ENTRY_DTYPE
        )
        self._in_file, self._in_content = lengths_to_offsets(
            self._entries["compressed"]
        ), lengths_to_offsets(self._entries["size"])

    def notes(self) -> bytes:
        """Return the metadata passed to :meth:`SeekableWriter.finish`."""
        start = self._in_file[-2] + _SKIPPABLE_HEADER.size
        return self._decompress(start, self._in_file[-1] - start)

    def read(self, start: int, end: int) -> bytes:
        """Return the byte range ``[start, end)`` of the uncompressed content."""
        start_frame = self._in_content.searchsorted(start, "right") - 1
        end_frame = self._in_content.searchsorted(end)
        return b"".join(
            self._frame(frame_idx)[max(start - frame_offset, 0) : end - frame_offset]
            for frame_idx, frame_offset in enumerate(
                self._in_content[start_frame:end_frame].tolist(), start_frame
            )
        )

    def _frame(self, frame_idx: int) -> bytes:
        if self._last_frame[0] != frame_idx:
            content = self._decompress(
                self._in_file[frame_idx], self._entries["compressed"][frame_idx]
            )
            if _checksum(content) != self._entries["checksum"][frame_idx]:
                raise CorruptFileError(
                    f"Frame {frame_idx} does not match its checksum."
                )
            self._last_frame = (frame_idx, content)
        return self._last_frame[1]

    def _decompress(self, start: int, size: int) -> bytes:
        try:
            return self._decompressor.decompress(self._fetch(start, size))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame at byte {start} is damaged: {error}"
            ) from error

    def _fetch(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is cut short.")
        self._file.seek(int(start))
        return self._file.read(int(size))
