"""The Zstandard seekable format: independent frames followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read the file sequentially. The seek table adds random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Groups whole records into frames of about `frame_bytes` before compression."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Flush the last frame and append the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self._pending.clear()


class FrameReader:
    """Provides random access to a file's frames, loading only the seek table up front."""

    def __init__(self, source: pa.NativeFile):
        footer_start = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_start)
            if footer_start >= 0
            else bytes(_FOOTER.size)
        )
        self.frame_count, descriptor, magic = _FOOTER.unpack(footer)
        table_bytes = self.frame_count * _ENTRY.size
        if (magic, descriptor) != (_SEEKABLE_MAGIC, 0) or table_bytes > footer_start:
            raise ValueError("the file does not end with a seek table")
        entries = _ENTRY.iter_unpack(
            source.read_at(table_bytes, footer_start - table_bytes)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, frame_index: int) -> bytes:
        """Read and decompress a frame, verifying its checksum."""
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
