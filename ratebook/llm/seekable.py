"""Seekable Zstandard files: independent frames followed by a seek table that standard decompressors skip."""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the Zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_ENTRY_WITH_CHECKSUM_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes`` uncompressed bytes. A record never spans frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if self._frame and len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._frame)
        self._frame += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self._frame = bytearray()


class SeekableReader:
    """Uses the seek table to read individual frames without scanning the rest of the file."""

    def __init__(self, source: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        table_end = source.size() - footer_bytes
        footer = (
            source.read_at(footer_bytes, table_end)
            if table_end >= 0
            else bytes(footer_bytes)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(
                "The file does not end in a seek table; it may have been cut off"
            )
        entry_struct = struct.Struct(
            _ENTRY_WITH_CHECKSUM_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY_FORMAT
        )
        seek_table = source.read_at(
            n_frames * entry_struct.size, table_end - n_frames * entry_struct.size
        )
        self._source = source
        self._starts = [
            0,
            *accumulate(entry[0] for entry in entry_struct.iter_unpack(seek_table)),
        ]

    def frame(self, frame_index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails checksum validation."""
        start, end = self._starts[frame_index : frame_index + 2]
        return zstandard.ZstdDecompressor().decompress(
            self._source.read_at(end - start, start)
        )
