"""Read and write seekable Zstandard: independent frames, then a seek table in a skippable frame.

Any standard Zstandard tool can still decompress the whole file.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER_FORMAT = "<II"  # magic, content size
_ENTRY_FORMAT = "<II"  # compressed frame size, decompressed frame size
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class SeekableWriter:
    def __init__(self, sink: pa.NativeFile, level: int = 3):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries = []

    def add_frame(self, content: bytes) -> int:
        """Write one frame and return its index."""
        compressed = self._compressor.compress(content)
        self._sink.write(compressed)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(compressed), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._sink.write(
            struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )


class SeekableReader:
    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_start = max(source.size() - footer_size, 0)
        footer = source.read_at(footer_size, footer_start).ljust(footer_size)
        num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        if magic != _SEEKABLE_MAGIC or flags or table_size > footer_start:
            raise ValueError("The file does not end in a seek table of plain entries.")
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, source.read_at(table_size, footer_start - table_size)
        )
        self._starts = list(accumulate((size for size, _ in entries), initial=0))

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._source.read_at(end - start, start))
