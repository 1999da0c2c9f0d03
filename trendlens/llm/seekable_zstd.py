"""The Zstandard seekable format: independent frames followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Writes frames to a stream. Call :meth:`finish` after the last frame."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Write ``content`` as one compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads frames by index. Raises an error if the file is truncated or corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_start)
            if footer_start > 0
            else bytes(_FOOTER_BYTES)
        )
        self.frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a supported seek table.")
        table_size = self.frames * _ENTRY_BYTES
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_size, footer_start - table_size)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def read(self, frame_idx: int) -> bytes:
        """Return the decompressed content of one frame."""
        start, end = self._starts[frame_idx : frame_idx + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
