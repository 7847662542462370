"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so ``zstd -d`` can decompress these files as usual.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Appends individually checksummed frames to a stream."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as a compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOTER_BYTES, 2)
        n_frames, descriptor, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table")
        file.seek(-_FOOTER_BYTES - n_frames * _ENTRY_BYTES, 2)
        frame_sizes = (
            size
            for size, _ in struct.iter_unpack(
                _ENTRY, file.read(n_frames * _ENTRY_BYTES)
            )
        )
        self._offsets = list(accumulate(frame_sizes, initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        self._file.seek(self._offsets[index])
        return zstandard.decompress(
            self._file.read(self._offsets[index + 1] - self._offsets[index])
        )
