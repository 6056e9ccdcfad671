"""Read multi-member gzip files, recovering from corrupt members.

Web crawls compress each record separately, so corruption only has to affect the record it is in.
"""

import io
import zlib
from typing import BinaryIO

# Magic bytes of a deflate-compressed gzip member, and zlib's `wbits` value for gzip.
MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_READ_BYTES = 1 << 14


class CorruptMember(OSError):
    """Raised when a gzip member cannot be read. The next read resumes at the following member."""


class GzipMembers(io.RawIOBase):
    """Stream decompressed bytes from a seekable file in bounded memory, whatever the member size."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = None
        self._start = 0
        self._waiting = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (data := self._waiting or self._file.read(_READ_BYTES)) or self._inflater:
            try:
                output = self._inflate(data, len(buffer))
            except (EOFError, zlib.error) as error:
                self._skip_member()
                raise CorruptMember(
                    f"corrupt gzip member at byte {self._start}"
                ) from error
            if output:
                buffer[: len(output)] = output
                return len(output)
        return 0

    def _inflate(self, data: bytes, max_length: int) -> bytes:
        if not data:
            raise EOFError("the file ends inside a member")
        if not self._inflater:
            self._inflater = zlib.decompressobj(_GZIP_FORMAT)
            self._start = self._file.tell() - len(data)
        output = self._inflater.decompress(data, max_length)
        self._waiting = self._inflater.unconsumed_tail
        if self._inflater.eof:
            self._waiting, self._inflater = self._inflater.unused_data, None
        return output

    def _skip_member(self) -> None:
        self._inflater, self._waiting = None, b""
        self._file.seek(self._start + 1)
        data = b""
        while not self._waiting and (block := self._file.read(_READ_BYTES)):
            data = data[1 - len(MAGIC) :] + block
            if MAGIC in data:
                self._waiting = data[data.index(MAGIC) :]
