"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record consists of a header line, a payload of the declared length, and a line feed. Each file
starts with a `filedesc://` record whose version determines the fields of subsequent headers.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from plybank.llm.gzip_members import CorruptMember

# Header patterns for each version. Old crawlers left spaces in URLs and content types, and some
# wrote timestamps with missing or fractional seconds.
_COMMON_FIELDS = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{12,18}) (?P<content_type>.*?) "
_V2_FIELDS = rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ "
_LENGTH_FIELD = rb"(?P<length>\d{1,18})\r?\n"
_HEADERS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _V2_FIELDS + _LENGTH_FIELD),
}

_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A record's header fields and payload. Version 1 has no `checksum` or `location`."""

    url: str
    ip: str
    date: datetime
    content_type: str
    checksum: str | None
    location: str | None
    content: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this is the version block rather than a capture."""
        return self.url.startswith("filedesc://")


class ArcReader:
    """Iterate over the ARC records in a stream.

    Malformed header lines are skipped and counted in `skipped_bytes`. If the stream is truncated or
    contains a corrupt gzip member, `damaged` is set and all other records are still yielded.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._version = None
        self.skipped_bytes = 0
        self.damaged = False

    def __iter__(self) -> Iterator[ArcRecord]:
        while True:
            try:
                yield from self._records()
                return
            except CorruptMember:
                self.damaged = True

    def _records(self) -> Iterator[ArcRecord]:
        while line := self._stream.readline(_BLOCK_BYTES):
            if fields := self._header(line):
                yield self._record(fields)
            elif line.strip():
                self.skipped_bytes += len(line)

    def _header(self, line: bytes) -> dict | None:
        # The version is in the first record's payload, so it is unknown when parsing that header.
        version_known = self._version and not line.startswith(b"filedesc://")
        versions = (self._version,) if version_known else (2, 1)
        match = next(
            filter(None, (_HEADERS[v].fullmatch(line) for v in versions)), None
        )
        if not match:
            return None
        fields = {
            name: value.decode(errors="replace")
            for name, value in match.groupdict().items()
        }
        try:
            date = datetime(*map(int, re.findall("^....|..", fields["date"][:14])))
        except ValueError:
            return None
        return fields | {"date": date}

    def _record(self, fields: dict) -> ArcRecord:
        blocks, remaining = [], int(fields["length"])
        while remaining and (block := self._stream.read(min(remaining, _BLOCK_BYTES))):
            blocks.append(block)
            remaining -= len(block)
        self.damaged |= remaining > 0
        optional_values = [fields.get(name, "-") for name in ("checksum", "location")]
        record = ArcRecord(
            *(fields[name] for name in ("url", "ip", "date", "content_type")),
            *(None if value == "-" else value for value in optional_values),
            content=b"".join(blocks),
            truncated=remaining > 0,
        )
        if record.describes_file:
            self._version = 2 if record.content.startswith(b"2 ") else 1
        return record
