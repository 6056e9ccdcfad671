"""WARC 1.1 records (ISO 28500): conversion from ARC, serialisation and parsing."""

import re
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

from plybank.llm.arc import ArcRecord

# The standard's content type for HTTP responses and profile for identical-payload revisits.
HTTP_RESPONSE = "application/http;msgtype=response"
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)


def digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest with its `sha1:` prefix, as used in WARC headers."""
    return "sha1:" + b32encode(sha1(data).digest()).decode()


@dataclass(frozen=True)
class WarcRecord:
    """WARC header fields and a content block: optional HTTP headers followed by the payload."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    @classmethod
    def from_arc(
        cls, record: ArcRecord, archive: str, record_index: int
    ) -> "WarcRecord":
        """Convert an ARC record, deriving a deterministic id from `archive` and `record_index`."""
        http_head = _http_head(record.content)
        fields = {
            "WARC-Type": "response" if http_head else "resource",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{archive}#{record_index}').urn}>",
            "WARC-Date": f"{record.date.isoformat()}Z",
            "Content-Type": HTTP_RESPONSE if http_head else record.content_type,
            "WARC-Truncated": record.truncated and "unspecified",
        }
        payload = record.content[len(http_head) :]
        if record.describes_file:
            fields["WARC-Type"] = "warcinfo"
        else:
            fields["WARC-Target-URI"] = record.url.replace(" ", "%20")
            fields["WARC-IP-Address"] = record.ip not in ("-", "0.0.0.0") and record.ip
            fields["WARC-Payload-Digest"] = digest(payload)
            fields |= {"ARC-Checksum": record.checksum, "ARC-Location": record.location}
        return cls(
            {name: value for name, value in fields.items() if value}, http_head, payload
        )

    def as_revisit(self, record_id: str, target_uri: str, date: str) -> "WarcRecord":
        """Return a revisit record that omits the duplicate payload and references the original."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": target_uri,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(self.fields | revisit_fields, self.http_head, b"")

    def is_intact(self) -> bool:
        """Return whether the content matches the digests declared in the record's headers."""
        expected_digest = self.fields.get("WARC-Block-Digest")
        if expected_digest and expected_digest != digest(self.http_head + self.payload):
            return False
        expected_digest = self.fields.get("WARC-Payload-Digest")
        is_revisit = self.fields.get("WARC-Type") == "revisit"
        return (
            is_revisit or not expected_digest or expected_digest == digest(self.payload)
        )

    def to_bytes(self) -> bytes:
        """Serialise the record, adding the block digest and content length headers."""
        block = self.http_head + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def _http_head(block: bytes) -> bytes:
    match = _HTTP_HEAD.match(block)
    return match[0] if match else b""


def parse_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records in a stream. Raises `ValueError` if the stream is not in WARC format."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name] = value.strip(" \t")
        block = stream.read(int(fields["Content-Length"]))
        is_http = fields.get("Content-Type", "").startswith("application/http")
        http_head = _http_head(block) if is_http else b""
        yield WarcRecord(fields, http_head, block[len(http_head) :])
