"""ARC to WARC conversion tests. All archives are synthetic, and some are deliberately corrupted."""

import gzip
from base64 import b32encode
from hashlib import sha1
from io import BufferedReader, BytesIO
from pathlib import Path
from random import Random

import pytest

from plybank.llm.arc import ArcReader
from plybank.llm.gzip_members import GzipMembers
from plybank.llm.warc import WarcRecord, parse_warc
from plybank.llm.web_archives import convert_archives, convert_folder, read_archives
from tests.support import make_df, values

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics a header terminator and both ARC and WARC record headers.
HEADER_LIKE_PAYLOAD = b"\r\n\r\nhttp://a.example/ 1.2.3.4 19990101000000 text/html 5\nWARC/1.1\r\n\xff\x00"


def make_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = "200 fac069 - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 10.0.0.1 {date} {content_type} {v2_fields}{len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_archive(version, *captures):
    version_block = make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Test\nURL ...\n" % version
    )
    return [version_block, *(make_arc_record(version, *fields) for fields in captures)]


def make_gzip_reader(*members):
    return ArcReader(BufferedReader(GzipMembers(BytesIO(b"".join(members)))))


@pytest.mark.parametrize(("version", "checksum"), [(1, None), (2, "fac069")])
def test_version_block_determines_header_format(version, checksum):
    fields = (
        "http://a.example/a b",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        "20010203040506",
        "text/html; charset=x",
    )
    _, record = ArcReader(BytesIO(b"".join(make_arc_archive(version, fields))))
    assert (record.url, record.content, record.content_type) == (*fields[:2], fields[3])
    assert record.checksum == checksum and not record.truncated

    (parsed,) = parse_warc(
        BytesIO(WarcRecord.from_arc(record, "old.arc", 1).to_bytes())
    )
    assert (parsed.http_head, parsed.payload) == (
        HTTP_HEADER,
        HEADER_LIKE_PAYLOAD,
    ) and parsed.is_intact()
    expected = {
        "WARC-Type": "response",
        "WARC-Date": "2001-02-03T04:05:06Z",
        "WARC-Target-URI": "http://a.example/a%20b",
        "WARC-IP-Address": "10.0.0.1",
        "WARC-Payload-Digest": "sha1:"
        + b32encode(sha1(HEADER_LIKE_PAYLOAD).digest()).decode(),
        "WARC-Record-ID": WarcRecord.from_arc(record, "old.arc", 1).fields[
            "WARC-Record-ID"
        ],
    }
    assert parsed.fields.items() >= expected.items()
    assert not WarcRecord(parsed.fields, HTTP_HEADER, b"altered").is_intact()


def test_reports_corruption_and_keeps_valid_records():
    version_block, first, last = make_arc_archive(
        1, ("http://a/", b"kept"), ("http://b/", b"cut short")
    )
    malformed = b"not a header\n" + make_arc_record(
        1, "http://c/", b"x", date="19991399000000"
    )
    reader = ArcReader(BytesIO(version_block + malformed + first + last[:-7]))
    actual = [(record.content, record.truncated) for record in reader][1:]
    assert actual == [(b"kept", False), (b"cut", True)]
    assert reader.damaged and reader.skipped_bytes == len(malformed)

    reader = make_gzip_reader(
        gzip.compress(version_block + first), gzip.compress(last)[:20]
    )
    assert len(list(reader)) == 2 and reader.damaged


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("lost", range(5))
def test_recovers_records_after_corrupt_gzip_member(version, lost):
    contents = [Random(size).randbytes(size) for size in (0, 100_000, 50, 20_000)]
    members = list(
        map(
            gzip.compress,
            make_arc_archive(version, *[("http://a/", c) for c in contents]),
        )
    )
    intact_reader = make_gzip_reader(*members)
    records = list(intact_reader)
    assert [
        record.content for record in records[1:]
    ] == contents and not intact_reader.damaged

    member = members[lost]
    middle = len(members[lost]) // 2
    flipped = member[:middle] + bytes([member[middle] ^ 0xFF]) + member[middle + 1 :]
    for corrupt in (flipped, member[:middle], bytes(len(member))):
        reader = make_gzip_reader(*members[:lost], corrupt, *members[lost + 1 :])
        assert list(reader) == records[:lost] + records[lost + 1 :] and reader.damaged


@pytest.mark.parametrize(
    ("date", "second"), [("199611041421", 0), ("19961104142103250", 3)]
)
def test_parses_dates_with_missing_or_fractional_seconds(date, second):
    _, record = ArcReader(
        BytesIO(b"".join(make_arc_archive(1, ("http://a/", b"page", date))))
    )
    assert record.date.timetuple()[:6] == (1996, 11, 4, 14, 21, second)


def test_deduplicates_payloads_across_files(spark, tmp_path):
    large_payload = bytes(range(256)) * 20_000
    newer = make_arc_archive(
        1,
        ("http://late/", HTTP_HEADER + HEADER_LIKE_PAYLOAD, "20050101000000"),
        ("dns:a", b"10.0.0.1"),
    )
    older = make_arc_archive(
        2,
        *[("http://early/", HTTP_HEADER + HEADER_LIKE_PAYLOAD)] * 2,
        ("http://large/", HTTP_HEADER + large_payload),
    )
    crawl_dir = tmp_path / "old crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a+1%.arc").write_bytes(b"".join(newer))
    (crawl_dir / "b.arc.gz").write_bytes(b"".join(map(gzip.compress, older)))
    (crawl_dir / "empty.arc").touch()

    manifest = convert_folder(spark, str(crawl_dir), str(tmp_path / "new"))
    assert values(manifest.filter("n_records > 0"), "n_records", "n_revisits") == [
        (3, 1),
        (4, 1),
    ]
    records = read_archives(manifest)
    assert values(records, "target_uri", "record_type", "payload", "intact") == [
        ("dns:a", "resource", b"10.0.0.1", True),
        ("http://early/", "response", HEADER_LIKE_PAYLOAD, True),
        ("http://early/", "revisit", b"", True),
        ("http://large/", "response", large_payload, True),
        ("http://late/", "revisit", b"", True),
        (None, "warcinfo", b"1 0 Test\nURL ...\n", True),
        (None, "warcinfo", b"2 0 Test\nURL ...\n", True),
    ]
    rows = records.collect()
    (original_id,) = (
        row.record_id for row in rows if row.payload == HEADER_LIKE_PAYLOAD
    )
    assert {row.refers_to for row in rows} == {original_id, None}
    assert len({row.record_id for row in rows}) == len(rows)


def test_keeps_small_duplicate_payloads_and_ignores_null_or_repeated_paths(
    spark, tmp_path
):
    path = Path(tmp_path, "small.arc")
    path.write_bytes(b"".join(make_arc_archive(1, *[("http://a/", HTTP_HEADER)] * 2)))
    paths_df = make_df(
        spark, "path string, revisits int", [(str(path), 1), (str(path), 2), (None, 3)]
    )
    manifest = convert_archives(paths_df, str(tmp_path / "new"), min_revisit_bytes=1)
    assert values(manifest, "n_records", "n_revisits", "damaged") == [(3, 0, False)]
    assert (
        read_archives(
            convert_archives(paths_df.limit(0), str(tmp_path / "none"))
        ).collect()
        == []
    )
