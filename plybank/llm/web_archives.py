"""Convert a crawl's ARC files to WARC, deduplicating payloads.

Archives are streamed twice, one record at a time. The first pass indexes the captures, and Spark
selects the original record for each payload from that index. The second pass writes one WARC file
per ARC file. Payloads are never shuffled.
"""

import gzip
import io
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plybank.llm import storage
from plybank.llm.arc import ArcReader
from plybank.llm.batches import CHUNK_BYTES, CHUNK_ROWS, iter_rows, map_batches
from plybank.llm.gzip_members import MAGIC, GzipMembers
from plybank.llm.warc import WarcRecord, parse_warc
from plybank.operators.matching import join_summary
from plybank.operators.ranking import first_per_key
from plybank.sources.scratch import materialize

_COLUMN_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
}
_RECORD_COLUMNS = (
    f"path string, number long, {' string, '.join(_COLUMN_FIELDS)} string, "
    "http_head string, payload_bytes long"
)
_MANIFEST = (
    "source string, file string, n_records long, n_revisits long, skipped_bytes long, "
    "damaged boolean"
)


def convert_archives(
    archives: DataFrame,
    output_folder: str,
    min_revisit_bytes: int = 0,
    order_by: Sequence[Column | str] = ("date",),
    compression_level: int = 1,
) -> DataFrame:
    """Convert the plain or gzipped ARC files in the `path` column to WARC files in a new folder.

    The version block becomes a `warcinfo` record, HTTP captures become `response` records and all
    other captures become `resource` records. Responses with identical payloads of at least
    `min_revisit_bytes` are deduplicated: the first by `order_by`, which refers to the columns of
    `read_archives`, is kept and the rest become `revisit` records. Ties are broken by file path
    and record position. Each record is written as a separate gzip member.

    Returns a manifest with one row per `source`: the output `path`, `n_records`, `n_revisits` and
    any corruption reported by `ArcReader`. Null and duplicate paths are ignored. Empty input
    produces an empty manifest.
    """
    sources = materialize(archives.select("path").dropna().distinct())
    index = materialize(_records(sources, _convert_records, with_payloads=False))
    candidates = index.where(
        (col("record_type") == "response")
        & (col("payload_bytes") >= min_revisit_bytes)
        & col("truncated").isNull()
    )
    originals = first_per_key(
        candidates, ["payload_digest"], [*order_by, "path", "number"]
    )
    original = struct("record_id", "target_uri", "date").alias("original")
    revisits = (
        join_summary(
            candidates, originals.select("payload_digest", original), ["payload_digest"]
        )
        .where("record_id <> original.record_id")
        .groupBy("path")
        .agg(collect_list(struct("number", "original")).alias("revisits"))
    )

    def convert_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in iter_rows(batches):
            refers_to = {
                entry["number"]: entry["original"] for entry in source["revisits"] or []
            }
            report = _convert_file(
                source["path"], refers_to, output_folder, compression_level
            )
            yield pa.RecordBatch.from_pylist([report])

    plans = storage.repartition_files(sources.join(revisits, "path", "left"))
    return storage.write_manifest(
        map_batches(plans, convert_partition, _MANIFEST), output_folder
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the WARC files in the `path` column, returning one row per record.

    Each row has the record's position in its file (`number`), its main header fields, `http_head`,
    the stored `payload`, and whether the content matches the declared digests (`intact`).
    """
    files = archives.select("path").dropna()
    return _records(files, lambda stream, _: parse_warc(stream), with_payloads=True)


def convert_folder(spark: SparkSession, arc_folder: str, warc_folder: str) -> DataFrame:
    """Run `convert_archives` on every `.arc` and `.arc.gz` file under `arc_folder`."""
    return convert_archives(
        storage.list_files(spark, arc_folder, "*.{arc,arc.gz}"), warc_folder
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    with io.BufferedReader(storage.open_file(path), 1 << 16) as stream:
        is_gzipped = stream.peek(len(MAGIC)).startswith(MAGIC)
        yield io.BufferedReader(GzipMembers(stream), 1 << 16) if is_gzipped else stream


def _convert_records(stream: BinaryIO, path: str) -> Iterator[WarcRecord]:
    for number, record in enumerate(ArcReader(stream)):
        yield WarcRecord.from_arc(record, path, number)


def _records(files: DataFrame, parse, with_payloads: bool) -> DataFrame:
    """Parse each file with `parse(stream, path)`, emitting its records in bounded-size batches."""
    payload_ddl = ", payload binary, intact boolean" if with_payloads else ""
    schema = StructType.fromDDL(_RECORD_COLUMNS + payload_ddl)
    arrow_schema = to_arrow_schema(schema)

    def record_to_row(path: str, number: int, record: WarcRecord) -> dict:
        row = {
            column: record.fields.get(field) for column, field in _COLUMN_FIELDS.items()
        }
        row |= {"path": path, "number": number, "payload_bytes": len(record.payload)}
        row["http_head"] = record.http_head.decode("latin-1")
        if with_payloads:
            row |= {"payload": record.payload, "intact": record.is_intact()}
        return row

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file in iter_rows(batches):
            with _open_archive(file["path"]) as stream:
                for number, record in enumerate(parse(stream, file["path"])):
                    rows.append(record_to_row(file["path"], number, record))
                    batch_bytes += len(record.http_head) + len(record.payload)
                    if batch_bytes >= CHUNK_BYTES or len(rows) >= CHUNK_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(storage.repartition_files(files), read_partition, schema)


def _convert_file(
    source: str, refers_to: dict[int, dict], folder: str, level: int
) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    file_name = storage.unique_file_name(stem, ".warc.gz")
    n_records = 0
    with _open_archive(source) as stream, storage.create(
        f"{folder}/{file_name}"
    ) as sink:
        reader = ArcReader(stream)
        for arc_record in reader:
            record = WarcRecord.from_arc(arc_record, source, n_records)
            if n_records in refers_to:
                record = record.as_revisit(**refers_to[n_records])
            sink.write(gzip.compress(record.to_bytes(), level, mtime=0))
            n_records += 1
    return {
        "source": source,
        "file": file_name,
        "n_records": n_records,
        "n_revisits": len(refers_to),
        "skipped_bytes": reader.skipped_bytes,
        "damaged": reader.damaged,
    }
