"""Build the document-by-shingle incidence matrix, pruned to the entries a similarity join needs.

Most shingles occur in only one document and cannot contribute to an overlap. They are identified
exactly, using two shuffles of packed 64-bit cells and no broadcast:

1. Each *chunk* of documents sends its distinct shingles to hash-partitioned *buckets*. Even a
   shingle that occurs in a third of all documents therefore costs only one cell per chunk.
2. Each bucket sums the document frequencies and replies with the shared shingles.
3. Each chunk assembles its documents' matrix rows from the replies.

The low 16 bits of a cell are its tag: the document's index in the chunk or, if several documents
in the chunk contain the shingle, their count. In that case their indices are sent with the chunk's
`roster` (its document metadata), in a message with a negative bucket that is routed back unchanged.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_128_digest

from plybank.llm import arrays
from plybank.llm.batches import chunks, map_batches
from plybank.llm.corpus import row_key, sanitised_text
from plybank.llm.words import Words, string_hashes
from plybank.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 6 << 20
_MAX_BUCKETS = 1 << 24
# A chunk has fewer than 2**15 documents, so the tag's top bit is free to flag a document count.
_TAG_MASK = np.uint64(0xFFFF)
_MULTI_DOC_FLAG = np.uint64(0x8000)
_MESSAGE_SCHEMA = (
    "chunk long, bucket long, cells binary, "
    "roster array<struct<doc_id: long, row_key: string, n_shingles: long>>"
)
_ROW_SCHEMA = (
    "doc_id long, row_key string, n_shingles long, pattern binary, shared array<long>"
)


def find_shared_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each document's `doc_id`, `row_key`, `n_shingles` and row of the pruned matrix.

    `shared` lists the matrix columns that also occur in another document, sorted by column id.
    Column ids increase with document frequency. `pattern` is a digest of `shared` and `n_shingles`.
    A document that shares less than `threshold` of its shingles cannot match any other, so it gets
    an empty list and a null pattern.
    """
    texts = docs.select(col("doc_id").cast("long"), row_key(), sanitised_text())
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_buckets = max(
        text_bytes // TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(docs.sparkSession)
    )
    n_buckets = min(target_buckets, _MAX_BUCKETS)
    # Sort so that a retried task assigns the same chunk ids and document indices.
    sorted_texts = texts.sortWithinPartitions("doc_id", "row_key")
    return (
        map_batches(
            sorted_texts,
            lambda batches: _bucket_shingles(batches, width, n_buckets),
            _MESSAGE_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_filter_shared_cells, _MESSAGE_SCHEMA)
        .groupBy("chunk")
        .applyInArrow(
            lambda messages: _assemble_matrix_rows(messages, threshold), _ROW_SCHEMA
        )
    )


def _shingle_entries(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, document index) pairs as two arrays."""
    words = Words.split(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    # Pad each text so that one with fewer than `width` words still produces a single shingle.
    padded_bounds = arrays.sizes_to_bounds(lengths + width - 1)
    word_hashes = np.zeros(padded_bounds[-1], np.uint64)
    word_hashes[arrays.concat_ranges(padded_bounds[:-1], lengths)] = string_hashes(
        words.vocabulary
    )[words.codes]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = arrays.window_hashes(word_hashes, width)[
        arrays.concat_ranges(padded_bounds[:-1], counts)
    ]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = arrays.group_indices(arrays.sizes_to_bounds(counts))[order]
    is_first = arrays.run_start_mask(hashes) | arrays.run_start_mask(doc_indices)
    return hashes[is_first], doc_indices[is_first].astype(np.uint16)


def _bucket_shingles(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in enumerate(
        chunks(batches), TaskContext.get().partitionId() << 32
    ):
        hashes, doc_indices = _shingle_entries(chunk["text"], width)
        hash_bounds = arrays.run_bounds(hashes)
        shingles = hashes[hash_bounds[:-1]]
        counts = np.diff(hash_bounds)
        tags = np.where(
            counts > 1,
            counts.astype(np.uint64) | _MULTI_DOC_FLAG,
            doc_indices[hash_bounds[:-1]],
        )
        bucket_ids = ((shingles >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
        bucket_bounds = arrays.run_bounds(bucket_ids)

        n_shingles = pa.array(np.bincount(doc_indices, minlength=len(chunk)))
        docs = chunk.select(["doc_id", "row_key"]).append_column(
            "n_shingles", n_shingles
        )
        doc_metadata = arrays.to_lists(
            docs.to_struct_array(), [0] * len(bucket_bounds) + [len(chunk)]
        )
        multi_doc_indices = pa.array(
            [doc_indices[np.repeat(counts > 1, counts)].tobytes()]
        )
        cells = arrays.to_binary(shingles << 16 | tags, bucket_bounds)
        yield pa.record_batch(
            {
                "chunk": np.full(len(bucket_bounds), chunk_id),
                "bucket": np.append(bucket_ids[bucket_bounds[:-1]], -1 - chunk_id),
                "cells": pa.concat_arrays([cells, multi_doc_indices]),
                "roster": doc_metadata,
            }
        )


def _cell_document_counts(cells: np.ndarray) -> np.ndarray:
    return np.where(
        cells & _MULTI_DOC_FLAG, cells & (_TAG_MASK ^ _MULTI_DOC_FLAG), 1
    ).astype(np.int64)


def _filter_shared_cells(messages: pa.Table) -> pa.Table:
    """Keep shared cells in order, repacked as (frequency level (8 bits), index in bucket, tag)."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    cells, bounds = arrays.from_binary(messages["cells"].combine_chunks(), np.uint64)
    shingle_ids = np.unique(cells >> 16, return_inverse=True)[1]
    doc_frequency = np.bincount(shingle_ids, _cell_document_counts(cells))[shingle_ids]
    is_shared = doc_frequency > 1
    levels = (2 * np.log2(doc_frequency[is_shared])).astype(np.uint64)
    reply_cells = (
        levels << 56
        | shingle_ids[is_shared].astype(np.uint64) << 16
        | cells[is_shared] & _TAG_MASK
    )
    bounds = arrays.sizes_to_bounds(is_shared)[bounds]
    replies = messages.set_column(2, "cells", arrays.to_binary(reply_cells, bounds))
    return replies.filter(np.diff(bounds) > 0)


def _assemble_matrix_rows(messages: pa.Table, threshold: Fraction) -> pa.Table:
    messages = messages.sort_by("bucket")
    docs = pa.Table.from_struct_array(messages["roster"][0].values)
    replies = messages.slice(1)
    reply_cells, bounds = arrays.from_binary(
        replies["cells"].combine_chunks(), np.uint64
    )
    bucket_ids = np.repeat(
        replies["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
    )
    columns = (
        reply_cells >> 56 << 56 | bucket_ids << 32 | reply_cells >> 16 & 0xFFFFFFFF
    ).view(np.int64)

    counts = _cell_document_counts(reply_cells)
    columns, doc_indices = np.repeat(columns, counts), np.repeat(
        reply_cells.astype(np.uint16), counts
    )
    multi_doc_indices = np.frombuffer(messages["cells"][0].as_py(), np.uint16)
    doc_indices[np.repeat(counts > 1, counts)] = multi_doc_indices

    n_shingles = docs["n_shingles"].to_numpy()
    n_shared = np.bincount(doc_indices, minlength=len(n_shingles))
    is_candidate = (n_shingles > 0) & (
        n_shared * threshold.denominator >= n_shingles * threshold.numerator
    )
    columns, doc_indices = (
        columns[is_candidate[doc_indices]],
        doc_indices[is_candidate[doc_indices]],
    )
    columns = columns[np.lexsort((columns, doc_indices))]
    bounds = arrays.sizes_to_bounds(n_shared * is_candidate)
    patterns = [
        xxh3_128_digest(columns[start:stop], seed=size) if stop > start else None
        for start, stop, size in zip(bounds, bounds[1:], n_shingles.tolist())
    ]
    docs = docs.append_column("pattern", pa.array(patterns, pa.binary()))
    return docs.append_column("shared", arrays.to_lists(columns, bounds))
