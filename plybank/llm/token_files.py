"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

Documents are encoded in id order, each followed by an end-of-document (EOD) token, and packed into
sequences. A *shard* is an Arrow IPC file: a stream of record batches plus a footer with their
offsets. Shards are uncompressed and all batches but the last have the same size, so sequence i can
be located directly from its index and read zero-copy. Each row has

- `input_ids`, a fixed-size list of 16-bit ids, or of 32-bit ids if the vocabulary needs them;
- `attention_mask`, a fixed-size list that is false on the padding of a shard's last sequence;
- `documents`, the `doc_id` and `n_tokens` of each document that starts in this sequence.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from plybank.llm import arrays, storage
from plybank.llm.batches import chunks, iter_rows, map_batches
from plybank.llm.corpus import sanitised_text
from plybank.llm.words import WordCache, Words
from plybank.session import get_shuffle_partitions

SEQUENCES_PER_BATCH = 256
_PROBE_TEXT = " It's 10\tkm,\n\nto  the café. "

# Document ids, their concatenated token ids, and the bounds of each document's tokens.
Encoded = tuple[pa.Array, np.ndarray, np.ndarray]


class TextEncoder:
    """A serialisable wrapper around a `tokenizers` tokenizer, for use on executors.

    Set `by_word` if the tokenizer discards whitespace and encodes words independently. Each
    distinct word is then encoded once per worker, which produces the same ids many times faster.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        tokenizer = Tokenizer.from_str(self._definition)
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        full_text_ids, *per_word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        if by_word and full_text_ids != list(chain(*per_word_ids)):
            raise ValueError(
                "this tokenizer reads white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's bounds."""
        if self._by_word:
            return self._cache.expand(Words.split(texts))
        return arrays.from_lists(self._encode_each(texts.to_pylist()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_each)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts)
        return pa.array(ids, pa.list_(pa.int32()), size=len(texts))


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eod_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Write one shard per `doc_id` range partition to a new folder and return its manifest.

    The manifest has each shard's `path`, `n_documents`, `n_tokens` and `n_sequences`, plus its
    global offsets, `first_token` and `first_sequence`. A null or empty text encodes to just
    `eod_id`, and a long text spans multiple sequences. Null ids sort last; rows with duplicate
    ids are all written, ordered by text hash. Empty input produces no shards.
    """
    spark = docs.sparkSession
    id_dtype = (
        np.uint16 if max(encoder.vocabulary_size, eod_id + 1) <= 1 << 16 else np.uint32
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_chunk(chunk: pa.RecordBatch) -> Encoded:
        ids, bounds = broadcast_encoder.value.encode(chunk["text"])
        ids_with_eod = np.insert(ids.astype(id_dtype), bounds[1:], eod_id)
        return chunk["doc_id"], ids_with_eod, bounds + np.arange(len(bounds))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _pack_sequences(
            map(encode_chunk, chunks(batches)), sequence_length, id_dtype
        )
        if (first_batch := next(packed, None)) is not None:
            yield _write_shard(folder, first_batch.schema, chain([first_batch], packed))

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long"), sanitised_text())
    partitioned_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    schema = (
        "shard long, file string, n_documents long, n_tokens long, n_sequences long"
    )
    shards_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys), write_partition, schema
    )
    # An unpartitioned window is safe here: there is at most one row per shuffle partition.
    cumulative_window = Window.orderBy("shard")
    offset_cols = {
        "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
        "first_sequence": F.sum("n_sequences").over(cumulative_window)
        - col("n_sequences"),
    }
    return storage.write_manifest(shards_df.withColumns(offset_cols), folder)


def _pack_sequences(
    encoded: Iterable[Encoded], length: int, id_dtype: type
) -> Iterator[pa.RecordBatch]:
    """Buffer token ids and yield each batch of sequences as it fills, then flush the remainder."""
    tokens_per_batch = length * SEQUENCES_PER_BATCH
    ids = np.zeros(0, id_dtype)
    starts = np.zeros(0, np.int64)
    documents = pa.array([], pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64()}))
    for doc_ids, new_ids, bounds in encoded:
        new_docs = pa.StructArray.from_arrays(
            [doc_ids, np.diff(bounds)], type=documents.type
        )
        documents = pa.concat_arrays([documents, new_docs])
        starts = np.concatenate([starts, bounds[:-1] + len(ids)])
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= tokens_per_batch:
            n_started = int(np.searchsorted(starts, tokens_per_batch))
            yield _build_sequence_batch(
                ids[:tokens_per_batch],
                documents[:n_started],
                starts[:n_started],
                length,
            )
            ids = ids[tokens_per_batch:]
            documents = documents[n_started:]
            starts = starts[n_started:] - tokens_per_batch
    if len(ids):
        yield _build_sequence_batch(ids, documents, starts, length)


def _build_sequence_batch(
    ids: np.ndarray, documents: pa.Array, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    doc_list_bounds = np.searchsorted(starts, np.arange(0, len(padded) + 1, length))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "documents": arrays.to_lists(documents, doc_list_bounds),
        }
    )


def _write_shard(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    file_name = storage.unique_file_name(f"tokens-{partition_id:06d}", ".arrow")
    manifest_row = {
        "shard": partition_id,
        "file": file_name,
        "n_documents": 0,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    with storage.create(f"{folder}/{file_name}") as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            manifest_row["n_documents"] += len(batch["documents"].flatten())
            manifest_row["n_tokens"] += batch["attention_mask"].flatten().true_count
            manifest_row["n_sequences"] += len(batch)
    return pa.RecordBatch.from_pylist([manifest_row])


class Shard:
    """Random-access reader for the sequences in one shard. Does not require a Spark session."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(storage.open_file(path))
        self._per_batch = len(self._reader.get_batch(0))
        last_index = self._reader.num_record_batches - 1
        self._length = last_index * self._per_batch + len(
            self._reader.get_batch(last_index)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and attention mask, as memory-mapped views for a local file."""
        batch_index, row = divmod(range(self._length)[number], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        ids = batch["input_ids"][row].values.to_numpy(zero_copy_only=True)
        return ids, batch["attention_mask"][row].values

    def documents(self) -> Iterator[Encoded]:
        """Yield the documents in order, grouped by the record batch in which they end."""
        pending_docs, id_chunks = None, []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            new_docs = batch["documents"].flatten()
            pending_docs = (
                new_docs
                if pending_docs is None
                else pa.concat_arrays([pending_docs, new_docs])
            )
            n_tokens = batch["attention_mask"].flatten().true_count
            id_chunks.append(batch["input_ids"].flatten().to_numpy()[:n_tokens])
            bounds = arrays.sizes_to_bounds(pending_docs.field("n_tokens").to_numpy())
            n_complete = (
                int(np.searchsorted(bounds, sum(map(len, id_chunks)), side="right")) - 1
            )
            if n_complete:
                ids, remainder = np.split(
                    np.concatenate(id_chunks), [bounds[n_complete]]
                )
                yield pending_docs.field("doc_id")[:n_complete], ids, bounds[
                    : n_complete + 1
                ]
                pending_docs = pending_docs[n_complete:]
                id_chunks = [remainder]


class SequenceDataset:
    """Random-access training dataset over the sequences of all shards in a folder.

    Does not require a Spark session. An LRU cache keeps up to `open_shards` shards memory-mapped.
    """

    def __init__(self, folder: str, open_shards: int = 256):
        manifest = storage.manifest_table(folder).sort_by("shard")
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._bounds = arrays.sizes_to_bounds(manifest["n_sequences"].to_numpy())
        self._open = lru_cache(open_shards)(Shard)
        self._arguments = folder, open_shards

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments, so each data loader worker remaps the files."""
        return SequenceDataset, self._arguments

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and attention mask from the `Shard` that contains it."""
        number = range(len(self))[number]
        shard_index = np.searchsorted(self._bounds, number, side="right") - 1
        return self._open(self._paths[shard_index])[number - self._bounds[shard_index]]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, including the end-of-document token.
    """

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            start = shard["first_token"]
            for doc_ids, ids, bounds in Shard(shard["path"]).documents():
                binary_ids = arrays.to_binary(ids.astype("<u4"), bounds)
                columns = [doc_ids, start + bounds[:-1], np.diff(bounds), binary_ids]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
                start += len(ids)

    shards_df = storage.repartition_files(
        storage.read_manifest(spark, folder).select("path", "first_token")
    )
    return map_batches(
        shards_df, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
