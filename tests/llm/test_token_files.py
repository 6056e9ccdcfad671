import pickle
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from plybank.llm.corpus import tokenizer_file
from plybank.llm.queries import WORD_TOKENIZER, token_file_index
from plybank.llm.token_files import (
    SequenceDataset,
    Shard,
    TextEncoder,
    read_token_files,
    write_token_files,
)
from plybank.llm.words import WordCache, Words
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import values

BYTE_TOKENIZER = "byte_bpe_50k.json"


def encode_with_reference_tokenizer(name, texts, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 2), (BYTE_TOKENIZER, 70_000)]
)
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, tmp_path, name, end_id
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "token files")
    docs = with_clashing_columns(documents(spark, rows[::-1]), "ids", "start")
    encoder = TextEncoder(tokenizer_file(name), by_word=name == WORD_TOKENIZER)
    write_token_files(docs, output_dir, encoder, end_id, sequence_length=64)

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = encode_with_reference_tokenizer(name, [text for _, text in rows], end_id)
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected))
    )


def test_shard_supports_zero_copy_random_access(spark, tmp_path):
    text = prose(1, 2_000)
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER), by_word=True)
    (entry,) = write_token_files(
        documents(spark, [text]), str(tmp_path), encoder, 2, 7
    ).collect()
    (expected,) = encode_with_reference_tokenizer(WORD_TOKENIZER, [text])

    shard = Shard(entry.path)
    allocated_before = pa.total_allocated_bytes()
    sequences = [shard[index] for index in reversed(range(len(shard)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(shard) == entry.n_sequences > 256 and entry.n_tokens == len(expected)
    assert {len(ids) for ids, _ in sequences} == {7}
    assert [id_ for ids, mask in sequences for id_ in ids[mask.to_pylist()]] == expected


def test_dataset_indexes_sequences_across_shards(spark, tmp_path):
    texts = list(map(prose, range(20)))
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER))
    assert (
        write_token_files(
            documents(spark, texts), str(tmp_path), encoder, 2, 16
        ).count()
        > 2
    )

    dataset = pickle.loads(pickle.dumps(SequenceDataset(str(tmp_path), open_shards=2)))
    sequences = [dataset[-index] for index in range(1, len(dataset) + 1)][::-1]
    actual = [id_ for ids, mask in sequences for id_ in ids[mask.to_pylist()]]
    assert actual == [
        id_
        for ids in encode_with_reference_tokenizer(WORD_TOKENIZER, texts)
        for id_ in ids
    ]
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_ignores_files_from_failed_tasks_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "tokens-000000-lost.arrow").write_bytes(b"half a file")
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER))
    assert (
        write_token_files(documents(spark, []), str(tmp_path), encoder, 2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert len(SequenceDataset(str(tmp_path))) == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, ["late"]), str(tmp_path), encoder, 2)


def test_by_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer_file(BYTE_TOKENIZER), by_word=True)


@pytest.mark.parametrize("max_bytes", [0, 60, 10_000])
def test_word_cache_capacity_does_not_affect_results(max_bytes):
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_as_bytes, max_bytes)
    for texts in (["ab c ab", ""], ["c de"], [" "], ["de ab", "f"]):
        encoded, offsets = cache.expand(Words.split(pa.array(texts)))
        decoded = [
            bytes(part.tolist()).decode() for part in np.split(encoded, offsets[1:-1])
        ]
        assert decoded == [text.replace(" ", "") for text in texts]


def test_sample_checksums_match_reference_tokenizer(spark, sample_data):
    rows = sorted(
        read_sample_rows(sample_data, size="sf0.001"), key=lambda row: row["doc_id"]
    )
    encoded = encode_with_reference_tokenizer(
        WORD_TOKENIZER, [row["text"] for row in rows]
    )
    starts = accumulate(map(len, encoded), initial=0)
    assert values(token_file_index(spark, str(sample_data / "sf0.001"))) == [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(rows, starts, encoded)
    ]
