import random
from hashlib import sha256
from pathlib import Path
from struct import pack

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from plybank.llm.corpus import tokenizer_file
from plybank.llm.piece_encoding import PieceCodec, decode_pieces, encode_pieces
from plybank.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED
from plybank.llm.piece_normaliser import Normaliser
from plybank.llm.queries import PIECE_MODEL, piece_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, values

TEXT_FRAGMENTS = [*"ab eE\n\t▁̣́ ​\x01ﬁ①㍿¨Ｗｶﾞ梦\U0001f9ea", "  ", "the", "각"]


def field(field_number, payload):
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def make_normalizer_spec(rule_name, squeeze_spaces):
    """Build a model file's normaliser spec from a built-in SentencePiece character map."""
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    return field(3, spec + bytes([3 << 3, 1, 4 << 3, squeeze_spaces, 5 << 3, 1]))


def make_tiny_unigram_model():
    """Build a minimal model without byte fallback, in which "①" is exempt from normalisation."""
    piece_types = {"<unk>": UNKNOWN, "①": USER_DEFINED} | dict.fromkeys(
        [*"▁abe", "▁a", "b▁"], NORMAL
    )
    entries = (
        field(1, piece.encode())
        + bytes([2 << 3 | 5])
        + pack("<f", -piece_id)
        + bytes([3 << 3, piece_type])
        for piece_id, (piece, piece_type) in enumerate(piece_types.items())
    )
    return b"".join(field(1, entry) for entry in entries) + make_normalizer_spec(
        "nmt_nfkc", True
    )


@pytest.fixture(params=["as given", "nmt_nfkc_cf", "nfkc", "tiny"])
def model_path(request, tmp_path):
    model_bytes = Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    if request.param == "tiny":
        model_bytes = make_tiny_unigram_model()
    elif request.param != "as given":
        model_bytes += make_normalizer_spec(
            request.param, squeeze_spaces=request.param != "nfkc"
        )
    (tmp_path / "test.model").write_bytes(model_bytes)
    return str(tmp_path / "test.model")


def test_ids_and_offsets_match_sentencepiece(model_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(1_500)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    reference = SentencePieceProcessor(model_file=model_path)
    codec = PieceCodec(model_path)
    normaliser = Normaliser(codec.model)
    columns = (column.to_pylist() for column in codec.encode(pa.array(texts)))

    for text, ids, begins, ends in zip(texts, *columns):
        assert ids == reference.encode(text), text
        normalised, offsets = normaliser.normalise(text.encode())
        expected, expected_offsets = reference.normalize(
            text.encode(), with_offsets=True
        )
        assert normalised == expected, text
        if ids:
            assert offsets.tolist() == list(expected_offsets), text
            assert (
                [*begins, offsets[-1]]
                == [offsets[0], *ends]
                == sorted([offsets[0], *ends])
            )


def test_spans_are_byte_offsets_into_original_text(tmp_path):
    path = tmp_path / "folding.model"
    path.write_bytes(
        Path(tokenizer_file(PIECE_MODEL)).read_bytes()
        + make_normalizer_spec("nmt_nfkc_cf", True)
    )
    codec = PieceCodec(str(path))
    text = "  Ｔｈｅ   ﬁrst \U0001f9ea "
    ids, begins, ends = (column[0].as_py() for column in codec.encode(pa.array([text])))
    source_spans = [
        text.encode()[begin:end].decode() for begin, end in zip(begins, ends)
    ]
    assert [codec.model.pieces[id_] for id_ in ids[:4]] == [
        "▁the",
        "▁first",
        "▁",
        "<0xF0>",
    ]
    assert source_spans == ["Ｔｈｅ", "   ﬁrst", " ", "", "", "", "\U0001f9ea"]


def test_encodes_and_decodes_edge_case_rows_in_spark(spark):
    path = tokenizer_file(PIECE_MODEL)
    rows = make_edge_case_rows()
    reference = SentencePieceProcessor(model_file=path)
    codec = PieceCodec(path)
    docs = with_clashing_columns(documents(spark, rows), "ids", "decoded")
    encoded = encode_pieces(docs, codec, keep=docs.columns)
    result = decode_pieces(encoded, codec, keep=encoded.columns).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == reference.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")

    invalid_df = make_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [None, 272, -1, 99_999])]
    )
    assert values(decode_pieces(invalid_df, codec)) == [
        (1, ""),
        (2, reference.decode([272, 0, 0])),
    ]
    assert encode_pieces(documents(spark, []), codec).collect() == []
    assert values(encode_pieces(documents(spark, [None]), codec)) == [(0, [], [], [])]


def test_sample_digests_match_sentencepiece(spark, sample_data):
    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))

    def make_expected_row(row):
        ids = reference.encode(row["text"])
        hash_inputs = (",".join(map(str, ids)), reference.decode(ids))
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        return row["doc_id"], len(ids), *digests, len(row["text"].encode())

    result = piece_round_trip(spark, str(sample_data / "sf0.001"))
    assert values(result) == sorted(
        map(make_expected_row, read_sample_rows(sample_data, size="sf0.001"))
    )
