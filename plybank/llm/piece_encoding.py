"""SentencePiece encoding and decoding, tracking each piece's byte span in the original text.

Text is normalised here so that an alignment can be recorded (see `piece_normaliser`). When
encoding, the `sentencepiece` library only segments the normalised text, once per distinct word if
the model allows it. Piece boundaries are then mapped back to the source through the alignment.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, lit, transform, when
from sentencepiece import SentencePieceProcessor

from plybank.llm import arrays
from plybank.llm.batches import map_texts
from plybank.llm.piece_model import BYTE, SPACE_MARK, UNKNOWN, PieceModel
from plybank.llm.piece_normaliser import Normaliser
from plybank.llm.words import WordCache, Words

CHUNK_BYTES = 2 << 20
_MARK = np.frombuffer(SPACE_MARK.encode(), np.uint8)


class Pieces(NamedTuple):
    """Each text's piece `ids`, with their UTF-8 byte offsets in `begins` and `ends`."""

    ids: pa.ListArray
    begins: pa.ListArray
    ends: pa.ListArray


class PieceCodec:
    """An encoder and decoder that matches the `sentencepiece` library, without BOS or EOS ids."""

    def __init__(self, path: str):
        self.model = PieceModel.load(path)

    def encode(self, texts: pa.Array) -> Pieces:
        """Encode complete texts as piece ids and byte spans."""
        raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        normalised, alignments = zip(*map(self._normaliser.normalise, raw_texts))
        ids, bounds = self._cache.expand(self._words(normalised))
        is_unknown = ids < 0
        lengths = np.where(is_unknown, -ids, self._piece_bytes.take(ids, mode="clip"))
        ids = np.where(is_unknown, self.model.kinds.index(UNKNOWN), ids)

        # Each alignment has one more entry than its normalised text has bytes.
        source_offsets = np.concatenate(alignments)
        ends = np.cumsum(lengths) + arrays.group_indices(bounds)
        columns = ids, source_offsets[ends - lengths], source_offsets[ends]
        return Pieces(*(arrays.to_lists(column, bounds) for column in columns))

    def decode(self, ids: pa.ListArray) -> Iterator[str]:
        """Decode each list of ids into text."""
        values, bounds = arrays.from_lists(ids)
        for start, stop in zip(bounds, bounds[1:]):
            yield (
                self._decoder.decode(values[start:stop].tolist())
                if stop > start
                else ""
            )

    @cached_property
    def _normaliser(self) -> Normaliser:
        return Normaliser(self.model)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.serialised)

    @cached_property
    def _cutter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.without_normalisation())

    @cached_property
    def _cache(self) -> WordCache:
        list_type = pa.list_(pa.int32())
        return WordCache(
            lambda words: pa.array(self._cut(words), list_type, size=len(words))
        )

    @cached_property
    def _piece_bytes(self) -> np.ndarray:
        entries = zip(self.model.pieces, self.model.kinds)
        return np.array(
            [1 if kind == BYTE else len(p.encode()) for p, kind in entries], np.int32
        )

    @cached_property
    def _merges_within_words(self) -> bool:
        crosses_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.model.pieces
        )
        return (
            self.model.is_bpe and SPACE_MARK in self.model.pieces and not crosses_words
        )

    def _words(self, texts: Sequence[bytes]) -> Words:
        """Split texts before each run of space marks, if no BPE merge can cross that boundary."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = arrays.sizes_to_bounds([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._merges_within_words:
            marks = np.flatnonzero(data == _MARK[0])
            marks = marks[(data[marks + 1] == _MARK[1]) & (data[marks + 2] == _MARK[2])]
            is_boundary[marks[np.diff(marks, prepend=0) != len(_MARK)]] = True
        word_bounds = np.flatnonzero(is_boundary)
        return Words.numbered(
            arrays.to_binary(data, word_bounds),
            np.searchsorted(word_bounds, text_bounds),
        )

    def _cut(self, words: list[bytes]) -> Iterable[list[int]]:
        """Encode words as ids. Unknown pieces vary in size, so use their negated byte length."""
        if not words:
            return []
        encoded = self._cutter.encode(words, num_threads=1)
        if BYTE in self.model.kinds:
            return encoded
        unk_id = self._cutter.unk_id()
        surfaces = self._cutter.encode(
            [w.decode() for w in words], out_type=str, num_threads=1
        )
        return (
            [
                -len(piece.encode()) if id_ == unk_id else id_
                for id_, piece in zip(ids, pieces)
            ]
            for ids, pieces in zip(encoded, surfaces)
        )


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each text as piece `ids`, with their UTF-8 byte offsets in `begins` and `ends`.

    Spans are contiguous. If one character produces several pieces, the last gets the character's
    span and the others get empty spans. A null or empty text has no pieces.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    output_schema = "ids array<int>, begins array<int>, ends array<int>"
    return map_texts(
        docs,
        lambda chunk: broadcast_codec.value.encode(chunk["text"]),
        output_schema,
        keep,
        max_bytes=CHUNK_BYTES,
    )


def decode_pieces(
    encoded: DataFrame, codec: PieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the `ids` column into a `decoded` text column.

    Null ids are skipped and a null list counts as empty. Out-of-vocabulary ids decode as unknown.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)
    max_id = len(codec.model.pieces) - 1
    unk_id = codec.model.kinds.index(UNKNOWN)
    ids = transform(
        coalesce(array_compact("ids"), array()),
        lambda id_: when(id_.between(0, max_id), id_).otherwise(unk_id),
    )
    return map_texts(
        encoded if "text" in encoded.columns else encoded.withColumn("text", lit("")),
        lambda chunk: [list(broadcast_codec.value.decode(chunk["ids"]))],
        "decoded string",
        keep,
        [ids.alias("ids")],
    )
