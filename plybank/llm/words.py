"""Split texts into dictionary-encoded words so expensive work runs once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from plybank.llm.arrays import sizes_to_bounds, from_lists

CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text i consists of the `vocabulary` entries at indices `codes[bounds[i]:bounds[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with `bounds` giving each text's offsets."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty strings."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        nonempty = pc.binary_length(words).to_numpy() > 0
        return cls.numbered(
            words.filter(nonempty), sizes_to_bounds(nonempty)[parts.offsets.to_numpy()]
        )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class WordCache:
    """Cache the list of values that `encode` returns for each word.

    The cache is capped at `max_bytes` and never evicts, since frequent words tend to appear early.
    Words that do not fit are re-encoded on each lookup.
    """

    def __init__(
        self, encode: Callable[[list], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._room = max_bytes
        self._known: list[pa.RecordBatch] = []

    def expand(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all words, and each text's offsets into them."""
        values, word_bounds = from_lists(
            self._lists(words.vocabulary).take(words.codes)
        )
        return values, word_bounds[words.bounds]

    def _lists(self, vocabulary: pa.Array) -> pa.ListArray:
        cached_encodings = []
        hit_indices = np.zeros(0, np.int32)
        if self._known:
            cache = pa.Table.from_batches(self._known)
            vocab_indices = pc.index_in(cache["word"], value_set=vocabulary)
            cached_encodings = cache["list"].filter(vocab_indices.is_valid()).chunks
            hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(vocabulary)) == 0
        )
        new_words = vocabulary.take(miss_indices)
        new_encodings = self._encode(new_words.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.record_batch(
            [new_words, new_encodings], names=["word", "list"]
        )
        if len(new_entries) and new_entries.nbytes <= self._room:
            self._room -= new_entries.nbytes
            self._known.append(new_entries)
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_encodings, new_encodings]).take(order)
