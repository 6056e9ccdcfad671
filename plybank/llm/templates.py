"""Convert texts to templates by replacing numbers, names and units with typed slots.

"Tom walks 12 km" and "Ana walks 3.5 miles" both become `NAME walks NUMBER UNIT`. Case and
punctuation are otherwise ignored. A name is any capitalised word that is not a function word,
regardless of position, so a passage's template does not depend on its context. A value may span
several words, as in "Mary Jane walks twenty-five km", so every text is converted to each
`TemplateForm`.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from plybank.llm import arrays
from plybank.llm.quality_rules import STOP_WORDS
from plybank.llm.words import WordCache, Words

# English words for numbers, and common units of measure, time and money.
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split())
_COUNTED_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint gallon
    second minute hour day week month year dollar cent euro degree watt volt joule
    """.split()
UNITS = frozenset(
    [
        *_COUNTED_UNITS,
        *(f"{unit}s" for unit in _COUNTED_UNITS),
        *"mm cm m km ft foot feet inch inches mg g kg oz lb lbs ml l sec min h hr hrs".split(),
        *"mph kph percent % ° $ € £ ¥".split(),
    ]
)
# Words that commonly start English sentences and questions but are not names.
_SENTENCE_STARTERS = frozenset(
    "an how what when where which who why if then but each there".split()
)

# Matches a number, a Chinese or Japanese character, a run of other letters, or a unit symbol.
_TOKEN = regex.compile(
    r"\d+(?:[.,:/]\d+)*|[\p{Han}\p{Hiragana}\p{Katakana}]"
    r"|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+|[%°$€£¥]",
    regex.VERSION1,
)


class SlotType(IntEnum):
    """A token's slot type, stored in the two lowest bits of its hash."""

    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class TemplateForm(IntEnum):
    """Slot granularity: no slots, one per token, or one per run of tokens of the same type."""

    VERBATIM = 0
    TOKEN_SLOTS = 1
    PHRASE_SLOTS = 2


_TYPE_BITS = 3
# The next bit flags a token followed by punctuation, which ends a run of names or numbers.
_ENDS_PHRASE = 4
_PLACEHOLDERS = np.array(
    [xxh3_64_intdigest(f"<{s.name}>".encode()) for s in SlotType], np.uint64
)


def _hash_token(token: str) -> int:
    casefolded = token.casefold()
    if casefolded in NUMBER_WORDS or token[0].isdigit():
        slot_type = SlotType.NUMBER
    elif casefolded in UNITS:
        slot_type = SlotType.UNIT
    elif token[0].isupper() and not token.isupper():
        slot_type = (
            SlotType.NONE
            if casefolded in STOP_WORDS or casefolded in _SENTENCE_STARTERS
            else SlotType.NAME
        )
    else:
        slot_type = SlotType.NONE
    return (
        xxh3_64_intdigest(casefolded.encode()) & ~(_TYPE_BITS | _ENDS_PHRASE)
        | slot_type
    )


def _tokenize_word(word: str) -> list[int]:
    if word.isascii() and (stripped := word.rstrip(".,")).isalpha():
        tokens = [_hash_token(stripped)]
    else:
        tokens = [
            _hash_token(part)
            for part in _TOKEN.findall(unicodedata.normalize("NFKC", word))
        ]
    if tokens and not word[-1].isalnum():
        tokens[-1] |= _ENDS_PHRASE
    return tokens


@dataclass(frozen=True)
class Templates:
    """Hashed `tokens` for a batch of texts; text i has `tokens[bounds[i]:bounds[i + 1]]`."""

    tokens: np.ndarray
    bounds: np.ndarray
    form: TemplateForm

    @cached_property
    def is_slot(self) -> np.ndarray:
        """Boolean mask of number, name and unit tokens. All false in the verbatim form."""
        return self.tokens & _TYPE_BITS > 0

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window at each token, using placeholders for slots and mixing in the form."""
        symbols = self.tokens.copy()
        symbols[self.is_slot] = _PLACEHOLDERS[self.tokens[self.is_slot] & _TYPE_BITS]
        return arrays.window_hashes(symbols, width).view(np.int64) ^ int(self.form)

    def locate(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and text indices of windows that fit within a single text."""
        text_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        in_bounds = starts + width <= self.bounds[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]

    def slots(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the hashed slot value of each token in each window, or 0 for non-slot tokens."""
        positions = (starts[:, None] + np.arange(width)).ravel()
        values = self.tokens[positions].view(np.int64) * self.is_slot[positions]
        return arrays.to_lists(values, np.arange(len(starts) + 1) * width)


class Canonicaliser:
    """Converts texts to templates, caching the tokens of each word."""

    def templates(self, texts: pa.Array) -> Iterator[Templates]:
        """Yield the templates of the full texts, once per `TemplateForm`."""
        tagged_tokens, bounds = self._cache.expand(Words.split(texts))
        types = tagged_tokens & _TYPE_BITS
        values = tagged_tokens & ~np.uint64(_TYPE_BITS | _ENDS_PHRASE)
        yield Templates(values, bounds, TemplateForm.VERBATIM)
        yield Templates(values | types, bounds, TemplateForm.TOKEN_SLOTS)

        is_boundary = np.append(arrays.run_start_mask(types) | (types == 0), True)
        is_boundary[1:] |= tagged_tokens & _ENDS_PHRASE > 0
        is_boundary[bounds] = True
        phrase_bounds = np.flatnonzero(is_boundary)
        phrases = arrays.group_sums(values, phrase_bounds) | types[phrase_bounds[:-1]]
        yield Templates(
            phrases, np.searchsorted(phrase_bounds, bounds), TemplateForm.PHRASE_SLOTS
        )

    @cached_property
    def _cache(self) -> WordCache:
        list_type = pa.list_(pa.uint64())
        return WordCache(
            lambda words: pa.array(
                map(_tokenize_word, words), list_type, size=len(words)
            )
        )
