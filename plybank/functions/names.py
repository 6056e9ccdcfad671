"""Name normalisation expressions."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

# No character beyond the Unicode Letterlike Symbols block decomposes into an ASCII letter.
_END_OF_LETTERLIKE_SYMBOLS = 0x2150


@cache
def base_letters() -> dict[str, str]:
    """Map non-ASCII characters to their lower-case ASCII base letter under NFD, if they have one."""
    characters = map(chr, range(0x80, _END_OF_LETTERLIKE_SYMBOLS))
    bases = {char: unicodedata.normalize("NFD", char).lower()[0] for char in characters}
    return {
        char: base for char, base in bases.items() if base in string.ascii_lowercase
    }


def normalise_opening_name(name: Column) -> Column:
    """Normalise an opening name so that it matches across both sites.

    Site C drops accents and punctuation and may append a numbered move, so the name is truncated
    at its first digit and reduced to unaccented lower-case letters.
    """
    letter_map = base_letters()
    name_prefix = regexp_extract(name, "^[^0-9]*", 0)
    unaccented = translate(
        name_prefix, "".join(letter_map), "".join(letter_map.values())
    )
    return lower(regexp_replace(unaccented, "[^A-Za-z]+", ""))


def opening_family(name: Column) -> Column:
    """Extract the family from `Family: Variation, Line`, or the whole name if it has no colon."""
    return substring_index(name, ":", 1)
