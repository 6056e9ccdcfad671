"""Find strings that could be credentials, and extract numeric features for a classifier."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from math import log2
from pathlib import Path
from typing import NamedTuple

from ahocorasick import Automaton

CONTEXT_CHARS = 40

# Key and token prefixes of widely used services.
KEY_PREFIXES = tuple(
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ sk- npm_ eyJ".split()
)
# Prefixes of SSH public keys and Subresource Integrity hashes.
PUBLIC_PREFIXES = tuple(
    "AAAAB3Nza AAAAC3Nza AAAAE2Vj sha1- sha256- sha384- sha512-".split()
)
# Keywords that indicate a credential, a non-secret identifier and a placeholder, respectively.
SECRET_WORDS = tuple(
    "password passwd pwd passphrase secret token key apikey auth credential bearer".split()
)
NON_SECRET_WORDS = tuple(
    "commit sha md5 checksum digest hash uuid id etag version public".split()
)
SAMPLE_WORDS = tuple(
    "example sample test dummy fake your placeholder changeme xxxx".split()
)
# Path substrings that suggest real credentials and false positives, respectively.
CONFIG_PATHS = tuple(".env config settings credentials secrets deploy .pem".split())
SAMPLE_PATHS = tuple("test example fixture docs readme .lock vendor".split())

_BASE64 = "[A-Za-z0-9+/=]"
_VALUE = r"""[^\s"'`,;&<>()\[\]{}]"""
_BLOCK_LABEL = "[A-Z ]{1,40}-----"
# Inside a string literal, a key block's line breaks are escaped.
_BREAK = r"(?:\s|\\[nr])+"
_NESTED = rf"-----BEGIN |[\w+:]{{1,24}}://|[\w.-]{{0,40}}(?i:{'|'.join(SECRET_WORDS)})=(?=\S{{6}})"
_CANDIDATE = re.compile(
    rf"(?P<key_block>-----BEGIN {_BLOCK_LABEL}"
    rf"(?:{_BREAK}[\w-]+: (?>[^\n\\]{{1,80}}(?=\n)|[^\s\\]+))*(?:{_BREAK}{_BASE64}{{40,}})*"
    rf"(?:(?:{_BREAK}{_BASE64}+){{0,2}}(?:{_BREAK})?-----END {_BLOCK_LABEL})?)"
    r"|://[^\s/:@]*:(?P<url_password>[^\s/@]+)(?=@)"
    rf"""|(?:=>?|:)[ \t]{{0,8}}["'`]?(?![/=]|{_NESTED})(?P<assignment>{_VALUE}{{6,}}(?<!\.))"""
    rf"|>(?P<element>{_VALUE}{{6,}})(?=</)"
    r"|(?<![\w+/-])(?P<token>(?![A-Z]?[a-z]+(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{16,}"
    rf"""(?:\.[A-Za-z0-9_-]{{10,}})*(?:={{1,2}}(?![>"'`]?{_VALUE}))?)"""
)
# Capture the value in a lookahead so nested quoted values also match. Escaped quotes do not end it.
_QUOTED = re.compile(
    r"""(?:=>?|:)[ \t]*(?P<quote>"{3}|'{3}|["'`])"""
    rf"(?!{_NESTED})"
    r"(?=(?P<assignment>(?>(?:\\.|(?P=quote){2}|(?!(?P=quote)).){6,})"
    r"|(?>(?:(?!(?P=quote)).){6,}))(?P=quote))"
)
# A cheaper, linear-time pattern that matches every line containing a candidate.
PREFILTER_PATTERN = r"[=:]|</|-----BEGIN|[\w+/-]{16}"

_CHAR_CLASSES = {
    **dict.fromkeys(range(128), "s"),
    **dict.fromkeys(b"0123456789", "d"),
    **dict.fromkeys(range(ord("a"), ord("z") + 1), "l"),
    **dict.fromkeys(range(ord("A"), ord("Z") + 1), "u"),
}
_CONTEXT_WORD = re.compile(r"[A-Z]?[a-z]+5?|[A-Z]+(?![a-z])")
_ASSIGNED = re.compile(r"""[=:>]\s*["'`]{0,3}$""")
_IN_URL = re.compile(r"""(?:://|www\.|[?&]\w+=)[^\s"'<>]*$""")


class Finding(NamedTuple):
    """A candidate `value`, its surrounding context, and the `path` of its document."""

    path: str
    before: str
    value: str
    after: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, str, Finding]]:
    """Yield (offset, kind, finding) for each candidate, sorted by offset, then longest first.

    The kinds are PEM and PGP blocks, passwords in URLs, assigned values and XML elements of at least
    six characters, and tokens of at least 16 characters that are not plain words. An assigned URL,
    or a value that is itself a credential assignment, is skipped in favour of its nested candidates.

    A quoted value extends to the closing quote on the same line. It may be a password or a sentence
    containing a key, so its nested candidates are also yielded. No other candidates overlap.
    """
    matches = chain(_QUOTED.finditer(text), _CANDIDATE.finditer(text))
    kind_by_span = {match.span(match.lastgroup): match.lastgroup for match in matches}
    for start, end in sorted(kind_by_span, key=lambda span: (span[0], -span[1])):
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, kind_by_span[start, end], Finding(
            path, before, text[start:end], after
        )


def load_dictionary_words(tokenizer_path: str) -> list[str]:
    """Load whole words of at least three letters from a BPE vocabulary with end-of-word markers."""
    vocabulary = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    return [
        match[1]
        for entry in vocabulary
        if (match := re.fullmatch("([a-z]{3,})</w>", entry))
    ]


class FeatureExtractor:
    """Converts findings to feature vectors. Serialisable, so it can be sent to executors."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = Automaton()
        for word in (*dictionary, *SAMPLE_WORDS):
            self._words.add_word(word, len(word))
        self._words.make_automaton()

    def features(self, finding: Finding) -> list[float]:
        """Extract character, transition, dictionary coverage, format, path and context features."""
        value = finding.value or " "
        path = finding.path.lower()
        return [
            *_character_features(value),
            *_transition_features(value),
            *self._coverage(value.lower()),
            *_format_features(finding),
            any(word in value.lower() for word in SAMPLE_WORDS),
            any(part in path for part in CONFIG_PATHS),
            any(part in path for part in SAMPLE_PATHS),
            *_context_features(finding),
        ]

    def _coverage(self, value: str) -> list[float]:
        lengths = [length for _, length in self._words.iter_long(value)]
        return [
            sum(lengths) / len(value),
            sum(n for n in lengths if n > 4) / len(value),
        ]


def _character_features(value: str) -> list[float]:
    length, counts = len(value), Counter(value)
    char_classes = value.translate(_CHAR_CLASSES)
    entropy = log2(length) - sum(n * log2(n) for n in counts.values()) / length
    return [
        length,
        entropy,
        entropy / log2(length + 1),
        *(char_classes.count(char_class) / length for char_class in "luds"),
        sum(counts[char] for char in "0123456789abcdefABCDEF") / length,
        sum(counts[char] for char in "aeiouAEIOU") / length,
    ]


def _transition_features(value: str) -> list[float]:
    """Return transition rates between adjacent characters.

    Covers class changes, letter/digit changes, case changes, and repeated or sequential characters.
    """
    char_classes = value.translate(_CHAR_CLASSES)
    transitions = Counter(map(str.__add__, char_classes, char_classes[1:]))
    counts = [
        sum(n for pair, n in transitions.items() if pair[0] != pair[1]),
        sum(transitions[pair] for pair in ("ld", "dl", "ud", "du")),
        transitions["lu"] + transitions["ul"],
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in zip(value, value[1:])),
    ]
    return [count / len(value) for count in counts]


def _format_features(finding: Finding) -> list[float]:
    """Flag whether the value has a known credential or public format, or is in a URL or webhook."""
    is_block = finding.value.startswith("-----BEGIN")
    is_private = is_block and "PRIVATE KEY" in finding.value
    is_public = finding.value.startswith(PUBLIC_PREFIXES) or finding.before.endswith(
        ";base64,"
    )
    url_match = _IN_URL.search(finding.before)
    return [
        is_private or finding.value.startswith(KEY_PREFIXES),
        is_public or (is_block and not is_private),
        bool(url_match),
        bool(url_match) and "hooks" in url_match[0] + finding.value,
    ]


def _context_features(finding: Finding) -> list[float]:
    """Score keyword proximity on the same line, and flag assignments and URL passwords."""
    words_before = _CONTEXT_WORD.findall(finding.before.rpartition("\n")[2])[::-1][:3]
    words_after = _CONTEXT_WORD.findall(finding.after.partition("\n")[0])[:3]

    def score_proximity(context_words: list[str], keywords: tuple[str, ...]) -> float:
        distances = (
            distance
            for distance, word in enumerate(context_words, 1)
            if word.lower() in keywords
        )
        return 1 / next(distances, float("inf"))

    return [
        score_proximity(words_before, SECRET_WORDS),
        score_proximity(words_before, NON_SECRET_WORDS),
        max(
            score_proximity(words_before, SAMPLE_WORDS),
            score_proximity(words_after, SAMPLE_WORDS),
        ),
        bool(_ASSIGNED.search(finding.before)),
        finding.after.startswith("@") and "://" in finding.before,
    ]
