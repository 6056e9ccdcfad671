"""Synthetic labelled findings to bootstrap the secret scanner before manual labels are available.

All values are randomly generated. Secrets follow the public formats of common credentials; the
negative examples are typical scanner false positives: hashes, identifiers, placeholders, paths,
long words, links, certificates, public keys, embedded images and quoted text.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plybank.llm import secret_candidates as known

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = _ALPHANUMERIC + "+/"
_HEX = "0123456789abcdef"
_SEPARATORS = " ,;&<>()[]{}"
_ASSIGNMENTS = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "'{}' => '{}',",
    "<{0}>{1}</{0}>",
)


class _ExampleGenerator:
    """Generates random values and the lines of text that contain them."""

    def __init__(self, dictionary: Sequence[str], seed: int):
        self._dictionary = dictionary
        self._random = Random(seed)

    def either(self, *options):
        return self._random.choice(options)

    def chars(self, alphabet: str, min_len: int, max_len: int | None = None) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_len, max_len or min_len)
            )
        )

    def words(self, min_words: int, max_words: int) -> list[str]:
        return self._random.choices(
            self._dictionary, k=self._random.randint(min_words, max_words)
        )

    def name(self, words: Sequence[str]) -> str:
        camel_case = words[0] + "".join(word.title() for word in words[1:])
        return self.either(
            "_".join(words), "_".join(words).upper(), "-".join(words), camel_case
        )

    def assigned(self, keywords: Sequence[str], value: str) -> str:
        name = self.name([*self.words(0, 1), self.either(*keywords)])
        return self.either(*_ASSIGNMENTS).format(name, value)

    def quoted(self, keywords: Sequence[str], value: str) -> tuple[str, str]:
        name = self.name([*self.words(0, 1), self.either(*keywords)])
        quote = self.either(*'""\'`')
        value = value.replace("\\", "\\\\").replace(quote, "\\" + quote)
        template = self.either("{}={}", "{} = {}", "{}: {}", '"{}": {},', "'{}' => {},")
        return template.format(name, quote + value + quote), value

    def address(self) -> str:
        return "https://{}.{}/".format(*self.words(2, 2)) + "/".join(self.words(1, 2))

    def login(self, password: str) -> str:
        return "{}://{}:{}@{}.{}/".format(
            *self.words(2, 2), password, *self.words(2, 2)
        )

    def parameter(self, name: str, value: str) -> str:
        return f"{self.address()}{self.either('?', '?page=2&')}{name}={value}"

    def block(self, label: str) -> str:
        body = [self.chars(_BASE64, 64) for _ in range(self.either(1, 3, 8))]
        headers = [
            "{}: {}".format(*self.words(2, 2)) for _ in range(self.either(0, 0, 2, 8))
        ]
        lines = [f"-----BEGIN {label}-----", *headers, *body, f"-----END {label}-----"]
        return self.either("\n", "\n", "\\n").join(lines)

    def path(self, preferred: Sequence[str]) -> str:
        segment = self.either(
            *preferred, *preferred, *known.CONFIG_PATHS, *known.SAMPLE_PATHS
        )
        return self.either(
            "", "/".join(self.words(1, 3)), "/".join([*self.words(0, 2), segment])
        )

    def issued_key(self) -> tuple[str, str]:
        prefix = self.either(*known.KEY_PREFIXES)
        if prefix.isupper():
            value = prefix + self.chars(self.either(_BASE32, _BASE32 + "0189"), 16)
        elif prefix == "eyJ":
            value = ".".join(
                prefix + self.chars(_ALPHANUMERIC + "-_", 20, 60) for _ in range(3)
            )
        else:
            value = prefix + self.chars(_ALPHANUMERIC, 20, 48)
        url = self.parameter(*self.words(1, 1), value)
        line = self.assigned(known.SECRET_WORDS, value)
        return self.either(value, value, value, line, url), value

    def assigned_key(self) -> tuple[str, str]:
        value = self.chars(self.either(_HEX, _HEX, _ALPHANUMERIC, _BASE64), 12, 64)
        line = self.assigned(known.SECRET_WORDS, value)
        url = self.parameter(
            self.either("key", "api_key", "access_token", "secret"), value
        )
        header = self.either("Authorization: {} {}", '"Authorization": "{} {}"')
        header = header.format(self.either("Bearer", "Basic"), value)
        return self.either(line, line, line, line, url, header), value

    def password(self) -> tuple[str, str]:
        passphrase = "".join(self.words(1, 2)).title() + self.chars(
            string.digits + "!#", 2, 5
        )
        value = self.either(passphrase, self.chars(_ALPHANUMERIC + "!#%*", 8, 20))
        return (
            self.either(
                self.login(value), self.assigned(known.SECRET_WORDS[:5], value)
            ),
            value,
        )

    def quoted_password(self) -> tuple[str, str]:
        symbols = self.either(_SEPARATORS, " " + string.punctuation)
        passphrase = self.either(*symbols).join(self.words(1, 3)).title()
        passphrase += self.chars(string.digits, 1, 4) + self.chars(symbols, 1, 2)
        random_chars = self.chars(_ALPHANUMERIC + symbols, 8, self.either(16, 40))
        return self.quoted(
            known.SECRET_WORDS[:5], self.either(passphrase, random_chars, random_chars)
        )

    def private_key(self) -> tuple[str, str]:
        label = self.either("{}", "RSA {}", "EC {}", "OPENSSH {}", "PGP {} BLOCK")
        value = self.block(label.format("PRIVATE KEY"))
        return self.either(value, self.assigned(known.SECRET_WORDS, value)), value

    def webhook(self) -> tuple[str, str]:
        service = self.either("hooks.{}.{}/services", "{}.{}/api/webhooks")
        channel = self.chars(_BASE32, 9, 18)
        token = self.chars(_ALPHANUMERIC, 24, 68)
        value = f"https://{service.format(*self.words(2, 2))}/{channel}/{token}"
        return value, value

    def public_material(self) -> tuple[str, str]:
        label = self.either(
            "CERTIFICATE", "PUBLIC KEY", "PGP SIGNATURE", "PGP PUBLIC KEY BLOCK"
        )
        encoded = self.chars(_BASE64, 27, self.either(64, 400)) + self.either(
            "", "=", "=="
        )
        value = self.either(
            self.block(label),
            self.either(*known.PUBLIC_PREFIXES) + encoded,
            f"data:image/{self.either('png', 'gif', 'jpeg')};base64,{encoded}",
        )
        return (
            self.either(value, self.assigned(["key", *self.words(2, 2)], value)),
            value,
        )

    def link(self) -> tuple[str, str]:
        value = self.chars(
            self.either(_ALPHANUMERIC, _ALPHANUMERIC + "-_", _HEX), 8, 44
        )
        name = self.either("v", "id", "ref", *self.words(2, 2))
        return (
            self.either(f"{self.address()}/{value}", self.parameter(name, value)),
            value,
        )

    def identifier(self) -> tuple[str, str]:
        value = self.either(
            self.chars(_HEX, 8, 64),
            self.chars(_HEX, self.either(32, 40, 64)),
            str(UUID(int=self._random.getrandbits(128))),
            self.chars(string.digits, 6, 20),
        )
        line = self.assigned(known.NON_SECRET_WORDS, value)
        return (
            self.either(value, line, f"{self.either(*known.NON_SECRET_WORDS)} {value}"),
            value,
        )

    def placeholder(self) -> tuple[str, str]:
        secret_word = self.either(*known.SECRET_WORDS)
        sample_word = self.either(*known.SAMPLE_WORDS)
        value = self.either(
            self.name([sample_word, secret_word, *self.words(0, 1)]),
            self.chars(self.either("x", "X", "*", "0"), 6, 32),
            "$" + self.name([*self.words(1, 2), secret_word]).upper(),
            ".".join([*self.words(1, 2), self.name([*self.words(0, 1), secret_word])]),
            self.either(*known.KEY_PREFIXES) + self.either("x", "X") * 16,
            self.name(self.words(1, 2)),
        )
        line = self.assigned(known.SECRET_WORDS, value)
        return self.either(line, line, line, self.login(value)), value

    def quoted_text(self) -> tuple[str, str]:
        secret_word = self.either(*known.SECRET_WORDS)
        sample_word = self.either(*known.SAMPLE_WORDS)
        variable = self.name([*self.words(1, 1), secret_word])
        value = self.either(
            self.either(" ", " ", ", ", " & ").join(self.words(2, 9)).capitalize(),
            self.either("${{{}}}", "{{{{ {} }}}}", "%({})s", "$({})").format(variable),
            self.either("<{} {}>", "[{} {}]").format(sample_word, secret_word),
            self.either(" ", ", ", ": ", " - ").join(
                self.chars(string.ascii_lowercase, 4, 60)
            ),
            self.either(" + {}({}) + ", ", {}, {}, ", "); {}.{}(").format(
                *self.words(2, 2)
            ),
        )
        return self.quoted([secret_word, *self.words(1, 1)], value)

    def long_word(self) -> tuple[str, str]:
        prefixes = [word[: self.either(2, 3, 4)] for word in self.words(5, 9)]
        compound = "".join(self.either(prefixes, self.words(3, 4)))
        value = self.either(
            compound.upper(),
            compound.upper(),
            compound[:2].upper() + compound[2:],
            self.name(self.words(3, 5)) + self.chars(string.digits, 0, 2),
            "/".join(self.words(3, 5)),
        )
        return value, value

    def setting(self) -> tuple[str, str]:
        numbers = [self.chars(string.digits, 1, 4) for _ in range(4)]
        value = self.either(
            self.name(self.words(1, 3)),
            self.either(".", "-", ":").join(numbers),
            "{}@{}.{}".format(*self.words(3, 3)),
            self.chars(_ALPHANUMERIC, 6, 12),
        )
        return self.assigned(self.words(1, 1), value), value


def _generate_examples(
    dictionary: Sequence[str], count: int, seed: int
) -> Iterator[dict]:
    generator = _ExampleGenerator(dictionary, seed)
    positive_fns = [
        generator.issued_key,
        generator.assigned_key,
        generator.password,
    ] * 4
    positive_fns += [
        generator.private_key,
        generator.webhook,
        *[generator.quoted_password] * 3,
    ]
    negative_fns = [
        generator.identifier,
        generator.placeholder,
        generator.long_word,
        generator.setting,
    ]
    negative_fns += [generator.public_material, generator.link, generator.quoted_text]
    for i in range(count):
        is_secret = i % 2 == 0
        line, value = generator.either(*(positive_fns if is_secret else negative_fns))()
        path = generator.path(known.CONFIG_PATHS if is_secret else known.SAMPLE_PATHS)
        text = generator.either(" ", "\n").join(
            [*generator.words(0, 4), line, *generator.words(0, 4)]
        )
        findings = [finding for *_, finding in known.find_candidates(text, path)]
        if is_secret and any(finding.value == value for finding in findings):
            # Drop partial matches: they may be ordinary words and must not be labelled as secrets.
            findings = [f for f in findings if f.value == value or f.value not in value]
        for finding in findings:
            yield finding._asdict() | {
                "is_secret": is_secret and finding.value in value
            }


def generate_starter_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Return labelled candidates from `count` synthetic lines, half of which contain a secret."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(_generate_examples(dictionary, count, seed)))
    )
