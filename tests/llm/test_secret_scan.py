"""Secret scanning tests. All credentials are synthetic random strings and grant no access."""

import random
import re
import string

import numpy as np
import pytest

from plybank.llm.corpus import tokenizer_file
from plybank.llm.forest import RandomForest
from plybank.llm.queries import (
    WORD_TOKENIZER,
    secret_findings,
    train_starter_classifier,
)
from plybank.llm.secret_candidates import Finding, load_dictionary_words
from plybank.llm.secret_examples import generate_starter_findings
from plybank.llm.secret_scan import (
    redact_secrets,
    scan_secrets,
    train_secret_classifier,
)
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, values

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def make_random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_TOKEN = make_random_string(40, "0123456789abcdef")


@pytest.fixture(scope="module")
def classifier(spark):
    return train_starter_classifier(spark)


def test_redacts_secrets_but_not_similar_benign_strings(spark, classifier):
    key_block = f"-----BEGIN EC PRIVATE KEY-----\n{make_random_string(64)}\nAb==\n-----END EC PRIVATE KEY-----"
    secrets = {
        "déjà vu {} here": "AKIA" + make_random_string(16, string.ascii_uppercase),
        'token = "{}"': HEX_TOKEN,
        "DB_PASSWORD={}\nnext line": make_random_string(14),
        "postgres://app:{}@db.example/shop": make_random_string(12),
        "https://api.example/v1?api_key={}&page=2": make_random_string(32),
        "before\n{}\nafter": key_block,
        LONG_TEXT + " {}": "ghp_" + make_random_string(36),
    }
    benign_texts = [
        f"fixed in commit {HEX_TOKEN} yesterday",
        "api_key = your_key_here",
        "password: xxxxxxxxxxxx",
        "id: 123e4567-e89b-12d3-a456-426614174000",
        "INTERNATIONALISATION of AbstractSingletonProxyFactory in src/main/resources/static",
        "card 4012888888881881",
    ]
    texts = [template.format(secret) for template, secret in secrets.items()]
    actual = sorted(
        redact_secrets(documents(spark, texts + benign_texts), classifier).collect()
    )
    assert [row.text for row in actual] == [
        template.format("[SECRET]") for template in secrets
    ] + benign_texts
    assert (actual[0].n_chars, actual[-1].n_chars) == (len(actual[0].text), None)

    ((span,),) = values(
        scan_secrets(documents(spark, texts[:1]), classifier), "secrets"
    )
    assert (span.start, span.end, span.kind) == (8, 28, "token")


def block(label, line_break="\n"):
    lines = [
        f"-----BEGIN {label}-----",
        make_random_string(64),
        make_random_string(9),
        f"-----END {label}-----",
    ]
    return line_break.join(lines)


def test_redacts_exact_spans_in_urls_markup_and_string_literals(spark, classifier):
    secrets = {
        "see: https://api.example/v1?api_key={}&page=2": HEX_TOKEN,
        "DATABASE_URL=postgres://app:{}@db.example/shop": make_random_string(12),
        "redis://:{}@cache.example:6379": make_random_string(13),
        "//registry.example/:_authToken={}": make_random_string(36),
        "<password>{}</password>": make_random_string(14),
        "'password' => '{}',": make_random_string(10),
        "SERVICE_SECRET_ACCESS_KEY={}": "+" + make_random_string(11),
        '"private_key": "{}\\n"': block("PRIVATE KEY", "\\n"),
        "mine is\n{}\nbye": block("PGP PRIVATE KEY BLOCK").replace(
            "\n", "\nComment: a b\n\n", 1
        ),
    }
    docs = documents(
        spark, [template.format(secret) for template, secret in secrets.items()]
    )
    actual = values(redact_secrets(docs, classifier), "doc_id", "text")
    assert actual == list(
        enumerate(template.format("[SECRET]") for template in secrets)
    )


def test_redacts_quoted_value_up_to_closing_quote(spark, classifier):
    # These passwords are synthetic test data.
    secrets = [
        ('password = "{}"', "Xk9&pQ2z;Lm4w"),
        ('password = "{}"', "Zq81xT7b&9fLm2pW"),
        ("pwd='{}', user='someone'", 'a7(Q)x"[9]{Lm},<Z>'),
        ('{{"password": "{}", "port": 5432}}', r"Rt5\"uV8 &k2Lp"),
        ("secret: `{}`", "/Hq7 wB3;zN9"),
        ("PASSWORD = '{}';", "Jm4''x&T9qLw"),
        ('password = """{}"""', 'Vb6"k;P2 mQz'),
        ('note = "we log in with {} for now"', "ghp_" + make_random_string(36)),
        ('dsn = "Server=db;Password={};Pooling=true"', make_random_string(14)),
        ('"Authorization": "Bearer {}"', make_random_string(32)),
        ('password = "{}\nand a stray " later', make_random_string(15)),
    ]
    benign_texts = [
        'title = "Salt & pepper (a short history)"',
        'password = "${DB_PASSWORD}"',
        'password: "<your password here>"',
        '"password": "Please enter your password"',
        'print("password: " + hidden(value) + "!")',
    ]
    docs = documents(
        spark, [template.format(secret) for template, secret in secrets] + benign_texts
    )
    expected = [template.format("[SECRET]") for template, _ in secrets] + benign_texts
    assert values(redact_secrets(docs, classifier), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_public_data_and_links_are_candidates_but_not_secrets(spark, classifier):
    benign_texts = [
        block("CERTIFICATE"),
        block("PUBLIC KEY"),
        f"ssh-rsa AAAAB3NzaC1yc2E{make_random_string(300)} me@host",
        f'<img src="data:image/png;base64,{make_random_string(402)}==">',
        f'"integrity": "sha512-{make_random_string(86)}=="',
        f"https://docs.example/document/d/{make_random_string(44)}/edit",
        f"https://video.example/watch?v={make_random_string(11)}",
        "<title>Introduction</title>",
    ]
    result_df = scan_secrets(documents(spark, benign_texts), classifier).filter(
        "n_candidates > 0"
    )
    assert values(result_df, "doc_id", "n_secrets") == [
        (doc_id, 0) for doc_id in range(len(benign_texts))
    ]


def test_classifier_is_accurate_on_unseen_findings(spark, classifier):
    dictionary = load_dictionary_words(tokenizer_file(WORD_TOKENIZER))
    unseen = generate_starter_findings(
        spark, dictionary, count=1_000, seed=99
    ).collect()
    scores = classifier.probabilities([Finding(*row[:-1]) for row in unseen])
    assert ((scores >= 0.5) == [row.is_secret for row in unseen]).mean() > 0.97


def test_classifier_learns_to_ignore_path_from_custom_labels(spark):
    rows = [
        (path, "key=", HEX_TOKEN, None, path == "deploy/.env")
        for path in ["deploy/.env", "test/a"]
    ]
    custom_model = train_secret_classifier(
        make_df(spark, FINDINGS_SCHEMA, [*rows * 20, (None,) * 5]), ["word"]
    )
    docs = documents(
        spark, [(n, f"key={HEX_TOKEN}", None, row[0]) for n, row in enumerate(rows)]
    )
    assert values(
        scan_secrets(docs, custom_model, "source"), "doc_id", "n_secrets"
    ) == [(0, 1), (1, 0)]
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_classifier(make_df(spark, FINDINGS_SCHEMA, []), ["word"])


def test_edge_case_rows_pass_through_unchanged(spark, classifier):
    rows = [
        *make_edge_case_rows(),
        (1, "a:" * 20_000),
        (2, "://" * 20_000),
        (3, "=" * 20_000),
    ]
    rows += [
        (4, ">abcdef" * 20_000),
        (5, "-----BEGIN CERTIFICATE-----" + "\na: b" * 20_000),
    ]
    docs = with_clashing_columns(documents(spark, rows), "path", "redacted", "rest")
    redacted = redact_secrets(docs, classifier, "source")
    assert redacted.columns == docs.columns and redacted.collect() == docs.collect()
    assert scan_secrets(documents(spark, []), classifier).collect() == []


def test_random_forest_learns_two_feature_interaction():
    features = np.random.default_rng(5).uniform(-1, 1, (1_500, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    forest = RandomForest.fit(features[:1_000], labels[:1_000], trees=20)
    assert (
        (forest.probabilities(features[1_000:]) > 0.5) == labels[1_000:]
    ).mean() > 0.9


def test_detects_sample_credentials_without_false_positives(spark, sample_data):
    secret_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|password=\w+|token = "\w+"', re.IGNORECASE
    )
    rows = read_sample_rows(sample_data, size="sf0.1")
    expected = {row["doc_id"]: len(secret_pattern.findall(row["text"])) for row in rows}
    result_df = secret_findings(spark, str(sample_data / "sf0.1"))
    assert dict(values(result_df, "doc_id", "n_secrets")) == expected and any(
        expected.values()
    )
