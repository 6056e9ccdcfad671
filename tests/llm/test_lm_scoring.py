import math
import zlib
from collections import Counter
from functools import cache
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from plybank.llm.corpus import tokenizer_file
from plybank.llm.lattice import Lattice, PieceTrie
from plybank.llm.lm_scoring import SubwordModel, score_documents
from plybank.llm.queries import PIECE_MODEL, document_likelihoods
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import values


@pytest.fixture(scope="module")
def model():
    return SubwordModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def plain_score(model):
    """Return a reference scorer for a text's log10 probability under the untrained model.

    Uses a scalar implementation of the forward algorithm.
    """
    log_weights = dict(zip(model.pieces, model.log_weights))
    max_piece_len = max(map(len, log_weights))

    @cache
    def score_word(word):
        forward = [0.0]
        for end in range(1, len(word) + 1):
            starts = [
                i
                for i in range(max(end - max_piece_len, 0), end)
                if word[i:end] in log_weights
            ]
            path_scores = [forward[i] + log_weights[word[i:end]] for i in starts]
            forward.append(np.logaddexp.reduce(path_scores))
        return forward[-1] / math.log(10)

    def score_text(text):
        encoded_words = (f" {word}".encode() for word in split_words(text, lower=True))
        return sum(map(score_word, [*encoded_words, b"\xff"]))

    return score_text


def test_lattice_sums_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"bbb"]
    weights = np.array([0.3, 0.2, 0.2, 0.1, 0.15, 0.05])
    words = [b"ababa", b"b", b"abbbbaab"]

    def iter_segmentations(word):
        if not word:
            yield []
        for piece_id, piece in enumerate(pieces):
            if word.startswith(piece):
                yield from (
                    [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
                )

    marginals = [
        sum(weights[ids].prod() for ids in iter_segmentations(word)) for word in words
    ]
    expected_counts = sum(
        count * weights[ids].prod() / marginal * np.bincount(ids, minlength=len(pieces))
        for word, count, marginal in zip(words, [2, 1, 5], marginals)
        for ids in iter_segmentations(word)
    )
    lattice = Lattice(pa.array(words), PieceTrie(pieces))
    assert lattice.log_marginals(np.log(weights)) == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(
        np.log(weights), np.array([2, 1, 5])
    ) == pytest.approx(expected_counts)


def test_score_of_long_text_without_spaces_matches_reference(model, plain_score):
    word = "梦里花落知多少,the" * 2_000
    log_marginals = Lattice(
        pa.array([f" {word}".encode(), b"\xff"]), model.trie
    ).log_marginals
    assert log_marginals(model.log_weights).sum() / math.log(10) == pytest.approx(
        plain_score(word)
    )


@pytest.mark.parametrize("common_words", [0, 3, 500_000])
def test_scores_match_reference_for_any_broadcast_size(
    spark, model, plain_score, common_words
):
    rows = make_edge_case_rows()
    doc_tokens = [[*split_words(text, lower=True), None] for _, text in rows]
    held_out = [doc_id is not None and doc_id % 2 == 1 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            plain_score(text),
        )
        for (doc_id, text), tokens, is_held_out in zip(rows, doc_tokens, held_out)
    ]

    docs = with_clashing_columns(
        documents(spark, rows), "score", "word", "row", "held_out"
    )
    result = score_documents(docs, model, col("doc_id") % 2 == 1, 0, common_words)
    assert values(result.drop("token_score")) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_falls_back_to_vocabulary_scores_without_training_rows(
    spark, model, plain_score
):
    assert np.exp(model.log_weights).sum() == pytest.approx(1)
    (row,) = score_documents(
        documents(spark, ["some words"]), model, lit(True), 1
    ).collect()
    assert (row.n_known, row.train_tokens) == (0, 0)
    assert (row.base_score, row.score) == pytest.approx((0, plain_score("some words")))
    assert score_documents(documents(spark, []), model, lit(False), 1).collect() == []


def test_training_improves_held_out_likelihood(spark, sample_data, plain_score):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_data, size="sf0.001")
    }
    result = document_likelihoods(spark, str(sample_data / "sf0.001")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in result
    )
    score_ratios = [
        row.score / plain_score(texts[row.doc_id]) for row in result if row.held_out
    ]
    assert len(result) == len(texts) and mean(score_ratios) < 0.8
