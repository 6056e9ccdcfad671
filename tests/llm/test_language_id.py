import zlib
from statistics import mean

import numpy as np
import pytest

from plybank.llm.language_id import ByteNetwork, identify_languages, train_language_id
from plybank.llm.queries import document_languages
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def network(spark):
    # Two synthetic languages, plus rows that are unusable for training.
    rows = [(1, "ala kala lama " * 9, "aa"), (2, "öz üzö züz " * 9, "zz")]
    rows += [(3, "ala kala", None), (4, None, "xx"), (None, "123", "yy")]
    return train_language_id(documents(spark, rows), steps=60)


def test_predicts_language_of_held_out_documents(spark, sample_data):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_data)}
    predictions = document_languages(spark, str(sample_data / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert len(predictions) == len(labels)
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.97
    )


def test_prediction_uses_full_text_not_just_prefix(spark, network):
    text = "ala kala lama " * 2_000 + "öz üzö züz " * 6_000
    (row,) = identify_languages(documents(spark, [text]), network).collect()
    assert network.languages == ["aa", "zz"]
    assert row.lang_pred == "zz" and 0.6 < row.score < 0.9


def test_only_texts_without_letters_are_undetermined(spark, network):
    rows = [*make_edge_case_rows(), (1, "12 + 3 \U0001f600")]
    docs = with_clashing_columns(documents(spark, rows), "score", "has_letter")
    predictions = identify_languages(docs, network, keep=docs.columns).collect()
    assert len(predictions) == len(rows) and {
        row["odd.name"] for row in predictions
    } == {"clash"}
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred != "und") == has_letter == (0.5 <= row.score <= 1)


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_id(documents(spark, []))
    assert values(identify_languages(documents(spark, ["word"]), untrained)) == [
        (0, "und", 0)
    ]
    assert identify_languages(documents(spark, []), untrained).collect() == []


def test_handles_batch_without_letters(spark, network):
    assert values(identify_languages(documents(spark, [None]), network)) == [
        (0, "und", 0)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    filters = [rng.normal(size=(width, 256, 3)) for width in (1, 3)]
    network = ByteNetwork(
        ["a", "b"], filters, rng.normal(size=(6, 2)) / 3, rng.normal(size=2)
    )
    windows = rng.integers(256, size=(5, 64), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    parameters = [*filters, network.weights, network.bias]
    for parameter, gradient in zip(parameters, network.gradients(windows, labels)):
        delta = rng.normal(size=parameter.shape) * 1e-3
        parameter += delta
        loss_plus = compute_loss()
        parameter -= 2 * delta
        assert loss_plus - compute_loss() == pytest.approx(
            2 * (gradient * delta).sum(), abs=2e-5
        )
        parameter += delta
