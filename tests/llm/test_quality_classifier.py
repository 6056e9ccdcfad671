import zlib
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from plybank.llm.quality_classifier import (
    FactorisationMachine,
    SparseRows,
    classify_quality,
    train_quality_classifier,
)
from plybank.llm.queries import quality_scores
from plybank.llm.training import bounded_sample
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(4)
    model = FactorisationMachine(
        (), np.array([0.1]), rng.normal(size=9), rng.normal(size=(9, 3))
    )
    features = np.array([1, 4, 5, 8])
    weights = np.array([0.5, 1.0, 0.2, 0.7])
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(zip(features, weights), 2)
    )
    logits = np.array([0.1, 0.1 + model.weights[features] @ weights + pairwise_sum])
    actual = model.probabilities(SparseRows(features, weights, np.array([0, 0, 4])))
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_nonlinear_feature_interaction(spark):
    rows = [(0, "aaa", "x"), (1, "aaa", "y"), (2, "bbb", "y"), (3, "bbb", "x")]
    docs = documents(spark, rows)
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(4)])
    model = train_quality_classifier(docs, labels, metadata=["lang"], steps=200)
    assert values(classify_quality(docs, model), "doc_id", "predicted") == values(
        labels
    )


def test_predicts_labels_of_held_out_documents(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_data, "labels")
    }
    predictions = quality_scores(spark, str(sample_data / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    for label in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out) > 0.9


def test_trains_on_and_scores_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows), "score", "label", "metadata")
    label_rows = [(doc_id, index % 2) for index, (doc_id, _) in enumerate(rows)]
    labels = make_df(
        spark, LABELS_SCHEMA, [*label_rows, (1000, None), (1001, 7), (5, 1)]
    )
    model = train_quality_classifier(docs, labels, steps=20)
    scores = values(classify_quality(docs, model, keep=docs.columns), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    null_text_row, empty_text_row = scores[:2]
    assert null_text_row[1] == empty_text_row[1]


def test_score_is_one_half_without_training_labels(spark):
    model = train_quality_classifier(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), metadata=[]
    )
    assert values(classify_quality(documents(spark, [None]), model)) == [(0, 0.5, 0)]
    assert classify_quality(documents(spark, []), model).collect() == []


def test_balanced_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    df = spark.range(5_000).selectExpr("id", "if(id < 30, 'rare', 'common') AS label")
    sample = values(bounded_sample(df, 200, balanced=True))
    assert 100 < len(sample) <= 200 and sample[:30] == [(n, "rare") for n in range(30)]
    assert values(bounded_sample(df.repartition(3), 200, balanced=True)) == sample
