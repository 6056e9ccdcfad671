import random
from fractions import Fraction

import pytest

from plybank.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from plybank.llm.queries import near_duplicate_groups
from plybank.llm.statements import load_sql
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support import values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def compare_all_pairs(rows, width, threshold):
    def get_shingles(text):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    min_jaccard = Fraction(str(threshold))
    neighbours = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_jaccard * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        component = [i]
        for j in component:
            component += neighbours[j] - set(component)
        component_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        result.append((doc_id, len(shingle_sets[i]), component_id, len(neighbours[i])))
    return sort_rows(result)


def make_near_duplicates():
    """Generate texts by successive random edits, so many pairs are near the Jaccard threshold."""
    rng, texts = random.Random(1), []
    for seed in range(4):
        versions = [prose(seed, 40 + 20 * seed).split()]
        for _ in range(35):
            words = list(rng.choice(versions))
            position = rng.randrange(len(words))
            inserted = rng.choices("xyz", k=rng.randrange(3))
            words[position : position + rng.randrange(3)] = inserted
            versions.append(words)
        texts += [
            "all rights reserved here today " + " ".join(words) for words in versions
        ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (5, texts[70])]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(4, 0.85, 4), (5, 0.8, 256)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, block_rows
):
    rows = make_near_duplicates() + make_edge_case_rows()
    docs = with_clashing_columns(
        documents(spark, rows), "row_key", "n_shingles", "node"
    )
    result = cluster_near_duplicates(docs, width, threshold, block_rows)
    assert values(result, *RESULT_COLUMNS) == compare_all_pairs(rows, width, threshold)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(start, stop, *extra_words):
        return " ".join([*map(str, range(start, stop)), *extra_words])

    at_threshold = [
        make_text(0, 17),
        make_text(0, 20),
        make_text(0, 23),
        make_text(0, 28),
    ]
    # Two unique words each put the first pair below the threshold, but both match the third text.
    transitive = [
        make_text(100, 117, "a", "b"),
        make_text(100, 117, "c", "d"),
        make_text(100, 117),
    ]
    unmatched = [make_text(200, 217, "e", "f"), make_text(200, 217, "g", "h")]
    result = cluster_near_duplicates(
        documents(spark, at_threshold + transitive + unmatched), 1, 0.85
    )
    assert [row[2:] for row in values(result, *RESULT_COLUMNS)] == [
        *[(0, 1), (0, 2), (0, 1), (3, 0)],
        *[(4, 1), (4, 1), (4, 2)],
        *[(7, 0), (8, 0)],
    ]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, text.upper()),
        (5, f"{text} more"),
        (5, prose(2)),
        (6, None),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (7, None)]), "row", "row_key")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == [
        (3, text),
        (5, prose(2)),
        (6, None),
        (7, None),
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)


def test_sample_clusters_match_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = run_sql(data_dir, load_sql("near_duplicate_groups"))
    assert values(near_duplicate_groups(spark, data_dir)) == expected
