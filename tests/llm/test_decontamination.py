"""Tests for benchmark decontamination, using synthetic questions and documents."""

import re
from unittest.mock import patch

from plybank.llm import decontamination
from plybank.llm.corpus import TABLE_SCHEMAS
from plybank.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from plybank.llm.queries import benchmark_leaks
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, values

TEMPLATE = (
    "{} walks {} {} to school while {} cycles twice as far. If {} then walks home and {} does not,"
    " how much further has {} gone than {} by the evening?"
)
QUESTION = TEMPLATE.format("Tom", "3", "km", "Ann", "Tom", "Ann", "Tom", "Ann")
SHORT_QUESTION = "Which planet has the tallest volcano?"


def make_benchmark_df(spark, rows):
    return make_df(spark, TABLE_SCHEMAS["benchmark"], rows)


def test_flags_copies_and_rewrites_but_not_inconsistent_substitutions(spark):
    texts = [
        f"{LONG_TEXT} {QUESTION} {prose(1)}",
        QUESTION.upper().replace(" ", "\n").replace(",", " ;"),
        TEMPLATE.format("Zoë", "12.5", "miles", "Raj", "Zoë", "Raj", "Zoë", "Raj"),
        TEMPLATE.format("Zoë", "twelve", "miles", "Raj", "Ida", "Max", "Eve", "Lou"),
        f"Quiz: {SHORT_QUESTION.lower()} Mars.",
        " ".join(QUESTION.split()[:10]),
        "Tom Ann Raj Ida 1 2 3 4 5 6 7 8 9 km km km",
    ]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (9, QUESTION),
        (8, SHORT_QUESTION),
        (1, None),
        (2, "km"),
    ]
    items.append((3, "Eve Max Lou Zoë 9 8 7 6 5 4 3 2 1 kg kg kg"))
    result = flag_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert values(
        result, "doc_id", "n_items", "item_id", "coverage", "reparameterised"
    ) == [
        (0, 2, 7, 1.0, False),
        (1, 2, 7, 1.0, False),
        (2, 2, 7, 1.0, True),
        (3, 0, None, None, None),
        (4, 1, 8, 1.0, False),
        (5, 0, None, None, None),
        (6, 0, None, None, None),
    ]


def test_multi_word_value_fills_one_slot(spark):
    template = "{} gave {} of the apples to {} and kept {} of them, so how many did {} start with?"
    single_word = template.format("Tom", "3", "Ann", "8", "Tom")
    multi_word = template.format(
        "Mary Jane", "twenty-five", "Li Wei", "one hundred", "Mary Jane"
    )
    inconsistent = template.format(
        "Mary Jane", "twenty-five", "Mary Jane", "twenty-five", "Li Wei"
    )
    docs = documents(
        spark,
        [
            f"Question: {single_word}",
            f"Question: {multi_word} Answer: 125",
            inconsistent,
        ],
    )
    leaks = find_leaks(
        docs, make_benchmark_df(spark, [(1, single_word), (2, multi_word)])
    )
    leaks = leaks.selectExpr("int(split(row_key, ':')[0]) AS doc_id", "*")
    assert values(leaks, "doc_id", "item_id", "coverage", "reparameterised") == [
        (0, 1, 1.0, False),
        (0, 2, 1.0, True),
        (1, 1, 1.0, True),
        (1, 2, 1.0, False),
    ]


def test_coverage_counts_all_tokens_of_value_heavy_questions(spark):
    race_template = "{} runs {} km in {} minutes. {} runs {} km in {} minutes."
    mean_template = "What is the mean of {}?"
    items = [
        (1, race_template.format("Tom", 5, 20, "Ann", 3, 15) + " Who is faster?"),
        (2, "Convert 5 km 300 m to miles and 2 kg to pounds."),
        (3, mean_template.format(list(range(15)))),
        (4, f"Which is the least of {list(range(14))} and 14?"),
    ]
    texts = [
        race_template.format("Raj", 7, 30, "Eve", 4, 25) + " Who is faster?",
        race_template.format("Raj", 7, 30, "Eve", 4, 25),
        race_template.format("Raj", 7, 7, "Raj", 7, 7) + " Who is faster?",
        "Convert 8 ft 4 inches to cm and 9 lbs to grams.",
        mean_template.format(list(range(50, 65))),
        f"pages {list(range(50, 64))} and 64",
    ]
    result = flag_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert values(
        result, "doc_id", "item_id", "matched_tokens", "coverage", "reparameterised"
    ) == [
        (0, 1, 17, 1.0, True),
        (1, 1, 14, 14 / 17, True),
        (2, None, None, None, None),
        (3, 2, 12, 1.0, True),
        (4, 3, 20, 1.0, True),
        (5, None, None, None, None),
    ]


def test_duplicate_items_are_matched_once_and_all_counted(spark):
    items = make_benchmark_df(spark, [(item_id, QUESTION) for item_id in range(5, 505)])
    leaks = find_leaks(documents(spark, [QUESTION] * 3), items)
    assert values(leaks, "item_id", "n_items") == [(5, 500)] * 3


def test_passage_shared_by_many_items_and_documents_is_aligned_once(spark):
    instruction = prose("instruction", 20)
    items = [(item_id, f"{instruction} {prose(item_id)}") for item_id in range(40)]
    texts = [
        f"{prose('before', length)} {instruction} {prose('after')}"
        for length in range(200)
    ]
    docs = documents(spark, [*texts, items[7][1], prose("clean")])
    align = decontamination._best_alignments
    with patch.object(decontamination, "_best_alignments", wraps=align) as align_spy:
        result = flag_contamination(docs, make_benchmark_df(spark, items))
    assert values(result, "doc_id", "n_items", "item_id", "matched_tokens") == [
        *((doc_id, 40, 0, 20) for doc_id in range(200)),
        (200, 40, 7, 80),
        (201, 0, None, None),
    ]
    assert align_spy.call_args.args[0].select("excerpt").distinct().count() == 2


def test_same_windows_with_different_gaps_are_distinct_excerpts(spark):
    head, tail = prose("head", 9), prose("tail", 9)
    item = f"{head} original {tail}"
    gaps = ["changed", "far too long", prose("unrelated", 40)]
    docs = documents(spark, [f"{head} {gap} {tail}" for gap in gaps])
    result = flag_contamination(docs.union(docs), make_benchmark_df(spark, [(1, item)]))
    assert values(result, "doc_id", "matched_tokens") == [
        *[(0, 18)] * 2,
        *[(1, 18)] * 2,
        *[(2, None)] * 2,
    ]


def test_alignment_tolerates_word_insertions_and_deletions(spark):
    head, tail = prose("head", 10), prose("tail", 10)
    parts = [prose(seed, 8) for seed in range(4)]
    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?"
    )
    items = [
        f"{head} {tail}",
        " ".join(parts),
        race_template.format("Tom", 5, 20, "Ann", 3, 15),
    ]
    texts = [
        f"{head} inserted {tail}",
        f"{head} {tail.split(maxsplit=1)[1]}",
        " with five more words here ".join(parts),
        race_template.format("Raj", 7, 30, "Eve also", 4, 25),
        race_template.format("Raj", 7, 7, "Raj also", 7, 7),
        f"{tail} {head}",
        f"{head} {head}",
    ]
    result = flag_contamination(
        documents(spark, texts), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert values(result, "doc_id", "item_id", "matched_tokens", "reparameterised") == [
        (0, 0, 20, False),
        (1, 0, 19, False),
        (2, 1, 32, False),
        (3, 2, 17, True),
        *((doc_id, None, None, None) for doc_id in (4, 5, 6)),
    ]


def test_texts_without_tokens_do_not_match(spark):
    rows = list(enumerate([None, "", "?!"]))
    assert find_leaks(documents(spark, rows), make_benchmark_df(spark, rows)).isEmpty()


def test_matches_do_not_cross_document_boundaries(spark):
    halves = ["which planet has", "the tallest volcano"]
    docs = documents(spark, halves).coalesce(1)
    assert (
        drop_contaminated(docs, make_benchmark_df(spark, [(1, SHORT_QUESTION)])).count()
        == 2
    )


def test_drops_only_contaminated_rows_with_edge_cases_and_duplicate_ids(spark):
    rows = [*make_edge_case_rows(), (1, prose(1)), (1, QUESTION), (None, QUESTION)]
    docs = with_clashing_columns(documents(spark, rows), "row_key", "item_id", "hash")
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, [(None, QUESTION)]))
    assert clean_docs.columns == docs.columns
    assert clean_docs.count() == len(rows) - 2 and QUESTION not in values(
        clean_docs, "text"
    )


def test_handles_empty_tables(spark):
    result = flag_contamination(
        documents(spark, [QUESTION]), make_benchmark_df(spark, [])
    )
    assert values(result, "contaminated") == [False]
    assert flag_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()


def test_sample_flags_match_substring_search(spark, sample_data):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalise_text(row) for row in read_sample_rows(sample_data, "benchmark")]
    texts = {
        row["doc_id"]: normalise_text(row) for row in read_sample_rows(sample_data)
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = benchmark_leaks(spark, str(sample_data / "sf0.01"))
    assert dict(values(result, "doc_id", "contaminated")) == expected and any(
        expected.values()
    )
