import random
import re
from collections import Counter
from statistics import mean

from plybank.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality
from plybank.llm.queries import quality_verdicts
from plybank.llm.statements import load_sql
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support import values

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "#\r\n"], [9, 2, 1], k=n)) for n in range(60)
    ]
    rows = [*enumerate([*repetitive_texts, "a " * 8, "a " * 9]), *make_edge_case_rows()]
    docs = with_clashing_columns(documents(spark, rows), "n_words", "kept")
    result_df = evaluate_quality(docs, keep=docs.columns)
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    assert values(result_df, "doc_id", *COUNT_COLUMNS) == sort_rows(expected)


def test_each_rule_flags_only_its_own_violation(spark):
    text = prose(1)
    lines = text.split("\n")
    cases = {
        text: [],
        prose(1, 20): [],
        prose(1, 19): ["too_short"],
        None: ["too_short"],
        f"{text} {text}": ["repeated_passages"],
        text.replace("e", "e" * 60): ["word_length"],
        text.replace(" of ", " of ## "): ["symbols"],
        text.replace(" the ", " the !!!!!! "): ["exclamations"],
        text.upper(): ["capitals"],
        re.sub(r"\b(the|of|and)\b", "", text): ["stop_words"],
        " ".join(word for word in text.split() for _ in range(3)): ["stuttering"],
        text + "\nmenu" * 8: ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... " for line in lines): ["cut_off_lines"],
    }
    docs = documents(spark, cases)
    assert (
        dict(values(evaluate_quality(docs, keep=["text"]), "text", "broken_rules"))
        == cases
    )
    assert values(drop_low_quality(docs), "doc_id") == [0, 1]


def test_stutter_count_includes_only_consecutive_repeats(spark):
    docs = documents(spark, ["a b a", "a a\na b b", "a A", "a", "", None])
    actual = values(evaluate_quality(docs), "doc_id", "n_stutter_words")
    assert actual == list(enumerate([0, 3, 0, 0, 0, 0]))


def test_thresholds_are_inclusive_and_zero_denominator_passes(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.3)]
    docs = documents(spark, ["# " * 3 + "a " * 7, "# " * 4 + "a " * 9, ""])
    assert values(drop_low_quality(docs, rules), "doc_id") == [0, 2]
    assert drop_low_quality(docs, []).count() == 3
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_verdicts_match_reference_sql_and_labels(spark, sample_data, capsys):
    data_dir = str(sample_data / "sf0.01")
    verdicts = quality_verdicts(spark, data_dir)
    actual = values(verdicts, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert [row[:-1] for row in actual] == run_sql(
        data_dir, load_sql("basic_quality_counts")
    )
    kept_by_id = {row[0]: row[-1] for row in actual}
    labels = read_sample_rows(sample_data, "labels")
    assert (
        mean(kept_by_id[label["doc_id"]] == label["quality"] for label in labels) > 0.95
    )

    verdicts.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
