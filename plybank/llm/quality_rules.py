"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from plybank.llm.corpus import named, passthrough_columns, sanitised_text

_WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from or have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los se del las por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A threshold check on the metric `count`, or on the ratio `count / per` if `per` is set.

    Bounds are inclusive. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return a boolean column that is true where the `counts` struct violates this rule."""
        value = counts[self.count]
        if self.per:
            value = try_divide(value, counts[self.per])
        out_of_range = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(out_of_range, lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=14),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", at_most=0.3),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("stuttering", "n_stutter_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)
OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_stutter_words",
    "n_capitals",
    "n_exclamations",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "broken_rules",
    "kept",
)

_WORD = r"[^\x20\x09-\x0D]+"


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: frozenset[str] = STOP_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's counts, `broken_rules` names and `kept` flag (see `OUTPUT_COLUMNS`).

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts duplicates
    of an earlier line, `n_stutter_words` counts words equal to the previous word, and
    `n_repeat_words` counts words covered by an 8-gram that occurs more than once in the text.

    Null or blank text has all-zero counts, so the default rules reject it as too short. Rows are
    evaluated independently, in O(n log n) time for n words, without a shuffle or a Python worker.
    """
    result_columns = inline(array(_evaluate_rules(sanitised_text(), rules, stop_words)))
    return docs.select(
        *map(named, passthrough_columns(keep, OUTPUT_COLUMNS)), result_columns
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: frozenset[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` flags as `kept`, unchanged."""
    return docs.filter(_evaluate_rules(sanitised_text(), rules, stop_words)["kept"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: frozenset[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        checks = [when(rule.is_broken(counts), rule.name) for rule in rules]
        violations = array_compact(array(*checks).cast("array<string>"))
        return struct(
            *(counts[name].alias(name) for name in OUTPUT_COLUMNS[:-2]),
            violations.alias("broken_rules"),
            (size(violations) == 0).alias("kept"),
        )

    def compute_counts(doc_text: Column) -> Column:
        words = regexp_extract_all(doc_text, lit(_WORD), 0)
        lines = F.filter(split(doc_text, "\n"), lambda line: line.rlike(_WORD))
        parsed_doc = struct(words.alias("words"), lines.alias("lines"))
        return _let(
            parsed_doc,
            lambda doc: _quality_counts(
                doc_text, doc["words"], doc["lines"], stop_words
            ),
        )

    return _let(_let(text, compute_counts), apply_rules)


def _quality_counts(
    text: Column, words: Column, lines: Column, stop_words: frozenset[str]
) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    # Enumerating the case variants is far cheaper than lowercasing every word in the text.
    case_variants = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > _WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(case_variants))),
        "n_stutter_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": regexp_count(text, lit("!")),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each 8-word window by combining adjacent 1-, 2- and then 4-grams."""

    def hash_ngram_pairs(ngrams: Column, length: int) -> Column:
        n_pairs = size(ngrams) - length
        halves = F.slice(ngrams, 1, n_pairs), F.slice(ngrams, 1 + length, n_pairs)
        return zip_with(*halves, lambda left, right: xxhash64(left, right))

    for length in (1, 2, 4):
        words = _let(words, partial(hash_ngram_pairs, length=length))
    return words


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped if there are none."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_windows, i - 1)
            next_entry = get(sorted_windows, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        indexed_windows = transform(
            hashes, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        any_duplicates = size(array_distinct(hashes)) < size(hashes)
        duplicate_starts = _let(sort_array(indexed_windows), find_duplicate_starts)
        return when(
            any_duplicates, _let(duplicate_starts, count_covered_words)
        ).otherwise(0)

    return _let(_window_hashes(words), count_from_hashes)
