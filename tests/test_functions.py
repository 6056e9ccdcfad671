import hashlib
import random
import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from plybank.functions import keys, moves, names, results, times
from plybank.notation.tags import extract_tags
from tests.support import (
    make_staged_games_df,
    to_epoch_seconds,
    make_df,
    staged,
    values,
)


@pytest.fixture
def column(spark):
    return col("text")


def evaluate(spark, texts, *expressions):
    rows = (
        make_df(spark, "text string", [(text,) for text in texts])
        .select(*expressions)
        .collect()
    )
    return [tuple(row) if len(expressions) > 1 else row[0] for row in rows]


def make_fuzz_texts(fragments, fragment_limit):
    """Generate synthetic, mostly malformed texts by concatenating random fragments."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(3000)
    ]


MOVE_TEXTS = make_fuzz_texts(
    ["e4", "Nxf3+", "1", ".", " ", " ", "\n", "{", "}", "$2", "1-0", "é"], 30
)
PGN_TEXTS = make_fuzz_texts(
    ['[Termination "a"]', '[Termination ""]', '[ECOUrl "x/a-b"]', '"]', "[", "e4"]
    + ["\n", "\n", "\r\n", "\r"],
    12,
)


def plies_by_hand(text):
    tokens = re.sub(r"\{[^}]*\}|\.", " ", text).split()
    return [token for token in tokens if re.match("[A-Za-z]", token)]


def parse_pgn_reference(text):
    header, *move_text = re.split(r"\r?\n\r?\n", text, maxsplit=1)
    matches = (
        re.fullmatch(r'\[(\w+) "(.*)"\]', line) for line in re.split(r"\r?\n", header)
    )
    return [match.groups() for match in matches if match], next(iter(move_text), None)


def test_normalised_moves_and_ply_count_match_reference(spark, column):
    normalised = moves.bare_moves(column)
    expected = [
        (" ".join(plies), len(plies)) for plies in map(plies_by_hand, MOVE_TEXTS)
    ]
    assert (
        evaluate(spark, MOVE_TEXTS, normalised, moves.ply_count(normalised)) == expected
    )


@pytest.mark.parametrize("depth", [1, 3])
def test_opening_line_returns_first_plies(spark, column, depth):
    expected = [" ".join(plies_by_hand(text)[:depth]) for text in MOVE_TEXTS]
    assert evaluate(spark, MOVE_TEXTS, moves.opening_line(column, depth)) == expected


def test_opening_line_skips_long_commentary(spark, column):
    text = "1. e4 " + "{so} $1 " * 50_000 + "e5 Nf3"
    assert evaluate(spark, [text, None], moves.opening_line(column, 2)) == [
        "e4 e5",
        None,
    ]


def test_extracts_arbitrary_tags_as_columns(spark):
    df = make_df(spark, "text string", [('[ECO "B12"]\n[White "Ann"]\n\n1. e4',)])
    tagged_df = extract_tags(df, "text", {"code": "ECO", "black": "Black"})
    assert values(tagged_df, "code", "black") == [("B12", None)]


@pytest.mark.parametrize(
    ("utc", "on_twelve_hour_clock"),
    [
        ("2017-12-28 23:59:52", "2017-12-28 11:59:52"),
        ("2020-03-08 02:30:00", "2020-03-08 02:30:00"),
        ("2020-11-01 00:05:00", "2020-11-01 12:05:00"),
        ("2099-01-01 12:00:00", "2099-01-01 12:00:00"),
    ],
)
def test_epoch_conversion_uses_utc_and_truncates_to_seconds(
    spark, column, utc, on_twelve_hour_clock
):
    ts = times.from_epoch_millis(column.cast("bigint"))
    expressions = (
        times.format_timestamp(ts),
        times.format_timestamp(ts, True),
        times.epoch_seconds(ts),
    )
    actual = evaluate(spark, [f"{to_epoch_seconds(utc)}999"], *expressions)
    assert actual == [(utc, on_twelve_hour_clock, to_epoch_seconds(utc))]


def test_epoch_micros_round_trip_preserves_precision(spark, column):
    ts = times.from_epoch_micros(column.cast("bigint"))
    actual = evaluate(spark, ["1600000000123456"], ts, times.epoch_micros(ts))
    assert actual == [(datetime(2020, 9, 13, 12, 26, 40, 123456), 1600000000123456)]


def test_game_id_hashes_time_and_names_without_separator(spark):
    end = "2020-05-05 13:00:00"
    rows = [
        staged("Zoë", "b", end=end),
        staged("Zo", "ëb", end=end),
        staged(None, "b", end=end),
    ]
    ids_df = make_staged_games_df(spark, rows).select(keys.game_id().alias("id"))
    expected = hashlib.sha1(f"{end}Zoëb".encode()).hexdigest()
    assert values(ids_df, "id") == [expected, expected, None]


def test_folder_names_are_sanitised_and_stay_distinct(spark, column):
    actual = evaluate(
        spark, ["ann_1", "", "..", "a/b", "ü", "x" * 300], keys.safe_folder_name(column)
    )
    assert actual[0] == "ann_1" and len(set(actual)) == len(actual)
    assert all(re.fullmatch("~[0-9a-f]{40}", name) for name in actual[1:])


def test_opening_name_normalisation_matches_unicode_decomposition(spark, column):
    characters = [chr(code) for code in range(0x3A, 0x3000)]
    decomposed = (unicodedata.normalize("NFD", char).lower() for char in characters)
    expected = [re.sub("[^a-z]", "", text) for text in decomposed]
    assert evaluate(spark, characters, names.normalise_opening_name(column)) == expected


@pytest.mark.parametrize(
    ("winner", "cases"),
    [
        (
            results.winner_from_results,
            {
                ("win", "win"): "white",
                (None, "win"): "black",
                (None, "agree"): "draw",
                ("stalemate", "agree"): "draw",
                ("lose", "stalemate"): "stalemate",
                ("agreed", "repetition"): None,
            },
        ),
        (
            results.winner_from_status,
            {
                ("black", "mate"): "black",
                ("", "stalemate"): "stalemate",
                (None, "draw"): None,
                ("White", "mate"): None,
            },
        ),
    ],
)
def test_derives_winner_from_site_result_codes(spark, winner, cases):
    df = make_df(spark, "a string, b string", cases).select(winner(col("a"), col("b")))
    assert [row[0] for row in df.collect()] == list(cases.values())
