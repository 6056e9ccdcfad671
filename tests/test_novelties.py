"""Check the novelty search against a brute-force pairwise comparison of games."""

import random

import pytest

from plybank.openings.novelties import find_novelties
from tests.support import make_staged_games_df, staged, values


def _make_overlapping_games(ply_limit):
    """Yield random games with low-cardinality moves and end times.

    This makes tied timestamps, duplicate move sequences and shared prefixes common.
    """
    rng = random.Random(7)
    for i in range(600):
        length = rng.randrange(ply_limit)
        plies = rng.choices(["e4", "e4+", "e4\x01"], [ply_limit, 1, 1], k=length)
        end = f"2020-01-01 10:00:{rng.randrange(40):02}"
        yield staged(f"white{i}", f"black{i}", end=end, moves=" ".join(plies) or None)


@pytest.mark.parametrize("longest", [12, 40, 150])
def test_finds_novelties_at_any_depth(spark, longest):
    games = [
        (game, (game["moves"] or "").split())
        for game in _make_overlapping_games(longest)
    ]
    expected = []
    for game, plies in games:
        earlier = [
            line
            for other, line in games
            if other["game_end_time"] < game["game_end_time"]
        ]
        for ply, move in enumerate(plies, 1):
            if all(line[:ply] != plies[:ply] for line in earlier):
                player = game["white_username" if ply % 2 else "black_username"]
                expected.append((player, ply, move))
                break

    result_df = find_novelties(make_staged_games_df(spark, [game for game, _ in games]))
    assert result_df.count() == len(games)
    assert values(
        result_df.dropna(), "played_by", "novelty_ply", "novelty_move"
    ) == sorted(expected)
