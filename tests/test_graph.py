"""Compare the graph algorithms with plain Python references on a small graph with edge cases."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from plybank.graph import communities, components, edges, strengths, wins
from plybank.sources import scratch
from tests.support import make_df, make_games_df, staged, values, write_data_folder


def _make_graph_rows():
    rng = random.Random(4)
    players = [
        "",
        "Ann",
        "ann",
        "\uffee",
        "\U0001f600",
        *(f"player{n}" for n in range(20)),
    ]
    pairings = [
        *(rng.sample(players, 2) for _ in range(60)),
        *(("hub", name) for name in players * 8),
    ]
    rows = [
        staged(
            *pair,
            winner=rng.choice(["white", "white", "black", "draw", None]),
            end=f"{rng.choice(['2019-12', '2020-01', '2020-03', '2020-10'])}-01 "
            f"10:{i // 60:02}:{i % 60:02}",
        )
        for i, pair in enumerate(pairings)
    ]
    chain = ["hub", *(f"link{n}" for n in range(11))]
    rows += [staged(winner, loser) for loser, winner in zip(chain, chain[1:])]
    return [*rows, staged("island", "isle", None), staged("solo", "solo")]


ROWS = _make_graph_rows()
NON_SELF_PLAY_ROWS = [
    row for row in ROWS if row["white_username"] != row["black_username"]
]


def expand_sides(rows):
    """Yield `(player, opponent, score)` for both sides of each game."""
    for row in rows:
        score = {"white": 1, "black": 0}.get(row["winner"], 0.5)
        yield row["white_username"], row["black_username"], score
        yield row["black_username"], row["white_username"], 1 - score


WINS = [
    (player, opponent)
    for player, opponent, score in expand_sides(NON_SELF_PLAY_ROWS)
    if score == 1
]
GAME_COUNTS = Counter(player for player, _, _ in expand_sides(NON_SELF_PLAY_ROWS))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    later_duplicate = ROWS[0] | {"row_id": 2**62, "winner": "overruled"}
    rows = [*ROWS, later_duplicate, staged(None, "unnamed's opponent")]
    return write_data_folder(tmp_path_factory.mktemp("network"), {"staged_l": rows})


@pytest.fixture(autouse=True)
def salted_hubs(monkeypatch):
    monkeypatch.setattr(edges, "MIN_EDGES_PER_TASK", 1)


def test_pinned_edges_salt_skewed_key_and_join_each_edge_once(spark):
    pairs = [(f"fan{i}", "hub") for i in range(100)] + [("hub", "fan0")]
    points_df = make_df(
        spark, "opponent string, points int", [("hub", 1), ("fan0", 2), ("idle", 3)]
    )
    with edges.pinned(
        make_df(spark, "username string, opponent string", pairs)
    ) as join_to_edges:
        joined_df = join_to_edges(points_df)
        assert values(joined_df, "points") == [1] * 100 + [2]
        assert len(set(values(joined_df, "salt"))) == 8


def test_components(spark, data_dir):
    groups = {player: {player} for player, _, _ in expand_sides(ROWS)}
    for player, opponent, _ in expand_sides(ROWS):
        merged = groups[player] | groups[opponent]
        groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (player, min(group), len(group)) for player, group in groups.items()
    )
    assert values(components.opponent_components(spark, data_dir)) == expected


def test_long_chain_forms_single_component(spark):
    chain_df = make_games_df(
        spark, [staged(f"{n:03}", f"{n + 1:03}") for n in range(300)]
    )
    result_df = components.find_components(chain_df)
    assert values(result_df, "component", "component_size") == [("000", 301)] * 301


def test_win_graph_rank(spark, data_dir):
    players = {player for pair in WINS for player in pair}
    losses = Counter(loser for _, loser in WINS)
    scores = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        dangling_share = sum(
            scores[player] for player in players - losses.keys()
        ) / len(players)
        contributions = dict.fromkeys(players, dangling_share)
        for winner, loser in WINS:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            player: 0.15 / len(players) + 0.85 * contributions[player]
            for player in players
        }

    result_df = wins.win_graph_rank(spark, data_dir)
    assert dict(values(result_df, "username", "score")) == pytest.approx(
        scores, rel=1e-10
    )
    assert Counter(dict(values(result_df, "username", "wins"))) == Counter(
        name for name, _ in WINS
    )


def test_win_chains(spark, data_dir):
    win_counts = Counter(winner for winner, _ in WINS)
    visited = {
        min(win_counts, key=lambda player: (-win_counts[player], player)): (0, None)
    }
    for distance in range(len(GAME_COUNTS)):
        for winner, loser in sorted(WINS):
            if loser in visited and visited[loser][0] == distance:
                visited.setdefault(winner, (distance + 1, loser))
    expected = [
        (player, *visited.get(player, (None, None))) for player in sorted(GAME_COUNTS)
    ]
    assert values(wins.win_chain_distance(spark, data_dir)) == expected


def test_unified_elo(spark, data_dir):
    def get_quarter(row):
        return row["game_end_time"][:4], (int(row["game_end_time"][5:7]) - 1) // 3

    ratings = dict.fromkeys(GAME_COUNTS, 1500.0)
    periods = Counter()
    for _, rows in groupby(sorted(NON_SELF_PLAY_ROWS, key=get_quarter), get_quarter):
        residuals = defaultdict(list)
        for player, opponent, score in expand_sides(rows):
            expected = 1 / (1 + 10 ** ((ratings[opponent] - ratings[player]) / 400))
            residuals[player].append(score - expected)
        for player, player_residuals in residuals.items():
            ratings[player] += min(20, 700 / len(player_residuals)) * sum(
                player_residuals
            )
            periods[player] += 1

    result_df = strengths.unified_elo(spark, data_dir)
    assert dict(values(result_df, "username", "rating")) == pytest.approx(
        ratings, rel=1e-10
    )
    assert values(result_df, "username", "games", "periods") == [
        (player, GAME_COUNTS[player], periods[player]) for player in sorted(GAME_COUNTS)
    ]


def test_pairwise_strengths(spark, data_dir):
    points = Counter()
    for player, _, score in expand_sides(NON_SELF_PLAY_ROWS):
        points[player] += score
    strength = dict.fromkeys(GAME_COUNTS, 1.0)
    for _ in range(20):
        denominators = {player: 2 / (value + 1) for player, value in strength.items()}
        for player, opponent, _ in expand_sides(NON_SELF_PLAY_ROWS):
            denominators[player] += 1 / (strength[player] + strength[opponent])
        strength = {
            player: (points[player] + 1) / denominators[player]
            for player in GAME_COUNTS
        }

    result_df = strengths.pairwise_strengths(spark, data_dir)
    assert dict(values(result_df, "username", "strength")) == pytest.approx(
        strength, rel=1e-10
    )
    assert values(result_df, "username", "points", "games") == [
        (player, points[player], GAME_COUNTS[player]) for player in sorted(GAME_COUNTS)
    ]


def test_detects_communities_despite_hub_account(spark, tmp_path, caplog):
    caplog.set_level("INFO", communities.__name__)
    clubs = [[f"club{club}-{member}" for member in range(7)] for club in range(5)]
    rows = [staged(*pair) for club in clubs for pair in [*combinations(club, 2)] * 2]
    rows += [staged("exhibition", member) for club in clubs for member in club]

    result_df = communities.player_communities(
        spark, write_data_folder(tmp_path, {"staged_l": rows})
    )

    members_df = result_df.filter("username <> 'exhibition'")
    assert values(members_df, "username", "community") == [
        (member, club[0]) for club in clubs for member in club
    ]
    assert min(values(members_df, "cohesion")) > 0.75
    # 217 of the 245 games are intra-community. Of the total degree of 490, four communities
    # have 91 each and one has 126.
    modularity = 217 / 245 - (4 * 91**2 + 126**2) / 490**2
    assert f"modularity has settled at {modularity:.4f}" in caplog.text


def test_community_detection_avoids_broadcast_joins(spark, monkeypatch, capsys):
    original_write = scratch._written

    def explain_and_write(df, *args):
        df.explain()
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_written", explain_and_write)
    result_df = communities.find_communities(
        make_games_df(spark, [staged(), staged("cyd")])
    )
    result_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert values(result_df, "community") == ["ann"] * 3


@pytest.mark.parametrize(
    "algorithm",
    [
        components.find_components,
        communities.find_communities,
        wins.rank_by_wins,
        wins.trace_win_chains,
        strengths.replay_elo,
        strengths.estimate_strengths,
    ],
)
def test_empty_input_returns_no_rows(spark, algorithm):
    assert algorithm(make_games_df(spark, [])).collect() == []
