"""Evaluate models and estimates on holdout data and small synthetic cases."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from plybank.models import (
    families,
    imputation,
    linking,
    outcomes,
    repertoires,
    screening,
    styles,
)
from plybank.operators.games import load_games
from plybank.reports import estimates
from tests.support import (
    make_staged_games_df,
    to_epoch_seconds,
    make_df,
    make_games_df,
    june_datetime,
    run_sql,
    staged,
    values,
    write_data_folder,
)


@pytest.fixture(scope="module")
def large_sample(sample_data):
    return str(sample_data / "sf0.1")


def group_by_key(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[key[0] if len(key) == 1 else tuple(key)].append(value)
    return groups


def test_approx_active_players_within_five_percent(spark, awkward_data):
    player_rows = run_sql(
        awkward_data,
        "SELECT platform, end_text, unnest([white_username, black_username]) FROM copies",
    )
    exact = group_by_key(
        (site, period, name)
        for platform, end, name in player_rows
        if end and name is not None
        for site in (platform, "all")
        for period in (end[:7], end[:4], "all")
    )
    actual = group_by_key(values(estimates.approx_active_players(spark, awkward_data)))
    assert actual == {
        key: [pytest.approx(len(set(exact[key])), rel=0.05, abs=2)] for key in exact
    }


def test_approx_rating_percentiles_within_one_percent_rank_error(spark, awkward_data):
    exact = group_by_key(
        run_sql(
            awkward_data,
            "SELECT platform, year(game_end_time), time_class, rating"
            " FROM sides WHERE rating IS NOT NULL",
        )
    )
    actual = values(estimates.approx_rating_percentiles(spark, awkward_data))
    assert len(actual) == len(exact) * len(estimates.PERCENTILES)
    for *group, percentile, count, rating in actual:
        ratings = sorted(exact[tuple(group)])
        assert count == len(ratings) and rating in ratings
        assert bisect_right(ratings, rating) * 100 >= count * (percentile - 1)
        assert bisect_left(ratings, rating) * 100 <= count * (percentile + 1)


def test_outcome_predictions_beat_class_prior_baseline(spark, large_sample):
    winners = run_sql(
        large_sample, "SELECT winner FROM games WHERE year(game_end_time) < 2021"
    )
    counts = Counter(
        winner if winner in ("white", "black") else "other" for (winner,) in winners
    )
    predictions = outcomes.predict_game_outcome(spark, large_sample).collect()
    log_loss = mean(-math.log(game[f"p_{game.outcome}"]) for game in predictions)
    assert log_loss <= 0.95 * mean(
        -math.log(counts[game.outcome] / len(winners)) for game in predictions
    )


@pytest.mark.parametrize("training_games", [0, 30])
def test_outcome_probabilities_exclude_zero_and_one_without_label_leakage(
    spark, training_games
):
    edge_values = {
        "white_rating": 2**31 - 1,
        "black_rating": -(2**31),
        "time_class": None,
    }
    test_rows = [
        staged("cyd", end="2021-01-01 00:00:00", winner="black", **edge_values),
        staged("dee", end="2021-01-01 00:00:00", winner=None, **edge_values),
    ]
    games_df = make_games_df(
        spark, [staged() for _ in range(training_games)] + test_rows
    )
    first, second = values(
        outcomes.predict_outcomes(games_df, 2021), "p_white", "p_black", "p_other"
    )
    assert first == second and sum(first) == pytest.approx(1)
    assert all(0 < probability < 1 for probability in first)


def test_win_probability_does_not_saturate_for_large_rating_gaps(spark):
    train_rows = [staged(white_rating=1600), staged(white_rating=1400, winner="black")]
    train_rows += [staged(white_rating=1700, winner=None), staged(white_rating=1800)]
    test_rows = [
        staged(str(n), end="2021-01-01 00:00:00", white_rating=1500 + n)
        for n in (800, 2000)
    ]
    result_df = outcomes.predict_outcomes(
        make_games_df(spark, train_rows + test_rows), 2021
    )
    lower, higher = values(result_df, "p_white")
    assert 0 < lower < higher < 1


def test_opening_family_accuracy_on_holdout_games(spark, large_sample):
    predictions = (
        families.predict_opening_family(spark, large_sample)
        .dropna(subset="family")
        .collect()
    )
    assert mean(game.family == game.predicted_family for game in predictions) >= 0.8


def make_raw_l_row(game_id, moves, opening_name, year):
    return {
        "id": game_id,
        "fetched_at": june_datetime(1),
        "variant": "standard",
        "lastmoveat": to_epoch_seconds(f"{year}-01-01 00:00:00") * 1000,
        "moves": moves,
        "opening_name": opening_name,
    }


def test_distinguishes_families_diverging_at_any_ply(spark):
    lines = {
        f"Parts at {ply}": "Nf3 " * (ply - 1) + "e4 e5"
        for ply in (9, 16, 17, 20, 70, 71)
    }
    rows = [
        make_raw_l_row(f"{name} {i}", f"{moves} a{i}", name, year)
        for name, moves in lines.items()
        for i, year in enumerate([2020, 2020, 2021])
    ]
    result_df = families.predict_families(make_df(spark, "raw_l", rows), 2021)
    assert values(result_df, "family", "predicted_family") == [
        (name, name) for name in sorted(lines)
    ]


def test_family_prediction_uses_longest_prefix_match(spark):
    labelled_games = [("e4 e5", "Open: Main")] * 3 + [("e4 c5", "Half-open")] * 2
    train_rows = [
        make_raw_l_row(f"t{n}", *game, 2020) for n, game in enumerate(labelled_games)
    ]
    test_rows = [
        make_raw_l_row(moves, moves, None, 2021) for moves in ("e4 c5 Nf3", "h4", "1-0")
    ]

    result_df = families.predict_families(
        make_df(spark, "raw_l", train_rows + test_rows), 2021
    )
    assert dict(values(result_df, "id", "predicted_family")) == {
        "e4 c5 Nf3": "Half-open",
        "h4": "Open",
        "1-0": "Open",
    }
    untrained_df = families.predict_families(make_df(spark, "raw_l", test_rows), 2021)
    assert values(untrained_df, "predicted_family") == [None] * 3


def test_imputed_ratings_beat_global_mean_baseline(spark, large_sample):
    ((global_mean,),) = run_sql(
        large_sample, "SELECT avg(rating) FROM sides WHERE NOT ends_with(end_text, '0')"
    )
    expected_keys = run_sql(
        large_sample,
        "SELECT game_id, colour FROM sides WHERE rating IS NULL OR ends_with(end_text, '0')",
    )
    imputed = imputation.impute_missing_ratings(spark, large_sample).collect()
    assert sorted(side[:2] for side in imputed) == sorted(expected_keys)
    assert all(math.isfinite(side.estimate) for side in imputed)
    holdout = [side for side in imputed if side.rating is not None]
    mae = mean(abs(side.estimate - side.rating) for side in holdout)
    assert mae <= 0.4 * mean(abs(global_mean - side.rating) for side in holdout)


def test_holdout_ratings_do_not_leak_into_estimates(spark, tmp_path):
    rows = [
        staged(
            "ann",
            "bob",
            end="2020-01-01 10:00:01",
            white_rating=1000,
            black_rating=2000,
        ),
        staged(
            "ANN",
            "cyd",
            end="2020-02-01 10:00:00",
            white_rating=9000,
            black_rating=9000,
        ),
        staged(
            "dee",
            "bob",
            end="2020-03-01 10:00:01",
            white_rating=math.nan,
            black_rating=1800,
        ),
    ]
    data_dir = write_data_folder(tmp_path, {"staged_l": rows})
    result_df = imputation.impute_missing_ratings(spark, data_dir)
    assert values(result_df, "rating", "estimate") == [
        (9000, 1000),
        (9000, 1600),
        (None, 1700),
    ]


def test_style_clusters_have_low_inertia_and_exact_distances(spark, large_sample):
    opening_rows = run_sql(
        large_sample,
        "SELECT unnest([white_username, black_username]), plies[1] || ' ' || plies[2]"
        " FROM games_with_plies WHERE len(plies) > 1",
    )
    counts = pd.crosstab(*map(list, zip(*opening_rows)))
    eligible_counts = counts[counts.sum(axis=1) >= 20]
    vectors = eligible_counts.div(eligible_counts.sum(axis=1), axis=0).to_numpy()

    actual = values(styles.player_style_clusters(spark, large_sample))
    names, game_counts, clusters, distances = map(np.array, zip(*actual))
    assert dict(zip(names, game_counts)) == eligible_counts.sum(axis=1).to_dict()
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        sq_distances[np.arange(len(actual)), clusters], abs=1e-12
    )
    assert (sq_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert distances.sum() <= 0.75 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("proposal_fails", [False, True])
def test_separates_styles_differing_only_in_rare_openings(
    spark, monkeypatch, proposal_fails
):
    def assign_single_cluster(shares_df, _):
        return shares_df.selectExpr("username", "0 AS cluster").distinct()

    if proposal_fails:
        monkeypatch.setattr(styles, "_propose_clusters", assign_single_cluster)
    common_openings = [f"e4 c{i}" for i in range(140)]
    rows = [
        staged(f"player{i}", f"player{i}", moves=opening)
        for i in range(12)
        for opening in [
            *common_openings,
            *(f"r{i % 4} s{rare_index}" for rare_index in range(20)),
        ]
    ]
    result_df = styles.cluster_styles(make_staged_games_df(spark, rows), styles=4)
    assert values(result_df, "cluster") == sorted([0, 1, 2, 3] * 3)
    assert max(values(result_df, "distance")) == pytest.approx(0)


def test_clustering_handles_fewer_players_than_clusters(spark):
    rows = [staged() for _ in range(20)] + [
        staged("cyd", "dee", moves="e4") for _ in range(20)
    ]
    result_df = styles.cluster_styles(make_staged_games_df(spark, rows))
    assert values(result_df, "username", "distance") == [("ann", 0), ("bob", 0)]


def test_similar_player_search_stays_accurate_with_small_blocks(spark, large_sample):
    opening_rows = run_sql(
        large_sample, "SELECT platform, username, opening FROM sides"
    )
    sets = {
        player: set(openings) - {None}
        for player, openings in group_by_key(opening_rows).items()
    }
    sets = {
        player: openings for player, openings in sets.items() if len(openings) >= 10
    }

    def jaccard(player, other):
        return len(sets[player] & sets[other]) / len(sets[player] | sets[other])

    def sum_top_five_similarities(player):
        candidates = (
            other for other in sets if other[0] == player[0] and other != player
        )
        return sum(sorted(jaccard(player, other) for other in candidates)[-5:])

    games_df = load_games(spark, large_sample)
    actual = values(repertoires.find_similar_players(games_df, block_size=32))
    assert [row[:3] for row in actual] == [
        (*key, n) for key in sorted(sets) for n in range(1, 6)
    ]
    for site, username, _, neighbour, similarity in actual:
        assert similarity == (
            jaccard((site, username), (site, neighbour)) if neighbour else 0
        )
    assert sum(row[-1] for row in actual) >= 0.8 * sum(
        map(sum_top_five_similarities, sets)
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    base_query = (
        "SELECT DISTINCT ON (game_id, username) username, opening"
        " FROM sides WHERE platform = 'site_l' AND opening IS NOT NULL"
    )
    train = group_by_key(
        run_sql(large_sample, f"{base_query} AND year(game_end_time) < 2021")
    )
    holdout = set(
        run_sql(large_sample, f"{base_query} AND year(game_end_time) >= 2021")
    )
    eligible = {
        player: set(openings)
        for player, openings in train.items()
        if len(openings) >= 10
    }
    counts = Counter(opening for openings in train.values() for opening in openings)
    popular = sorted(counts, key=lambda opening: (-counts[opening], opening))
    baseline = {
        (player, opening)
        for player, played in eligible.items()
        for opening in [name for name in popular if name not in played][:5]
    }

    actual = set(
        values(
            repertoires.recommend_openings(spark, large_sample), "username", "opening"
        )
    )
    assert Counter(player for player, _ in actual) == dict.fromkeys(eligible, 5)
    assert not any(opening in eligible[player] for player, opening in actual)
    assert len(actual & holdout) > len(baseline & holdout)


def test_recommends_all_unplayed_openings_when_fewer_than_five_remain(spark):
    rows = [staged(opening=f"Line {n}") for n in range(10)] + [
        staged("cyd", "dee", opening="")
    ]
    rows += [staged("solo", "solo", opening="Line 0") for _ in range(9)]
    result_df = repertoires.suggest_openings(make_games_df(spark, rows))
    assert values(result_df) == [("ann", 1, ""), ("bob", 1, "")]


def test_account_linking_recovers_holdout_links(spark, tmp_path):
    rng = random.Random(5)
    tables, holdout_links = defaultdict(list), []
    for person_id in range(40):
        name = "".join(rng.choices("abcdefghijklmnop", k=8))
        accounts = {"site_c": name, "site_l": name + rng.choice(["", "_99", "x"])}
        features = {
            "white_rating": 1000 + 30 * person_id,
            "moves": f"e4 e5 Nf3 N{person_id % 7}",
        }
        for platform, username in accounts.items():
            for day in range(1, 6):
                end = f"2020-05-0{day} {person_id % 24:02}:00:00"
                row = staged(
                    username,
                    f"{platform} guest",
                    end=end,
                    platform=platform,
                    **features,
                )
                tables[f"staged_{platform[-1]}"].append(row)
            if person_id % 4:
                entry = {
                    "username": username,
                    "platform": platform,
                    "person_id": person_id,
                }
                tables["tracked_players"].append(entry)
        if not person_id % 4:
            holdout_links.append(tuple(accounts.values()))

    result_df = linking.link_accounts_across_sites(
        spark, write_data_folder(tmp_path, tables)
    )
    predicted = values(
        result_df.where("account_c NOT LIKE '% guest'"), "account_c", "account_l"
    )
    assert predicted == sorted(holdout_links)


def test_screening_flags_only_injected_suspicious_accounts(spark, tmp_path):
    rng = random.Random(6)
    players = [f"player{i}" for i in range(40)]

    def make_game(white, black, winner, plies=30, **overrides):
        moves = " ".join(rng.choices(["e4", "d5", "Nf3", "O-O"], k=plies))
        return staged(white, black, winner, moves=moves) | overrides

    rows = [
        make_game(*rng.sample(players, 2), rng.choice(["white", "black"]))
        for _ in range(800)
    ]
    rows += [make_game("engine", name, "white") for name in players]
    rows += [make_game("dumper", name, "black", plies=2) for name in players[:20]]
    rows += [
        make_game("actor", "partner", None, moves="Nf3 Nf6 Ng1 Ng8 " * 5)
        for _ in range(10)
    ]
    rows.append(make_game("unrated", "player0", None, white_rating=None, moves=None))

    result_df = screening.suspicious_accounts(
        spark, write_data_folder(tmp_path, {"staged_l": rows})
    )
    assert values(result_df.where("flagged"), "account", "reasons") == [
        ("actor", "scripted_games"),
        ("dumper", "quick_losses"),
        ("engine", "overperformance"),
        ("partner", "scripted_games"),
    ]
    assert all(math.isfinite(score) for score in values(result_df, "suspicion"))
