"""Check jobs against hand-computed results on small inputs, covering ties, nulls and boundaries."""

import math
from datetime import date, datetime
from hashlib import sha1

import pytest
from pytest import approx

from plybank.catalog import JOBS
from tests.support import (
    to_epoch_seconds,
    june_datetime,
    make_landing_l_row,
    make_tracked_players,
    staged,
    values,
    write_data_folder,
)

NOON = "2020-05-05 12:00:00"
at = datetime.fromisoformat


@pytest.fixture
def result(spark, tmp_path):
    """Run a job on the given tables, with `games` as site L's staging table."""

    def run_job(job_name, games=(), without=(), **tables):
        data_dir = write_data_folder(tmp_path / job_name, {"staged_l": games, **tables})
        return values(JOBS[job_name](spark, data_dir).drop(*without))

    return run_job


def on_c(*arguments, **columns):
    return staged(*arguments, **columns, platform="site_c")


def raw_c(url, **columns):
    return {
        "url": url,
        "player": "ann",
        "fetched_at": june_datetime(1),
        "rules": "chess",
    } | columns


def make_profile_snapshot(snapshot_id, observed_at, title, username="Ann", **columns):
    profile = {
        "platform": "site_l",
        "username": username,
        "observed_at": at(observed_at),
        "title": title,
    }
    return {"snapshot_id": snapshot_id} | profile | columns


def make_opening_book(*entries):
    return [
        (book_id, f"A0{book_id}", *entry) for book_id, entry in enumerate(entries, 1)
    ]


def test_popular_openings_break_ties_by_key_with_null_last(result):
    # The keys of "a", "" and "b" begin with 86, da and e9.
    games = [staged(opening=name) for name in ("b", None, "", "a", "A", "A")]
    duplicate = games[0] | {"row_id": 2**40, "opening": "a"}
    assert result("popular_openings", [*games, duplicate], without=["opening_id"]) == [
        (1, "A", 2),
        (2, "a", 1),
        (3, "", 1),
        (4, "b", 1),
        (5, None, 1),
    ]


def test_time_class_comparison_filters_by_end_date_and_skips_missing_ratings(result):
    games = [
        staged(end=NOON, white_rating=1000.9, black_rating=math.nan),
        staged("Ann", winner=None, end=NOON, white_rating=1300, black_rating=1600),
        staged(end="2020-12-31 23:59:59", game_end_date="2021-01-01"),
        staged(time_class="Blitz"),
    ]
    assert result("time_class_comparison", games) == [("site_l", 5, 2, 3, 1300, 0.75)]


def test_totals_cube_distinguishes_null_time_class_from_subtotal(result):
    rows = result(
        "bank_totals_cube", [staged(), staged("Ann", winner="black", time_class=None)]
    )
    assert len(rows) == 12
    assert [row for row in rows if row[0] in ("", "time_class")] == [
        ("", None, None, None, 2, 1, 1, 3),
        ("time_class", None, None, "blitz", 1, 1, 0, 2),
        ("time_class", None, None, None, 1, 0, 1, 2),
    ]


def test_termination_reasons_are_normalised_across_sites(result):
    terminations = [
        "mate",
        "x won by checkmate",
        "Game drawn won on time",
        "Game drawn by repetition",
    ]
    games = [
        staged(termination=text)
        for text in (*terminations, "timeout", "Mate", "", None)
    ]
    assert result("termination_reasons", games, without=["platform", "time_class"]) == [
        ("abandoned", 1, 0.125),
        ("checkmate", 2, 0.25),
        ("draw", 1, 0.125),
        ("other", 2, 0.25),
        ("time", 1, 0.125),
        ("unknown", 1, 0.125),
    ]


def test_rating_gaps_round_down_and_equal_ratings_are_not_upsets(result):
    games = [staged(white_rating=rating) for rating in (1499, 1500, None)]
    games.append(staged(white_rating=1900, winner="black"))
    assert result("rating_gap_outcomes", games, without=["platform"]) == [
        (-50, 1, 1, approx(0.49856, abs=1e-5), 1),
        (0, 1, 1, 0.5, 0),
        (400, 1, 0, approx(10 / 11), 1),
    ]


STAGED_ROWS = [
    staged("ab", "c", end=NOON),
    staged("a", "bc", end=NOON, loaded_at=june_datetime(2)),
    staged(None, loaded_at=june_datetime(2)),
    staged(game_end_time=None, loaded_at=june_datetime(2)),
]


def test_game_key_validation_passes_only_after_quarantine(result):
    assert result("game_key_gate", STAGED_ROWS) == [
        ("deduplicated", 2, 1, 1, False, False),
        ("merged", 4, 2, 1, False, False),
        ("quarantined", 1, 0, 1, True, True),
    ]


def test_staged_row_counts_reconcile_per_load_date(result):
    assert result("duplicate_accounting", STAGED_ROWS, without=["platform"]) == [
        (date(2021, 6, 1), 1, 0, 0, 1, 0),
        (date(2021, 6, 2), 3, 2, 1, 0, 1 / 3),
    ]


def test_conflicting_duplicates_are_classified_and_nan_equals_null(result):
    games = [
        *STAGED_ROWS,
        *(staged(end=NOON, winner=winner) for winner in ("white", "white", None)),
        *(staged("cyd", end=NOON, white_rating=rating) for rating in (None, math.nan)),
        staged("dee", end=NOON),
    ]
    assert result(
        "conflicting_copies", games, ["game_id"], staged_c=[on_c("dee", end=NOON)]
    ) == [
        (2, "black_username,white_username", "name_split"),
        (2, "platform", "cross_platform"),
        (3, "winner", "revised"),
    ]


def test_legacy_keys_collide_for_midnight_and_noon(result):
    games = [staged(end=f"2020-05-05 {hour}:00:00") for hour in ("00", "12", "13")]
    shared_key, unique_key = (
        sha1(f"2020-05-05 {hour}:00:00annbob".encode()).hexdigest()
        for hour in ("12", "01")
    )
    assert result("legacy_key_map", games, without=["game_id"]) == [
        ("2020-05-05 01:00:00", unique_key, 1),
        (NOON, shared_key, 2),
        (NOON, shared_key, 2),
    ]


def test_current_username_uses_latest_spelling_and_breaks_ties_by_sort_order(result):
    games = [
        staged("ANN", end="2019-01-01 00:00:00"),
        staged(end=NOON),
        staged("Ann", end=NOON),
    ]
    ignored_columns = [
        "platform",
        "games",
        "last_game",
        "player_id",
        "current_player_id",
    ]
    actual = result(
        "username_spellings", games, ignored_columns, staged_c=[on_c("aNN")]
    )
    assert actual == [("ann", name, 3, "Ann") for name in ("ANN", "Ann", "ann")]


def test_lifetime_stats_count_both_sides_of_self_play(result):
    games = [staged("ann", "ann", end=NOON, white_rating=1700.9)]
    drawn_game = on_c("bob", "ann", None, end="2019-01-01 00:00:00", white_rating=None)
    assert result(
        "player_lifetime_stats", games, ["player_id"], staged_c=[drawn_game]
    ) == [
        ("ann", 3, 1, 1, 1, 1700, 2, 2, at("2019-01-01"), at(NOON)),
        ("bob", 1, 0, 0, 1, None, 1, 1, at("2019-01-01"), at("2019-01-01")),
    ]


def test_head_to_head_orders_names_by_code_point(result):
    games = [
        staged("ann", "Zed"),
        staged("Zed", "ann", "black"),
        staged("Zed", "ann", None),
    ]
    actual = result(
        "head_to_head", [*games, staged("ann", "ann")], ["first_game", "last_game"]
    )
    assert actual == [("Zed", "ann", 3, 0, 2, 1, 2)]


def test_longest_win_streak_ignores_time_gaps_and_keeps_earliest_on_tie(result):
    winners = enumerate(["white", "white", None, "white", "white"], 2016)
    games = [
        staged(winner=winner, end=f"{year}-01-01 00:00:00") for year, winner in winners
    ]
    assert result("longest_win_streaks", games) == [
        ("ann", 2, at("2016-01-01"), at("2017-01-01"))
    ]


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(result):
    end_times = ["2020-05-05 23:45:00", "2020-05-06 00:15:00", "2020-05-06 00:45:01"]
    games = [staged(end=end_time, time_class=None) for end_time in end_times]
    games.append(staged(end="2020-05-06 00:30:00", time_class="daily"))
    assert result("playing_sessions", games, without=["platform"])[:2] == [
        ("ann", at(end_times[0]), at(end_times[1]), 2, 2),
        ("ann", at(end_times[2]), at(end_times[2]), 1, 1),
    ]


def test_retention_skips_empty_months_across_year_boundary(result):
    games = [
        staged(end="2019-12-31 23:59:59"),
        staged("cyd", "ann", end="2020-02-01 00:00:00"),
    ]
    assert result("cohort_retention", games, without=["platform"]) == [
        (date(2019, 12, 1), 0, 2, 2, 1),
        (date(2019, 12, 1), 2, 1, 2, 0.5),
        (date(2020, 2, 1), 0, 1, 1, 1),
    ]


def test_rating_history_forward_fills_inactive_months_and_keeps_highest_on_tie(result):
    games = [staged(end=NOON), staged("cyd", "ANN", end=NOON, black_rating=1600)]
    games.append(staged(end="2020-07-01 00:00:00", white_rating=1400))
    games.append(staged(end="2020-09-01 00:00:00", white_rating=None))
    ignored_columns = ["platform", "account", "time_class"]
    assert result(
        "monthly_rating_history",
        games,
        ignored_columns,
        tracked_players=make_tracked_players("ann", "Ann"),
    ) == [
        (date(2020, 5, 1), 2, 1600),
        (date(2020, 6, 1), 0, 1600),
        (date(2020, 7, 1), 1, 1400),
    ]


def test_players_to_track_rank_by_tracked_opponents_then_games_then_name(result):
    pairs = [
        "ann zed",
        "Zed bob",
        "ann yan",
        "ann yan",
        "ann yan",
        "xi ann",
        "wu ann",
        "ann bob",
    ]
    games = [staged(*pair.split()) for pair in (*pairs, "wu xi")]
    actual = result(
        "players_to_track",
        games,
        ["platform"],
        tracked_players=make_tracked_players("ann", "bob"),
    )
    assert actual == [
        (1, "zed", 2, 2),
        (2, "yan", 1, 3),
        (3, "wu", 1, 1),
        (4, "xi", 1, 1),
    ]


def test_leaderboard_breaks_ties_by_fewest_games_and_excludes_players_without_wins(
    result,
):
    games = [
        staged("ann"),
        staged("ann", winner=None),
        staged("zed"),
        staged("b", "cyd", "black"),
    ]
    assert result("yearly_leaderboards", games, without=["year", "time_class"]) == [
        (1, "cyd", 1, 1, 1),
        (2, "zed", 1, 1, 1),
        (3, "ann", 1, 2, 0.5),
    ]


def test_rating_fit_requires_at_least_three_players(result):
    ratings = {"ann": (1000, 1200), "bob": (1100, 1600), "cyd": (1200, 1400)}
    tracked_players = [
        account
        for person_id, name in enumerate(ratings)
        for account in make_tracked_players(name, name, person_id=person_id)
    ]
    player_time_classes = [
        *((name, "blitz") for name in ratings),
        ("ann", "rapid"),
        ("bob", "rapid"),
    ]
    games_c, games_l = (
        [
            make_row(
                name, "x", white_rating=ratings[name][site_index], time_class=time_class
            )
            for name, time_class in player_time_classes
        ]
        for site_index, make_row in enumerate([on_c, staged])
    )
    actual = result(
        "cross_platform_rating_fit",
        games_l,
        staged_c=games_c,
        tracked_players=tracked_players,
    )
    assert actual == [("blitz", 3, approx(1), approx(300), approx(20_000**0.5))]


def test_profile_history_ignores_bio_and_adds_version_when_value_reverts(result):
    snapshots = [
        make_profile_snapshot(9, "2020-01-01", None),
        make_profile_snapshot(1, "2020-01-01", "overruled"),
        make_profile_snapshot(2, "2020-02-01", None, "ANN ", bio="new"),
        make_profile_snapshot(3, "2020-03-01", "FM"),
        make_profile_snapshot(4, "2020-04-01", None),
    ]
    ignored_columns = ["platform", "account", "country", "account_status"]
    assert result(
        "player_profile_history", [], ignored_columns, player_profiles=snapshots
    ) == [
        (1, at("2020-01-01"), at("2020-03-01"), None),
        (2, at("2020-03-01"), at("2020-04-01"), "FM"),
        (3, at("2020-04-01"), None, None),
    ]


def test_title_is_effective_from_observed_at_inclusive(result):
    snapshots = [
        make_profile_snapshot(1, "2020-01-01", None),
        make_profile_snapshot(2, NOON, "GM"),
    ]
    games = [staged(end=NOON), staged(end="2020-05-05 11:59:59", winner="black")]
    assert result(
        "results_by_title", games, ["platform"], player_profiles=snapshots
    ) == [
        ("GM", "unknown", 1, 1, 0),
        ("none", "unknown", 1, 0, 1),
    ]


def test_fully_tied_players_share_tournament_rank(result):
    def make_tournament_game(url, white, black, white_result):
        player_fields = {
            "white_username": white,
            "black_username": black,
            "white_result": white_result,
        }
        return raw_c(url, tournament="t", **player_fields)

    games = [
        make_tournament_game("1", "ann", "cyd", "win"),
        make_tournament_game("2", "bob", "cyd", "win"),
    ]
    games += [make_tournament_game("3", "ann", "bob", None)] * 2
    assert result("tournament_standings", [], ["tournament"], raw_c=games) == [
        ("ann", 2, 1.5, 1.5, 1),
        ("bob", 2, 1.5, 1.5, 1),
        ("cyd", 2, 0, 3, 3),
    ]


def test_thinking_time_is_non_negative_and_low_clock_excludes_ten_seconds(result):
    clocks = ["0:00:10", "0:01:09", "1:2", "0:00:09.9"]
    pgn = " ".join(f"e4 {{[%clk {clock}]}}" for clock in clocks)
    games = [
        raw_c("g", pgn=pgn, time_control="60+2"),
        raw_c("d", pgn=pgn, time_control="1/86400"),
    ]
    assert result("clock_usage", raw_c=games * 2) == [
        ("g", "black", 1, 0, 0, 0),
        ("g", "white", 2, 541, 520, 1),
    ]


def test_endgame_requires_two_kings_and_at_most_four_pieces(result):
    positions = ["NRKPP/kqrp w KQkq", "RNK/rqk", "RNK/rqkb", "KK/k", "K/k"]
    games = [raw_c(fen, fen=fen, white_result="win") for fen in positions]
    games.append(raw_c("variant", fen="K/k", rules="chess960"))
    assert result("endgame_material", raw_c=games) == [
        ("K", "K", 1, 1, 0),
        ("KRN", "KQR", 2, 2, 0),
    ]


def test_openings_are_classified_by_longest_prefix_match_on_whole_plies(result):
    opening_book = make_opening_book(
        ("Short", "e4"), ("Long", "e4 e5"), ("Twin", "e4 e5")
    )
    moves_by_opening = {
        "a": "1. e4 {e6} 1... e5 2. Nf3",
        "b": "e4 e5+",
        "c": "e44",
        "d": None,
    }
    games = [
        staged(opening=name, moves=moves) for name, moves in moves_by_opening.items()
    ]
    assert result(
        "classify_openings", games, ["game_id", "eco"], opening_book=opening_book
    ) == [
        ("a", 2, "Long", 2),
        ("b", 1, "Short", 1),
        ("c", None, None, None),
        ("d", None, None, None),
    ]


def test_opening_name_matching_ignores_accents_and_trailing_moves(result):
    opening_book = make_opening_book(
        ("Grünfeld: Main", "d4"), ("Grunfeld Main", "c4"), ("1", "e4")
    )
    games = [staged(opening=name) for name in ("grunfeld main 4.Nf3", "2", None)]
    ignored_columns = ["opening_id", "book_id", "book_opening"]
    actual = result(
        "opening_eco_codes", games, ignored_columns, opening_book=opening_book
    )
    assert actual == [("2", 1, None), ("grunfeld main 4.Nf3", 1, "A01")]


def test_opening_results_bucket_by_mean_rating(result):
    games = [
        staged(white_rating=1699),
        staged(white_rating=1700),
        staged(white_rating=None),
    ]
    games.append(staged(white_rating=1701, winner="stalemate"))
    assert result("opening_results", games, without=["opening", "time_class"]) == [
        (1200, 1, 1, 0, 0, 1),
        (1600, 2, 1, 0, 1, 0.75),
        (None, 1, 1, 0, 0, 1),
    ]


def test_opening_trends_compare_only_consecutive_years(result):
    yearly_openings = [(2017, "a"), (2017, "b"), (2017, None), (2018, "a"), (2019, "b")]
    games = [
        staged(str(opening), end=f"{year}-01-01 00:00:00", opening=opening)
        for year, opening in yearly_openings
    ]
    assert result("opening_trends", games, without=["platform", "games"]) == [
        (2017, "a", 0.5, 1, None, None),
        (2017, "b", 0.5, 1, None, None),
        (2018, "a", 1, 1, 0.5, 1),
        (2019, "b", 1, 1, None, None),
    ]


def test_opening_explorer_omits_rare_moves_but_counts_them_in_shares(result):
    games = [
        staged(moves=moves) for moves in ["e4 e5"] * 4 + ["1. e4"] + ["d4"] * 3 + [None]
    ]
    assert result("opening_explorer", games) == [("", "e4", 1, 5, 5, 0, 0.625)]


def test_repertoire_returns_top_three_with_shares_over_all_openings(result):
    games = [staged(opening=name) for name in (*"dcba", None)] + [
        staged(opening="d", winner=None)
    ]
    assert result("player_repertoires", games)[:3] == [
        ("ann", "white", 1, "d", 2, 0.4, 0.75),
        ("ann", "white", 2, "a", 1, 0.2, 1),
        ("ann", "white", 3, "b", 1, 0.2, 1),
    ]


def test_repeated_move_lists_require_twenty_plies_and_two_distinct_games(result):
    games = [staged(moves="e4 " * 20), staged("cyd", moves="1. e4 {x} " * 20)]
    games += [
        staged(moves="d4 " * 19),
        staged(moves="d4 " * 19),
        *[staged(moves="c4 " * 30)] * 2,
    ]
    ignored_columns = ["bare_moves", "first_played", "last_played"]
    assert result("repeated_move_lists", games, ignored_columns) == [(20, 2, 3, 1)]


def test_rating_discontinuity_flags_missing_games(result):
    def make_rated_game(game_id, rating, rating_diff):
        player_fields = {"user_id": "ann", "rating": rating, "ratingdiff": rating_diff}
        row = {
            "id": game_id,
            "player": "ann",
            "fetched_at": june_datetime(1),
            "rated": True,
            "perf": "blitz",
        }
        white_fields = {
            f"players_white_{field}": value for field, value in player_fields.items()
        }
        return row | white_fields | {"lastmoveat": to_epoch_seconds(NOON) * 1000}

    games = [
        make_rated_game("a", 1500, 8),
        make_rated_game("b", 1508, -3),
        make_rated_game("c", math.nan, 1),
        make_rated_game("d", 1510, 0),
    ]
    assert result("missing_game_gaps", raw_l=games * 2) == [
        ("ann", "d", "blitz", "b", 1505, 1510)
    ]


def test_pgn_tag_comparison_is_case_insensitive_and_skips_null_fields(result):
    pgn = '[White "ANN"]\n[WhiteElo "9"]\n[WhiteElo "1"]\n[Result "1-0"]\n\n[BlackElo "9"]'
    game = raw_c("g", pgn=pgn, white_username="ann", white_rating=1, black_rating=1)
    assert result("pgn_field_mismatches", raw_c=[game, game]) == [
        ("g", "WhiteElo", "9", "1")
    ]


def test_field_profiling_flattens_objects_but_not_arrays(result):
    landing_rows = [
        make_landing_l_row({"id": "a", "x": {"Y": None, "z": {}}}),
        make_landing_l_row({"id": "b", "x": [{}]}),
        make_landing_l_row("{}"),
    ]
    assert result(
        "feed_field_census", [], ["platform", "first_seen"], landing_l=landing_rows
    ) == [
        ("id", "string", 2, 1),
        ("x", "array", 1, 0.5),
        ("x_Y", "null", 1, 0.5),
    ]
