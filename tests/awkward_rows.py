"""Synthetic edge-case rows for the input tables. Many are intentionally malformed."""

import json
import math
from datetime import datetime, timedelta

from tests.support import (
    make_archived_game,
    to_epoch_seconds,
    make_feed_game,
    make_landing_c_row,
    june_datetime,
    make_landing_l_row,
    make_tracked_players,
    staged,
)

EDGE_CASE_NAMES = [
    "",
    " Ann ",
    "007",
    "a=b%41",
    'say "hi"\\',
    "Zoë",
    "￮",
    "♞\U0001f600",
    "x" * 300,
]
# This local time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIMESTAMP = "2020-03-08 02:30:00"

_REPEATED_MOVES = "Nf3 Nf6 Ng1 Ng8 " * 10
_EDGE_CASE_MOVES = [
    None,
    "",
    "1-0",
    '1.e4 {a long\n[Event "x"]\n\ncomment}e5 $2 2... Qxf7# *',
    "e4 {never closed e5",
    "e4\te5\r\nexd8=Q+  O-O",
    "{" + "wordy " * 2000 + "} d4 d5",
    _REPEATED_MOVES,
    _REPEATED_MOVES,
    _REPEATED_MOVES + "e4",
    _REPEATED_MOVES[:-4],
]


def _make_staged_l_rows():
    noon = "2020-05-05 12:00:00"
    return [
        staged("ab", "c", end=noon),
        staged("a", "bc", end=noon),
        staged("both", "sites", end=noon),
        staged("ann", "bob", end="2020-05-05 00:10:00"),
        staged("ann", "bob", end="2020-05-05 12:10:00"),
        staged("ann", "bob", end="2020-05-05 12:40:00"),
        staged("ann", "bob", end="2020-05-05 13:10:01"),
        staged(end=DST_GAP_TIMESTAMP),
        staged("solo", "solo"),
        staged(None, "bob"),
        staged(game_end_time=None),
        staged(game_end_date=None, time_class=None, opening=None, termination=None),
        staged(game_end_date="2019-12-31", time_class="", opening="", winner="White"),
        staged(opening="Ångström–Défense: 2.e4"),
        staged(
            "moved",
            "away",
            end=noon,
            time_class="played once",
            loaded_at=june_datetime(1),
        ),
        staged(
            "moved",
            "away",
            None,
            end=noon,
            white_rating=None,
            loaded_at=june_datetime(30),
        ),
        *(staged(name, "ann", "black") for name in EDGE_CASE_NAMES),
        *(staged(moves=moves) for moves in _EDGE_CASE_MOVES),
        *(
            staged(white_rating=rating)
            for rating in (None, math.nan, math.inf, 3e10, -401.9, 1500.9)
        ),
    ]


def _make_raw_c_rows():
    pgns = [
        None,
        "",
        '[White "Other"]\r\n[ECOUrl "a/b/Two-Knights"]\r\n\r\n1. e4 1-0',
        '[Termination ""]\n[Termination "second"]\n[ECOUrl "ends/"]\n\n',
        '[Termination "said \\"so\\""]\n[ECOUrl "cut off',
        '\n[Result "0-1"] \n[Black ""]\n[Bad Name "x"]',
        '[Event "x"]\n\n1. e4 {\n[ECOUrl "in/a-comment"]\n\n} 1-0',
        '[A "1"]\n\n{[%clk 0:03:05]} {[%clk 0:00:09.9]} {[%clk 0:1:00]} {[%clk 10:00:00]}',
    ]
    base_row = {
        "player": "ann",
        "fetched_at": june_datetime(2),
        "end_time": to_epoch_seconds(DST_GAP_TIMESTAMP),
        "time_control": "180+2",
        "rules": "chess",
        "white_username": "Ann",
        "white_result": "agree",
        "black_result": "stalemate",
        "fen": "8/8/kq6/8/8/RRK5/PPP5/8 b KQkq",
        "tournament": "made-up-cup",
    }
    return [
        base_row
        | {"url": f"odd/{index}", "black_username": f"rival{index % 3}", "pgn": pgn}
        for index, pgn in enumerate(pgns)
    ]


def _make_raw_l_rows():
    base_row = {
        "id": "mirror",
        "rated": True,
        "perf": "blitz",
        "variant": "standard",
        "lastmoveat": to_epoch_seconds("2020-12-31 23:59:59") * 1000 + 999,
        "status": "draw",
        "winner": "",
        "players_white_user_id": "ann",
        "players_black_user_id": "bob",
        "players_white_rating": math.nan,
    }
    week_later = june_datetime(2) + timedelta(days=7)
    return [
        base_row | {"player": "ann", "fetched_at": june_datetime(2)},
        base_row | {"player": "bob", "fetched_at": june_datetime(2), "winner": None},
        base_row | {"player": "bob", "fetched_at": week_later},
        base_row
        | {"player": "bob", "fetched_at": week_later + timedelta(microseconds=1)},
        base_row
        | {
            "id": "me",
            "player": "ann",
            "fetched_at": june_datetime(3),
            "players_black_user_id": "ann",
        },
        base_row
        | {
            "id": "untimed",
            "player": " ANN",
            "fetched_at": june_datetime(3),
            "lastmoveat": None,
        },
    ]


_BODIES_WITHOUT_GAMES = [
    None,
    "",
    " \t\r\n",
    "<html>",
    "[]",
    "null",
    '{"games": [',
    '{"error": "gone"}',
]
_DEEPLY_NESTED_JSON = {
    "a": {"b": {"c": {"d": {"e": {"f": {"g": 1.5, "h": None, "i": {}}}}}}},
    "a_b": [1],
}


def _make_landing_c_rows():
    malformed_game = make_archived_game("odd/2", rated="maybe") | {
        "white": {"username": "A", "rating": "?"}
    }
    return [
        *(
            make_landing_c_row(body)
            for body in (
                *_BODIES_WITHOUT_GAMES,
                '{"games": {}}',
                '{"games": []} trailing',
            )
        ),
        make_landing_c_row(
            [
                make_archived_game("odd/1", extra=_DEEPLY_NESTED_JSON),
                7,
                None,
                "text",
                [],
                {},
                malformed_game,
            ]
        ),
        make_landing_c_row([make_archived_game("odd/3")], month="2021/04"),
        make_landing_c_row([], month="2021/04", at=june_datetime(20)),
        make_landing_c_row("<html>", month="2021/03"),
        make_landing_c_row([make_archived_game("odd/4")], month="2021/06"),
        make_landing_c_row([make_archived_game("odd/5")])
        | {"url": "https://site-c.example/pub/player/ann/stats"},
        *(
            make_landing_c_row([make_archived_game(f"odd/{name}", name)], player=name)
            for name in EDGE_CASE_NAMES
        ),
    ]


def _make_landing_l_rows():
    malformed_json = json.dumps(make_feed_game("trailing")) + "}"
    return [
        *(
            make_landing_l_row(body)
            for body in (
                *_BODIES_WITHOUT_GAMES,
                '{"id": null}',
                malformed_json,
                '{"id": 7}',
            )
        ),
        make_landing_l_row(
            make_feed_game(
                "odd1", winner="", status="stalemate", extra=_DEEPLY_NESTED_JSON
            )
        ),
        make_landing_l_row(
            make_feed_game("odd2", lastMoveAt="soon", clock=[300], opening="unknown")
        ),
        *(
            make_landing_l_row(make_feed_game(f"odd{name}", name), player=name)
            for name in EDGE_CASE_NAMES
        ),
    ]


def _make_profile_rows():
    start = datetime(2020, 5, 5, 0, 10)
    return [
        {
            "snapshot_id": 10**12 - index,
            "platform": "site_l",
            "username": "ANN " if index % 2 else "ann",
            "observed_at": start + timedelta(minutes=10 * (index * 2 // 3)),
            "title": (None, "GM", "none", "IM", "")[index % 5],
        }
        for index in range(150)
    ]


EDGE_CASE_ROWS = {
    "staged_c": [
        staged("both", "sites", "black", end="2020-05-05 12:00:00", platform="site_c"),
        staged(white_rating=2**31, black_rating=-1, platform="site_c"),
    ],
    "staged_l": _make_staged_l_rows(),
    "raw_c": _make_raw_c_rows(),
    "raw_l": _make_raw_l_rows(),
    "landing_c": _make_landing_c_rows(),
    "landing_l": _make_landing_l_rows(),
    "tracked_players": [
        *make_tracked_players("ann", "ANN ", person_id=-3),
        *make_tracked_players("ann", *EDGE_CASE_NAMES, person_id=2**40),
        {"username": "ann", "platform": "elsewhere", "person_id": None},
    ],
    "player_profiles": [
        *_make_profile_rows(),
        {
            "snapshot_id": -1,
            "platform": "",
            "username": "",
            "observed_at": june_datetime(1),
        },
    ],
    "opening_book": [
        {"book_id": -1, "eco": "A00", "opening": "1 Nameless", "moves": ""},
        {
            "book_id": -2,
            "eco": "A01",
            "opening": "angstrom defense",
            "moves": "Nf3 Nf6 Ng1",
        },
    ],
}
