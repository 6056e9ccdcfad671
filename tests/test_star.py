"""Test star schema builds, incremental updates and the handling of interrupted jobs."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from plybank.notation.pgn_files import read_pgn_files, write_pgn_files
from plybank.operators.quality import KeyValidationError
from plybank.plans import exports
from plybank.plans.repair import compact_fact, recover_star, repair_star
from plybank.plans.revisions import merge_games
from plybank.plans.star import build_star, dim_player, read_denormalized_games
from plybank.reports.star import most_wins, query_star
from plybank.sources.table import Table
from tests.support import (
    make_staged_games_df,
    list_data_files,
    match_table_suffix,
    june_datetime,
    make_tracked_players,
    staged,
    stopping_at,
    values,
    write_data_folder,
)

NOON = "2020-05-05 12:00:00"
FIRST_LOAD_ROWS = [
    staged(end=NOON),
    staged(end=NOON, winner="black"),
    staged("bob", "ann"),
    staged(None),
]
SECOND_LOAD_ROWS = [
    staged(
        end=NOON,
        winner=None,
        time_class="rapid",
        opening="Corrected",
        loaded_at=june_datetime(2),
    ),
    staged(
        "cyd",
        "ann",
        end="2017-01-01 08:00:00",
        opening=None,
        loaded_at=june_datetime(2),
    ),
    staged(game_end_time=None, loaded_at=june_datetime(2)),
]


@pytest.fixture
def monday(spark):
    return make_staged_games_df(spark, FIRST_LOAD_ROWS)


@pytest.fixture
def tuesday(spark):
    return make_staged_games_df(spark, SECOND_LOAD_ROWS)


def test_key_validation_fails_before_any_star_table_is_written(warehouse, monday):
    with pytest.raises(KeyValidationError, match="game_id is null in 1 rows"):
        build_star(monday, warehouse, quarantine=False)
    assert not any(table.exists() for table in warehouse.star.values())
    with pytest.raises(FileNotFoundError):
        query_star(warehouse, "SELECT * FROM games")


def rebuild_with_fact_write_failure(staged_df, warehouse):
    """Run a rebuild whose live fact table write fails after Spark has cleared its directory."""
    original_overwrite = Table.overwrite

    def fail_on_fact_write(table, df, **options):
        if table.path == warehouse.fact.path:
            df = df.withColumn(
                "winner", raise_error("stopped by the test").cast("string")
            )
        original_overwrite(table, df, rebalance=False)

    with mock.patch.object(Table, "overwrite", fail_on_fact_write):
        with pytest.raises(Exception, match="stopped by the test"):
            build_star(staged_df, warehouse)
    assert warehouse.fact.exists() and not list_data_files(warehouse.fact)


def test_rebuild_interrupted_during_staging_preserves_existing_star(
    warehouse, monday, tuesday
):
    build_star(tuesday, warehouse)
    with stopping_at(Table, "overwrite", match_table_suffix("/games")):
        build_star(monday, warehouse)
    assert values(query_star(warehouse, "SELECT * FROM opening"), "opening") == [
        "Corrected",
        None,
    ]


def test_reports_read_existing_star_without_rebuilding(
    spark, warehouse, monday, tuesday
):
    build_star(monday.union(tuesday), warehouse)
    assert values(most_wins(spark, "no such folder", warehouse.root)) == [
        (1, "ann", 1, 1, 0, 2),
        (2, "bob", 1, 1, 0, 1),
    ]


def test_rebuild_discards_pending_updates(warehouse, monday, tuesday):
    merge_games(monday, warehouse)
    merge_games(tuesday, warehouse)
    build_star(monday, warehouse)
    assert values(read_denormalized_games(warehouse), "opening") == ["Open Game"] * 2


def test_export_overwrites_previous_output_and_each_file_has_all_columns(
    warehouse, monday
):
    build_star(monday, warehouse)
    exports.export_wide(warehouse)
    exported_df = exports.export_wide(warehouse)
    files = list(Path(warehouse.root, "marts/wide_games").rglob("*.parquet"))
    assert exported_df.count() == 2
    assert files and all(
        pq.read_schema(file).names == exported_df.columns for file in files
    )


def test_personal_game_bank_supports_lookup_by_person_id(spark, warehouse, tmp_path):
    players = [
        *make_tracked_players("cyd", person_id=-1),
        *make_tracked_players("ann", person_id=exports.PERSON_BUCKETS - 1),
    ]
    tables = {
        "staged_l": [*FIRST_LOAD_ROWS, *SECOND_LOAD_ROWS],
        "tracked_players": players,
    }
    exports.personal_game_bank(
        spark, write_data_folder(tmp_path / "data", tables), warehouse.root
    )
    games_df = exports.games_of_person(warehouse, -1)
    assert values(games_df, "username", "opponent", "outcome") == [
        ("cyd", "ann", "win")
    ]


def test_pgn_export_uses_standard_format_and_round_trips(spark, warehouse):
    rows = [
        staged('a "b"', end=NOON, moves="1. e4 {fine} e5 Nf3"),
        staged(winner=None, moves=None),
    ]
    output_dir = write_pgn_files(make_staged_games_df(spark, rows), warehouse)
    first, second = values(read_pgn_files(spark, output_dir), "pgn")
    assert first.startswith(
        '[Event "blitz game"]\n[Site "site_l"]\n[Date "2020.05.05"]\n'
    )
    assert '\n[White "a \\"b\\""]\n' in first
    assert first.rstrip().endswith('"]\n\n1. e4 {fine} 1... e5 2. Nf3 1-0')
    assert second.startswith("[Event ") and second.rstrip().endswith('"]\n\n1/2-1/2')


def test_pgn_export_wraps_lines_and_preserves_clock_annotations(spark, warehouse):
    annotated_moves = 'Nf3 {[%clk 0:02:59]} Nf6 {see\n[Event "x"]} ' * 50
    output_dir = Path(
        write_pgn_files(
            make_staged_games_df(spark, [staged(moves=annotated_moves)]), warehouse
        )
    )
    (file,) = (path for path in output_dir.glob("part-*") if path.stat().st_size)
    assert file.suffix == ".pgn" and max(map(len, file.read_text().splitlines())) < 80
    assert " ".join(file.read_text().split()).count("Nf3 {[%clk 0:02:59]}") == 50

    (output_dir / "notes.pgn").write_text('Some words first.\n[Event "y"]\n\n1. d4 *\n')
    assert values(read_pgn_files(spark, str(output_dir)), "readable") == [
        False,
        True,
        True,
    ]
