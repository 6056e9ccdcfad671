import json

import pyarrow.parquet as pq
import pytest

from plybank import cli
from plybank.catalog import JOBS
from tests.support import make_archived_game, make_feed_game


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


@pytest.fixture
def bank(run, tmp_path):
    """Return a data directory with one synthetic game in each site's landing table."""
    downloads_dir = tmp_path / "downloads"
    data_dir = tmp_path / "bank"
    (downloads_dir / "ann/games/2021").mkdir(parents=True)
    game = make_archived_game("c", time_control="60", pgn="1. e4 {[%clk 0:00:59]}")
    (downloads_dir / "ann/games/2021/05.json").write_text(json.dumps({"games": [game]}))
    (downloads_dir / "ann.ndjson").write_text(
        json.dumps(make_feed_game("l", "Cyd", "Ann"))
    )
    (tmp_path / "players.csv").write_text(
        "username,platform,person_id\nann,site_c,\nann,site_l,"
    )

    run("load_player_list", "--csv", tmp_path / "players.csv", "--data-dir", data_dir)
    for platform in ("site_c", "site_l"):
        run(
            "land_downloads",
            "--downloads",
            downloads_dir,
            "--platform",
            platform,
            "--data-dir",
            data_dir,
        )
    return data_dir
