"""Read the output tables of streaming jobs by name."""

from pyspark.sql import DataFrame

from plybank.sources.warehouse import Warehouse
from plybank.streaming import archives, monitors, tallies

LIVE_TABLES = {
    "archived_games": archives.archived_games,
    "daily_activity": tallies.daily_activity,
    "feed_health": monitors.hourly_feed_health,
    "mirror_pairs": monitors.mirror_pairs,
    "opening_counts": tallies.opening_counts,
    "player_ratings": tallies.player_ratings,
}


def read_live_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the current rows of the named table under `live/`."""
    if table not in LIVE_TABLES:
        raise ValueError(
            f"unknown table {table!r}; choose one of {', '.join(LIVE_TABLES)}"
        )
    return LIVE_TABLES[table](warehouse).read()
