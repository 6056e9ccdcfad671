"""Helpers for processing move prefixes in ply bands of increasing depth.

Nearly all games diverge from every other game within a few plies. A job processes one band at a
time and passes only the unresolved games to the next, until none remain.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, sha1, unhex, when

from plybank.functions import moves

FIRST_BAND_PLIES = 16
BAND_GROWTH_FACTOR = 4


def iter_ply_bands(first_ply: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last ply of each band indefinitely."""
    last_ply = FIRST_BAND_PLIES
    while True:
        yield first_ply, last_ply
        first_ply = last_ply + 1
        last_ply = last_ply * BAND_GROWTH_FACTOR


def hash_move_prefixes(games: DataFrame, first_ply: int, last_ply: int) -> DataFrame:
    """Return one row per game and `ply` in the band, with the move prefix's SHA-1 in `line`."""
    bare_moves = col("bare_moves")
    max_ply = least(moves.ply_count(bare_moves), lit(last_ply))
    plies = when(max_ply >= first_ply, sequence(lit(first_ply), max_ply))
    prefix_hash = unhex(sha1(moves.first_plies(bare_moves, col("ply"))))
    return games.withColumn("ply", explode(plies)).withColumn("line", prefix_hash)
