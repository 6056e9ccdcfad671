"""Site C's final positions, classified by the pieces left on the board."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    substring_index,
)

from plybank.operators.columns import with_pushdown_barrier
from plybank.operators.ranking import first_per_key
from plybank.sources.inputs import read_input

MAX_ENDGAME_PIECES = 4


def classify_endgames(raw_c: DataFrame) -> DataFrame:
    """Count standard chess games and wins by material signature, such as `KRR` against `KQ`.

    An endgame has one king per side and at most four other pieces, excluding pawns. Games are
    deduplicated by keeping the earliest fetched record.
    """
    positions = raw_c.filter((col("rules") == "chess") & isnotnull("fen"))
    order_by = [
        "fetched_at",
        "fen",
        *map(asc_nulls_last, ("white_result", "black_result")),
    ]
    pieces = regexp_replace(substring_index("fen", " ", 1), "[^KQRBNkqrbn]+", "")
    games = with_pushdown_barrier(
        first_per_key(positions, ["url"], order_by), "pieces", pieces
    )

    def count_pieces(piece: str) -> Column:
        return length("pieces") - length(replace("pieces", lit(piece)))

    def format_material(symbols: str) -> Column:
        return concat(
            *(repeat(lit(piece.upper()), count_pieces(piece)) for piece in symbols)
        )

    within_piece_limit = length("pieces") - 2 <= MAX_ENDGAME_PIECES
    endgames = games.filter(
        within_piece_limit & (count_pieces("K") == 1) & (count_pieces("k") == 1)
    )
    return endgames.groupBy(
        format_material("KQRBN").alias("white_pieces"),
        format_material("kqrbn").alias("black_pieces"),
    ).agg(
        count("*").alias("games"),
        count_if(col("white_result") == "win").alias("white_wins"),
        count_if(col("black_result") == "win").alias("black_wins"),
    )


def endgame_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game and win counts by endgame type for site C."""
    return classify_endgames(read_input(spark, data_dir, "raw_c"))
